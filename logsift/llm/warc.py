"""Write pages as WARC archives, read them back and merge their captures into one order.

Each task writes its pages, sorted by URL key and capture time, as one archive: a
run.  A record is a gzip member of its own, so archives can be read from any
record on.  Pages whose payload another page has too become revisit records that
name it.  Reading the archives gives sorted runs of captures, which are dealt out
by ranges of the key and merged in each range with a loser tree, so the captures of
all archives end up in one global order.

Archives are written with pyarrow's file systems to the shared folder.  A task that
is tried again writes a new file; only files that a finished task reports are read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm import urls
from logsift.session import cut_lineage, scratch_path, table_path

# Payloads that are shorter are always written in full.
LEAST_REVISIT = 1000
# Payload digests of at most this many groups of copies are sent to all executors.
BROADCAST_GROUPS = 500_000
CAPTURED = "2024-01-01T00:00:00Z"
_PAGE = "urn:page:"
_CAPTURE = ("page_id long, url_key string, captured string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, run string, place long")


def record(page_id: int, url: str | None, captured: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds no payload but its length and digest."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_PAGE}{page_id}>", f"WARC-Date: {captured}",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.splitlines()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines += ["Content-Type: text/html", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + payload + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin here: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
            headers[name.lower()] = value.strip()
        payload = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{headers['warc-record-id']} is cut off")
        yield headers, payload


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, the winner goes up."""

    def __init__(self, runs: list[Iterator]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._play(leaf)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _play(self, leaf: int) -> None:
        winner, node = leaf, (leaf + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] == -1:  # its other side hasn't played yet
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.runs and (head := self.heads[winner := self.losers[0]]) is not None:
            yield head
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def _write(folder: str, captured: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, files, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if files is None:
                store, path = pafs.FileSystem.from_uri(name)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                files = store.open_output_stream(path, compression=None)
            refers = [None if pd.isna(r) else int(r) for r in batch["refers_to"]]
            for page, url, html, digest, to in zip(batch["page_id"], batch["url"], batch["html"], batch["digest"], refers):
                files.write(gzip.compress(record(page, url, captured, bytes(html), digest, to), 5, mtime=0))
                count += 1
        if files is not None:
            files.close()
            yield pd.DataFrame({"file": [name], "records": [count]})
    return run


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = lambda text: int(text.strip("<>").removeprefix(_PAGE))
    for batch in batches:
        for name, records in zip(batch["file"], batch["records"]):
            store, path = pafs.FileSystem.from_uri(name)
            rows = []
            with gzip.GzipFile(fileobj=store.open_input_file(path)) as stream:
                for place, (head, payload) in enumerate(read_records(stream)):
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    if head["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{head['warc-record-id']} doesn't have the payload it was written with")
                    refers = head.get("warc-refers-to")
                    rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-date"],
                                 int(head["x-payload-length"]), digest, head["warc-type"],
                                 None if refers is None else number(refers), name, place))
            if len(rows) != records:
                raise ValueError(f"{name} holds {len(rows)} records, not {records}")
            yield pd.DataFrame(rows, columns=["page_id", "url", "captured", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to", "run", "place"]).astype({"refers_to": "Int64"})


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the sorted runs that meet in one range of keys."""
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    keys = list(zip(rows["url_key"].str.encode("utf-8", "surrogatepass"), rows["captured"], rows["page_id"]))
    runs = [iter([(keys[i], i) for i in group.sort_values("place").index]) for _, group in rows.groupby("run")]
    order = [i for _, i in LoserTree(runs)]
    yield rows.iloc[order]


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", captured: str = CAPTURED) -> DataFrame:
    """Write one archive per partition and return ``(file, records)`` of each.

    Of equal payloads of ``LEAST_REVISIT`` bytes or more, the page with the largest
    id is written in full and the others refer to it.  A null payload is empty.
    """
    payload = F.coalesce(F.encode(F.col(payload_column), "UTF-8"), F.lit(b""))
    read = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        payload.alias("html")).withColumn("digest", F.sha1("html"))
    groups = cut_lineage(read.filter(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
                         .agg(F.max("page_id").alias("full"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    folder = scratch_path(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    runs = (read.join(groups, "digest", "left")
            .withColumn("refers_to", F.when(F.col("full") != F.col("page_id"), F.col("full"))).drop("full")
            .withColumn("url_key", urls.sort_key(F.col("url"))).sortWithinPartitions("url_key", "page_id").drop("url_key"))
    return cut_lineage(runs.mapInPandas(_write(folder, captured), "file string, records long"))


def read_captures(archives: DataFrame) -> DataFrame:
    """All captures of the archives, merged into one order of URL key, time and page."""
    fields = _CAPTURE.replace("url_key", "url")
    runs = cut_lineage(archives.repartition(max(1, archives.count())).mapInPandas(_read, fields)
                       .withColumn("url_key", urls.sort_key(F.col("url"))).drop("url"))
    return (runs.repartitionByRange("url_key", "captured", "page_id")
            .select(*[f.split()[0] for f in _CAPTURE.split(", ")]).mapInPandas(_merge, _CAPTURE))


def page_captures(spark, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    archives = write_archives(spark.read.parquet(table_path(data_dir, "pages")))
    return read_captures(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                          "url_key", "captured")
