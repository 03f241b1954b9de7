"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is the set of its word shingles.  Its sketch has a fixed number of
bins.  Each round throws every shingle into one hashed bin with a hashed value,
and a bin keeps its smallest value, earlier rounds first.  After as many rounds
as there are bins, each further round fills one given bin, so that every bin
holds a value however small the set is.  Bins of two sketches agree as often as
their sets overlap, as with MinHash, at a small part of its cost.

Documents whose bins agree in a whole band are candidates, and every link is
confirmed on the full sets:

1. documents with equal sets form a class and go on as one document;
2. the smallest document of a bucket is compared with the others in it;
3. where some differ from it, those are compared with all that met the same
   smallest document, block by block, and a block returns a spanning forest of
   its links, not its pairs.

With 32 bands of 5 bins, a pair at similarity 0.8 is missed with probability
3e-6, and one at 0.9 practically never.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.shingles import mix, shingle_sets, text_chunks
from logsift.session import cut_lineage, table_path

BANDS, BAND_BINS = 32, 5
# Ids of at most this many documents are sent to all executors (8 bytes each).
BROADCAST_IDS = 2_000_000
# Shingles of a group's documents that one task compares with about as many others.
BLOCK_SHINGLES = 1_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64((1 << 48) - 1)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; an empty set keeps empty bins."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    out = np.full(len(sets) * bins, _EMPTY, dtype=np.uint64)
    items = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        if not len(items):
            break
        hashes = mix(items ^ mix(np.array([turn], dtype=np.uint64)))
        values = (hashes & _LOW) | np.uint64(turn << 48)
        if turn < bins:
            at = ((hashes >> np.uint64(48)) * np.uint64(bins) >> np.uint64(16)).astype(np.int64)
        else:
            at = turn - bins
        np.minimum.at(out, rows * bins + at, values)
        open_rows = (out.reshape(-1, bins) == _EMPTY).any(axis=1)
        keep = open_rows[rows]
        if not keep.all():
            items, rows = items[keep], rows[keep]
    return out.reshape(-1, bins)


def band_keys(table: np.ndarray, bands: int) -> np.ndarray:
    """One key per band and sketch; equal keys mean an equal band."""
    parts = table.reshape(len(table), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, k])
    return keys.view(np.int64)


def _int_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _described(width: int, bands: int, band_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                sets = shingle_sets(data, bounds, width)
                keys = band_keys(sketches(sets, bands * band_bins), bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                             pa.binary()),
                    _int_lists([k if len(s) else k[:0] for k, s in zip(keys, sets)]),
                ], names=["id", "n_shingles", "set_key", "bands"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                sets = shingle_sets(data, bounds, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), _int_lists(sets)], names=["id", "items"])
    return run


def _block_links(percent: int):
    """Compare the open documents of a block with all others of it; keep a spanning forest."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates(["id", "asks"])
        asking, others = block[block["asks"]], block[~block["asks"]]
        sizes = others["items"].map(len).to_numpy()
        codes, flat = np.unique(np.concatenate(others["items"].to_list()), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        ids = others["id"].to_numpy()
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.get(x, x) != x:
                parent[x] = parent.get(parent[x], parent[x])
                x = parent[x]
            return x

        links = []
        held = np.zeros(len(codes) + 1, dtype=bool)
        for one, items in zip(asking["id"], asking["items"]):
            items = np.asarray(items)
            at = np.searchsorted(codes, items)
            at = at[codes[np.minimum(at, len(codes) - 1)] == items]
            held[at] = True
            both = np.add.reduceat(held[flat], starts, dtype=np.int64)
            held[at] = False
            for other in ids[100 * both >= percent * (sizes + len(items) - both)].tolist():
                a, b = root(int(one)), root(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((int(one), other))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _linked(sets_a: str, sets_b: str, percent: int):
    both = F.size(F.array_intersect(sets_a, sets_b)).cast("long")
    return 100 * both >= percent * (F.size(sets_a) + F.size(sets_b) - both)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80, bands: int = BANDS,
                    band_bins: int = BAND_BINS) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per document.

    Two documents are linked when their shingle sets overlap by ``percent`` of
    their union or more; ``component_id`` is the smallest id reachable by links
    and ``kept`` marks that document.  ASCII letters are compared without case.
    Null, empty and blank texts have no shingles and no links.  Ids are unique
    integers; rows with a null id are dropped, and of rows that repeat an id each
    is returned.  Other columns of ``documents`` are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
                             ).filter("id IS NOT NULL")
    described = cut_lineage(texts.mapInArrow(
        _described(shingle_words, bands, band_bins), "id long, n_shingles long, set_key binary, bands array<long>"))
    classes = described.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("class_id"))
    members = cut_lineage(described.drop("bands").join(classes, "set_key", "left")
                          .select("id", "n_shingles", F.coalesce("class_id", "id").alias("class_id")))

    leaders = classes.select(F.col("class_id").alias("id")).join(described, "id").dropDuplicates(["id"])
    keyed = leaders.select("id", F.explode("bands").alias("band"))
    buckets = keyed.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("n")).filter("n > 1")
    pairs = cut_lineage(keyed.join(buckets, "band").filter("id != lead").select("lead", "id").distinct())

    wanted = pairs.select("id").union(pairs.select(F.col("lead").alias("id"))).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = cut_lineage(texts.join(wanted, "id", "left_semi").mapInArrow(
        _full_sets(shingle_words), "id long, items array<long>").dropDuplicates(["id"]))

    lead_sets = sets.select(F.col("id").alias("lead"), F.col("items").alias("lead_items"))
    checked = cut_lineage(pairs.join(sets, "id").join(lead_sets, "lead")
                          .select("lead", "id", F.size("items").alias("size"),
                                  _linked("items", "lead_items", percent).alias("linked")))
    links = checked.filter("linked").select(F.col("lead").alias("a"), F.col("id").alias("b")).unionByName(
        _links_beside_leads(checked, sets, percent))
    found = connected_components(links, "a", "b").withColumnRenamed("id", "class_id")
    component = F.coalesce("component_id", "class_id")
    return (members.join(found, "class_id", "left")
            .select("id", "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
            .withColumnRenamed("id", id_column))


def _links_beside_leads(checked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the documents that differ from their bucket's lead with others that met it."""
    groups = (checked.groupBy("lead").agg(F.count("*").alias("n"), F.sum("size").alias("all"),
                                          F.sum(F.when(~F.col("linked"), F.col("size"))).alias("open"))
              .filter("open > 0 AND n > 1")
              .select("lead", F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int").alias("blocks"),
                      F.ceil(F.col("open") / BLOCK_SHINGLES).cast("int").alias("open_blocks")))
    rows = checked.join(groups, "lead")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    others = rows.select("lead", "id", F.lit(False).alias("asks"), own("blocks").alias("block"),
                         every("open_blocks").alias("open_block"))
    asking = rows.filter("NOT linked").select("lead", "id", F.lit(True).alias("asks"), every("blocks").alias("block"),
                                              own("open_blocks").alias("open_block"))
    return (asking.unionByName(others).join(sets, "id").groupBy("lead", "block", "open_block")
            .applyInPandas(_block_links(percent), "a long, b long"))


def document_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(documents, shingle_words=4)
