"""Passages of benchmark items in training documents, by a prefix-filtered set join.

An item is cut into windows of ten words in a row, and a document is contaminated where it
holds all words of a window in order.  A window is a set of shingles, each a few words long; as a
document must hold all of them, it is enough to look for the rarest one:

1. the shingles of all windows are counted in all documents, and a window that has one which
   no document has is dropped;
2. each remaining window is found by its rarest shingle alone, its prefix in the order of rarity;
3. where a document has such a shingle, the window must fit between the document's ends, and
   all its words must be there.

Both readings of the documents send only what passes a bit table of fixed size, which may
let too much through but never too little.  So what moves grows with the passages found and
not with the documents, and nothing that is sent to all tasks grows with the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.shingles import mix, text_chunks, word_hashes
from logsift.session import cut_lineage, table_path

WINDOW_WORDS, SHINGLE_WORDS = 10, 3
# Bits of the table that shingles must pass: 8 MB.
TABLE_BITS = 1 << 26
# Windows, and pairs of windows and items, are sent to all tasks up to this number; more are joined by shuffles.
BROADCAST_ROWS = 100_000
_BUCKET = 1 << 15  # bits of one of Spark's bitmaps


def _between_words() -> np.ndarray:
    """All ASCII characters but letters and digits."""
    between = np.zeros(256, dtype=bool)
    between[:128] = True
    for first, last in ("09", "AZ", "az"):
        between[ord(first):ord(last) + 1] = False
    return between


_BETWEEN = _between_words()


def shingle_codes(words: np.ndarray, width: int) -> np.ndarray:
    """A code for each ``width`` words in a row; the last places of a text run into the next."""
    codes = np.full(len(words), width, dtype=np.uint64)
    for k in range(width):
        codes[:len(words) - k] = mix(codes[:len(words) - k] ^ words[k:])
    return codes


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _windows(size: int):
    """Words and shingles of each window of an item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                words, first = word_hashes(data, bounds, _BETWEEN)
                for at, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    if start == end:
                        continue
                    width, long = min(SHINGLE_WORDS, end - start), min(size, end - start)
                    codes = shingle_codes(words[start:end], width)
                    starts = range(end - start - long + 1)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column(0)[row + at].as_py()] * len(starts), batch.column(0).type),
                        _lists([words[start + s:start + s + long] for s in starts]),
                        _lists([codes[s:s + long - width + 1] for s in starts])], names=["item", "words", "shingles"])
    return run


def _passing(words: np.ndarray, first: np.ndarray, widths: list[int], table: np.ndarray
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shingle width, the places whose shingle passes the bit table, and their codes."""
    end = np.repeat(first[1:], np.diff(first))
    for width in widths:
        codes = shingle_codes(words, width)
        low = codes & np.uint64(TABLE_BITS - 1)
        set_bits = table[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1
        at = np.flatnonzero(set_bits.astype(bool) & (np.arange(len(words)) + width <= end))
        yield width, at, codes[at]


def _counted(sent, widths: list[int]):
    """How often each passing shingle occurs, per chunk of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column(0)):
                words, first = word_hashes(data, bounds, _BETWEEN)
                for _, _, codes in _passing(words, first, widths, sent.value):
                    found, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))],
                                                     names=["shingle", "n"])
    return run


def _scanned(sent, widths: list[int], size: int):
    """One row per document with its number of words, then one per passing shingle with the words around it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column(1)):
                words, first = word_hashes(data, bounds, _BETWEEN)
                n = len(bounds) - 1
                ids, none = np.arange(number, number + n), pa.nulls
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), batch.column(0).slice(row, n), pa.array(np.diff(first)), none(n, pa.int64()),
                     none(n, pa.int64()), none(n, pa.int32()), none(n, pa.list_(pa.int64()))], names=_SCANNED)
                for _, at, codes in _passing(words, first, widths, sent.value):
                    of = np.searchsorted(first, at, side="right") - 1
                    low, high = np.maximum(first[of], at - size + 1), np.minimum(first[of + 1], at + size)
                    for cut in range(0, len(at), 10_000):
                        part = slice(cut, cut + 10_000)
                        k = len(at[part])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[of[part]]), none(k, batch.column(0).type), none(k, pa.int64()),
                             pa.array(codes[part].view(np.int64)), pa.array((at - first[of])[part]),
                             pa.array((at - low)[part].astype(np.int32)),
                             _lists([words[a:b] for a, b in zip(low[part].tolist(), high[part].tolist())])], names=_SCANNED)
                number += n
    return run


_SCANNED = ["row", "id", "n_words", "shingle", "place", "before", "around"]


def _bit_table(codes: DataFrame, column: str) -> np.ndarray:
    """The bits of all codes, put together by Spark; at most ``TABLE_BITS`` of them reach the driver."""
    low = F.col(column).bitwiseAND(F.lit(TABLE_BITS - 1))
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for bucket, bits in codes.groupBy(F.floor(low / _BUCKET).alias("bucket")).agg(
            F.bitmap_construct_agg(low % _BUCKET)).collect():
        table[bucket * _BUCKET // 8:(bucket + 1) * _BUCKET // 8] = np.frombuffer(bits, dtype=np.uint8)
    return table


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def find_passages(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id",
                  text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, n_hit, spans, items)`` per document.

    Words are runs of letters, digits and non-ASCII characters; ASCII letters are compared without
    case.  ``spans`` holds where windows of items stand, as ``(start, end)`` in words, ``end`` exclusive;
    ``n_hit`` counts the words within them.  ``items`` has the ids of the items found, as text and
    sorted as such.  An item with fewer words than a window is one window; one without words fits nothing.

    Null texts are empty.  Repeated rows and null ids of documents are kept.  Items that share an id
    count as one; those without id mark words but aren't listed.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    cut = items.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    cut = cut_lineage(cut.mapInArrow(_windows(window_words), "item string, words array<long>, shingles array<long>")
                      .withColumn("window", F.xxhash64("words")))
    windows = cut.dropDuplicates(["window"]).select("window", "words", F.posexplode("shingles").alias("offset", "shingle"))
    widths = sorted(r[0] for r in cut.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect())

    sent = spark.sparkContext.broadcast(_bit_table(windows, "shingle"))
    counts = texts.select("text").mapInArrow(_counted(sent, widths), "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset"))
    anchored = cut_lineage(windows.join(counts, "shingle", "left").groupBy("window", "words").agg(rarest.alias("rarest"))
                           .filter("rarest.n > 0").select("window", "words", "rarest.shingle", "rarest.offset"))

    sent = spark.sparkContext.broadcast(_bit_table(anchored, "shingle"))
    scanned = cut_lineage(texts.mapInArrow(_scanned(sent, widths, window_words), (
        f"row long, id {texts.schema['id'].dataType.simpleString()}, n_words long, shingle long, place long, before int, "
        "around array<long>")))
    start, long = F.col("before") - F.col("offset"), F.size("words")
    fits = F.when((start >= 0) & (start + long <= F.size("around")), F.slice("around", start + 1, long) == F.col("words"))
    begins = F.col("place") - F.col("offset")
    hits = cut_lineage(scanned.filter("shingle IS NOT NULL").join(_small(anchored), "shingle").filter(fits).select(
        "row", "window", F.struct(begins.alias("start"), (begins + long).alias("end")).alias("span")))

    spans = hits.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    named = cut.filter("item IS NOT NULL").select("window", "item").distinct()
    listed = (hits.select("row", "window").distinct().join(_small(cut_lineage(named)), "window")
              .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.reduce("spans", zero, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
        F.greatest(seen["end"], s["end"]).alias("end")), lambda seen: seen["n"])
    return (scanned.filter("shingle IS NULL").select("row", "id", "n_words").join(spans, "row", "left").join(listed, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = find_passages(*[spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
