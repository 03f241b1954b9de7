"""Byte-pair encoding of whole texts with a public vocabulary file, and decoding.

A word's symbols are the leaves of a segment tree that hold the rank of the pair
which starts there.  The root names the leftmost pair of lowest rank; merging it
changes at most three leaves and the nodes above them, so a word of n symbols takes O(n log n) steps however long
it is.  Words repeat, so each worker keeps the ids of those it has met.

The vocabulary file is read where the job starts and sent to the tasks; its size
doesn't depend on the texts.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.session import table_path

# Words, and strings between white space, whose ids a Python worker keeps, and as many older ones.
KEPT_WORDS, KEPT_STRINGS = 250_000, 60_000
# Texts encoded or decoded at once.
ROWS_AT_ONCE = 500
NO_PAIR = 1 << 62
# Children of a node of the segment tree.
CHILDREN = 32
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    for the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def character_class(kind: str) -> str:
    """The characters of a general category such as ``L``, as ranges for a bracket expression.

    Characters that Python's Unicode tables don't know yet are in no category.
    """
    members = [i for i in range(0x110000) if unicodedata.category(chr(i))[0] == kind]
    ranges, start = [], members[0]
    for one, following in zip(members, [*members[1:], 0]):
        if following != one + 1:
            ranges.append(f"\\U{start:08x}-\\U{one:08x}")
            start = following
    return "".join(ranges)


class Kept(dict):
    """Ids worked out when first asked for; of a full table only what is asked for again stays."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.older = most, {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        self[text] = found
        return found


class PieceIds(Kept):
    """Ids of the tokens of a word or a run of signs, as 32-bit integers in bytes."""

    def __init__(self, model: dict):
        super().__init__(KEPT_WORDS)
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank << 32 for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.inner = [ids[letter] for letter in byte_letters()]
        self.last = [ids[letter + suffix] for letter in byte_letters()]

    def make(self, word: str) -> bytes:
        data = word.encode("utf-8")
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        return array("i", self.merge(ids) if len(ids) > 1 else ids).tobytes()

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the leftmost pair of lowest rank until no pair has a rank.

        A leaf of the segment tree holds the rank of the pair that starts at its
        symbol and, in the low 32 bits, where that is; a node holds the smallest of
        its ``CHILDREN``.  The root is the smallest of the last level, so most words
        need no inner nodes.
        """
        rank_of, joined, end = self.ranks.get, self.joined, len(ids)
        leaves = [rank_of(pair, NO_PAIR) | at for at, pair in enumerate(zip(ids, ids[1:]))]
        levels = [leaves]
        while len(levels[-1]) > CHILDREN:
            below = levels[-1]
            levels.append([min(below[i:i + CHILDREN]) for i in range(0, len(below), CHILDREN)])
        last = levels[-1]
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while (least := min(last)) < NO_PAIR:
            at = least & 0xFFFFFFFF
            gone = after[at]
            ids[at], ids[gone] = joined[least >> 32], None
            following, previous = after[gone], before[at]
            after[at] = following
            leaves[at] = NO_PAIR
            if following < end:
                before[following] = at
                leaves[gone] = NO_PAIR
                leaves[at] = rank_of((ids[at], ids[following]), NO_PAIR) | at
            if previous >= 0:
                leaves[previous] = rank_of((ids[previous], ids[at]), NO_PAIR) | previous
            if leaves is not last:
                changed = {max(previous, 0), at, min(gone, end - 2)}
                for below, level in zip(levels, levels[1:]):
                    changed = {i // CHILDREN for i in changed}
                    for i in changed:
                        level[i] = min(below[i * CHILDREN:(i + 1) * CHILDREN])
        return [i for i in ids if i is not None]


class SpacedIds(Kept):
    """Ids of what stands between white space, which may hold several pieces."""

    def __init__(self, pattern: str, model: dict):
        super().__init__(KEPT_STRINGS)
        self.split, self.pieces = re.compile(pattern).findall, PieceIds(model)

    def make(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))


class Tokenizer:
    """Splits texts as the vocabulary file says: special tokens, lower case, words."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["model"]["type"] != "BPE":
            raise ValueError(f"a lower-case BPE vocabulary with word ends is needed, not {kinds}")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, members in ((r"\p{L}", character_class("L")), (r"\p{N}", character_class("N")), (r"\s", WHITE_SPACE)):
            pattern = pattern.replace(name, members)
        self.spaced = SpacedIds(pattern, spec["model"])

    def encode(self, text: str) -> list[int]:
        return array("i", self.packed(text)).tolist()

    def packed(self, text: str) -> bytes:
        """The ids as 32-bit integers in bytes."""
        if self.marks is None or "<" not in text:
            return self._plain(text)
        parts = self.marks.split(text)
        return b"".join(
            array("i", [self.special[p]]).tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # Each letter is lowered alone, so a capital sigma never takes its final form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split also splits at these four control characters, which are no white space here.
        odd = any(sign in text for sign in "\x1c\x1d\x1e\x1f")
        parts = re.split(f"[{WHITE_SPACE}]+", text) if odd else text.split()
        return b"".join(map(self.spaced.__getitem__, parts))


def _id_lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def _joined_tokens(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Each row's tokens joined by spaces; a null row gives an empty text."""
    if ids.null_count:
        ids = pa.array([i or [] for i in ids.to_pylist()], ids.type)
    words = pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), tokens.take(ids.values))
    return pc.binary_join(words, " ")


def _token_texts(spec: str) -> list[str]:
    spec = json.loads(spec)
    ids = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [ids.get(i) for i in range(max(ids) + 1)]


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _with_column(documents: DataFrame, source: str, target: str, kind: T.DataType, make) -> DataFrame:
    """Add ``target``, made by ``make(list of values)`` from ``source``, keeping all other columns."""
    kept = documents.drop(target)
    at = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(row, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, work(part.column(at))], names=[*part.schema.names, target])

    schema = T.StructType([*kept.schema.fields, T.StructField(target, kind)])
    return kept.mapInArrow(run, schema)


def encode(documents: DataFrame, vocabulary: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    Null and empty texts have no tokens.  Strings of special tokens in a text
    become those tokens.  A column already named like the result is replaced; all
    others, and repeated rows, are kept.
    """
    # A Python worker keeps what it was sent, so its tasks share the words met so far.
    sent = documents.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary))

    def make():
        tokenizer = sent.value
        return lambda texts: _id_lists([tokenizer.packed(t or "") for t in texts.to_pylist()])

    return _with_column(documents, text_column, ids_column, T.ArrayType(T.IntegerType()), make)


def decode(encoded: DataFrame, vocabulary: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of each row's ids: the tokens joined by spaces, word ends and special tokens included."""
    spec = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        tokens = pa.array(_token_texts(spec.value), pa.string())
        return lambda ids: _joined_tokens(ids, tokens)

    return _with_column(encoded, ids_column, text_column, T.StringType(), make)


def token_digests(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and decoded texts."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = read_vocabulary(path)
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    ids = encode(documents, vocabulary).drop("text")
    return decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
