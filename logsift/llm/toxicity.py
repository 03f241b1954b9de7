"""Toxicity scores from embeddings of words and character n-grams.

A text is a bag of its words and their n-grams of three to six characters, word
ends included.  Each hashes to a row of a small embedding table; a text is the mean
of its rows, and a linear softmax over that gives the score.  Table and softmax are
trained together, so a misspelt word that was never seen still shares most rows
with the word it hides.

The model is fitted in one task, on a bounded sample of labelled texts.
As mean and softmax are linear, it is then folded into one number per row, which
is all that the tasks need to score whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import cut_lineage, table_path

BUCKET_BITS, DIMENSIONS = 19, 4
NGRAMS = (3, 4, 5, 6)
# Bounds of the training sample: texts, and characters of a text that may be in it.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 6_000, 20_000
# Rows met in fewer texts of the sample stay at zero, as they say nothing about other texts.
LEAST_TEXTS = 4
BATCH, RATE, GAIN = 64, 0.05, 100.0
# Training stops after so many batches that didn't lower the loss on held-back texts, one in so many of each label, by
# more than this; where a word tells all, it falls for ever, but by less and less.
PATIENCE, HELD_BACK, LEAST_FALL = 200, 5, 0.002
# Characters handled at once.
STEP = 1 << 19

_A, _B = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def letter_codes() -> np.ndarray:
    """A code per character: lower case for letters and digits, 0 for all that ends a word."""
    codes = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x3000):
        one = chr(i)
        if one.isalnum():
            low = one.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    codes[0x3000:] = np.arange(0x3000, 0x110000)
    return codes


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(15))) * _B
    return (x ^ (x >> np.uint32(13))) * _A


def features(codes: np.ndarray, starts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram length, the bucket of what begins at each of the first ``starts`` characters, and whether it counts.

    ``codes`` begins and ends with a word end.  An n-gram may hold a word end as
    its first or last character only.
    """
    ends = codes == 0
    rolling = _hash(codes + np.uint32(1))
    whole = np.ones(len(codes), dtype=bool)
    for n in range(2, min(max(NGRAMS), len(codes)) + 1):
        size = len(codes) - n + 1
        whole = whole[:size] & ~ends[n - 2:n - 2 + size] if n > 2 else whole[:size]
        rolling = _hash(rolling[:size] * _A + codes[n - 1:])
        if n in NGRAMS:
            yield (rolling >> np.uint32(32 - BUCKET_BITS))[:starts], whole[:starts]


def _padded(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts with a word end around each, and where each begins."""
    joined = "\n" + "\n".join(texts) + "\n"
    codes = table[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    return codes, np.cumsum([0] + [len(t) + 1 for t in texts])


@dataclass
class Model:
    """What each bucket adds to a text's mean, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        codes, bounds = _padded(texts, table)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for start in range(0, bounds[-1], STEP):
            size = min(STEP, bounds[-1] - start)
            added, counted = np.zeros(size, dtype=np.float32), np.zeros(size, dtype=np.int64)
            for buckets, whole in features(codes[start:start + size + max(NGRAMS)], size):
                added[:len(whole)] += self.weights[buckets] * whole
                counted[:len(whole)] += whole
            first, last = np.searchsorted(bounds, [start, start + size - 1], side="right") - 1
            cuts = np.maximum(bounds[first:last + 1] - start, 0)
            total[first:last + 1] += np.add.reduceat(added, cuts, dtype=np.float64)
            count[first:last + 1] += np.add.reduceat(counted, cuts)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50)))


def _bags(texts: list[str], table: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, its distinct buckets and the share of each."""
    bags = []
    for text in texts:
        codes, _ = _padded([text], table)
        found = [buckets[whole] for buckets, whole in features(codes, len(codes) - 1)]
        ids, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint32), return_counts=True)
        bags.append((ids.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    return bags


def _passes(bags: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, known: int, seed: int
            ) -> Iterator[tuple[np.ndarray, float]]:
    """After each pass over the bags with Adagrad on shuffled batches, the weight of each row and the bias."""
    random = np.random.default_rng(seed)
    rows = random.normal(0, 0.01, (known, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    share = np.clip(wanted.mean() if len(wanted) else 0.0, 0.001, 0.999)
    bias = np.log(np.array([1 - share, share], dtype=np.float32))
    rows_seen, softmax_seen, bias_seen = (np.full(x.shape, 1e-6, np.float32) for x in (rows, softmax, bias))
    while True:
        order = random.permutation(len(bags))
        for batch in np.split(order, range(BATCH, len(order), BATCH)) if len(bags) else []:
            ids = np.concatenate([bags[i][0] for i in batch])
            shares = np.concatenate([bags[i][1] for i in batch]) * np.float32(GAIN)
            of = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            mean = np.stack([np.bincount(of, rows[ids, d] * shares, minlength=len(batch)) for d in range(DIMENSIONS)], 1)
            logits = mean @ softmax + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            chances[np.arange(len(batch)), wanted[batch].astype(int)] -= 1
            error = (chances / len(batch)).astype(np.float32)
            pull = error @ softmax.T
            for value, seen, step in ((softmax, softmax_seen, mean.T @ error), (bias, bias_seen, error.sum(0))):
                seen += step ** 2
                value -= RATE * step / np.sqrt(seen)
            step = np.stack([np.bincount(ids, pull[of, d] * shares, minlength=known) for d in range(DIMENSIONS)], 1)
            rows_seen += step ** 2
            rows -= RATE * step / np.sqrt(rows_seen)
        yield rows @ (softmax[:, 1] - softmax[:, 0]) * np.float32(GAIN), float(bias[1] - bias[0])


def best_cut(logits: np.ndarray, wanted: np.ndarray) -> float:
    """The logit from which on texts count as toxic so that precision and recall are best together (F1)."""
    order = np.argsort(-logits, kind="stable")
    ranked, right = logits[order], np.cumsum(wanted[order])
    f1 = 2 * right / (np.arange(1, len(order) + 1) + wanted.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0
    best = int(np.argmax(f1))
    return float(ranked[best:best + 2].mean())


def fit(texts: list[str], toxic: list[int], seed: int = 7) -> Model:
    """Train embeddings and softmax together for as long as it helps on texts held back.

    These also tell where the score must be 0.5.  The model is then trained on all texts.
    """
    bags, wanted = _bags(texts, letter_codes()), np.array(toxic, dtype=np.float32)
    met = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for ids, _ in bags:
        met[ids] += 1
    known = np.flatnonzero(met >= LEAST_TEXTS)
    row_of = np.full(len(met), -1, dtype=np.int32)
    row_of[known] = np.arange(len(known))
    bags = [(row_of[ids][row_of[ids] >= 0], shares[row_of[ids] >= 0]) for ids, shares in bags]
    held = np.zeros(len(bags), dtype=bool)
    random = np.random.default_rng(seed)
    for label in (0, 1):
        held[random.permutation(np.flatnonzero(wanted == label))[::HELD_BACK]] = True
    truth, least, passes, cut = wanted[held], np.inf, 1, 0.0
    if 0 < truth.sum() < len(truth) and not held.all():
        kept = [bag for bag, out in zip(bags, held) if not out]
        for n, (weights, bias) in enumerate(_passes(kept, wanted[~held], len(known), seed), 1):
            logits = np.array([weights[ids] @ shares for (ids, shares), out in zip(bags, held) if out]) + bias
            loss = np.logaddexp(0, np.where(truth == 1, -logits, logits)).mean()
            if loss < least - LEAST_FALL:
                least, passes, cut = loss, n, best_cut(logits, truth)
            elif (n - passes) * -(-len(kept) // BATCH) >= PATIENCE:
                break
    weights = np.zeros(len(met), dtype=np.float32)
    weights[known], bias = next(islice(_passes(bags, wanted, len(known), seed), passes - 1, None))
    return Model(weights, bias - cut)


def text_hash(text_column: str, seed: int):
    """Decides whether a text is in the sample; the same for equal texts, null being empty."""
    return F.xxhash64(F.coalesce(text_column, F.lit("")), F.lit(seed))


def draw_texts(rows: DataFrame) -> DataFrame:
    """The rows of about ``SAMPLE_TEXTS`` different values of ``drawn``, or all if there are fewer."""
    share = min(1.0, SAMPLE_TEXTS / max(1, rows.select("drawn").distinct().count()))
    return rows.filter(F.pmod("drawn", F.lit(1_000_000)) < int(share * 1_000_000))


def fit_on_sample(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", seed: int = 7) -> Model:
    """Fit on at most about ``SAMPLE_TEXTS`` labelled texts of up to ``SAMPLE_CHARACTERS`` characters.

    Rows without a label are left out.  Equal texts count once, with the label that most
    of them have, toxic in a tie.  Which are taken depends on their contents alone.
    """
    rows = labelled.select(F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("int").alias("toxic")
                           ).filter(f"toxic IN (0, 1) AND length(text) <= {SAMPLE_CHARACTERS}")
    taken = draw_texts(rows.withColumn("drawn", text_hash("text", seed))).groupBy("text").agg(
        (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))

    def train(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["text", "toxic"])
        model = fit(sample["text"].to_list(), sample["toxic"].to_list(), seed)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = taken.groupBy(F.lit("all").alias("part")).applyInPandas(train, "weights binary, bias double").first()
    if fitted is None:
        return fit([], [], seed)
    return Model(np.frombuffer(fitted["weights"], dtype=np.float32), fitted["bias"])


def score_texts(documents: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1; null and empty texts get the model's prior.

    A column already named like the score is replaced; all others are kept.
    """
    kept = documents.drop(score_column)
    at = kept.columns.index(text_column)
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, scorer = letter_codes(), sent.value
        for batch in batches:
            for row in range(0, batch.num_rows, 100):
                part = batch.slice(row, 100)
                scores = scorer.scores([t or "" for t in part.column(at).to_pylist()], table)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())],
                                                 names=[*part.schema.names, score_column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{schema}, `{score_column}` double")


def held_out(id_column: str = "doc_id"):
    """True for the fifth of the ids that no model may learn from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def training_rows(documents: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """A sample of ``(text, toxic)`` for ``fit_on_sample``, without the labels that are held out.

    Labels meet only the ids and hashes of the texts; the texts themselves are read again
    for the rows drawn, so however large the corpus is, no other text moves.  Each text
    comes once, with the label that most of its copies have.  A label that repeats an id
    counts once; ids that only one of the tables has are left out.
    """
    known = labels.filter(~held_out()).filter("toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    drawn = text_hash("text", seed).alias("drawn")
    short = documents.filter(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARACTERS)
    marked = cut_lineage(short.select("doc_id", drawn).join(known, "doc_id"))
    taken = draw_texts(marked).groupBy("drawn").agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    return (short.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), drawn)
            .join(F.broadcast(taken), ["doc_id", "drawn"]).dropDuplicates(["drawn"]).select("text", "toxic"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the documents whose labels were held out marked."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_on_sample(training_rows(documents, labels))
    return score_texts(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
