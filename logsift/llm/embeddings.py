"""Near-duplicate embeddings by product quantisation with an exact check.

Distinct vectors are scaled to length one and put into the inverted list of their
nearest coarse centroid; what is left is coded in subspaces.  A vector asks all
lists that can hold a partner: two vectors whose cosine reaches the limit are at
most ``reach`` apart, so a partner in another list lies beyond the plane between
the two centroids, and a plane further away than ``reach`` rules the list out.
Within a list, distances to the codes come from a lookup table; the coding error
of each vector is known, so no partner is lost there either.  What remains is
confirmed by cosine in double precision.

The quantiser is fitted on a bounded sample, which affects speed but not results.
A task returns sums and a spanning forest for its block, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.session import cut_lineage, table_path

SAMPLE_VECTORS, MOST_LISTS = 16_384, 1024
SUBSPACES, CODES, ROUNDS = 8, 64, 6
# Vectors of a list, or asking it, that one task compares.
BLOCK = 4096
_SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling by the largest part first keeps squares of huge and tiny parts in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def _centres(points: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    centres = points[random.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(ROUNDS):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


@dataclass
class Quantiser:
    """Coarse centroids, and for each subspace the codewords of what they leave."""

    coarse: np.ndarray
    words: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 5) -> Quantiser:
        random = np.random.default_rng(seed)
        coarse = _centres(sample, lists, random)
        rest = sample - coarse[_squares(sample, coarse).argmin(1)]
        parts = [p for p in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(p)]
        return cls(coarse, [_centres(rest[:, p], CODES, random) for p in parts], parts)

    def code(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each coded vector is from the true one."""
        rest = vectors - self.coarse[own]
        codes = np.stack([_squares(rest[:, p], w).argmin(1) for p, w in zip(self.parts, self.words)], 1)
        coded = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], 1)
        return codes, np.linalg.norm(rest - coded, axis=1)

    def asked(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Own list of each vector, and all lists up to it that can hold a partner."""
        squares = _squares(vectors, self.coarse)
        own = squares.argmin(1)
        between = np.sqrt(_squares(self.coarse, self.coarse))[own]
        near = squares - squares[np.arange(len(own)), own][:, None] <= 2 * reach * between + _SLACK
        near &= np.arange(len(self.coarse))[None, :] <= own[:, None]
        return own, [np.flatnonzero(row) for row in near]


def _stack(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, values in enumerate(column):
        out[i, :len(values)] = values
    return out


def _assign(model, width: int, reach: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own, lists = model.value.asked(_unit(_stack(batch["vector"], width)), reach)
                yield batch.assign(own=own.astype("int32"), lists=[x.astype("int32") for x in lists])
    return run


def _compare(model, width: int, cosine: float, reach: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        held, asking = block[~block["asks"]], block[block["asks"]]
        out = pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")})
        if held.empty or asking.empty:
            return out
        here = int(block["list"].iloc[0])
        stored, asked = _unit(_stack(held["vector"], width)), _unit(_stack(asking["vector"], width))
        codes, errors = model.value.code(stored, np.full(len(stored), here))
        ids = np.concatenate([held["id"].to_numpy(), asking["id"].to_numpy()])
        copies = np.concatenate([held["copies"].to_numpy(), asking["copies"].to_numpy()])
        inside = asking["own"].to_numpy() == here
        links = np.zeros(len(ids), dtype=np.int64)
        _, root = np.unique(ids, return_inverse=True)
        start, size = 0, 1
        while start < len(asked):
            part = np.arange(start, min(start + size, len(asked)))
            start, size = start + size, min(2 * size, 256)
            rest = asked[part] - model.value.coarse[here]
            far = np.zeros((len(part), len(stored)))
            for i, (dims, words) in enumerate(zip(model.value.parts, model.value.words)):
                far += _squares(rest[:, dims], words)[:, codes[:, i]]
            close = np.sqrt(far) <= reach + errors[None, :] + _SLACK
            # Within a list each pair is met from both sides; it counts from the larger id.
            close &= ~inside[part][:, None] | (ids[None, :len(stored)] < ids[len(stored) + part][:, None])
            x, y = np.nonzero(close)
            same = np.einsum("ij,ij->i", asked[part[x]], stored[y]) >= cosine
            x, y = part[x[same]] + len(stored), y[same]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            apart = root[x] != root[y]
            while apart.any():
                x, y = x[apart], y[apart]
                merged = np.unique(np.stack([np.maximum(root[x], root[y]), np.minimum(root[x], root[y])], 1), axis=0)
                high, first = np.unique(merged[:, 0], return_index=True)
                into = np.arange(root.max() + 1)
                into[high] = merged[first, 1]
                while not np.array_equal(into, into[into]):
                    into = into[into]
                root = into[root]
                apart = root[x] != root[y]
        met = np.flatnonzero(links)
        least = pd.Series(ids[met]).groupby(root[met]).transform("min").to_numpy()
        return pd.DataFrame({"a": ids[met], "b": least, "n": links[met]})
    return run


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 group_column: str = "label", cosine: float = 0.93) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row.

    Rows are compared if their groups are equal and not null and their vectors are
    equally long.  Vectors that are null, empty, zero or hold null or non-finite
    parts link with nothing.  ``n_links`` counts all rows linked directly, copies
    included; ``component_id`` is the smallest id reachable.  Ids are unique integers.
    """
    reach = math.sqrt(2 - 2 * cosine)
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(group_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
             & F.exists("vector", lambda x: x != 0))
    kinds = cut_lineage(rows.filter(sound).groupBy("label", "vector")
                        .agg(F.min("id").alias("kind"), F.count("*").alias("copies")))
    counted = kinds.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not counted[0]:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    total, width = counted
    share = int(min(1.0, SAMPLE_VECTORS / total) * 1_000_000)
    sample = kinds.filter(F.pmod(F.xxhash64("kind"), F.lit(1_000_000)) < share).select("kind", "vector").toPandas()
    if sample.empty:
        sample = kinds.limit(1).toPandas()
    lists = min(MOST_LISTS, max(1, round(math.sqrt(total) / 16)))
    model = spark.sparkContext.broadcast(
        Quantiser.fit(_unit(_stack(sample.sort_values("kind")["vector"], width)), lists))

    kind_type = dict(kinds.dtypes)
    placed = cut_lineage(kinds.select("label", F.col("kind").alias("id"), "copies", "vector").mapInPandas(
        _assign(model, width, reach),
        f"label {kind_type['label']}, id long, copies long, vector {kind_type['vector']}, own int, lists array<int>"))
    place = ["label", "length", "list"]
    placed = placed.withColumn("length", F.size("vector"))
    asks = placed.withColumn("list", F.explode("lists")).drop("lists")
    holds = placed.withColumn("list", F.col("own")).drop("lists")
    blocks = lambda frame, name: frame.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(holds, "held_blocks").join(blocks(asks, "ask_blocks"), place)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    both = (holds.join(sizes, place).withColumn("asks", F.lit(False))
            .withColumn("held_block", own("held_blocks")).withColumn("ask_block", every("ask_blocks"))
            .unionByName(asks.join(sizes, place).withColumn("asks", F.lit(True))
                         .withColumn("held_block", every("held_blocks")).withColumn("ask_block", own("ask_blocks"))))
    found = cut_lineage(both.groupBy(*place, "held_block", "ask_block").applyInPandas(
        _compare(model, width, cosine, reach), "a long, b long, n long"))
    links = found.groupBy(F.col("a").alias("kind")).agg(F.sum("n").alias("n"))
    components = connected_components(found, "a", "b").withColumnRenamed("id", "kind")
    known = kinds.join(links, "kind", "left").join(components, "kind", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "kind").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_duplicates(spark, data_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way within a label."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
