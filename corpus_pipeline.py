"""Prepare a corpus for training: filter, deduplicate, mask, mix and tokenise documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import bpe, minhash, mixing, secrets, toxicity
from logsift.session import ScratchTable, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones doesn't call toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.fit_on_sample(toxicity.training_rows(docs, labels))
    return toxicity.score_texts(docs, model, score_column="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    dropped = minhash.near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` brought up to date."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = bpe.encode(docs.select("doc_id", "source", "text"), vocabulary).drop("text")
    return bpe.decode(ids, vocabulary).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last result.

    What a stage wrote is dropped once the next one is done with it.
    """
    docs, before = spark.read.parquet(table_path(data_dir, "documents")), None
    for name, stage in STAGES:
        written = ScratchTable(stage(spark, docs, data_dir), f"corpus-{name}")
        if before:
            before.drop()
        docs, before = written.read(), written
    return docs
