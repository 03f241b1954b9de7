"""Search hits: the nested document schema, readers and the flat projection.

A hit is one exported search result: ``_id``, ``_index`` and the nested
``_source`` document.  Readers always apply the explicit schema below, never
inference, so a missing leaf is a typed NULL and a scan prunes nested fields
it does not need.

Hits are identified by ``hit_key = _index || '/' || _id``; rows with the same
key are copies of one hit and are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METADATA_SCHEMA = T.StructType([
    T.StructField("template", T.StringType()),
    T.StructField("sample_first", T.StringType()),
    T.StructField("sample_last", T.StringType()),
    T.StructField("tpl_hash", T.StringType()),
    T.StructField("cluster_size", T.LongType()),
    T.StructField("tpl_count", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

FEATURES_SCHEMA = T.StructType([
    T.StructField("tpl_hash", T.StringType()),
    T.StructField("tpl_text", T.StringType()),
    T.StructField("tpl_len", T.LongType()),
    T.StructField("var_cnt", T.LongType()),
    T.StructField("tpl_complexity", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("msg_len", T.LongType()),
    T.StructField("word_count", T.LongType()),
    T.StructField("is_dynamic", T.BooleanType()),
    T.StructField("has_numbers", T.BooleanType()),
])

SOURCE_SCHEMA = T.StructType([
    T.StructField("@timestamp", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("metadata", METADATA_SCHEMA),
    T.StructField("features", FEATURES_SCHEMA),
])

HIT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("_index", T.StringType()),
    T.StructField("_source", SOURCE_SCHEMA),
])

# One exported search response: {"took", "hits": {"total": {"value"}, "hits": [...]}}.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("took", T.LongType()),
    T.StructField("hits", T.StructType([
        T.StructField("total", T.StructType([T.StructField("value", T.LongType())])),
        T.StructField("hits", T.ArrayType(T.StructType([
            T.StructField("_index", T.StringType()),
            T.StructField("_id", T.StringType()),
            T.StructField("_score", T.DoubleType()),
            T.StructField("_source", SOURCE_SCHEMA),
        ]))),
    ])),
])

# Flat column name -> path in the hit, in output order.
FLAT_COLUMNS: dict[str, str] = {
    "_id": "_id",
    "_index": "_index",
    "ts_raw": "_source.`@timestamp`",
    "message": "_source.message",
    "doc_id": "_source.doc_id",
    "template": "_source.metadata.template",
    "sample_first": "_source.metadata.sample_first",
    "sample_last": "_source.metadata.sample_last",
    "meta_tpl_hash": "_source.metadata.tpl_hash",
    "cluster_size": "_source.metadata.cluster_size",
    "tpl_count": "_source.metadata.tpl_count",
    "device_id": "_source.metadata.device_id",
    "source_file": "_source.metadata.source_file",
    "feat_tpl_hash": "_source.features.tpl_hash",
    "tpl_text": "_source.features.tpl_text",
    "tpl_len": "_source.features.tpl_len",
    "var_cnt": "_source.features.var_cnt",
    "tpl_complexity": "_source.features.tpl_complexity",
    "hour_raw": "_source.features.hour",
    "msg_len": "_source.features.msg_len",
    "word_count": "_source.features.word_count",
    "is_dynamic": "_source.features.is_dynamic",
    "has_numbers": "_source.features.has_numbers",
}


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read hits stored as Parquet with the explicit nested schema."""
    return spark.read.schema(HIT_SCHEMA).parquet(path)


def read_search_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read exported search responses (one JSON object per line).

    Each response holds a page of hits; the result has one row per element
    of ``hits.hits`` with ``_id``, ``_index`` and ``_source``.
    """
    responses = spark.read.schema(RESPONSE_SCHEMA).option("mode", "PERMISSIVE").json(path)
    page = responses.select(F.explode("hits.hits").alias("hit"))
    return page.select("hit._id", "hit._index", "hit._source")


def hit_key(index: Column | str = "_index", id_: Column | str = "_id") -> Column:
    i = F.col(index) if isinstance(index, str) else index
    d = F.col(id_) if isinstance(id_, str) else id_
    return F.concat(i, F.lit("/"), d)


def flatten_hits(hits: DataFrame) -> DataFrame:
    """Flatten nested hits to one column per leaf, keyed by ``hit_key``.

    A NULL ``_source``, ``metadata`` or ``features`` struct gives NULL leaves.
    Column pruning reaches the Parquet scan, so unused leaves are never read.
    """
    cols = [hit_key().alias("hit_key")]
    cols += [F.col(path).alias(name) for name, path in FLAT_COLUMNS.items()]
    return hits.select(*cols)


def distinct_hits(flat: DataFrame) -> DataFrame:
    """One row per ``hit_key``; copies of a hit are identical, so any row serves.

    Deduplication is an aggregate on the key: partial aggregation removes
    copies before the shuffle, and Catalyst prunes the columns no later step
    reads, so the shuffle only carries what the query needs.
    """
    return flat.dropDuplicates(["hit_key"])


def dotted_name(path: str) -> str:
    """The dotted column name of a document leaf, e.g. 'metadata.template'."""
    return path.replace("_source.", "").replace("`", "")


def to_dotted(flat: DataFrame) -> DataFrame:
    """Rename flat columns to the dotted names of the nested document."""
    names = {name: dotted_name(path) for name, path in FLAT_COLUMNS.items()}
    return flat.select(*[F.col(c).alias(names.get(c, c)) for c in flat.columns])


def from_dotted(df: DataFrame) -> DataFrame:
    """Inverse of ``to_dotted``; dotted names need backticks in Spark."""
    names = {dotted_name(path): name for name, path in FLAT_COLUMNS.items()}
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns])


def dotted_csv_schema() -> T.StructType:
    """All-text schema for a flat CSV export with dotted header names."""
    fields = [T.StructField("hit_key", T.StringType())]
    fields += [T.StructField(dotted_name(p), T.StringType()) for p in FLAT_COLUMNS.values()]
    return T.StructType(fields)


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths to every non-struct field, depth first in schema order.

    Arrays and maps are leaves (kept whole); a struct without fields has no
    leaves and so disappears.
    """
    paths: list[tuple[str, ...]] = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            paths += leaf_paths(f.dataType, prefix + (f.name,))
        else:
            paths.append(prefix + (f.name,))
    return paths


def flatten_struct(df: DataFrame, sep: str = ".", drop_prefix: str | None = None) -> DataFrame:
    """One column per leaf of ``df``'s nested schema, named by its path joined with ``sep``.

    A leading path element equal to ``drop_prefix`` is left out of the name
    (e.g. ``_source``).  When two paths give the same name the later one in
    schema order wins.  A NULL parent struct gives NULL leaves.  This is a
    single projection, so unread leaves are pruned from the scan.
    """
    by_name: dict[str, tuple[str, ...]] = {}
    for path in leaf_paths(df.schema):
        shown = path[1:] if drop_prefix is not None and len(path) > 1 and path[0] == drop_prefix \
            else path
        name = sep.join(shown)
        by_name.pop(name, None)
        by_name[name] = path
    cols = []
    for name, path in by_name.items():
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(name))
    return df.select(*cols)
