"""Parsed-entry JSON Lines: typed fields, quarantine and timestamp tagging.

Each line is parsed once with ``try_parse_json`` into a VARIANT; a line that
is empty, cut off, followed by other text or not a JSON object is quarantined.  Field types are read
from the variant (``schema_of_variant``), so a number is never mistaken for
text and ``5.0`` is not an integer.  Escaped and literal non-ASCII read the
same.  Rewriting a record goes through ``map<string, variant>``, which keeps
nested objects, arrays and JSON nulls as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.timestamps import parse_iso8601

ENTRY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

TEXT_FIELDS = ("template_id", "template", "device_id", "sample_first")
SUSPICIOUS_CUTOFF = "1990-01-01T00:00:00Z"
EPOCH_TEXT = "1970-01-01T00:00:00Z"
# Seconds since 1970 of the first and last instant with a four-digit year.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def read_entry_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENTRY_SCHEMA).parquet(path)


def read_entry_text(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines files as (line_no, body); line numbers count from 1 per file."""
    lines = spark.read.text(path).withColumn("_file", F.input_file_name())
    w = Window.partitionBy("_file").orderBy(F.monotonically_increasing_id())
    return lines.select(F.row_number().over(w).cast("long").alias("line_no"),
                        F.col("value").alias("body"))


def with_parsed(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (VARIANT object or NULL) and ``_valid`` (a complete JSON object).

    An object may repeat a name, in which case the last value counts; Spark has a
    session setting for this, which is turned on.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows a complete value.  As the first item of an array that ends
    # in a marker, the line must be one whole value for the marker to come second.  The line's own
    # digest serves as marker, as no line can hold that.
    end = F.md5(F.col(body))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), end, F.lit('"]')))
    parsed = lines.withColumn("_pair", pair).withColumn("_v", F.variant_get("_pair", "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    second = F.variant_get("_pair", "$[1]", "variant")
    whole = F.coalesce((F.schema_of_variant(second) == "STRING")
                       & (F.try_variant_get("_pair", "$[1]", "string") == end), F.lit(False))
    alone = F.variant_get("_pair", "$[2]", "variant").isNull()
    return parsed.withColumn("_valid", is_object & whole & alone).drop("_pair")


def text_field(v: Column, field: str) -> Column:
    """The field when it is JSON text, else NULL (absent, null or another type)."""
    item = F.variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.variant_get(v, f"$.{field}", "string"))


def integer_field(v: Column, field: str) -> Column:
    """The field when it is a JSON integer within BIGINT range, else NULL."""
    item = F.variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(item) == "BIGINT", F.variant_get(v, f"$.{field}", "bigint"))


def time_field(v: Column, field: str = "timestamp") -> Column:
    """Text parsed as ISO-8601, an integer as seconds since 1970 UTC, else NULL.

    Seconds outside the years 1 to 9999 are NULL.
    """
    item = F.variant_get(v, f"$.{field}", "variant")
    kind = F.schema_of_variant(item)
    as_text = F.when(kind == "STRING", F.variant_get(v, f"$.{field}", "string"))
    as_int = F.when(kind == "BIGINT", F.variant_get(v, f"$.{field}", "bigint"))
    in_range = F.when(as_int.between(FIRST_SECOND, LAST_SECOND), as_int)
    return F.coalesce(parse_iso8601(as_text), F.timestamp_seconds(in_range))


def typed_entries(lines: DataFrame, with_tags: bool = True) -> DataFrame:
    """Valid lines as typed entries; see ``quarantined`` for the rest."""
    parsed = with_parsed(lines).where(F.col("_valid"))
    v = F.col("_v")
    cols = [F.col("line_no"),
            text_field(v, "template_id").alias("template_id"),
            text_field(v, "template").alias("template"),
            integer_field(v, "cluster_size").alias("cluster_size"),
            time_field(v).alias("ts"),
            text_field(v, "device_id").alias("device_id"),
            text_field(v, "sample_first").alias("sample_first")]
    if with_tags:
        tags = F.schema_of_variant(F.variant_get(v, "$.tags", "variant"))
        cols.append(F.coalesce(tags.startswith("ARRAY"), F.lit(False)).alias("has_tags"))
    return parsed.select(*cols)


def quarantined(lines: DataFrame) -> DataFrame:
    """Empty or malformed lines with their number and raw text."""
    return (with_parsed(lines).where(~F.col("_valid"))
            .select("line_no", F.col("body").alias("raw")))


def tag_suspicious(lines: DataFrame, cutoff: str = SUSPICIOUS_CUTOFF,
                   replacement: str = EPOCH_TEXT) -> DataFrame:
    """Rewrite valid entries: a text time before ``cutoff`` becomes ``replacement``.

    ``suspicious`` is set on every object (true only for rewritten times);
    all other fields keep their values, nesting, arrays and JSON nulls.
    Output: line_no, suspicious, timestamp (as text, NULL if absent) and the
    rewritten object as JSON text in ``record``.
    """
    parsed = with_parsed(lines).where(F.col("_valid"))
    v = F.col("_v")
    item = F.variant_get(v, "$.timestamp", "variant")
    as_text = F.when(F.schema_of_variant(item) == "STRING", F.variant_get(v, "$.timestamp", "string"))
    parsed_ts = parse_iso8601(as_text)
    suspicious = F.coalesce(parsed_ts < F.lit(cutoff).cast("timestamp"), F.lit(False))
    fields = F.col("_v").cast("map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: ~k.isin("timestamp", "suspicious"))
    new_time = F.when(F.col("_suspicious"), F.lit(replacement).cast("variant")).otherwise(
        F.col("_v_ts"))
    extra = F.when(F.col("_v_ts").isNotNull() | F.col("_suspicious"),
                   F.map_from_arrays(F.array(F.lit("timestamp"), F.lit("suspicious")),
                                     F.array(new_time, F.col("_suspicious").cast("variant")))
                   ).otherwise(F.map_from_arrays(F.array(F.lit("suspicious")),
                                                 F.array(F.col("_suspicious").cast("variant"))))
    staged = (parsed.withColumn("_suspicious", suspicious)
                    .withColumn("_v_ts", F.variant_get(v, "$.timestamp", "variant")))
    out = staged.select(
        "line_no", F.col("_suspicious").alias("suspicious"),
        F.when(F.col("_suspicious"), F.lit(replacement))
         .otherwise(F.when(F.col("_v_ts").isNotNull() & ~F.is_variant_null(F.col("_v_ts")),
                           F.coalesce(F.variant_get(v, "$.timestamp", "string"),
                                      F.to_json(F.col("_v_ts"))))).alias("timestamp"),
        F.to_json(F.map_concat(kept, extra)).alias("record"))
    return out
