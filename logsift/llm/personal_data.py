"""Find personal data: exact patterns, and boosted trees for what they leave open.

Valid e-mail addresses, IP addresses, payment card and phone numbers are found by
pattern and check.  Wider patterns propose more spans, such as numbers grouped in
other ways or addresses that are spelt out.  Gradient-boosted trees judge those that
no exact pattern settles.  They learn from exact spans rewritten into the wider forms, in
their old surroundings, and from proposals that can't be personal data, such as dates or
card numbers with a wrong check digit.  What they accept is added above a threshold that
held the wanted precision on rows the trees hadn't seen.

All of it runs as Spark SQL expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.spans import spans
from logsift.session import cut_lineage, table_path

KINDS = ("email", "ip", "card", "phone")
# The possessive forms match what the plain ones would, but never try a run of characters twice:
# a match starts where such a run does, or where the match before ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Wider patterns: spelt-out addresses, and digits grouped in any usual way.
WIDE_EMAIL = (r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++[\x20]?(?:@|\(at\)|\[at\])[\x20]?"
              r"[\p{L}0-9-]++(?:[\x20]?(?:\.|\(dot\)|\[dot\])[\x20]?[\p{L}0-9-]++)++")
WIDE_NUMBER = r"[+(]{0,2}[0-9](?:[\x20().,/-]{0,3}[0-9]){6,}+"

PRECISION = 0.99
WORDS = {
    "says_mail": "mail|contact|write|@", "says_phone": "call|phone|tel|fax|mobil", "says_card": "card|visa|pay|account",
    "says_ip": r"\bip\b|host|server|addr"}
FEATURES = ["is_email", "is_ip", "is_card", "is_phone", "length", "digits", "groups", "longest", "dots", "hyphens", "blanks",
            "brackets", "commas", "checked", "letter_before", "letter_after", "line_start", *WORDS]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("[^0-9]"), F.lit(""))


def luhn(digits: Column) -> Column:
    """True if the check digit of a string of digits is right."""
    backwards = F.split(F.reverse(digits), "")
    doubled = lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int")
    return F.aggregate(F.transform(F.filter(backwards, lambda d: d != ""), doubled), F.lit(0), lambda a, x: a + x) % 10 == 0


def _small_parts(text: Column) -> Column:
    part = lambda p: F.regexp_replace(p, F.lit("^0+(?=[0-9])"), F.lit(""))
    return F.forall(F.split(text, "\\."), lambda p: (F.length(part(p)) <= 3) & (F.left(part(p), F.lit(3)).cast("int") <= 255))


def exact_spans(text: Column) -> dict[str, Column]:
    """Valid spans of each kind; a match that fails its check is dropped."""
    size = lambda s: F.length(_digits(s["text"]))
    return {
        "email": spans(text, EMAIL),
        "ip": F.filter(spans(text, IP), lambda s: _small_parts(s["text"])),
        "card": F.filter(spans(text, CARD), lambda s: size(s).between(13, 19) & luhn(_digits(s["text"]))),
        "phone": F.filter(spans(text, PHONE), lambda s: size(s).between(9, 15)),
    }


def _places(kind: str, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"),
                                                 s["end"].alias("end")))


def _written(places: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(places, lambda p: F.concat_ws(":", F.get(names, p["kind"]), p["start"], p["end"])), ",")


def _proposals(text: Column, exact: Column) -> Column:
    """Wider matches with their kind; ``known`` if an exact span of the kind lies in them, ``free`` if none overlaps."""
    number_kind = lambda t: (F.when(F.regexp_like(t, F.lit(r"^[0-9]+(\.[0-9]+){3}$")), 1)
                             .when(F.length(_digits(t)) >= 13, 2).otherwise(3))

    def judged(kind_of):
        def one(s: Column) -> Column:
            kind = kind_of(s["text"])
            inside = lambda e: (e["kind"] == kind) & (e["start"] >= s["start"]) & (e["end"] <= s["end"])
            apart = lambda e: (e["end"] <= s["start"]) | (e["start"] >= s["end"])
            return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"),
                            s["before"].alias("before"), s["after"].alias("after"),
                            F.exists(exact, inside).alias("known"), F.forall(exact, apart).alias("free"))
        return one
    return F.concat(F.transform(spans(text, WIDE_EMAIL), judged(lambda t: F.lit(0))),
                    F.transform(spans(text, WIDE_NUMBER), judged(number_kind)))


def _described(proposals: DataFrame) -> DataFrame:
    text, before, after = F.col("text"), F.lower("before"), F.col("after")
    count = lambda signs: F.length(text) - F.length(F.translate(text, signs, ""))
    groups = F.filter(F.split(text, "[^0-9]+"), lambda g: g != "")
    values = {
        **{f"is_{kind}": F.col("kind") == i for i, kind in enumerate(KINDS)},
        "length": F.length(text), "digits": F.length(_digits(text)), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "dots": count("."),
        "hyphens": count("-"), "blanks": count(" "), "brackets": count("()[]"), "commas": count(",/"),
        "checked": luhn(_digits(text)), "letter_before": F.regexp_like(before, F.lit(r"[\p{L}0-9]$")),
        "letter_after": F.regexp_like(after, F.lit(r"^[\p{L}0-9]")), "line_start": F.regexp_like(before, F.lit(r"(^|\n)$")),
        **{name: F.regexp_like(before, F.lit(words)) for name, words in WORDS.items()},
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        proposals.withColumns({name: value.cast("double") for name, value in values.items()})).drop(*FEATURES)


def _rewritten(kind: Column, text: Column) -> Column:
    """An exact span as people write it to be read by people: signs spelt out, digits grouped otherwise, no plus."""
    spelt = lambda at, dot: F.replace(F.replace(text, F.lit("@"), F.lit(at)), F.lit("."), F.lit(dot))
    grouped = lambda size, mark: F.regexp_replace(_digits(text), F.lit(rf"([0-9]{{{size}}})(?=[0-9])"), F.lit(f"$1{mark}"))
    way = F.crc32(text) % 3
    return F.when(kind == 0, F.when(way == 0, spelt(" (at) ", " (dot) ")).when(way == 1, spelt("[at]", "[dot]"))
                  .otherwise(spelt(" @ ", "."))).otherwise(
        F.when(way == 0, grouped(3, " ")).when(way == 1, grouped(4, ".")).otherwise(
            F.trim(F.translate(F.regexp_replace(text, F.lit("^[+]"), F.lit("")), "-", "/"))))


def _refuted(kind: Column, text: Column) -> Column:
    """True for proposals that can't be what their kind says: wrong check digits, dates, versions, amounts, short numbers."""
    digits, is_like = _digits(text), lambda pattern: F.regexp_like(text, F.lit(pattern))
    other = is_like(r"^[(]?(19|20)[0-9]{2}[-/. ]+[01]?[0-9][-/. ]+[0-3]?[0-9]\b") | is_like(r"^[0-9]{1,3}([,.][0-9]{3})+$")
    return (F.when(kind == 0, is_like(r"[.)\]][\x20]?[0-9]+$")).when(kind == 1, F.lit(True))
            .when(kind == 2, ~luhn(digits) | (F.length(digits) > 19) | other)
            .otherwise((F.length(digits) < 9) | other | is_like(r"^[0-9]+([.][0-9]+){2,}$") | is_like("^[0-9]+$")))


def _accepted(proposals: DataFrame, seed: int) -> DataFrame:
    """Free proposals that the trees take for personal data.

    The trees are fitted on all labelled spans but those of a quarter of the documents, and the
    threshold is set on all of that quarter.
    """
    none = proposals.limit(0)
    kind, text = F.col("kind"), F.col("text")
    positive = proposals.filter("known AND kind != 1").withColumn("text", _rewritten(kind, text)).withColumn("label", F.lit(1.0))
    labelled = positive.unionByName(proposals.filter(F.col("free") & _refuted(kind, text)).withColumn("label", F.lit(0.0)))
    spans_known = cut_lineage(_described(labelled).select(
        "features", "label", (F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(4)) == 0).alias("held")))
    if spans_known.filter("NOT held").select("label").distinct().count() < 2:
        return none
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=seed).fit(spans_known.filter("NOT held"))
    chance = F.round(vector_to_array("probability")[1], 2)
    steps = (trees.transform(spans_known.filter("held")).groupBy(chance.alias("chance"))
             .agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("chance")).collect())
    right = n = 0
    threshold = None
    for step in steps:  # at most 101 rows
        right, n = right + step["right"], n + step["n"]
        if right >= PRECISION * n and step["chance"] >= 0.5:
            threshold = step["chance"]
    if threshold is None:
        return none
    return trees.transform(_described(proposals.filter(F.col("free") & ~_refuted(kind, text)))).filter(chance >= threshold).select(proposals.columns)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 3) -> DataFrame:
    """``(id, n_email, n_ip, n_card, n_phone, base_spans, spans)`` per document.

    Counts and ``base_spans`` hold what the exact patterns find; ``spans`` adds what
    the trees accept.  Spans are written ``kind:start:end``, by kind, then place, joined
    by commas.  Null and empty texts have none.  Ids are unique; rows that repeat one
    share the spans added to it.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    exact = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    for kind, found in exact_spans(F.col("text")).items():
        exact = exact.withColumn(kind, _places(kind, found))
    exact = exact.withColumn("exact", F.concat(*KINDS))
    read = cut_lineage(exact.select("id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], "exact",
                                    _proposals(F.col("text"), F.col("exact")).alias("proposals")))
    added = (_accepted(read.select("id", F.inline("proposals")), seed)
             .groupBy("id").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))
    both = F.concat("exact", F.coalesce("added", F.array().cast("array<struct<kind: int, start: int, end: int>>")))
    return read.join(added, "id", "left").select(
        F.col("id").alias(id_column), *[f"n_{k}" for k in KINDS], _written(F.col("exact")).alias("base_spans"),
        _written(F.array_sort(both)).alias("spans"))


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in all documents, with a digest of the exactly matched spans."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
