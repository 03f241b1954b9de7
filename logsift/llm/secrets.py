"""Find credentials in texts: candidate strings, sorted out by a random forest.

Candidates are strings in a published form of credentials, values of any make that
are assigned to a credential's name, and long unbroken strings that hold letters and
digits.  Published forms are secrets as they stand.  Most others
are none: addresses, paths, ids, joined words, values that only look assigned.  A random forest tells them apart by
length, by how often the kind of character changes, by the share covered by dictionary
words, by path signs and by the words around.  It learns from labelled findings:
strings, with their surroundings, marked as secret or not.

All of it runs as Spark SQL expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.spans import spans
from logsift.session import cut_lineage, table_path

# Published forms of credentials, and names to which credentials are assigned, up to where the value begins.
FORMS = (r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}"
         r"|sk_live_[A-Za-z0-9]{16,}+)(?![A-Za-z0-9_])")
NAME = (r"(?i:token|secret|passw(?:or)?d|pwd|api_?key|access_?key|credentials?|auth(?:orization)?)"
        r"(?!_(?i:count|type|name|length|limit|size|url|file|path))(?i:_?id|_[a-z0-9_]{0,20})?")
ASSIGNS = r"[\"'`]?\s{0,3}[:=]{1,2}>?\s{0,3}(?i:(?:bearer|basic)\s)?[\"'`]?"
ASSIGNED = NAME + ASSIGNS + "$"
# An assigned value goes on to the closing quote or, without quotes, to a blank or a sign that ends values; what is
# called or indexed is code.  Values under four characters protect nothing.
VALUE = (r"(?:(?<=[\"'`])[^\"'`\r\n]{4,}+(?=[\"'`])"
         r"|(?!(?i:bearer|basic|true|false|null|none)\b)[^\s\"'`,;<>(){}\[\]&]{4,}+(?![(\[]))")
# A long string ends where a name would, at ":" or "=", so that a value stands alone, and before a published form.
LONG = (rf"(?<![A-Za-z0-9+/_.@-])(?![A-Za-z0-9+/_.@-]{{0,60}}{NAME}[\"'`]?\s{{0,3}}[:=])"
        rf"(?:(?!(?<![A-Za-z0-9]){FORMS})[A-Za-z0-9+/_.@-]){{16,}}+"
        r"(?:={1,2}+(?![^\s,;)}\]])(?!\s{0,3}[\"'`]))?+")
CANDIDATE = rf"(?<![A-Za-z0-9]){FORMS}|(?<=[:=>\s\"'`])(?<=[:=]>?\s{{0,3}}(?i:bearer\s|basic\s)?[\"'`]?)(?<={NAME}{ASSIGNS}){VALUE}|{LONG}"
ORDINARY = r"^@|@[A-Za-z0-9-]+\.|^([a-z]+:)?//|\.(com|org|net|html?|js|css|png|jpg)\b"
NUMBER = "^[0-9.:/+-]+$"
# Common words and parts of words; a candidate made of these is no random string.
DICTIONARY = ("the and ing ion ent that with from this ver der ein sch ich les des que con est para http www com org "
              "example test user name file page index image html data time date version release build license").split()
SAMPLE_FINDINGS = 20_000
MASK = "[secret]"

FEATURES = ["length", "changes", "digits", "capitals", "distinct", "hexadecimal", "dictionary", "slashes", "dots", "signs",
            "quoted", "after_equals", "named"]


def candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, start, end, text, before, after)`` for each string in the whole texts that may be a secret."""
    mixed = lambda s: F.regexp_like(s["text"], F.lit("[0-9]")) & F.regexp_like(s["text"], F.lit("[A-Za-z]"))
    assigned = lambda s: F.regexp_like(s["before"], F.lit(ASSIGNED))
    return documents.select(F.col(id_column).alias("id"),
                            F.inline(F.filter(spans(F.col(text_column), CANDIDATE), lambda s: mixed(s) | assigned(s))))


def published_form() -> Column:
    return F.regexp_like("text", F.lit(f"^{FORMS}$"))


def plain_secret() -> Column:
    """True for published forms, and for assigned values that aren't ordinary words, names or addresses.

    A value without a digit is plain if it is quoted or ends its line, as no sentence goes on after it.
    """
    is_like = lambda column, pattern: F.regexp_like(column, F.lit(pattern))
    number = is_like("text", NUMBER) & ~is_like("before", r"(?i)(passw(or)?d|pwd)[^:=]*[:=]+\s*[\"'`]?$")
    closed = is_like("before", "[\"'`]$") | is_like("after", r"^\s*([\r\n]|$)")
    value = (is_like("text", "[0-9]") | closed) & ~number & ~is_like("text", ORDINARY) & ~is_like("text", f"^[a-zA-Z_.]*{NAME}$")
    return published_form() | (is_like("before", ASSIGNED) & value)


def clear_findings(found: DataFrame) -> DataFrame:
    """Candidates whose ``label`` (1 secret, 0 not) is plain from their form or the name they are assigned to."""
    ordinary = F.regexp_like("text", F.lit(f"{ORDINARY}|{NUMBER}")) & ~F.regexp_like("before", F.lit(ASSIGNED))
    return found.withColumn("label", F.when(plain_secret(), 1.0).when(ordinary, 0.0)).filter("label IS NOT NULL")


def _described(found: DataFrame) -> DataFrame:
    text = F.col("text")
    without = lambda pattern: F.length(F.regexp_replace(text, F.lit(pattern), F.lit("")))
    share = lambda left: 1 - left / F.length(text)
    changes = F.regexp_count(text, F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    values: dict[str, Column] = {
        "length": F.length(text), "changes": changes / F.length(text), "digits": share(without("[0-9]")),
        "capitals": share(without("[A-Z]")), "distinct": F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
        "hexadecimal": F.regexp_like(text, F.lit("^[0-9a-fA-F]+$")), "dictionary": share(without("(?i)" + "|".join(DICTIONARY))),
        "slashes": share(without("/")), "dots": share(without("\\.")), "signs": share(without("[^A-Za-z0-9]")),
        "quoted": F.regexp_like("before", F.lit("[\"'`]$")), "after_equals": F.regexp_like("before", F.lit("[:=]\\s*[\"'`]?$")),
        "named": F.regexp_like("before", F.lit("(?i)token|secret|passw|pwd|key|credential|auth")),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        found.withColumns({name: value.cast("double") for name, value in values.items()})).drop(*FEATURES)


def draw_findings(labelled: DataFrame, seed: int) -> DataFrame:
    """At most about ``SAMPLE_FINDINGS`` different findings: half of them secrets, half not, or all there are of a kind."""
    known = cut_lineage(labelled.select("text", "before", "label").distinct())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rate = {k: int(min(1.0, SAMPLE_FINDINGS / 2 / n) * 1_000_000) for k, n in counts.items()}
    drawn = F.pmod(F.xxhash64("text", "before", F.lit(seed)), F.lit(1_000_000))
    return known.filter(drawn < F.when(F.col("label") == 1, rate.get(1.0, 0)).otherwise(rate.get(0.0, 0)))


def find_secrets(found: DataFrame, labelled: DataFrame, threshold: float = 0.5, seed: int = 11) -> DataFrame:
    """The candidates in a published form and those that the forest takes for secrets, with their ``chance``.

    ``labelled`` has the columns of ``candidates`` and ``label``; about
    ``SAMPLE_FINDINGS`` of its rows are used, equal ones once.  If all have the same label there is
    nothing to tell apart, and plain secrets are returned with chance 1.
    """
    sample = cut_lineage(draw_findings(labelled, seed))
    classes = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(classes) < 2:
        return found.withColumn("chance", F.lit(1.0)).filter(plain_secret())
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed).fit(_described(sample).select("features", "label"))
    scored = forest.transform(_described(found)).withColumn(
        "chance", F.when(published_form(), 1.0).otherwise(vector_to_array("probability")[1]))
    return scored.filter(F.col("chance") >= threshold).select(*found.columns, "chance")


def secrets_by_document(documents: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``(id, secrets)`` for documents with secrets: an array of ``start``, ``end``, ``text`` and ``chance`` by place.

    Without labelled findings the forest learns from those candidates that are clear.
    Null and empty texts have no candidates; rows that repeat an id share one entry.
    """
    found = cut_lineage(candidates(documents, id_column, text_column))
    kept = find_secrets(found, clear_findings(found) if labelled is None else labelled)
    return kept.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "text", "chance"))).alias("secrets"))


def mask_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each secret in their texts replaced by ``[secret]``; all columns and rows are kept.

    Long secrets are replaced wherever they occur, short ones in their place only, as they may be words.
    """
    secrets = secrets_by_document(documents, id_column=id_column, text_column=text_column).withColumnsRenamed(
        {"id": "_secret_id", "secrets": "_secrets"})
    in_place = F.aggregate(F.reverse("_secrets"), F.col(text_column), lambda t, s: F.concat(
        F.left(t, s["start"]), F.lit(MASK), F.substring(t, s["end"] + 1, F.length(t))))
    masked = F.aggregate(F.filter("_secrets", lambda s: F.length(s["text"]) >= 16), in_place,
                         lambda t, s: F.replace(t, s["text"], F.lit(MASK)))
    return (documents.join(secrets, documents[id_column] == secrets["_secret_id"], "left")
            .withColumn(text_column, F.when(F.col("_secrets").isNull(), F.col(text_column)).otherwise(masked))
            .drop("_secret_id", "_secrets"))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Every document with the number of secrets in it and where they are, as ``start:end`` joined by commas."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    secrets = secrets_by_document(documents)
    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
    return documents.select("doc_id").join(secrets, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", F.coalesce(F.size("secrets"), F.lit(0)).cast("long").alias("n_secrets"),
        F.coalesce(places, F.lit("")).alias("spans"))
