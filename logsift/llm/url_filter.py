"""Block or allow URLs by listed rules and by rules mined from what those decide.

A listed rule names a host and a path, such as ``example.com/de/``; it fits the
host with all its subdomains, and paths that start with its own, and the longest
wins.  URLs that no rule fits are judged by association rules: frequent
combinations of URL tokens, mined with FP-growth, that go with a verdict among the
URLs that have one.  The tokens by which the listed rules fit say nothing new and are left
out.  A mined rule is kept if it is confident, clearly more so than the verdict is common,
and no shorter one says the same as surely.
An inverted index finds a URL's rules by their rarest token.
"""

from __future__ import annotations

import json

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm import urls
from logsift.session import cut_lineage, table_path

# Judged URLs that rules are mined from, at most about this many; the least share of them that a rule must cover,
# which bounds the number of tokens and rules; its least confidence, and how many times that must exceed the verdict's share.
SAMPLE_URLS, SUPPORT, CONFIDENCE, LIFT = 50_000, 0.005, 0.8, 1.5
_RULES = "map<string, array<struct<confidence: double, verdict: string, tokens: array<string>>>>"

BLOCK, ALLOW = "block", "allow"
LISTED = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + rest))
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's ending, its words and the path's words, numbers as one token."""
    words = lambda text, mark: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""),
        lambda w: F.concat(F.lit(mark), F.when(w.rlike("^[0-9]+$"), "#").otherwise(w)))
    ending = F.array(F.concat(F.lit("end:"), F.substring_index(host, ".", -1)))
    return F.array_distinct(F.concat(ending, words(path, "path:"), words(host, "host:")))


def rule_tokens(rules: dict[str, str]) -> list[str]:
    """The tokens by which listed rules fit: parts of their hosts and paths."""
    parts = [rule.partition("/") for rule in rules]
    hosts = {w for site, _, _ in parts for w in site.split(".")}
    return sorted({f"{mark}:{w}" for w in hosts for mark in ("end", "host")}
                  | {f"path:{w}" for _, _, path in parts for w in path.split("/") if w})


def mine_rules(judged: DataFrame, known: list[str] | None = None, support: float = SUPPORT,
               confidence: float = CONFIDENCE, lift: float = LIFT) -> list[dict]:
    """Token combinations that go with a verdict, from rows of ``tokens``, ``rule`` and ``verdict``.

    Rows without a verdict and the tokens in ``known`` are left out, and so are tokens too rare for
    the support.  A token must go with a verdict under two listed rules at least: one that is met under a single
    rule, such as the name of a site, would only carry that rule to URLs it was not written for.
    """
    own = F.array_except("tokens", F.array(*map(F.lit, known or [])).cast("array<string>"))
    ruled = judged.filter("verdict IS NOT NULL").select("row_id", "rule", "verdict", own.alias("tokens"))
    share = min(1.0, SAMPLE_URLS / max(1, ruled.count()))
    taken = cut_lineage(ruled.filter(F.pmod(F.xxhash64("tokens", "row_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    sizes = {r["verdict"]: r["count"] for r in taken.groupBy("verdict").count().collect()}
    total = sum(sizes.values())
    if len(sizes) < 2:
        return []
    by_rule = taken.select(F.explode("tokens").alias("token"), "rule", "verdict").groupBy("token", "rule", "verdict").count()
    telling = (by_rule.groupBy("token", "verdict").agg(F.count("*").alias("rules"), F.sum("count").alias("n"))
               .filter((F.col("rules") > 1) & (F.col("n") >= support * total)))
    singles = {r["token"]: r["n"] for r in telling.groupBy("token").agg(F.sum("n").alias("n")).collect()}
    telling = F.array_intersect("tokens", F.array(*map(F.lit, sorted(singles))).cast("array<string>"))
    items = F.concat(telling, F.array(F.concat(F.lit("="), "verdict")))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        cut_lineage(taken.select(items.alias("items"))))
    found = [r for r in model.associationRules.filter(F.startswith(F.col("consequent")[0], F.lit("="))).collect()
             if r.confidence >= lift * sizes[r.consequent[0][1:]] / total]
    kept: list[dict] = []
    for rule in sorted(found, key=lambda r: (len(r.antecedent), -r.confidence, sorted(r.antecedent))):
        tokens, verdict = set(rule.antecedent), rule.consequent[0][1:]
        if not any(k["verdict"] == verdict and k["confidence"] >= rule.confidence and tokens >= set(k["tokens"])
                   for k in kept):
            anchor = min(sorted(tokens), key=lambda t: singles.get(t, 0))
            kept.append({"anchor": anchor, "tokens": sorted(tokens), "verdict": verdict, "confidence": rule.confidence})
    return kept


def mined_verdict(tokens: Column, rules: list[dict]) -> Column:
    """The verdict of the most confident mined rule whose tokens a URL has, or null."""
    by_anchor: dict[str, list[dict]] = {}
    for rule in rules:
        by_anchor.setdefault(rule["anchor"], []).append({k: rule[k] for k in ("confidence", "verdict", "tokens")})
    index = F.from_json(F.lit(json.dumps(by_anchor)), _RULES)
    met = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(index, t)), lambda r: r.isNotNull()))
    return F.array_max(F.filter(met, lambda r: F.size(F.array_except(r["tokens"], tokens)) == 0))["verdict"]


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: dict[str, str] = LISTED) -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row; ``rule`` is null where only mined rules or none decide.

    Null URLs and those without ``://`` have an empty host and path.  A URL that
    nothing blocks is allowed.  Other columns are ignored, repeated rows kept.
    """
    host, path = urls.host(F.col(url_column)), urls.path(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("row_id"), F.coalesce(host, F.lit("")).alias("host"),
                         F.coalesce(path, F.lit("")).alias("path"))
    ruled = parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    verdict_of = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    listed = F.try_element_at(verdict_of, F.col("rule")) if rules else F.lit(None).cast("string")
    judged = cut_lineage(ruled.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))).withColumn("verdict", listed))
    mined = mine_rules(judged, rule_tokens(rules))
    return judged.select(F.col("row_id").alias(id_column), "host", "path", "rule",
                         F.coalesce("verdict", mined_verdict(F.col("tokens"), mined), F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Which pages to keep, judged by their URLs."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")))
