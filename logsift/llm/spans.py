"""Where a pattern matches in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARK = "\x00"
SPANS = "array<struct<start: int, end: int, text: string, before: string, after: string>>"


def spans(text: Column, pattern: str, before: int = 40, after: int = 20) -> Column:
    """All matches as ``array<struct<start, end, text, before, after>>``, none for null.

    Matches are the leftmost ones that don't overlap; places count code points and
    ``end`` is exclusive.  ``before`` and ``after`` hold the neighbouring characters,
    up to the next match.  The pattern must not match NUL characters.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, "\x01"), F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))
    parts = F.split(marked, _MARK, -1)
    ends = lambda p: F.aggregate(
        p, F.array(F.lit(0)), lambda e, part: F.concat(e, F.array(F.element_at(e, -1) + F.length(part))))
    return F.transform(F.array(parts), lambda p: F.when(F.size(p) > 1, F.transform(F.array(ends(p)), lambda e: F.transform(
        F.sequence(F.lit(1), F.size(p) - 2, F.lit(2)),
        lambda i: F.struct(F.get(e, i).alias("start"), F.get(e, i + 1).alias("end"), F.get(p, i).alias("text"),
                           F.right(F.get(p, i - 1), F.lit(before)).alias("before"),
                           F.left(F.get(p, i + 1), F.lit(after)).alias("after"))))[0]
    ).otherwise(F.array().cast(SPANS)))[0]
