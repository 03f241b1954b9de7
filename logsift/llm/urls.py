"""Parts of URLs as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def sort_key(url: Column) -> Column:
    """Host labels from the last to the first, then the rest: one site's captures stay together."""
    labels = F.array_join(F.reverse(F.split(host(url), "\\.")), ",")
    rest = F.regexp_extract(_after_scheme(url), "(?s)^[^/?#]*(.*)", 1)
    return F.coalesce(F.concat(labels, F.lit(")"), rest), F.lit(""))
