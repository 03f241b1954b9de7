"""Coercions of detector features to numbers, booleans and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed and in exponent notation, with optional
# surrounding white space.  'NaN', infinity words and other text do not match.
DECIMAL_TEXT = r"(?U)^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _finite_or_zero(value: Column) -> Column:
    # NaN counts as larger than any number, so this excludes it too.
    return F.coalesce(F.when(F.abs(value) < float("inf"), value), F.lit(0.0))


def to_double_or_zero(col: Column | str) -> Column:
    """A number as DOUBLE; NULL, NaN, infinite values and unparsable text become 0.0."""
    c = _c(col)
    as_text = c.cast("string")
    value = F.when(as_text.rlike(DECIMAL_TEXT), F.trim(as_text).try_cast("double"))
    return _finite_or_zero(value)


def numeric_to_double_or_zero(col: Column | str) -> Column:
    """A numeric column as DOUBLE with NULL, NaN and infinite values as 0.0."""
    return _finite_or_zero(_c(col).cast("double"))


def to_bool_or_false(col: Column | str) -> Column:
    """A flag as BOOLEAN: 1/true are true, NULL and unparsable values false."""
    c = _c(col)
    return F.coalesce(c.try_cast("boolean"), F.lit(False))


def to_category(col: Column | str, missing: str = "Unknown") -> Column:
    """Text category; NULL and the exact word ``missing`` become ''."""
    c = _c(col).cast("string")
    return F.coalesce(F.when(c != F.lit(missing), c), F.lit(""))
