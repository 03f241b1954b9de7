"""Event-time parsing and formatting as native Spark expressions.

``parse_iso8601`` accepts the ISO-8601 forms that device logs use and returns
a UTC instant, or NULL for anything else.  It is built from ``rlike``,
``regexp_replace``, ``regexp_extract`` and integer arithmetic so that it runs
inside whole-stage code generation; no Python touches the rows.

Accepted forms:

* date ``YYYY-MM-DD`` or ``YYYYMMDD`` (a valid calendar date, year >= 1);
* optionally ``T`` or one space and a time ``HH``, ``HH:MM``, ``HH:MM:SS`` or
  ``HHMMSS``; seconds may carry a fraction after ``.`` or ``,`` (digits past
  the sixth are dropped); hours 00-23, minutes and seconds 00-59;
* after a time, optionally ``Z``, ``+HH``, ``+HH:MM`` or ``+HHMM`` (or ``-``).

A date alone is midnight; a time without an offset is read in ``default_zone``
(UTC unless given).  Week and ordinal dates, ``24:00``, surrounding white space
and all other text give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full shape check; the time has an extended (colon) or a basic (HHMMSS) form.
_ISO_SHAPE = (
    r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
    r"(?:[T ](?:[0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?)?"
    r"|[0-9]{6}(?:[.,][0-9]+)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)
# Canonical form after inserting the separators of the basic forms.
_ISO_PARTS = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

# Forms that a cast reads alike: full date and time, with an offset or without.
_USUAL_LOCAL = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
_USUAL = _USUAL_LOCAL[:-2] + r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso8601_fields(col: Column | str) -> Column:
    """ARRAY<STRING> [ok, year, month, day, hour, minute, second, fraction, offset].

    One regex pass rewrites the canonical text into '|'-separated fields
    (a group that did not take part gives an empty field); ``ok`` is '1' when
    the raw text has an accepted shape.
    """
    raw = _c(col)
    text = F.regexp_replace(raw, r"^([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3")
    text = F.regexp_replace(
        text, r"^(.{10}[T ])([0-9]{2})([0-9]{2})([0-9]{2})", "$1$2:$3:$4")
    fields = F.regexp_replace(text, _ISO_PARTS, "|$1|$2|$3|$4|$5|$6|$7|$8")
    ok = F.when(F.coalesce(raw.rlike(_ISO_SHAPE), F.lit(False)), F.lit("1")).otherwise(F.lit("0"))
    return F.split(F.concat(ok, fields), r"\|", -1)


def _int_or_zero(text: Column) -> Column:
    return F.coalesce(F.when(text != "", text.try_cast("int")), F.lit(0))


def iso8601_from_fields(fields: Column | str, default_zone: str | None = None) -> Column:
    """The UTC instant described by ``iso8601_fields``; NULL when invalid."""
    f = _c(fields)

    def part(i: int) -> Column:
        return F.try_element_at(f, F.lit(i + 1))

    ok = (F.size(f) == 9) & (part(0) == "1")
    year, month, day = part(1), part(2), part(3)
    hour, minute, second = _int_or_zero(part(4)), _int_or_zero(part(5)), _int_or_zero(part(6))
    frac, offset = part(7), part(8)
    micros_frac = F.coalesce(
        F.when(frac != "", F.rpad(F.substring(frac, 1, 6), 6, "0").try_cast("int")), F.lit(0))
    off_digits = F.regexp_replace(offset, r"[^0-9]", "")
    off_h = _int_or_zero(F.substring(off_digits, 1, 2))
    off_m = _int_or_zero(F.substring(off_digits, 3, 2))
    off_sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = off_sign * (off_h * 3600 + off_m * 60)
    date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    local_micros = (
        F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
        + (hour * 3600 + minute * 60 + second).cast("long") * F.lit(MICROS_PER_SECOND)
        + micros_frac.cast("long")
    )
    utc_micros = local_micros - offset_seconds.cast("long") * F.lit(MICROS_PER_SECOND)
    parsed = F.timestamp_micros(utc_micros)
    if default_zone and default_zone.upper() != "UTC":
        parsed = F.when(offset == "", F.to_utc_timestamp(parsed, default_zone)).otherwise(parsed)
    valid = (ok & (year.try_cast("int") >= 1)
             & (hour <= 23) & (minute <= 59) & (second <= 59)
             & (off_h <= 23) & (off_m <= 59) & date.isNotNull())
    return F.when(F.coalesce(valid, F.lit(False)), parsed)


def parse_iso8601(col: Column | str, default_zone: str | None = None) -> Column:
    """Parse ISO-8601 text to a TIMESTAMP (UTC instant); NULL when invalid.

    The field array is bound once through a ``transform`` lambda, so even
    when Catalyst inlines the expression into a pushed-down filter the regex
    pass runs once per row and the generated code stays small.

    A cast reads the usual forms many times faster; the fields are only taken
    apart for text that it leaves open.
    """
    raw = _c(col)
    usual = F.when(raw.rlike(_USUAL), raw.try_cast("timestamp"))
    if not default_zone or default_zone.upper() == "UTC":
        usual = F.coalesce(usual, F.when(raw.rlike(_USUAL_LOCAL), F.concat(raw, F.lit("Z")).try_cast("timestamp")))
    bound = F.transform(F.array(iso8601_fields(raw)),
                        lambda f: iso8601_from_fields(f, default_zone))
    return F.coalesce(usual, F.try_element_at(bound, F.lit(1)))


def with_iso8601(df: DataFrame, src: str, out: str, default_zone: str | None = None) -> DataFrame:
    """Add ``out``: the column ``src`` parsed by ``parse_iso8601``."""
    return df.withColumn(out, parse_iso8601(F.col(src), default_zone))


def local_hour(ts: Column | str, zone: str = "America/Chicago") -> Column:
    """Hour 0-23 of the instant on the wall clock of ``zone`` (DST aware).

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; the hour is then taken arithmetically, so the result does not
    depend on the session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(F.from_utc_timestamp(c, zone))
    return F.pmod(F.floor(shifted / F.lit(3_600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_utc_text(ts: Column | str) -> Column:
    """Format an instant as ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = F.floor(in_day / F.lit(MICROS_PER_SECOND))
    return F.when(c.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        F.date_format(day, "yyyy-MM-dd"),
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
        F.pmod(in_day, F.lit(MICROS_PER_SECOND)).cast("int"),
    ))


def epoch_seconds_to_ts(col: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC as a TIMESTAMP."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c)
