"""Text rules as Java regular expressions evaluated by Spark.

All patterns are constants here so that callers can pass their own.  Word
characters are spelled out as ``[\\p{L}\\p{N}_]`` (any Unicode letter or digit,
or underscore), so a Cyrillic or Japanese template counts as having words.
Patterns end in ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a final line terminator such as ``\\r``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including the separators \x1c-\x1f that str.strip() removes.
WHITESPACE = r"[\s\x1c-\x1f]"
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Junk templates: no letter, digit or underscore; 'aaa' or '.odl' anywhere;
# or ending in 'in' (before at most one final line feed); case ignored.
JUNK_NO_WORD = r"^[^\p{L}\p{N}_]*\z"
JUNK_AAA = r"(?iu)aaa"
JUNK_ODL = r"(?iu)\.odl"
JUNK_IN_END = r"(?iu)in\n?\z"
JUNK_PATTERN = r"(?iu)^[^\p{L}\p{N}_]*\z|aaa|\.odl|in\n?\z"

# Severity words, matched as whole words in any case; the leftmost wins.
SEVERITY_WORDS = ("debug", "info", "warn", "error", "critical", "notice", "trace")
# Device levels L0 to L7, upper-case L only.
DEVICE_LEVEL_PATTERN = r"(?<![\p{L}\p{N}_])L([0-7])(?![\p{L}\p{N}_])"

# Words that force a record into the anomaly set.
FORCE_KEYWORDS = ("critical", "crash")

PLACEHOLDER = "<*>"

# Variable parts of a syslog message, replaced in this order by the placeholder:
# ISO timestamps, IPv4 addresses, then standalone numbers.
MASK_ISO_TIME = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?(?:\.[0-9]+)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)
MASK_IPV4 = r"(?<![\p{L}\p{N}_.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\p{L}\p{N}_.])"
MASK_NUMBER = r"(?<![\p{L}\p{N}_.])[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_.])"
MASK_PATTERNS = (MASK_ISO_TIME, MASK_IPV4, MASK_NUMBER)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space from both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(_c(col), STRIP_PATTERN, "")


def nonempty(col: Column | str) -> Column:
    """The value, or NULL when it is NULL or the empty string."""
    c = _c(col)
    return F.when(c != "", c)


def is_blank(col: Column | str) -> Column:
    """True when NULL or empty after stripping white space."""
    c = _c(col)
    return c.isNull() | (strip_ws(c) == "")


def junk_reason(col: Column | str) -> Column:
    """'no_word', 'aaa', 'odl' or 'in_end' for a junk template, else NULL."""
    c = _c(col)
    return (F.when(c.rlike(JUNK_NO_WORD), F.lit("no_word"))
            .when(c.rlike(JUNK_AAA), F.lit("aaa"))
            .when(c.rlike(JUNK_ODL), F.lit("odl"))
            .when(c.rlike(JUNK_IN_END), F.lit("in_end")))


def severity_pattern(words: Sequence[str] = SEVERITY_WORDS) -> str:
    alt = "|".join(words)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_])({alt})(?![\p{{L}}\p{{N}}_])"


def log_level(text: Column | str, words: Sequence[str] = SEVERITY_WORDS) -> tuple[Column, Column]:
    """(log_level_code, log_level_text) for a text.

    A severity word gives code 'Unknown' and the word capitalised; else a
    device level gives 'L<n>' and 'DeviceLevel<n>'; else both are 'Unknown'.
    """
    t = F.coalesce(_c(text), F.lit(""))
    pattern = severity_pattern(words)
    word = F.regexp_extract(t, pattern, 1)
    device = F.regexp_extract(t, DEVICE_LEVEL_PATTERN, 1)
    has_word = t.rlike(pattern)
    has_device = t.rlike(DEVICE_LEVEL_PATTERN)
    capitalised = F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 20)))
    code = F.when(has_word, F.lit("Unknown")).when(
        has_device, F.concat(F.lit("L"), device)).otherwise(F.lit("Unknown"))
    level = F.when(has_word, capitalised).when(
        has_device, F.concat(F.lit("DeviceLevel"), device)).otherwise(F.lit("Unknown"))
    return code, level


def mentions_any(cols: Sequence[Column | str], keywords: Sequence[str] = FORCE_KEYWORDS) -> Column:
    """True when any non-NULL column, lower-cased, contains any keyword."""
    hits = [F.coalesce(F.lower(_c(c)).contains(k), F.lit(False))
            for c in cols for k in keywords]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def mask_variables(col: Column | str, patterns: Sequence[str] = MASK_PATTERNS,
                   placeholder: str = PLACEHOLDER) -> Column:
    """Replace variable parts of a message by the placeholder, then strip."""
    c = _c(col)
    replacement = placeholder.replace("\\", "\\\\").replace("$", "\\$")
    for p in patterns:
        c = F.regexp_replace(c, p, replacement)
    return strip_ws(c)
