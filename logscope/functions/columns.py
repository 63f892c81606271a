"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors. The regular expressions use Java syntax:
``(?U)`` makes ``\\s``, ``\\w`` and ``\\d`` Unicode-aware and ``(?d)`` lets
``.`` match every character except a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope import config

# UUID-like runs: 8 hex digits, a hyphen, then 27 or more hex digits or hyphens.
UUID_PATTERN = r"(?U)\b[0-9a-fA-F]{8}-[0-9a-fA-F-]{27,}\b"
# Whole-word digit runs.
NUMBER_PATTERN = r"(?U)\b\d+\b"
# A time token that begins with a calendar date: date, optional clock time
# with optional seconds and fraction, optional zone.
TIME_TOKEN_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)
# TF-IDF terms: maximal runs of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# The Unicode White_Space characters, the set Java's (?U)\s matches.
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (no regex needed)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def without_trailing_cr(col: Column) -> Column:
    """Drop one trailing carriage return (CRLF files read line by line)."""
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.char_length(col) - 1)).otherwise(col)


def is_blank(col: Column) -> Column:
    """True when the text is empty or only Unicode white space."""
    return strip(col) == F.lit("")


def normalize_severity(raw_level: Column) -> Column:
    """Map a raw level token to DEBUG, INFO, WARN, ERROR, CRITICAL or UNKNOWN."""
    level = F.upper(strip(raw_level))
    mapped = level
    for alias, target in config.SEVERITY_ALIASES.items():
        mapped = F.when(level == F.lit(alias), F.lit(target)).otherwise(mapped)
    return (
        F.when(raw_level.isNull(), F.lit("UNKNOWN"))
        .when(mapped.isin(*config.KNOWN_SEVERITIES), mapped)
        .otherwise(F.lit("UNKNOWN"))
    )


def severity_of_level(level: Column) -> Column:
    """Severity of a bracketed level token by one map lookup; '' gives UNKNOWN."""
    table = {name: name for name in config.KNOWN_SEVERITIES} | config.SEVERITY_ALIASES
    lookup = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, level), F.lit("UNKNOWN"))


def is_critical(severity: Column) -> Column:
    """True for the failure severities ERROR and CRITICAL."""
    return severity.isin(*config.CRITICAL_SEVERITIES)


def parse_time_token(token: Column) -> Column:
    """Read an ISO-8601 date-time token as a UTC timestamp, else null.

    The token must start with ``yyyy-MM-dd``; bare clock times and other text
    give null instead of today's date. A missing seconds field reads as
    ``:00``; an offset or ``Z`` converts to UTC and a zoneless time is UTC
    (the session time zone is pinned to UTC by every job).
    """
    shaped = token.rlike(TIME_TOKEN_PATTERN)
    with_seconds = F.regexp_replace(token, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    # A clock time without seconds is rare: only then is the token rewritten.
    parsed = F.coalesce(F.try_to_timestamp(token), F.try_to_timestamp(with_seconds))
    return F.when(shaped, parsed).otherwise(F.lit(None).cast("timestamp"))


def message_signature(message: Column, length: int = config.SIGNATURE_LENGTH) -> Column:
    """Mask UUID-like tokens and numbers, collapse white space, strip, cut."""
    masked = F.regexp_replace(message, UUID_PATTERN, "<uuid>")
    masked = F.regexp_replace(masked, NUMBER_PATTERN, "<n>")
    masked = F.regexp_replace(masked, r"(?U)\s+", " ")
    return F.substring(strip(masked), 1, length)


def spaced_tokens(tokens: Column) -> Column:
    """The key=value tokens with single spaces, a leading and a trailing one."""
    return F.concat(F.lit(" "), F.regexp_replace(tokens, r"(?U)\s+", " "))


def token_value(spaced: Column, key: str, default: str) -> Column:
    """The value of the last ``key=`` token of :func:`spaced_tokens`, else ``default``.

    Plain string search: the text after the last `` key=`` up to the next
    space. Values hold no white space, so that is the whole value.
    """
    marker = " " + key + "="
    value = F.substring_index(F.substring_index(spaced, marker, -1), " ", 1)
    return F.when(spaced.contains(marker), value).otherwise(F.lit(default))


def event_order(prefix: str = "") -> Column:
    """Sort key of log events: timed rows first, then time, rank, path, line."""
    ts = F.col(prefix + "timestamp")
    return F.struct(
        ts.isNull().alias("untimed"),
        ts.alias("timestamp"),
        F.col(prefix + "source_rank").alias("source_rank"),
        F.col(prefix + "source_path").alias("source_path"),
        F.col(prefix + "line_no").alias("line_no"),
    )


def event_sort_columns(descending: bool = False) -> list[Column]:
    """The event order as a list of sort columns."""
    cols = [
        F.col("timestamp").isNull(),
        F.col("timestamp"),
        F.col("source_rank"),
        F.col("source_path"),
        F.col("line_no"),
    ]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]
