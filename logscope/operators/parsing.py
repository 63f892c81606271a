"""From numbered raw lines to parsed log rows.

The whole parser is one narrow projection of built-in expressions: a line is
matched once against the line pattern's prefix (time token, level, key=value
tokens) and everything else is cut from that prefix, so no Python runs per
line and the scan's column pruning and filters stay intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope import config
from logscope.functions import columns as C

RAW_COLUMNS = ["source_file", "source_rank", "source_path", "line_no", "raw_line"]
LOGS_SCHEMA = (
    "source_file string, source_rank int, source_path string, line_no long, raw_line string, "
    "timestamp timestamp, log_source string, component string, host string, trace_id string, "
    "order_id string, severity string, message string"
)
LOG_COLUMNS = RAW_COLUMNS + [
    "timestamp",
    "log_source",
    "component",
    "host",
    "trace_id",
    "order_id",
    "severity",
    "message",
]

# Each parsed piece comes from its own single pattern over the raw line, so
# every output column refers to the line once. Catalyst may inline these
# columns into filters it pushes towards the scan (for example the failure
# filter); single references keep such a filter at one match per line.
# The structured prefix: time token, bracketed upper-case level, and one or
# more key=value tokens each followed by white space, with a non-empty rest.
# The token run is possessive so very long lines cannot overflow the stack;
# the lookahead makes the last token give up the message when a line ends in
# tokens, as a backtracking matcher would.
_TOKENS = r"(?:[A-Za-z_]\w*=\S+\s+(?=.))++"
_LEVEL_PATTERN = r"(?Ud)^\S+\s+\[([A-Z]+)\]\s+" + _TOKENS
_HEAD_GROUP = r"(?U)^(\S+\s+\[[A-Z]+\]\s+)"
_TOKEN_PATTERN = r"(?U)^(\S+)"
# The message: the rest after a matched prefix, or the whole line otherwise.
_MESSAGE_PATTERN = r"(?Ud)^(?:\S+\s+\[[A-Z]+\]\s+" + _TOKENS + r")?(.*)$"


def cap_lines_per_source(lines: DataFrame, cap: int | None = config.MAX_LINES_PER_FILE) -> DataFrame:
    """Keep physical lines 1..cap of every file; blank lines count.

    Apply before blank lines are dropped and before times are filled, so a
    filled time never comes from beyond the cap. ``None`` keeps every line.
    """
    if cap is None:
        return lines
    return lines.filter(F.col("line_no") <= F.lit(cap))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Remove empty and white-space-only lines; line numbers keep their gaps."""
    return lines.filter(~C.is_blank(F.col("raw_line")))


def _pieces(raw):
    """Level (empty when unmatched), time token, key=value tokens and rest.

    Only two patterns run over the whole line: the level pattern, which also
    decides whether the line matches, and the message pattern. The time
    token and the key=value tokens are cut from the line with a short
    anchored match and the lengths of those results.
    """
    level = F.regexp_extract(raw, _LEVEL_PATTERN, 1)
    rest = F.regexp_extract(raw, _MESSAGE_PATTERN, 1)
    head = F.regexp_extract(raw, _HEAD_GROUP, 1)
    token = F.when(level != F.lit(""), F.regexp_extract(raw, _TOKEN_PATTERN, 1)).otherwise(F.lit(""))
    tokens = F.when(
        level != F.lit(""),
        F.substring(raw, F.char_length(head) + 1, F.char_length(raw) - F.char_length(head) - F.char_length(rest)),
    ).otherwise(F.lit(""))
    return level, token, tokens, rest


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the pieces of the line pattern; ``_raw_level`` is empty when unmatched.

    Adds ``_matched``, ``_time_token``, ``_raw_level`` and ``_tokens`` next
    to the input columns.
    """
    level, token, tokens, _ = _pieces(F.col("raw_line"))
    return (
        lines.withColumn("_raw_level", level)
        .withColumn("_matched", F.col("_raw_level") != F.lit(""))
        .withColumn("_time_token", token)
        .withColumn("_tokens", tokens)
    )


def line_times(lines: DataFrame) -> DataFrame:
    """Only the parsed time of each line (null when unmatched or invalid).

    The cheap part of :func:`parse_log_lines`, used where only times matter. The
    condition stands outside, so that the line is matched once and not for every
    step of reading its time.
    """
    raw = F.col("raw_line")
    matched = F.regexp_extract(raw, _LEVEL_PATTERN, 1) != F.lit("")
    time = C.parse_time_token(F.regexp_extract(raw, _TOKEN_PATTERN, 1))
    return lines.withColumn("timestamp", F.when(matched, time)).drop("raw_line")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank numbered lines into the ``logs`` columns.

    A matched line gives its time (null unless an ISO-8601 date-time), the
    five named fields, its normalised severity and the stripped message. An
    unmatched line is kept as an UNKNOWN row whose message is the stripped
    line. Times are not filled here; see :func:`fill_timestamps`.
    """
    level, token, tokens, rest = _pieces(F.col("raw_line"))
    fields = C.spaced_tokens(tokens)
    extra = [c for c in lines.columns if c not in RAW_COLUMNS]
    return lines.select(
        "source_file",
        "source_rank",
        "source_path",
        "line_no",
        "raw_line",
        *extra,
        C.parse_time_token(token).alias("timestamp"),
        C.token_value(fields, "source", "unknown").alias("log_source"),
        C.token_value(fields, "service", "unknown").alias("component"),
        C.token_value(fields, "host", "unknown").alias("host"),
        C.token_value(fields, "traceId", "").alias("trace_id"),
        C.token_value(fields, "orderId", "").alias("order_id"),
        C.severity_of_level(level).alias("severity"),
        C.strip(rest).alias("message"),
    )


def matched_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines that match the line pattern, split into pieces."""
    return split_lines(lines).filter(F.col("_matched"))


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """The five named fields of each matched line, in any token order."""
    fields = C.spaced_tokens(F.col("_tokens"))
    return matched_lines(lines).select(
        "source_path",
        "line_no",
        C.token_value(fields, "source", "unknown").alias("log_source"),
        C.token_value(fields, "service", "unknown").alias("component"),
        C.token_value(fields, "host", "unknown").alias("host"),
        C.token_value(fields, "traceId", "").alias("trace_id"),
        C.token_value(fields, "orderId", "").alias("order_id"),
    )


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """The leading time token of each matched line and its UTC timestamp."""
    return matched_lines(lines).select(
        "source_path",
        "line_no",
        F.col("_time_token").alias("time_token"),
        C.parse_time_token(F.col("_time_token")).alias("timestamp"),
    )


def normalize_severity(lines: DataFrame) -> DataFrame:
    """Line counts per raw level token, with the severity each maps to."""
    return (
        matched_lines(lines)
        .groupBy(F.col("_raw_level").alias("raw_level"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_level", C.normalize_severity(F.col("raw_level")).alias("severity"), "lines")
    )


# Reference SQL (DuckDB) for the logs table, used by tests as an independent
# statement of ingestion: the same line pattern with the Unicode white-space
# set written out (DuckDB's own \s is ASCII-only), the same time rules and a
# per-file fill with window functions. LOGS_SQL defines the CTEs ``scanned``
# (configured files, CR removed), ``nonblank``, ``split`` and ``parsed``
# (times not filled), ``filled``, ``logs`` (capped at 50,000 lines per file
# before filling) and ``critical``; append a final SELECT.
_SQL_WS = "\\t\\n\\x{0b}\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
_SQL_S = "[" + _SQL_WS + "]"
_SQL_NS = "[^" + _SQL_WS + "]"
SQL_LINE_PATTERN = (
    "^(" + _SQL_NS + "+)" + _SQL_S + "+\\[([A-Z]+)\\]" + _SQL_S + "+((?:[A-Za-z_]\\w*=" + _SQL_NS + "+"
    + _SQL_S + "+)+)(.+)$"
)
_SQL_TRIM = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                      0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _sql_field(key: str, default: str) -> str:
    return (
        f"coalesce(list_extract(regexp_extract_all(_kv, '(?:^|{_SQL_S}){key}=({_SQL_NS}+)', 1), -1), '{default}')"
    )


LOGS_SQL = f"""
WITH scanned AS (
    SELECT source_file,
           CAST(CASE source_file WHEN 'application.log' THEN 0 WHEN 'docker.log' THEN 1 ELSE 2 END AS INTEGER) AS source_rank,
           source_path, CAST(line_no AS BIGINT) AS line_no,
           CASE WHEN ends_with(raw_line, chr(13)) THEN substr(raw_line, 1, length(raw_line) - 1) ELSE raw_line END AS raw_line
    FROM log_lines
    WHERE source_file IN ('application.log', 'docker.log', 'plc.log')
), nonblank AS (
    SELECT * FROM scanned WHERE trim(raw_line, '{_SQL_TRIM}') <> ''
), split AS (
    SELECT *, regexp_matches(raw_line, '{SQL_LINE_PATTERN}') AS _matched,
           regexp_extract(raw_line, '{SQL_LINE_PATTERN}', 1) AS _token,
           regexp_extract(raw_line, '{SQL_LINE_PATTERN}', 2) AS _level,
           regexp_extract(raw_line, '{SQL_LINE_PATTERN}', 3) AS _kv,
           regexp_extract(raw_line, '{SQL_LINE_PATTERN}', 4) AS _rest
    FROM nonblank
), parsed AS (
    SELECT source_file, source_rank, source_path, line_no, raw_line, _matched, _token, _level,
           CASE WHEN _matched AND regexp_matches(_token, '^\\d{{4}}-\\d{{2}}-\\d{{2}}(?:[T ]\\d{{2}}:\\d{{2}}(?::\\d{{2}}(?:\\.\\d+)?)?)?(?:Z|[+-]\\d{{2}}(?::?\\d{{2}})?)?$')
                THEN CASE WHEN regexp_matches(_token, '(?:Z|[+-]\\d{{2}}(?::?\\d{{2}})?)$') AND length(_token) > 10
                          THEN timezone('UTC', try_cast(_token AS TIMESTAMPTZ))
                          ELSE try_cast(_token AS TIMESTAMP) END
           END AS _ts,
           CASE WHEN _matched THEN {_sql_field('source', 'unknown')} ELSE 'unknown' END AS log_source,
           CASE WHEN _matched THEN {_sql_field('service', 'unknown')} ELSE 'unknown' END AS component,
           CASE WHEN _matched THEN {_sql_field('host', 'unknown')} ELSE 'unknown' END AS host,
           CASE WHEN _matched THEN {_sql_field('traceId', '')} ELSE '' END AS trace_id,
           CASE WHEN _matched THEN {_sql_field('orderId', '')} ELSE '' END AS order_id,
           CASE WHEN NOT _matched THEN 'UNKNOWN'
                WHEN _level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'CRITICAL') THEN _level
                WHEN _level = 'WARNING' THEN 'WARN' WHEN _level = 'FATAL' THEN 'CRITICAL'
                WHEN _level = 'ERR' THEN 'ERROR' ELSE 'UNKNOWN' END AS severity,
           trim(CASE WHEN _matched THEN _rest ELSE raw_line END, '{_SQL_TRIM}') AS message
    FROM split
), filled AS (
    SELECT source_file, source_rank, source_path, line_no, raw_line,
           coalesce(_ts,
                    last_value(_ts IGNORE NULLS) OVER (PARTITION BY source_path ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(_ts IGNORE NULLS) OVER (PARTITION BY source_path ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS timestamp,
           log_source, component, host, trace_id, order_id, severity, message
    FROM parsed
), logs AS (
    SELECT source_file, source_rank, source_path, line_no, raw_line,
           coalesce(_ts,
                    last_value(_ts IGNORE NULLS) OVER (PARTITION BY source_path ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(_ts IGNORE NULLS) OVER (PARTITION BY source_path ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS timestamp,
           log_source, component, host, trace_id, order_id, severity, message
    FROM parsed WHERE line_no <= 50000
), critical AS (
    SELECT * FROM logs WHERE severity IN ('ERROR', 'CRITICAL')
)
"""
INGEST_LOG_FILES_SQL = LOGS_SQL + "SELECT * FROM logs"
DROP_BLANK_LINES_SQL = LOGS_SQL + "SELECT source_file, source_rank, source_path, line_no, raw_line FROM nonblank"
SCAN_LOG_FILES_SQL = LOGS_SQL + "SELECT * FROM scanned"
ALL_LOGS_SQL = LOGS_SQL.replace(" WHERE line_no <= 50000", "")
CAP_LINES_PER_SOURCE_SQL = LOGS_SQL + "SELECT * FROM scanned WHERE line_no <= 50000"
PARSE_LOG_LINES_SQL = LOGS_SQL + """SELECT source_file, source_rank, source_path, line_no, raw_line, _ts AS timestamp,
    log_source, component, host, trace_id, order_id, severity, message FROM parsed"""
FILL_TIMESTAMPS_SQL = LOGS_SQL + "SELECT * FROM filled"
EXTRACT_LOG_FIELDS_SQL = LOGS_SQL + """SELECT source_path, line_no, log_source, component, host, trace_id, order_id
    FROM parsed WHERE _matched"""
PARSE_TIMESTAMPS_SQL = LOGS_SQL + "SELECT source_path, line_no, _token AS time_token, _ts AS timestamp FROM parsed WHERE _matched"
NORMALIZE_SEVERITY_SQL = LOGS_SQL + """SELECT _level AS raw_level,
    CASE WHEN _level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'CRITICAL') THEN _level WHEN _level = 'WARNING' THEN 'WARN'
         WHEN _level = 'FATAL' THEN 'CRITICAL' WHEN _level = 'ERR' THEN 'ERROR' ELSE 'UNKNOWN' END AS severity,
    count(*) AS lines FROM split WHERE _matched GROUP BY _level"""
