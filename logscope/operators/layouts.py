"""Log lines in the other layouts that log sources write.

Besides the structured layout (0, see :mod:`logscope.operators.parsing`) there are
lines with a comma before the milliseconds and a bracketed component (1), lines of
container, level and msg fields (2), and lines that begin with a bracketed time (3).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions import columns as C
from logscope.operators.parsing import _SQL_NS, _SQL_S, _SQL_TRIM, ALL_LOGS_SQL, LOG_COLUMNS, RAW_COLUMNS, parse_log_lines

LAYOUT_COLUMNS = [*RAW_COLUMNS, "layout", *LOG_COLUMNS[len(RAW_COLUMNS):]]
_DATE, _CLOCK = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Per layout its pattern, and the groups of time, level, component and message.
# S stands for white space and N for any other character.
LAYOUTS = {
    1: (rf"^({_DATE} {_CLOCK},[0-9]{{3}})S+([A-Za-z]+)S+\[(N+)\]S+(.+)$", (1, 2, 3, 4)),
    2: (r"^(N+)S+container=(N+)S+level=([A-Za-z]+)S+msg=(.+)$", (1, 3, 2, 4)),
    3: (rf"^\[({_DATE} {_CLOCK})\]S+(N+)S+([A-Za-z]+)S+(.+)$", (1, 3, 2, 4)),
}


def _pattern(layout: int, space: str, other: str, flags: str) -> str:
    return flags + LAYOUTS[layout][0].replace("S+", space + "+").replace("N+", other + "+")


def parse_all_layouts(lines: DataFrame) -> DataFrame:
    """Parse non-blank numbered lines in any layout; ``layout`` is null for lines in none.

    Lines of layout 0 and of none are as :func:`parse_log_lines` gives them. The
    others have a time, severity, component and message only. Their times are UTC,
    and null if there is no such time.
    """
    rows = parse_log_lines(lines)
    text = F.col("message")
    # The message of a line that didn't match is the whole line, stripped.
    layout = F.when(text != C.strip(F.col("raw_line")), 0)
    for number in LAYOUTS:
        layout = layout.when(text.rlike(_pattern(number, r"\s", r"\S", "(?Us)")), number)
    rows = rows.withColumn("layout", layout)

    def part(index: int, otherwise):
        found = None
        for number, (_, groups) in LAYOUTS.items():
            value = F.regexp_extract(text, _pattern(number, r"\s", r"\S", "(?Us)"), groups[index])
            found = (F if found is None else found).when(F.col("layout") == number, value)
        return found.otherwise(otherwise)

    none = F.lit(None).cast("string")
    columns = [*LAYOUT_COLUMNS, *(c for c in lines.columns if c not in RAW_COLUMNS)]
    return rows.select(*[{
        "timestamp": F.coalesce("timestamp", C.parse_time_token(F.replace(part(0, none), F.lit(","), F.lit(".")))),
        "severity": F.when(F.col("layout") > 0, C.severity_of_level(F.upper(part(1, none)))).otherwise(F.col("severity")),
        "component": part(2, F.col("component")),
        "message": C.strip(part(3, text)),
    }.get(name, F.col(name)).alias(name) for name in columns])


# Reference SQL (DuckDB): what parse_all_layouts gives, with times filled.
def _sql_part(index: int, otherwise: str) -> str:
    cases = " ".join(
        f"WHEN {number} THEN regexp_extract(line, '{_pattern(number, _SQL_S, _SQL_NS, '(?s)')}', {groups[index]})"
        for number, (_, groups) in LAYOUTS.items())
    return f"CASE layout {cases} ELSE {otherwise} END"


_SQL_LAYOUT = " ".join(
    f"WHEN regexp_matches(line, '{_pattern(number, _SQL_S, _SQL_NS, '(?s)')}') THEN {number}" for number in LAYOUTS)
INGEST_ALL_LAYOUTS_SQL = ALL_LOGS_SQL + f"""
, stripped AS (SELECT *, trim(raw_line, '{_SQL_TRIM}') AS line FROM parsed)
, laid_out AS (SELECT *, CAST(CASE WHEN _matched THEN 0 {_SQL_LAYOUT} END AS INTEGER) AS layout FROM stripped)
, recovered AS (
    SELECT * REPLACE (
        CASE WHEN layout = 2 THEN timezone('UTC', try_cast({_sql_part(0, "NULL")} AS TIMESTAMPTZ))
             WHEN layout > 0 THEN try_cast(replace({_sql_part(0, "NULL")}, ',', '.') AS TIMESTAMP) ELSE _ts END AS _ts,
        {_sql_part(2, "component")} AS component,
        trim({_sql_part(3, "message")}, '{_SQL_TRIM}') AS message),
        upper({_sql_part(1, "NULL")}) AS level
    FROM laid_out
)
SELECT source_file, source_rank, source_path, line_no, raw_line, layout,
       coalesce(_ts,
                last_value(_ts IGNORE NULLS) OVER (PARTITION BY source_path ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(_ts IGNORE NULLS) OVER (PARTITION BY source_path ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS timestamp,
       log_source, component, host, trace_id, order_id,
       CASE WHEN level IS NULL THEN severity WHEN level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'CRITICAL') THEN level
            WHEN level = 'WARNING' THEN 'WARN' WHEN level = 'FATAL' THEN 'CRITICAL'
            WHEN level = 'ERR' THEN 'ERROR' ELSE 'UNKNOWN' END AS severity,
       message
FROM recovered"""
