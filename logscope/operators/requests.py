"""Failed requests, followed through all log sources by their trace id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions import columns as C
from logscope.operators.parsing import ALL_LOGS_SQL
from logscope.operators.signatures import SIGNATURE_SQL_EXPR


def trace_failed_requests(logs: DataFrame) -> DataFrame:
    """Per trace id with a failure: where it failed first, and the components and orders it touched.

    ``events`` counts all its rows. The first failure is that of the event order,
    where untimed rows come last. Rows are aggregated before they are shuffled, so
    a trace id that very many rows share costs no more than others.
    """
    failed = C.is_critical(F.col("severity"))
    order = F.struct(C.event_order().alias("event"), "raw_line")
    first = F.min_by(F.struct("timestamp", "component", "message"), F.when(failed, order))
    return (
        logs.filter(F.col("trace_id") != "")
        .groupBy("trace_id")
        .agg(
            first.alias("first"),
            F.count("*").alias("events"),
            F.count_if(failed).alias("failures"),
            F.sort_array(F.collect_set("component")).alias("components"),
            F.sort_array(F.collect_set(F.when(F.col("order_id") != "", F.col("order_id")))).alias("order_ids"),
        )
        .filter("failures > 0")
        .select(
            "trace_id",
            F.col("first.timestamp").alias("first_failure_at"),
            F.col("first.component").alias("first_component"),
            C.message_signature(F.col("first.message")).alias("first_signature"),
            "events",
            "failures",
            "components",
            "order_ids",
        )
    )


# Reference SQL (DuckDB).
_SQL_FIRST = (
    "first({} ORDER BY timestamp IS NULL, timestamp, source_rank, source_path, line_no, raw_line) "
    "FILTER (severity IN ('ERROR', 'CRITICAL'))"
)
TRACE_FAILED_REQUESTS_SQL = ALL_LOGS_SQL + f"""
SELECT trace_id, {_SQL_FIRST.format("timestamp")} AS first_failure_at, {_SQL_FIRST.format("component")} AS first_component,
       {_SQL_FIRST.format(SIGNATURE_SQL_EXPR)} AS first_signature,
       count(*) AS events, count(*) FILTER (severity IN ('ERROR', 'CRITICAL')) AS failures,
       list_sort(list_distinct(list(component))) AS components,
       coalesce(list_sort(list_distinct(list(order_id) FILTER (order_id <> ''))), []) AS order_ids
FROM logs WHERE trace_id <> '' GROUP BY trace_id HAVING failures > 0"""
