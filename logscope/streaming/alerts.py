"""One alert for every kind of failure that was never seen before.

Kinds are masked message signatures. Each batch of arriving lines is grouped by
signature; those without an earlier alert give one, which is stored as the batch's
own. Alerts are never changed, and a batch that is repeated after a failure finds
its alerts stored, so each is raised once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope import config
from logscope.functions import columns as C
from logscope.operators.known_failures import with_incident_signature
from logscope.operators.parsing import drop_blank_lines, parse_log_lines
from logscope.operators.signatures import critical_rows, with_signature
from logscope.session import ensure_utc
from logscope.sources import storage

ALERT_SCHEMA = (
    "signature string, received_at timestamp, failures long, source_paths array<string>, "
    "components array<string>, incident_ids array<string>"
)


def first_failures(lines: DataFrame, names: Sequence[str] = config.LOG_FILES) -> DataFrame:
    """Per signature, the failures that arrived first: their number, files and components."""
    read = lines.filter(F.col("source_file").isin(*names)).withColumn("raw_line", C.without_trailing_cr(F.col("raw_line")))
    arrivals = (
        with_signature(critical_rows(parse_log_lines(drop_blank_lines(read))))
        .groupBy("signature", "received_at")
        .agg(
            F.count("*").alias("failures"),
            F.sort_array(F.collect_set("source_path")).alias("source_paths"),
            F.sort_array(F.collect_set("component")).alias("components"),
        )
    )
    first = F.min_by(F.struct("received_at", "failures", "source_paths", "components"), "received_at")
    return arrivals.groupBy("signature").agg(first.alias("first")).select("signature", "first.*")


def read_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """All alerts, or those of the batches before one."""
    names = [n for n in storage.list_dirs(spark, path) if n.startswith("batch=") and (before is None or int(n[6:]) < before)]
    if not names:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(*(f"{path}/{name}" for name in names))


def alert_on_new_failures(
    lines: DataFrame,
    incidents: DataFrame,
    path: str,
    checkpoint_path: str,
    names: Sequence[str] = config.LOG_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """Store an alert under ``path`` when the first failures of a signature arrive.

    ``lines`` is a stream of collected lines with ``received_at``; lines received
    at one time must come in one batch, and earlier ones not after later ones.
    ``incident_ids`` names the past incidents whose recorded error has the same
    signature.
    """
    ensure_utc(lines.sparkSession)
    known = with_incident_signature(incidents).groupBy("signature").agg(
        F.sort_array(F.collect_set("incident_id")).alias("incident_ids"))

    def each_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new = first_failures(batch, names).join(read_alerts(spark, path, before=number), "signature", "left_anti")
        alerts = new.join(known, "signature", "left").withColumn(
            "incident_ids", F.coalesce("incident_ids", F.array().cast("array<string>")))
        storage.publish(spark, alerts, f"{path}/batch={number:012d}", f"{path}/_staging")

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
