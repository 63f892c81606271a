"""Pairs of failure signatures in correlated windows, maintained while logs stream in.

Kept are the distinct (window, signature, source) members of all batches so far.
A batch that brings new members looks up the earlier ones of the same windows
only. The pairs that its windows have now and didn't have before are stored as
the batch's own; so when a late file first makes a window correlated, the pairs of
what had arrived earlier come with it. Each pair of a window is stored once, and
their number is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope import config
from logscope.operators.correlation import binned_failures
from logscope.operators.signatures import with_signature
from logscope.sources import storage

MEMBER_SCHEMA = "window_start timestamp, signature string, source_file string"
PAIR_SCHEMA = "window_start timestamp, signature_a string, signature_b string"


def _batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all stored batches, or of those before one."""
    names = [n for n in storage.list_dirs(spark, path) if n.startswith("batch=") and (before is None or int(n[6:]) < before)]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{name}" for name in names))


def pairs_of(members: DataFrame) -> DataFrame:
    """Each correlated window's pairs of different signatures; a window needs two sources."""
    correlated = members.groupBy("window_start").agg(
        F.min("source_file").alias("first"), F.max("source_file").alias("last")).filter("first < last")
    signatures = members.select("window_start", "signature").distinct().join(correlated.select("window_start"), "window_start")
    other = signatures.withColumnRenamed("signature", "signature_b")
    return signatures.withColumnRenamed("signature", "signature_a").join(other, "window_start").filter("signature_a < signature_b")


def maintain_signature_pairs(
    logs: DataFrame, path: str, checkpoint_path: str, minutes: int = config.WINDOW_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Keep the signature pairs under ``path`` current with a stream of log rows.

    ``minutes`` must divide a day. A batch that is repeated after a failure finds
    what it had stored already, so nothing is lost or counted twice.
    """
    if 1440 % minutes:
        raise ValueError("streamed windows need a width that divides a day")
    members, pairs = f"{path}/members", f"{path}/pairs"

    def each_batch(batch: DataFrame, number: int) -> None:
        spark, name = batch.sparkSession, f"batch={number:012d}"
        arrived = with_signature(binned_failures(batch, minutes)).select("window_start", "signature", "source_file").distinct()
        storage.publish(spark, arrived, f"{members}/{name}", f"{members}/_staging")
        arrived = spark.read.schema(MEMBER_SCHEMA).parquet(f"{members}/{name}")
        touched = arrived.select("window_start").distinct()
        earlier = _batches(spark, members, MEMBER_SCHEMA, before=number).join(touched, "window_start", "left_semi")
        new = pairs_of(earlier.union(arrived)).join(pairs_of(earlier), ["window_start", "signature_a", "signature_b"], "left_anti")
        storage.publish(spark, new, f"{pairs}/{name}", f"{pairs}/_staging")

    writer = logs.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_signature_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Each pair of signatures with the number of correlated windows that hold both."""
    return _batches(spark, f"{path}/pairs", PAIR_SCHEMA).groupBy("signature_a", "signature_b").agg(F.count("*").alias("windows"))
