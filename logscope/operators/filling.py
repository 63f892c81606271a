"""Fill missing log times from neighbouring lines of the same file.

A line without a valid time takes the time of the closest earlier timed line
of its file; lines before a file's first timed line take that first time.

A window over a whole file would put a file in one task, and one delivery
can hold a large share of all lines. So each file is cut into buckets of
consecutive line numbers. The fill runs inside each bucket; every bucket's
first and last valid time go to a small table (one row per bucket), where
the carry-over from earlier buckets is computed; that table is joined back.
The big side is shuffled once, by (file, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_LINES = 65_536


def bucket_of(line_no: Column, bucket_lines: int = DEFAULT_BUCKET_LINES) -> Column:
    """The bucket of consecutive line numbers a line belongs to."""
    return F.floor((line_no - 1) / bucket_lines).cast("long")


def bucket_bounds(times: DataFrame, keys: list[str]) -> DataFrame:
    """Per bucket: first and last valid time in line order."""
    ts = F.col("timestamp")
    timed_line = F.when(ts.isNotNull(), F.col("line_no"))
    return times.groupBy(*keys).agg(
        F.min_by(ts, timed_line).alias("_bfirst"), F.max_by(ts, timed_line).alias("_blast")
    )


def fill_timestamps(
    logs: DataFrame,
    bucket_lines: int = DEFAULT_BUCKET_LINES,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill, then backward-fill, ``timestamp`` per ``source_path``.

    Rows that share ``source_path`` and ``line_no`` (a file delivered twice)
    are identical, so they receive equal times. Times are not sorted or
    corrected. The result does not depend on ``bucket_lines``. If ``logs``
    already has a ``_bucket`` column (and is partitioned by it), it is used;
    ``bounds`` may supply :func:`bucket_bounds` computed more cheaply.
    """
    columns = [c for c in logs.columns if c != "_bucket"]
    bucketed = logs if "_bucket" in logs.columns else logs.withColumn("_bucket", bucket_of(F.col("line_no"), bucket_lines))
    in_bucket = Window.partitionBy("source_path", "_bucket").orderBy("line_no")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = bucketed.withColumn("_ffill", F.last("timestamp", ignorenulls=True).over(running))
    if bounds is None:
        bounds = bucket_bounds(bucketed, ["source_path", "_bucket"])
    by_file = Window.partitionBy("source_path").orderBy("_bucket")
    carried = bounds.select(
        "source_path",
        "_bucket",
        F.last("_blast", ignorenulls=True)
        .over(by_file.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
        F.first("_bfirst", ignorenulls=True)
        .over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_file_first"),
    )
    filled = windowed.join(carried, ["source_path", "_bucket"], "left")
    return filled.select(
        *[
            F.coalesce(F.col("_ffill"), F.col("_carry"), F.col("_file_first")).alias(c)
            if c == "timestamp"
            else F.col(c)
            for c in columns
        ]
    )
