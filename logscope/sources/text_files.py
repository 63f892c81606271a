"""Numbered lines from plain text log files.

Spark's text source gives lines without numbers, and a large file is split
across tasks. So the lines are read once and stored with their file, their
split's start and a number that rises within the split. From the stored rows come
the number of lines in each split, and from running sums of those each split's
first line number. As everything after the scan reads what it stored, the result
doesn't depend on how the files were split.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope import config
from logscope.session import new_output_dir
from logscope.sources.log_lines import rank_of

LISTINGS_PER_CORE = 2
_LOG = logging.getLogger(__name__)
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TAGGED = "source_path string, _block long, _id long, raw_line string"


def read_log_text_files(
    spark: SparkSession,
    folders: Sequence[str],
    names: Sequence[str] = config.LOG_FILES,
) -> DataFrame:
    """Read the configured base names from each folder as ``raw_lines``.

    A listed name missing from a folder is skipped; unlisted files are not
    read. Lines split at LF, CRLF or a lone CR; bad UTF-8 is replaced.
    """
    fs_paths = _existing_files(spark, folders, names)
    if not fs_paths:
        return spark.createDataFrame(
            [], "source_file string, source_rank int, source_path string, line_no long, raw_line string"
        )
    return _numbered(spark.read.text(fs_paths), names)


def read_log_text_tree(spark: SparkSession, root: str, names: Sequence[str] = config.LOG_FILES) -> DataFrame:
    """The same for all files with a configured base name anywhere below ``root``.

    Spark lists folders in up to 10,000 tasks, one for each folder, and every task
    reports to the driver. Here there are only as many as keep all cores busy.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "{" + ",".join(names) + "}")
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, str(LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        scan = reader.text(root)
    finally:
        spark.conf.set(_LISTING, before)
    return _numbered(scan, names)


def _numbered(scan: DataFrame, names: Sequence[str]) -> DataFrame:
    path = new_output_dir(scan.sparkSession, "text-lines")
    scan.select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.make_valid_utf8("value").alias("raw_line"),
    ).write.parquet(path)
    lines = scan.sparkSession.read.schema(_TAGGED).parquet(path)
    splits = lines.groupBy("source_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first_id")
    )
    by_file = Window.partitionBy("source_path").orderBy("_block")
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("_rows")
    base = F.element_at(F.split("source_path", "/"), -1)
    return lines.join(offsets, ["source_path", "_block"]).select(
        base.alias("source_file"),
        rank_of(base, names).alias("source_rank"),
        "source_path",
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).alias("line_no"),
        F.regexp_replace("raw_line", r"\r$", "").alias("raw_line"),
    )


def _existing_files(spark: SparkSession, folders: Sequence[str], names: Sequence[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for folder in folders:
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, name))
            if path.getFileSystem(conf).exists(path):
                found.append(posixpath.join(folder, name))
            else:
                _LOG.warning("log file not found, skipped: %s", posixpath.join(folder, name))
    return found
