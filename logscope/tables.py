"""Reading the input tables of a data folder, and deriving ``logs`` from them.

A data folder holds one Parquet table per name (``log_lines.parquet``,
``incidents.parquet``, ...). Reads name only the columns the jobs use, so
Parquet column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logscope import config
from logscope.operators.parsing import LOG_COLUMNS, LOGS_SCHEMA
from logscope.plans.ingest import ingest_log_files, write_logs
from logscope.session import ensure_utc, new_output_dir, ship_package
from logscope.sources import storage


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    ensure_utc(spark)
    ship_package(spark)
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected log line table (without its delivery time)."""
    return read_table(spark, tables_dir, "log_lines").select(
        "source_path", "source_file", "source_rank", "line_no", "raw_line"
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """A written logs table; one without rows has no files to tell its columns."""
    return spark.read.schema(f"{LOGS_SCHEMA}, day date").parquet(path).select(*LOG_COLUMNS)


_WRITTEN_LOGS: dict[tuple, str] = {}


def logs(spark: SparkSession, tables_dir: str, cap: int | None = config.MAX_LINES_PER_FILE) -> DataFrame:
    """The unified, time-filled ``logs`` table of a data folder's log lines.

    The lines are ingested once per session and data folder and written to
    the shared folder (partitioned by day); later calls read that table, so
    every query reads parsed rows instead of parsing again. Only here is the line
    cap on by default: the analyses of a folder read each file's first lines. A rewrite of the
    input (other file sizes or times) is ingested afresh.
    """
    source = os.path.join(tables_dir, "log_lines.parquet")
    key = (id(spark.sparkContext), os.path.abspath(tables_dir), cap, storage.fingerprint(spark, source))
    path = _WRITTEN_LOGS.get(key)
    if path is None or not storage.exists(spark, path):
        path = new_output_dir(spark, "logs")
        write_logs(ingest_log_files(log_lines(spark, tables_dir), cap=cap, check_empty=False), path)
        _WRITTEN_LOGS[key] = path
    return read_logs(spark, path)
