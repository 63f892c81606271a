"""Numbered raw lines: the input of log ingestion.

``raw_lines`` has the columns ``source_file, source_rank, source_path,
line_no, raw_line``. It comes from a collected line table, from zip archives
(:mod:`logscope.sources.archives`) or from plain text files
(:mod:`logscope.sources.text_files`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope import config
from logscope.functions import columns as C

RAW_COLUMNS = ["source_file", "source_rank", "source_path", "line_no", "raw_line"]


def rank_of(name: Column, names: Sequence[str]) -> Column:
    """The 0-based position of a base name in the configured list."""
    rank = F.lit(None).cast("int")
    for position, listed in reversed(list(enumerate(names))):
        rank = F.when(name == F.lit(listed), F.lit(position)).otherwise(rank)
    return rank


def scan_log_files(log_lines: DataFrame, names: Sequence[str] = config.LOG_FILES) -> DataFrame:
    """The lines of the configured files, ranked by the configured order.

    Unlisted base names are ignored and a listed name without a file simply
    contributes no rows. One trailing carriage return is removed from each
    line; a file delivered twice gives its lines twice.
    """
    return log_lines.filter(F.col("source_file").isin(*names)).select(
        "source_file",
        rank_of(F.col("source_file"), names).alias("source_rank"),
        "source_path",
        F.col("line_no").cast("long").alias("line_no"),
        C.without_trailing_cr(F.col("raw_line")).alias("raw_line"),
    )


def union_log_sources(*sources: DataFrame, check_empty: bool = True) -> DataFrame:
    """Concatenate raw line tables, keeping duplicates; fail if all are empty."""
    if not sources:
        raise ValueError("no log sources given")
    result = sources[0].select(*RAW_COLUMNS)
    for other in sources[1:]:
        result = result.unionByName(other.select(*RAW_COLUMNS))
    if check_empty and result.isEmpty():
        raise RuntimeError("no log lines were found in any source")
    return result
