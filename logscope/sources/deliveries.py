"""Log lines from whole files that were delivered as bytes."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope import config
from logscope.sources.archives import split_lines
from logscope.sources.log_lines import rank_of

_BATCH_LINES = 8192


def base_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.element_at(F.split(path, "/"), -1)


def _file_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, rows = ["source_path", "delivery_id", "line_no", "raw_line"], []
    for batch in batches:
        for path, delivery, content in zip(batch["source_path"], batch["delivery_id"], batch["content"]):
            for number, line in enumerate(split_lines(io.BytesIO(content)), start=1):
                rows.append((path, delivery, number, line))
                if len(rows) == _BATCH_LINES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def scan_log_deliveries(deliveries: DataFrame, names: Sequence[str] = config.LOG_FILES) -> DataFrame:
    """Every line of the delivered files that have a configured name, numbered from 1, with its ``delivery_id``.

    Lines end at LF, CRLF or a lone CR. Bytes that aren't UTF-8 become U+FFFD.
    """
    name = base_name(F.col("source_path"))
    lines = (
        deliveries.filter(name.isin(*names)).select("source_path", "delivery_id", "content")
        .mapInPandas(_file_lines, "source_path string, delivery_id long, line_no long, raw_line string")
    )
    return lines.select(
        name.alias("source_file"), rank_of(name, names).alias("source_rank"), "source_path", "line_no", "raw_line", "delivery_id")
