"""Log lines from delivered zip archives.

A table of archives is read with one task for each archive or more of them. For
large archives in a folder, :func:`scan_archive_folder` reads only each zip's
directory first and then deals the members to tasks. Members are decompressed as a
stream and emitted in bounded Arrow batches, so a large member never sits whole in
memory.
"""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from logscope import config

RAW_SCHEMA = "source_file string, source_rank int, source_path string, line_no long, raw_line string"
_BATCH_LINES = 8192
_SMALL_FILE = 1024


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Zip files under ``path`` (a folder or glob) as ``archive_path, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
        .selectExpr("path AS archive_path", "content")
    )


def split_lines(member: io.BufferedIOBase) -> Iterator[str]:
    """Decode UTF-8 (bad bytes replaced) and split at LF, CRLF or a lone CR."""
    text = io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline="")
    for line in text:
        if line.endswith("\r\n"):
            yield line[:-2]
        elif line.endswith("\n") or line.endswith("\r"):
            yield line[:-1]
        else:
            yield line


def _kept_members(archive: zipfile.ZipFile, names: Sequence[str]) -> list[zipfile.ZipInfo]:
    """Configured log members; a later member with the same base name wins."""
    chosen: dict[str, zipfile.ZipInfo] = {}
    for info in archive.infolist():
        if info.is_dir():
            continue
        base = _base_name(info)
        if base in names:
            chosen.pop(base, None)
            chosen[base] = info
    return list(chosen.values())


def _base_name(info: zipfile.ZipInfo) -> str:
    return info.filename.replace("\\", "/").rsplit("/", 1)[-1]


def _member_lines(archive: zipfile.ZipFile, info: zipfile.ZipInfo, archive_path: str, names: Sequence[str]) -> Iterator[tuple]:
    base, path = _base_name(info), f"{archive_path}!{info.filename}"
    with archive.open(info) as member:
        for number, line in enumerate(split_lines(member), start=1):
            yield base, names.index(base), path, number, line


def _frames(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while buffer := list(itertools.islice(rows, _BATCH_LINES)):
        yield pd.DataFrame(buffer, columns=_COLUMNS)


def _archive_lines(names: Sequence[str]):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for archive_path, content in zip(batch["archive_path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in _kept_members(archive, names):
                        yield from _member_lines(archive, info, archive_path, names)

    return lambda batches: _frames(rows(batches))


_COLUMNS = ["source_file", "source_rank", "source_path", "line_no", "raw_line"]


def scan_log_archives(
    archives: DataFrame,
    names: Sequence[str] = config.LOG_FILES,
    partitions: int | None = None,
) -> DataFrame:
    """Every line of every configured member of every archive, numbered from 1.

    Directory entries and unlisted members are skipped; within one archive
    the later of two members with the same base name wins. ``source_path``
    is ``archive_path!member``. A corrupt archive fails the job. Pass
    ``partitions`` to spread many archives over more tasks.
    """
    source = archives.select("archive_path", "content")
    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(_archive_lines(tuple(names)), RAW_SCHEMA)


def _open_seekable(path: str):
    """A file that can be read in parts, for a path as Spark lists it (``file:/...``, ``hdfs://...``, ``s3://...``)."""
    scheme, _, rest = path.partition(":")
    uri = f"{scheme}:{'' if rest.startswith('//') else '//'}{quote(rest, safe='/:@')}"
    files, inner = fs.FileSystem.from_uri(uri)
    file = files.open_input_file(inner)
    if file.size() > _SMALL_FILE:
        return file
    # The zip reader looks for records before the start of very short files, which only BytesIO allows.
    with file:
        return io.BytesIO(file.read())


def scan_archive_folder(
    spark: SparkSession, path: str, names: Sequence[str] = config.LOG_FILES, partitions: int | None = None
) -> DataFrame:
    """The lines of all zip files below a folder, as :func:`scan_log_archives` gives them.

    Archives may have any size. One pass reads their directories alone; then each
    member is read by itself, from its place in the file, so the members of one
    archive are read by different tasks. ``partitions`` is their number (default:
    ``spark.sql.shuffle.partitions``).
    """
    names = tuple(names)

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive_path in batch["archive_path"]:
                with _open_seekable(archive_path) as file, zipfile.ZipFile(file) as archive:
                    kept = _kept_members(archive, names)
                yield pd.DataFrame({"archive_path": archive_path, "header_offset": [info.header_offset for info in kept]})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for archive_path, offset in zip(batch["archive_path"], batch["header_offset"]):
                with _open_seekable(archive_path) as file, zipfile.ZipFile(file) as archive:
                    info = next(info for info in archive.infolist() if info.header_offset == offset)
                    yield from _member_lines(archive, info, archive_path, names)

    listed = read_zip_files(spark, path).select("archive_path").mapInPandas(members, "archive_path string, header_offset long")
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks).mapInPandas(lambda batches: _frames(rows(batches)), RAW_SCHEMA)
