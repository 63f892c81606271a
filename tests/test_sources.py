"""Zip archives, plain text files, incidents and the union of line sources."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from logscope.sources import archives, incidents, log_lines, text_files


def _zip(members: list[tuple[str, bytes | None]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            if data is None:
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def _archives(spark, items):
    return spark.createDataFrame(items, "archive_path string, content binary")


def test_archive_members(spark):
    content = _zip(
        [
            ("logs/", None),
            ("logs/old/application.log", b"old line\n"),
            ("manifest.txt", b"not a log\n"),
            ("logs/docker.log", b"d1\r\nd2\rd3\n\nd5"),
            ("logs/application.log", b"a1\n\xff\xfebad\n"),
        ]
    )
    rows = archives.scan_log_archives(_archives(spark, [("/in/a.zip", content)])).collect()
    got = {(r.source_file, r.line_no): (r.source_rank, r.source_path, r.raw_line) for r in rows}
    assert got[("application.log", 1)] == (0, "/in/a.zip!logs/application.log", "a1")
    assert got[("application.log", 2)][2] == "��bad"
    assert [got[("docker.log", i)][2] for i in range(1, 6)] == ["d1", "d2", "d3", "", "d5"]
    assert len(rows) == 7


def test_archives_are_independent(spark):
    a = _zip([("application.log", b"x\n")])
    rows = archives.scan_log_archives(_archives(spark, [("/a.zip", a), ("/b.zip", a)])).collect()
    assert sorted(r.source_path for r in rows) == ["/a.zip!application.log", "/b.zip!application.log"]


def test_corrupt_archive_fails(spark):
    with pytest.raises(Exception):
        archives.scan_log_archives(_archives(spark, [("/bad.zip", b"PK\x03\x04 not a zip")])).collect()


def test_text_files_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="logscope-text-")
    lines = [f"line {i}" for i in range(1, 3001)]
    with open(os.path.join(folder, "application.log"), "w", newline="") as f:
        f.write("\r\n".join(lines[:1500]) + "\n" + "\n".join(lines[1500:]) + "\n")
    with open(os.path.join(folder, "other.log"), "w") as f:
        f.write("ignored\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = text_files.read_log_text_files(spark, [folder])
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3000
    assert all(r.raw_line == f"line {r.line_no}" for r in rows)
    assert {r.source_file for r in rows} == {"application.log"}


def test_scan_log_files_ranks_and_skips(spark):
    df = spark.createDataFrame(
        [("/p/plc.log", "plc.log", 9, 1, "x\r"), ("/p/other.log", "other.log", 9, 1, "y")],
        "source_path string, source_file string, source_rank int, line_no long, raw_line string",
    )
    rows = log_lines.scan_log_files(df, ["docker.log", "plc.log"]).collect()
    assert [(r.source_file, r.source_rank, r.raw_line) for r in rows] == [("plc.log", 1, "x")]


def test_union_keeps_duplicates_and_fails_when_empty(spark):
    a = lines_df(spark, [(1, "x")])
    assert log_lines.union_log_sources(a, a).count() == 2
    with pytest.raises(RuntimeError):
        log_lines.union_log_sources(a.filter(F.lit(False)), a.filter(F.lit(False)))


def test_incident_validation(spark):
    schema = "incident_id string, title string"
    ok = spark.createDataFrame([("INC-1", None), ("INC-2", "t")], schema)
    assert incidents.scan_incidents(ok).count() == 2
    for bad in ([("INC-1", "a"), ("INC-1", "b")], [(None, "a")], []):
        with pytest.raises(ValueError):
            incidents.scan_incidents(spark.createDataFrame(bad, schema))


def test_ingest_logs_from_both_sources(spark):
    from logscope.plans import ingest

    # Made-up log lines: one loose file and one archive holding the same file.
    text = b"2026-08-01T09:00:00Z [ERROR] service=a boom\n\nplain\n"
    loose = spark.createDataFrame(
        [("/f/application.log", "application.log", 0, 1, "2026-08-01T09:00:00Z [ERROR] service=a boom"),
         ("/f/application.log", "application.log", 0, 2, ""), ("/f/application.log", "application.log", 0, 3, "plain")],
        "source_path string, source_file string, source_rank int, line_no long, raw_line string",
    )
    archive = _archives(spark, [("/z.zip", _zip([("application.log", text)]))])
    logs = ingest.ingest_logs(loose, archive).collect()
    assert len(logs) == 4
    assert {r.source_path for r in logs} == {"/f/application.log", "/z.zip!application.log"}
    assert all(r.timestamp is not None for r in logs)


def test_incidents_from_json(spark):
    folder = tempfile.mkdtemp(prefix="logscope-inc-")
    # Made-up incident records: an array and a single object.
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('[{"incident_id": "INC-1", "title": "Disk", "tags": ["x"]}, {"incident_id": "INC-2"}]')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"incident_id": "INC-3", "resolution_steps": ["a", "b"]}')
    rows = incidents.scan_incidents(incidents.read_incidents_json(spark, folder)).collect()
    assert sorted(r.incident_id for r in rows) == ["INC-1", "INC-2", "INC-3"]


def test_zip_files_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="logscope-zips-")
    with open(os.path.join(folder, "a.zip"), "wb") as f:
        f.write(_zip([("x/plc.log", b"p1\np2\n")]))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not an archive")
    found = archives.read_zip_files(spark, folder)
    rows = archives.scan_log_archives(found).collect()
    assert [(r.source_file, r.line_no, r.raw_line) for r in sorted(rows, key=lambda r: r.line_no)] == [
        ("plc.log", 1, "p1"), ("plc.log", 2, "p2")
    ]
    assert rows[0].source_path.endswith("a.zip!x/plc.log")


def _python_archive_lines(path):
    import re

    import pandas as pd

    names = ["application.log", "docker.log", "plc.log"]
    out = []
    for r in pd.read_parquet(path).itertuples():
        z = zipfile.ZipFile(io.BytesIO(r.content))
        chosen = {}
        for info in z.infolist():
            base = info.filename.rsplit("/", 1)[-1]
            if not info.filename.endswith("/") and base in names:
                chosen[base] = info
        for base, info in chosen.items():
            text = z.read(info).decode("utf-8", errors="replace")
            parts = re.split(r"\r\n|\r|\n", text) if text else []
            if parts and parts[-1] == "":
                parts = parts[:-1]
            out += [(base, names.index(base), f"{r.archive_path}!{info.filename}", i, line) for i, line in enumerate(parts, 1)]
    return sorted(out)


def test_archive_table_matches_python_reader(spark, sf001):
    from logscope import jobs

    got = sorted(tuple(r) for r in jobs.scan_log_archives(spark, sf001).collect())
    assert got == _python_archive_lines(os.path.join(sf001, "log_archives.parquet"))


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "plc.log").write_text(f"press {i} ready\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "read a tree of text files")
    try:
        assert text_files.read_log_text_tree(spark, str(tmp_path)).count() == 60
        status = context.statusTracker()
        stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert max(stage.numTasks for stage in stages if stage) < 60
