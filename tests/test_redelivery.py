"""Files that are delivered again, and folders of text files."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from logscope.plans import ingest, redelivery

SCHEMA = "delivery_id long, source_path string, delivered_at timestamp, content binary"
GOOD = "2026-05-04T10:0{}:00Z [ERROR] service=pump message {}"


def at(minute):
    return dt.datetime(2026, 5, 4, 12, minute)


def delivery(number, path, minute, *lines, end="\n"):
    return (number, path, at(minute), end.join(lines).encode() if lines else b"")


DELIVERIES = [
    delivery(5, "/a/docker.log", 1, GOOD.format(1, "old"), "no time"),
    delivery(2, "/a/docker.log", 3, "no time", GOOD.format(2, "new"), "", "tail\r"),
    delivery(9, "/b/plc.log", 1, GOOD.format(3, "soon empty")),
    delivery(1, "/b/plc.log", 2),
    delivery(3, "/c/plc.log", 2, "equal times, smaller id"),
    delivery(4, "/c/plc.log", 2, "equal times", "and the larger id", end="\r"),
    delivery(6, "/c/notes.txt", 9, "not a log"),
]
CURRENT = {
    ("/a/docker.log", 1, 2, "no time"), ("/a/docker.log", 2, 2, GOOD.format(2, "new")), ("/a/docker.log", 4, 2, "tail"),
    ("/c/plc.log", 1, 4, "equal times"), ("/c/plc.log", 2, 4, "and the larger id"),
}


@pytest.mark.parametrize("order", [[[0, 1, 2, 3, 4, 5, 6]], [[1, 3], [5, 0], [2, 4], [1, 6]], [[5, 4, 2, 0], [3, 1], [0, 1, 2]]])
def test_newest_delivery_counts_in_any_order_of_merges(spark, tmp_path, order):
    path = str(tmp_path / "logs")
    for run in order:
        redelivery.merge_deliveries(spark.createDataFrame([DELIVERIES[i] for i in run], SCHEMA), path)
    rows = redelivery.read_current_logs(spark, path).collect()
    assert {(r.source_path, r.line_no, r.delivery_id, r.raw_line) for r in rows} == CURRENT and len(rows) == len(CURRENT)
    times = {r.line_no: r.timestamp for r in rows if r.source_path == "/a/docker.log"}
    assert set(times.values()) == {dt.datetime(2026, 5, 4, 10, 2)}


def test_old_deliveries_are_not_parsed_or_written_again(spark, tmp_path):
    path = str(tmp_path / "logs")
    frame = spark.createDataFrame(DELIVERIES, SCHEMA)
    assert redelivery.merge_deliveries(frame, path) == 3
    catalogs = os.listdir(f"{path}/catalog")
    assert redelivery.merge_deliveries(frame, path) == redelivery.merge_deliveries(frame.filter("delivery_id = 5"), path) == 0
    assert os.listdir(f"{path}/catalog") == catalogs


def test_a_table_without_merges_is_empty(spark, tmp_path):
    assert redelivery.read_current_logs(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("split", ["64m", "50b"])
def test_lines_are_numbered_alike_however_files_are_split(spark, tmp_path, split):
    texts = {"1/plc.log": "x\r\ny\r\n\r\n" * 40, "2/plc.log": "one\rtwo\n\nfour", "3/docker.log": b"bad \xff byte\n", "3/other.log": "no"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text if isinstance(text, bytes) else text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = ingest.ingest_log_text_files(spark, str(tmp_path)).select(
            F.regexp_extract("source_path", "([^/]+)/[^/]+$", 1).alias("folder"), "line_no", "raw_line", "source_file").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("1", 3 * i + j, text, "plc.log") for i, (j, text) in itertools.product(range(40), [(1, "x"), (2, "y")])]
    want += [("2", 1, "one", "plc.log"), ("2", 2, "two", "plc.log"), ("2", 4, "four", "plc.log"), ("3", 1, "bad � byte", "docker.log")]
    assert sorted(map(tuple, rows)) == sorted(want)


def test_a_folder_without_text_fails(spark, tmp_path):
    (tmp_path / "plc.log").write_text("\n \n")
    with pytest.raises(RuntimeError, match="no log lines"):
        ingest.ingest_log_text_files(spark, str(tmp_path))
