"""Positions of log rows in event order when many events share one time."""

from datetime import datetime, timedelta
from statistics import median

from pyspark.sql import functions as F

from logscope.operators.overview import in_event_order, log_timeline


def busy_logs(spark, rows=20_000):
    """Made-up rows: half of them at one second, a tenth without a time, some repeated."""
    busy = datetime(2024, 5, 1, 12)

    def time(i):
        return None if i % 10 == 3 else busy if i % 2 else busy + timedelta(seconds=i % 977 - 400)

    data = [(time(i), f"{i % 3}.log", i % 3, f"/logs/{i % 3}.log", i // 3 if i % 50 else 1, "api", "INFO", f"m{i}") for i in range(rows)]
    return spark.createDataFrame(
        data, "timestamp timestamp, source_file string, source_rank int, source_path string, line_no long, component string, "
        "severity string, message string").repartition(5)


def test_one_busy_second_is_divided(spark):
    sizes = [r["count"] for r in in_event_order(busy_logs(spark), range_rows=1000).groupBy("_range").count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 3 * median(sizes)


def test_positions_follow_the_event_order(spark):
    logs = busy_logs(spark, 3000)
    got = [r for r in log_timeline(logs, range_rows=100).orderBy("position").collect()]
    key = lambda r: (r.timestamp is None, r.timestamp or datetime.min, r.source_path, r.line_no)
    assert [r.position for r in got] == list(range(1, 3001))
    assert [key(r) for r in got] == sorted(map(key, logs.collect()))
    assert {r.message for r in got} == {f"m{i}" for i in range(3000)}


def test_no_rows_give_no_positions(spark):
    assert log_timeline(busy_logs(spark, 10).limit(0)).collect() == []


def test_a_task_sorts_a_bounded_number_of_rows(spark):
    time = F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(600_000)))
    logs = spark.range(2_600_000).select(
        time.alias("timestamp"), F.lit(0).alias("source_rank"), F.lit("/logs/plc.log").alias("source_path"), F.col("id").alias("line_no"))
    sizes = [r["count"] for r in in_event_order(logs).groupBy("_range").count().collect()]
    assert sum(sizes) == 2_600_000 and max(sizes) < 320_000
