"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logscope-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-test-ck-"))
    from logscope.session import ship_package

    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")
    candidate = os.path.join(DATA_DIR, "odd")
    for p in (candidate, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd tables next to the test data")


def lines_df(spark, rows, path="/logs/app/application.log", name="application.log", rank=0):
    """A raw line table from (line_no, text) pairs of one file."""
    return spark.createDataFrame(
        [(name, rank, path, n, text) for n, text in rows],
        "source_file string, source_rank int, source_path string, line_no long, raw_line string",
    )
