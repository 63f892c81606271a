"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; zoneless log times are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without that setting gets a fresh
    private folder, which is then registered as the checkpoint directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="logscope-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make ``logscope`` importable by Python workers (once per context).

    Operators that run Python on executors (archive reading, keyword
    matching, nearest-neighbour scoring, model calls) pickle functions of
    this package by reference. Installed deployments need nothing; otherwise
    the package is zipped and added with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_logscope_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("logscope")
    if spec is not None and "site-packages" in (spec.origin or ""):
        sc._logscope_shipped = True
        return
    target = os.path.join(tempfile.mkdtemp(prefix="logscope-pkg-"), "logscope.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    sc._logscope_shipped = True
