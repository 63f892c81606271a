"""Small file-system helpers over Hadoop's FileSystem (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a commit flag)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size and modification time of every file under a path (changes on rewrite)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


COMMITTED = "_COMMITTED"


def new_version(root: str) -> str:
    """A new, time-ordered version folder name under ``root`` (not created)."""
    import datetime as dt
    import uuid

    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version: str) -> None:
    """Mark a fully written version folder as visible to readers."""
    write_marker(spark, f"{version}/{COMMITTED}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, if any."""
    for name in reversed(list_dirs(spark, root)):
        candidate = f"{root.rstrip('/')}/{name}"
        if exists(spark, f"{candidate}/{COMMITTED}"):
            return candidate
    return None


def publish(spark: SparkSession, df, final: str, staging_root: str) -> bool:
    """Write ``df`` as Parquet to ``final`` atomically; False if it already exists.

    The data goes to a fresh staging folder that is renamed into place, so a
    reader sees all of it or nothing, and a replayed write is skipped.
    """
    import uuid

    fs, target = _fs(spark, final)
    if fs.exists(target):
        return False
    staging_name = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging_name)
    _, staging = _fs(spark, staging_name)
    if not fs.rename(staging, target):
        fs.delete(staging, True)
        if not fs.exists(target):
            raise RuntimeError(f"could not publish {final}")
        return False
    return True
