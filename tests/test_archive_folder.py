"""Zip archives in a folder are read member by member."""

import zipfile

from pyspark.sql import functions as F

from logscope.sources import archives
from logscope.sources.archives import read_zip_files, scan_archive_folder, scan_log_archives


def test_members_are_dealt_to_tasks_and_give_the_same_lines(spark, tmp_path):
    names = [f"part{i}.log" for i in range(12)]
    (tmp_path / "odd name").mkdir()
    for path in ("a.zip", "odd name/b #1 %20.zip"):
        with zipfile.ZipFile(tmp_path / path, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("old/part3.log", "replaced by the later member")
            archive.writestr("notes.txt", "not a log")
            for name in names:
                archive.writestr(f"new/{name}", f"{name}\r\n\nlast" * 5000)
    assert (tmp_path / "a.zip").stat().st_size > archives._SMALL_FILE
    zipfile.ZipFile(tmp_path / "empty.zip", "w").close()
    got = scan_archive_folder(spark, str(tmp_path), names, partitions=8)
    want = scan_log_archives(read_zip_files(spark, str(tmp_path)), names)
    assert got.count() == want.count() == 2 * 12 * 10_001
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    tasks = got.filter(F.col("source_path").contains("a.zip")).select(F.spark_partition_id()).distinct().count()
    assert tasks >= 6


def test_a_folder_without_archives_has_no_lines(spark, tmp_path):
    assert scan_archive_folder(spark, str(tmp_path)).count() == 0
