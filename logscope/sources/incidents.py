"""Past incident records and their validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INCIDENT_SCHEMA = (
    "incident_id string, title string, component_affected string, error_signature string, "
    "root_cause string, resolution_steps array<string>, severity string, tags array<string>"
)


def read_incidents_json(spark: SparkSession, path: str) -> DataFrame:
    """Incidents from JSON files holding one object or an array of objects."""
    return spark.read.schema(INCIDENT_SCHEMA).option("multiLine", "true").option(
        "mode", "FAILFAST"
    ).json(path)


def validate_incidents(incidents: DataFrame) -> int:
    """Fail on no rows, a null ``incident_id`` or a repeated one; return the count.

    One aggregate job: the counts are combined per partition before the
    single shuffle of distinct ids.
    """
    stats = incidents.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("incident_id").isNull()).alias("null_ids"),
        F.count_distinct("incident_id").alias("distinct_ids"),
        F.count("incident_id").alias("ids"),
    ).first()
    if stats["rows"] == 0:
        raise ValueError("the incident table has no rows")
    if stats["null_ids"]:
        raise ValueError(f"{stats['null_ids']} incidents have no incident_id")
    if stats["distinct_ids"] != stats["ids"]:
        raise ValueError(f"{stats['ids'] - stats['distinct_ids']} incident ids occur more than once")
    return int(stats["rows"])


def scan_incidents(incidents: DataFrame) -> DataFrame:
    """Validate the incident records, then return them unchanged."""
    validate_incidents(incidents)
    return incidents
