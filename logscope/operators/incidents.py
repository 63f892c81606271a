"""Text forms and display metadata of past incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _joined(name: str, sep: str) -> Column:
    return F.coalesce(F.array_join(F.col(name), sep), F.lit(""))


def metadata_struct() -> Column:
    """id, title, component, severity and comma-joined tags; nulls become ''."""
    return F.struct(
        F.col("incident_id").alias("incident_id"),
        _text("title").alias("title"),
        _text("component_affected").alias("component_affected"),
        _text("severity").alias("severity"),
        _joined("tags", ", ").alias("tags"),
    )


def incident_metadata(incidents: DataFrame) -> DataFrame:
    """The display metadata of each incident, values as stored."""
    return incidents.select(metadata_struct().alias("m")).select("m.*")


def labelled_document() -> Column:
    """Seven labelled lines covering every field, for dense retrieval."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Incident "), _text("incident_id"), F.lit(": "), _text("title")),
        F.concat(F.lit("Component affected: "), _text("component_affected")),
        F.concat(F.lit("Error signature: "), _text("error_signature")),
        F.concat(F.lit("Root cause: "), _text("root_cause")),
        F.concat(F.lit("Resolution steps: "), _joined("resolution_steps", "; ")),
        F.concat(F.lit("Severity: "), _text("severity")),
        F.concat(F.lit("Tags: "), _joined("tags", ", ")),
    )


def compact_document() -> Column:
    """Title, component, signature, cause, steps and tags, space-joined (TF-IDF)."""
    return F.concat_ws(
        " ",
        _text("title"),
        _text("component_affected"),
        _text("error_signature"),
        _text("root_cause"),
        _joined("resolution_steps", "; "),
        _joined("tags", ", "),
    )


def incident_documents(incidents: DataFrame) -> DataFrame:
    """Both text forms of every incident."""
    return incidents.select(
        "incident_id",
        labelled_document().alias("labelled"),
        compact_document().alias("compact"),
    )


# Reference SQL (DuckDB) over the incidents table.
SCAN_INCIDENTS_SQL = "SELECT * FROM incidents"
INCIDENT_METADATA_SQL = """
SELECT incident_id, coalesce(title, '') AS title, coalesce(component_affected, '') AS component_affected,
       coalesce(severity, '') AS severity, coalesce(array_to_string(tags, ', '), '') AS tags
FROM incidents"""
_SQL_STEPS = "coalesce(array_to_string(resolution_steps, '; '), '')"
_SQL_TAGS = "coalesce(array_to_string(tags, ', '), '')"
INCIDENT_DOCUMENTS_SQL = f"""
SELECT incident_id,
       'Incident ' || incident_id || ': ' || coalesce(title, '') || chr(10) ||
       'Component affected: ' || coalesce(component_affected, '') || chr(10) ||
       'Error signature: ' || coalesce(error_signature, '') || chr(10) ||
       'Root cause: ' || coalesce(root_cause, '') || chr(10) ||
       'Resolution steps: ' || {_SQL_STEPS} || chr(10) ||
       'Severity: ' || coalesce(severity, '') || chr(10) ||
       'Tags: ' || {_SQL_TAGS} AS labelled,
       concat_ws(' ', coalesce(title, ''), coalesce(component_affected, ''), coalesce(error_signature, ''),
                 coalesce(root_cause, ''), {_SQL_STEPS}, {_SQL_TAGS}) AS compact
FROM incidents"""
COMPACT_DOCUMENT_SQL_EXPR = (
    "concat_ws(' ', coalesce(title, ''), coalesce(component_affected, ''), coalesce(error_signature, ''), "
    f"coalesce(root_cause, ''), {_SQL_STEPS}, {_SQL_TAGS})"
)
