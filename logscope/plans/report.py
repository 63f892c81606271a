"""Incident analysis: detect, correlate, retrieve, reason, and write a report.

The evidence (signatures, windows, similar incidents) is computed on Spark
and never depends on the model: a failing or absent model only changes the
reasoning sections, which then hold the fallback record or the offline
placeholder.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope import config
from logscope.operators import correlation, evidence, incidents as inc, replies, signatures, tfidf
from logscope.operators.inference import OfflineModel, TextModel, generate_replies, materialize
from logscope.operators.prompts import SYSTEM_PROMPT, analysis_prompt
from logscope.sources import storage

REPORT_NAME = "incident_report"
ORIGIN_MODEL = "LLM REASONING"
ORIGIN_EVIDENCE = "CURRENT EVIDENCE"
ORIGIN_HISTORY = "HISTORICAL CONTEXT"


def retrieval_query(top_signatures: DataFrame, n: int = 5) -> DataFrame:
    """One row: the examples of the top ``n`` signatures joined by spaces.

    ``system failure`` when there are no signatures at all.
    """
    picked = top_signatures.filter(F.col("rank") <= n)
    text = evidence.ordered_text(F.col("rank"), F.col("example"), " ")
    return picked.agg(F.count(F.lit(1)).alias("_n"), text.alias("_q")).select(
        F.when(F.col("_n") == 0, F.lit(config.EMPTY_RETRIEVAL_QUERY)).otherwise(F.col("_q")).alias("query")
    )


def similar_to_query(query: DataFrame, incidents: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` incidents most similar to a one-row ``query`` by TF-IDF."""
    q = query.select(F.lit(0).cast("long").alias("query_id"), "query")
    hits = tfidf.similar_incidents_tfidf(q, ["query_id"], "query", incidents, k=k)
    meta = inc.incident_metadata(incidents)
    return hits.join(meta, "incident_id", "left").select(
        "rank",
        "incident_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("component_affected", F.lit("")).alias("component_affected"),
        F.coalesce("severity", F.lit("")).alias("severity"),
        "distance",
    )


def report_similar_incidents(logs: DataFrame, incidents: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The past incidents most similar to the current top failures."""
    return similar_to_query(retrieval_query(signatures.top_error_signatures(logs)), incidents, k)


def analysis_prompt_row(
    logs: DataFrame, hits: DataFrame, top_signatures: DataFrame | None = None, top_windows: DataFrame | None = None
) -> DataFrame:
    """One row, ``prompt``: the analysis prompt over the logs and the hits."""
    summary = evidence.evidence_summary(logs, top_signatures, top_windows).scalar()
    correlated = evidence.correlated_events_text(logs).scalar()
    history = evidence.hits_text(hits).scalar()
    return logs.sparkSession.range(1).select(analysis_prompt(summary, correlated, history).alias("prompt"))


def analysis_with_fallback(
    logs: DataFrame,
    incidents: DataFrame,
    model: TextModel | None = None,
    hits: DataFrame | None = None,
    top_signatures: DataFrame | None = None,
    top_windows: DataFrame | None = None,
) -> DataFrame:
    """One analysis record: the model's parsed reply, the fallback, or the placeholder.

    ``origin`` is ``model``, ``fallback`` (the call failed or the reply was
    unusable) or ``offline`` (no model supplied). Results that are at hand
    already can be passed, so that they aren't computed again.
    """
    if hits is None:
        hits = report_similar_incidents(logs, incidents)
    prompt = analysis_prompt_row(logs, hits, top_signatures, top_windows).select(F.lit(0).cast("long").alias("reply_id"), "prompt")
    offline = model is None
    called = generate_replies(prompt, model or OfflineModel(), system=SYSTEM_PROMPT, json_mode=True)
    stored = materialize(called, "analysis-replies") if not offline else called
    parsed = replies.parse_analysis_replies(stored.withColumn("kind", F.lit("analysis")))
    origin = F.when(F.col("fell_back"), F.lit("fallback")).otherwise(F.lit("offline" if offline else "model"))
    return parsed.select(origin.alias("origin"), *replies.ANALYSIS_FIELDS)


def _bullets(col: str, default: str) -> Column:
    items = F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")), lambda x: F.concat(F.lit("- "), x))
    return F.when(F.size(items) == 0, F.lit(default)).otherwise(F.array_join(items, "\n"))


def _or(col: str, default: str) -> Column:
    return F.when(F.coalesce(F.col(col), F.lit("")) == "", F.lit(default)).otherwise(F.col(col))


def report_sections(
    top_signatures: DataFrame, top_windows: DataFrame, hits: DataFrame, analysis: DataFrame
) -> DataFrame:
    """The nine report sections: ``position, section, origin, body``."""
    spark = analysis.sparkSession
    major_line = F.format_string(
        "- [%sx] %s (sources: %s) e.g. %s",
        F.col("count").cast("string"),
        F.col("signature"),
        F.array_join("sources", ", "),
        F.col("example"),
    )
    major = top_signatures.filter(F.col("rank") <= 10).agg(evidence.ordered_text(F.col("rank"), major_line).alias("t"))
    time_line = F.format_string(
        "- #%s %s -> %s: %s events from %s",
        F.col("rank").cast("string"),
        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"),
        F.col("event_count").cast("string"),
        F.array_join("sources_involved", ", "),
    )
    timeline = top_windows.filter(F.col("rank") <= 8).agg(evidence.ordered_text(F.col("rank"), time_line).alias("t"))
    hit_line = F.format_string(
        "- %s: %s (distance %s)",
        F.col("incident_id"),
        F.col("title"),
        F.format_string("%.3f", F.bround("distance", 3)),
    )
    similar = hits.agg(evidence.ordered_text(F.col("rank"), hit_line).alias("t"))

    def evidence_body(df: DataFrame, default: str) -> Column:
        t = df.select("t").scalar()
        return F.when(F.coalesce(t, F.lit("")) == "", F.lit(default)).otherwise(t)

    a = analysis.limit(1)
    model_rows = a.select(
        _or("executive_summary", "N/A").alias("s1"),
        _or("incident_summary", "N/A").alias("s2"),
        _bullets("root_causes", "None provided."),
        _bullets("supporting_evidence", "None provided."),
        _bullets("recommended_actions", "None provided."),
        F.concat(
            F.lit("Level: "), _or("confidence_level", "Unknown"), F.lit("\nRationale: "), _or("confidence_rationale", "N/A")
        ),
    ).toDF("s1", "s2", "s5", "s6", "s8", "s9")
    scalar = {c: model_rows.select(c).scalar() for c in model_rows.columns}
    rows = [
        (1, "Executive summary", ORIGIN_MODEL, F.coalesce(scalar["s1"], F.lit("N/A"))),
        (2, "Incident summary", ORIGIN_MODEL, F.coalesce(scalar["s2"], F.lit("N/A"))),
        (3, "Major issues", ORIGIN_EVIDENCE, evidence_body(major, "No failure signatures were found.")),
        (4, "Timeline", ORIGIN_EVIDENCE, evidence_body(timeline, "No cross-source correlated windows were found.")),
        (5, "Root causes", ORIGIN_MODEL, F.coalesce(scalar["s5"], F.lit("None provided."))),
        (6, "Supporting evidence", ORIGIN_MODEL, F.coalesce(scalar["s6"], F.lit("None provided."))),
        (7, "Similar incidents", ORIGIN_HISTORY, evidence_body(similar, evidence.NO_HITS_TEXT)),
        (8, "Recommended actions", ORIGIN_MODEL, F.coalesce(scalar["s8"], F.lit("None provided."))),
        (9, "Confidence", ORIGIN_MODEL, F.coalesce(scalar["s9"], F.lit("Level: Unknown\nRationale: N/A"))),
    ]
    out = None
    for position, section, origin, body in rows:
        row = spark.range(1).select(
            F.lit(position).cast("int").alias("position"),
            F.lit(section).alias("section"),
            F.lit(origin).alias("origin"),
            body.alias("body"),
        )
        out = row if out is None else out.unionByName(row)
    return out


@dataclass
class IncidentAnalysis:
    """The results of one analysis run; every table is a DataFrame."""

    signatures: DataFrame
    windows: DataFrame
    window_samples: DataFrame
    hits: DataFrame
    analysis: DataFrame
    sections: DataFrame
    run_time: dt.datetime


def incident_analysis(
    logs: DataFrame,
    incidents: DataFrame,
    model: TextModel | None = None,
    run_time: dt.datetime | None = None,
) -> IncidentAnalysis:
    """Signatures, windows, similar incidents and reasoning over persisted logs.

    ``run_time`` is stamped on the report as given (default: the epoch), so
    a rerun over the same data gives the same report.
    """
    run_time = run_time or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    top_sigs = materialize(signatures.top_error_signatures(logs), "signatures")
    top_windows = materialize(correlation.top_correlated_windows(logs), "windows")
    samples = correlation.window_event_samples(logs)
    hits = materialize(similar_to_query(retrieval_query(top_sigs), incidents), "hits")
    analysis = materialize(analysis_with_fallback(logs, incidents, model, hits, top_sigs, top_windows), "analysis")
    sections = report_sections(top_sigs, top_windows, hits, analysis)
    return IncidentAnalysis(top_sigs, top_windows, samples, hits, analysis, sections, run_time)


def report_text(result: IncidentAnalysis, logs: DataFrame) -> DataFrame:
    """One row, ``text``: the Markdown report with a header and nine sections."""
    stamp = result.run_time.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S UTC")
    head = logs.agg(
        F.count(F.lit(1)).alias("rows"), F.array_join(F.sort_array(F.collect_set("source_file")), ", ").alias("sources")
    )
    header = F.concat(
        F.lit(f"# Incident analysis report\n\nGenerated: {stamp}\nLog rows analysed: "),
        head.select(F.col("rows").cast("string")).scalar(),
        F.lit("\nSources: "),
        head.select("sources").scalar(),
    )
    section = F.format_string("## %s [%s]\n\n%s", F.col("section"), F.col("origin"), F.col("body"))
    body = result.sections.agg(evidence.ordered_text(F.col("position"), section, "\n\n").alias("b"))
    return body.select(F.concat_ws("\n\n", header, F.col("b")).alias("text"))


def write_report(result: IncidentAnalysis, logs: DataFrame, out_dir: str, name: str = REPORT_NAME) -> DataFrame:
    """Write every result table and the report text, replacing what earlier runs wrote under the same names.

    The names are those of views: ``<name>_signatures``, ``<name>_windows`` and so
    on to ``<name>_report``. A run writes a new folder under ``out_dir`` and then
    points the views to it, so readers see the old outputs until the new ones
    are whole, and no files are deleted. Returns one row per output with the
    number of rows written.
    """
    spark = logs.sparkSession
    run = storage.new_version(out_dir)
    tables = {
        "signatures": result.signatures,
        "windows": result.windows,
        "window_samples": result.window_samples,
        "hits": result.hits,
        "analysis": result.analysis.limit(1),
    }
    counts = []
    for output, df in tables.items():
        path = os.path.join(run, output)
        df.write.mode("errorifexists").parquet(path)
        counts.append((output, spark.read.parquet(path).count()))
    report_text(result, logs).coalesce(1).write.mode("errorifexists").text(os.path.join(run, "report"))
    counts.append(("report", result.sections.count()))
    storage.commit(spark, run)
    for output, _ in counts:
        kind = "text" if output == "report" else "parquet"
        spark.sql(f"CREATE OR REPLACE VIEW {name}_{output} AS SELECT * FROM {kind}.`{run}/{output}`")
    return spark.createDataFrame(counts, "output string, rows long")


def read_report_output(spark, out_dir: str, name: str) -> DataFrame:
    """One output (``signatures``, ``windows``, ..., ``report``) of the newest run in a folder, without its view."""
    run = storage.latest_version(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no committed report under {out_dir}")
    path = os.path.join(run, name)
    return spark.read.text(path) if name == "report" else spark.read.parquet(path)


# Reference SQL (DuckDB) for the report's retrieval text.
RETRIEVAL_QUERY_SQL = signatures.TOP_ERROR_SIGNATURES_SQL.replace(
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, signature) AS INTEGER) AS rank, *\nFROM groups ORDER BY count DESC, signature LIMIT 15",
    """, top AS (SELECT row_number() OVER (ORDER BY count DESC, signature) AS rank, example FROM groups
             ORDER BY count DESC, signature LIMIT 5)
SELECT CASE WHEN count(*) = 0 THEN 'system failure' ELSE string_agg(example, ' ' ORDER BY rank) END AS query FROM top""",
)
