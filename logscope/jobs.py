"""Ready-to-run jobs over a data folder: each takes ``(spark, tables_dir)``.

A data folder holds the input tables as Parquet (``log_lines``,
``log_archives``, ``incidents``, ``incident_vectors``, ``chat_turns``,
``question_vectors``, ``model_replies``). Every job reads whole tables and
returns a DataFrame; jobs that persist something write it under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back. Jobs that need a model use :class:`OfflineModel` or
:class:`HashingEmbedder`; pass your own model to the library functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope import config, tables
from logscope.operators import (
    chat,
    claims,
    correlation,
    evidence,
    filling,
    incidents as inc,
    inference,
    known_failures,
    layouts,
    matching,
    overview,
    parsing,
    replies,
    requests,
    signatures,
    tfidf,
    vectors,
)
from logscope.operators.prompts import SYSTEM_PROMPT, question_prompt
from logscope.plans import answers, indexes, ingest, investigation, report, text_search
from logscope.session import new_output_dir
from logscope.sources import archives, incidents as inc_source, log_lines as lines

KEYS = chat.KEYS
MODEL_CALLS = 16  # calls of a model that run at once


def _scanned(spark: SparkSession, d: str) -> DataFrame:
    return lines.scan_log_files(tables.log_lines(spark, d))


def _non_blank(spark: SparkSession, d: str) -> DataFrame:
    return parsing.drop_blank_lines(_scanned(spark, d))


# Scans and ingestion -------------------------------------------------------


def scan_log_files(spark: SparkSession, d: str) -> DataFrame:
    """Lines of the configured files, ranked, one trailing CR removed."""
    return _scanned(spark, d)


def scan_log_archives(spark: SparkSession, d: str) -> DataFrame:
    """Lines of the configured members of every delivered archive."""
    return archives.scan_log_archives(tables.read_table(spark, d, "log_archives"))


def union_log_sources(spark: SparkSession, d: str) -> DataFrame:
    """Loose-file lines and archive lines in one raw line table."""
    return lines.union_log_sources(scan_log_files(spark, d), scan_log_archives(spark, d))


def drop_blank_lines(spark: SparkSession, d: str) -> DataFrame:
    """Non-blank lines with their original numbers."""
    return _non_blank(spark, d)


def cap_lines_per_source(spark: SparkSession, d: str) -> DataFrame:
    """Lines 1..50,000 of every file."""
    return parsing.cap_lines_per_source(_scanned(spark, d))


def parse_log_lines(spark: SparkSession, d: str) -> DataFrame:
    """Every non-blank line parsed; times not yet filled."""
    return parsing.parse_log_lines(_non_blank(spark, d))


def extract_log_fields(spark: SparkSession, d: str) -> DataFrame:
    """The five named fields of every matched line."""
    return parsing.extract_log_fields(_non_blank(spark, d))


def parse_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Time token and UTC timestamp of every matched line."""
    return parsing.parse_timestamps(_non_blank(spark, d))


def normalize_severity(spark: SparkSession, d: str) -> DataFrame:
    """Raw level tokens, their severity and line counts."""
    return parsing.normalize_severity(_non_blank(spark, d))


def fill_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Parsed lines with times filled within each file."""
    return filling.fill_timestamps(parsing.parse_log_lines(_non_blank(spark, d)))


def _written_logs(logs: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(logs.sparkSession, name)
    ingest.write_logs(logs, path)
    return tables.read_logs(logs.sparkSession, path)


def ingest_all_layouts(spark: SparkSession, d: str) -> DataFrame:
    """Ingest lines of all known layouts, write the logs table and read it back."""
    path = new_output_dir(spark, "all-layouts")
    ingest.write_logs(ingest.ingest_all_layouts(_scanned(spark, d)), path)
    schema = f"{parsing.LOGS_SCHEMA}, layout int, day date"
    return spark.read.schema(schema).parquet(path).select(*layouts.LAYOUT_COLUMNS)


def ingest_log_files(spark: SparkSession, d: str) -> DataFrame:
    """Write the logs table from the collected lines and return it.

    Fails when the configured files have no lines. The written table is the
    one every other job over this folder reads in the same session.
    """
    if _scanned(spark, d).isEmpty():
        raise RuntimeError("no log lines were found for the configured files")
    return tables.logs(spark, d)


def ingest_log_archives(spark: SparkSession, d: str) -> DataFrame:
    """Write the logs table from the delivered archives and return it."""
    return _written_logs(
        ingest.ingest_log_archives(tables.read_table(spark, d, "log_archives"), cap=config.MAX_LINES_PER_FILE),
        "logs-from-archives",
    )


def ingest_logs(spark: SparkSession, d: str) -> DataFrame:
    """Write one logs table from the collected lines and the archives together."""
    logs = ingest.ingest_logs(tables.log_lines(spark, d), tables.read_table(spark, d, "log_archives"))
    return _written_logs(logs, "logs-all-sources")


def parse_quality_by_file(spark: SparkSession, d: str) -> DataFrame:
    """Blank, unparsed, unknown-level, untimed and unfilled lines per file."""
    return overview.parse_quality_by_file(_scanned(spark, d))


# Failures and signatures ---------------------------------------------------


def critical_events(spark: SparkSession, d: str) -> DataFrame:
    """All failure events."""
    return signatures.critical_events(tables.logs(spark, d))


def message_signature(spark: SparkSession, d: str) -> DataFrame:
    """Every failure event with its signature."""
    return signatures.message_signature(tables.logs(spark, d))


def error_signatures(spark: SparkSession, d: str) -> DataFrame:
    """Failure events grouped by signature."""
    return signatures.error_signatures(tables.logs(spark, d))


def top_error_signatures(spark: SparkSession, d: str) -> DataFrame:
    """The 15 most frequent signatures."""
    return signatures.top_error_signatures(tables.logs(spark, d))


def failures_by_component(spark: SparkSession, d: str) -> DataFrame:
    """The 10 components with the most failures."""
    return signatures.failures_by_component(tables.logs(spark, d))


def repeated_failures(spark: SparkSession, d: str) -> DataFrame:
    """Component and signature pairs failing at least twice."""
    return signatures.repeated_failures(tables.logs(spark, d))


def signature_daily_counts(spark: SparkSession, d: str) -> DataFrame:
    """Failures per signature and day."""
    return signatures.signature_daily_counts(tables.logs(spark, d))


def signature_source_onsets(spark: SparkSession, d: str) -> DataFrame:
    """Where each failure signature started: first time per source file."""
    return signatures.signature_source_onsets(_all_logs(spark, d))


def errors_matching(spark: SparkSession, d: str) -> DataFrame:
    """Failure events mentioning 'kiln temperature probe'."""
    return matching.errors_matching(tables.logs(spark, d))


def count_errors_matching(spark: SparkSession, d: str) -> DataFrame:
    """How many failure events mention 'kiln temperature probe'."""
    return matching.count_errors_matching(tables.logs(spark, d))


def affected_after_first(spark: SparkSession, d: str) -> DataFrame:
    """Components failing after the first 'conveyor encoder read' failure."""
    return matching.affected_after_first(tables.logs(spark, d))


# Overview ------------------------------------------------------------------


def log_overview(spark: SparkSession, d: str) -> DataFrame:
    """Total rows, failure rows, distinct sources."""
    return overview.log_overview(tables.logs(spark, d))


def severity_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Rows per severity."""
    return overview.severity_distribution(tables.logs(spark, d))


def records_per_source(spark: SparkSession, d: str) -> DataFrame:
    """Rows per source file."""
    return overview.records_per_source(tables.logs(spark, d))


def severity_by_source(spark: SparkSession, d: str) -> DataFrame:
    """Rows per source file and severity."""
    return overview.severity_by_source(tables.logs(spark, d))


def daily_log_overview(spark: SparkSession, d: str) -> DataFrame:
    """Headline counts per UTC day."""
    return overview.daily_log_overview(tables.logs(spark, d))


def hourly_failures_by_source(spark: SparkSession, d: str) -> DataFrame:
    """Failures per hour and source file."""
    return overview.hourly_failures_by_source(tables.logs(spark, d))


def log_timeline(spark: SparkSession, d: str) -> DataFrame:
    """All log rows with their position in event order."""
    return overview.log_timeline(tables.logs(spark, d))


# Correlation ---------------------------------------------------------------


def correlated_windows(spark: SparkSession, d: str) -> DataFrame:
    """Five-minute windows with failures from two or more sources."""
    return correlation.correlated_windows(tables.logs(spark, d))


def correlated_windows_custom_width(spark: SparkSession, d: str) -> DataFrame:
    """Seven-minute windows counted from midnight of the first failure's day."""
    return correlation.correlated_windows_custom_width(tables.logs(spark, d), 7)


def top_correlated_windows(spark: SparkSession, d: str) -> DataFrame:
    """The 10 busiest correlated windows."""
    return correlation.top_correlated_windows(tables.logs(spark, d))


def window_events(spark: SparkSession, d: str) -> DataFrame:
    """All failure events of the top 10 windows."""
    return correlation.window_events(tables.logs(spark, d)).select(
        "window_start", "rank", *signatures.EVENT_COLUMNS
    )


def window_event_samples(spark: SparkSession, d: str) -> DataFrame:
    """The first 8 events of each of the top 5 windows."""
    return correlation.window_event_samples(tables.logs(spark, d))


def window_source_counts(spark: SparkSession, d: str) -> DataFrame:
    """Failures per correlated window and source file."""
    return correlation.window_source_counts(tables.logs(spark, d))


def window_signature_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Signature pairs seen together in correlated windows."""
    return correlation.window_signature_pairs(tables.logs(spark, d))


# Incidents and retrieval ---------------------------------------------------


def _incidents(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "incidents")


def scan_incidents(spark: SparkSession, d: str) -> DataFrame:
    """The validated incident records."""
    return inc_source.scan_incidents(_incidents(spark, d))


def incident_metadata(spark: SparkSession, d: str) -> DataFrame:
    """Display metadata of every incident."""
    return inc.incident_metadata(_incidents(spark, d))


def incident_documents(spark: SparkSession, d: str) -> DataFrame:
    """Labelled and compact text of every incident."""
    return inc.incident_documents(_incidents(spark, d))


def tfidf_index(spark: SparkSession, d: str) -> DataFrame:
    """TF-IDF weights of every incident's compact document."""
    return tfidf.tfidf_index(_incidents(spark, d))


def build_tfidf_index(spark: SparkSession, d: str) -> DataFrame:
    """Write vocabulary and postings as one version; return the postings."""
    root = new_output_dir(spark, "tfidf-index")
    index, _ = indexes.build_tfidf_index(_incidents(spark, d), root)
    return index


def build_incident_index(spark: SparkSession, d: str) -> DataFrame:
    """Validate incidents and write the dense index; return it."""
    path = new_output_dir(spark, "incident-index")
    index, _ = indexes.build_incident_index(
        _incidents(spark, d), tables.read_table(spark, d, "incident_vectors"), path
    )
    return index


def similar_incidents_tfidf(spark: SparkSession, d: str) -> DataFrame:
    """The 4 nearest incidents of every question by TF-IDF."""
    turns = chat.distinct_turns(tables.read_table(spark, d, "chat_turns"))
    return tfidf.similar_incidents_tfidf(turns, KEYS, "question", _incidents(spark, d))


def similar_incidents_dense(spark: SparkSession, d: str) -> DataFrame:
    """The 4 nearest incidents of every embedded question, exact."""
    return vectors.similar_incidents_dense(
        tables.read_table(spark, d, "question_vectors"), tables.read_table(spark, d, "incident_vectors")
    )


def approx_similar_incidents(spark: SparkSession, d: str) -> DataFrame:
    """The 4 nearest incidents of every embedded question, inverted-file search."""
    result = vectors.approx_similar_incidents(
        tables.read_table(spark, d, "question_vectors"), tables.read_table(spark, d, "incident_vectors")
    )
    return inference.materialize(result, "approx-hits")


def retrieval_query(spark: SparkSession, d: str) -> DataFrame:
    """The report's retrieval text: examples of the top 5 signatures."""
    return report.retrieval_query(signatures.top_error_signatures(tables.logs(spark, d)))


def report_similar_incidents(spark: SparkSession, d: str) -> DataFrame:
    """Past incidents most similar to the current top failures."""
    return report.report_similar_incidents(tables.logs(spark, d), _incidents(spark, d))


def historical_context(spark: SparkSession, d: str) -> DataFrame:
    """Per question, the text listing its similar past incidents."""
    turns = chat.distinct_turns(tables.read_table(spark, d, "chat_turns"))
    incidents = _incidents(spark, d)
    hits = tfidf.similar_incidents_tfidf(turns, KEYS, "question", incidents)
    return evidence.historical_context(turns, KEYS, hits, inc.incident_metadata(incidents))


# Failures set against past incidents ----------------------------------------


def _all_logs(spark: SparkSession, d: str) -> DataFrame:
    return tables.logs(spark, d, cap=None)


def incident_signature_matches(spark: SparkSession, d: str) -> DataFrame:
    """Past incidents whose recorded error is failing again."""
    return known_failures.incident_signature_matches(_all_logs(spark, d), _incidents(spark, d))


def recommend_fixes_by_window(spark: SparkSession, d: str) -> DataFrame:
    """Steps that resolved the failures of each correlated window before."""
    return known_failures.recommend_fixes_by_window(_all_logs(spark, d), _incidents(spark, d))


def trace_failed_requests(spark: SparkSession, d: str) -> DataFrame:
    """Every failed request with its first failure, components and orders."""
    return requests.trace_failed_requests(_all_logs(spark, d))


def audit_answer_claims(spark: SparkSession, d: str) -> DataFrame:
    """Components that stored answers name, with their failures before the question."""
    return claims.audit_answer_claims(_turns(spark, d), _all_logs(spark, d), _incidents(spark, d))


def component_failure_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Minutes in which a component fails far more often than is usual for it."""
    return known_failures.component_failure_bursts(_all_logs(spark, d))


def search_incidents_by_text(spark: SparkSession, d: str) -> DataFrame:
    """The 4 past incidents closest in meaning to every question and to the top failures."""
    root = new_output_dir(spark, "incident-text-index")
    return text_search.search_incidents_by_text(
        _turns(spark, d), _all_logs(spark, d), _incidents(spark, d), inference.TermCountEmbedder(), root
    )


def semantic_log_search(spark: SparkSession, d: str) -> DataFrame:
    """The 40 log messages closest in meaning to every question."""
    return text_search.semantic_log_search(_turns(spark, d), _all_logs(spark, d), inference.TermCountEmbedder())


def evaluate_incident_retrieval(spark: SparkSession, d: str) -> DataFrame:
    """Precision, hit rate and reciprocal rank of TF-IDF and embedding search."""
    return text_search.evaluate_incident_retrieval(_incidents(spark, d), tables.read_table(spark, d, "incident_vectors"))


# Chat ----------------------------------------------------------------------


def _turns(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "chat_turns")


def pending_questions(spark: SparkSession, d: str) -> DataFrame:
    """Questions without an answer yet."""
    return chat.pending_questions(_turns(spark, d))


def question_keywords(spark: SparkSession, d: str) -> DataFrame:
    """Search keywords of every question."""
    return chat.question_keywords(_turns(spark, d))


def recent_turns(spark: SparkSession, d: str) -> DataFrame:
    """The last three answered pairs before every turn."""
    return chat.recent_turns(_turns(spark, d))


def keyword_search(spark: SparkSession, d: str) -> DataFrame:
    """The latest 40 log rows matching each question's keywords."""
    return chat.keyword_search(_turns(spark, d), tables.logs(spark, d))


def question_evidence(spark: SparkSession, d: str) -> DataFrame:
    """Per question, the evidence text for its prompt."""
    return evidence.question_evidence(_turns(spark, d), tables.logs(spark, d))


# Evidence, prompts and models ----------------------------------------------


def evidence_summary(spark: SparkSession, d: str) -> DataFrame:
    """One text block summarising the logs."""
    return evidence.evidence_summary(tables.logs(spark, d))


def correlated_events_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per top window, its header and sample events as text."""
    return evidence.correlated_events_summary(tables.logs(spark, d))


def build_prompts(spark: SparkSession, d: str) -> DataFrame:
    """The analysis prompt and the prompt of every pending question."""
    logs = tables.logs(spark, d)
    incidents = _incidents(spark, d)
    hits = report.report_similar_incidents(logs, incidents)
    analysis = report.analysis_prompt_row(logs, hits).select(
        F.lit("analysis").alias("kind"),
        F.lit(None).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("turn"),
        "prompt",
    )
    questions = answers.question_prompts(_turns(spark, d), logs, incidents).select(
        F.lit("question").alias("kind"), "conv_id", "turn", "prompt"
    )
    return analysis.unionByName(questions).withColumn("system", F.lit(SYSTEM_PROMPT))


def generate_replies(spark: SparkSession, d: str) -> DataFrame:
    """Replies of the offline model to every pending question's log-evidence prompt."""
    turns = _turns(spark, d)
    pending = chat.pending_questions(turns)
    proof = evidence.question_evidence(pending, tables.logs(spark, d))
    history = chat.recent_turns(turns)
    prompts = pending.join(proof, KEYS).join(history, KEYS, "left").select(
        *KEYS,
        question_prompt(
            F.col("question"), F.col("evidence"), F.col("history"), F.lit(evidence.NO_HITS_TEXT)
        ).alias("prompt"),
    )
    called = inference.generate_replies(
        prompts, inference.OfflineModel(), system=SYSTEM_PROMPT, concurrency=MODEL_CALLS
    )
    return inference.materialize(called, "replies")


def embed_texts(spark: SparkSession, d: str) -> DataFrame:
    """Embeddings of every incident document and every question."""
    embedder = inference.HashingEmbedder(64)
    docs = inc.incident_documents(_incidents(spark, d)).select(
        F.lit("incident").alias("item"),
        "incident_id",
        F.lit(None).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("turn"),
        F.col("labelled").alias("text"),
    )
    questions = chat.distinct_turns(_turns(spark, d)).select(
        F.lit("question").alias("item"),
        F.lit(None).cast("string").alias("incident_id"),
        "conv_id",
        "turn",
        F.col("question").alias("text"),
    )
    return inference.embed_texts(docs.unionByName(questions), "text", embedder).drop("text")


def analysis_with_fallback(spark: SparkSession, d: str) -> DataFrame:
    """The analysis record of the logs (offline placeholder without a model)."""
    return report.analysis_with_fallback(tables.logs(spark, d), _incidents(spark, d))


def answer_questions(spark: SparkSession, d: str) -> DataFrame:
    """Answers to every pending question from the offline model."""
    return answers.answer_questions(
        _turns(spark, d), tables.logs(spark, d), _incidents(spark, d), inference.OfflineModel(), concurrency=MODEL_CALLS
    )


# Model replies -------------------------------------------------------------


def _replies(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "model_replies")


def extract_json_replies(spark: SparkSession, d: str) -> DataFrame:
    """The JSON analysis object recovered from every stored analysis reply."""
    return replies.extract_json_replies(_replies(spark, d))


def parse_analysis_replies(spark: SparkSession, d: str) -> DataFrame:
    """Write and return the analysis records of stored replies."""
    return inference.materialize(replies.parse_analysis_replies(_replies(spark, d)), "analysis")


def model_call_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """Failed, retried and unusable model calls per reply kind."""
    return replies.model_call_outcomes(_replies(spark, d))


# Reports -------------------------------------------------------------------


def _analysis(spark: SparkSession, d: str):
    logs = tables.logs(spark, d)
    return report.incident_analysis(logs, _incidents(spark, d)), logs


def incident_analysis_report(spark: SparkSession, d: str) -> DataFrame:
    """Run the full analysis, write its tables and report, return the sections."""
    result, logs = _analysis(spark, d)
    report.write_report(result, logs, new_output_dir(spark, "report"))
    return result.sections


def write_report(spark: SparkSession, d: str) -> DataFrame:
    """Run the full analysis and list the outputs written with their row counts."""
    result, logs = _analysis(spark, d)
    return report.write_report(result, logs, new_output_dir(spark, "report"))



def investigate_windows(spark: SparkSession, d: str) -> DataFrame:
    """An analysis of every correlated window over all log lines, written once and read back."""
    found = investigation.investigate_windows(
        _all_logs(spark, d), _incidents(spark, d), new_output_dir(spark, "window-replies"), concurrency=MODEL_CALLS)
    return inference.materialize(found, "window-analyses")
