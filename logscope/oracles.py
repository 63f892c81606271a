"""Reference SQL (DuckDB dialect) stating what queries return, by query name.

Each statement reads the input tables registered as views under their names
(``log_lines``, ``incidents``, ``chat_turns``, ...) and computes the result
without Spark. The statements live beside the operators they describe; this
module only collects them. Tests compare the Spark jobs with them.
"""

from logscope.operators import (
    claims,
    correlation,
    incidents,
    layouts,
    matching,
    overview,
    parsing,
    requests,
    signatures,
    tfidf,
)
from logscope.plans import report

ORACLE_SQL: dict[str, str] = {
    "scan_log_files": parsing.SCAN_LOG_FILES_SQL,
    "drop_blank_lines": parsing.DROP_BLANK_LINES_SQL,
    "cap_lines_per_source": parsing.CAP_LINES_PER_SOURCE_SQL,
    "parse_log_lines": parsing.PARSE_LOG_LINES_SQL,
    "extract_log_fields": parsing.EXTRACT_LOG_FIELDS_SQL,
    "parse_timestamps": parsing.PARSE_TIMESTAMPS_SQL,
    "normalize_severity": parsing.NORMALIZE_SEVERITY_SQL,
    "fill_timestamps": parsing.FILL_TIMESTAMPS_SQL,
    "ingest_log_files": parsing.INGEST_LOG_FILES_SQL,
    "ingest_all_layouts": layouts.INGEST_ALL_LAYOUTS_SQL,
    "parse_quality_by_file": overview.PARSE_QUALITY_BY_FILE_SQL,
    "critical_events": signatures.CRITICAL_EVENTS_SQL,
    "message_signature": signatures.MESSAGE_SIGNATURE_SQL,
    "error_signatures": signatures.ERROR_SIGNATURES_SQL,
    "top_error_signatures": signatures.TOP_ERROR_SIGNATURES_SQL,
    "failures_by_component": signatures.FAILURES_BY_COMPONENT_SQL,
    "repeated_failures": signatures.REPEATED_FAILURES_SQL,
    "signature_daily_counts": signatures.SIGNATURE_DAILY_COUNTS_SQL,
    "signature_source_onsets": signatures.SIGNATURE_SOURCE_ONSETS_SQL,
    "errors_matching": matching.ERRORS_MATCHING_SQL,
    "count_errors_matching": matching.COUNT_ERRORS_MATCHING_SQL,
    "affected_after_first": matching.AFFECTED_AFTER_FIRST_SQL,
    "trace_failed_requests": requests.TRACE_FAILED_REQUESTS_SQL,
    "audit_answer_claims": claims.AUDIT_ANSWER_CLAIMS_SQL,
    "log_overview": overview.LOG_OVERVIEW_SQL,
    "severity_distribution": overview.SEVERITY_DISTRIBUTION_SQL,
    "records_per_source": overview.RECORDS_PER_SOURCE_SQL,
    "severity_by_source": overview.SEVERITY_BY_SOURCE_SQL,
    "daily_log_overview": overview.DAILY_LOG_OVERVIEW_SQL,
    "hourly_failures_by_source": overview.HOURLY_FAILURES_BY_SOURCE_SQL,
    "log_timeline": overview.LOG_TIMELINE_SQL,
    "correlated_windows": correlation.CORRELATED_WINDOWS_SQL,
    "correlated_windows_custom_width": correlation.CORRELATED_WINDOWS_CUSTOM_WIDTH_SQL,
    "top_correlated_windows": correlation.TOP_CORRELATED_WINDOWS_SQL,
    "window_events": correlation.WINDOW_EVENTS_SQL,
    "window_event_samples": correlation.WINDOW_EVENT_SAMPLES_SQL,
    "window_source_counts": correlation.WINDOW_SOURCE_COUNTS_SQL,
    "window_signature_pairs": correlation.WINDOW_SIGNATURE_PAIRS_SQL,
    "scan_incidents": incidents.SCAN_INCIDENTS_SQL,
    "incident_metadata": incidents.INCIDENT_METADATA_SQL,
    "incident_documents": incidents.INCIDENT_DOCUMENTS_SQL,
    "tfidf_index": tfidf.TFIDF_INDEX_SQL,
    "retrieval_query": report.RETRIEVAL_QUERY_SQL,
}
