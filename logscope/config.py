"""Default parameters shared by the operators."""

# Configured log file base names, in order; the position is the source_rank.
LOG_FILES = ("application.log", "docker.log", "plc.log")

# Normalised severities and the subset that counts as a failure.
KNOWN_SEVERITIES = ("DEBUG", "INFO", "WARN", "ERROR", "CRITICAL")
CRITICAL_SEVERITIES = ("ERROR", "CRITICAL")
# Raw level tokens that are renamed before the known-severity check.
SEVERITY_ALIASES = {"WARNING": "WARN", "FATAL": "CRITICAL", "ERR": "ERROR"}

WINDOW_MINUTES = 5            # correlation bin width
MAX_WINDOWS = 10              # windows kept for a report
TOP_SIGNATURES = 15           # signatures kept for a report
MAX_LINES_PER_FILE = 50_000   # optional per-file line cap
SIGNATURE_LENGTH = 200        # characters kept of a signature
TOP_K = 4                     # hits per retrieval query
SEARCH_ROWS = 40              # keyword-search rows per question
SAMPLE_WINDOWS = 5            # windows described in evidence text
SAMPLE_EVENTS = 8             # events shown per described window
HISTORY_TURNS = 3             # question/answer pairs of chat history

# Query used to look up past incidents when there are no failures.
EMPTY_RETRIEVAL_QUERY = "system failure"

# Fixed record used when a model reply is missing or unparsable.
FALLBACK_EXECUTIVE_SUMMARY = (
    "LLM analysis unavailable (Ollama request failed). See raw evidence sections below."
)
FALLBACK_INCIDENT_SUMMARY = "N/A"
FALLBACK_ROOT_CAUSES = ("LLM unavailable",)
FALLBACK_CONFIDENCE = "Low"
FALLBACK_RATIONALE_PREFIX = "LLM call failed: "
