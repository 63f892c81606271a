"""Answers held against the logs: which components they name, and whether those had failed.

Names are looked up by their first word. A name can only stand in an answer where
that word does, so answers and names are joined on words, and only those pairs are
compared in full. The names are few and go to the answers: Spark would judge the
answers by their compressed size, and send them all instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions import columns as C
from logscope.operators.chat import KEYS
from logscope.operators.parsing import _SQL_TRIM, ALL_LOGS_SQL
from logscope.operators.signatures import critical_rows

WORD_CHARACTER = r"[\p{L}\p{N}_-]"
# A run of word characters, or any other single character for names that have no word.
WORD_PATTERN = r"(?s)[\p{L}\p{N}_-]+|."


def component_names(logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """The distinct components of log rows and past incidents, but for blank ones and ``unknown``."""
    names = logs.select("component").distinct().union(incidents.select("component_affected"))
    return names.filter(~C.is_blank(F.col("component")) & (F.col("component") != "unknown")).distinct()


def _first_word(name: Column) -> Column:
    word = F.regexp_extract(name, WORD_CHARACTER + "+", 0)
    return F.when(word != "", word).otherwise(F.substring(name, 1, 1))


def named_components(answers: DataFrame, names: DataFrame) -> DataFrame:
    """``answers`` joined with every ``component`` that their ``answer`` names.

    A name counts where it stands in the same case, with no letter, digit, ``_`` or
    ``-`` directly before or after it.
    """
    words = F.array_distinct(F.regexp_extract_all("answer", F.lit(WORD_PATTERN), F.lit(0)))
    # Within \Q and \E every character stands for itself; a name may hold \E.
    quoted = F.concat(F.lit(r"\Q"), F.replace("component", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), quoted, F.lit(f"(?!{WORD_CHARACTER})"))
    return (
        answers.withColumn("_word", F.explode(words))
        .join(F.broadcast(names.select("component", _first_word(F.col("component")).alias("_word"))), "_word")
        .filter(F.contains("answer", "component") & F.regexp_like("answer", whole))
        .drop("_word")
    )


def failures_before(claims: DataFrame, logs: DataFrame) -> DataFrame:
    """``claims`` with the number of their component's failures before ``asked_at``.

    Failures are counted per component and time first. Those of the same hour are
    summed up in order of time within that hour, and those of earlier hours from one
    row per component and hour, so no component's failures meet in one task.
    """
    at = F.unix_micros("timestamp")
    failures = (
        critical_rows(logs).filter(F.col("timestamp").isNotNull())
        .join(claims.select("component").distinct(), "component", "left_semi")
        .groupBy("component", at.alias("_at")).agg(F.count("*").alias("_n"))
    )
    asked = claims.withColumn("_at", F.unix_micros("asked_at"))
    points = asked.select("component", "_at", F.lit(0).cast("long").alias("_n")).distinct().withColumn("_asked", F.lit(True))
    hour = F.floor(F.col("_at") / 3_600_000_000)
    events = failures.withColumn("_asked", F.lit(False)).unionByName(points).withColumn("_hour", hour)
    within = Window.partitionBy("component", "_hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("component").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("component", "_hour").agg(F.sum("_n").alias("_sum")).select(
        "component", "_hour", F.sum("_sum").over(earlier).alias("_earlier"))
    counted = (
        events.withColumn("_within", F.sum("_n").over(within)).filter("_asked").join(hours, ["component", "_hour"])
        .select("component", "_at", (F.coalesce("_within", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("failures"))
    )
    return asked.hint("merge").join(counted, ["component", "_at"]).drop("_at")


def audit_answer_claims(turns: DataFrame, logs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per answer and component that it names: the component's failures before the question.

    0 means that the logs don't support the answer. Repeated turns count once, and
    those without an answer give no rows.
    """
    answers = turns.filter(F.col("answer").isNotNull()).select(*KEYS, "answer", "asked_at")
    claims = named_components(answers, component_names(logs, incidents)).select(*KEYS, "component", "asked_at").distinct()
    return failures_before(claims, logs).select(*KEYS, "component", "failures")


# Reference SQL (DuckDB): every answer is compared with every name.
AUDIT_ANSWER_CLAIMS_SQL = ALL_LOGS_SQL + f"""
, names AS (
    SELECT component FROM logs UNION SELECT component_affected FROM incidents
), turns AS (
    SELECT DISTINCT conv_id, turn, answer, timezone('UTC', asked_at) AS asked_at FROM chat_turns WHERE answer IS NOT NULL
), claims AS (
    SELECT conv_id, turn, component, asked_at FROM turns, names
    WHERE component <> 'unknown' AND trim(component, '{_SQL_TRIM}') <> '' AND contains(answer, component)
      AND regexp_matches(answer, '(^|[^\\p{{L}}\\p{{N}}_-])' || regexp_escape(component) || '([^\\p{{L}}\\p{{N}}_-]|$)')
)
SELECT conv_id, turn, claims.component, count(critical.message) AS failures
FROM claims LEFT JOIN critical ON critical.component = claims.component AND critical.timestamp < claims.asked_at
GROUP BY conv_id, turn, claims.component"""
