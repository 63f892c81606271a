"""Batch answering of pending chat questions with a caller-supplied model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope import config
from logscope.operators import chat, evidence, incidents as inc, tfidf
from logscope.operators.inference import TextModel, generate_replies, materialize
from logscope.operators.prompts import SYSTEM_PROMPT, question_prompt

KEYS = chat.KEYS


def question_prompts(
    chat_turns: DataFrame, logs: DataFrame, incidents: DataFrame, k: int = config.TOP_K
) -> DataFrame:
    """Per pending question: ``conv_id, turn, prompt``.

    The prompt joins the question's log evidence, the TF-IDF hits for the
    question itself, and the conversation's recent turns.
    """
    pending = chat.pending_questions(chat_turns)
    proof = evidence.question_evidence(pending, logs)
    hits = tfidf.similar_incidents_tfidf(pending, KEYS, "question", incidents, k=k)
    past = evidence.historical_context(pending, KEYS, hits, inc.incident_metadata(incidents))
    history = chat.recent_turns(chat_turns)
    joined = (
        pending.join(proof, KEYS, "left")
        .join(past, KEYS, "left")
        .join(history, KEYS, "left")
    )
    return joined.select(
        *KEYS,
        question_prompt(
            F.col("question"),
            F.coalesce("evidence", F.lit("")),
            F.col("history"),
            F.coalesce("context", F.lit(evidence.NO_HITS_TEXT)),
        ).alias("prompt"),
    )


def answer_questions(
    chat_turns: DataFrame,
    logs: DataFrame,
    incidents: DataFrame,
    model: TextModel,
    concurrency: int | None = None,
) -> DataFrame:
    """Answer every pending question; a failed call becomes the answer text.

    Replies are written once before use, so no question is asked twice.
    """
    prompts = question_prompts(chat_turns, logs, incidents)
    called = materialize(
        generate_replies(prompts, model, system=SYSTEM_PROMPT, concurrency=concurrency), "answers"
    )
    return called.select(
        *KEYS,
        F.coalesce(F.col("reply"), F.concat(F.lit("Error: "), F.col("error"))).alias("answer"),
        "error",
        "attempts",
    )
