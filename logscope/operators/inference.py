"""Batch inference with caller-supplied models: text generation and embedding.

A text model is any callable ``model(prompt, system, json_mode) -> str``; an
embedder is any callable ``embedder(texts) -> list of vectors``. Both run on
executors inside Arrow-batched pandas functions. Model calls are not
repeatable, so :func:`materialize` writes replies once before they are
reused by later steps.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.session import new_output_dir

TextModel = Callable[[str, "str | None", bool], str]


class OfflineModel:
    """A model stand-in for runs without a language model.

    It makes no call; it answers with a labelled placeholder so the data
    flow, and every evidence section, works unchanged. Analysis requests get
    a JSON object whose confidence is ``N/A``.
    """

    NOTE = "Offline mode: no language model was called; see the measured evidence sections."

    def __call__(self, prompt: str, system: str | None = None, json_mode: bool = False) -> str:
        if json_mode:
            return json.dumps(
                {
                    "executive_summary": self.NOTE,
                    "incident_summary": "Placeholder analysis produced without a model.",
                    "root_causes": ["Not assessed offline."],
                    "supporting_evidence": ["See the signature and window sections."],
                    "recommended_actions": ["Review the top signatures and correlated windows."],
                    "confidence_level": "N/A",
                    "confidence_rationale": "No model was run.",
                }
            )
        return self.NOTE


def _call_rows(model: TextModel, system: str | None, json_mode: bool, attempts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies, errors, tries = [], [], []
            for prompt in batch["prompt"]:
                reply, error, used = None, None, 0
                for attempt in range(1, attempts + 1):
                    used = attempt
                    try:
                        reply = str(model(prompt, system, json_mode)).strip()
                        error = None
                        break
                    except Exception as exc:  # any model failure is recorded, not raised
                        error = f"{type(exc).__name__}: {exc}"
                replies.append(reply)
                errors.append(error)
                tries.append(used)
            out = batch.drop(columns=["prompt"])
            out["reply"] = replies
            out["error"] = errors
            out["attempts"] = np.asarray(tries, dtype=np.int32)
            yield out

    return run


def generate_replies(
    prompts: DataFrame,
    model: TextModel,
    system: str | None = None,
    json_mode: bool = False,
    concurrency: int | None = None,
    attempts: int = 2,
) -> DataFrame:
    """Prompt to stripped reply, error and attempts, for every row.

    ``prompts`` has a ``prompt`` column plus any id columns, which are kept.
    ``concurrency`` bounds how many tasks call the model at once. A failed
    call is retried once (``attempts=2``) without backoff; only the last
    error is kept.
    """
    source = prompts.repartition(concurrency) if concurrency else prompts
    ids = [f for f in prompts.schema.fields if f.name != "prompt"]
    schema = T.StructType(
        ids
        + [
            T.StructField("reply", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("attempts", T.IntegerType()),
        ]
    )
    return source.mapInPandas(_call_rows(model, system, json_mode, attempts), schema)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and read it back.

    Used for model replies, so a task retry or a second action never calls
    the model again, and to cut long lineages.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class HashingEmbedder:
    """A deterministic bag-of-words embedder by feature hashing.

    Lower-cased word tokens are hashed to ``dim`` signed buckets and the
    vector is scaled to unit length. It needs no model files, so it serves
    offline runs and tests; any other embedder with the same call shape can
    replace it.
    """

    def __init__(self, dim: int = 64):
        self.dim = dim

    def __call__(self, texts: Sequence[str]) -> list[list[float]]:
        import xxhash

        out = []
        for text in texts:
            vec = np.zeros(self.dim)
            for token in re.findall(r"\w\w+", (text or "").lower()):
                h = xxhash.xxh64_intdigest(token)
                vec[h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = np.linalg.norm(vec)
            out.append((vec / norm if norm else vec).astype(np.float32).tolist())
        return out


class TermCountEmbedder:
    """Counts a text's terms in ``dim`` places, chosen by the terms' CRC-32.

    Case doesn't matter. A text without terms gives a zero vector.
    """

    def __init__(self, dim: int = 384):
        self.dim = dim

    def __call__(self, texts: Sequence[str]) -> list[list[float]]:
        places = ([zlib.crc32(t.encode()) % self.dim for t in re.findall(r"\w\w+", (x or "").lower())] for x in texts)
        return [np.bincount(np.array(p, np.int64), minlength=self.dim).astype(np.float32).tolist() for p in places]


def embed_texts(df: DataFrame, text_col: str, embedder: Callable, out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` (array<float>) by running ``embedder`` over Arrow batches."""

    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(embedder(texts.fillna("").tolist()))

    return df.withColumn(out_col, embed(F.col(text_col)))
