"""Secret scans: patterns for plain secrets, and parsed structure for encoded ones.

Assignments, access key ids and long hexadecimal runs are reported by pattern
alone. Encoded candidates are decoded first and reported only when the bytes
parse: private keys whose nested lengths add up, and signed tokens whose header
is a JSON object that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import prepare

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
TOKEN_RUN = re.compile(r"[A-Za-z0-9_.-]+")
HEADER_START = "eyJ"  # base64 of a JSON object's first characters
PEM_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[^-]|-(?!----))+)-----END \1-----")
# In JSON and source code line breaks are escaped, and a string can go on in the next one.
ESCAPED_BREAK = re.compile(r"\\+[nr]")
STRING_JOINT = re.compile(r"""["']\s*[+.,\\]?\s*["']""")
PEM_HEADER = re.compile(r"^[ \t]*[A-Za-z][A-Za-z0-9-]*:.*$", re.MULTILINE)
# Base64 of a DER sequence starts with M, that of an OpenSSH private key with its magic word.
KEY_RUN = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-Za-z0-9+/]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{38,}={0,2}")
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Object ids of password-based encryption, as they begin in DER: PKCS #5 and PKCS #12.
ENCRYPTION_IDS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

KINDS = ("assign", "access", "hex", "key", "signed")  # order of spans that start together
BASE_KINDS = KINDS[:3]
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
SPANS_DDL = "array<struct<start:int, rank:int, kind:string, end:int>>"


def der_length(data: bytes, at: int) -> tuple[int, int]:
    """Start and end of the content of the DER element at ``at``; raises ValueError if it doesn't fit."""
    if at + 2 > len(data):
        raise ValueError("no element")
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or start + count > len(data):
            raise ValueError("bad length")
        size, start = int.from_bytes(data[start : start + count], "big"), start + count
    if start + size > len(data):
        raise ValueError("longer than the data")
    return start, start + size


def is_der_key(data: bytes) -> bool:
    """True for a DER sequence that fills the data, starts with a small version
    number and whose elements end exactly where the sequence does."""
    try:
        at, end = der_length(data, 0)
        if data[0] != 0x30 or end != len(data) or data[at : at + 2] != b"\x02\x01" or data[at + 2] > 3:
            return False
        elements = 0
        while at < end:
            _, at = der_length(data, at)
            elements += 1
        return at == end and elements >= 3
    except (ValueError, IndexError):
        return False


def is_encrypted_der_key(data: bytes) -> bool:
    """True for a DER sequence of a password-based encryption method and the bytes encrypted with it."""
    try:
        at, end = der_length(data, 0)
        method, content = der_length(data, at)
        name, name_end = der_length(data, method)
        return (
            data[0] == data[at] == 0x30 and end == len(data) and data[method] == 0x06 and name_end <= content
            and data[name:name_end].startswith(ENCRYPTION_IDS)
            and data[content] == 0x04 and der_length(data, content)[1] == end
        )
    except (ValueError, IndexError):
        return False


def is_openssh_key(data: bytes) -> bool:
    """True when the three length-prefixed names after the magic word fit the data."""
    at = len(OPENSSH_MAGIC)
    if not data.startswith(OPENSSH_MAGIC):
        return False
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at + 4 <= len(data)


def is_key(data: bytes) -> bool:
    """True for the bytes of a private key in one of the encodings."""
    return is_der_key(data) or is_encrypted_der_key(data) or is_openssh_key(data)


def from_base64(text: str) -> bytes:
    """The decoded bytes, with or without padding and in either alphabet; empty if invalid."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_pem_key(body: str) -> bool:
    """True when the text between a PEM block's marks holds a key.

    Where its headers say that it is encrypted as a whole, no structure is left
    but the length, a multiple of the cipher's blocks.
    """
    body = STRING_JOINT.sub("", ESCAPED_BREAK.sub("\n", body))
    headers = "".join(PEM_HEADER.findall(body))
    data = from_base64(PEM_HEADER.sub("", body).strip("\"'\\ \t\r\n"))
    return is_key(data) or ("ENCRYPTED" in headers and len(data) >= 16 and len(data) % 8 == 0)


def token_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Places of three parts with dots between them, of which the first could be a header.

    Each run of token characters is read once, however often a header seems to start in it.
    """
    for run in TOKEN_RUN.finditer(text) if HEADER_START in text else ():
        parts, at, i = run[0].split("."), run.start(), 0
        while i + 2 < len(parts):
            header = parts[i].find(HEADER_START)
            size = 1
            if 0 <= header < len(parts[i]) - len(HEADER_START) and parts[i + 1]:
                size = 3
                yield at + header, at + sum(map(len, parts[i : i + 3])) + 2
            at += sum(map(len, parts[i : i + size])) + size
            i += size


def is_signed_token(text: str) -> bool:
    """True when the first part is a JSON object with an ``alg`` and the second one is base64 too.

    A header that is nested too deeply to be parsed isn't one.
    """
    header, payload, _ = text.split(".")
    try:
        return "alg" in dict(json.loads(from_base64(header))) and bool(from_base64(payload))
    except (ValueError, TypeError, RecursionError):
        return False


def spans_of(text: str | None) -> list[tuple[int, int, str, int]]:
    """All spans as (start, rank of the kind, kind, end), sorted."""
    if not text:
        return []
    found = [(m.start(), "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    runs = list(HEX_RUN.finditer(text))
    found += [(m.start(), "hex", m.end()) for m in runs]
    keys = {(m.start(), m.end()) for m in runs if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))}
    if "PRIVATE KEY-----" in text:
        keys |= {(m.start(), m.end()) for m in PEM_BLOCK.finditer(text) if is_pem_key(m[2])}
    keys |= {(m.start(), m.end()) for m in KEY_RUN.finditer(text) if is_key(from_base64(m[0]))}
    found += [(start, "key", end) for start, end in keys]
    found += [(start, "signed", end) for start, end in token_candidates(text) if is_signed_token(text[start:end])]
    return sorted((start, KINDS.index(kind), kind, end) for start, kind, end in found)


def redacted(text: str, spans: list[tuple[int, int, str, int]], mask: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    parts, at = [], 0
    for start, _, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(documents: DataFrame, text_column: str = "text", output_column: str = "secrets") -> DataFrame:
    """Add the spans of secrets in each text: start, kind and end in characters, end exclusive.

    All rows and columns stay, repeated rows included. A null or empty text has
    no spans. A column already named like the output is replaced.
    """
    prepare(documents.sparkSession)

    @F.arrow_udf(SPANS_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        names = ("start", "rank", "kind", "end")
        return pa.array([[dict(zip(names, s)) for s in spans_of(t)] for t in texts.to_pylist()], SPANS)

    return documents.withColumn(output_column, scan(F.col(text_column)))


def redact_secrets(documents: DataFrame, text_column: str = "text", mask: str = "[redacted]") -> DataFrame:
    """Replace every secret in each text by ``mask``; other texts, null ones too, stay as they are."""
    prepare(documents.sparkSession)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        found = ((text, spans_of(text)) for text in texts.to_pylist())
        return pa.array([redacted(text, spans, mask) if spans else text for text, spans in found], pa.string())

    return documents.withColumn(text_column, redact(F.col(text_column)))


def spans_text(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of the given kinds as ``kind:start:end``, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
