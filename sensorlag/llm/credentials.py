"""Secret scans: find keys and passwords in texts and link the parts of a credential.

Three kinds of span are reported wherever they stand: values assigned to a secret's name
(``assign``), access key identifiers (``access``) and long hexadecimal strings (``hex``).
Three weaker kinds mean little alone: a named user or client (``user``), a long mixed
string (``opaque``) and a service address (``endpoint``).  An interval join within each
document links them: every part reaches ``REACH`` characters to either side, and a weak
part is reported only where its complement lies within reach: a user beside a secret, an
opaque string beside an identifier, an address beside both.

All parts of a document are found in one pass over its text, so the join needs no shuffle.
It sweeps sorted spans and never forms pairs; a text with very many parts costs n log n.

Defined cases: a null text is empty and has no spans; spans of different kinds may overlap.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.words import pieces

REACH = 200
STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "user", "opaque", "endpoint")
IDENTIFIERS, SECRETS = ("access", "user"), ("assign", "hex", "opaque")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}")
_USER = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
                   re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]+")

_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, int]


def _near(spans: list[Span], others: list[Span], blocks: np.ndarray, reach: int) -> np.ndarray:
    """For each span, whether any of ``others`` lies in its block or begins or ends within ``reach`` of it.

    ``blocks`` are the places of blank lines, in order.
    """
    if not spans or not others:
        return np.zeros(len(spans), bool)
    own, other = np.array(spans), np.array(sorted(others))
    last = np.searchsorted(other[:, 0], own[:, 1] + reach, "right")
    furthest = np.concatenate([[-1], np.maximum.accumulate(other[:, 1])])
    same_block = np.isin(np.searchsorted(blocks, own[:, 0]), np.searchsorted(blocks, other[:, 0]))
    return same_block | (furthest[last] >= np.maximum(own[:, 0] - reach, 0))


def find_spans(text: str, reach: int = REACH) -> list[Span]:
    """``(start, end, kind number)`` of everything reported in a text, in order."""
    found: dict[str, list[Span]] = {
        "assign": [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12],
        "access": [(*m.span(), 1) for m in _ACCESS.finditer(text)],
        "hex": [(*m.span(), 2) for m in _HEX.finditer(text)],
        "opaque": [(*m.span(), 4) for m in _OPAQUE.finditer(text)],
    }
    secrets = [s for k in SECRETS for s in found[k]]
    if secrets:  # without any secret, no weak identifier or address has its complement
        blocks = np.array([m.start() for m in _BLANK_LINE.finditer(text)])
        users = [(*m.span(), 3) for m in _USER.finditer(text)]
        found["user"] = [s for s, near in zip(users, _near(users, secrets, blocks, reach)) if near]
        identifiers = found["access"] + found["user"]
        found["opaque"] = [s for s, near in zip(found["opaque"], _near(found["opaque"], identifiers, blocks, reach)) if near]
        secrets = [s for k in SECRETS for s in found[k]]  # those that are reported
        if identifiers:
            urls = [(*m.span(), 5) for m in _ENDPOINT.finditer(text)]
            both = _near(urls, identifiers, blocks, reach) & _near(urls, secrets, blocks, reach)
            found["endpoint"] = [s for s, near in zip(urls, both) if near]
    return sorted((s for spans in found.values() for s in spans), key=lambda s: (s[0], s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def secret_report(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """Per document: how many spans of each strong kind, a digest of these, and all spans
    as ``kind:start:end`` in characters, ends exclusive."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                spans = [find_spans(t or "", reach) for t in piece.column(1).to_pylist()]
                strong = [[s for s in row if s[2] < len(STRONG_KINDS)] for row in spans]
                counts = [pa.array([sum(s[2] == k for s in row) for row in strong], pa.int64()) for k in range(3)]
                digests = [hashlib.sha256(_joined(row).encode()).hexdigest() for row in strong]
                yield pa.RecordBatch.from_arrays([piece.column(0), *counts, pa.array(digests, pa.string()),
                                                  pa.array(map(_joined, spans), pa.string())],
                                                 ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    picked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, reach: int = REACH) -> str:
    """The text with every reported secret and identifier replaced by its kind in brackets."""
    kept, at = [], 0
    for start, end, kind in find_spans(text, reach):
        if KINDS[kind] == "endpoint" or end <= at:
            continue
        if start >= at:
            kept += [text[at:start], f"[{KINDS[kind]}]"]
        at = end
    return "".join(kept) + text[at:]


def redact_documents(docs: DataFrame, *, text: str = "text", reach: int = REACH) -> DataFrame:
    """All documents and columns, secrets replaced in ``text``; null texts stay null."""
    place, schema = docs.columns.index(text), docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, place):
                texts = [None if t is None else redact(t, reach) for t in piece.column(place).to_pylist()]
                columns = piece.columns
                columns[place] = pa.array(texts, piece.column(place).type)
                yield pa.RecordBatch.from_arrays(columns, schema=piece.schema)

    return docs.mapInArrow(clean, schema)
