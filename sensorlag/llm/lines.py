"""Remove lines that many documents share, such as menus, notices and licence texts.

A line is known by its key: white space at both ends stripped, A-Z lower-cased, then a
128-bit digest.  Most lines occur once, so they should not be moved.  Two Bloom filters find
out which do not: the first holds every key that a document has, the second every key that
the first already held.  Each task fills a pair for its documents; pairs merge piece by piece
(what either second filter holds, or both first ones, was seen twice).  Only lines in the
merged second filter are shuffled, to count their documents exactly.  The keys of a document are
kept as one string of bytes, which all these steps read as arrays of numbers.

The filters take two bytes a line up to ``max_bits``, 32 MB, which every task can hold.
A corpus with more lines fills them up: more lines are suspected and counted than need be,
with the same result.

The keys that enough documents have are few, as a rule, and every task gets them all to cut its
documents where they are.  Beyond ``held_keys`` keys (32 MB) the suspected lines are joined with
them instead.  Keys that make up more than a ten-thousandth of these lines, at most ten thousand by
that rule, are then still looked up where the lines are, so no task gets all lines of a hot key.

Defined cases: a null text is an empty one, and an empty text is one empty line; repeated
rows count as documents of their own; a key counts once a document; with ``keep_first`` the
first line of the document with the smallest id stays (of equal ids, any one row; rows without
an id come last); an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.words import pieces, text_buffer
from sensorlag.plans.common import write_table

WHITE = b" \t\n\v\f\r"
BITS_PER_LINE = 16
MAX_BITS = 1 << 28
SLICE_BITS = 1 << 20
TASK_KEYS = 1 << 21
MOST_HOT_KEYS = 10_000
HELD_KEYS = 1 << 21
KEY_BYTES = 16
NO_KEY = bytes(KEY_BYTES)


def line_keys(text: bytes, min_chars: int) -> bytes:
    """The keys of all lines in a row; ``NO_KEY`` for lines of fewer than ``min_chars`` characters."""
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(WHITE).lower()
        short = len(line) < min_chars or (min_chars > 1 and len(line.decode()) < min_chars)
        keys.append(NO_KEY if short else hashlib.blake2b(line, digest_size=KEY_BYTES).digest())
    return b"".join(keys)


def _with_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Add ``keys``, those of all lines in a row, to ``(row, id, text)``; null texts become empty."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 2):
                keys = [line_keys(text, min_chars) for text in piece["text"].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(keys, pa.binary())], ["row", "id", "text", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(add, f"row long, id {kind}, text string, keys binary")


def _lines_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a column of keys: every line's key as a pair of numbers, its document's place in the column, and its own in the document."""
    raw, at = text_buffer(column)
    first = at // KEY_BYTES
    docs = np.repeat(np.arange(len(column)), np.diff(first))
    return raw.view(np.uint64).reshape(-1, 2), docs, np.arange(len(docs)) - first[docs]


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two places of every key in a filter of ``bits`` bits; keys are pairs of numbers."""
    return keys & np.uint64(bits - 1)


def _packed(places: np.ndarray) -> bytes:
    """Marked places of a slice: the places themselves if they take less room than its bits."""
    if len(places) * 4 < SLICE_BITS // 8:
        return places.astype(np.uint32).tobytes()
    marks = np.zeros(SLICE_BITS, bool)
    marks[places] = True
    return np.packbits(marks).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    """The bits of a slice from what ``_packed`` made of it."""
    if len(packed) == SLICE_BITS // 8:
        return np.frombuffer(packed, np.uint8)
    marks = np.zeros(SLICE_BITS, bool)
    marks[np.frombuffer(packed, np.uint32)] = True
    return np.packbits(marks)


def _slices(once: np.ndarray, twice: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Both filters of some keys as packed slices, from their places; empty slices are left out."""
    once, twice = np.sort(once), np.sort(twice)
    for at in np.unique(once // SLICE_BITS):
        edges = np.array([at, at + np.uint64(1)]) * np.uint64(SLICE_BITS)
        yield int(at), *(_packed((places[slice(*np.searchsorted(places, edges))] - edges[0]).astype(np.int64)) for places in (once, twice))


def _seen_twice(lines: DataFrame, bits: int) -> np.ndarray:
    """The second filter over all documents, as ``bits`` bits."""
    names, kinds = ["slice", "once", "twice"], [pa.int32(), pa.binary(), pa.binary()]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = lines_held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, docs = (np.concatenate(part) for part in zip(*held))
            order = np.argsort(keys[:, 0], kind="stable")
            keys, docs = keys[order], docs[order]
            again = (keys[1:, 0] == keys[:-1, 0]) & (docs[1:] != docs[:-1])
            for found in _slices(_slots(keys, bits).ravel(), _slots(keys[1:][again], bits).ravel()):
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(found, kinds)], names)

        for batch in batches:
            keys, docs, _ = _lines_of(batch["keys"])
            known = keys.any(axis=1)
            held.append((keys[known], docs[known] + rows))
            rows += batch.num_rows
            lines_held += len(held[-1][0])
            if lines_held >= TASK_KEYS:
                yield from flush()
                held, lines_held = [], 0
        if lines_held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, *pair in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (_unpacked(p) for p in pair)
                if at in merged:
                    before = merged[at]
                    once, twice = before[0] | once, before[1] | twice | (before[0] & once)
                merged[at] = once, twice
        for at, (_, twice) in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([twice.tobytes()], pa.binary())], ["slice", "twice"])

    filled = lines.select("keys").mapInArrow(fill, "slice int, once binary, twice binary")
    merged = filled.repartition("slice").mapInArrow(merge, "slice int, twice binary")
    seen = np.zeros(max(bits, SLICE_BITS) // 8, np.uint8)
    for found in merged.collect():
        start = found["slice"] * SLICE_BITS // 8
        seen[start:start + SLICE_BITS // 8] = np.frombuffer(found["twice"], np.uint8)
    return seen


def suspected_lines(lines: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, row, id, places)``: keys that probably occur in two documents, with the lines that have them."""
    n = (lines.agg(F.sum(F.octet_length("keys"))).first()[0] or KEY_BYTES) // KEY_BYTES
    bits = min(max_bits, 1 << int(n * BITS_PER_LINE - 1).bit_length())
    seen = lines.sparkSession.sparkContext.broadcast(_seen_twice(lines, bits))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs, places = _lines_of(batch["keys"])
            slots = _slots(keys, bits).astype(np.int64)
            likely = ((seen.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1).all(axis=1) & keys.any(axis=1)
            keys, docs, places = keys[likely], docs[likely], places[likely]
            order = np.lexsort((places, keys[:, 1], keys[:, 0], docs))
            keys, docs, places = keys[order], docs[order], places[order]
            new = np.ones(len(docs), bool)
            new[1:] = (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1]).any(axis=1)
            starts, rows = np.flatnonzero(new), pa.array(docs[new])
            lists = pa.ListArray.from_arrays(np.append(starts, len(docs)).astype(np.int32), pa.array(places.astype(np.int32)))
            found = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY_BYTES), len(starts), [None, pa.py_buffer(keys[new].tobytes())])
            yield pa.RecordBatch.from_arrays([found.cast(pa.binary()), batch["row"].take(rows), batch["id"].take(rows), lists],
                                             ["key", "row", "id", "places"])

    kind = lines.schema["id"].dataType.simpleString()
    return lines.select("row", "id", "keys").mapInArrow(test, f"key binary, row long, id {kind}, places array<int>")


def _common_keys(suspects: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """``(key, n, first_row)``: keys that at least ``min_docs`` documents have, and with ``keep_first`` the first of these."""
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"] if keep_first else F.lit(None).cast("long")
    return suspects.groupBy("key").agg(F.count("*").alias("n"), first.alias("first_row")).filter(F.col("n") >= min_docs)


def _joined_places(suspects: DataFrame, common: DataFrame, keep_first: bool) -> DataFrame:
    """``(row, dropped)``: the numbers of the lines that each document loses."""
    hot = F.col("n") > suspects.count() / MOST_HOT_KEYS
    hot_keys = F.broadcast(common.filter(hot))
    found = suspects.join(hot_keys, "key").unionByName(
        suspects.join(hot_keys.select("key"), "key", "left_anti").join(common.filter(~hot), "key"))
    places = F.col("places")
    if keep_first:
        places = F.when(F.col("row") == F.col("first_row"), F.slice("places", 2, F.size("places"))).otherwise(places)
    return found.groupBy("row").agg(F.flatten(F.collect_list(places)).alias("dropped"))


def _without(batch: pa.RecordBatch, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """``(doc_id, text, n_lines, n_dropped)`` of ``(id, text, keys)`` without the lines at ``places`` of ``docs``, which are in order."""
    dropped, texts = np.bincount(docs, minlength=batch.num_rows), batch["text"]
    changed = dropped > 0
    if changed.any():
        ends, kept = np.cumsum(dropped[changed]), []
        for text, start, end in zip(texts.filter(pa.array(changed)).to_pylist(), ends - dropped[changed], ends):
            lines = text.split("\n")
            gone = set(places[start:end].tolist())
            kept.append("\n".join([line for place, line in enumerate(lines) if place not in gone]) if len(gone) < len(lines) else "")
        texts = pc.replace_with_mask(texts, pa.array(changed), pa.array(kept, texts.type))
    n_lines = pc.divide(pc.binary_length(batch["keys"]).cast(pa.int64()), KEY_BYTES)
    return pa.RecordBatch.from_arrays([batch["id"], texts, n_lines, pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def _cut_by_held_keys(lines: DataFrame, common: DataFrame, keep_first: bool) -> DataFrame:
    """Every document without the lines whose keys are in ``common``, which every task holds, sorted."""
    found = common.select("key", "first_row").toArrow()
    keys = np.frombuffer(b"".join(found["key"].to_pylist()), f"S{KEY_BYTES}")
    order = np.argsort(keys)
    held = lines.sparkSession.sparkContext.broadcast((keys[order], found["first_row"].to_numpy()[order] if keep_first else None))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys, first_rows = held.value
        for batch in batches:
            for piece in pieces(batch, 2):
                keys, docs, places = _lines_of(piece["keys"])
                keys = keys.view(f"S{KEY_BYTES}").ravel()
                at = np.minimum(np.searchsorted(common_keys, keys), max(len(common_keys) - 1, 0))
                gone = common_keys[at] == keys if len(common_keys) else np.zeros(len(keys), bool)
                if keep_first:
                    own = np.flatnonzero(gone)
                    own = own[first_rows[at[own]] == piece["row"].to_numpy()[docs[own]]]
                    gone[own[np.unique(docs[own] * len(common_keys) + at[own], return_index=True)[1]]] = False
                yield _without(piece, docs[gone], places[gone])

    return lines.mapInArrow(cut, _result_type(lines))


def _cut_by_join(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Every document without the lines that ``(row, dropped)`` names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = batch["dropped"]
            docs = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(gone), 0).to_numpy(zero_copy_only=False))
            yield _without(batch, docs, gone.flatten().to_numpy(zero_copy_only=False))

    return lines.join(places, "row", "left").mapInArrow(cut, _result_type(lines))


def _result_type(lines: DataFrame) -> str:
    return f"doc_id {lines.schema['id'].dataType.simpleString()}, text string, n_lines long, n_dropped long"


def drop_common_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10, min_chars: int = 1,
                      keep_first: bool = False, max_bits: int = MAX_BITS, held_keys: int = HELD_KEYS) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every document without the lines of keys that at
    least ``min_docs`` documents have; ``keep_first`` leaves each of them once in the corpus."""
    spark = docs.sparkSession
    picked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    lines = write_table(spark, _with_keys(picked, min_chars), "document_lines")
    suspects = suspected_lines(lines, max_bits)
    common = write_table(spark, _common_keys(suspects, min_docs, keep_first), "common_lines")
    if common.count() <= held_keys:
        return _cut_by_held_keys(lines, common, keep_first)
    return _cut_by_join(lines, _joined_places(write_table(spark, suspects, "suspected_lines"), common, keep_first))
