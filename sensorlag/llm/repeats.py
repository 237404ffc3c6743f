"""Remove long strings that occur more than once in a corpus, to the byte.

A byte goes if a string of ``LENGTH`` bytes around it starts anywhere else, in another
document or the same.  Comparing every suffix with every other would mean sorting the
whole corpus, so the work is cut first, without losing a match:

1. Every string's smallest 16-byte hash is its anchor.  Equal strings have equal anchors,
   so only anchors that occur twice matter.  Neighbouring strings with one anchor form a
   fragment; fragments get a hash of their content.
2. A fragment that occurs twice as a whole is repeated throughout; that needs no text.
   Where an anchor has several different fragments, one copy of each is sent on.
3. Fragments meet by anchor.  Blocks of them are suffix-sorted in two stages, and
   neighbours with a common prefix of ``LENGTH`` bytes are repeated strings.

Copies of a passage, however many, are counted before they are joined and sent on once.
A passage in many documents still gives its anchor as many different fragments, since those
at its edges hold each document's own text.  Fragments of an anchor with more than
``GROUP_BYTES`` are therefore cut into shorter ones: strings that have the anchor's hash at
nearly the same place share the bytes around it, which become the new anchor.  This goes on,
equal fragments being merged each time, until a group is small enough to sort or each
fragment is a single string, whose copies need only be counted.

Defined cases: a null text is empty; texts shorter than ``LENGTH`` stay whole; strings
never cross documents; document ids are unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.streams import sorted_groups
from sensorlag.llm.suffixes import repeated_starts
from sensorlag.llm.words import eight_bytes, mix, pieces, text_buffer
from sensorlag.plans.common import write_table

LENGTH = 200
GRAM = 16
BLOCK_BYTES = 1 << 18
GROUP_BYTES = 1 << 21  # sorting takes up to about a hundred times as much memory

_SEGMENT = 1 << 19  # strings handled at once; positions must fit the low bits of a key
_PLACE = np.uint64((1 << 20) - 1)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(1 << 20, base, np.uint64)]))


_BASE = 0x5851F42D4C957F2D
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Fragments(NamedTuple):
    """Runs of neighbouring strings with one anchor; ``start`` and ``end`` are bytes of the
    piece, ``inner`` tells whether the anchor occurs twice within the run."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    inner: np.ndarray


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _segment(raw: np.ndarray, inside: np.ndarray, length: int, width: int | None) -> tuple[np.ndarray, ...]:
    """Fragments of one stretch; ``inside`` flags strings that lie in one document."""
    view = eight_bytes(raw)[:len(raw) - 7].copy()
    grams = view[:-8] * _ODD[0] + view[8:] * _ODD[1]
    grams ^= grams >> np.uint64(29)
    grams *= _ODD[2]
    places = np.arange(len(grams), dtype=np.uint64)
    keys = _smallest((grams & ~_PLACE) | places, length - GRAM + 1)
    starts = np.flatnonzero(inside)
    keys = keys[starts]
    anchors = keys >> np.uint64(20)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(grams * _UP[:len(grams)])])
    content = lambda begin, end: mix((sums[end - GRAM + 1] - sums[begin]) * _DOWN[begin] + (end - begin).astype(np.uint64))
    if width:
        place = (keys & _PLACE).astype(np.int64)
        least = (place - starts) // width * width
        most = np.minimum(least + width - 1, length - GRAM)
        anchors = content(place - least, place - most + length)
    breaks = np.ones(len(starts), bool)
    breaks[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(breaks)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last] + length
    return begin, end, anchors[first], content(begin, end), keys[first] != keys[last]


def find_fragments(raw: np.ndarray, at: np.ndarray, length: int = LENGTH, width: int | None = None) -> Fragments:
    """All fragments of a piece of text, in order.

    With ``width``, only strings whose smallest hash lies at one of ``width`` neighbouring
    places make up a fragment, and the bytes that all such strings share are its anchor.
    """
    strings = len(raw) - length + 1
    if strings <= 0:
        none = np.empty(0, np.int64)
        return Fragments(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
    edge = np.zeros(strings + 1, np.int64)
    long = np.flatnonzero(np.diff(at) >= length)
    np.add.at(edge, at[long], 1)
    np.add.at(edge, at[long + 1] - length + 1, -1)
    inside = np.cumsum(edge[:-1]) > 0
    parts = []
    for begin in range(0, strings, _SEGMENT):
        stop = min(begin + _SEGMENT, strings)
        if inside[begin:stop].any():
            found = _segment(raw[begin:stop + length - 1], inside[begin:stop], length, width)
            parts.append((found[0] + begin, found[1] + begin, *found[2:]))
    if not parts:
        return find_fragments(raw[:0], at[:1], length, width)
    start, end, anchor, content, inner = (np.concatenate(c) for c in zip(*parts))
    return Fragments(np.searchsorted(at, start, "right") - 1, start, end, anchor, content, inner)


def _summary(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, content, doc_id, n)`` per distinct fragment of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                found = find_fragments(*text_buffer(piece.column(1)), length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64)),
                    piece.column(0).take(pa.array(found.row)), pa.array(found.inner)], ["anchor", "content", "doc_id", "inner"])

    return docs.mapInArrow(find, "anchor long, content long, doc_id long, inner boolean")


def _kinds(fragments: DataFrame, sender: Column) -> DataFrame:
    """``(anchor, content, n, sender, compare)``: how often each content occurs, which copy stands
    for all, and whether it may share strings with others of its anchor or within itself."""
    contents = fragments.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(sender).alias("sender"), F.max("inner").alias("within"))
    variants = contents.groupBy("anchor").agg(F.count("*").alias("variants"))
    return (contents.join(variants, "anchor").withColumn("compare", F.expr("variants > 1 OR within"))
            .filter("n > 1 OR compare").drop("within", "variants"))


def _marks(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, whole, sent)``: contents of a document's fragments that are repeated as a
    whole, and of those it sends on for comparison."""
    fragments = _summary(docs, length)
    repeated = fragments.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("within")).filter("n > 1 OR within")
    left = write_table(docs.sparkSession, fragments.join(repeated.select("anchor"), "anchor"), "repeated_anchors")
    marked = left.select("anchor", "content", "doc_id").join(_kinds(left, F.col("doc_id")), ["anchor", "content"])
    whole, sent = F.col("n") > 1, F.col("compare") & (F.col("doc_id") == F.col("sender"))
    return marked.filter(whole | sent).groupBy("doc_id").agg(
        F.collect_set(F.when(whole, F.col("content"))).alias("whole"), F.collect_set(F.when(sent, F.col("content"))).alias("sent"))


def _members(found: Fragments, lists: pa.Array) -> np.ndarray:
    """Which fragments' contents are in their own document's list."""
    counts = np.asarray(lists.value_lengths().fill_null(0))
    rows = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
    listed = lists.flatten().to_numpy().view(np.uint64)
    return np.isin(mix(found.content + found.row.astype(np.uint64) * _ODD[0]), mix(listed + rows * _ODD[0]))


def _joined(start: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge touching spans of one row; spans are sorted and later ones end later."""
    if not len(start):
        return start, end, row
    fresh = np.ones(len(start), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(fresh)
    return start[first], end[np.append(first[1:], len(start)) - 1], row[first]


_PARTS = "doc_id long, anchor long, start long, end long, text binary"


def _parts(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """Spans repeated as a whole (``text`` null) and fragments sent on for comparison."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                raw, at = text_buffer(piece.column(1))
                found = find_fragments(raw, at, length)
                whole, sent = _members(found, piece.column(2)), np.flatnonzero(_members(found, piece.column(3)))
                start, end, row = _joined(found.start[whole], found.end[whole], found.row[whole])
                texts = [None] * len(start) + [raw[a:b].tobytes() for a, b in zip(found.start[sent], found.end[sent])]
                rows = np.concatenate([row, found.row[sent]])
                anchors = np.concatenate([np.zeros(len(start), np.int64), found.anchor[sent].view(np.int64)])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).take(pa.array(rows)), pa.array(anchors), pa.array(np.concatenate([start, found.start[sent]]) - at[rows]),
                    pa.array(np.concatenate([end, found.end[sent]]) - at[rows]), pa.array(texts, pa.binary())],
                    ["doc_id", "anchor", "start", "end", "text"])

    return docs.join(marks, "doc_id").select("doc_id", "text", "whole", "sent").mapInArrow(cut, _PARTS)


def _shorter(fragments: DataFrame, length: int, width: int) -> DataFrame:
    """The fragments cut by place of the smallest hash; single strings go without text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 2):
                raw, at = text_buffer(piece.column(2))
                found = find_fragments(raw, at, length, width)
                shift = piece.column(1).to_numpy()[found.row] - at[found.row]
                texts = [raw[a:b].tobytes() for a, b in zip(found.start, found.end)] if width > 1 else [None] * len(found.row)
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).take(pa.array(found.row)), pa.array(found.anchor.view(np.int64)), pa.array(found.content.view(np.int64)),
                    pa.array(found.start + shift), pa.array(found.end + shift), pa.array(found.inner), pa.array(texts, pa.binary())],
                    ["doc_id", "anchor", "content", "start", "end", "inner", "text"])

    return fragments.select("doc_id", "start", "text").mapInArrow(
        cut, "doc_id long, anchor long, content long, start long, end long, inner boolean, text binary")


def divide_groups(fragments: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, list[DataFrame]]:
    """``(doc_id, anchor, start, end, text)`` with at most ``group_bytes`` of text for each anchor,
    and tables ``(doc_id, start, end)`` of what proved repeated on the way there."""
    spark, width = fragments.sparkSession, length - GRAM + 1
    columns, small, spans = ["doc_id", "anchor", "start", "end", "text"], [], []
    while True:
        sizes = fragments.groupBy("anchor").agg(F.sum(F.col("end") - F.col("start")).alias("bytes"))
        large = write_table(spark, sizes.filter(F.col("bytes") > group_bytes).select("anchor"), "large_anchors")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, [*small, fragments.select(columns)]), spans
        small.append(fragments.join(large, "anchor", "left_anti").select(columns))
        width = -(-width // 4)
        cut = write_table(spark, _shorter(fragments.join(large, "anchor", "left_semi"), length, width), "shorter_fragments")
        if width == 1:  # one anchor, one string
            repeated = cut.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inner").alias("within")).filter("n > 1 OR within")
            spans.append(cut.join(repeated, "anchor").select("doc_id", "start", "end"))
            return reduce(DataFrame.unionAll, small), spans
        kinds = write_table(spark, _kinds(cut, F.struct("doc_id", "start")), "fragment_kinds")
        spans.append(cut.join(kinds.filter("n > 1"), ["anchor", "content"]).select("doc_id", "start", "end"))
        senders = kinds.filter("compare").select("anchor", "content", "sender.doc_id", "sender.start")
        fragments = write_table(spark, cut.join(senders, ["anchor", "content", "doc_id", "start"]).select(columns), "repeat_fragments")


def _compare(fragments: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """``(doc_id, start, end)`` of what fragments with one anchor have in common."""

    def block(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        text, at = text_buffer(table["text"].combine_chunks())
        sizes = np.diff(at)
        starts = np.ones(len(text), bool)
        tail = np.arange(len(text)) - np.repeat(at[1:], sizes) > -length
        repeated = np.flatnonzero(repeated_starts(text, starts & ~tail, length))
        row = np.searchsorted(at, repeated, "right") - 1
        start, end, row = _joined(repeated, repeated + length, row)
        shift = table["start"].to_numpy()[row] - at[row]
        return pa.RecordBatch.from_arrays([pa.array(table["doc_id"].to_numpy()[row]), pa.array(start + shift), pa.array(end + shift)],
                                          ["doc_id", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in sorted_groups(batches, 1):
            held.append(group)
            size += group["text"].nbytes
            if size >= block_bytes:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    sent = fragments.select("anchor", "doc_id", "start", "text")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, start long, end long")


def repeated_spans(docs: DataFrame, *, length: int = LENGTH, block_bytes: int = BLOCK_BYTES,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(doc_id, spans)`` for documents ``(doc_id, text)`` with repeated strings; spans are
    ``(start, end)`` in bytes of the text and may overlap."""
    parts = write_table(docs.sparkSession, _parts(docs, _marks(docs, length), length), "repeat_fragments")
    groups, found = divide_groups(parts.filter("text IS NOT NULL"), length, group_bytes)
    spans = reduce(DataFrame.unionAll, [parts.filter("text IS NULL").select("doc_id", "start", "end"), *found, _compare(groups, length, block_bytes)])
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   block_bytes: int = BLOCK_BYTES, group_bytes: int = GROUP_BYTES, with_text: bool = True) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256[, kept])`` for every document;
    ``kept`` holds the bytes that are left.

    Ids must be there and unique; number the rows first where they may not be."""
    picked = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    spans = repeated_spans(picked, length=length, block_bytes=block_bytes, group_bytes=group_bytes)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                raw, at = text_buffer(piece.column(1))
                removed, n_spans, kept = [], [], []
                for row, found in enumerate(piece.column(2).to_pylist()):
                    content, runs, left = raw[at[row]:at[row + 1]].tobytes(), 0, []
                    end = -1
                    for span in sorted(found or [], key=lambda s: s["start"]):
                        if span["start"] > end:
                            left.append(content[max(end, 0):span["start"]])
                            runs += 1
                        end = max(end, span["end"])
                    left.append(content[max(end, 0):])
                    kept.append(b"".join(left))
                    removed.append(len(content) - len(kept[-1]))
                    n_spans.append(runs)
                columns = [piece.column(0), pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()),
                           pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]
                columns += [pa.array(kept, pa.binary())] if with_text else []
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + (["kept"] if with_text else [])
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_text else "")
    return picked.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)
