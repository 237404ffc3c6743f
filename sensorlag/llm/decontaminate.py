"""Benchmark decontamination: find passages of test items in training documents.

Every run of ten words of a test item (the whole item, if it is shorter) is a window.  The
windows' hashes form a set that every task holds; documents are scanned once, and each
hash hit is verified word by word.  The set's size is checked: a benchmark with more than
``max_windows`` windows is split, and the documents are scanned once for each part, so no
task ever holds more than one part.

Defined cases: a null or empty text has no words; equal windows of several items hit all
of them; an item without an id still marks words but is not listed; repeated documents are
reported once each; an empty benchmark hits nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.words import LOWER, Words, find_words, ngrams, pieces, text_buffer
from sensorlag.plans.common import write_table

WINDOW_WORDS = 10
MAX_WINDOWS = 2_000_000

SPANS = "array<struct<first_word:long,end_word:long,start:long,end:long>>"
_SPAN = pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "start", "end")])


def _window_text(lower: np.ndarray, words: Words, first: int, size: int) -> bytes:
    return b" ".join(lower[s:e].tobytes() for s, e in zip(words.starts[first:first + size], words.ends[first:first + size]))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, size: int = WINDOW_WORDS) -> DataFrame:
    """``(item, n_words, hash, words)``: every distinct window of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in pieces(batch, 1):
                raw, at = text_buffer(piece.column(1))
                lower, words, items = LOWER[raw], find_words(raw, at), piece.column(0).to_pylist()
                counts, rows = np.diff(words.first), words.rows()
                for n in np.unique(np.minimum(counts[counts > 0], size)):
                    for first, value in zip(*ngrams(words, int(n))):
                        row = rows[first]
                        if n == size or counts[row] == n:
                            found.append((items[row], int(n), int(value.view(np.int64)), _window_text(lower, words, first, n)))
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["item", "n_words", "hash", "words"])

    picked = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return picked.mapInArrow(cut, "item string, n_words int, hash long, words binary").distinct()


class _WindowSet:
    """Windows of one length: a bit table that most words fail, then the exact windows."""

    def __init__(self, rows: list[tuple[str | None, int, bytes]]):
        self.exact: dict[int, dict[bytes, list[str | None]]] = defaultdict(lambda: defaultdict(list))
        for item, value, words in rows:
            self.exact[value & (2**64 - 1)][words].append(item)
        self.exact = {k: dict(v) for k, v in self.exact.items()}
        hashes = np.fromiter(self.exact, np.uint64, len(self.exact))
        self.shift = np.uint64(64 - max(20, int(np.ceil(np.log2(32 * len(hashes))))))
        self.table = np.zeros(1 << (64 - int(self.shift)), bool)
        self.table[hashes >> self.shift] = True

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.table[hashes >> self.shift])


def _scan(docs: DataFrame, windows: list) -> DataFrame:
    by_size = defaultdict(list)
    for w in windows:
        by_size[w["n_words"]].append((w["item"], w["hash"], w["words"]))
    sets = docs.sparkSession.sparkContext.broadcast({n: _WindowSet(rows) for n, rows in by_size.items()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                raw, at = text_buffer(piece.column(1))
                lower, words = LOWER[raw], find_words(raw, at)
                hits, items = defaultdict(list), defaultdict(set)
                for size, known in sets.value.items():
                    firsts, values = ngrams(words, size)
                    for k in known.possible(values):
                        if same := known.exact.get(int(values[k])):
                            first = int(firsts[k])
                            text = _window_text(lower, words, first, size)
                            if text in same:
                                row = int(np.searchsorted(words.first, first, "right")) - 1
                                hits[row].append((first, first + size))
                                items[row].update(i for i in same[text] if i is not None)
                spans = [_spans(hits[r], r, words, raw, at) if r in hits else [] for r in range(piece.num_rows)]
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(np.diff(words.first), pa.int64()), pa.array(spans, pa.list_(_SPAN)),
                    pa.array([sorted(items[r]) if r in items else [] for r in range(piece.num_rows)], pa.list_(pa.string())),
                ], ["doc_id", "n_words", "spans", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, n_words long, spans {SPANS}, items array<string>")


def _spans(hits: list[tuple[int, int]], row: int, words: Words, raw: np.ndarray, at: np.ndarray) -> list[dict]:
    """Merge hit windows to runs of words, with their place in the text in characters."""
    runs: list[list[int]] = []
    for first, end in sorted(hits):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    characters = np.concatenate([[0], np.cumsum((raw[at[row]:at[row + 1]] & 0xC0) != 0x80)])
    zero = words.first[row]
    return [{"first_word": int(a - zero), "end_word": int(b - zero), "start": int(characters[words.starts[a] - at[row]]),
             "end": int(characters[words.ends[b - 1] - at[row]])} for a, b in runs]


def find_passages(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS,
                  max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` per document: its words, the runs of hit words
    (word and character positions, ends exclusive) and the ids of the items found."""
    windows = benchmark_windows(benchmark, item_id, item_text, window_words)
    parts = max(1, -(-windows.count() // max_windows))
    picked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    if parts == 1:
        return _scan(picked, windows.collect())
    # Parts are put together by a number of each row, so documents without an id or with equal ones stay apart.
    rows = write_table(docs.sparkSession, picked.withColumn("row", F.monotonically_increasing_id()), "scanned_documents")
    numbered = rows.select(F.col("row").alias("doc_id"), "text")
    scans = [_scan(numbered, windows.filter(F.pmod("hash", F.lit(parts)) == p).collect()) for p in range(parts)]
    merged = reduce(DataFrame.unionAll, scans).withColumnRenamed("doc_id", "row").groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = merged.join(rows.select("row", "doc_id"), "row").select("doc_id", "n_words", "spans", "items")
    return merged.withColumn("spans", F.expr(f"""
        aggregate(array_sort(spans), cast(array() AS {SPANS}),
          (done, s) -> CASE WHEN size(done) > 0 AND s.first_word <= element_at(done, -1).end_word
            THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
              'first_word', element_at(done, -1).first_word, 'end_word', greatest(element_at(done, -1).end_word, s.end_word),
              'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end))))
            ELSE concat(done, array(s)) END)"""))


def drop_documents(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents without any passage of the benchmark, unchanged."""
    hit = found.filter(F.size("spans") > 0).select(F.col("doc_id").alias(doc_id))
    return docs.join(hit, doc_id, "left_anti").select(docs.columns)


def drop_spans(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with the found passages cut out of their texts."""
    hit = found.filter(F.size("spans") > 0).select(F.col("doc_id").alias(doc_id), F.col("spans").alias("_found_spans"))
    kept = F.expr(f"""
        aggregate(_found_spans, named_struct('kept', '', 'at', 0L),
          (a, s) -> named_struct('kept', concat(a.kept, substring(`{text}`, int(a.at + 1), int(s.start - a.at))), 'at', s.end),
          a -> concat(a.kept, substring(`{text}`, int(a.at + 1))))""")
    return docs.join(hit, doc_id, "left").withColumn(
        text, F.when(F.col("_found_spans").isNull(), F.col(text)).otherwise(kept)).select(docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words and items of the benchmark each document repeats."""
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)")
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
