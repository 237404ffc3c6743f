"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

The words form a trie whose nodes and edges are tables; no task ever holds the trie.  A node
is the hash of its prefix.  The search moves a frontier of states: a word, the position of
its edit, the trie node reached and the letters still to match.

* Two words one edit apart share everything before the first difference and everything after
  the edit.  So a state starts on the word's own path, where another edge leaves it: over that
  edge the letter is replaced, or one is inserted.  Deletions are insertions seen from the
  other word.
* What remains must match exactly.  A level of the search spells up to eight letters, or the
  largest power of two that still fits, so long words need few levels.  Every state is joined
  with the paths that leave its node by these letters and have as many letters left.
* States with no letter left have reached the end of another word, their neighbour, which is
  then checked letter by letter.

Near the root almost every edge exists and the frontier would explode.  A first difference in
the first half of a word is a last difference in the second half of the reversed one, so the
trie also holds the words reversed, and no search starts above the middle of a word.

A word has many paths, which Spark cannot foresee from the size of the word table.  All joins
therefore sort both sides; none sends a table of words or paths to every task.

Defined cases: a null or empty text has no words; repeated documents count as often as they
occur; an empty table gives no rows; of forms with equal counts the first in code-point order
wins.  Words may have any length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.words import mix
from sensorlag.plans.common import write_table

# Latin letters in UTF-8: A-Z, a-z and U+00C0 to U+00FF.
LETTER = rb"(?:[A-Za-z]|\xC3[\x80-\xBF])"
HELD_WORDS = 1 << 20
HELD_LETTERS = 1 << 18
# A level of the trie spells this many letters, or the largest power of two that fits.
LEVEL_LETTERS = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def count_words(docs: DataFrame, *, text: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: runs of Latin letters with A-Z lower-cased, and how often they occur."""
    run = re.compile(LETTER + b"{%d,}" % min_chars)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(list(held), pa.binary()).cast(pa.string())
            counts = pa.array(list(held.values()), pa.int64())
            held.clear()
            return pa.RecordBatch.from_arrays([words, counts], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                if words := value.as_py():
                    held.update(run.findall(words.lower()))
                    if len(held) > HELD_WORDS:
                        yield flush()
        yield flush()

    texts = docs.select(F.col(text).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _next_piece(left: np.ndarray) -> np.ndarray:
    """How many of the letters left one level spells."""
    return np.where(left <= LEVEL_LETTERS, left, 1 << np.maximum(np.frexp(left)[1] - 1, 0))


def trie_paths(words: list[str], backwards: bool) -> dict[str, np.ndarray]:
    """The lower half of every word's path through the trie, one row a place.

    ``word`` is the number of the word, ``node`` the node at this place, ``letter`` the one that
    follows (0 at the end) and ``left`` how many do.  Of these, the next level spells the piece with
    hash ``spelt`` and gets to node ``reached``, where ``rest`` letters are left; ``more`` are the hashes
    of the pieces after that, one column a level, 0 beyond the end.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(w[::-1] if backwards else w for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    longest = int(lengths.max()) + 1
    up, down = _powers(_BASE, longest), _powers(_INVERSE, longest)
    begins = np.cumsum(lengths) - lengths
    within = np.arange(len(codes)) - np.repeat(begins, lengths)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)) * up[within], dtype=np.uint64)])

    # A word one letter longer must still have the place at which a search on this one starts.
    top = lengths // 2 if backwards else np.maximum(lengths - 1, 0) // 2
    rows = lengths - top + 1
    word = np.repeat(np.arange(len(words)), rows)
    place = np.arange(len(word)) - np.repeat(np.cumsum(rows) - rows - top, rows)
    first, left = begins[word], lengths[word] - place

    def node(places: np.ndarray) -> np.ndarray:
        return mix(sums[first + places] - sums[first] + np.uint64(backwards) * _BASE + places.astype(np.uint64))

    pieces, at, rest = [], place, left
    while not pieces or rest.any():
        size = _next_piece(rest)
        pieces.append(np.where(size > 0, mix((sums[first + at + size] - sums[first + at]) * down[at]), 0))
        at, rest = at + size, rest - size
    step = _next_piece(left)
    return {"word": word, "node": node(place), "left": left, "letter": np.where(left > 0, codes[np.minimum(first + place, len(codes) - 1)], 0),
            "spelt": pieces[0], "reached": node(place + step), "rest": left - step,
            "more": np.array(pieces[1:], np.uint64).reshape(len(pieces) - 1, len(word)).T}


_AHEAD = "struct<left:int,spelt:long,reached:long,rest:int,more:array<long>>"
PATHS = f"id long, node long, letter int, here {_AHEAD}, below {_AHEAD}"


def _paths(words: DataFrame) -> DataFrame:
    """The paths of all words ``(id, word)``, forwards and backwards: what lies ahead ``here``, and
    ``below``, one letter on."""

    def rows(ids: pa.Array, words: list[str], backwards: bool) -> pa.RecordBatch:
        found = trie_paths(words, backwards)
        filled = found["more"] != 0
        offsets = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])
        ahead = pa.StructArray.from_arrays(
            [pa.array(found["left"].astype(np.int32)), pa.array(found["spelt"].view(np.int64)), pa.array(found["reached"].view(np.int64)),
             pa.array(found["rest"].astype(np.int32)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found["more"][filled].view(np.int64)))],
            ["left", "spelt", "reached", "rest", "more"])
        below = np.arange(len(ahead)) + 1
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(found["word"])), pa.array(found["node"].view(np.int64)), pa.array(found["letter"].astype(np.int32)), ahead,
             ahead.take(pa.array(below, mask=found["left"] == 0))], ["id", "node", "letter", "here", "below"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if words := batch.column(1).to_pylist():
                parts = np.cumsum([len(w) for w in words]) // HELD_LETTERS
                for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(parts)) + 1):
                    for backwards in (False, True):
                        yield rows(batch.column(0).take(pa.array(part)), [words[i] for i in part], backwards)

    return words.select("id", "word").mapInArrow(walk, PATHS)


def near_words(words: DataFrame) -> DataFrame:
    """``(id, near)``: pairs of numbers of words that are probably one edit apart, each pair once or
    twice.  ``words`` holds distinct words and their numbers, ``(id, word)``."""
    spark, paths = words.sparkSession, _paths(words)

    def ahead(side: str) -> F.Column:
        """What identifies a state: the node, how many letters are left, and those of the next level."""
        return F.xxhash64("node", f"{side}.left", f"{side}.spelt")

    # Over another edge the letter is replaced and the search goes on below it, or one is inserted and it
    # goes on here.  Replacements are found from the smaller letter only.
    edits = F.array(F.struct(ahead("below").alias("state"), F.col("letter").alias("above"), F.col("below.more").alias("more")),
                    F.struct(ahead("here").alias("state"), F.lit(-1).alias("above"), F.col("here.more").alias("more")))
    starts = paths.select("id", "letter", F.inline(edits)).filter("more IS NOT NULL")
    edges = paths.filter("letter > 0").select(ahead("below").alias("state"), F.col("letter").alias("other"), "below.reached", "below.rest")
    frontier = starts.join(edges.repartition("state").distinct().hint("merge"), "state").filter("other > above AND other <> letter").select(
        "id", F.col("reached").alias("node"), F.col("rest").alias("left"), "more")
    ends = paths.filter("letter = 0").select("node", F.col("id").alias("near")).hint("merge")
    found = None
    while True:
        frontier = write_table(spark, frontier, "trie_frontier")
        arrived = frontier.filter("left = 0").join(ends, "node").select("id", "near")
        found = arrived if found is None else found.unionAll(arrived)
        moving = frontier.filter("left > 0")
        if moving.isEmpty():
            return found
        # Only words too long for one level get here.
        further = _paths(words.filter(F.length("word") > LEVEL_LETTERS)).filter("letter > 0").select(
            "node", "here.left", F.col("here.spelt").alias("spelt"), "here.reached", "here.rest").distinct().hint("merge")
        frontier = moving.withColumn("spelt", F.col("more")[0]).join(further, ["node", "left", "spelt"]).select(
            "id", F.col("reached").alias("node"), F.col("rest").alias("left"), F.slice("more", F.lit(2), F.size("more")).alias("more"))


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where following forms from word to word ends.  Every step multiplies the count."""
    spark = words.sparkSession
    steps = words.filter("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next")).hint("merge")
    roots = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = write_table(spark, roots.join(steps, "root", "left"), "spelling_roots")
        moved = roots.filter("next IS NOT NULL").isEmpty()
        roots = roots.select("word", F.coalesce("next", "root").alias("root"))
        if moved:
            return words.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(docs: DataFrame, *, text: str = "text", min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the documents.

    ``form`` is the most frequent word one edit away if it occurs at least ``ratio`` times as often,
    ``root`` the end of the chain of forms (the word itself without one).
    """
    spark = docs.sparkSession
    words = write_table(spark, count_words(docs, text=text, min_chars=min_chars, min_count=min_count)
                        .withColumn("id", F.monotonically_increasing_id()), "words")
    near = near_words(words)
    near = near.unionAll(near.select(F.col("near").alias("id"), F.col("id").alias("near"))).distinct()
    near = near.join(words.select(F.col("id").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word")))
    found = near.join(words.hint("merge"), "id").filter(F.levenshtein("word", "near_word", 1) == 1).groupBy("id").agg(
        F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    grouped = write_table(spark, words.join(found.hint("merge"), "id", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")), "spelling_forms")
    return _with_roots(grouped).select("word", "form", "root", "n", "n_near", "form_n")
