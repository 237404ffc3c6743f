"""Join documents whose word n-grams overlap: MinHash banding, then exact verification.

Documents with equal n-gram sets form a class, and one of them stands for all.  MinHash
values of a class are cut into bands; classes that share a band are candidates.  The
number of bands and of rows per band follow from the similarity sought and the recall
wanted.  Classes that share a band are linked through its smallest member, never pair by
pair, and candidates that hang together form a neighbourhood.

Within a neighbourhood every pair is verified on full n-gram sets.  Large neighbourhoods
are cut into blocks, and each pair of blocks is one unit of work, so none grows with the
group.  A unit returns one row per class: how many documents it links to, and one edge
that keeps linked classes together.  All links are counted, none is listed.

Defined cases: a text of fewer than five words has one n-gram, all of it; a text without
words has none and links to nothing; repeated n-grams count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.llm.components import connected_components
from sensorlag.llm.streams import sorted_groups
from sensorlag.llm.words import find_words, mix, ngrams, pieces, text_buffer
from sensorlag.plans.common import write_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MOST_HASHES = 96
BLOCK_CLASSES = 2048

_SHINGLE_BITS = np.uint64(52)
_SHINGLE = np.uint64((1 << 52) - 1)
_FEW = 16  # n-grams in up to so many classes are counted pair by pair, others by matrix product


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that find a pair of this similarity with this
    probability within the given number of hash functions."""
    for rows in range(16, 0, -1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding of so few hash functions reaches this recall")


def shingles(raw: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, sorted, and the offset of each row in them."""
    words = find_words(raw, at)
    counts, rows = np.diff(words.first), words.rows().astype(np.uint64)
    keys = []
    for n in {size, *np.unique(counts[(counts > 0) & (counts < size)]).tolist()}:
        first, hashes = ngrams(words, n)
        if n < size:
            whole = counts[rows[first].astype(np.int64)] == n
            first, hashes = first[whole], hashes[whole]
        keys.append((rows[first] << _SHINGLE_BITS) | (hashes & _SHINGLE))
    found = np.sort(np.concatenate(keys))
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return found & _SHINGLE, np.searchsorted(found, np.arange(len(at), dtype=np.uint64) << _SHINGLE_BITS)


def band_hashes(sets: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One row of band hashes for every non-empty set."""
    filled = first[:-1][np.diff(first) > 0]
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).reshape(-1, 2)
    out = np.zeros((len(filled), bands), np.uint64)
    for k, (factor, shift) in enumerate(seeds if len(filled) else []):
        least = np.minimum.reduceat((sets ^ shift) * (factor | np.uint64(1)), filled)
        out[:, k // rows] = mix(out[:, k // rows] + least + np.uint64(k + 1))
    return out


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                sets, first = shingles(*text_buffer(piece.column(1)), size)
                some = np.flatnonzero(np.diff(first) > 0)
                sums = [np.add.reduceat(mix(sets + np.uint64(k)), first[some]) if len(some) else np.empty(0, np.uint64) for k in (1, 2)]
                hashes = band_hashes(sets, first, bands, rows)
                lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * bands, pa.array(hashes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(some)), *(pa.array(s.view(np.int64)) for s in sums), lists],
                                                 ["doc_id", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, "doc_id long, set_a long, set_b long, bands array<long>")


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``(class_id, hood)`` of classes that share a band with another, directly or through others."""
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("class_id").alias("head"), F.max("class_id").alias("last")).filter("head < last")
    near = connected_components(banded.join(heads.select("band", "head"), "band").select(F.col("class_id").alias("a"), F.col("head").alias("b")))
    return near.unionAll(near.select("component", "component").distinct()).toDF("class_id", "hood")


def common_counts(sets: np.ndarray, row: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """How many n-grams every two of ``count`` sets of one group have in common."""
    keys = mix(sets + mix(group[row].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(begins, len(keys)))
    run = np.repeat(np.arange(len(sizes)), sizes)
    few = sizes[run] <= _FEW
    common = np.zeros(count * count, np.int32)
    rare_row, rare_run = row[few], run[few]
    for step in range(1, min(_FEW, int(sizes.max(initial=0)))):
        same = rare_run[step:] == rare_run[:-step]
        common += np.bincount(rare_row[:-step][same] * count + rare_row[step:][same], minlength=count * count).astype(np.int32)
    common = common.reshape(count, count)
    common += common.T
    often = np.flatnonzero(sizes > _FEW)
    column = np.full(len(sizes), -1)
    column[often] = np.arange(len(often))
    column, often_row = column[run[~few]], row[~few]
    for begin in range(0, len(often), 2048):
        here = (column >= begin) & (column < begin + 2048)
        held = np.zeros((count, min(2048, len(often) - begin)), np.float32)
        held[often_row[here], column[here] - begin] = 1
        common += (held @ held.T).astype(np.int32)
    return common


def _linked(sets: np.ndarray, first: np.ndarray, group: np.ndarray, side: np.ndarray, similarity: float) -> np.ndarray:
    """Which classes of one unit are similar enough.  ``side`` is 0 within a single block, 1 and
    2 for the classes of two blocks, which are compared across only."""
    sizes = np.diff(first)
    common = common_counts(sets, np.repeat(np.arange(len(sizes)), sizes), group, len(sizes))
    linked = (common >= similarity * (sizes[:, None] + sizes - common) - 1e-9) & (common > 0)
    linked &= np.isin(side[:, None] + side, (0, 3))
    np.fill_diagonal(linked, False)
    return linked


def _verify(hoods: DataFrame, docs: DataFrame, size: int, similarity: float, block_classes: int) -> DataFrame:
    """``(class_id, links, nearest)``: linked documents of other classes, and a linked class to stay with."""
    blocks = hoods.groupBy("hood").agg(F.ceil(F.count("*") / F.lit(block_classes)).alias("blocks"))
    units = hoods.join(blocks, "hood").withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                sets, first = shingles(*text_buffer(piece.column(1)), size)
                data = [sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in (0, 2, 3, 4, 5)), pa.array(data, pa.binary())],
                                                 ["class_id", "copies", "hood", "blocks", "block", "ngrams"])

    texts = docs.withColumnRenamed("doc_id", "class_id").join(units, "class_id").select("class_id", "text", "copies", "hood", "blocks", "block")
    sets = texts.mapInArrow(cut, "class_id long, copies long, hood long, blocks long, block long, ngrams binary")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = (sets.withColumn("other", other)
             .select("hood", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     F.expr("CASE WHEN block = other THEN 0 WHEN block < other THEN 1 ELSE 2 END").alias("side"),
                     "class_id", "copies", "ngrams"))

    def unit(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        group = np.repeat(np.arange(len(held)), [len(t) for t in held])
        raw, at = text_buffer(table["ngrams"].combine_chunks())
        linked = _linked(np.frombuffer(raw.tobytes(), np.uint64), at // 8, group, table["side"].to_numpy(), similarity)
        ids, some = table["class_id"].to_numpy(), np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        label = np.arange(len(some))  # spread the smallest row number through each linked part
        while len(some):
            least = np.minimum(label, np.where(linked, label, len(some)).min(axis=1))
            if (least == label).all():
                break
            label = least
        links = linked @ table["copies"].to_numpy()[some] if len(some) else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links.astype(np.int64)), pa.array(ids[some][label])],
                                          ["class_id", "links", "nearest"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_ = [], 0
        for group in sorted_groups(batches, 3):
            if len(group) > _FEW:
                yield unit([group])
                continue
            held.append(group)  # small neighbourhoods are verified together
            size_ += len(group)
            if size_ >= 512:
                yield unit(held)
                held, size_ = [], 0
        if held:
            yield unit(held)

    return (pairs.repartition("hood", "low", "high").sortWithinPartitions("hood", "low", "high")
            .mapInArrow(verify, "class_id long, links long, nearest long"))


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", ngram_words: int = NGRAM_WORDS,
                      similarity: float = SIMILARITY, recall: float = RECALL, block_classes: int = BLOCK_CLASSES) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every document: the smallest id among all documents
    it is linked to, directly or through others, and how many it is linked to directly.

    Ids must be there and unique; number the rows first where they may not be."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signatures = write_table(spark, _signatures(docs, ngram_words, *choose_bands(similarity, recall)), "ngram_signatures")
    same = signatures.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    classes = write_table(spark, signatures.select("doc_id", "set_a", "set_b").join(same, ["set_a", "set_b"])
                          .select("doc_id", "class_id", "copies"), "ngram_classes")
    heads = classes.filter("doc_id = class_id").select("class_id", "copies").distinct()
    hoods = _neighbourhoods(signatures.withColumnRenamed("doc_id", "class_id").join(heads, "class_id").select("class_id", "bands"))
    found = write_table(spark, _verify(hoods.join(heads, "class_id"), docs, ngram_words, similarity, block_classes), "ngram_links")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("nearest").alias("b")))
    linked = classes.join(links, "class_id", "left").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    members = linked.select("doc_id", F.coalesce("component", "class_id").alias("class_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    wordless = docs.select("doc_id").join(classes.select("doc_id"), "doc_id", "left_anti")
    return members.unionAll(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_each(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", smallest: str | None = None) -> DataFrame:
    """Documents without those whose group has a smaller id; texts and columns unchanged.

    With ``smallest``, the one with the least value in that column stays, nulls last.
    """
    if smallest:
        members = (found.filter("n_links > 0").select(F.col("doc_id").alias("_member"), "class_id")
                   .join(docs.select(F.col(doc_id).alias("_member"), F.col(smallest).alias("_value")), "_member"))
        first = members.groupBy("class_id").agg(F.min(F.struct(F.col("_value").isNull().alias("none"), "_value", "_member")).alias("first"))
        others = members.join(first.select("first._member"), "_member", "left_anti")
        return docs.join(others.select(F.col("_member").alias(doc_id)), doc_id, "left_anti").select(docs.columns)
    return docs.join(found.filter("doc_id <> class_id").select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti").select(docs.columns)
