import math

import numpy as np
from pyspark.sql import functions as F

from sensorlag.llm.topk import Block, top_k


def _brute(rows, k, every):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(4, 6))
    rows = [(i, [float(np.float32(x)) for x in np.round(centres[i % 4] + pick.normal(size=6) * (0.1 if i % 3 else 1), 1)]) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(40)]  # equal vectors: ties
    rows += [(2000, None), (2002, [1.0, None]), (2004, [float("nan")] * 6), (2006, [float("inf")] * 6), (2008, []), (2010, [2.0]), (-4, [9.0] * 8)]
    given = [*rows, *rows[:40], (None, rows[0][1])]  # some rows repeated, and one without an id
    vectors = spark.createDataFrame([(*r, 1) for r in given], "vec_id long, embedding array<float>, rank int")
    for block_rows, query_rows in ((64, 16), (10_000, 512)):
        got = top_k(vectors, F.pmod("vec_id", F.lit(2)) == 0, block_rows=block_rows, query_rows=query_rows)
        assert sorted(map(tuple, got.collect())) == _brute(rows, 5, 2)


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    is_query = F.col("vec_id") == 0
    assert [tuple(r) for r in top_k(vectors, is_query).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(vectors.limit(1), is_query).count() == 0
    assert top_k(vectors.limit(0), is_query).count() == 0


def test_lists_are_left_before_their_ends():
    pick = np.random.default_rng(0)
    vectors = np.floor(256 * pick.normal(size=(4000, 16)) / 4)
    vectors[::7] = vectors[0] + pick.integers(-9, 9, (len(vectors[::7]), 16))
    block, queries = Block(np.arange(4000), vectors), np.arange(0, 4000, 100)
    found = list(block.search(queries, vectors[queries], 5))
    assert sorted(q for q, *_ in found) == list(range(40))
    for q, at, scores, share in found:
        whole = np.sort(np.delete(vectors @ vectors[queries[q]], queries[q]))[-5:]
        assert (np.sort(scores)[-5:] == whole).all() and queries[q] not in at
        assert share == 1 or len(at) <= 4000 // 64
    assert np.mean([share < 1 for *_, share in found]) > 0.9
