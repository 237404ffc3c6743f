import hashlib
import math

import numpy as np

from sensorlag.llm.clusters import cluster_vectors, nearest


def _brute(rows, k, rounds, dimensions, seed=2):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centres)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == j]
            if own:
                centres[j] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for d, at in found if at == j) for j in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, at, d, inertia[at], sum(inertia), digests[at]) for (i, _), (d, at) in zip(kept, found))


COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_equals_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(5, 4))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + 0.4 * pick.normal(size=4)]) for i in range(400)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(60)] + [rows[7], rows[7]]  # equal vectors, repeated rows
    rows += [(2000, None), (2001, [1.0, None, 1.0, 1.0]), (2002, [float("nan")] * 4), (2003, [float("inf")] * 4), (2004, []), (2005, [1.0] * 5)]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, id string")
    got = cluster_vectors(vectors, k=7, rounds=4, dimensions=4).select(COLUMNS)
    assert sorted(map(tuple, got.collect())) == _brute(rows, 7, 4, 4)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (None, [2.5])], "vec_id long, embedding array<double>")
    got = cluster_vectors(vectors, k=9, dimensions=1).collect()
    assert len({r["cluster"] for r in got}) == 3 and all(r["distance"] == 0 for r in got)
    assert cluster_vectors(vectors, dimensions=2).count() == 0
    assert cluster_vectors(vectors.limit(0), dimensions=1).count() == 0


def test_bounds_skip_distances_without_changing_the_result():
    pick = np.random.default_rng(1)
    centres = pick.integers(-200, 200, (12, 8))
    vectors = centres[pick.integers(0, 12, 3000)] + pick.integers(-30, 30, (3000, 8))
    history, state = [centres + pick.integers(-9, 9, centres.shape)], ()
    for now in range(6):
        cluster, distance, bounds, seen = nearest(vectors, history, *state)
        whole = ((vectors[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (cluster == whole.argmin(axis=1)).all() and (distance == whole.min(axis=1)).all()
        if now:
            assert (seen == now).mean() < 0.3
        state = cluster, bounds, seen
        history.append(history[-1] + pick.integers(-3, 4, centres.shape))
