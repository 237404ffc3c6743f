import random
import re

import pytest

from sensorlag.llm import mixing


def _targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cap, share the excess again, until no budget is above its cap."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, out, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * left / total > 2 * sizes[s]}
        if not over:
            return out | {s: weight[s] * left / total for s in open_}
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return out


@pytest.fixture
def docs(spark):
    pick = random.Random(1)
    rows = [(i, " ".join("ab!" for _ in range(pick.choice([0, 3, 40]))), pick.choice(["hot", "hot", "hot", "B", "é", "z", None]), 1) for i in range(900)]
    rows += [(5000, None, "empty", 1), (5001, " x\ty\x0bz\x1cq", "one", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target int")


def test_budgets_and_copies(docs):
    rows = {r.doc_id: r for r in docs.collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in rows.items()}
    totals = {}
    for i, r in rows.items():
        totals[r.source] = totals.get(r.source, 0) + size[i]
    expected, taken = _targets(totals), dict.fromkeys(totals, 0)
    mixed = mixing.mix_sources(mixing.measured(docs), range_rows=50).collect()
    assert len(mixed) == len(rows)
    for r in mixed:
        source = rows[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], totals[source])
        assert r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size
        taken[source] += r.taken
    for source, total in taken.items():
        assert abs(total - expected[source]) <= 20
    again = mixing.mix_sources(mixing.measured(docs.repartition(7)), range_rows=50).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mixed))
    # One range or many: the same documents are taken.
    assert sorted(map(tuple, mixing.mix_sources(mixing.measured(docs)).collect())) == sorted(map(tuple, mixed))


def test_better_documents_enter_more_often(spark):
    rows = [(i, "s", 10, 0.9 if i % 2 else 0.1) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")).collect()
    twice = [sum(r.copies == 2 for r in mixed if r.doc_id % 2 == k) for k in (0, 1)]
    assert twice[1] > 3 * twice[0]


def test_repeats_and_empty_table(spark, docs):
    mixed = mixing.mix_sources(mixing.measured(docs))
    out = mixing.repeat_documents(docs, mixed)
    assert out.count() == sum(r.copies for r in mixed.collect()) and out.columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(mixing.measured(docs.limit(0))).count() == 0


def test_key_ranges_stay_even_when_qualities_differ(spark):
    rows = [(i, "s" if i % 4 else None, 0 if i % 7 == 0 else 5, 0.05 if i % 10 < 3 else None if i % 10 == 3 else 0.9) for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    sizes = mixing.with_keys(docs, mixing.source_sizes(docs), 7, 500, "doc_id").groupBy("source", "key_range").count().collect()
    assert len(sizes) >= 80 and max(r["count"] for r in sizes) < 750


def test_an_earlier_mix_can_be_mixed_again(docs):
    first = mixing.repeat_documents(docs, mixing.mix_sources(mixing.measured(docs))).dropDuplicates(["doc_id"])
    again = mixing.repeat_documents(first, mixing.mix_sources(mixing.measured(first)))
    assert again.columns == [*first.columns, "copy_2"] and not again.isEmpty()
