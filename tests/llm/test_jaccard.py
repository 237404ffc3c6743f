import random
import re

import pytest

from sensorlag.llm import jaccard
from sensorlag.llm.components import connected_components


def _groups(edges, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def _sets(rows):
    out = {}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        n = min(5, len(words))
        out[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
    return out


def _expected(rows):
    sets = _sets(rows)
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    groups, links = _groups(pairs, sets), dict.fromkeys(sets, 0)
    for pair in pairs:
        for i in pair:
            links[i] += 1
    return sorted((i, groups[i], links[i]) for i in sets)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    text = lambda n: [f"w{pick.randrange(500)}" for _ in range(n)]
    out, base = [(i, " ".join(text(pick.randint(1, 60)))) for i in range(40)], text(120)
    for i in range(60):  # one large group: up to four of 120 words changed
        words = list(base)
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(120)] = "new"
        out.append((100 + i, " ".join(words)))
    short = text(7)
    out += [(300, " ".join(short)), (301, " ".join(short).upper()), (302, " ".join([*short, "more"])), (303, "one two"), (304, "One, two!"),
            (305, None), (306, ""), (307, "?!"), (308, "again " * 5000), (309, "again " * 50)]
    return out


@pytest.mark.parametrize("block_classes", [7, 2048])
def test_equals_brute_force(spark, rows, block_classes):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class_id int")
    found = jaccard.similar_documents(docs, block_classes=block_classes)
    assert sorted(map(tuple, found.collect())) == _expected(rows)
    kept = jaccard.keep_one_of_each(docs, found)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, c, _ in _expected(rows) if i == c)


def test_banding_reaches_the_recall():
    for similarity, recall in ((0.8, 0.9999), (0.8, 0.9), (0.5, 0.95)):
        bands, rows = jaccard.choose_bands(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def test_components(spark):
    pick = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(pick.randrange(100, 200), pick.randrange(100, 200)) for _ in range(60)] + [(7, 7)]
    expected = _groups(edges, {n for e in edges for n in e})
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {n: c for n, c in expected.items() if n != c}


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
