from collections import Counter

import numpy as np
import pytest

from sensorlag.llm.lines import _slices, drop_common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def _brute(rows, min_docs, min_chars=1, keep_first=False):
    split = [(i, (t or "").split("\n")) for i, t in rows]
    counts = Counter(k for _, lines in split for k in {_key(line) for line in lines} if len(k) >= min_chars)
    common, met, out = {k for k, n in counts.items() if n >= min_docs}, set(), []
    for i, lines in sorted(split, key=lambda r: (r[0] is None, r[0] or 0)):
        kept = []
        for line in lines:
            if _key(line) not in common or (keep_first and _key(line) not in met):
                kept.append(line)
            met.add(_key(line))
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(2)
    shared = ["Home | About", "  all rights reserved\t", "ÀB c", "x", ""]
    out = []
    for i in range(300):
        lines = [f"own line {i} {j}" for j in range(pick.integers(0, 4))] + list(pick.choice(shared, pick.integers(0, 5)))
        out.append((i, "\n".join(pick.permutation(lines))))
    out += [(400 + i, "HOME | ABOUT \nseldom") for i in range(4)]
    return out + [(500, None), (501, ""), (502, "\n\n"), (None, "Home | about"), (None, "x\nx"), (7, "x"), (7, "x"), (503, "long " * 50_000)]


@pytest.mark.parametrize("min_docs,min_chars,limits", [(10, 1, {}), (5, 3, {"max_bits": 1 << 10}), (2, 1, {"held_keys": 0})])
def test_equals_brute_force(spark, rows, min_docs, min_chars, limits):
    docs = spark.createDataFrame([(*r, 1, b"k") for r in rows], "doc_id long, text string, row int, key binary").repartition(5)
    got = drop_common_lines(docs, min_docs=min_docs, min_chars=min_chars, **limits)
    assert sorted(map(tuple, got.collect()), key=repr) == _brute(rows, min_docs, min_chars)


@pytest.mark.parametrize("held_keys", [0, 1000])
def test_first_occurrence_stays(spark, rows, held_keys):
    rows = [r for r in rows if r[0] not in (None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = drop_common_lines(docs, min_docs=2, keep_first=True, held_keys=held_keys)
    assert sorted(map(tuple, got.collect()), key=repr) == _brute(rows, 2, keep_first=True)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filters_of_few_lines_take_little_room():
    places = np.random.default_rng(3).integers(0, 1 << 28, 20_000).astype(np.uint64)
    found = list(_slices(places, places[:100]))
    assert len(found) == 256
    assert sum(len(once) + len(twice) for _, once, twice in found) < 8 * len(places)
