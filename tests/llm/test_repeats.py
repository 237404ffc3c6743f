import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sensorlag.llm import repeats, suffixes


def _expected(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    starts = defaultdict(list)
    for i, t in texts.items():
        for p in range(len(t) - length + 1):
            starts[t[p:p + length]].append((i, p))
    gone = {i: np.zeros(len(t), bool) for i, t in texts.items()}
    for where in starts.values():
        if len(where) > 1:
            for i, p in where:
                gone[i][p:p + length] = True
    out = []
    for i, t in texts.items():
        runs = int(np.sum(np.diff(np.concatenate([[0], gone[i].astype(int)])) == 1))
        kept = bytes(b for b, g in zip(t, gone[i]) if not g)
        out.append((i, len(t), int(gone[i].sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh", "\x00\xff"])
def test_suffix_order(letters):
    pick = random.Random(2)
    for size in (0, 1, 2, 50, 300):
        text = "".join(pick.choice(letters) for _ in range(size)).encode("latin-1")
        order = suffixes.suffix_order(np.frombuffer(text, np.uint8), 400)
        expected = sorted(range(size), key=lambda i: text[i:])
        if b"\x00" in text:  # trailing zero bytes count as ends
            assert [text[i:].rstrip(b"\x00") for i in order] == [text[i:].rstrip(b"\x00") for i in expected]
        else:
            assert order.tolist() == expected


def test_equals_brute_force(spark):
    pick = random.Random(9)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(70), text(200)
    rows = [(i, text(pick.choice([0, 5, 80, 300]))) for i in range(20)]
    rows += [(100 + i, text(pick.randint(0, 9)) + passage[pick.randint(0, 80):] + text(20)) for i in range(12)]
    for i in range(30):  # near copies: a few letters changed
        letters = list(base)
        for _ in range(pick.randint(0, 4)):
            letters[pick.randrange(len(letters))] = "X"
        rows.append((200 + i, "".join(letters)))
    rows += [(300, None), (301, ""), (302, "z" * 700), (303, "ab" * 300), (304, "xyz" * 67), (305, "abc " * 60 + text(60) + "abc " * 60),
             (306, "q" * 199), (307, "q" * 199), (308, text(50) + passage + text(9) + passage), (309, "é" * 100), (310, "é" * 100)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, anchor string")
    for sizes in ({"block_bytes": 1}, {"block_bytes": 1 << 18}, {"group_bytes": 1}, {"group_bytes": 3000}):
        got = repeats.remove_repeats(docs, **sizes, with_text=False)
        assert sorted(map(tuple, got.collect())) == _expected(rows, 200)


def test_passage_of_many_documents_is_spread_over_groups(spark):
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    passage = text(300)
    rows = [(i, text(250) + passage + text(250)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    parts = repeats._parts(docs, repeats._marks(docs, 200), 200).filter("text IS NOT NULL")
    largest = lambda fragments: max([r[1] for r in fragments.selectExpr("anchor", "length(text) AS n").groupBy("anchor").sum("n").collect()], default=0)
    assert largest(parts) > 50_000
    assert largest(repeats.divide_groups(parts, 200, 20_000)[0]) <= 20_000
    got = repeats.remove_repeats(docs, group_bytes=20_000, with_text=False)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 200)


def test_long_texts_are_cut_into_segments():
    pick = np.random.default_rng(4)
    text = pick.integers(97, 123, 1_200_000).astype(np.uint8)
    text[900_000:900_300] = text[100:400]
    found = repeats.find_fragments(text, np.array([0, len(text)]))
    assert found.start[0] == 0 and found.end[-1] == len(text)
    shared = np.intersect1d(found.anchor[found.start < 400], found.anchor[found.start > 800_000])
    assert len(shared)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
