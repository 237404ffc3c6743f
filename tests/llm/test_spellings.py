import re
from collections import Counter

import numpy as np

from sensorlag.llm.spellings import group_spellings, near_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _brute(texts, min_chars, min_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= min_chars)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out)


def test_equals_brute_force(spark):
    pick = np.random.default_rng(4)
    roots = ["".join(pick.choice(list("abÀé"), pick.integers(1, 12))) for _ in range(30)] + ["a" * n for n in range(1, 20)]
    texts = []
    for _ in range(400):  # misspelt words, made up for the test
        word = list(roots[min(int(pick.exponential(8)), len(roots) - 1)])
        for _ in range(pick.integers(0, 3)):
            at = int(pick.integers(0, len(word) + 1))
            word[at:at + int(pick.integers(0, 2))] = list(pick.choice(list("abé×"), pick.integers(0, 2)))
        texts.append(" ".join(["".join(word)] * int(pick.integers(1, 30))) + "1B")
    texts += [None, "", "x" * 5000, "x" * 5001, "y" + "x" * 4999, "ABCDEFGH abcdefgh", "z" * 3000 + "a", "z" * 3000 + "b"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    for min_chars, min_count, ratio in ((1, 1, 2), (4, 2, 10)):
        got = group_spellings(docs, min_chars=min_chars, min_count=min_count, ratio=ratio)
        assert sorted(map(tuple, got.collect())) == _brute(texts, min_chars, min_count, ratio)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("12",)], "text string")).count() == 0
    assert near_words(spark.createDataFrame([(1, "lonely")], "id long, word string")).count() == 0


def test_paths_of_words_are_not_sent_to_every_task(spark, tmp_path):
    spark.createDataFrame([(0, "weather"), (1, "weathr"), (2, "whether")], "id long, word string").write.parquet(str(tmp_path / "words"))
    found = near_words(spark.read.parquet(str(tmp_path / "words")))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {frozenset(r) for r in found.collect()} == {frozenset((0, 1))}
