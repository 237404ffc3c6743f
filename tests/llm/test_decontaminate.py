import hashlib
import random
import re

import pytest

from sensorlag.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, benchmark):
    out = []
    for doc_id, text in docs:
        words, hit, items = _words(text), set(), set()
        for item_id, item in benchmark:
            own = _words(item)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if n and tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items.add(str(item_id))
        out.append((doc_id, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    return sorted(out)


@pytest.fixture
def texts():
    pick = random.Random(5)
    vocabulary = ["Été", "the", "ÉTÉ", "a1", "x", "quite-long", "extraordinarily", "É", "of"]
    draw = lambda n: " ".join(pick.choice(vocabulary) + pick.choice(["", ",", ".\n"]) for _ in range(n))
    benchmark = [(i, draw(pick.choice([3, 4, 9, 10, 11, 30]))) for i in range(12)] + [(12, None), (13, ""), (14, "?!")]
    docs = [(i, draw(pick.choice([0, 2, 40, 400]))) for i in range(20)]
    docs += [(100 + i, draw(15) + " " + (t or "").upper().replace("É", "é") + " ; " + draw(5)) for i, (_, t) in enumerate(benchmark)]
    return docs + [(900, None), (901, ""), (902, "word" * 50_000)], benchmark


def test_equals_brute_force(spark, texts):
    docs, benchmark = texts
    d = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, spans string")
    b = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontaminate.contamination_report(d, b)
    assert sorted(map(tuple, got.collect())) == _expected(docs, benchmark)
    d = d.drop("spans").unionAll(spark.createDataFrame([(i, docs[25][1]) for i in (None, None, 3, 3)], "doc_id long, text string"))
    whole = decontaminate.find_passages(d, b)
    parts = decontaminate.find_passages(d, b, max_windows=7)
    assert parts.count() == len(docs) + 4
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, parts.collect()))


def test_removal(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, "é Before, " + item.title() + ". After"), (2, "clean text"), (3, None)]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_passages(d, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, decontaminate.drop_documents(d, found).collect())) == rows[1:]
    assert sorted(map(tuple, decontaminate.drop_spans(d, found).collect())) == [(1, "é Before, . After"), *rows[1:]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.n_hit for r in decontaminate.contamination_report(docs, none).collect()] == [0]
    assert decontaminate.contamination_report(docs.limit(0), none).count() == 0
