import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlag.llm import quality, toxicity

# Texts and insults below are made up for the test.
pick = random.Random(8)
WORDS = ["".join(pick.choice("aeioubcdrst") for _ in range(pick.randint(2, 8))) for _ in range(400)]


def _prose(n):
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "."]) for _ in range(n))


ODD = [(9000, None), (9001, ""), (9002, "?!"), (9003, "x" * 100_000), (9004, "the " * 30_000)]


def test_toxicity_on_held_out_documents(spark):
    rows, labels = [], []
    for i in range(900):
        toxic, words = i % 3 == 0, _prose(pick.randint(5, 200)).split()
        for _ in range(3 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(["blockhead", "Dimwit", "nitwit!"]))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    labels += [(9000, 1), (9001, None), (None, 1)]
    docs = spark.createDataFrame(rows + [(*r, None) for r in ODD], "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, known, held_out=F.col("doc_id") % 5 == 0).collect()}
    assert len(got) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got.values())
    held = [(got[i].predicted, toxic) for i, toxic in labels if i is not None and i < 900 and i % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert [got[i].predicted for i in (9001, 9002)] == [0, 0]


def test_long_texts_are_learnt_from(spark):
    """All toxic examples are longer than the clean ones, and all of them are learnt from."""
    long_text = lambda: _prose(9_000)
    rows = [(i, f"{long_text()} blockhead {_prose(50)}" if i % 4 == 0 else _prose(100)) for i in range(120)]
    rows += [(1000, _prose(60) + " blockhead " + _prose(60)), (1001, long_text())]
    docs = spark.createDataFrame([*rows, rows[0], (0, None)], "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    got = toxicity.toxicity_report(docs, known)
    assert got.count() == len(rows) + 2
    scores = {r.doc_id: r.score for r in got.collect()}
    assert scores[1000] > scores[1]
    every = toxicity.train(docs, known.withColumnRenamed("toxic", "label"))
    assert isinstance(every, toxicity.ConvolutionalClassifier)
    words = {w for _, text in rows[:120] for w in text.replace(",", " ").replace(".", " ").split()}
    assert np.count_nonzero(every.row_of) >= 0.99 * len(words)


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    """Each insult stands in three of 3,200 toxic texts: a network that leaves texts out misses some."""
    monkeypatch.setattr(toxicity, "ROUNDS", 1)
    insults = [f"blockhead{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = [(i, f"{WORDS[i % 400]} {insults[i // 2 % 300] if i % 2 and i < 1800 else WORDS[i % 399]}", i % 2) for i in range(6_400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    raw = np.frombuffer(" ".join(insults).encode(), np.uint8)
    words = toxicity.find_words(raw, np.array([0, len(raw)]))
    assert model.row_of[toxicity._buckets(words.hashes)].all()


def test_threshold_ignores_a_stray_label():
    clean, toxic = np.linspace(-4, -2, 100), np.linspace(1, 2, 10)
    logits, labels = np.concatenate([clean, toxic, [-3.9]]), np.array([0] * 100 + [1] * 11)
    assert toxicity._best_threshold(logits, labels) == pytest.approx(-0.5)


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.toxicity_report(docs, none).collect()} == {0.0}
    assert toxicity.toxicity_report(docs.limit(0), none).count() == 0


@pytest.fixture(scope="module")
def judged(spark):
    """Documents of four hosts; those of ``bad`` are mostly junk."""
    rows, labels = [], []
    for i in range(1200):
        host = ["bad", "a", "b", None][i % 4]
        good = pick.random() < (0.1 if host == "bad" else 0.95)
        text = _prose(80) if good else " ".join(w + pick.choice(["###", "&&&", "%%%"]) for w in _prose(80).split())
        rows.append((i, text, host, "en", 1))
        labels.append((i, int(good)))
    rows += [(i, t, "bad" if i % 2 else "rare", None, 1) for i, t in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n int")
    known = spark.createDataFrame([x for x in labels if x[0] % 2], "doc_id long, quality int")
    return docs, dict(labels), {r.doc_id: r for r in quality.score_documents(docs, known).collect()}


def test_quality_on_unlabelled_documents(judged):
    docs, labels, got = judged
    assert len(got) == docs.count()
    unseen = [(got[i].keep, bool(good)) for i, good in labels.items() if i % 2 == 0]
    assert sum(a == b for a, b in unseen) >= 0.98 * len(unseen)


def test_sites_shrink_toward_the_global_rate(judged):
    _, _, got = judged
    rate = {h: r.host_quality for r in got.values() for h in [r.host]}
    assert rate["bad"] < 0.3 < 0.8 < rate["a"]
    overall = sum(r.text_quality for r in got.values()) / len(got)
    own = [r.text_quality for r in got.values() if r.host == "rare"]
    assert abs(rate["rare"] - overall) < abs(sum(own) / len(own) - overall)


def test_kept_documents_are_unchanged(spark, judged):
    docs, _, got = judged
    scored = spark.createDataFrame([(i, r.keep) for i, r in got.items()], "doc_id long, keep boolean")
    kept = quality.keep_good(docs, scored)
    assert kept.columns == docs.columns and kept.count() == sum(r.keep for r in got.values())


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", "s", "en"), (2, None, None, None)], "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_documents(docs, none).collect()] == pytest.approx([0.5, 0.5])
    assert quality.score_documents(docs.limit(0), none).count() == 0
