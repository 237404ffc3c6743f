"""The corpus stages on tables whose document ids are repeated or missing."""

import random
from collections import Counter

import pytest

import corpus_pipeline as corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(pick, words=40):
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(5)) for _ in range(words))


@pytest.fixture
def make(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def test_rejects_without_id_are_dropped(spark, make, tmp_path):
    pick = random.Random(1)
    noise = lambda: " ".join(pick.choice(["@@##", "%%", "77", "$$$"]) for _ in range(40))  # made up as bad text
    rows = [(i, noise() if i % 2 else _text(pick)) for i in range(200)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good, bad = _text(pick), noise()
    kept = [(r.doc_id, r.text) for r in corpus.keep_good_documents(spark, make([*rows, (None, good), (None, bad), (4, bad)]), str(tmp_path)).collect()]
    assert (None, good) in kept and (None, bad) not in kept and (4, bad) not in kept and (4, rows[4][1]) in kept


def test_one_of_equal_rows_stays(spark, make):
    pick = random.Random(2)
    a, b, c = (_text(pick) for _ in range(3))
    docs = make([(None, a), (7, a), (3, a), (3, a), (None, b), (None, b), (3, c)])
    kept = [(r.doc_id, r.text) for r in corpus.keep_one_of_near_copies(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(3, a), (None, b), (3, c)])


def test_leaks_without_id_are_dropped(spark, make, tmp_path):
    pick = random.Random(3)
    item, clean = _text(pick, 12), _text(pick)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make([(None, f"x {item} y"), (None, clean), (5, item), (5, clean)])
    kept = [(r.doc_id, r.text) for r in corpus.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert Counter(kept) == Counter([(None, clean), (5, clean)])


def test_no_row_is_taken_more_often_than_allowed(spark, make):
    pick = random.Random(4)
    rows = [(i, _text(pick)) for i in range(40)] + [(None, _text(pick)) for _ in range(40)]
    rows += [rows[0]] * 3
    mixed = corpus.mix_to_target_weights(spark, make(rows), "")
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    taken, held = Counter((r.doc_id, r.text) for r in mixed.collect()), Counter(rows)
    assert sum(taken.values()) == pytest.approx(1.5 * len(rows), abs=1)
    assert all(held[r] <= taken[r] <= 2 * held[r] for r in held)
    again = corpus.mix_to_target_weights(spark, make(rows[::-1]).repartition(3), "")
    assert Counter((r.doc_id, r.text) for r in again.collect()) == taken
