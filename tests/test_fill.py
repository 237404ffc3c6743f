"""Gap fill: hand-derived cases, a brute-force comparison and partition independence."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from sensorlag.operators.fill import fill_gaps

SCHEMA = "key string, ts timestamp_ntz, source_file string, line_no bigint, v int"
CASES = {
    "a": ([None, 10, None, 21, None, 30, None, None, 41, None], [0, 10, 10, 21, 15, 30, 20, 20, 41, 30]),
    "b": ([-1, -2, None, -4, None], [-1, -2, -1, -4, -2]),
    "c": ([3, 6, 9, None, None, None, None, 0, None], [3, 6, 9, 6, 6, 6, 6, 0, 5]),
    "d": ([None, None], [0, 0]),
}


def brute_fill(values, history=3, default=0):
    seen, out = [], []
    for v in values:
        if v is None:
            h = seen[-history:]
            out.append(int(math.trunc(sum(h) / len(h))) if h else default)
        else:
            seen.append(v)
            out.append(v)
    return out


def _rows(step_hours):
    rows = []
    for k, (vals, _) in CASES.items():
        for i, v in enumerate(vals):
            rows.append((k, dt.datetime(2013, 1, 1) + dt.timedelta(hours=step_hours * i), "f", i, v))
    random.Random(7).shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket_hours,step", [(1, 7), (24, 7), (24 * 365, 1), (1, 1)])
def test_fixture_cases(spark, bucket_hours, step):
    df = spark.createDataFrame(_rows(step), SCHEMA).repartition(3)
    out = fill_gaps(df, ["key"], ["v"], bucket_hours=bucket_hours).collect()
    by_key = {}
    for r in sorted(out, key=lambda r: (r.key, r.ts)):
        by_key.setdefault(r.key, []).append(r.v)
    assert by_key == {k: exp for k, (_, exp) in CASES.items()}


def test_copies_count_once_and_ties_follow_source_order(spark):
    t = dt.datetime(2013, 1, 1)
    rows = [
        ("s", t, "f", 1, 10), ("s", t, "f", 1, 10),  # a repeated line
        ("s", t, "f", 2, None), ("s", t, "g", 1, 40), ("s", t + dt.timedelta(hours=1), "f", 3, None),
    ]
    out = fill_gaps(spark.createDataFrame(rows, SCHEMA), ["key"], ["v"]).orderBy("ts", "source_file", "line_no").collect()
    assert [(r.source_file, r.line_no, r.v) for r in out] == [("f", 1, 10), ("f", 2, 10), ("g", 1, 40), ("f", 3, 25)]


def test_random_series_match_brute_force(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for key in ["hot", "k1", "k2", "k3"]:
        n = 400 if key == "hot" else rng.randint(0, 40)
        t = dt.datetime(2013, 1, 1)
        vals = []
        for i in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 10, 30, 60, 600, 3000]))
            v = None if rng.random() < 0.4 else rng.randint(-50, 50)
            rows.append((key, t, "f", i, v))
            vals.append(v)
        expected[key] = brute_fill(vals)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for bucket in (1, 6, 24):
        got = {}
        for r in fill_gaps(df, ["key"], ["v"], bucket_hours=bucket).orderBy("key", "ts", "line_no").collect():
            got.setdefault(r.key, []).append(r.v)
        assert got == {k: v for k, v in expected.items() if v}


def test_fill_plan_stays_in_the_jvm(spark, capsys):
    df = spark.createDataFrame(_rows(7), SCHEMA)
    fill_gaps(df, ["key"], ["v"]).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan
    assert "EvalPython" not in plan


def test_bucket_tails_need_no_aggregate(spark):
    df = spark.createDataFrame(_rows(1), SCHEMA)
    filled, tails = fill_gaps(df, ["key"], ["v"], bucket_hours=24 * 365, with_tails=True)
    last = {r["key"]: (r["_t1_v"], r["_t2_v"], r["_t3_v"]) for r in tails.collect()}
    assert last == {"a": (41, 30, 21), "b": (-4, -2, -1), "c": (0, 9, 6), "d": (None, None, None)}
    assert "Aggregate" not in filled._jdf.queryExecution().optimizedPlan().toString()
