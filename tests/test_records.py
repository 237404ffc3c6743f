"""Breaks in records and similar days, against direct searches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from sensorlag.operators import breaks, similar_days

T0 = dt.datetime(2013, 1, 1)


def _cut(values, start, end):
    """Try every cut of a stretch, then of both sides."""
    part, best = values[start:end], (0.0, None)
    total = ((part - part.mean()) ** 2).sum()
    for at in range(24, len(part) - 23):
        left = sum(((side - side.mean()) ** 2).sum() for side in (part[:at], part[at:]))
        if total > 0 and 1 - left / total > best[0] + 1e-12:
            best = 1 - left / total, at
    if best[0] < 0.2:
        return [(start, end)]
    return _cut(values, start, start + best[1]) + _cut(values, start + best[1], end)


def test_stretches_equal_a_full_search():
    pick = np.random.default_rng(2)
    for _ in range(20):
        shifts = np.repeat(pick.integers(-3, 4, 5), pick.integers(10, 80, 5))
        values = shifts + pick.normal(size=len(shifts)) * pick.choice([0.1, 1, 3])
        assert sorted(breaks.even_stretches(values)) == _cut(values, 0, len(values))
    assert breaks.even_stretches(np.zeros(100)) == [(0, 100)] and breaks.even_stretches(np.arange(47.0)) == [(0, 47)]


def test_planted_shift_is_found(spark):
    """Three stations report made-up weather; the sensor of one is off from the 60th hour on."""
    rows = []
    for h in range(120):
        for i, station in enumerate(("A", "B", "C", "far")):
            for minute in (0, 30):
                warm = h % 24 + i + (9 if station == "A" and h >= 60 else 0)
                rows.append((station, T0 + dt.timedelta(hours=h, minutes=minute), warm, None if minute else 5, 1, None, 7))
    obs = spark.createDataFrame(rows, "stationId string, ts timestamp_ntz, temp int, dewpt int, windSpd int, visby int, cloudHigh int")
    pairs = spark.createDataFrame([("A", "B", 1.0), ("A", "C", 2.0), ("B", "C", 3.0)], "usaf_a string, usaf_b string, distance_km double")
    found = {(r.stationId, r.field, r.start_hour): (r.end_hour, r.hours, r.mean_diff) for r in
             breaks.record_segments(breaks.hourly_differences(obs, pairs)).collect()}
    hour = lambda h: T0 + dt.timedelta(hours=h)
    assert found["A", "temp", T0] == (hour(59), 60, pytest.approx(-1.5)) and found["A", "temp", hour(60)] == (hour(119), 60, pytest.approx(7.5))
    assert found["C", "dewpt", T0] == (hour(119), 120, 0.0)
    assert {(s, f) for s, f, _ in found} == {(s, f) for s in "ABC" for f in ("temp", "dewpt", "windSpd", "cloudHigh")}


def test_similar_days_equal_full_comparison():
    pick = np.random.default_rng(8)
    patterns = np.repeat(pick.integers(-10, 30, (600, 3)), 24, axis=0).reshape(600, 72) + pick.integers(0, 3, (600, 72)).astype(float)
    patterns[50:60] = patterns[5]
    usable = pick.random(600) < 0.8
    found, compared = similar_days.most_similar(patterns, usable, 5)
    for row, near in enumerate(found):
        order = sorted((((patterns[e] - patterns[row]) ** 2).sum(), -e) for e in range(row) if usable[e])[:5]
        assert near.tolist() == [-e for _, e in order]
    assert compared < 0.4 * sum(usable[:row].sum() for row in range(600))


def test_forecast_from_what_followed(spark):
    """Six made-up days of one city: warm and cold in turn, one with an hour missing."""
    obs = [("S", T0 + dt.timedelta(days=d, hours=h, minutes=m), 20 * (d % 2) + m // 30, 0, 0)
           for d in range(7) for h in range(24) for m in (0, 30) if (d, h) != (2, 5)]
    days = similar_days.day_patterns(spark.createDataFrame(obs, "stationId string, ts timestamp_ntz, temp int, dewpt int, windSpd int"),
                                     spark.createDataFrame([("S", "town")], "stationId string, city string"))
    assert {r.day.day: r.pattern[:3] for r in days.collect()} == {d + 1: [20 * (d % 2) + 0.5, 0, 0] for d in (0, 1, 3, 4, 5, 6)}
    following = spark.createDataFrame([(dt.date(2013, 1, d), float(10 * d)) for d in (1, 2, 4, 5)], "day date, next_aqi double")
    got = similar_days.forecast_from_similar_days(days.withColumnRenamed("city", "cityName").join(following, "day", "left"), k=1).collect()
    assert sorted((r.day.day, [d.day for d in r.similar_days], r.predicted_aqi, r.aqi) for r in got) == [
        (3, [1], 10, 20), (5, [2], 20, 40), (6, [1], 10, 50), (7, [4], 40, None), (8, [5], 50, None)]
