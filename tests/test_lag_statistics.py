"""Rank, partial and redrawn correlations against direct computations over all pairs."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pytest

from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import align, certainty, correlate, ranks

T0 = dt.datetime(2013, 1, 1)
LAGS = range(-2, 3)
OBS_SCHEMA = ("source_file string, line_no bigint, stationId string, ts timestamp_ntz, windDir int, windSpd int, "
              "cloudHigh int, visby int, temp int, dewpt int, remarks string")


@pytest.fixture(scope="module")
def series(spark):
    """Ten days of two stations and two cities.

    The town's air follows the temperature of the hour before; clouds never change, and the dew
    point follows from two other measures.
    """
    pick, obs, targets = np.random.default_rng(3), [], []
    heat = pick.integers(0, 20, 241)
    for h in range(240):
        at = T0 + dt.timedelta(hours=h)
        for station in ("S1", "S2", "S2"):
            wind, see, temp = int(pick.integers(0, 5)), int(pick.exponential(4000)), int(heat[h] + pick.integers(0, 4))
            obs.append(("o", len(obs), station, at, int(pick.integers(0, 360)), wind, 300, see, temp, 2 * temp - wind, ""))
        for city in ("Town", "BURG"):
            if pick.random() < 0.9:
                value = int(50 + 9 * heat[h - 1] + pick.integers(0, 9)) if city == "Town" else int(pick.exponential(60))
                targets.append(("a", len(targets), city, at, value))
    links = [("S1", "town"), ("S2", "town"), ("S2", "burg")]
    return (spark.createDataFrame(obs, OBS_SCHEMA),
            spark.createDataFrame(targets, "source_file string, line_no bigint, cityName string, ts timestamp_ntz, aqi int"),
            spark.createDataFrame(links, "stationId string, city string"))


@pytest.fixture(scope="module")
def pairs(series):
    return align.pair_series(*series, LAGS).toPandas()


def _pearson(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    return None if len(a) < 2 or a.min() == a.max() or b.min() == b.max() else float(np.corrcoef(a, b)[0, 1])


def _same(got, want):
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == (None if value is None else pytest.approx(value, abs=1e-8)), key


@pytest.mark.parametrize("range_values", [7, 4096])
def test_rank_correlations(series, pairs, range_values):
    got = ranks.rank_correlations(*series, LAGS, range_values=range_values).collect()
    want = {(k, y): _pearson(g["aqi"].rank(), g[y].rank()) for k, g in pairs.groupby("offset_hours") for y in JOINED_ORDER}
    _same({(r.offset_hours, r.y): r.cr for r in got}, want)
    assert {(r.offset_hours, r.n) for r in got} == set(pairs.groupby("offset_hours").size().items())


def _remainder(column, others):
    design = np.column_stack([np.ones(len(column)), others])
    rest = column - design @ np.linalg.lstsq(design, column, rcond=None)[0]
    return rest if column.min() < column.max() and (rest**2).sum() > 1e-9 * ((column - column.mean())**2).sum() else None


def test_partial_correlations(series, pairs):
    got = correlate.partial_correlations(*series, LAGS).collect()
    plain, partial = {}, {}
    for k, g in pairs.astype({c: float for c in ["aqi", *JOINED_ORDER]}).groupby("offset_hours"):
        for y in JOINED_ORDER:
            plain[k, y] = _pearson(g["aqi"], g[y])
            others = g[[c for c in JOINED_ORDER if c != y]].to_numpy()
            left = [_remainder(g[c].to_numpy(), others) for c in ("aqi", y)]
            partial[k, y] = None if any(rest is None for rest in left) else _pearson(*left)
    _same({(r.offset_hours, r.y): r.cr for r in got}, plain)
    _same({(r.offset_hours, r.y): r.partial_cr for r in got}, partial)
    assert partial[0, "visby"] is not None and partial[0, "dewpt"] is None and partial[0, "cloudHigh"] is None


def _best(frame, weight, y):
    found = {}
    for k, g in frame.groupby("offset_hours"):
        rows = g.loc[g.index.repeat(weight[g.index])]
        cr = _pearson(rows["aqi"], rows[y])
        if cr is not None:
            found[k] = abs(cr)
    near = [k for k, cr in found.items() if cr >= max(found.values()) - 1e-9]
    return min(near, key=lambda k: (abs(k), k), default=None)


def test_best_lag_certainty(series, pairs):
    got = {r.y: r for r in certainty.best_lag_certainty(*series, LAGS, replicates=20).collect()}
    assert set(got) == set(JOINED_ORDER) - {"cloudHigh"}
    days = pd.to_datetime(pairs["ts"]).dt.strftime("%Y-%m-%d")
    for y in ("temp", "windDir"):
        lags = []
        for b in range(1, 21):
            u = days.map(lambda d: int(hashlib.md5(f"{b} {d}".encode()).hexdigest()[:8], 16) / 2**32)
            lags.append(_best(pairs, u.map(lambda x: sum(x >= p for p in certainty.AT_MOST)), y))
        lags, whole = sorted(lags), _best(pairs, pd.Series(1, index=pairs.index), y)
        assert tuple(got[y]) == (y, whole, 20, lags[0], lags[18], pytest.approx(lags.count(whole) / 20))
    assert got["temp"].offset_hours == 1 and got["temp"].low_hours <= 1 <= got["temp"].high_hours


def test_no_pairs(series):
    obs, targets, links = series
    for found in (ranks.rank_correlations(obs, targets.limit(0), links, LAGS), correlate.partial_correlations(obs.limit(0), targets, links, LAGS),
                  certainty.best_lag_certainty(obs, targets.limit(0), links, LAGS)):
        assert found.count() == 0


def test_counts_of_value_pairs_are_not_sent_to_every_task(series):
    plan = ranks.rank_correlations(*series[:3], [0, 1])._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and ("_target#" in line or "_value#" in line)]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
