"""Jobs by month, by chosen measure and by wind sector, recomputed from all pairs with pandas."""

from __future__ import annotations

import pytest

from sensorlag.layouts import JOINED_ORDER
from sensorlag.plans import analysis, common


@pytest.fixture(scope="module")
def pairs(spark, sf0001):
    return common.pairs(spark, sf0001, common.SWEEP_OFFSETS).toPandas()


def _r(group, field):
    return None if group["aqi"].nunique() < 2 or group[field].nunique() < 2 else group["aqi"].corr(group[field].astype(float))


def test_lag_sweep_by_month(spark, sf0001, pairs):
    got = {(str(r.month), r.offset_hours, r.y): r for r in analysis.lag_sweep_by_month(spark, sf0001).collect()}
    groups = pairs.groupby([pairs["ts"].dt.strftime("%Y-%m-01"), "offset_hours"])
    assert len(got) == 6 * groups.ngroups
    for (month, offset), group in groups:
        for field in JOINED_ORDER:
            row, r = got[month, offset, field], _r(group, field)
            assert row.n == len(group) and (row.cr is None) == (r is None) and (r is None or abs(row.cr - r) < 1e-6)
    for month, field in {(m, y) for m, _, y in got}:
        rows = [r for (m, _, y), r in got.items() if (m, y) == (month, field) and r.cr is not None]
        best = [r for r in rows if r.best]
        assert len(best) == bool(rows)
        if rows:
            near = [r for r in rows if abs(r.cr) >= max(abs(x.cr) for x in rows) - 1e-9]
            assert best[0].offset_hours == min((abs(r.offset_hours), r.offset_hours) for r in near)[1]


def test_chosen_fields(spark, sf0001):
    full = {(r.offset_hours, r.y): r for r in analysis.lag_sweep(spark, sf0001).collect()}
    got = {(r.offset_hours, r.y): r for r in analysis.chosen_fields_lag_sweep(spark, sf0001, ["windSpd", "Temp", "temp", "temp"]).collect()}
    assert set(got) == set(full)
    for key, row in got.items():
        assert row.n == full[key].n
        if key[1] in ("windSpd", "temp"):
            assert row.flag == 0 and row.cr == pytest.approx(full[key].cr)
        else:
            assert (row.flag, row.cr) == (1, 0.0)


def test_wind_rose(spark, sf0001, pairs):
    reported = {(r.source_file, r.line_no) for r in common.masked_observations(spark, sf0001).filter("windDir BETWEEN 0 AND 360").collect()}
    now = pairs[(pairs["offset_hours"] == 0) & [k in reported for k in zip(pairs["obs_file"], pairs["obs_line"])]]
    sector = ((now["windDir"] % 360 + 22.5) // 45 % 8).astype(int).map(dict(enumerate(analysis.SECTORS)))
    want = {k: (len(g), g["aqi"].mean(), g["windSpd"].mean()) for k, g in now.groupby(["cityName", sector])}
    got = analysis.pollution_wind_rose(spark, sf0001).collect()
    assert {(r.cityName, r.sector): (r.pairs, pytest.approx(r.mean_aqi), pytest.approx(r.mean_windSpd)) for r in got} == want
    assert sum(r.share for r in got) == pytest.approx(now["cityName"].nunique())


def test_lag_counts(spark, sf0001, pairs):
    assert dict(map(tuple, analysis.lag_counts(spark, sf0001).collect())) == pairs.groupby("offset_hours").size().to_dict()
