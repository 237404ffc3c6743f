"""Correlations, lags and reports on a small hand-computed series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlag.operators import align, correlate

T0 = dt.datetime(2013, 1, 1)
# hour: (aqi, temp, dewpt, visby, windSpd)
SERIES = {0: (10, 1, 5, 1, 7), 1: (30, 3, 3, 2, 7), 2: (20, 2, 4, 3, 7), 3: (50, 5, 1, 4, 7), 4: (40, 4, 2, 5, 7)}
OBS_SCHEMA = ("source_file string, line_no bigint, stationId string, ts timestamp_ntz, windDir int, windSpd int, "
              "cloudHigh int, visby int, temp int, dewpt int, remarks string")
TGT_SCHEMA = "source_file string, line_no bigint, cityName string, ts timestamp_ntz, aqi int"


@pytest.fixture(scope="module")
def series(spark):
    obs = spark.createDataFrame(
        [("o", h, "S1", T0 + dt.timedelta(hours=h), 0, w, 0, v, t, d, "") for h, (_, t, d, v, w) in SERIES.items()],
        OBS_SCHEMA)
    tgt = spark.createDataFrame([("a", h, "Town", T0 + dt.timedelta(hours=h), a) for h, (a, *_) in SERIES.items()],
                                TGT_SCHEMA)
    links = spark.createDataFrame([("S1", "town")], "stationId string, city string")
    return obs, tgt, links


def _by_y(rows):
    return {r.y: r for r in rows}


def test_zero_lag_correlations(series):
    obs, tgt, links = series
    pairs = align.pair_series(obs, tgt, links, [0])
    rows = _by_y(correlate.target_correlations(pairs).collect())
    assert rows["temp"].cr == pytest.approx(1.0)
    assert rows["dewpt"].cr == pytest.approx(-1.0)
    assert rows["visby"].cr == pytest.approx(0.8)
    assert rows["windSpd"].cr is None and rows["windSpd"].flag == 0
    assert (rows["ts"].cr, rows["ts"].flag, rows["ts"].n) == (0.0, 1, 5)
    assert [r.y for r in correlate.target_correlations(pairs).collect()] == [
        "ts", "temp", "dewpt", "visby", "windSpd", "cloudHigh", "windDir"]


def test_matrix_is_true_pairwise_and_symmetric(series):
    obs, tgt, links = series
    m = correlate.correlation_matrix(align.pair_series(obs, tgt, links, [0]),
                                     ["aqi", "temp", "dewpt", "visby", "windSpd", "cloudHigh", "windDir"]).collect()
    assert len(m) == 42
    cr = {(r.x, r.y): r.cr for r in m}
    assert cr[("visby", "temp")] == pytest.approx(0.8)
    assert cr[("visby", "aqi")] == pytest.approx(0.8)
    for (x, y), v in cr.items():
        assert v == cr[(y, x)]


def test_lag_sweep_counts_and_values(series):
    obs, tgt, links = series
    sweep = correlate.target_correlations(align.pair_series(obs, tgt, links, [-1, 0, 1, 10])).collect()
    visby = {r.offset_hours: r for r in sweep if r.y == "visby"}
    assert set(visby) == {-1, 0, 1}
    assert visby[-1].cr == pytest.approx(0.831522, abs=1e-6)
    assert visby[0].cr == pytest.approx(0.8)
    assert visby[1].cr == pytest.approx(0.6)
    assert {k: r.n for k, r in visby.items()} == {-1: 4, 0: 5, 1: 4}


def test_lag_report(series):
    obs, tgt, links = series
    sweep = correlate.target_correlations(align.pair_series(obs, tgt, links, [-1, 0, 1]))
    report = correlate.lag_report(sweep).collect()
    assert [r.offset_hours for r in report] == [-1, 0, 1]
    assert [r.visby for r in report] == [83, 80, 60]
    assert report[1].windSpd is None


def test_best_lag_tie_breaks(spark):
    rows = [(-2, "aqi", "t", 0.5, 0, 3), (2, "aqi", "t", -0.5, 0, 3), (1, "aqi", "t", 0.5, 0, 3),
            (0, "aqi", "u", None, 0, 3), (-1, "aqi", "v", 0.2, 0, 3), (1, "aqi", "v", -0.2, 0, 3)]
    df = spark.createDataFrame(rows, "offset_hours int, x string, y string, cr double, flag int, n bigint")
    best = {r.y: r.offset_hours for r in correlate.best_lag(df).collect()}
    assert best == {"t": 1, "v": -1}


def test_unknown_target_raises(series):
    obs, tgt, links = series
    with pytest.raises(ValueError):
        correlate.target_correlations(align.pair_series(obs, tgt, links, [0]), target="nope")


def test_merged_moments_equal_direct_pearson(spark):
    import random

    from sensorlag.functions.stats import pearson
    from sensorlag.operators import moments

    rng = random.Random(8)
    rows = [(rng.randint(0, 2), rng.randint(0, 9), rng.randint(0, 300), rng.randint(-20, 40), 7)
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, part int, aqi int, temp int, windSpd int")
    parts = moments.pair_moments(df, ["g", "part"], "aqi", ["temp", "windSpd"])
    merged = {r.g: r for r in moments.merged_correlations(parts, ["g"], "aqi", ["temp", "windSpd"]).collect()}
    direct = {r.g: r for r in df.groupBy("g").agg(F.count(F.lit(1)).alias("n"),
                                                  pearson("aqi", "temp").alias("r")).collect()}
    for g, r in direct.items():
        assert merged[g].n == r.n
        assert merged[g].r_temp == pytest.approx(r.r, abs=1e-12)
        assert merged[g].r_windSpd is None


def test_pre_aggregated_sweeps_match_hand_values(series):
    obs, tgt, links = series
    m = correlate.lagged_matrix(obs, tgt, links, [0]).collect()
    cr = {(r.x, r.y): r.cr for r in m}
    assert len(m) == 42
    assert cr[("visby", "temp")] == pytest.approx(0.8)
    assert cr[("aqi", "dewpt")] == pytest.approx(-1.0)
    assert cr[("windSpd", "aqi")] is None
    sweep = correlate.lagged_correlations(obs, tgt, links, [-1, 0, 1, 10]).collect()
    visby = {r.offset_hours: (round(r.cr, 6), r.n) for r in sweep if r.y == "visby"}
    assert visby == {-1: (0.831522, 4), 0: (0.8, 5), 1: (0.6, 4)}


def _joined_on_time(df):
    """The lines of the plan that join observations and readings on city and time."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line and "obs_ts" in line]


def _from_file(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_readings_copied_for_every_lag_are_not_sent_to_every_task(series, tmp_path):
    obs, tgt, links = series
    # Spark knows the size of files, and would broadcast readings from so small a one.
    obs, tgt, lags = _from_file(obs, tmp_path / "obs"), _from_file(tgt, tmp_path / "readings"), range(-12, 13)
    for swept in (correlate.lagged_correlations(obs, tgt, links, lags), correlate.partial_correlations(obs, tgt, links, lags),
                  align.pair_series(obs, tgt, links, lags)):
        joins = _joined_on_time(swept)
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_city_names_match_catalogue_folders_exactly(spark, series):
    obs, _, links = series
    # made-up readings: one city name written with a trailing space, one in capitals
    tgt = spark.createDataFrame(
        [("a", 1, "Town ", T0, 10), ("a", 2, "TOWN", T0, 20)],
        "source_file string, line_no bigint, cityName string, ts timestamp_ntz, aqi int")
    pairs = align.pair_series(obs, tgt, links, [0]).collect()
    assert [(p.cityName, p.aqi_line) for p in pairs] == [("TOWN", 2)]
