"""Evaluations on unseen cities, hours and inputs: counts and means recomputed from the rows they rest on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlag.layouts import FEATURE_ORDER
from sensorlag.operators import model
from sensorlag.plans import common, held_out

T0 = dt.datetime(2013, 1, 1)


@pytest.fixture(scope="module")
def pairs(spark, sf0001):
    return model.feature_table(common.pairs(spark, sf0001), keep=["cityName"]).toPandas()


def test_unseen_cities(spark, sf0001, pairs):
    pairs = pairs.assign(city=pairs["cityName"].str.lower())
    cities = sorted(pairs["city"].unique())
    got = {r.city: r for r in held_out.unseen_city_errors(spark, sf0001).collect()}
    assert set(got) == (set(cities) if len(cities) > 1 else set())
    for number, city in enumerate(cities, 1):
        own = pairs[pairs["city"] == city]["label"]
        others = [c for n, c in enumerate(cities, 1) if n % 5 != number % 5]
        mean = pairs[pairs["city"].isin(others)]["label"].mean()
        assert got[city].test_rows == len(own)
        assert got[city].baseline_mse == pytest.approx(((own - mean) ** 2).mean())
        assert got[city].test_mse >= got[city].mean_error ** 2 - 1e-9


def test_rows_of_unseen_cities_are_written_once(spark, sf0001, monkeypatch):
    written, write = {}, common.write_table
    monkeypatch.setattr(common, "write_table", lambda s, df, name, *a, **k: written.setdefault(name, write(s, df, name, *a, **k)))
    held_out.unseen_city_errors(spark, sf0001)
    assert set(written["city_features"].columns) == {"city", "label", *FEATURE_ORDER}
    assert written["cities_in_parts"].count() == written["city_features"].select("city").distinct().count()


def test_trend_without_weather(spark, sf0001, pairs):
    rows = held_out.weather_adjusted_trend(spark, sf0001).toPandas()
    months = pairs.assign(month=pairs["ts"].dt.date.map(lambda d: d.replace(day=1))).groupby(["cityName", "month"])["label"]
    assert {(r.cityName, r.month): r.pairs for r in rows.itertuples()} == months.size().to_dict()
    usual = pairs.groupby("cityName")["label"].mean()
    for r in rows.itertuples():
        assert r.mean_aqi == pytest.approx(months.mean()[r.cityName, r.month])
        assert pairs["label"].min() <= r.expected_aqi <= pairs["label"].max()
        assert r.adjusted_aqi == pytest.approx(r.mean_aqi - r.expected_aqi + usual[r.cityName])


def test_one_part_alone_is_not_judged(spark):
    rows = spark.createDataFrame([(2, 1.0)], "part int, label double")
    assert held_out.forecast_parts(rows) is None


def test_inputs_of_a_case(spark):
    """Rings, reports and readings are made up; the hour before 06:30 reaches into two hours of the clock."""
    at = lambda *hm: T0 + dt.timedelta(hours=hm[0], minutes=hm[1])
    cases = spark.createDataFrame([("Town", T0 + dt.timedelta(days=1), at(6, 30)), ("Town", T0 + dt.timedelta(days=2), at(9, 0)),
                                   ("Town", T0 + dt.timedelta(days=3), at(1, 0))], "cityName string, ts timestamp_ntz, made_at timestamp_ntz")
    reports = [("a", at(5, 30), 100), ("a", at(5, 31), 1), ("a", at(6, 30), 3), ("a", at(6, 31), 100), ("b", at(6, 0), 7), ("b", at(9, 0), 9), ("b", at(1, 0), 2)]
    obs = spark.createDataFrame([(s, t, *[v] * 6) for s, t, v in reports], "stationId string, ts timestamp_ntz, " + ", ".join(f"{m} int" for m in FEATURE_ORDER))
    links = spark.createDataFrame([("a", "town", "100km"), ("b", "town", "ocean"), ("b", "town", "300km")], "stationId string, city string, ring string")
    readings = spark.createDataFrame([("Town", at(6, 30), 50), ("Town", at(8, 0), 60), ("Other", at(0, 0), 1)], "cityName string, ts timestamp_ntz, aqi int")
    found = held_out.ring_weather(held_out.with_latest_air(cases, readings), obs, links).orderBy("ts").collect()
    assert [(r.air, r.temp_100km, r.dewpt_300km, r.visby_ocean, r.temp_600km) for r in found] == [(50, 2, 7, 7, None), (60, None, 9, 9, None)]


def test_forecast_inputs(spark, sf001):
    rows = held_out.forecast_inputs_compared(spark, sf001).collect()
    assert [r.inputs for r in rows] == [*held_out.RINGS, "air"]
    assert len({(r.train_rows, r.test_rows, r.baseline_mse, r.persistence_mse) for r in rows}) == 1
    assert all(r.test_rows > 0 and r.test_mse > 0 for r in rows)
