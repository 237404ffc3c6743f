"""Precipitation, humidity, haze and neighbour filling, each recomputed row by row."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from sensorlag.operators import precipitation
from sensorlag.plans import common, stations, weather_items
from sensorlag.sources import tables

HOUR = pd.Timedelta(hours=1)


def test_rejected_precipitation_lines(spark):
    """Lines made up for this test, each with the rule it fails."""
    cases = {
        "1,2,20130101,0300,03,0005,9": None, "1,2,20130101,0300,98, 12.5 ,9": None, "1,2,20130101,0300,1,0,": None,
        "1,2,20130101,0300,03": "too_few_fields", "": "too_few_fields", "1,2,Date,HrMn,Period,Depth,Cond": "bad_time",
        "1,2,20130101,2400,03,0005,9": "bad_time", "1,2,20130101,0300,99,0005,9": "bad_period", "1,2,20130101,0300,0,1,9": "bad_period",
        "1,2,20130101,0300,99999999999,1,9": "bad_period", "1,2,20130101,0300,+3,1,9": "bad_period",
        **{f"1,2,20130101,0300,03,{d},9": "bad_depth" for d in ("9999", "9999.0", "-001", "NaN", "Infinity", "1e999", "abc", "")},
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)], "source_file string, line_no bigint, line string")
    got = {r.line: r.reason for r in precipitation.classify_precipitation_lines(lines).collect()}
    assert got == cases


def test_shortest_period_wins_an_hour(spark):
    rows = [("f", 1, "a", "2013-01-01 06:00", 6, 60.0), ("f", 2, "a", "2013-01-01 03:00", 1, 5.0), ("f", 3, "a", "2013-01-01 03:00", 1, 7.0),
            ("f", 3, "a", "2013-01-01 03:00", 1, 7.0), ("f", 4, "a", "2013-01-01 07:30", 2, 40.0), ("f", 5, "a", "2013-01-01 09:30", 1, 9.0)]
    reports = spark.createDataFrame(rows, "source_file string, line_no bigint, stationId string, end string, hours int, depth double")
    reports = reports.withColumn("end", reports["end"].cast("timestamp_ntz"))
    got = {r.hour.hour: (r.period_hours, r.mm) for r in precipitation.hourly_precipitation(reports).collect()}
    assert got == {0: (6, 1.0), 1: (6, 1.0), 2: (1, 0.7), 3: (6, 1.0), 4: (6, 1.0), 5: (6, 1.0), 6: (2, 2.0)}


@pytest.fixture(scope="module")
def rain(spark, sf0001):
    """Hourly precipitation from a plain walk over the lines."""
    valid = precipitation.classify_precipitation_lines(tables.precipitation_lines(spark, sf0001)).filter("reason IS NULL")
    last = {(r.stationId, r.end, r.hours): r.depth for r in sorted(valid.collect(), key=lambda r: (r.source_file, r.line_no))}
    hours = {}
    for (station, end, length), depth in sorted(last.items(), key=lambda x: (-x[0][2], x[0][1])):
        end = pd.Timestamp(end)
        for hour in pd.date_range((end - length * HOUR).ceil("h"), end.floor("h") - HOUR, freq="h"):
            hours[station, hour] = (length, depth / 10 / length)
    return hours


def test_hourly_precipitation(spark, sf0001, rain):
    got = {(r.stationId, pd.Timestamp(r.hour)): (r.period_hours, r.mm) for r in weather_items.ingest_precipitation(spark, sf0001).collect()}
    assert got == {k: (n, pytest.approx(mm)) for k, (n, mm) in rain.items()}


def _humidity(t, d):
    return 100 * math.exp(17.625 * d / (243.04 + d) - 17.625 * t / (243.04 + t)) if abs(t) <= 100 and abs(d) <= 100 else None


@pytest.fixture(scope="module")
def pairs(spark, sf0001, rain):
    found = common.pairs(spark, sf0001, common.SWEEP_OFFSETS).toPandas()
    at = found["ts"] - pd.to_timedelta(found["offset_hours"], "h")
    found["humidity"] = [_humidity(t, d) for t, d in zip(found["temp"], found["dewpt"])]
    found["precipitation"] = [rain.get((s, h), (0, None))[1] for s, h in zip(found["stationId"], at.dt.floor("h") - HOUR)]
    return found


def test_humidity_rain_lag_sweep(spark, sf0001, pairs):
    got = {(r.offset_hours, r.y): r for r in weather_items.humidity_rain_lag_sweep(spark, sf0001).collect()}
    assert len(got) == 2 * pairs["offset_hours"].nunique()
    for offset, group in pairs.groupby("offset_hours"):
        for item in weather_items.ITEMS:
            known, row = group.dropna(subset=[item]), got[offset, item]
            assert row.n == len(known)
            varies = known["aqi"].nunique() > 1 and known[item].nunique() > 1
            assert row.cr == (pytest.approx(known["aqi"].corr(known[item].astype(float)), abs=1e-6) if varies else None)


def test_planned_items_forest(spark, sf0001, pairs):
    places = {r.city for r in stations.stations.parse_cities(tables.city_lines(spark, sf0001)).collect() if r.city_lat is not None and r.city_lon is not None}
    located = {r.usaf for r in stations.stations.first_listing(stations.station_catalogue(spark, sf0001)).collect()}
    now = pairs[pairs["offset_hours"] == 0].dropna(subset=weather_items.ITEMS)
    usable = [c.strip().lower() in places and s in located for c, s in zip(now["cityName"], now["stationId"])]
    row = weather_items.planned_items_forest(spark, sf0001).first()
    assert row.train_rows + row.test_rows == sum(usable) > 0
    assert row.test_mse < row.baseline_mse


def test_places(spark):
    lines = [("p", 1, "City,Country,Latitude,Longitude"), ("p", 2, "ROMA ,X,+41.9,+12.5"), ("p", 3, "Roma,X,1,2"), ("p", 4, "Oslo,X,,"), ("p", 5, "Bern")]
    got = stations.stations.parse_cities(spark.createDataFrame(lines, "source_file string, line_no bigint, line string"))
    assert {r.city: (r.city_lat, r.city_lon) for r in got.collect()} == {
        "city": (None, None), "roma": (41.9, 12.5), "oslo": (None, None), "bern": (None, None)}


def test_hourly_precipitation_is_not_sent_to_every_task(spark, tmp_path):
    hour = dt.datetime(2013, 1, 1)
    spark.createDataFrame([("S1", hour, 2.5)], "stationId string, hour timestamp_ntz, mm double").write.parquet(str(tmp_path / "hourly"))
    rows = spark.createDataFrame([("S1", hour + dt.timedelta(minutes=80), 10, 5)], "stationId string, ts timestamp_ntz, temp int, dewpt int")
    found = weather_items.with_items(rows, spark.read.parquet(str(tmp_path / "hourly")))
    assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()
    assert [r.precipitation for r in found.collect()] == [2.5]
