"""Model jobs on delivered data: each result recomputed from the rows it rests on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlag.layouts import MEASURES
from sensorlag.plans import analysis, common, modeling, stations, views, weather_items


@pytest.fixture(scope="module")
def held_out(spark, sf0001):
    return modeling.forest_predictions(spark, sf0001).toPandas()


def test_errors_follow_from_predictions(spark, sf0001, held_out):
    split = modeling.split_features(spark, modeling.feature_table(spark, sf0001))
    assert len(held_out) == split.filter("NOT is_train").count()
    errors = {r.model: r for r in modeling.prediction_mse(spark, sf0001).collect()}
    assert errors["forest"].n == len(held_out)
    assert errors["forest"].mse == pytest.approx(((held_out["label"] - held_out["prediction"]) ** 2).mean())
    mean = split.filter("is_train").agg(F.avg("label")).first()[0]
    assert errors["train_mean"].mse == pytest.approx(((held_out["label"] - mean) ** 2).mean())


def test_importances_are_shares(spark, sf0001):
    rows = modeling.feature_importances(spark, sf0001).collect()
    assert {r.feature for r in rows} == set(MEASURES)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    assert [r.importance for r in ranked] == sorted((r.importance for r in rows), reverse=True)


def test_model_selection_takes_the_smallest_error(spark, sf0001):
    rows = modeling.model_selection(spark, sf0001).collect()
    assert [r.model for r in rows if r.chosen] == [min(rows, key=lambda r: r.test_mse).model]


def test_strong_field_forest_uses_strong_fields(spark, sf0001):
    row = modeling.strong_field_forest(spark, sf0001).first()
    zero_lag = {r.y: r.cr for r in analysis.target_field_correlations(spark, sf0001).collect() if r.flag == 0 and r.cr is not None}
    strong = {f for f, r in zero_lag.items() if abs(r) >= modeling.STRONG_CR}
    assert set(row.features) == (strong or set(MEASURES))


def test_forecast_covers_the_day_after_the_data(spark, sf0001):
    last = common.masked_observations(spark, sf0001).agg(F.max("ts")).first()[0]
    rows = modeling.next_day_forecast(spark, sf0001).toPandas()
    assert len(rows) and not rows.duplicated(["cityName", "ts"]).any()
    assert rows["ts"].min() > last and rows["ts"].max() <= last + pd.Timedelta(hours=24)
    assert (rows["ts"].dt.minute == 0).all() and (rows["reports"] > 0).all()


def test_humidity_and_precipitation_features(spark, sf0001):
    rows = weather_items.humidity_precipitation_features(spark, sf0001).toPandas()
    assert len(rows) == common.cleaned_observations(spark, sf0001).count()
    vapour = [np.exp(17.625 * t / (243.04 + t)) for t in (rows["dewpt"].astype(float), rows["temp"].astype(float))]
    assert np.allclose(rows["rel_humidity"], np.clip(100 * vapour[0] / vapour[1], 0, 100))
    rain = {(r.stationId, r.hour): r.mm for r in weather_items.ingest_precipitation(spark, sf0001).collect()}
    before = [rain.get((s, t.floor("h") - pd.Timedelta(hours=1))) for s, t in zip(rows["stationId"], rows["ts"])]
    assert rows["precipitation"].notna().any()
    assert [None if pd.isna(p) else p for p in rows["precipitation"]] == before


def test_default_sql_takes_the_earliest_rows(spark, sf0001, sf001):
    """The default query pairs every report with every reading of its time; the larger data exceed the cap."""
    for folder in (sf0001, sf001):
        times = common.masked_observations(spark, folder).select("ts").join(common.unfilled_targets(spark, folder).select("ts"), "ts")
        earliest = [r.ts for r in times.orderBy("ts").limit(views.DEFAULT_CAP).collect()]
        assert [r.ts for r in views.capped_sql(spark, folder).collect()] == earliest


def test_city_centre_needs_no_inner_ring(spark):
    rows = [("a", "100km", 10.0, 20.0), ("a", "300km", 50.0, 60.0), ("b", "600km", 0.0, 10.0), ("b", "600km", 0.0, 20.0),
            ("b", "100km", None, 5.0), ("c", None, 1.0, 2.0)]
    catalogue = spark.createDataFrame(rows, "city string, ring string, latitude double, longitude double")
    got = {r.city: (round(r.city_lat, 6), round(r.city_lon, 6)) for r in stations.city_centres(catalogue).collect()}
    assert got == {"a": (10.0, 20.0), "b": (0.0, 15.0), "c": (1.0, 2.0)}


def test_city_weather_by_distance(spark, sf0001):
    rows = stations.city_distance_features(spark, sf0001).toPandas()
    assert len(rows) and not rows.duplicated(["cityName", "hour"]).any()
    assert (rows["stations"] > 0).all() and (rows["mean_distance_km"] >= 0).all()


def test_running_days_are_ranked(spark, sf0001):
    last = common.masked_observations(spark, sf0001).agg(F.max("ts")).first()[0]
    rows = modeling.best_running_days(spark, sf0001).toPandas()
    assert len(rows) and not rows.duplicated(["cityName", "days_ahead"]).any()
    assert (rows["from_ts"] == last + pd.to_timedelta(rows["days_ahead"] - 1, "D")).all() and rows["hours"].between(1, 24).all()
    for _, city in rows.groupby("cityName"):
        ordered = city.sort_values(["predicted_aqi", "days_ahead"])
        assert list(ordered["rank"]) == list(range(1, len(city) + 1))
    one_day = modeling.next_day_forecast(spark, sf0001).groupBy("cityName").agg(F.avg("predicted_aqi")).collect()
    tomorrow = rows[rows["days_ahead"] == 1].set_index("cityName")["predicted_aqi"]
    assert dict(tomorrow) == {city: pytest.approx(mean, rel=0.2) for city, mean in one_day}


def test_backtest_never_sees_the_future(spark, sf001):
    pairs = common.pairs(spark, sf001, modeling.BACKTEST_LEADS).select("offset_hours", "ts").toPandas()
    first = common.masked_observations(spark, sf001).agg(F.min("ts")).first()[0]
    last = common.unfilled_targets(spark, sf001).agg(F.max("ts")).first()[0]
    cut = first + (last - first) * 7 / 10
    want = {}
    for lead, group in pairs.groupby("offset_hours"):
        made_at = group["ts"] - pd.Timedelta(hours=lead)
        want[lead] = (int((group["ts"] < cut).sum()), int((made_at >= cut).sum()))
    got = {r.lead_hours: (r.train_rows, r.test_rows) for r in modeling.forecast_backtest(spark, sf001).collect()}
    assert got == {lead: sizes for lead, sizes in want.items() if all(sizes)} and got
