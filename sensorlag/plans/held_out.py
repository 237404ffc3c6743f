"""Questions answered by forests that never saw the rows they judge.

Each row belongs to a part; a forest learns from all other parts and forecasts this one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor, timestamp_literal
from sensorlag.layouts import FEATURE_ORDER
from sensorlag.operators import model
from sensorlag.plans import common, maintenance
from sensorlag.session import new_run_dir

PARTS = 5
RINGS = ["100km", "300km", "600km", "1000km", "ocean"]


def forecast_parts(rows: DataFrame, part: str = "part", parts: int = PARTS) -> DataFrame | None:
    """``rows`` with ``prediction`` and the mean label learnt from, ``train_mean``; None if no part has others beside it."""
    filled = {r[part]: (r["n"], r["total"]) for r in rows.groupBy(part).agg(F.count("*").alias("n"), F.sum("label").alias("total")).collect()}
    found = None
    for own in range(parts):
        others = [v for k, v in filled.items() if k != own]
        if own in filled and others:
            fitted = model.forest_pipeline(FEATURE_ORDER).fit(rows.filter(F.col(part) != own))
            mean = sum(total for _, total in others) / sum(n for n, _ in others)
            judged = fitted.transform(rows.filter(F.col(part) == own)).select(*rows.columns, "prediction", F.lit(mean).alias("train_mean"))
            found = judged if found is None else found.unionByName(judged)
    return found


def unseen_city_errors(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """How well the forest serves a city without air-quality readings: its error where it learnt from other cities only.

    Cities in order of name take the five parts in turn.  ``mean_error`` is positive where forecasts are too high.
    """
    rows = model.feature_table(common.pairs(spark, data_dir, [0], cleaned_dir), keep=["cityName"])
    rows = common.write_table(spark, rows.select(F.lower("cityName").alias("city"), "label", *FEATURE_ORDER), "city_features")
    # One row a city, so they can be numbered as a whole.
    cities = rows.select("city").distinct().withColumn("part", F.row_number().over(Window.orderBy("city")) % PARTS)
    judged = forecast_parts(rows.join(common.write_table(spark, cities, "cities_in_parts"), "city"))
    if judged is None:
        return spark.createDataFrame([], "city string, test_rows bigint, test_mse double, mean_error double, baseline_mse double")
    return judged.groupBy("city").agg(
        F.count("*").alias("test_rows"), model.squared_error_mean(judged).alias("test_mse"),
        F.avg(F.col("prediction") - F.col("label")).alias("mean_error"), model.squared_error_mean(judged, "train_mean").alias("baseline_mse"))


def weather_adjusted_trend(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Monthly air quality of each city as measured, as expected from the weather, and with the weather's effect taken out.

    Rows of one time stamp share a part, so no expectation comes from a forest that saw its hour.
    The table is written.
    """
    rows = model.feature_table(common.pairs(spark, data_dir, [0], cleaned_dir), keep=["cityName"])
    judged = forecast_parts(common.write_table(spark, rows.withColumn("part", model.split_bucket() % PARTS), "trend_features"))
    if judged is None:
        trend = spark.createDataFrame([], "cityName string, month date, pairs bigint, mean_aqi double, expected_aqi double, adjusted_aqi double")
        return common.write_table(spark, trend, "weather_adjusted_trend", out_dir)
    months = judged.groupBy("cityName", F.to_date(F.date_trunc("month", "ts")).alias("month")).agg(
        F.count("*").alias("pairs"), F.sum("label").alias("total"), F.avg("label").alias("mean_aqi"), F.avg("prediction").alias("expected_aqi"))
    city = Window.partitionBy("cityName")
    usual = F.sum("total").over(city) / F.sum("pairs").over(city)
    trend = months.withColumn("adjusted_aqi", F.col("mean_aqi") - F.col("expected_aqi") + usual).drop("total")
    return common.write_table(spark, trend, "weather_adjusted_trend", out_dir)


def ring_weather(cases: DataFrame, obs: DataFrame, links: DataFrame, rings: Sequence[str] = RINGS) -> DataFrame:
    """``cases`` with the mean of each measure, ``<measure>_<ring>``, over the hour up to ``made_at``; without any report they go.

    An hour that ends at any minute touches two hours of the clock, on which cases and reports meet.
    """
    key = ["cityName", "ts"]
    clock = F.array_distinct(F.array(hour_floor("made_at"), hour_floor("_from")))
    wanted = (cases.select(*key, F.lower("cityName").alias("city"), "made_at").withColumn("_from", F.timestamp_add("HOUR", F.lit(-1), "made_at"))
              .withColumn("_hour", F.explode(clock)))
    reports = obs.join(links.filter(F.col("ring").isin(*rings)), "stationId").select(
        "city", "ring", F.col("ts").alias("_at"), hour_floor("ts").alias("_hour"), *FEATURE_ORDER)
    met = wanted.join(reports, ["city", "_hour"]).filter((F.col("_at") > F.col("_from")) & (F.col("_at") <= F.col("made_at")))
    means = met.groupBy(*key).agg(*[F.avg(F.when(F.col("ring") == r, F.col(m))).alias(f"{m}_{r}") for r in rings for m in FEATURE_ORDER])
    return cases.join(means, key)


def with_latest_air(cases: DataFrame, readings: DataFrame) -> DataFrame:
    """``cases`` with ``air``, the city's last reading at or before ``made_at``; without one they go.

    A task orders the readings of one city: one number an hour, however many stations report.
    """
    known = readings.select("cityName", F.col("ts").alias("made_at"), F.col("aqi").alias("_aqi"))
    so_far = Window.partitionBy("cityName").orderBy("made_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = cases.unionByName(known, allowMissingColumns=True)
    return both.withColumn("air", F.last("_aqi", ignorenulls=True).over(so_far).cast("double")).filter("ts IS NOT NULL AND air IS NOT NULL").drop("_aqi")


def forecast_inputs_compared(spark: SparkSession, data_dir: str, hours: int = 24, model_dir: str | None = None) -> DataFrame:
    """What improves a forecast made a day ahead: weather from ever more distant rings of stations, or the latest air quality?

    Every set of inputs adds to the one before.  Forests learn from the first 70% of the covered
    time and are tested on forecasts made later; ``persistence_mse`` is the error of forecasting no
    change.  The forest with the lowest error is saved in ``model_dir``.
    """
    obs = common.write_table(spark, common.cleaned_observations(spark, data_dir), "observations")
    readings = common.write_table(spark, maintenance.target_readings_upsert(spark, data_dir).filter("aqi IS NOT NULL"), "readings")
    schema = "inputs string, train_rows bigint, test_rows bigint, test_mse double, baseline_mse double, persistence_mse double"
    first, last = obs.agg(F.min("ts")).first()[0], common.cleaned_targets(spark, data_dir).agg(F.max("ts")).first()[0]
    if not (first and last):
        return spark.createDataFrame([], schema)
    cut = timestamp_literal(first + (last - first) * 7 / 10)
    cases = readings.select("cityName", "ts", F.col("aqi").cast("double").alias("label"), F.timestamp_add("HOUR", F.lit(-hours), "ts").alias("made_at"))
    cases = cases.withColumn("is_train", F.when(F.col("ts") < cut, True).when(F.col("made_at") >= cut, False)).dropna(subset=["is_train"])
    cases = common.write_table(spark, ring_weather(with_latest_air(cases, readings), obs, common.ring_links(spark, data_dir)), "forecast_cases")
    sizes = dict(cases.groupBy("is_train").count().collect())
    if len(sizes) < 2:
        return spark.createDataFrame([], schema)
    inputs = [f"{m}_{r}" for r in RINGS for m in FEATURE_ORDER]
    means = cases.filter("is_train").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in inputs]).first().asDict()
    cases = common.write_table(spark, cases.fillna(means), "forecast_inputs")
    train, test = cases.filter("is_train"), cases.filter("NOT is_train")
    persistence = test.agg(model.squared_error_mean(test, "air")).first()[0]
    found, best = [], None
    for number, name in enumerate([*RINGS, "air"], 1):
        fitted = model.forest_pipeline([*inputs, "air"] if name == "air" else inputs[:number * len(FEATURE_ORDER)]).fit(train)
        found.append((name, *model.evaluate(fitted, train, test).first(), persistence))
        if best is None or found[-1][3] < best[0]:
            best = found[-1][3], fitted
    best[1].save(model_dir or new_run_dir(spark, "forecast_model"))
    return spark.createDataFrame(found, schema)
