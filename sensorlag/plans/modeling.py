"""Forecasting jobs: training tables, forests and their evaluation, model choice, forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlag.functions.fields import timestamp_literal
from sensorlag.layouts import FEATURE_ORDER, MEASURES
from sensorlag.operators import align, correlate, model, ranges, similar_days
from sensorlag.plans import cleaning, common, maintenance, summaries
from sensorlag.session import new_run_dir

STRONG_CR = 0.1


def feature_table(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Labelled training rows from the zero-lag pairs, features in model order.

    With ``cleaned_dir`` both series come from a folder that ``cleaning.ingest_series`` filled.
    """
    return model.feature_table(common.pairs(spark, data_dir, [0], cleaned_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 assignment by an MD5 bucket of the time stamp."""
    return model.with_split(feature_table(spark, data_dir)).select(*model.PAIR_KEY, "bucket", "is_train")


def split_features(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Write the labelled, split rows once; fitting and scoring read them back."""
    return common.write_table(spark, model.with_split(features), "features")


def fit_forest(spark: SparkSession, split: DataFrame, features: Sequence[str] = FEATURE_ORDER,
               settings: model.ForestSettings = model.ForestSettings(),
               model_dir: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the forest on the training rows and save it to a new folder; returns the model and where it is."""
    fitted = model.forest_pipeline(features, settings).fit(split.filter("is_train"))
    path = model_dir or new_run_dir(spark, "forest_model")
    fitted.save(path)
    return fitted, path


def _trained(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None, model_dir: str | None = None):
    """The split rows and the forest: the one saved in ``model_dir``, or one fitted on the training rows."""
    split = split_features(spark, feature_table(spark, data_dir, cleaned_dir))
    return split, PipelineModel.load(model_dir) if model_dir else fit_forest(spark, split)[0]


def forest_train_evaluate(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Train the forest on weather and report its held-out and mean-baseline errors.

    The forest is saved in ``model_dir``, where the jobs that score or explain it can find it.
    """
    split = split_features(spark, feature_table(spark, data_dir, cleaned_dir))
    fitted, _ = fit_forest(spark, split, model_dir=model_dir)
    return model.evaluate(fitted, split.filter("is_train"), split.filter("NOT is_train"))


def forest_predictions(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """The held-out rows scored by the forest."""
    split, fitted = _trained(spark, data_dir, cleaned_dir, model_dir)
    return fitted.transform(split.filter("NOT is_train")).select(*model.PAIR_KEY, "label", "prediction")


def prediction_mse(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Held-out mean squared error of the forest and of predicting the training mean."""
    split, fitted = _trained(spark, data_dir, cleaned_dir, model_dir)
    _, train_mean = model.training_stats(split.filter("is_train"))
    errs = model.test_errors(fitted, split.filter("NOT is_train"), train_mean)
    rows = F.array(
        F.struct(F.lit("forest").alias("model"), F.col("test_mse").alias("mse")),
        F.struct(F.lit("train_mean").alias("model"), F.col("baseline_mse").alias("mse")),
    )
    return errs.select("test_rows", F.inline(rows)).select("model", "mse", F.col("test_rows").alias("n"))


def feature_importances(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each feature's share of the impurity decrease of the forest (saved in ``model_dir``, or a new one), ranked."""
    fitted = PipelineModel.load(model_dir) if model_dir else _trained(spark, data_dir)[1]
    pairs = model.importances(fitted, FEATURE_ORDER)
    order = sorted(range(len(pairs)), key=lambda i: (-pairs[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(f, v, rank[i]) for i, (f, v) in enumerate(pairs)]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                           T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def strong_fields(correlations: DataFrame, threshold: float = STRONG_CR) -> list[str]:
    """Measures with |cr| >= threshold, in model feature order (all six if none)."""
    rows = correlations.filter((F.col("flag") == 0) & (F.abs("cr") >= threshold)).select("y").collect()
    chosen = {r["y"] for r in rows}
    picked = [f for f in FEATURE_ORDER if f in chosen]
    return picked or list(FEATURE_ORDER)


def strong_field_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest only on measures that correlate with air quality."""
    pairs = common.write_table(spark, common.pairs(spark, data_dir, [0]), "pairs")
    chosen = strong_fields(correlate.target_correlations(pairs))
    split = split_features(spark, model.feature_table(pairs))
    fitted, _ = fit_forest(spark, split, chosen)
    ev = model.evaluate(fitted, split.filter("is_train"), split.filter("NOT is_train"))
    return ev.select(F.array(*[F.lit(f) for f in chosen]).alias("features"), "*")


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a forest, a least-squares line and boosted trees; the best is chosen."""
    split = split_features(spark, feature_table(spark, data_dir))
    train, test = split.filter("is_train"), split.filter("NOT is_train")
    candidates = {
        "forest": model.forest_pipeline(FEATURE_ORDER),
        "linear": model.linear_pipeline(FEATURE_ORDER),
        "boosted": model.boosted_pipeline(FEATURE_ORDER),
    }
    scores = []
    for name, pipeline in candidates.items():
        fitted = pipeline.fit(train)
        mse = model.test_errors(fitted, test, None).first()["test_mse"]
        scores.append((name, float(mse) if mse is not None else None))
    best = min((s for s in scores if s[1] is not None), key=lambda s: s[1], default=(None, None))[0]
    rows = [(n, m, n == best) for n, m in scores]
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("test_mse", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def hourly_city_weather(obs: DataFrame, targets: DataFrame, links: DataFrame) -> DataFrame:
    """On-the-hour observations, once per city they stand for."""
    names = targets.select("cityName", F.lower("cityName").alias("city")).distinct()
    return obs.filter((F.minute("ts") == 0) & (F.second("ts") == 0)).join(links, on="stationId").join(names, on="city").select(
        "cityName", "ts", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def latest_weather(obs: DataFrame, targets: DataFrame, links: DataFrame, hours: int) -> DataFrame:
    """On-the-hour observations of the last ``hours`` hours, once per city they stand for."""
    last = obs.agg(F.max("ts")).first()[0]
    start = F.timestamp_add("HOUR", F.lit(-hours), timestamp_literal(last)) if last else F.lit(None).cast("timestamp_ntz")
    return hourly_city_weather(obs.filter(F.col("ts") > start), targets, links)


def forecast_hours(fitted: PipelineModel, weather: DataFrame, lead_hours: int) -> DataFrame:
    """``(cityName, ts, reports, predicted_aqi)`` for each hour ``lead_hours`` after an hour of weather."""
    return fitted.transform(weather).groupBy(
        "cityName", F.timestamp_add("HOUR", F.lit(lead_hours), F.col("ts")).alias("ts"),
    ).agg(F.count(F.lit(1)).alias("reports"), F.avg("prediction").alias("predicted_aqi"))


def next_day_forecast(spark: SparkSession, data_dir: str, horizon_hours: int = 24) -> DataFrame:
    """Forecast each city's readings for the ``horizon_hours`` after the weather ends.

    Trains on pairs whose reading is ``horizon_hours`` after the observation, then
    scores the last ``horizon_hours`` of on-the-hour observations of each city's stations.
    """
    obs = common.write_table(spark, common.cleaned_observations(spark, data_dir), "observations")
    targets = common.cleaned_targets(spark, data_dir)
    links = common.city_links(spark, data_dir)
    split = split_features(spark, model.feature_table(align.pair_series(obs, targets, links, [horizon_hours])))
    if split.filter("is_train").isEmpty():
        return spark.createDataFrame([], "cityName string, ts timestamp_ntz, reports bigint, predicted_aqi double")
    fitted, _ = fit_forest(spark, split)
    return forecast_hours(fitted, latest_weather(obs, targets, links, horizon_hours), horizon_hours)


def best_running_days(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Rank each city's next ``days`` days by forecast air quality, cleanest first.

    Each day has a forest of its own, trained on readings that many days after the
    weather; all score the last day of weather.  A day without training rows is left out.
    """
    obs = common.write_table(spark, common.cleaned_observations(spark, data_dir), "observations")
    targets = common.write_table(spark, common.cleaned_targets(spark, data_dir), "targets")
    links = common.city_links(spark, data_dir)
    pairs = align.pair_series(obs, targets, links, [24 * d for d in range(1, days + 1)])
    split = split_features(spark, model.feature_table(pairs, keep=["offset_hours"]))
    weather = common.write_table(spark, latest_weather(obs, targets, links, 24), "latest_weather")
    last = obs.agg(F.max("ts")).first()[0]
    found = spark.createDataFrame([], "cityName string, days_ahead int, from_ts timestamp_ntz, hours bigint, predicted_aqi double")
    for day in range(1, days + 1):
        known = split.filter(F.col("offset_hours") == 24 * day)
        if known.filter("is_train").isEmpty():
            continue
        fitted, _ = fit_forest(spark, known)
        found = found.unionByName(forecast_hours(fitted, weather, 24 * day).groupBy("cityName").agg(
            F.lit(day).alias("days_ahead"), timestamp_literal(last + timedelta(days=day - 1)).alias("from_ts"),
            F.count(F.lit(1)).alias("hours"), F.avg("predicted_aqi").alias("predicted_aqi")))
    order = Window.partitionBy("cityName").orderBy("predicted_aqi", "days_ahead")
    return found.withColumn("rank", F.row_number().over(order).cast("int"))


BACKTEST_LEADS = [6, 12, 24, 48, 72]


def backtest_rows(spark: SparkSession, obs: DataFrame, targets: DataFrame, links: DataFrame,
                  leads: Sequence[int]) -> tuple[DataFrame, F.Column] | None:
    """Labelled pairs at each lead, with ``is_train``, and the time that parts them; None without both series.

    Readings of the first 70% of the covered time train; forecasts made after it are
    tested.  Pairs that reach across the cut are left out, so no forecast knows the future.
    """
    first, last = obs.agg(F.min("ts")).first()[0], targets.agg(F.max("ts")).first()[0]
    if not (first and last):
        return None
    cut = timestamp_literal(first + (last - first) * 7 / 10)
    made_at = F.timestamp_add("HOUR", -F.col("offset_hours"), F.col("ts"))
    rows = model.feature_table(align.pair_series(obs, targets, links, leads), keep=["offset_hours"]).withColumn(
        "is_train", F.when(F.col("ts") < cut, True).when(made_at >= cut, False)).dropna(subset=["is_train"])
    return common.write_table(spark, rows.drop(*model.PAIR_KEY), "backtest_features"), cut


def forecast_backtest(spark: SparkSession, data_dir: str, leads: Sequence[int] = BACKTEST_LEADS) -> DataFrame:
    """The forest's error at each lead, tested on later times than it was trained on (see :func:`backtest_rows`)."""
    obs = common.write_table(spark, common.cleaned_observations(spark, data_dir), "observations")
    targets = common.write_table(spark, common.cleaned_targets(spark, data_dir), "targets")
    schema = "lead_hours int, train_rows bigint, test_rows bigint, test_mse double, baseline_mse double"
    found = []
    if parted := backtest_rows(spark, obs, targets, common.city_links(spark, data_dir), leads):
        sides, _ = parted
        sizes = {(r["offset_hours"], r["is_train"]) for r in sides.select("offset_hours", "is_train").distinct().collect()}
        for lead in leads:
            if {(lead, True), (lead, False)} <= sizes:
                known = sides.filter(F.col("offset_hours") == lead)
                fitted, _ = fit_forest(spark, known)
                found.append((lead, *model.evaluate(fitted, known.filter("is_train"), known.filter("NOT is_train")).first()))
    return spark.createDataFrame(found, schema)


def forecast_ranges(spark: SparkSession, data_dir: str, leads: Sequence[int] = BACKTEST_LEADS, cleaned_dir: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Forecast each city's air quality at each lead, with a range that should hold the later reading nine times in ten.

    One forest a lead (saved) learns from the first 70% of the covered time and forecasts every hour
    after it, hours beyond the last reading included.  The ranges follow from earlier errors of
    the same city and lead (see ``operators.ranges``).  The table of forecasts is written.
    """
    obs, targets = common.cleaned_observations(spark, data_dir, cleaned_dir), common.cleaned_targets(spark, data_dir, cleaned_dir)
    if not cleaned_dir:
        obs, targets = common.write_table(spark, obs, "observations"), common.write_table(spark, targets, "targets")
    links = common.write_table(spark, common.city_links(spark, data_dir), "links")
    found = spark.createDataFrame([], "cityName string, ts timestamp_ntz, reports bigint, predicted_aqi double, lead_hours int")
    if parted := backtest_rows(spark, obs, targets, links, leads):
        rows, cut = parted
        weather = common.write_table(spark, hourly_city_weather(obs.filter(F.col("ts") >= cut), targets, links), "weather")
        for lead in leads:
            known = rows.filter((F.col("offset_hours") == lead) & F.col("is_train"))
            if not known.isEmpty():
                fitted, _ = fit_forest(spark, known)
                found = found.unionByName(forecast_hours(fitted, weather, lead).withColumn("lead_hours", F.lit(lead)))
    readings = maintenance.target_readings_upsert(spark, data_dir).select("cityName", "ts", "aqi")
    forecasts = common.write_table(spark, found.join(readings, ["cityName", "ts"], "left"), "forecasts")
    return common.write_table(spark, ranges.with_ranges(forecasts), "forecast_ranges", out_dir)


def similar_day_forecast(spark: SparkSession, data_dir: str, k: int = 5, cleaned_dir: str | None = None) -> DataFrame:
    """Forecast each city's next day from what followed its ``k`` most similar days, which are listed with it."""
    days = similar_days.day_patterns(common.cleaned_observations(spark, data_dir, cleaned_dir), common.city_links(spark, data_dir))
    daily = common.write_table(spark, summaries.target_daily_summary(spark, data_dir), "daily_targets")
    names = daily.select("cityName", F.lower("cityName").alias("city")).distinct()
    following = daily.select("cityName", F.date_sub("day", 1).alias("day"), F.col("mean_aqi").alias("next_aqi"))
    return similar_days.forecast_from_similar_days(days.join(names, "city").join(following, ["cityName", "day"], "left").drop("city"), k)


def _report_and_train(spark: SparkSession, obs: DataFrame, targets: DataFrame, links: DataFrame, shift_hours: int = 0,
                      model_dir: str | None = None) -> DataFrame:
    """One row: the correlation report at one lag (written), then the errors of a forest trained on its pairs (saved)."""
    pairs = common.write_table(spark, align.pair_series(obs, targets, links, [shift_hours]), "pairs")
    report = common.write_table(spark, correlate.lag_report(correlate.target_correlations(pairs)), "correlation_report")
    if report.isEmpty():
        return report.select("*", *[F.lit(None).cast(t).alias(c) for c, t in EVALUATION.items()])
    split = split_features(spark, model.feature_table(pairs))
    fitted, _ = fit_forest(spark, split, model_dir=model_dir)
    ev = model.evaluate(fitted, split.filter("is_train"), split.filter("NOT is_train")).first()
    return report.select("*", *[F.lit(ev[c]).cast(t).alias(c) for c, t in EVALUATION.items()])


EVALUATION = {"train_rows": "bigint", "test_rows": "bigint", "test_mse": "double", "baseline_mse": "double"}


def observe_correlate_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The whole job: clean both series, report zero-lag correlations, train and evaluate."""
    return _report_and_train(spark, cleaning.ingest_observations(spark, data_dir), cleaning.ingest_targets(spark, data_dir),
                             common.city_links(spark, data_dir), model_dir=model_dir).drop("baseline_mse")


def correlate_train_from_text(spark: SparkSession, observations: str, targets: str, stations: str, cleaned_dir: str,
                              shift_hours: int = 6, model_dir: str | None = None) -> DataFrame:
    """From text paths to a trained forest in one call; each path is a file, a folder or a pattern.

    Cleans the files into ``cleaned_dir``, reports how weather ``shift_hours`` earlier tracks air
    quality, then trains, evaluates and saves the forest on the same pairs.
    """
    cleaning.ingest_text_paths(spark, observations, targets, cleaned_dir=cleaned_dir)
    cleaning.ingest_station_text(spark, stations, cleaned_dir)
    return correlate_train_cleaned(spark, cleaned_dir, shift_hours, model_dir)


def correlate_train_cleaned(spark: SparkSession, cleaned_dir: str, shift_hours: int = 6, model_dir: str | None = None) -> DataFrame:
    """:func:`correlate_train_from_text` over the tables that an earlier run of it left in ``cleaned_dir``."""
    tables = [spark.read.parquet(f"{cleaned_dir}/{name}") for name in (common.CLEAN_OBSERVATIONS, common.CLEAN_TARGETS, common.CLEAN_LINKS)]
    return _report_and_train(spark, *tables, shift_hours, model_dir)
