"""Hourly, daily and rolling summaries, and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor
from sensorlag.layouts import JOINED_ORDER, MEASURES
from sensorlag.operators import ingest
from sensorlag.operators.fill import fill_gaps
from sensorlag.plans import common
from sensorlag.sources import tables

QUARTILES = [0.25, 0.5, 0.75]
DAILY_QUANTILES = [0.5, 0.9]
# percentile_approx accuracy: relative rank error is 1/accuracy (here 0.01%).
QUANTILE_ACCURACY = 10000


def hourly_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and whole hour: report count and the mean of each filled measure."""
    obs = common.cleaned_observations(spark, data_dir)
    return obs.groupBy("stationId", hour_floor("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), *[F.avg(m).alias(m) for m in JOINED_ORDER]
    )


def targets_with_missing_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled readings with ``was_missing``: the value was NULL before filling."""
    typed = ingest.valid_targets(tables.target_lines(spark, data_dir)).withColumn("was_missing", F.col("aqi").isNull())
    return fill_gaps(typed, ["cityName"], ["aqi"], bucket_hours=common.TARGET_BUCKET_HOURS)


def target_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: readings, distinct hours, missing readings, mean/min/max value."""
    t = targets_with_missing_flag(spark, data_dir)
    return t.groupBy("cityName", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("ts").alias("hours"),
        F.count_if("was_missing").alias("missing"),
        F.avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
    ).select("cityName", "day", F.col("readings").cast("long"), F.col("hours").cast("long"),
             F.col("missing").cast("long"), "mean_aqi", "min_aqi", "max_aqi")


def cleanest_days(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` days with the lowest mean reading per city (ties: earlier day)."""
    daily = target_daily_summary(spark, data_dir)
    w = Window.partitionBy("cityName").orderBy(F.col("mean_aqi").asc(), F.col("day").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("cityName", "rank", "day", "mean_aqi")


def _seconds(ts: str) -> F.Column:
    c = F.col(ts)
    return (F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
            + F.second(c).cast("long"))


def rolling_target_means(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """At each reading: count and mean of the city's readings in ``(ts - hours, ts]``.

    A range frame over seconds since epoch; readings tied on ts are peers, so each sees
    its repeats.  Every reading also goes into the later days whose windows reach back to
    it, so a task sorts a city's day and the hours before it, never the whole series.
    """
    day, second = 86_400, _seconds("ts")
    t = common.cleaned_targets(spark, data_dir).withColumn("_s", second)
    own, reach = F.floor(F.col("_s") / day), F.floor((F.col("_s") + hours * 3600 - 1) / day)
    t = t.withColumn("_own", own).withColumn("_day", F.explode(F.sequence(own, reach)))
    w = Window.partitionBy("cityName", "_day").orderBy("_s").rangeBetween(-(hours * 3600 - 1), 0)
    windows = t.withColumns({"n": F.count(F.lit(1)).over(w), "mean_24h": F.avg("aqi").over(w)})
    return windows.filter("_own = _day").select("source_file", "line_no", "cityName", "ts", "n", "mean_24h")


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each filled measure per station (mergeable sketches)."""
    obs = common.cleaned_observations(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    wide = obs.groupBy("stationId").agg(
        *[F.percentile_approx(m, qs, QUANTILE_ACCURACY).alias(m) for m in MEASURES]
    )
    entries = F.array(*[
        F.struct(F.lit(m).alias("field"), F.lit(q).alias("q"), F.col(m)[i].alias("value"))
        for m in MEASURES for i, q in enumerate(QUARTILES)
    ])
    return wide.select("stationId", F.inline(entries)).select(
        "stationId", "field", F.col("q").cast("double"), F.col("value").cast("int"))


def approx_daily_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of readings per city, with exact n."""
    t = common.cleaned_targets(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in DAILY_QUANTILES])
    wide = t.groupBy("cityName", F.to_date("ts").alias("day")).agg(
        F.percentile_approx("aqi", qs, QUANTILE_ACCURACY).alias("v"), F.count(F.lit(1)).alias("n"),
    )
    entries = F.array(*[F.struct(F.lit(q).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(DAILY_QUANTILES)])
    return wide.select("cityName", "day", "n", F.inline(entries)).select(
        "cityName", "day", F.col("q").cast("double"), F.col("value").cast("int"), F.col("n").cast("long"))
