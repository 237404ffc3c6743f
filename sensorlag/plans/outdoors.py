"""Jobs for people who plan time outdoors: spells of haze and the weather during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.operators.runs import null_runs
from sensorlag.plans import common, maintenance

HAZE_ABOVE = 100
HAZE_WEATHER = ["temp", "dewpt", "visby", "windSpd", "cloudHigh"]


def haze_episodes(spark: SparkSession, data_dir: str, above: int = HAZE_ABOVE) -> DataFrame:
    """Each unbroken run of readings above ``above`` per city, with its peak and its weather.

    Runs are found week by week and stitched where they cross weeks.  Readings and weather
    then meet an episode by city and day, so neither a long series nor a long episode is
    held by one task.  Weather is summed per city and time first.
    """
    readings = maintenance.target_readings_upsert(spark, data_dir).dropna(subset=["aqi"]).select("cityName", "ts", "aqi")
    clear = readings.withColumn("clear", F.when(F.col("aqi") <= above, F.col("aqi")))
    runs = null_runs(clear, ["cityName"], ["clear"], order_cols=["ts"], bucket_hours=common.TARGET_BUCKET_HOURS)
    episodes = common.write_table(spark, runs.select(
        "cityName", F.col("start.ts").alias("start_ts"), F.col("end.ts").alias("end_ts"), F.col("length").alias("readings")), "episodes")

    days = episodes.select("cityName", F.lower("cityName").alias("city"), "start_ts", "end_ts", F.explode(
        F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("day"))
    within = F.col("ts").between(F.col("start_ts"), F.col("end_ts"))
    values = days.join(readings.withColumn("day", F.to_date("ts")), ["cityName", "day"]).filter(within).groupBy(
        "cityName", "start_ts").agg(F.max("aqi").alias("peak_aqi"), F.avg("aqi").alias("mean_aqi"))

    obs = common.cleaned_observations(spark, data_dir).join(common.city_links(spark, data_dir), "stationId")
    hourly = obs.groupBy("city", "ts").agg(F.count(F.lit(1)).alias("reports"), *[F.sum(m).alias(m) for m in HAZE_WEATHER])
    weather = days.join(hourly.withColumn("day", F.to_date("ts")), ["city", "day"]).filter(within).groupBy(
        "cityName", "start_ts").agg(F.sum("reports").alias("reports"), *[(F.sum(m) / F.sum("reports")).alias(m) for m in HAZE_WEATHER])
    return episodes.join(values, ["cityName", "start_ts"]).join(weather, ["cityName", "start_ts"], "left").select(
        "cityName", "start_ts", "end_ts", "readings", "peak_aqi", "mean_aqi",
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), *HAZE_WEATHER)
