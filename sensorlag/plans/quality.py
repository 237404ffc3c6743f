"""Data-quality audits: missing values, gaps, duplicate reports, late files, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.functions import fields as fx
from sensorlag.layouts import MEASURES, OBSERVATIONS
from sensorlag.operators import breaks, ingest
from sensorlag.operators.runs import null_runs
from sensorlag.operators.upsert import APPLY_ORDER
from sensorlag.plans import common, maintenance, stations
from sensorlag.sources import tables


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measure: rows, missing (NULL after masking) and unreadable raw text.

    Counts are summed per station first (one wide partial aggregate), then unpivoted.
    """
    classified = ingest.classify_observation_lines(tables.observation_lines(spark, data_dir), keep_raw=True, keep_line=False)
    valid = classified.filter(F.col("reason").isNull())
    masked = ingest.mask_measures(valid, OBSERVATIONS.sentinels)
    rows = ingest.distinct_lines(
        masked.select("source_file", "line_no", "stationId", *MEASURES,
                      *[(~fx.readable(F.col(f"raw_{m}"))).alias(f"bad_{m}") for m in MEASURES])
    )
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        aggs += [F.count_if(F.col(m).isNull()).alias(f"missing_{m}"), F.count_if(F.col(f"bad_{m}")).alias(f"bad_{m}")]
    wide = rows.groupBy("stationId").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(m).alias("field"), F.col(f"missing_{m}").alias("missing"), F.col(f"bad_{m}").alias("unreadable"))
        for m in MEASURES
    ])
    return wide.select("stationId", "rows", F.inline(entries)).select(
        "stationId", "field", F.col("rows").cast("long"), F.col("missing").cast("long"),
        F.col("unreadable").cast("long"),
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run of consecutive missing values per station and measure."""
    runs = null_runs(common.masked_observations(spark, data_dir), ["stationId"], MEASURES)
    return runs.select(
        "stationId", "field",
        F.col("start.source_file").alias("start_file"), F.col("start.line_no").alias("start_line"),
        F.col("start.ts").alias("start_ts"), F.col("end.ts").alias("end_ts"), F.col("length").cast("long"),
    )


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting more than once at one minute, and whether the copies disagree."""
    rows = common.masked_observations(spark, data_dir)
    out = rows.groupBy("stationId", "ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*MEASURES)).alias("variants"),
        F.count_distinct("source_file").alias("files"),
    )
    return out.filter(F.col("copies") > 1).select(
        "stationId", "ts", F.col("copies").cast("long"), F.col("variants").cast("long"), F.col("files").cast("long"),
    )


def _file_delays(lines: DataFrame, clean: DataFrame, kind: str) -> DataFrame:
    files = (
        lines.filter(F.col("landed_at").isNotNull())
        .groupBy("source_file")
        .agg(F.max("landed_at").alias("landed_at"), F.count_distinct("line_no").alias("lines"))
    )
    newest = clean.groupBy("source_file").agg(F.max("ts").alias("max_ts"))
    joined = files.join(newest, on="source_file", how="left")
    delay = F.timestamp_diff("HOUR", F.col("max_ts"), F.col("landed_at"))
    return joined.select(
        F.lit(kind).alias("kind"), "source_file", F.col("landed_at").cast("timestamp_ntz"),
        F.col("lines").cast("long"), "max_ts", delay.cast("long").alias("delay_hours"),
        (delay > 72).alias("late"),
    )


def late_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that landed long (over 72 hours) after their newest reading."""
    obs_lines = tables.read_table(spark, data_dir, tables.OBS_LINES, ["source_file", "line_no", "landed_at"])
    aqi_lines = tables.read_table(spark, data_dir, tables.AQI_LINES, ["source_file", "line_no", "landed_at"])
    obs = common.masked_observations(spark, data_dir).select("source_file", "ts")
    tgt = common.unfilled_targets(spark, data_dir).select("source_file", "ts")
    return _file_delays(obs_lines, obs, "obs").unionByName(_file_delays(aqi_lines, tgt, "aqi"))


def station_report_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct whole hours per station and day."""
    obs = common.masked_observations(spark, data_dir)
    return obs.groupBy("stationId", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct(F.hour("ts")).cast("int").alias("hours"),
    )


def missing_target_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours inside each city's covered period with no usable reading.

    The hour grid is generated per city from its first and last reading (a range, not
    the data), then readings with a value are removed by an anti join.
    """
    tgt = common.unfilled_targets(spark, data_dir)
    span = tgt.groupBy("cityName").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    first_hour = fx.hour_floor("first")
    start = F.when(F.col("first") == first_hour, first_hour).otherwise(
        F.timestamp_add("HOUR", F.lit(1), first_hour))
    end = fx.hour_floor("last")
    hours = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 HOUR")))
    grid = span.select("cityName", F.explode(hours).alias("ts"))
    with_value = tgt.filter(F.col("aqi").isNotNull()).select("cityName", "ts").distinct()
    null_only = tgt.filter(F.col("aqi").isNull()).select("cityName", "ts").distinct().withColumn("had_rows", F.lit(True))
    missing = grid.join(with_value, on=["cityName", "ts"], how="left_anti")
    return missing.join(null_only, on=["cityName", "ts"], how="left").select(
        "cityName", "ts", F.coalesce(F.col("had_rows"), F.lit(False)).alias("had_rows"),
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how often later files bring a reading again, how often they change it, and by how much.

    Tells how long to wait before a reading is final.  The first and the last value
    delivered for an hour are compared; missing values are left out.  Both come from one
    aggregate per city and hour, so copies of a line never count.
    """
    lines = tables.read_table(spark, data_dir, tables.AQI_LINES, ["source_file", "line_no", "landed_at", "line"])
    readings = maintenance.reading_batch(lines).filter("aqi IS NOT NULL")
    hours = readings.groupBy("cityName", "ts").agg(
        F.min_by("aqi", APPLY_ORDER).alias("first"), F.max_by("aqi", APPLY_ORDER).alias("last"),
        (F.min("source_file") < F.max("source_file")).alias("again"),
    )
    change = F.when(F.col("first") != F.col("last"), F.abs(F.col("last") - F.col("first")))
    return hours.groupBy("cityName").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if("again").alias("delivered_again"), F.count(change).alias("revised"),
        F.avg(change).alias("mean_change"), F.max(change).alias("largest_change"),
    )


def station_record_breaks(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """Each station's record in stretches that keep the same distance to its neighbours within ``max_km``.

    A record in more than one stretch has breaks: the station moved, or got another sensor.
    """
    near = common.write_table(spark, stations.nearby_station_pairs(spark, data_dir, max_km), "station_pairs")
    return breaks.record_segments(breaks.hourly_differences(common.masked_observations(spark, data_dir), near))
