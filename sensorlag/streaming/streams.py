"""Structured Streaming jobs over folders where delivered files land.

Every job reads a landing folder of line files (``source_file, line_no, landed_at,
line``) with Spark's file stream source; each micro-batch holds whole files in the
order they landed.  Output goes through ``foreachBatch`` into tables keyed by the
micro-batch id.  After a restart Spark replays an unfinished micro-batch with the same
id and the same files.  Every attempt writes folders of its own, which become visible
only when the attempt reaches the table's commit log; a micro-batch that is already
there is skipped, so nothing is lost or counted twice.  A state folder belongs to one
checkpoint: a new checkpoint counts micro-batches from the start and needs a new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlag.functions.fields import hour_floor, hour_index, timestamp_literal
from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import align, ingest, moments, stations, upsert
from sensorlag.plans import common, maintenance

LINE_SCHEMA = "source_file string, line_no bigint, landed_at timestamp_ntz, line string"


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines of files landing under ``landing`` (Parquet files of the line layout)."""
    return (
        spark.readStream.format("parquet").schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing)
    )


def batch_name(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


def _next_attempt(log: maintenance.CommitLog, epoch_id: int) -> str | None:
    """A name for this attempt at a micro-batch; None if an earlier one is complete."""
    name = batch_name(epoch_id)
    return None if any(b.startswith(name) for b in log.committed()) else maintenance.new_attempt(name)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# -- cleaned observation table -----------------------------------------------------------------

def start_observation_ingest(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                             files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the cleaned observation table current as files land (see :class:`SeriesStore`).

    Rejected lines go to the store's quarantine; fills of every station a file touches
    are recomputed, so late and out-of-order files are handled.
    """
    store = maintenance.SeriesStore(spark, store_root, maintenance.OBSERVATION_SPEC)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        store.apply(batch_name(epoch_id), batch)

    return _run(line_stream(spark, landing, files_per_trigger), handle, checkpoint, available_now)


def observation_table(spark: SparkSession, store_root: str) -> DataFrame | None:
    return maintenance.SeriesStore(spark, store_root, maintenance.OBSERVATION_SPEC).table()


# -- current reading per city and hour -----------------------------------------------------------

def start_target_upsert(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Upsert each landing air-quality file into the current-readings table.

    A micro-batch writes its own reduced readings (one survivor per city-hour) under
    its id; the table is the upsert of all committed batches, which is the same in
    any order and unchanged by replays.
    """
    log = maintenance.CommitLog(spark, f"{state_root}/_log")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not (name := _next_attempt(log, epoch_id)):
            return
        reduced = maintenance.upsert_target_readings(None, batch)
        reduced.write.parquet(f"{state_root}/batches/batch={name}")
        log.commit(name)

    return _run(line_stream(spark, landing, files_per_trigger), handle, checkpoint, available_now)


def current_readings(spark: SparkSession, state_root: str) -> DataFrame:
    log = maintenance.CommitLog(spark, f"{state_root}/_log")
    committed = sorted(log.committed())
    parts = spark.read.parquet(f"{state_root}/batches").filter(F.col("batch").isin(committed))
    merged = upsert.surviving_readings(parts, ["cityName", "ts"], "aqi")
    return merged.select(*maintenance.READING_COLUMNS)


# -- hourly station means with late data dropped ---------------------------------------------

def arrival_order() -> list[F.Column]:
    """Files arrive in order of landing time, those of unknown time first, then by name."""
    return [F.col("landed_at").asc_nulls_first(), F.col("source_file")]


def start_hourly_station_means(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                               delay_hours: int = 6, files_per_trigger: int = 1,
                               available_now: bool = True) -> StreamingQuery:
    """Hourly per-station means of masked reports, leaving out reports that arrive too late.

    Each file has its own watermark: the newest report time of all files that arrived
    before it, minus ``delay_hours``; a report whose hour ends at or before it is late.
    The result does not depend on how many files a micro-batch takes.  Kept reports are
    stored per batch (once per source line); late ones are counted per file.
    """
    log = maintenance.CommitLog(spark, f"{state_root}/_log")

    def committed_before(name: str, table: str) -> DataFrame | None:
        earlier = sorted(b for b in log.committed() if b < name)
        return spark.read.parquet(f"{state_root}/{table}").filter(F.col("batch").isin(earlier)) if earlier else None

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not (name := _next_attempt(log, epoch_id)):
            return
        marks, seen = committed_before(name, "marks"), committed_before(name, "rows")
        newest = None if marks is None else marks.agg(F.max("max_ts")).first()[0]
        rows = ingest.distinct_lines(ingest.valid_observations(batch))
        files = batch.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
        files = files.join(rows.groupBy("source_file").agg(F.max("ts").alias("max_ts")), "source_file", "left")
        # One row per file of this micro-batch: the newest report time before it arrived.
        earlier = Window.orderBy(*arrival_order()).rowsBetween(Window.unboundedPreceding, -1)
        before = F.greatest(F.max("max_ts").over(earlier), timestamp_literal(newest) if newest else F.lit(None).cast("timestamp_ntz"))
        files = files.withColumn("watermark", F.timestamp_add("HOUR", F.lit(-delay_hours), before)).persist()
        if seen is not None:
            rows = rows.join(seen.select("source_file", "line_no"), on=["source_file", "line_no"], how="left_anti")
        hour_end = F.timestamp_add("HOUR", F.lit(1), hour_floor("ts"))
        staged = rows.join(files.select("source_file", "watermark"), "source_file").withColumn(
            "_late", F.coalesce(hour_end <= F.col("watermark"), F.lit(False))).persist()
        behind = F.when(F.col("_late"), F.timestamp_diff("MINUTE", F.col("ts"), F.col("watermark")))
        try:
            staged.filter(~F.col("_late")).drop("_late", "watermark").write.parquet(f"{state_root}/rows/batch={name}")
            counts = staged.groupBy("source_file").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if("_late").alias("late_rows"),
                F.max(behind).alias("max_behind_minutes"), F.avg(behind).alias("mean_behind_minutes"))
            files.join(counts, "source_file", "left").fillna(0, ["rows", "late_rows"]).write.parquet(
                f"{state_root}/marks/batch={name}")
        finally:
            staged.unpersist()
            files.unpersist()
        log.commit(name)

    return _run(line_stream(spark, landing, files_per_trigger), handle, checkpoint, available_now)


def hourly_station_means(spark: SparkSession, state_root: str) -> DataFrame:
    """The hourly means over all kept reports of committed batches."""
    committed = sorted(maintenance.CommitLog(spark, f"{state_root}/_log").committed())
    rows = spark.read.parquet(f"{state_root}/rows").filter(F.col("batch").isin(committed))
    return rows.groupBy("stationId", hour_floor("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), *[F.avg(m).alias(m) for m in JOINED_ORDER]
    )


def late_row_audit(spark: SparkSession, state_root: str) -> DataFrame:
    """Per arrived file: its rows, how many of them came too late, and how far behind the watermark they were."""
    committed = sorted(maintenance.CommitLog(spark, f"{state_root}/_log").committed())
    files = spark.read.parquet(f"{state_root}/marks").filter(F.col("batch").isin(committed))
    order = Window.orderBy("batch", *arrival_order())  # one row per file
    return files.select(
        "source_file", F.row_number().over(order).cast("long").alias("arrival"), "watermark", "rows", "late_rows",
        F.col("max_behind_minutes").cast("long").alias("max_behind_minutes"), "mean_behind_minutes")


# -- lag-sweep correlations over both streams -----------------------------------------------------

MOMENT_KEYS = ["offset_hours", "city", "obs_day"]


def start_lag_correlations(spark: SparkSession, landing: str, station_lines: DataFrame, state_root: str,
                           checkpoint: str, offsets=common.SWEEP_OFFSETS, files_per_trigger: int = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the lag sweep current as observation and air-quality files land.

    ``landing`` holds two folders, ``obs`` and ``aqi``.  Each micro-batch merges its files
    into the cleaned observation and reading stores (refilling only from the first bucket
    each touched series gains), then recomputes correlation moments only for the
    (lag, city, observation day) groups those changes can reach, and writes them under
    its id.  The sweep merges the latest moments of every group (see ``operators.moments``),
    so a late file costs work in proportion to what it changes.
    """
    obs_store = maintenance.SeriesStore(spark, f"{state_root}/observations", maintenance.OBSERVATION_SPEC)
    tgt_store = maintenance.SeriesStore(spark, f"{state_root}/targets", maintenance.TARGET_SPEC)
    log = maintenance.CommitLog(spark, f"{state_root}/_log")
    links = common.write_table(spark, stations.station_city(station_lines), "station_links")
    obs_hours, tgt_hours = maintenance.OBSERVATION_SPEC.bucket_hours, maintenance.TARGET_SPEC.bucket_hours
    reach = max(int(k) for k in offsets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if not (name := _next_attempt(log, epoch_id)):
            return
        tagged = batch.persist()
        affected = []
        try:
            feed = F.element_at(F.split("_path", "/"), -2)  # the folder below the landing root
            obs_lines = tagged.filter(feed == "obs").drop("_path")
            aqi_lines = tagged.filter(feed == "aqi").drop("_path")
            if not obs_lines.isEmpty():
                starts = obs_store.apply(batch_name(epoch_id), obs_lines)
                affected.append(starts.join(links, on="stationId").select(
                    "city", (F.col("_start") * obs_hours).alias("first_hour")))
            if not aqi_lines.isEmpty():
                starts = tgt_store.apply(batch_name(epoch_id), aqi_lines)
                affected.append(starts.select(
                    F.lower("cityName").alias("city"), (F.col("_start") * tgt_hours - reach).alias("first_hour")))
        finally:
            tagged.unpersist()
        obs, tgt = obs_store.table(), tgt_store.table()
        if affected and obs is not None and tgt is not None:
            changed = affected[0]
            for more in affected[1:]:
                changed = changed.unionByName(more)
            first = changed.groupBy("city").agg(F.floor(F.min("first_hour") / 24).alias("first_day"))
            city_links = links.join(first.select("city"), on="city", how="left_semi")
            pairs = align.pair_series(obs, tgt, city_links, offsets).withColumns({
                "city": F.lower("cityName"),
                "obs_day": F.floor(hour_index(F.timestamp_add("HOUR", -F.col("offset_hours"), F.col("ts"))) / 24),
            })
            pairs = pairs.join(first, on="city").filter(F.col("obs_day") >= F.col("first_day"))
            moments.pair_moments(pairs, MOMENT_KEYS, "aqi", JOINED_ORDER).write.parquet(
                f"{state_root}/moments/batch={name}")
        log.commit(name)

    stream = line_stream(spark, f"{landing}/*/", files_per_trigger).withColumn("_path", F.col("_metadata.file_path"))
    return _run(stream, handle, checkpoint, available_now)


def latest_sweep(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The lag sweep over everything committed so far (NULL r for a constant side)."""
    committed = sorted(maintenance.CommitLog(spark, f"{state_root}/_log").committed())
    try:
        parts = spark.read.parquet(f"{state_root}/moments").filter(F.col("batch").isin(committed))
    except AnalysisException:
        return None
    owner = parts.groupBy(*MOMENT_KEYS).agg(F.max("batch").alias("batch"))
    current = parts.join(owner, on=[*MOMENT_KEYS, "batch"], how="left_semi")
    merged = moments.merged_correlations(current, ["offset_hours"], "aqi", JOINED_ORDER)
    entries = [F.struct(F.lit("ts").alias("y"), F.lit(0.0).alias("cr"), F.lit(1).alias("flag"))]
    entries += [F.struct(F.lit(f).alias("y"), F.col(f"r_{f}").alias("cr"), F.lit(0).alias("flag")) for f in JOINED_ORDER]
    return merged.select("offset_hours", "n", F.inline(F.array(*entries))).select(
        F.col("offset_hours").cast("int"), F.lit("aqi").alias("x"), "y", F.col("cr").cast("double"),
        F.col("flag").cast("int"), F.col("n").cast("long"))
