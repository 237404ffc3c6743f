"""Hourly precipitation from reports whose periods overlap.

A report states how much fell in the 1 to 98 hours before its time.  Stations send several
kinds (hourly, six-hourly, daily totals), so one hour is often covered more than once; the
shortest period says most about it.  Depth is spread evenly over the period's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.functions import fields as fx
from sensorlag.layouts import PRECIPITATION, PrecipitationLayout
from sensorlag.operators.ingest import evaluate_once


def classify_precipitation_lines(lines: DataFrame, layout: PrecipitationLayout = PRECIPITATION) -> DataFrame:
    """``source_file, line_no, line, reason, stationId, end, hours, depth`` of every line.

    ``reason`` is NULL for a valid line, else ``too_few_fields``, ``bad_time``,
    ``bad_period`` or ``bad_depth``.  Depth is in tenths of a millimetre.
    """
    parts = F.split("line", ",")
    end = fx.compact_timestamp(F.get(parts, layout.date), F.get(parts, layout.time))
    period = F.get(parts, layout.period)
    hours = F.when(period.rlike("^[0-9]+$"), period.try_cast("int"))
    depth_text = F.trim(F.get(parts, layout.depth))
    depth = F.when(depth_text.rlike(fx.DECIMAL_PATTERN), depth_text.try_cast("double"))
    measured = (depth >= 0) & (depth < float("inf")) & (depth != layout.depth_missing)
    reason = (
        F.when(F.size(parts) < layout.min_fields, F.lit("too_few_fields"))
        .when(end.isNull(), F.lit("bad_time"))
        .when(~F.coalesce(hours.between(1, layout.longest_period), F.lit(False)), F.lit("bad_period"))
        .when(~F.coalesce(measured, F.lit(False)), F.lit("bad_depth"))
    )
    return evaluate_once(lines, [
        F.col("source_file"), F.col("line_no"), F.col("line"), reason.alias("reason"),
        F.get(parts, layout.station).alias("stationId"), end.alias("end"), hours.alias("hours"), depth.alias("depth"),
    ])


def hourly_precipitation(reports: DataFrame) -> DataFrame:
    """``(stationId, hour, period_hours, mm)``: each covered hour by its most precise report.

    Of reports equal in station, end and period the last line counts, as a correction.
    An hour counts as covered if it lies in the period as a whole; of equally long periods
    the later one wins.  Both steps are grouped maxima, so copies and a station with very
    many reports shrink before they are shuffled.
    """
    last = reports.groupBy("stationId", "end", "hours").agg(
        F.max(F.struct("source_file", "line_no", "depth")).alias("_last"))
    # A period that ends within an hour cuts the hours at both of its ends.
    whole_hours = F.col("hours") - F.when(F.minute("end") > 0, 1).otherwise(0)
    covered = last.withColumn("_whole", whole_hours).filter("_whole > 0").withColumn(
        "_back", F.explode(F.sequence(F.lit(1), F.col("_whole"))))
    best = covered.groupBy("stationId", F.timestamp_add("HOUR", -F.col("_back"), fx.hour_floor("end")).alias("hour")).agg(
        F.max(F.struct((-F.col("hours")).alias("precision"), "end", F.col("_last.depth").alias("depth"))).alias("_best"))
    period = -F.col("_best.precision")
    return best.select("stationId", "hour", period.cast("int").alias("period_hours"),
                       (F.col("_best.depth") / 10 / period).alias("mm"))
