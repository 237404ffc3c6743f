"""Breaks in a station's record: where it departs from its neighbours, as after a move or a new sensor.

What the weather does, neighbours report too; so breaks are searched in the hourly difference
between a station and the stations around it.  Reports are reduced to hourly sums before anything
meets, and a series then has one number an hour, some 9,000 a year however often a station
reports.  One task cuts one series, by prefix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor

COMPARED = ["temp", "dewpt", "windSpd", "visby", "cloudHigh"]
LEAST_HOURS = 24
LEAST_STRENGTH = 0.2
SEGMENTS = "stationId string, field string, start_hour timestamp_ntz, end_hour timestamp_ntz, hours bigint, mean_diff double"


def even_stretches(values: np.ndarray, least: int = LEAST_HOURS, strength: float = LEAST_STRENGTH) -> list[tuple[int, int]]:
    """Cut a series where its mean shifts; returns the stretches ``(start, end)``, ends exclusive.

    Each cut is the one that explains the largest part of its stretch's squared deviations (the
    earliest of equals), if that is at least ``strength`` and leaves ``least`` values on either side.
    """
    found, open_ = [], [(0, len(values))]
    while open_:
        start, end = open_.pop()
        part = values[start:end] - values[start:end].mean()
        n, total, at = len(part), (part**2).sum(), np.arange(least, len(part) - least + 1)
        if len(at) and total > 1e-12 * n:
            explained = np.cumsum(part)[at - 1] ** 2 * n / (at * (n - at)) / total
            best = int(np.flatnonzero(explained >= explained.max() - 1e-12)[0])
            if explained[best] >= strength - 1e-12:
                cut = start + int(at[best])
                open_ += [(cut, end), (start, cut)]
                continue
        found.append((start, end))
    return found


def hourly_differences(obs: DataFrame, neighbours: DataFrame, fields: Sequence[str] = COMPARED) -> DataFrame:
    """``(stationId, field, hour, difference)``: a station's mean less that of all its neighbours' values.

    ``neighbours`` holds each pair once, as ``(usaf_a, usaf_b)``; NULLs don't count.
    """
    near = neighbours.select("usaf_a", "usaf_b").unionByName(neighbours.select(F.col("usaf_b").alias("usaf_a"), F.col("usaf_a").alias("usaf_b")))
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    hourly = (obs.select("stationId", hour_floor("ts").alias("hour"), F.inline(values)).filter("value IS NOT NULL")
              .groupBy("stationId", "field", "hour").agg(F.sum("value").alias("total"), F.count("value").alias("n")))
    around = (hourly.join(near, F.col("stationId") == F.col("usaf_b")).groupBy(F.col("usaf_a").alias("stationId"), "field", "hour")
              .agg((F.sum("total") / F.sum("n")).alias("near")))
    return hourly.join(around, ["stationId", "field", "hour"]).select(
        "stationId", "field", "hour", (F.col("total") / F.col("n") - F.col("near")).alias("difference"))


def record_segments(differences: DataFrame) -> DataFrame:
    """``(stationId, field, start_hour, end_hour, hours, mean_diff)``: each series in even stretches."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour")
        hours, values = series["hour"].to_numpy(), series["difference"].to_numpy()
        rows = [(hours[a], hours[b - 1], b - a, values[a:b].mean()) for a, b in even_stretches(values)]
        found = pd.DataFrame(rows, columns=["start_hour", "end_hour", "hours", "mean_diff"])
        return found.assign(stationId=series["stationId"].iloc[0], field=series["field"].iloc[0])

    return differences.groupBy("stationId", "field").applyInPandas(cut, SEGMENTS)
