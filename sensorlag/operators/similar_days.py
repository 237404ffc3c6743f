"""Forecasts from similar days: what followed the days of the past whose weather was most alike.

Every complete day of a city is a pattern of hourly means, 72 numbers.  Patterns are compared
within one task a city, which holds one row a day.  Two patterns differ at least by what their
daily means differ, so days are compared in the order of that bound, and most never are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor

PATTERN = ["temp", "dewpt", "windSpd"]
COMPARED_AT_ONCE = 64
FORECASTS = "cityName string, day date, similar_days array<date>, predicted_aqi double, aqi double"


def day_patterns(obs: DataFrame, links: DataFrame, fields: Sequence[str] = PATTERN) -> DataFrame:
    """``(city, day, pattern)`` of every day with an observation in each hour: 24 means of each field."""
    hourly = obs.join(links.select("stationId", "city"), "stationId").groupBy("city", hour_floor("ts").alias("hour")).agg(
        *[F.avg(f).alias(f) for f in fields])
    hours = F.array_sort(F.collect_list(F.struct("hour", F.array(*fields).alias("means"))))
    return hourly.groupBy("city", F.to_date("hour").alias("day")).agg(hours.alias("hours")).filter(F.size("hours") == 24).select(
        "city", "day", F.flatten(F.col("hours")["means"]).alias("pattern"))


def most_similar(patterns: np.ndarray, usable: np.ndarray, k: int, fields: int = len(PATTERN)) -> tuple[list[np.ndarray], int]:
    """For each row the ``k`` earlier usable rows that differ least (of equals, the latest first), and how
    many rows were compared in full."""
    means = patterns.reshape(len(patterns), -1, fields).mean(axis=1)
    weight, found, compared = patterns.shape[1] / fields, [], 0
    for row in range(len(patterns)):
        earlier = np.flatnonzero(usable[:row])
        least = weight * ((means[earlier] - means[row]) ** 2).sum(axis=1) * (1 - 1e-9) - 1e-9
        order = np.argsort(least, kind="stable")
        earlier, least, distances = earlier[order], least[order], np.empty(0)
        while len(distances) < len(earlier) and (len(distances) < k or least[len(distances)] <= np.partition(distances, k - 1)[k - 1]):
            some = earlier[len(distances):len(distances) + COMPARED_AT_ONCE]
            distances = np.concatenate([distances, ((patterns[some] - patterns[row]) ** 2).sum(axis=1)])
        compared += len(distances)
        met = earlier[:len(distances)]
        found.append(met[np.lexsort((-met, distances))[:k]])
    return found, compared


def forecast_from_similar_days(patterns: DataFrame, k: int = 5) -> DataFrame:
    """``(cityName, day, similar_days, predicted_aqi, aqi)`` for the day after each day that has a similar one.

    ``patterns`` holds ``(cityName, day, pattern, next_aqi)``; ``next_aqi``, the mean of the following day,
    is NULL where nothing was reported, and such days serve no forecast.
    """

    def forecast(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        following = days["next_aqi"].to_numpy(float)
        found, _ = most_similar(np.stack(days["pattern"].to_numpy()), ~np.isnan(following), k)
        rows = [(days["day"][i] + pd.Timedelta(days=1), list(days["day"][near]), following[near].mean(), None if np.isnan(following[i]) else following[i])
                for i, near in enumerate(found) if len(near)]
        return pd.DataFrame(rows, columns=["day", "similar_days", "predicted_aqi", "aqi"]).assign(cityName=days["cityName"][0])

    return patterns.groupBy("cityName").applyInPandas(forecast, FORECASTS)
