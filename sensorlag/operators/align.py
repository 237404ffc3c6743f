"""Time alignment of observations with target readings.

A station feeds a city when the catalogue lists it under that city's folder.  Pairs
are formed by equi-joins only: observations with their cities (a small link table),
then with target readings on ``(city, ts)``.  A lag ``k`` is applied on the target
side (``ts - k`` hours), which is the smaller series, so a sweep over many lags is a
single join on an exploded target table rather than one join per lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor
from sensorlag.layouts import JOINED_ORDER, MEASURES

PAIR_COLUMNS = [
    "cityName", "stationId", "ts", "aqi", *JOINED_ORDER,
    "obs_file", "obs_line", "aqi_file", "aqi_line",
]


def shift_hours(df: DataFrame, hours: int, ts_col: str = "ts") -> DataFrame:
    """The rows with ``ts_col`` moved by ``hours`` (always from the given times)."""
    if hours == 0:
        return df
    return df.withColumn(ts_col, F.timestamp_add("HOUR", F.lit(hours), F.col(ts_col)))


def _observations_with_city(obs: DataFrame, links: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    cols = ["stationId", "city", *extra]
    return obs.join(links.select(*cols), on="stationId", how="inner")


def pair_series(
    obs: DataFrame,
    targets: DataFrame,
    links: DataFrame,
    offsets: Sequence[int] = (0,),
    link_extra: Sequence[str] = (),
) -> DataFrame:
    """Pairs of an observation and a reading of a city the station feeds, at each lag.

    A pair at lag ``k`` has ``reading.ts = observation.ts + k hours``.  ``links`` holds
    ``(stationId, city, *link_extra)`` with ``city`` lower-case; readings match on
    ``lower(cityName)``.  Output: ``offset_hours`` and :data:`PAIR_COLUMNS` (``ts`` is the
    reading's time) plus ``link_extra``.
    """
    offsets = list(offsets)
    t = targets.select(
        F.col("source_file").alias("aqi_file"), F.col("line_no").alias("aqi_line"),
        "cityName", F.lower(F.col("cityName")).alias("city"), F.col("ts").alias("aqi_ts"), "aqi",
    )
    if offsets == [0]:
        t = t.withColumn("offset_hours", F.lit(0)).withColumn("obs_ts", F.col("aqi_ts"))
    else:
        t = t.withColumn("offset_hours", F.explode(F.array(*[F.lit(int(k)) for k in offsets])))
        # Spark judges the readings' size before they are copied for every lag, and would broadcast them all.
        t = t.withColumn("obs_ts", F.timestamp_add("HOUR", -F.col("offset_hours"), F.col("aqi_ts"))).hint("merge")
    o = _observations_with_city(obs, links, link_extra).select(
        F.col("source_file").alias("obs_file"), F.col("line_no").alias("obs_line"),
        "stationId", "city", F.col("ts").alias("obs_ts"), *MEASURES, *link_extra,
    )
    joined = o.join(t, on=["city", "obs_ts"], how="inner")
    return joined.select(
        F.col("offset_hours").cast("int").alias("offset_hours"),
        "cityName", "stationId", F.col("aqi_ts").alias("ts"), "aqi", *JOINED_ORDER,
        "obs_file", "obs_line", "aqi_file", "aqi_line", *link_extra,
    )


def aligned_pairs(obs: DataFrame, targets: DataFrame, links: DataFrame) -> DataFrame:
    """Zero-lag pairs with the columns of :data:`PAIR_COLUMNS`."""
    return pair_series(obs, targets, links, [0]).select(*PAIR_COLUMNS)


def unmatched_observations(obs: DataFrame, targets: DataFrame, links: DataFrame) -> DataFrame:
    """Observations in no zero-lag pair, with why: ``no_city``, ``off_hour`` or ``no_reading``.

    Each observation meets the distinct reading times of its cities in one left join;
    one aggregate per observation then tells whether it has a city and a match.
    """
    reading_keys = (
        targets.select(F.lower(F.col("cityName")).alias("city"), "ts").distinct()
        .withColumn("_hit", F.lit(True))
    )
    rows = obs.select("source_file", "line_no", "stationId", "ts").join(
        links.select("stationId", "city"), on="stationId", how="left"
    )
    flagged = rows.join(reading_keys, on=["city", "ts"], how="left")
    per_obs = flagged.groupBy("source_file", "line_no", "stationId", "ts").agg(
        F.bool_or(F.col("city").isNotNull()).alias("_has_city"),
        F.bool_or(F.coalesce(F.col("_hit"), F.lit(False))).alias("_matched"),
    )
    reason = (
        F.when(~F.col("_has_city"), F.lit("no_city"))
        .when((F.second(F.col("ts")) != 0) | (F.minute(F.col("ts")) != 0), F.lit("off_hour"))
        .otherwise(F.lit("no_reading"))
    )
    return per_obs.filter(~F.col("_matched")).select("source_file", "line_no", "stationId", "ts", reason.alias("reason"))


def asof_observations(
    obs: DataFrame, targets: DataFrame, links: DataFrame, tolerance_hours: int = 3,
) -> DataFrame:
    """For each reading and station of its city: the latest observation at most
    ``tolerance_hours`` before the reading (ties on ts to the largest source line).

    Range join as an equi-join: each reading is replicated into the hour buckets its
    window touches and joined to observations on ``(stationId, hour)``; the winner per
    reading and station is a ``max`` of a struct, which aggregates partially map-side.
    """
    t = targets.select(
        F.col("source_file").alias("aqi_file"), F.col("line_no").alias("aqi_line"),
        "cityName", F.lower(F.col("cityName")).alias("city"), "ts", "aqi",
    )
    t = t.join(links.select("stationId", "city"), on="city", how="inner")
    t = t.withColumn("_h", F.explode(F.sequence(F.lit(-tolerance_hours), F.lit(0))))
    t = t.withColumn("_bucket", F.timestamp_add("HOUR", F.col("_h"), hour_floor("ts"))).drop("_h")
    o = obs.select(
        "stationId", F.col("ts").alias("obs_ts"), "source_file", "line_no", *MEASURES,
    ).withColumn("_bucket", hour_floor("obs_ts"))
    cand = t.join(o, on=["stationId", "_bucket"], how="inner").filter(
        (F.col("obs_ts") <= F.col("ts"))
        & (F.col("obs_ts") >= F.timestamp_add("HOUR", F.lit(-tolerance_hours), F.col("ts")))
    )
    best = cand.groupBy("aqi_file", "aqi_line", "cityName", "ts", "aqi", "stationId").agg(
        F.max(F.struct("obs_ts", "source_file", "line_no", *JOINED_ORDER)).alias("o")
    )
    return best.select(
        "aqi_file", "aqi_line", "cityName", "ts", "aqi", "stationId",
        F.col("o.obs_ts").alias("obs_ts"), *[F.col(f"o.{m}").alias(m) for m in JOINED_ORDER],
    )


def ordered_preview(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` pairs in time order (ties by city, station, then source lines), ranked.

    ``orderBy(...).limit(n)`` is planned as a top-k: each task keeps only its best
    ``n`` rows, so nothing close to the whole table is sorted or moved.
    """
    order = ["ts", "cityName", "stationId", "obs_file", "obs_line", "aqi_file", "aqi_line"]
    top = pairs.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *PAIR_COLUMNS)
