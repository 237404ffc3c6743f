"""Jobs that align the cleaned series and correlate weather with air quality.

Those that take ``cleaned_dir`` read both series from a folder that
``cleaning.ingest_series`` filled; without it they clean the delivered lines first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor
from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import align, certainty, correlate, ranks
from sensorlag.plans import common

MATRIX_FIELDS = ["aqi", *JOINED_ORDER]


def aligned_join(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Each observation paired with its cities' readings at the same time."""
    return common.pairs(spark, data_dir, [0], cleaned_dir).select(*align.PAIR_COLUMNS)


def _sweep(spark: SparkSession, data_dir: str, offsets, links=None, cleaned_dir: str | None = None, **groups) -> DataFrame:
    return correlate.lagged_correlations(
        common.cleaned_observations(spark, data_dir, cleaned_dir), common.cleaned_targets(spark, data_dir, cleaned_dir),
        links if links is not None else common.city_links(spark, data_dir), offsets, **groups,
    )


def target_field_correlations(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Zero-lag Pearson r of air quality against each joined column."""
    return _sweep(spark, data_dir, [0], cleaned_dir=cleaned_dir).select(*correlate.CORRELATION_COLUMNS)


def lag_sweep(spark: SparkSession, data_dir: str, offsets=common.SWEEP_OFFSETS, cleaned_dir: str | None = None) -> DataFrame:
    """Target correlations at every lag in ``offsets``, from per-(city, time) summaries."""
    return _sweep(spark, data_dir, offsets, cleaned_dir=cleaned_dir).select(*correlate.CORRELATION_COLUMNS)


def lag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched observation-reading pairs per lag; lags without pairs have no row."""
    counts = correlate.lagged_correlations(
        common.masked_observations(spark, data_dir), common.unfilled_targets(spark, data_dir),
        common.city_links(spark, data_dir), common.SWEEP_OFFSETS, fields=[],
    )
    return counts.select("offset_hours", F.col("n").alias("pairs")).orderBy("offset_hours")


def lag_field_report(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Lag-by-measure report: one row per lag, cr x 100 as int per measure; written as a table."""
    report = common.write_table(spark, correlate.lag_report(lag_sweep(spark, data_dir, cleaned_dir=cleaned_dir)), "lag_field_report")
    return report.orderBy("offset_hours")


def correlation_matrix(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Pairwise r among air quality and the six measures at zero lag (42 rows)."""
    out = correlate.lagged_matrix(
        common.cleaned_observations(spark, data_dir, cleaned_dir), common.cleaned_targets(spark, data_dir, cleaned_dir),
        common.city_links(spark, data_dir), [0], MATRIX_FIELDS[0], MATRIX_FIELDS[1:],
    )
    return out.select(*correlate.CORRELATION_COLUMNS)


def best_lag_per_field(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """For each measure, the lag at which it tracks air quality most strongly."""
    return correlate.best_lag(lag_sweep(spark, data_dir, cleaned_dir=cleaned_dir))


def lag_sweep_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag sweep per calendar month of the reading, with the month's best lag per measure marked.

    Shows whether air quality follows the weather faster in some seasons than in others.
    """
    targets = common.cleaned_targets(spark, data_dir).withColumn("month", F.trunc("ts", "month"))
    sweep = correlate.lagged_correlations(
        common.cleaned_observations(spark, data_dir), targets, common.city_links(spark, data_dir),
        common.SWEEP_OFFSETS, target_group=["month"], report_time=False,
    )
    return correlate.with_best_lag(sweep, ["month", "y"]).select("month", "offset_hours", "y", "cr", "n", "best")


def _cleaned(spark: SparkSession, data_dir: str, cleaned_dir: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Observations, readings and the links between their stations and cities."""
    return (common.cleaned_observations(spark, data_dir, cleaned_dir), common.cleaned_targets(spark, data_dir, cleaned_dir),
            common.city_links(spark, data_dir))


def rank_lag_sweep(spark: SparkSession, data_dir: str, offsets=common.SWEEP_OFFSETS, cleaned_dir: str | None = None) -> DataFrame:
    """Lag sweep of ranks instead of values: bent relations show too, and a few extreme readings don't sway it."""
    return ranks.rank_correlations(*_cleaned(spark, data_dir, cleaned_dir), offsets)


def partial_lag_correlations(spark: SparkSession, data_dir: str, offsets=common.SWEEP_OFFSETS, cleaned_dir: str | None = None) -> DataFrame:
    """What each measure still tells about air quality at each lag once the other five are accounted for."""
    return correlate.partial_correlations(*_cleaned(spark, data_dir, cleaned_dir), offsets)


def best_lag_certainty(spark: SparkSession, data_dir: str, replicates: int = 200, cleaned_dir: str | None = None) -> DataFrame:
    """The best lag of each measure with the span it moves in when the days on record are drawn anew."""
    return certainty.best_lag_certainty(*_cleaned(spark, data_dir, cleaned_dir), common.SWEEP_OFFSETS, replicates)


def chosen_fields_lag_sweep(spark: SparkSession, data_dir: str, fields: Sequence[str] = ("temp", "windSpd", "humidity")) -> DataFrame:
    """Lag sweep of the named measures only; the others are listed without a coefficient.

    Names that are no measure are ignored; an empty list means all measures.  The
    correlations among air quality and the chosen measures are written beside it, as the
    table ``chosen_fields_matrix``.
    """
    chosen = [f for f in JOINED_ORDER if f in fields or not fields]
    obs, targets = common.cleaned_observations(spark, data_dir), common.cleaned_targets(spark, data_dir)
    links = common.city_links(spark, data_dir)
    common.write_table(spark, correlate.lagged_matrix(obs, targets, links, [0], "aqi", chosen), "chosen_fields_matrix")
    sweep = common.write_table(spark, correlate.lagged_correlations(
        obs, targets, links, common.SWEEP_OFFSETS, fields=chosen).select(*correlate.CORRELATION_COLUMNS), "chosen_fields_sweep")
    others = F.array(*[F.lit(f) for f in JOINED_ORDER if f not in chosen]).cast("array<string>")
    unasked = sweep.filter("flag = 1").withColumn("y", F.explode(others))
    return sweep.unionByName(unasked)


SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def pollution_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air quality of each city by the compass sector the wind came from.

    Only directions that a station reported count, not filled ones.
    """
    reported = common.masked_observations(spark, data_dir).filter("windDir BETWEEN 0 AND 360").select(
        F.col("source_file").alias("obs_file"), F.col("line_no").alias("obs_line"))
    sector = F.element_at(F.array(*[F.lit(s) for s in SECTORS]), (F.floor((F.col("windDir") + 22.5) / 45) % 8 + 1).cast("int"))
    rose = (common.pairs(spark, data_dir).join(reported, ["obs_file", "obs_line"], "left_semi")
            .groupBy("cityName", sector.alias("sector"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("aqi").alias("mean_aqi"), F.avg("windSpd").alias("mean_windSpd")))
    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("cityName"))
    return rose.select("cityName", "sector", "pairs", share.alias("share"), "mean_aqi", "mean_windSpd")


def city_lag_sweep(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Lag sweep per city (cityName as written)."""
    out = _sweep(spark, data_dir, common.SWEEP_OFFSETS, target_group=["cityName"], report_time=False, cleaned_dir=cleaned_dir)
    return out.select("cityName", "offset_hours", "y", "cr", "n")


def ring_lag_correlations(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Lag sweep per distance ring of the reporting station around the reading's city.

    A station listed in two rings of a city counts in both."""
    out = _sweep(spark, data_dir, common.SWEEP_OFFSETS, links=common.ring_links(spark, data_dir),
                 obs_group=["ring"], report_time=False, cleaned_dir=cleaned_dir)
    return out.select("ring", "offset_hours", "y", "cr", "n")


def per_station_correlations(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Zero-lag correlations station by station."""
    out = _sweep(spark, data_dir, [0], obs_group=["stationId"], report_time=False, cleaned_dir=cleaned_dir)
    return out.select("stationId", "y", "cr", "n")


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that pair with no reading, with the reason."""
    return align.unmatched_observations(
        common.masked_observations(spark, data_dir), common.unfilled_targets(spark, data_dir),
        common.city_links(spark, data_dir),
    )


def asof_observation_join(spark: SparkSession, data_dir: str, tolerance_hours: int = 3) -> DataFrame:
    """Each reading with the latest report (at most ``tolerance_hours`` old) of each city station."""
    return align.asof_observations(
        common.cleaned_observations(spark, data_dir), common.cleaned_targets(spark, data_dir),
        common.city_links(spark, data_dir), tolerance_hours,
    )


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` joined rows in time order, ranked."""
    return align.ordered_preview(aligned_join(spark, data_dir), n)


def city_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and hour: station-averaged weather beside the mean reading.

    Observations are pre-aggregated per (city, hour) before meeting the readings, so
    the join moves one row per city-hour instead of every report.
    """
    obs = common.cleaned_observations(spark, data_dir)
    links = common.city_links(spark, data_dir)
    weather = (
        obs.join(links, on="stationId").withColumn("hour", hour_floor("ts"))
        .groupBy("city", "hour")
        .agg(F.count(F.lit(1)).alias("reports"), *[F.avg(m).alias(m) for m in JOINED_ORDER])
    )
    readings = (
        common.cleaned_targets(spark, data_dir)
        .withColumn("city", F.lower("cityName"))
        .groupBy("cityName", "city", F.col("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("aqi"))
    )
    return readings.join(weather, on=["city", "hour"]).select(
        "cityName", "hour", "reports", "readings", "aqi", *[F.col(m).cast("double") for m in JOINED_ORDER]
    )

