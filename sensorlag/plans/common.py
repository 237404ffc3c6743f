"""Building blocks shared by the named jobs: the cleaned series and their pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorlag.layouts import MEASURES
from sensorlag.operators import align, ingest, stations
from sensorlag.operators.fill import fill_gaps
from sensorlag.session import new_run_dir
from sensorlag.sources import tables

SWEEP_OFFSETS = list(range(-12, 13))
# A station reports at most every few minutes, so a day bounds one fill task; a city has
# one reading an hour, so a week does.
OBSERVATION_BUCKET_HOURS = 24
TARGET_BUCKET_HOURS = 24 * 7
# Names of the cleaned tables within a folder of cleaned series.
CLEAN_OBSERVATIONS, CLEAN_TARGETS, CLEAN_LINKS = "observations", "targets", "links"


def fill_observations(typed: DataFrame, bucket_hours: int = OBSERVATION_BUCKET_HOURS) -> DataFrame:
    """Gap-fill typed, masked observation rows per station (copies of a line count once)."""
    return fill_gaps(typed, ["stationId"], MEASURES, bucket_hours=bucket_hours).select(*ingest.OBSERVATION_COLUMNS)


def fill_targets(typed: DataFrame, bucket_hours: int = TARGET_BUCKET_HOURS) -> DataFrame:
    """Gap-fill typed, masked air-quality rows per city (copies of a line count once)."""
    return fill_gaps(typed, ["cityName"], ["aqi"], bucket_hours=bucket_hours).select(*ingest.TARGET_COLUMNS)


def cleaned_observations(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Validated, typed, masked and gap-filled observations.

    With ``cleaned_dir``, a folder that ``cleaning.ingest_series`` filled, they are read
    from there and no delivered line is parsed.

    The typed rows are written once (a tenth of the raw text's width) before filling:
    the fill reads its input twice (rows and per-bucket summary), and reading narrow
    Parquet twice is far cheaper than parsing the wide delivered lines twice.  The write
    also cuts the lineage, so a lost executor never sends the job back to the raw text.
    """
    if cleaned_dir:
        return spark.read.parquet(f"{cleaned_dir}/{CLEAN_OBSERVATIONS}")
    typed = write_table(spark, ingest.valid_observations(tables.observation_lines(spark, data_dir)),
                        "observations_typed")
    return fill_observations(typed)


def cleaned_targets(spark: SparkSession, data_dir: str, cleaned_dir: str | None = None) -> DataFrame:
    """Validated, typed, masked and gap-filled air-quality readings (lazy), or those of ``cleaned_dir``."""
    if cleaned_dir:
        return spark.read.parquet(f"{cleaned_dir}/{CLEAN_TARGETS}")
    return fill_targets(ingest.valid_targets(tables.target_lines(spark, data_dir)))


def masked_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and masked observations, one per distinct line, not filled."""
    return ingest.distinct_lines(ingest.valid_observations(tables.observation_lines(spark, data_dir)))


def unfilled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and masked readings, one per distinct line, not filled."""
    return ingest.distinct_lines(ingest.valid_targets(tables.target_lines(spark, data_dir)))


def city_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(stationId, city)`` from the station catalogue."""
    return stations.station_city(tables.station_lines(spark, data_dir))


def ring_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(stationId, city, ring)`` from the station catalogue, rings named in the path only."""
    return stations.station_memberships(tables.station_lines(spark, data_dir)).filter("ring IS NOT NULL")


def pairs(spark: SparkSession, data_dir: str, offsets: Sequence[int] = (0,), cleaned_dir: str | None = None) -> DataFrame:
    """Observation-reading pairs at each lag in ``offsets``."""
    return align.pair_series(
        cleaned_observations(spark, data_dir, cleaned_dir), cleaned_targets(spark, data_dir, cleaned_dir),
        city_links(spark, data_dir), offsets,
    )


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a new run folder) and return the written table.

    ``path`` must not exist yet: nothing that is already there is ever replaced.
    Reading the result back cuts the lineage: later stages restart from the files,
    not from the raw text, and survive lost executors.
    """
    out = path or new_run_dir(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return spark.read.parquet(out)
