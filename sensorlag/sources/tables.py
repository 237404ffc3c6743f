"""Readers for the delivered tables.

Each table is a Parquet data set under a data folder; readers select only the
columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OBS_LINES = "obs_lines"
AQI_LINES = "aqi_lines"
STATION_LINES = "station_lines"
INVENTORY_LINES = "inventory_lines"
OBS_ARCHIVES = "obs_archives"
PRECIP_LINES = "precip_lines"
CITY_LINES = "city_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBS_LINES, ["source_file", "line_no", "line"])


def target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AQI_LINES, ["source_file", "line_no", "line"])


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_LINES, ["source_file", "line_no", "line"])


def inventory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVENTORY_LINES, ["source_file", "line_no", "line"])


def precipitation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRECIP_LINES, ["source_file", "line_no", "line"])


def city_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY_LINES, ["source_file", "line_no", "line"])


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBS_ARCHIVES, ["path", "modified_at", "content"])
