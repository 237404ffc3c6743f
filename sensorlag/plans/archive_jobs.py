"""Jobs over the compressed archive tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.operators import ingest
from sensorlag.plans import common
from sensorlag.sources import archives, tables


def decoded_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.decode_archives(tables.archives(spark, data_dir))


def ingest_archives(spark: SparkSession, data_dir: str, failures_dir: str | None = None) -> DataFrame:
    """Lines of every archive file that decodes completely, numbered from 1 per file.

    Files that do not are listed in a table of their own, written to ``failures_dir``.
    """
    decoded = common.write_table(spark, decoded_archives(spark, data_dir), "archive_decoded")
    common.write_table(spark, archives.archive_failures(decoded), "archive_failures", failures_dir)
    return archives.archive_lines(decoded)


def archive_read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files that cannot be fully decoded (corrupt, cut short, or not UTF-8)."""
    return archives.archive_failures(decoded_archives(spark, data_dir))


def ingest_observations_with_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean observations from delivered lines and archived files as one table.

    The archive tree is decoded once and written (lines and failures); archived
    reports then join the same station histories as delivered ones.
    """
    decoded = common.write_table(spark, decoded_archives(spark, data_dir), "archive_decoded")
    common.write_table(spark, archives.archive_failures(decoded), "archive_failures")
    archived = archives.archive_lines(decoded).select(F.col("path").alias("source_file"), "line_no", "line")
    lines = tables.observation_lines(spark, data_dir).unionByName(archived)
    typed = common.write_table(spark, ingest.valid_observations(lines), "observations_typed")
    cleaned = common.fill_observations(typed)
    return common.write_table(spark, cleaned, "observations_with_archives", out_dir)
