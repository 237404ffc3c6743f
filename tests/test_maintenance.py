"""Batch-maintained tables equal the one-shot jobs, and re-running a batch changes nothing."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sensorlag.plans import common
from sensorlag.sources import tables


def test_written_tables_never_replace_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="kept-") + "/table"
    common.write_table(spark, spark.range(3), "first", folder)
    with pytest.raises(AnalysisException):
        common.write_table(spark, spark.range(1), "second", folder)
    assert spark.read.parquet(folder).count() == 3


def _deliver(lines, folder, files):
    lines.filter(F.col("source_file").isin(files)).write.mode("append").parquet(f"{folder}/obs_lines.parquet")
