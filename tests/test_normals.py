"""Weather normals against sorted values, also when files arrive in parts and in any order."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorlag.plans import common, normals
from sensorlag.sources import tables


def _check(spark, data_dir, rows):
    values = {}
    cities = {}
    for r in common.city_links(spark, data_dir).collect():
        cities.setdefault(r.stationId, []).append(r.city)
    for r in common.masked_observations(spark, data_dir).collect():
        for city in cities.get(r.stationId, []):
            for field in normals.NORMAL_FIELDS:
                if r[field] is not None:
                    values.setdefault((city, r.ts.month, field), []).append(r[field])
    assert {(r.city, r.month, r.field, r.q) for r in rows} == {(*k, q) for k in values for q in normals.NORMAL_QUANTILES}
    assert len(rows) == len(values) * len(normals.NORMAL_QUANTILES)
    for r in rows:
        held = sorted(values[r.city, r.month, r.field])
        n, slack = len(held), max(1, math.ceil(0.01 * len(held)))
        at = math.ceil(r.q * n)
        assert r.n == n and r.value in held[max(0, at - slack - 1):at + slack]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_normals_equal_sorted_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _check(spark, data_dir, normals.city_weather_normals(spark, data_dir).collect())


def test_lines_that_arrive_in_parts_count_once(spark, sf0001, tmp_path):
    lines = tables.observation_lines(spark, sf0001)
    kept = normals.DailySummaries(spark, f"{tmp_path}/summaries")
    kept.update(lines.filter(F.pmod(F.xxhash64("source_file"), F.lit(3)) == 1))
    kept.update(lines.filter("line_no % 2 = 0"))
    kept.update(lines.filter("line_no % 7 = 1"))  # fewer lines than each file brought before
    before = len(kept.log.committed())
    _check(spark, sf0001, normals.city_weather_normals(spark, sf0001, root=f"{tmp_path}/summaries").collect())
    _check(spark, sf0001, normals.city_weather_normals(spark, sf0001, root=f"{tmp_path}/summaries").collect())
    assert before == 3 and len(normals.DailySummaries(spark, f"{tmp_path}/summaries").log.committed()) == 4


def test_no_lines(spark, tmp_path):
    kept = normals.DailySummaries(spark, f"{tmp_path}/summaries")
    kept.update(spark.createDataFrame([], "source_file string, line_no long, line string"))
    assert kept.table() is None
