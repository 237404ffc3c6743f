"""Row caps for ad-hoc SQL, model settings and quality, and approximate quantiles."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from sensorlag.layouts import FEATURE_ORDER
from sensorlag.operators import model
from sensorlag.plans import summaries, views


@pytest.fixture(scope="module")
def speed_view(spark):
    spark.range(1500).select(F.col("id"), (F.col("id") % 7).cast("int").alias("speed_limit")) \
        .createOrReplaceTempView("t")
    yield
    spark.catalog.dropTempView("t")


@pytest.mark.parametrize("text,cap,rows", [
    ("select id from t", 1000, 1000),
    ("select id from t", -1, 1500),
    ("select id from t", 0, 1500),
    ("select id from t limit 1200", 1000, 1200),
    ("select id from t LIMIT 5", 1000, 5),
    ("select speed_limit from t", 1000, 1000),
    ("select id from t order by id desc", 3, 3),
])
def test_capped_sql(spark, speed_view, text, cap, rows):
    out = views.capped(spark, text, cap)
    assert out.count() == rows


def test_capped_ordered_query_keeps_smallest(spark, speed_view):
    assert [r.id for r in views.capped(spark, "select id from t order by id", 3).collect()] == [0, 1, 2]


def test_views_are_restored_after_a_sweep(spark):
    spark.catalog.dropTempView("aqi")
    spark.range(3).createOrReplaceTempView("origin")
    with views.restored_views(spark, ["origin", "aqi"]):
        spark.range(10).createOrReplaceTempView("origin")
        spark.range(1).createOrReplaceTempView("aqi")
    assert spark.table("origin").count() == 3
    assert not spark.catalog.tableExists("aqi")
    spark.catalog.dropTempView("origin")


def test_permanent_table_is_not_covered_after_a_sweep(spark):
    spark.catalog.dropTempView("belongs")
    spark.sql("CREATE TABLE belongs (id bigint) USING parquet")
    try:
        with views.restored_views(spark, ["belongs"]):
            spark.range(2).createOrReplaceTempView("belongs")
            assert spark.table("belongs").count() == 2
        assert spark.table("belongs").count() == 0
        assert not spark.catalog.getTable("belongs").isTemporary
    finally:
        spark.sql("DROP TABLE belongs")


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Two hours of one station and city, as a folder of cleaned tables beside its station listing."""
    folder = str(tmp_path_factory.mktemp("cleaned"))
    times = [dt.datetime(2013, 1, 1, h) for h in range(6)]
    obs = [("o", h, "111111", t, 90, h % 3, 100, 10 * h, h, 1, "") for h, t in enumerate(times)]
    spark.createDataFrame(obs, "source_file string, line_no bigint, stationId string, ts timestamp_ntz, windDir int, windSpd int, "
                          "cloudHigh int, visby int, temp int, dewpt int, remarks string").write.parquet(f"{folder}/observations")
    spark.createDataFrame([("a", h, "Town", t, 7 * h) for h, t in enumerate(times)],
                          "source_file string, line_no bigint, cityName string, ts timestamp_ntz, aqi int").write.parquet(f"{folder}/targets")
    station = "111111 99999 NAME" + " " * 120 + "+10.000 +020.000 +0001.0"
    spark.createDataFrame([("stations/town/town-100km/1234567890123stn.txt", n, text) for n, text in enumerate(["USAF", "----", station], 1)],
                          "source_file string, line_no bigint, line string").write.parquet(f"{folder}/station_lines.parquet")
    return folder


def test_sql_batch_saves_results_and_notes_failures(spark, cleaned, tmp_path):
    spark.range(4).createOrReplaceTempView("aqi")
    texts = {"pairs": "select aqi, temp from origin join aqi using (ts) join belongs using (stationId) where city = lower(cityName)",
             "typo": "select humidity from origin", "no sql": "selekt 1", "breaks": "select 1 / (aqi - aqi) as x from aqi",
             "more": "select temp from origin limit 5"}
    got = {r.name: tuple(r)[1:] for r in views.sql_batch(spark, cleaned, texts, cap=4, out_dir=str(tmp_path / "out"), cleaned_dir=cleaned).collect()}
    assert got == {"pairs": (4, ["aqi", "temp"], False), "typo": (None, None, True), "no sql": (None, None, True),
                   "breaks": (None, None, True), "more": (5, ["temp"], False)}
    assert all(r.aqi == 7 * r.temp for r in spark.read.parquet(str(tmp_path / "out" / "pairs")).collect())
    assert spark.table("aqi").count() == 4 and not spark.catalog.tableExists("belongs")
    spark.catalog.dropTempView("aqi")


def test_sweep_of_computed_columns(spark, cleaned):
    text = ("select temp * 2.5 as warmth, aqi, if(windSpd > 0, visby, null) as seen, windDir from origin join aqi using (ts)")
    got = {(r.offset_hours, r.y): tuple(r)[1:] for r in views.sql_chosen_target_sweep(
        spark, cleaned, "warmth", ["aqi", "seen", "unknown"], text, offsets=[0, 2, 9], cleaned_dir=cleaned).collect()}
    assert got == {(0, "aqi"): ("warmth", "aqi", pytest.approx(1), 0, 6), (0, "seen"): ("warmth", "seen", pytest.approx(1), 0, 4),
                   (0, "windDir"): ("warmth", "windDir", 0.0, 1, 6), (2, "aqi"): ("warmth", "aqi", pytest.approx(1), 0, 4),
                   (2, "seen"): ("warmth", "seen", pytest.approx(1), 0, 2), (2, "windDir"): ("warmth", "windDir", 0.0, 1, 4)}
    with pytest.raises(ValueError):
        views.sql_chosen_target_sweep(spark, cleaned, "warmth", ["aqi"], "select ts, aqi from aqi", cleaned_dir=cleaned)


def test_split_bucket_is_md5_of_formatted_time(spark):
    import hashlib

    times = [dt.datetime(2013, 1, 1, h) for h in range(24)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(model.split_bucket("ts")).collect()]
    want = [int(hashlib.md5(t.strftime("%Y-%m-%d %H:%M:%S").encode()).hexdigest()[:8], 16) % 100 for t in times]
    assert got == want


def _planted(spark, n=2000, seed=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        temp, wind = rng.randint(-10, 35), rng.randint(0, 20)
        others = [rng.randint(0, 360), rng.randint(0, 20000), rng.randint(0, 100), rng.randint(0, 20000)]
        label = 3 * temp + wind + rng.gauss(0, 1)
        ts = dt.datetime(2013, 1, 1) + dt.timedelta(hours=i)
        rows.append((f"o{i}", i, "a", i, ts, float(label), float(temp), float(others[2]), float(wind),
                     float(others[0]), float(others[1]), float(others[3])))
    schema = ("obs_file string, obs_line bigint, aqi_file string, aqi_line bigint, ts timestamp_ntz, label double, "
              + ", ".join(f"{f} double" for f in FEATURE_ORDER))
    return model.with_split(spark.createDataFrame(rows, schema))


def test_forest_settings_and_quality(spark):
    split = _planted(spark)
    fitted = model.forest_pipeline(FEATURE_ORDER).fit(split.filter("is_train"))
    forest = fitted.stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins(), forest.getImpurity(),
            forest.getFeatureSubsetStrategy()) == (30, 10, 32, "variance", "onethird")
    assert fitted.stages[0].getInputCols() == FEATURE_ORDER
    ev = model.evaluate(fitted, split.filter("is_train"), split.filter("NOT is_train")).first()
    assert ev.test_mse < ev.baseline_mse / 10
    scored = fitted.transform(split.filter("NOT is_train"))
    want = RegressionEvaluator(metricName="mse").evaluate(scored)
    assert ev.test_mse == pytest.approx(want)
    imp = model.importances(fitted, FEATURE_ORDER)
    assert sum(v for _, v in imp) == pytest.approx(1.0)
    assert max(imp, key=lambda p: p[1])[0] == "temp"


def test_split_keeps_time_stamps_on_one_side(spark):
    split = _planted(spark, n=300)
    dup = split.unionByName(split.withColumn("obs_line", F.col("obs_line") + 10000))
    sides = dup.groupBy("ts").agg(F.countDistinct("is_train").alias("k"))
    assert sides.filter("k > 1").count() == 0


def _rank_ok(values, q, v):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = max(1, math.ceil(0.01 * n))
    return any(x == v and abs((i + 1) - target) <= tol for i, x in enumerate(s))


def test_daily_quantiles_within_rank_error(spark, sf001):
    got = summaries.approx_daily_target_quantiles(spark, sf001).collect()
    clean = summaries.common.cleaned_targets(spark, sf001).select("cityName", F.to_date("ts").alias("day"), "aqi")
    groups = {}
    for r in clean.collect():
        groups.setdefault((r.cityName, r.day), []).append(r.aqi)
    assert len(got) == 2 * len(groups)
    for r in got:
        vals = groups[(r.cityName, r.day)]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.q, r.value)


def test_measure_quantiles_within_rank_error(spark, sf0001):
    got = summaries.approx_measure_quantiles(spark, sf0001).collect()
    clean = summaries.common.cleaned_observations(spark, sf0001).collect()
    for r in got:
        vals = [getattr(c, r.field) for c in clean if c.stationId == r.stationId]
        assert _rank_ok(vals, r.q, r.value)
