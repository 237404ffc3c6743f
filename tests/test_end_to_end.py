"""The whole job, from delivered tables and from text files, against the single jobs it consists of."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from sensorlag.plans import analysis, modeling

STATIONS = "stations/oslo/oslo-100km/1234567890123stn.txt"


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Made-up weather and air-quality files of two weeks, as line tables and as text."""
    root, pick = tmp_path_factory.mktemp("deliveries"), np.random.default_rng(1)
    heat = pick.integers(-5, 30, 340)
    obs, aqi = ["header"], ["Site,Parameter,Date (LST)"]
    for h in range(336):
        at = dt.datetime(2013, 1, 1) + dt.timedelta(hours=h)
        fields = [""] * 1009
        fields[0], fields[1], fields[2], fields[3] = "123456", "99999", f"{at:%Y%m%d}", f"{at:%H%M}"
        fields[7], fields[10], fields[12], fields[16] = (str(x) for x in pick.integers(0, 300, 4))
        fields[20], fields[22], fields[1006], fields[1007] = str(heat[h]), "1", ";", "E"
        obs.append(",".join(fields))
        aqi.append(f"Oslo,PM,{at:%Y-%m-%d %H:%M},2013,1,1,1,{100 + 3 * heat[h - 6]},u,1 Hr,Valid")
    station = "123456 99999 NAME" + " " * 109 + "+10.000 +020.000 +0001.0"
    files = {"obs_lines": {"isd/2013/a.csv": obs}, "aqi_lines": {"aqi/oslo/b.csv": aqi}, "station_lines": {STATIONS: ["USAF", "----", station]}}
    for table, named in files.items():
        rows = [(name, n, None, line) for name, lines in named.items() for n, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, line string").write.parquet(f"{root}/{table}.parquet")
        for name, lines in named.items():
            path = root / "text" / table / name
            path.parent.mkdir(parents=True)
            path.write_text("\n".join(lines) + "\n")
    return str(root)


def test_whole_job_equals_the_single_jobs(spark, deliveries, tmp_path):
    row = modeling.observe_correlate_train(spark, deliveries, f"{tmp_path}/forest").first().asDict()
    report = {r.offset_hours: r.asDict() for r in analysis.lag_field_report(spark, deliveries).collect()}
    assert {c: row[c] for c in report[0]} == report[0]
    errors = modeling.forest_train_evaluate(spark, deliveries, model_dir=f"{tmp_path}/again").first().asDict()
    assert {c: row[c] for c in ("train_rows", "test_rows")} == {c: errors[c] for c in ("train_rows", "test_rows")}
    assert row["test_mse"] == pytest.approx(errors["test_mse"])
    scored = modeling.prediction_mse(spark, deliveries, model_dir=f"{tmp_path}/forest").filter("model = 'forest'").first()
    assert scored.mse == pytest.approx(row["test_mse"])


def test_from_text_to_forest(spark, deliveries, tmp_path):
    text, cleaned = f"{deliveries}/text", f"{tmp_path}/cleaned"
    row = modeling.correlate_train_from_text(spark, f"{text}/obs_lines", f"{text}/aqi_lines/aqi/*/*.csv", f"{text}/station_lines/{STATIONS}",
                                             cleaned, model_dir=f"{tmp_path}/forest").first().asDict()
    report = {r.offset_hours: r.asDict() for r in analysis.lag_field_report(spark, deliveries).collect()}
    assert {c: row[c] for c in report[6]} == report[6]
    assert row["temp"] == 100 and row["train_rows"] + row["test_rows"] == 330 and row["test_mse"] < row["baseline_mse"] / 4
    assert len(PipelineModel.load(f"{tmp_path}/forest").stages) == 2
    again = modeling.correlate_train_cleaned(spark, cleaned).first().asDict()
    assert {**again, "test_mse": 0} == {**row, "test_mse": 0}
    assert modeling.correlate_train_cleaned(spark, cleaned, shift_hours=9000).count() == 0


def test_forecast_ranges_from_deliveries(spark, deliveries, tmp_path):
    rows = modeling.forecast_ranges(spark, deliveries, [6, 24], out_dir=f"{tmp_path}/ranges").toPandas()
    cut = dt.datetime(2013, 1, 1) + dt.timedelta(hours=335) * 0.7
    for lead, found in rows.groupby("lead_hours"):
        assert found["ts"].min() - dt.timedelta(hours=int(lead)) >= cut and len(found) == found["ts"].nunique() == 101
        assert found["aqi"].isna().sum() == lead and found["low"].notna().any()
        made = found["ts"] - dt.timedelta(hours=int(lead))
        assert (found["low"].isna() == (made < found["ts"].min() + dt.timedelta(hours=19))).all()
    assert spark.read.parquet(f"{tmp_path}/ranges").count() == len(rows)
