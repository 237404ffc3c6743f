"""Validation, typing, masking and quarantine of raw lines (hand-built lines)."""

from __future__ import annotations

import datetime as dt

from sensorlag.operators import ingest

LINE_SCHEMA = "source_file string, line_no bigint, line string"


def obs_line(n_fields=1008, overrides=None, trailing_empty=False):
    """A made-up observation line: 1008 fields of 'x' with the base values below."""
    f = ["x"] * n_fields
    base = {0: "100001", 2: "20130101", 3: "0030", 7: "270", 10: "4.9", 12: "22000", 16: "6000",
            20: "-3.7", 22: "-8.2", 1006: "first;second"}
    base.update(overrides or {})
    for pos, v in base.items():
        if pos < n_fields:
            f[pos] = v
    if trailing_empty:
        f[-1] = ""
    return ",".join(f)


def test_observation_base_line(spark):
    df = spark.createDataFrame([("f", 1, obs_line())], LINE_SCHEMA)
    row = ingest.valid_observations(df).first()
    assert row.stationId == "100001"
    assert row.ts == dt.datetime(2013, 1, 1, 0, 30)
    assert (row.windDir, row.windSpd, row.cloudHigh, row.visby, row.temp, row.dewpt) == (270, 4, 22000, 6000, -3, -8)
    assert row.remarks == "first"


def test_observation_rejections_and_reasons(spark):
    lines = [
        (1, obs_line(1007), "too_few_fields"),
        (2, obs_line(trailing_empty=True), "too_few_fields"),
        (3, obs_line(overrides={2: "Date"}), "bad_date_field"),
        (4, obs_line(overrides={3: "2400"}), "bad_time"),
        (5, obs_line(overrides={2: "abcdefgh"}), "bad_time"),
        (6, obs_line(overrides={2: "2013-1-1"}), "bad_time"),
        (7, obs_line(1009), None),
    ]
    df = spark.createDataFrame([("f", n, l) for n, l, _ in lines], LINE_SCHEMA)
    got = {r.line_no: r.reason for r in ingest.classify_observation_lines(df).collect()}
    assert got == {n: r for n, _, r in lines}


def test_observation_masking(spark):
    sentinel = obs_line(overrides={7: "999", 10: "999.9", 12: "99999", 16: "9999", 20: "9999", 22: "9999"})
    minus = obs_line(overrides={20: "-999", 22: "", 16: "abc"})
    not_codes = obs_line(overrides={20: "999.9", 16: "999999"})
    remark = obs_line(overrides={1006: ";"})
    df = spark.createDataFrame([("f", 1, sentinel), ("f", 2, minus), ("f", 3, not_codes), ("f", 4, remark)], LINE_SCHEMA)
    rows = {r.line_no: r for r in ingest.valid_observations(df).collect()}
    r1 = rows[1]
    assert (r1.windDir, r1.windSpd, r1.cloudHigh, r1.visby, r1.temp, r1.dewpt) == (None,) * 6
    assert (rows[2].temp, rows[2].dewpt, rows[2].visby) == (None, None, None)
    assert (rows[3].temp, rows[3].visby) == (999, 999999)
    assert rows[4].remarks == ""


def test_target_lines(spark):
    # Made-up air-quality export lines.
    lines = [
        "some preamble,,,,,,,,,,",
        "city,b,when,d,e,f,g,value,i,j",
        "Town,x,2013-01-01 00:00,x,x,x,x,80,x,x",
        "Town,x,2013/01/01T01:00:59,x,x,x,x,91.6,x,x",
        "Town,x,2013-01-01 02:00,x,x,x,x,-999,x,x",
        "Town,x,2013-01-01 03:00,x,x,x,x,70,x,",
        "Town,x,2013-01-01 4:00,x,x,x,x,70,x,x",
    ]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], LINE_SCHEMA)
    classified = {r.line_no: r.reason for r in ingest.classify_target_lines(df).collect()}
    assert classified == {1: "too_few_fields", 2: "bad_date_field", 3: None, 4: None, 5: None,
                          6: "too_few_fields", 7: "bad_date_field"}
    valid = {r.line_no: (r.cityName, r.ts, r.aqi) for r in ingest.valid_targets(df).collect()}
    assert valid == {
        3: ("Town", dt.datetime(2013, 1, 1, 0, 0), 80),
        4: ("Town", dt.datetime(2013, 1, 1, 1, 0), 91),
        5: ("Town", dt.datetime(2013, 1, 1, 2, 0), None),
    }


def test_quarantine_is_one_row_per_line(spark):
    df = spark.createDataFrame([("f", 1, obs_line(1007)), ("f", 1, obs_line(1007)), ("f", 2, obs_line())], LINE_SCHEMA)
    q = ingest.quarantine(ingest.classify_observation_lines(df)).collect()
    assert [(r.line_no, r.reason) for r in q] == [(1, "too_few_fields")]
