"""Typing and time assembly of raw text fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorlag.functions import fields as fx


def test_lenient_int_cases(spark):
    cases = [
        ("12.9", 12), ("-3.7", -3), (" 7 ", 7), ("+0004.0", 4), ("1e2", 100), ("1e1", 10),
        ("16777217", 16777216), ("", None), ("abc", None), ("NaN", None), ("Infinity", None),
        ("-", None), ("1.5f", None), ("1d", None), ("0x10", None), ("2147483647", None),
        ("-999", -999), ("999.9", 999), ("-0.5", 0), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "raw string")
    got = [r[0] for r in df.select(fx.lenient_int("raw")).collect()]
    assert got == [e for _, e in cases]


def test_field_count_ignores_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("a,,b",), ("",), (",,,",), ("x",)], "line string")
    assert [r[0] for r in df.select(fx.field_count("line")).collect()] == [2, 3, 0, 0, 1]


def test_has_fields_counts_up_to_the_last_filled_one(spark):
    lines = ["a,b,c", "a,b,,", "a,b,,d", ",,c", "a,b", ",,,", "", None, "ä,b,c,,", "a,b,\n"]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    found = df.select(fx.has_fields("line", 3))
    assert [r[0] for r in found.collect()] == [True, False, True, True, False, False, False, None, True, True]
    # Observation lines are over a thousand characters long: only lengths in bytes come without reading them through.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and " length(" not in plan


def test_nth_field_on_long_line(spark):
    line = ",".join(str(i) for i in range(1010))
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(fx.nth_field("line", 1006)).first()[0] == "1006"


def test_compact_timestamp(spark):
    rows = [("20130101", "0030"), ("20130101", "2400"), ("abcdefgh", "0000"), ("20130230", "0000"),
            ("2013-1-1", "0000"), ("20131231", "2359"), ("20130101", "0060")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(fx.compact_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2013, 1, 1, 0, 30), None, None, None, None, dt.datetime(2013, 12, 31, 23, 59), None]


def test_sliced_timestamp_any_separators(spark):
    rows = ["2013-01-01 00:00", "2013/01/01T01:00:59", "2013-01-05 4:00", "2013-02-29 00:00", "2013-01-01 24:00"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(fx.sliced_timestamp("s")).collect()]
    assert got == [dt.datetime(2013, 1, 1, 0, 0), dt.datetime(2013, 1, 1, 1, 0), None, None, None]


def test_render_minute_and_hour_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 3, 4, 5, 6),)], "ts timestamp_ntz")
    row = df.select(fx.render_minute("ts"), fx.hour_floor("ts"), fx.hour_index("ts")).first()
    assert row[0] == "201303040506"
    assert row[1] == dt.datetime(2013, 3, 4, 5, 0)
    assert row[2] == (dt.date(2013, 3, 4) - dt.date(1970, 1, 1)).days * 24 + 5


def test_fixed_width(spark):
    df = spark.createDataFrame([("123456 99999 NAME",)], "line string")
    row = df.select(fx.fixed_width("line", 1, 6), fx.fixed_width("line", 8, 5), fx.fixed_width("line", 30, 5)).first()
    assert tuple(row) == ("123456", "99999", None)
    assert df.select(F.lit(1)).count() == 1
