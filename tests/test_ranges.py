"""Forecast ranges against a direct computation, and whether they hold what they promise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from sensorlag.operators.ranges import with_ranges

T0 = dt.datetime(2013, 1, 1)
SCHEMA = "cityName string, lead_hours int, ts timestamp_ntz, predicted_aqi double, aqi int"


def _forecasts(hours, lead, seed, gaps=0.1):
    """Made-up forecasts whose errors slowly grow."""
    pick = np.random.default_rng(seed)
    return [("Town", lead, T0 + dt.timedelta(hours=h), 100.0, None if pick.random() < gaps else int(100 + pick.normal() * (20 + h / 200)))
            for h in range(hours)]


@pytest.mark.parametrize("stretch_hours", [30, 2160])
def test_equals_direct_computation(spark, stretch_hours):
    rows = _forecasts(150, 6, 1) + _forecasts(150, 24, 2, gaps=0.7)
    got = with_ranges(spark.createDataFrame(rows, SCHEMA), look_back_hours=48, stretch_hours=stretch_hours).collect()
    assert len(got) == len(rows)
    for r in got:
        made = r.ts - dt.timedelta(hours=r.lead_hours)
        errors = sorted(abs(p - a) for _, lead, ts, p, a in rows
                        if lead == r.lead_hours and a is not None and made - dt.timedelta(hours=48) < ts <= made)
        width = errors[math.ceil(0.9 * (len(errors) + 1)) - 1] if len(errors) >= 20 else None
        assert (r.low, r.high) == ((None, None) if width is None else (100 - width, 100 + width))


def test_ranges_hold_nine_in_ten_later_readings(spark):
    found = with_ranges(spark.createDataFrame(_forecasts(5000, 6, 3) + _forecasts(5000, 72, 4), SCHEMA)).toPandas().dropna()
    for _, rows in found.groupby("lead_hours"):
        assert 0.87 < ((rows["low"] <= rows["aqi"]) & (rows["aqi"] <= rows["high"])).mean() < 0.93


def test_errors_are_sorted_without_a_function_call_per_comparison(spark):
    found = with_ranges(spark.createDataFrame(_forecasts(5, 6, 5), SCHEMA))
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
