"""Ranges around forecasts, as wide as the forecasts' own past errors (split conformal calibration).

No error distribution is assumed: if errors stay as they were, a new one is at most the k-th
smallest of the last n errors with chance k / (n + 1).  Each forecast only uses errors that were
known when it was made.

A city's hours are cut into stretches of about three months.  An error joins the stretch it lies
in and the next one, if forecasts there still look back on it, so one task never holds a whole
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_index

STRETCH_HOURS = 24 * 90


def with_ranges(forecasts: DataFrame, percent: int = 90, look_back_hours: int = 720, least_errors: int = 20,
                stretch_hours: int = STRETCH_HOURS) -> DataFrame:
    """Add ``low`` and ``high`` to ``(cityName, lead_hours, ts, predicted_aqi, aqi)``.

    The range should hold the later reading ``percent`` times in a hundred.  Errors come from the same
    city and lead, with readings of the last ``look_back_hours`` before the forecast was made; with
    fewer than ``least_errors`` of them there is no range.
    """
    series = ["cityName", "lead_hours"]
    forecasts = forecasts.withColumn("_hour", hour_index("ts"))
    errors = forecasts.filter("aqi IS NOT NULL").select(*series, F.col("_hour").alias("_at"), F.abs(F.col("predicted_aqi") - F.col("aqi")).alias("_error"))
    last_use = F.col("_at") + look_back_hours - 1
    errors = errors.withColumn("_stretch", F.explode(F.sequence(F.floor(F.col("_at") / stretch_hours), F.floor(last_use / stretch_hours))))
    made = forecasts.withColumn("_at", F.col("_hour") - F.col("lead_hours")).withColumn("_stretch", F.floor(F.col("_at") / stretch_hours))
    known = Window.partitionBy(*series, "_stretch").orderBy("_at").rangeBetween(-(look_back_hours - 1), 0)
    both = made.unionByName(errors, allowMissingColumns=True).withColumn("_errors", F.collect_list("_error").over(known)).filter("ts IS NOT NULL")
    n = F.size("_errors")
    # sort_array compares plain numbers; array_sort would call a function for every comparison.
    width = F.when(n >= least_errors, F.get(F.sort_array("_errors"), (F.ceil((n + 1) * percent / 100) - 1).cast("int")))
    both = both.withColumn("_width", width)
    return both.withColumns({"low": F.col("predicted_aqi") - F.col("_width"), "high": F.col("predicted_aqi") + F.col("_width")}).select(
        *series, "ts", "predicted_aqi", "low", "high", "aqi")
