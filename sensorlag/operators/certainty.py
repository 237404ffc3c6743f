"""How sure a best lag is: the days on record are drawn anew many times.

Readings of one day are alike, so whole days are drawn, not single pairs.  Instead of
drawing, every day gets a weight of its own in every replicate: a Poisson number with mean 1,
which is how often a day comes up among many draws.  Weights derive from the replicate and
the date, so reruns agree and no task needs to know the other days.  The pairs are summarised
once per day and lag; a replicate weighs and merges these summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import correlate, moments
from sensorlag.plans.common import write_table

# Chance that a Poisson number with mean 1 is at most 0, 1, 2, ...
AT_MOST = [0.3679, 0.7358, 0.9197, 0.9810, 0.9963, 0.9994]


def day_weight(replicate: str = "replicate", day: str = "day") -> F.Column:
    """How often ``day`` counts in ``replicate``, from the MD5 digest of both."""
    digest = F.md5(F.concat(F.col(replicate).cast("string"), F.lit(" "), F.date_format(F.col(day), "yyyy-MM-dd")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)
    return sum((u >= p).cast("int") for p in AT_MOST)


def best_lag_certainty(obs: DataFrame, targets: DataFrame, links: DataFrame, offsets: Sequence[int], replicates: int = 200,
                       target: str = "aqi", fields: Sequence[str] = JOINED_ORDER, edge_percent: int = 5) -> DataFrame:
    """``(y, offset_hours, replicates, low_hours, high_hours, share)`` per field that has a best lag.

    ``low_hours`` to ``high_hours`` hold the best lags of all replicates but ``edge_percent`` on
    either side; ``share`` is the part that agree with the best lag over the days as they are.
    """
    daily = correlate.lagged_moments(obs, targets.withColumn("day", F.to_date("ts")), links, offsets, target, fields, target_group=["day"])
    daily = write_table(obs.sparkSession, moments.merged_moments(daily, ["offset_hours", "day"], target, fields), "daily_moments")
    drawn = daily.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates)))).withColumn(
        "_times", F.when(F.col("replicate") == 0, 1).otherwise(day_weight())).filter("_times > 0")
    scaled = ["n", f"s_{target}", *[f"{part}_{f}" for f in fields for part in "sc"]]
    drawn = drawn.withColumns({c: F.col(c) * F.col("_times") for c in scaled})
    found = moments.merged_correlations(drawn, ["replicate", "offset_hours"], target, fields, few_groups=True)
    rows = F.array(*[F.struct(F.lit(f).alias("y"), F.col(f"r_{f}").alias("cr")) for f in fields])
    best = correlate.with_best_lag(found.select("replicate", "offset_hours", F.inline(rows)), ["replicate", "y"]).filter("best")
    whole = F.max(F.when(F.col("replicate") == 0, F.col("offset_hours")))
    lags = F.array_sort(F.collect_list(F.when(F.col("replicate") > 0, F.col("offset_hours"))))
    spans = best.groupBy("y").agg(whole.alias("offset_hours"), lags.alias("_lags")).filter("offset_hours IS NOT NULL")
    n = F.size("_lags")
    agree = F.size(F.filter("_lags", lambda k: k == F.col("offset_hours")))
    return spans.select("y", F.col("offset_hours").cast("int"), n.cast("long").alias("replicates"),
                        F.get("_lags", (F.ceil(n * edge_percent / 100) - 1).cast("int")).cast("int").alias("low_hours"),
                        F.get("_lags", (F.ceil(n * (100 - edge_percent) / 100) - 1).cast("int")).cast("int").alias("high_hours"),
                        F.try_divide(agree, n).alias("share"))
