"""Correlations of ranks over lagged pairs (Spearman's coefficient), exact with ties.

The pairs are never sorted, or even kept.  They are counted per lag, measure and pair of
values, as an ordinary partial aggregate; measures are whole numbers, so these counts are
a small table however many pairs there are.  A value's rank follows from how many pairs
have smaller ones: counts are summed within ranges of values, and range totals before them,
so no task holds all values of a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import align
from sensorlag.plans.common import write_table

RANGE_VALUES = 4096
SERIES = ["offset_hours", "y"]


def centred_ranks(counts: DataFrame, value: str, rank: str, range_values: int = RANGE_VALUES) -> DataFrame:
    """``(*SERIES, value, rank)``: each value's mean rank less the mean of all ranks.

    ``counts`` holds ``n`` rows for each value of a series, in any number of rows.
    """
    each = counts.groupBy(*SERIES, value).agg(F.sum("n").alias("n")).withColumn("_range", F.floor(F.col(value) / range_values))
    ranges = each.groupBy(*SERIES, "_range").agg(F.sum("n").alias("_in_range"))
    earlier = Window.partitionBy(*SERIES).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({"_before": F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)),
                                 "_all": F.sum("_in_range").over(Window.partitionBy(*SERIES))})
    smaller = Window.partitionBy(*SERIES, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum("n").over(smaller), F.lit(0))
    return each.join(ranges, [*SERIES, "_range"]).select(*SERIES, value, (before + (F.col("n") - F.col("_all")) / 2).alias(rank))


def rank_correlations(obs: DataFrame, targets: DataFrame, links: DataFrame, offsets: Sequence[int], target: str = "aqi",
                      fields: Sequence[str] = JOINED_ORDER, range_values: int = RANGE_VALUES) -> DataFrame:
    """``(offset_hours, y, cr, n)`` per lag with pairs and field; ``cr`` is NULL when either side is constant."""
    pairs = align.pair_series(obs, targets, links, offsets)
    values = F.array(*[F.struct(F.lit(f).alias("y"), F.col(f).alias("_value")) for f in fields])
    counts = pairs.select("offset_hours", F.col(target).alias("_target"), F.inline(values)).groupBy(
        *SERIES, "_target", "_value").agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(obs.sparkSession, counts, "value_pairs")
    # The counts take little room in files and much in memory, so their size on disk must not get them broadcast.
    ranked = (counts.join(centred_ranks(counts, "_target", "_a", range_values).hint("merge"), [*SERIES, "_target"])
              .join(centred_ranks(counts, "_value", "_b", range_values).hint("merge"), [*SERIES, "_value"]))
    n, a, b = F.col("n").cast("double"), F.col("_a"), F.col("_b")
    spread = F.sqrt(F.sum(n * a * a)) * F.sqrt(F.sum(n * b * b))
    r = F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.sum(n * a * b), spread))))
    return ranked.groupBy(*SERIES).agg(r.alias("cr"), F.sum("n").alias("n"))
