"""Mergeable correlation moments.

A group's pairs are summarised by their count, the means of both sides, their sums of
squared deviations (M2) and their co-moment, all from Spark's numerically stable
built-in aggregates.  Summaries of disjoint groups merge exactly (the parallel form of
Welford's update), so a statistic over many groups can be kept current by recomputing
only the groups that changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_moments(pairs: DataFrame, group_cols: Sequence[str], target: str, fields: Sequence[str]) -> DataFrame:
    """Per group: ``n``, ``m_<target>``, ``s_<target>`` (M2), and per field ``m_f``, ``s_f``, ``c_f``
    (co-moment with the target).  Rows with a NULL on either side should be removed first."""
    n = F.count(F.lit(1))
    aggs = [n.alias("n")]
    for c in [target, *fields]:
        aggs += [F.avg(c).alias(f"m_{c}"), (F.var_pop(c) * n).alias(f"s_{c}"),
                 F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    aggs += [(F.covar_pop(target, f) * n).alias(f"c_{f}") for f in fields]
    return pairs.groupBy(*group_cols).agg(*aggs)


def merged_moments(moments: DataFrame, group_cols: Sequence[str], target: str,
                   fields: Sequence[str], few_groups: bool = False) -> DataFrame:
    """Merge moment rows per ``group_cols`` into moment rows of the same form.

    Two small aggregates over the moment table: pooled means first, then the deviations.
    With ``few_groups`` (lags and rings, whose number does not grow with the data) the
    pooled means go to every task, and no moment row is shuffled to meet them.
    """
    group_cols, cols = list(group_cols), [target, *fields]
    if not group_cols:
        raise ValueError("merged moments need at least one group column")
    w = F.col("n").cast("double")
    means = moments.groupBy(*group_cols).agg(
        F.sum("n").alias("_n"),
        *[(F.sum(w * F.col(f"m_{c}")) / F.sum(w)).alias(f"_M_{c}") for c in cols],
        *[F.min(f"lo_{c}").alias(f"_lo_{c}") for c in cols], *[F.max(f"hi_{c}").alias(f"_hi_{c}") for c in cols],
    )
    joined = moments.join(F.broadcast(means) if few_groups else means, on=group_cols)
    dev = {c: F.col(f"m_{c}") - F.col(f"_M_{c}") for c in cols}
    aggs = [F.first("_n").cast("long").alias("n")]
    for c in cols:
        aggs += [F.first(f"_M_{c}").alias(f"m_{c}"), F.sum(F.col(f"s_{c}") + w * dev[c] * dev[c]).alias(f"s_{c}"),
                 F.first(f"_lo_{c}").alias(f"lo_{c}"), F.first(f"_hi_{c}").alias(f"hi_{c}")]
    aggs += [F.sum(F.col(f"c_{f}") + w * dev[target] * dev[f]).alias(f"c_{f}") for f in fields]
    return joined.groupBy(*group_cols).agg(*aggs)


def merged_correlations(moments: DataFrame, group_cols: Sequence[str], target: str,
                        fields: Sequence[str], few_groups: bool = False) -> DataFrame:
    """Merge moment rows per ``group_cols`` and return Pearson's r per field.

    Output: ``*group_cols, n, r_<field>...``; r is NULL when either side is constant,
    decided exactly from merged minima and maxima (merged M2 can keep rounding residue).
    """
    totals = merged_moments(moments, group_cols, target, fields, few_groups)
    out = []
    for f in fields:
        denom = F.col(f"s_{target}") * F.col(f"s_{f}")
        varies = (F.col(f"lo_{target}") < F.col(f"hi_{target}")) & (F.col(f"lo_{f}") < F.col(f"hi_{f}")) & (denom > 0)
        out.append(F.when(varies, F.col(f"c_{f}") / F.sqrt(denom)).alias(f"r_{f}"))
    return totals.select(*group_cols, "n", *out)


def side_moments(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str], count: str) -> DataFrame:
    """Per key: row count (named ``count``) and, per value, mean, M2, minimum and maximum."""
    n = F.count(F.lit(1))
    aggs = [n.alias(count)]
    for c in value_cols:
        aggs += [F.avg(c).alias(f"m_{c}"), (F.var_pop(c) * n).alias(f"s_{c}"),
                 F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    return df.groupBy(*key_cols).agg(*aggs)


def product_moments(joined: DataFrame, target: str, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Moments of all pairs between the rows behind a target summary and a field summary.

    ``joined`` holds one target summary (``n_t``) and one field summary (``n_o``) per row.
    Every target row pairs with every field row, so the pair count is ``n_t * n_o``, each
    side keeps its mean, its M2 is scaled by the other side's count, and the co-moment
    within the row is exactly zero.
    """
    n_o, n_t = F.col("n_o").cast("long"), F.col("n_t").cast("long")
    cols = [*keep, (n_o * n_t).alias("n"),
            F.col(f"m_{target}"), (F.col(f"s_{target}") * n_o).alias(f"s_{target}"),
            F.col(f"lo_{target}"), F.col(f"hi_{target}")]
    for f in fields:
        cols += [F.col(f"m_{f}"), (F.col(f"s_{f}") * n_t).alias(f"s_{f}"),
                 F.col(f"lo_{f}"), F.col(f"hi_{f}"), F.lit(0.0).alias(f"c_{f}")]
    return joined.select(*cols)


def pairs_of(cols: Sequence[str]) -> list[tuple[str, str]]:
    cols = list(cols)
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def cross_side_moments(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str], count: str) -> DataFrame:
    """:func:`side_moments` plus the co-moment ``c_<a>__<b>`` of every pair of values."""
    n = F.count(F.lit(1))
    aggs = [n.alias(count)]
    for c in value_cols:
        aggs += [F.avg(c).alias(f"m_{c}"), (F.var_pop(c) * n).alias(f"s_{c}"),
                 F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
    aggs += [(F.covar_pop(a, b) * n).alias(f"c_{a}__{b}") for a, b in pairs_of(value_cols)]
    return df.groupBy(*key_cols).agg(*aggs)


def product_matrix_moments(joined: DataFrame, target: str, fields: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Pair moments for every pair of ``[target, *fields]`` from a target summary (``n_t``)
    joined to a field summary with cross co-moments (``n_o``): field-side moments scale
    by ``n_t``, target-side by ``n_o``, and target-field co-moments within a row are zero."""
    n_o, n_t = F.col("n_o").cast("long"), F.col("n_t").cast("long")
    cols = [*keep, (n_o * n_t).alias("n"),
            F.col(f"m_{target}"), (F.col(f"s_{target}") * n_o).alias(f"s_{target}"),
            F.col(f"lo_{target}"), F.col(f"hi_{target}")]
    for f in fields:
        cols += [F.col(f"m_{f}"), (F.col(f"s_{f}") * n_t).alias(f"s_{f}"), F.col(f"lo_{f}"), F.col(f"hi_{f}")]
    for a, b in pairs_of([target, *fields]):
        if a == target:
            cols.append(F.lit(0.0).alias(f"c_{a}__{b}"))
        else:
            cols.append((F.col(f"c_{a}__{b}") * n_t).alias(f"c_{a}__{b}"))
    return joined.select(*cols)


def matrix_totals(moments: DataFrame, group_cols: Sequence[str], cols: Sequence[str],
                  few_groups: bool = False) -> DataFrame:
    """Merge moment rows per group: ``n``, whether each column varies (``_V_<c>``), its sum of
    squared deviations (``_S_<c>``) and the co-moment of every pair (``_C_<a>__<b>``)."""
    group_cols, cols = list(group_cols), list(cols)
    if not group_cols:
        raise ValueError("merged moments need at least one group column")
    w = F.col("n").cast("double")
    means = moments.groupBy(*group_cols).agg(
        F.sum("n").alias("_n"),
        *[(F.sum(w * F.col(f"m_{c}")) / F.sum(w)).alias(f"_M_{c}") for c in cols],
        *[(F.min(f"lo_{c}") < F.max(f"hi_{c}")).alias(f"_V_{c}") for c in cols],
    )
    joined = moments.join(F.broadcast(means) if few_groups else means, on=group_cols)
    dev = {c: F.col(f"m_{c}") - F.col(f"_M_{c}") for c in cols}
    aggs = [F.first("_n").cast("long").alias("n"), *[F.first(f"_V_{c}").alias(f"_V_{c}") for c in cols]]
    aggs += [F.sum(F.col(f"s_{c}") + w * dev[c] * dev[c]).alias(f"_S_{c}") for c in cols]
    aggs += [F.sum(F.col(f"c_{a}__{b}") + w * dev[a] * dev[b]).alias(f"_C_{a}__{b}") for a, b in pairs_of(cols)]
    return joined.groupBy(*group_cols).agg(*aggs)


def merged_matrix(moments: DataFrame, group_cols: Sequence[str], cols: Sequence[str],
                  few_groups: bool = False) -> DataFrame:
    """Merge moment rows per group; Pearson's r for every pair of ``cols`` as ``r_<a>__<b>``
    (``a`` before ``b`` in ``cols``), NULL when either side is constant."""
    totals, out = matrix_totals(moments, group_cols, cols, few_groups), []
    for a, b in pairs_of(cols):
        denom = F.col(f"_S_{a}") * F.col(f"_S_{b}")
        varies = F.col(f"_V_{a}") & F.col(f"_V_{b}") & (denom > 0)
        out.append(F.when(varies, F.col(f"_C_{a}__{b}") / F.sqrt(denom)).alias(f"r_{a}__{b}"))
    return totals.select(*group_cols, "n", *out)
