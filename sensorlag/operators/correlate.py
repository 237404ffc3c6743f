"""Pearson correlations of the target with weather measures, over lags and groups.

Statistics over pair rows are one grouped aggregate: Spark computes the co-moments
partially on each task and merges them.  Target-versus-field sweeps go further and
never form the pairs: both series are summarised per (city, time) before the shuffle
and the summaries' pair moments are merged exactly (``lagged_correlations``).
Results come in long form ``(…, x, y, cr, flag, n)``; ``flag`` is 0 for a computed
coefficient and 1 for a column that is reported but not correlated (time).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.functions.stats import pair_count, pearson, scaled_int
from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import moments

# Grouping columns whose number of values does not grow with the data.
FEW_VALUED = {"ring", "item"}
CORRELATION_COLUMNS = ["offset_hours", "x", "y", "cr", "flag", "n"]


def _long_form(wide: DataFrame, keys: Sequence[str], entries: list[tuple[str, str, str | None, str, int]]) -> DataFrame:
    """Turn ``(x, y, cr column, n column, flag)`` entries of a wide row into rows."""
    structs = [
        F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"),
            (F.col(cr) if cr else F.lit(0.0)).cast("double").alias("cr"),
            F.lit(flag).cast("int").alias("flag"),
            F.col(n).cast("long").alias("n"),
        )
        for x, y, cr, n, flag in entries
    ]
    return wide.select(*keys, F.inline(F.array(*structs)))


def target_correlations(
    pairs: DataFrame,
    target: str = "aqi",
    fields: Sequence[str] = JOINED_ORDER,
    group_cols: Sequence[str] = ("offset_hours",),
    report_time: bool = True,
) -> DataFrame:
    """Pearson's r of ``target`` against each field, per group.

    One row per group and field in ``fields`` order, preceded by a ``ts`` row
    (``cr = 0, flag = 1, n = pair count``) when ``report_time``.  NULLs are deleted
    pairwise; r is NULL for a constant side or fewer than two pairs.
    """
    if target not in pairs.columns:
        raise ValueError(f"unknown target column {target!r}")
    fields = [f for f in fields if f in pairs.columns and f != target]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs += [pearson(target, f).alias(f"_cr_{f}"), pair_count(target, f).alias(f"_n_{f}")]
    wide = pairs.groupBy(*group_cols).agg(*aggs)
    entries = [(target, "ts", None, "_rows", 1)] if report_time else []
    entries += [(target, f, f"_cr_{f}", f"_n_{f}", 0) for f in fields]
    return _long_form(wide, list(group_cols), entries)


def chosen_correlations(rows: DataFrame, target: str, fields: Sequence[str]) -> DataFrame:
    """``target`` against every other column of ``rows`` per ``offset_hours``; only those in ``fields`` get a coefficient."""
    others = [c for c in rows.columns if c not in (target, "offset_hours")]
    found = target_correlations(rows, target, [c for c in others if c in fields], report_time=False)
    counts = rows.groupBy("offset_hours").agg(F.count(F.lit(1)).alias("n"))
    unnamed = F.array(*[F.lit(c) for c in others if c not in fields]).cast("array<string>")
    listed = counts.select("offset_hours", F.lit(target).alias("x"), F.explode(unnamed).alias("y"), F.lit(0.0).alias("cr"),
                           F.lit(1).alias("flag"), "n")
    return found.select(*CORRELATION_COLUMNS).unionByName(listed) if set(others) & set(fields) else listed


def correlation_matrix(pairs: DataFrame, fields: Sequence[str], group_cols: Sequence[str] = ("offset_hours",)) -> DataFrame:
    """All ordered off-diagonal pairs of ``fields``: ``n(n-1)`` rows per group, symmetric.

    Each unordered pair is computed once in one aggregate and mirrored.
    """
    fields = list(fields)
    missing = [f for f in fields if f not in pairs.columns]
    if missing:
        raise ValueError(f"unknown fields {missing}")
    aggs = []
    for i, a in enumerate(fields):
        for b in fields[i + 1:]:
            aggs += [pearson(a, b).alias(f"_cr_{a}__{b}"), pair_count(a, b).alias(f"_n_{a}__{b}")]
    wide = pairs.groupBy(*group_cols).agg(*aggs)
    entries = []
    for a in fields:
        for b in fields:
            if a == b:
                continue
            lo, hi = (a, b) if fields.index(a) < fields.index(b) else (b, a)
            entries.append((a, b, f"_cr_{lo}__{hi}", f"_n_{lo}__{hi}", 0))
    return _long_form(wide, list(group_cols), entries)


def lag_report(correlations: DataFrame, fields: Sequence[str] = JOINED_ORDER, target: str = "aqi",
               factor: int = 100) -> DataFrame:
    """Lag-by-field report: one row per offset (ascending), one int column per field.

    Cells are ``cr * factor`` rounded to 6 places then truncated; NULL where cr is NULL.
    """
    fields = list(fields)
    rows = correlations.filter((F.col("x") == target) & (F.col("flag") == 0))
    return (
        rows.groupBy("offset_hours")
        .pivot("y", fields)
        .agg(F.first(scaled_int("cr", factor)))
        .select(F.col("offset_hours").cast("int"), *[F.col(f).cast("int") for f in fields])
        .orderBy("offset_hours")
    )


def best_lag(correlations: DataFrame) -> DataFrame:
    """Per field: the offset with the largest |cr| (ties: smaller |offset|, then smaller offset)."""
    rows = correlations.filter((F.col("flag") == 0) & F.col("cr").isNotNull())
    w = Window.partitionBy("y").orderBy(
        F.abs("cr").desc(), F.abs("offset_hours").asc(), F.col("offset_hours").asc()
    )
    return (
        rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        .select("y", "offset_hours", "cr", "n")
    )


def with_best_lag(correlations: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add ``best``: true for one lag of each group that has a coefficient.

    Lags whose coefficients differ by no more than rounding count as equal; of these the
    shortest is best, then the smaller.
    """
    series = Window.partitionBy(*groups)
    near_best = F.coalesce(F.abs("cr") >= F.max(F.abs("cr")).over(series) - 1e-9, F.lit(False))
    rank = F.row_number().over(series.orderBy(F.desc("_near"), F.abs("offset_hours"), "offset_hours"))
    return correlations.withColumn("_near", near_best).withColumn("best", F.col("_near") & (rank == 1)).drop("_near")


def grouped_correlations(pairs: DataFrame, group_cols: Sequence[str], target: str = "aqi",
                         fields: Sequence[str] = JOINED_ORDER) -> DataFrame:
    """``target`` against each field per group, as ``(*group_cols, y, cr, n)``."""
    out = target_correlations(pairs, target, fields, group_cols, report_time=False)
    return out.select(*group_cols, "y", "cr", "n")


def _lagged_targets(targets: DataFrame, target: str, group: Sequence[str], offsets: Sequence[int]) -> DataFrame:
    """Readings summarised per (city, time[, group]), once per lag at the time of the weather they meet.

    Spark judges their size before they are copied for every lag, so it would send them to every
    task however many they have become; both sides of the join are sorted instead.
    """
    t = targets.withColumn("city", F.lower(F.col("cityName")))
    t_sum = moments.side_moments(t, ["city", "ts", *group], [target], "n_t")
    t_sum = t_sum.withColumn("offset_hours", F.explode(F.array(*[F.lit(int(k)) for k in offsets])))
    t_sum = t_sum.withColumn("obs_ts", F.timestamp_add("HOUR", -F.col("offset_hours"), F.col("ts"))).drop("ts")
    return t_sum.hint("merge") if len(offsets) > 1 else t_sum


def lagged_moments(
    obs: DataFrame,
    targets: DataFrame,
    links: DataFrame,
    offsets: Sequence[int],
    target: str = "aqi",
    fields: Sequence[str] = JOINED_ORDER,
    obs_group: Sequence[str] = (),
    target_group: Sequence[str] = (),
) -> DataFrame:
    """Mergeable moments of lagged pairs, without forming the pairs.

    Observations are summarised per (city, time[, obs_group]) and readings per
    (city, time[, target_group]) -- partial aggregates that shrink both sides before
    they are shuffled.  The reading summaries are replicated once per lag and joined to
    the observation summaries on (city, time); each joined row stands for all pairs of
    its two row sets, whose moments follow exactly (see ``moments.product_moments``).
    ``links`` holds ``(stationId, city, ...)``.
    """
    obs_group, target_group, fields = list(obs_group), list(target_group), list(fields)
    link_cols = ["stationId", "city", *[c for c in obs_group if c in links.columns and c != "stationId"]]
    o = obs.join(links.select(*link_cols), on="stationId")
    o_sum = moments.side_moments(o, ["city", "ts", *obs_group], fields, "n_o").withColumnRenamed("ts", "obs_ts")
    joined = o_sum.join(_lagged_targets(targets, target, target_group, offsets), on=["city", "obs_ts"])
    return moments.product_moments(joined, target, fields, ["offset_hours", *obs_group, *target_group])


def lagged_correlations(
    obs: DataFrame,
    targets: DataFrame,
    links: DataFrame,
    offsets: Sequence[int],
    target: str = "aqi",
    fields: Sequence[str] = JOINED_ORDER,
    obs_group: Sequence[str] = (),
    target_group: Sequence[str] = (),
    report_time: bool = True,
) -> DataFrame:
    """Target-versus-field correlations of lagged pairs, merged from :func:`lagged_moments`.

    Same result as :func:`target_correlations` over :func:`align.pair_series` output
    when no value is NULL (as after gap filling), grouped by ``offset_hours``,
    ``obs_group`` and ``target_group``.
    """
    groups = ["offset_hours", *obs_group, *target_group]
    pair_m = lagged_moments(obs, targets, links, offsets, target, fields, obs_group, target_group)
    few_groups = not target_group and set(obs_group) <= FEW_VALUED
    merged = moments.merged_correlations(pair_m, groups, target, fields, few_groups)
    entries = [(target, "ts", None, "n", 1)] if report_time else []
    entries += [(target, f, f"r_{f}", "n", 0) for f in fields]
    return _long_form(merged, groups, entries)


def _matrix_moments(obs: DataFrame, targets: DataFrame, links: DataFrame, offsets: Sequence[int], target: str,
                    fields: Sequence[str]) -> DataFrame:
    o = obs.join(links.select("stationId", "city"), on="stationId")
    o_sum = moments.cross_side_moments(o, ["city", "ts"], fields, "n_o").withColumnRenamed("ts", "obs_ts")
    joined = o_sum.join(_lagged_targets(targets, target, (), offsets), on=["city", "obs_ts"])
    return moments.product_matrix_moments(joined, target, fields, ["offset_hours"])


def lagged_matrix(
    obs: DataFrame,
    targets: DataFrame,
    links: DataFrame,
    offsets: Sequence[int],
    target: str = "aqi",
    fields: Sequence[str] = JOINED_ORDER,
) -> DataFrame:
    """All ordered pairs of ``[target, *fields]`` over lagged pairs, without forming them.

    Like :func:`lagged_correlations`, with cross co-moments among the observation
    measures kept in the per-(city, time) summaries.  ``n(n-1)`` rows per lag, symmetric.
    """
    cols = [target, *fields]
    pair_m = _matrix_moments(obs, targets, links, offsets, target, list(fields))
    merged = moments.merged_matrix(pair_m, ["offset_hours"], cols, few_groups=True)
    entries = []
    for a in cols:
        for b in cols:
            if a != b:
                lo, hi = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                entries.append((a, b, f"r_{lo}__{hi}", "n", 0))
    return _long_form(merged, ["offset_hours"], entries)


# Parts of a column's spread that count as nothing left, and as rounding residue.
NOTHING_LEFT, RESIDUE = 1e-9, 1e-12


def partial_coefficients(spreads: Sequence[float], shared: Sequence[float]) -> list[tuple[float | None, float | None]]:
    """Plain and partial coefficient of the first column with each other one.

    ``spreads`` are the columns' sums of squared deviations, ``shared`` the co-moments of all pairs
    (first with second, first with third, ...).  For each column the others are swept out of
    the matrix, the one with the most left first; what depends on those before it is passed over.
    """
    k = len(spreads)
    matrix = np.diag(np.asarray(spreads, float))
    matrix[np.triu_indices(k, 1)] = shared
    matrix = np.triu(matrix) + np.triu(matrix, 1).T
    size = np.sqrt(np.diag(matrix))
    scale = np.where(size > 0, size, 1)
    unit = matrix / np.outer(scale, scale)
    found = []
    for column in range(1, k):
        left, others = unit.copy(), set(range(1, k)) - {column}
        while others:
            pivot = max(others, key=lambda j: left[j, j])
            if left[pivot, pivot] <= RESIDUE:
                break
            others.remove(pivot)
            left -= np.outer(left[:, pivot], left[pivot]) / left[pivot, pivot]
        plain = float(unit[0, column]) if size[0] > 0 and size[column] > 0 else None
        rest = left[0, 0] > NOTHING_LEFT and left[column, column] > NOTHING_LEFT
        found.append((plain, float(np.clip(left[0, column] / np.sqrt(left[0, 0] * left[column, column]), -1, 1)) if rest else None))
    return found


def partial_correlations(obs: DataFrame, targets: DataFrame, links: DataFrame, offsets: Sequence[int],
                         target: str = "aqi", fields: Sequence[str] = JOINED_ORDER) -> DataFrame:
    """``(offset_hours, y, cr, partial_cr, n)``: what each field tells about the target beyond the other fields.

    ``partial_cr`` is the coefficient of what least squares on the other fields leave of both; it
    is NULL if they leave nothing of either.  The pairs are reduced to one small matrix a
    lag by Spark, and only that is solved in Python.
    """
    cols = [target, *fields]
    totals = moments.matrix_totals(_matrix_moments(obs, targets, links, offsets, target, list(fields)), ["offset_hours"], cols, few_groups=True)
    solve = F.udf(lambda spreads, shared: partial_coefficients(spreads, shared), "array<struct<cr:double,partial_cr:double>>")
    spreads = F.array(*[F.when(F.col(f"_V_{c}"), F.col(f"_S_{c}")).otherwise(0.0) for c in cols])
    shared = F.array(*[F.when(F.col(f"_V_{a}") & F.col(f"_V_{b}"), F.col(f"_C_{a}__{b}")).otherwise(0.0) for a, b in moments.pairs_of(cols)])
    solved = totals.select("offset_hours", "n", solve(spreads, shared).alias("solved"))
    rows = F.array(*[F.struct(F.lit(f).alias("y"), F.col("solved")[i]["cr"].alias("cr"), F.col("solved")[i]["partial_cr"].alias("partial_cr"))
                     for i, f in enumerate(fields)])
    return solved.select("offset_hours", "n", F.inline(rows)).select("offset_hours", "y", "cr", "partial_cr", "n")
