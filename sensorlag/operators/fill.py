"""Gap filling from each series' recent valid values.

Rule, per key (a station or a city) in order ``order_cols``:

1. a non-NULL value passes through and joins the key's history;
2. a NULL becomes the mean, truncated toward zero, of the last ``history`` non-NULL
   values seen earlier (however old, fewer if fewer);
3. with no earlier value it becomes ``default``;
4. filled values never join the history.

Scale design.  A per-key window would put a whole series in one task, and one
station may hold a large share of all rows.  The series is therefore cut into
time buckets and the window runs per ``(key, bucket)``:

* inside a bucket, ``lag(v, i) IGNORE NULLS`` gives the previous valid values;
* a small summary (one row per key and bucket) keeps each bucket's last ``history``
  valid values, which the bucket's last row already has beside it;
* a window over that summary (per key, ordered by bucket) carries the last valid
  values of earlier buckets into each bucket; it holds one row per bucket, so its
  size does not depend on how many rows a bucket has;
* the carry table joins back on ``(key, bucket)``; the large side is already
  partitioned that way, so only the summary moves.

Copies of one source line (equal ``dedupe_cols``) sort next to each other and are
dropped inside the same partitioning, before the fill sees them.

Incremental use.  The per-bucket tails can be returned and later passed back as
``prior_tails``: a series can then be refilled from any bucket onward without reading
its earlier rows, which is how maintained tables absorb new and late files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_index

BUCKET = "_fill_bucket"


def _lag_ignore_nulls(name: str, offset: int) -> Column:
    return F.expr(f"lag(`{name}`, {offset}) IGNORE NULLS")


def bucket_of(ts_col: str = "ts", bucket_hours: int = 24) -> Column:
    """The time bucket a row falls in (whole multiples of ``bucket_hours`` since 1970)."""
    return F.floor(hour_index(ts_col) / F.lit(bucket_hours))


def tail_columns(value_cols: Sequence[str], history: int = 3) -> list[str]:
    """Columns of a tails table: ``_t1_<c>`` (newest) .. ``_t<history>_<c>`` per value column."""
    return [f"_t{i}_{c}" for c in value_cols for i in range(1, history + 1)]


def fill_gaps(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str] = ("ts", "source_file", "line_no"),
    ts_col: str = "ts",
    history: int = 3,
    default: int = 0,
    bucket_hours: int = 24,
    dedupe_cols: Sequence[str] | None = ("source_file", "line_no"),
    first_per: str | None = None,
    prior_tails: DataFrame | None = None,
    with_tails: bool = False,
):
    """Fill NULLs in ``value_cols`` by the rule in the module docstring.

    Rows without a key or a time belong to no series and are left out.
    ``bucket_hours`` sets how much of a series one task sorts; the result does not
    depend on it.  Rows equal in ``dedupe_cols`` count once (pass ``None`` to keep all).
    With ``first_per``, only the first row (in ``order_cols``) of each value of that
    column is kept; rows sharing it must share key and bucket (for example a digest of
    the source text, whose parse yields the key and time).

    ``prior_tails`` lets a series continue from history that is not passed in: rows
    ``(*key_cols, _fill_bucket, *tail_columns)`` for buckets before every bucket of
    ``df`` (as returned with ``with_tails``).  With ``with_tails`` the result is
    ``(filled, tails)``, ``tails`` holding each bucket's last valid values.
    """
    key_cols, value_cols, order_cols = list(key_cols), list(value_cols), list(order_cols)
    part = key_cols + [BUCKET]
    columns = [c for c in df.columns if c not in (first_per, BUCKET)]
    rows = df if BUCKET in df.columns else df.withColumn(BUCKET, bucket_of(ts_col, bucket_hours))
    rows = rows.dropna(subset=part)
    if first_per:
        # One hash exchange on (key, bucket) then serves both the dedupe window, which
        # adds a partition column, and the fill windows.
        rows = rows.repartition(*part)
        wf = Window.partitionBy(*part, first_per).orderBy(*order_cols)
        rows = rows.withColumn("_first", F.row_number().over(wf) == 1).filter("_first").drop("_first", first_per)
    w = Window.partitionBy(*part).orderBy(*order_cols)

    if dedupe_cols:
        same = None
        for c in dedupe_cols:
            cond = F.lag(c).over(w).eqNullSafe(F.col(c))
            same = cond if same is None else same & cond
        rows = rows.withColumn("_copy", F.coalesce(same, F.lit(False))).filter(~F.col("_copy")).drop("_copy")

    # In-bucket history, and which row is the bucket's last.
    staged = {f"_p{i}_{c}": _lag_ignore_nulls(c, i).over(w) for c in value_cols for i in range(1, history + 1)}
    staged["_ends"] = F.lead(F.lit(True)).over(w).isNull()
    rows = rows.withColumns(staged)

    # Per (key, bucket): the bucket's last `history` valid values, newest first, as its last row knows them.
    tails = []
    for c in value_cols:
        known = [F.col(c), *[F.col(f"_p{i}_{c}") for i in range(1, history + 1)]]
        for i in range(1, history + 1):
            tails.append(F.when(F.col(c).isNotNull(), known[i - 1]).otherwise(known[i]).alias(f"_t{i}_{c}"))
    bucket_tails = rows.filter("_ends").select(*part, *tails)
    summary = bucket_tails
    if prior_tails is not None:
        summary = summary.unionByName(prior_tails.select(*part, *tail_columns(value_cols, history)))

    # Carry: the last `history` valid values of earlier buckets, newest first.
    wk = Window.partitionBy(*key_cols).orderBy(BUCKET)
    carry_cols = []
    summary = summary.withColumns({
        f"_tail_{c}": F.when(F.col(f"_t1_{c}").isNotNull(), F.array(*[F.col(f"_t{i}_{c}") for i in range(1, history + 1)]))
        for c in value_cols
    })
    staged = {}
    for c in value_cols:
        for j in range(1, history + 1):
            staged[f"_q{j}_{c}"] = _lag_ignore_nulls(f"_tail_{c}", j).over(wk)
    summary = summary.withColumns(staged)
    for c in value_cols:
        parts = [F.coalesce(F.col(f"_q{j}_{c}"), F.array().cast("array<int>")) for j in range(1, history + 1)]
        carry_cols.append(F.array_compact(F.concat(*parts)).alias(f"_carry_{c}"))
    carry = summary.select(*part, *carry_cols)

    # Keys are never NULL here, so a plain join on them reuses the windows' partitioning:
    # only the small summary moves.
    joined = rows.join(carry, on=part, how="left")
    filled = {}
    for c in value_cols:
        prev = F.array(*[F.col(f"_p{i}_{c}") for i in range(1, history + 1)])
        hist = F.slice(
            F.concat(F.array_compact(prev), F.coalesce(F.col(f"_carry_{c}"), F.array().cast("array<int>"))),
            1, history,
        )
        total = F.aggregate(hist, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))
        # |total| < 2^33, so the double quotient truncates to the exact integer mean.
        mean = F.when(F.size(hist) > 0, (total / F.size(hist)).cast("long").cast("int"))
        filled[c] = F.coalesce(F.col(c), mean, F.lit(default)).cast("int")
    out_cols = columns + ([BUCKET] if with_tails else [])
    result = joined.withColumns(filled).select(*out_cols)
    if with_tails:
        return result, bucket_tails
    return result
