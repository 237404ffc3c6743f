"""Runs of consecutive missing values per series, without sorting a whole series in one task.

Rows are ordered per key; the work is cut into time buckets like the gap fill.  Runs
that lie inside one bucket are finished where they are found.  Only runs touching a
bucket edge can continue into a neighbouring bucket; there are at most two per bucket
and measure, so they are stitched by a window over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_index

BUCKET = "_run_bucket"


def null_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str] = ("ts", "source_file", "line_no"),
    ts_col: str = "ts",
    bucket_hours: int = 24,
) -> DataFrame:
    """One row per maximal run of NULLs of each value column, per key in ``order_cols`` order.

    Output: ``*key_cols, field, start (struct of order_cols), end (struct), length``.
    """
    key_cols, value_cols, order_cols = list(key_cols), list(value_cols), list(order_cols)
    part = key_cols + [BUCKET]
    rows = df.withColumn(BUCKET, F.floor(hour_index(ts_col) / F.lit(bucket_hours)))
    w = Window.partitionBy(*part).orderBy(*order_cols)
    staged = {"_rn": F.row_number().over(w), "_rows": F.count(F.lit(1)).over(Window.partitionBy(*part))}
    for c in value_cols:
        is_null = F.col(c).isNull()
        prev_null = F.lag(is_null).over(w)
        starts = is_null & F.coalesce(~prev_null, F.lit(True))
        staged[f"_run_{c}"] = F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumns(staged)

    order_struct = F.struct(*[F.col(c) for c in order_cols])
    exploded = rows.select(
        *part, "_rn", "_rows", order_struct.alias("_o"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("field"), F.col(c).isNull().alias("is_null"), F.col(f"_run_{c}").alias("run"))
            for c in value_cols
        ])).alias("_v"),
    ).filter(F.col("_v.is_null"))
    runs = exploded.groupBy(*part, F.col("_v.field").alias("field"), F.col("_v.run").alias("run")).agg(
        F.min("_o").alias("start"), F.max("_o").alias("end"), F.count(F.lit(1)).alias("length"),
        (F.min("_rn") == 1).alias("at_start"), (F.max("_rn") == F.max("_rows")).alias("at_end"),
    )

    inner = runs.filter(~F.col("at_start") & ~F.col("at_end")).select(*key_cols, "field", "start", "end", "length")

    # Buckets holding rows, each with the previous such bucket of its key.
    buckets = rows.select(*part).distinct().withColumn(
        "_prev_bucket", F.lag(BUCKET).over(Window.partitionBy(*key_cols).orderBy(BUCKET))
    )
    edge = runs.filter(F.col("at_start") | F.col("at_end")).join(buckets, on=part)
    we = Window.partitionBy(*key_cols, "field").orderBy(BUCKET, "run")
    continues = (
        F.col("at_start")
        & F.coalesce(F.lag("at_end").over(we), F.lit(False))
        & F.coalesce(F.lag(BUCKET).over(we) == F.col("_prev_bucket"), F.lit(False))
    )
    edge = edge.withColumn("_new", (~continues).cast("int"))
    edge = edge.withColumn("_group", F.sum("_new").over(we.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = edge.groupBy(*key_cols, "field", "_group").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("length").alias("length"),
    ).drop("_group")
    return inner.unionByName(stitched)
