"""Keyed upserts that give the same table whatever the batching, order or replays.

Readings are applied in delivery order (files by ``landed_at``, unknown first, then by
name; lines by number).  A later reading replaces the current one for its key,
except that a missing value never replaces a present one.  The survivor for a key
is therefore the latest reading with a value if there is one, else the latest
reading.  That is a maximum over ``(has value, delivery order)``, so merging a table
with a batch is one grouped ``max``: associative, commutative and idempotent, which
makes replays and late files harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPLY_ORDER = "apply_order"


def delivery_order(landed_at: str = "landed_at", source_file: str = "source_file", line_no: str = "line_no") -> Column:
    """Sortable delivery position: unknown landing first, then landing time, file, line."""
    return F.struct(
        F.col(landed_at).isNotNull().alias("known"), F.col(landed_at).alias("landed_at"),
        F.col(source_file).alias("source_file"), F.col(line_no).alias("line_no"),
    )


def surviving_readings(rows: DataFrame, key_cols: Sequence[str], value_col: str,
                       carry_cols: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Per key, the reading left after applying ``rows`` in ``APPLY_ORDER``.

    ``rows`` must hold ``key_cols``, ``value_col``, ``carry_cols`` and ``APPLY_ORDER``.
    The output keeps ``APPLY_ORDER`` so it can be merged again with later batches.
    """
    carry_cols = list(carry_cols)
    best = F.max(F.struct(
        F.col(value_col).isNotNull().alias("_has"), F.col(APPLY_ORDER).alias("_o"),
        F.col(value_col).alias("_v"), *[F.col(c).alias(f"_c_{c}") for c in carry_cols],
    )).alias("_best")
    out = rows.groupBy(*key_cols).agg(best)
    return out.select(
        *key_cols, F.col("_best._v").alias(value_col),
        *[F.col(f"_best._c_{c}").alias(c) for c in carry_cols],
        F.col("_best._o").alias(APPLY_ORDER),
    )


def merge_readings(current: DataFrame | None, batch: DataFrame, key_cols: Sequence[str], value_col: str,
                   carry_cols: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """``current`` (a previous result of this function, or None) upserted with ``batch``."""
    cols = [*key_cols, value_col, *carry_cols, APPLY_ORDER]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return surviving_readings(rows, key_cols, value_col, carry_cols)
