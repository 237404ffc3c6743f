"""Statistical aggregate expressions.

Pearson's coefficient is built from Spark's co-moment aggregates so that it
stays NULL, instead of raising a division error under ANSI mode, when either
side is constant or there are fewer than two pairs.  NULLs are deleted pairwise
(the ``regr_*`` family only counts rows where both sides are non-NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson's r of ``y`` and ``x``; NULL for a constant side or fewer than two pairs.

    "Constant" is decided exactly from the minimum and maximum of each side over the
    rows where both are present: co-moments merged from partial aggregates can carry
    rounding residue (1e-30 instead of 0), which would otherwise turn a constant column
    into a meaningless coefficient.
    """
    yc, xc = _col(y).cast("double"), _col(x).cast("double")
    both = yc.isNotNull() & xc.isNotNull()
    varies = (F.min(F.when(both, xc)) < F.max(F.when(both, xc))) & (F.min(F.when(both, yc)) < F.max(F.when(both, yc)))
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Rounding can push |r| a hair past 1; clamp so downstream scaling stays in range.
    return F.when(varies & (sxx * syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_count(y: str | Column, x: str | Column) -> Column:
    """Number of rows where both sides are non-NULL."""
    return F.regr_count(_col(y).cast("double"), _col(x).cast("double"))


def scaled_int(value: str | Column, factor: int = 100, places: int = 6) -> Column:
    """``value * factor`` rounded to ``places`` decimals, then truncated toward zero, as int.

    The rounding step keeps 0.8 * 100 at 80 instead of 79.999...
    """
    return F.round(_col(value) * F.lit(factor), places).cast("int")


def great_circle_km(lat1: str | Column, lon1: str | Column, lat2: str | Column,
                    lon2: str | Column, radius_km: float = 6371.0) -> Column:
    """Haversine distance between two points given in decimal degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
