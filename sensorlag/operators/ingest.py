"""Validate, type and mask raw observation and air-quality lines.

Input is a table of delivered lines ``(source_file, line_no, line, ...)``.  Every line
is classified once: a valid line yields typed columns and ``reason`` NULL; a rejected
line keeps its text and the first rule it fails, so the cleaned table and the
quarantine together account for every distinct ``(source_file, line_no)``.

Each classification is a single narrow projection (no shuffle).  Copies of a line
(equal ``source_file`` and ``line_no``) are removed later, inside the gap fill's
partitioning, so no extra shuffle of the wide raw text is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlag.functions import fields as fx
from sensorlag.layouts import MEASURES, MISSING_ANY, OBSERVATIONS, TARGETS, ObservationLayout, TargetLayout

LINE_KEY = ["source_file", "line_no"]

OBSERVATION_COLUMNS = ["source_file", "line_no", "stationId", "ts", *MEASURES, "remarks"]
TARGET_COLUMNS = ["source_file", "line_no", "cityName", "ts", "aqi"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "reason", "line"]


def evaluate_once(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Project ``columns`` behind a one-row generator, so each is computed once per row.

    Without the boundary the optimizer pushes a later filter on a parsed column (such
    as ``reason``) below the projection and inlines the parsing into both, which
    doubles the cost of scanning wide lines.  The projection stays below the generator,
    where code generation shares repeated subexpressions (such as the split of the
    leading fields).
    """
    projected = df.select(*columns)
    return projected.select(F.inline(F.array(F.struct(*[F.col(c) for c in projected.columns]))))


def classify_observation_lines(lines: DataFrame, layout: ObservationLayout = OBSERVATIONS,
                               keep_raw: bool = False, passthrough: Sequence[str] = (),
                               keep_line: bool = True) -> DataFrame:
    """Classify observation lines and type the valid ones.

    Output columns: ``source_file, line_no, line, reason, stationId, ts``, the six measures
    typed but not masked, ``remarks``, and with ``keep_raw`` the raw text of each measure
    as ``raw_<measure>``.  ``reason`` is NULL for a valid line, else one of
    ``too_few_fields``, ``bad_date_field``, ``bad_time``.
    """
    head = F.split(fx.fields_before("line", layout.head_width), ",")
    prefix = fx.fields_before("line", layout.min_fields - 1)
    enough = fx.has_fields("line", layout.min_fields, prefix=prefix)
    date_text = F.get(head, layout.date)
    time_text = F.get(head, layout.time)
    ts = fx.compact_timestamp(date_text, time_text)
    reason = (
        F.when(~enough, F.lit("too_few_fields"))
        .when(F.coalesce(F.length(date_text), F.lit(0)) != 8, F.lit("bad_date_field"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    cols: list[Column] = [
        F.col("source_file"), F.col("line_no"), *([F.col("line")] if keep_line else []),
        *[F.col(c) for c in passthrough],
        reason.alias("reason"),
        F.get(head, layout.station).alias("stationId"),
        ts.alias("ts"),
    ]
    for name in MEASURES:
        raw = F.get(head, layout.positions[name])
        cols.append(fx.lenient_int(raw).alias(name))
        if keep_raw:
            cols.append(raw.alias(f"raw_{name}"))
    # Field `remarks` is the last field of the prefix (valid lines have more fields than that).
    remark_field = F.substring_index(prefix, ",", -1)
    cols.append(fx.before_first(remark_field, ";").alias("remarks"))
    return evaluate_once(lines, cols)


def classify_target_lines(lines: DataFrame, layout: TargetLayout = TARGETS,
                          passthrough: Sequence[str] = (), keep_line: bool = True) -> DataFrame:
    """Classify air-quality lines and type the valid ones.

    Output columns: ``source_file, line_no, line, reason, cityName, ts, aqi`` (aqi typed,
    not masked).
    """
    head = F.split(fx.fields_before("line", layout.head_width), ",")
    enough = fx.has_fields("line", layout.min_fields)
    when_text = F.get(head, layout.when)
    ts = fx.sliced_timestamp(when_text)
    reason = (
        F.when(~enough, F.lit("too_few_fields"))
        .when(F.coalesce(F.length(when_text), F.lit(0)) < layout.min_when_length, F.lit("bad_date_field"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return evaluate_once(lines, [
        F.col("source_file"), F.col("line_no"), *([F.col("line")] if keep_line else []),
        *[F.col(c) for c in passthrough],
        reason.alias("reason"),
        F.get(head, layout.city).alias("cityName"),
        ts.alias("ts"),
        fx.lenient_int(F.get(head, layout.value)).alias("aqi"),
    ])


def mask_measures(df: DataFrame, sentinels: dict[str, list[int]], missing_any: int = MISSING_ANY) -> DataFrame:
    """Replace each column's missing-value codes (and ``missing_any``) by NULL."""
    out = {}
    for name, codes in sentinels.items():
        c = F.col(name)
        out[name] = F.when(~c.isin(*codes, missing_any), c)
    return df.withColumns(out)


def valid_observations(lines: DataFrame, layout: ObservationLayout = OBSERVATIONS,
                       passthrough: Sequence[str] = ()) -> DataFrame:
    """Typed and masked rows of valid observation lines; copies of a line are still present."""
    rows = classify_observation_lines(lines, layout, passthrough=passthrough, keep_line=False)
    rows = rows.filter(F.col("reason").isNull())
    return mask_measures(rows.select(*OBSERVATION_COLUMNS, *passthrough), layout.sentinels)


def valid_targets(lines: DataFrame, layout: TargetLayout = TARGETS, passthrough: Sequence[str] = ()) -> DataFrame:
    """Typed and masked rows of valid air-quality lines; copies of a line are still present."""
    rows = classify_target_lines(lines, layout, passthrough, keep_line=False).filter(F.col("reason").isNull())
    return mask_measures(rows.select(*TARGET_COLUMNS, *passthrough), {"aqi": list(layout.sentinels)})


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines, one per distinct ``(source_file, line_no)``, with their reason."""
    rejected = classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return rejected.dropDuplicates(LINE_KEY)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``; copies are equal in every column."""
    return df.dropDuplicates(LINE_KEY)
