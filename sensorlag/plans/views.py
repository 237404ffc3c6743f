"""SQL access: the cleaned series as views, ad-hoc SQL with a default row cap, and lag
sweeps over caller-supplied SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.operators import align, correlate
from sensorlag.plans import common
from sensorlag.session import new_run_dir

DEFAULT_CAP = 1000
# The correlation query shipped with the job: every reading with every report at the same time.
SHIPPED_QUERY = (
    "select origin.ts,aqi,temp,dewpt,visby,windSpd,cloudHigh,windDir from origin, aqi "
    "where origin.ts=aqi.ts order by origin.ts"
)
# Per-lag pairing restricted to each station's own cities and to on-the-hour reports.
CITY_PAIRS_QUERY = (
    "select origin.ts, aqi, temp, dewpt, visby, windSpd, cloudHigh, windDir "
    "from origin, aqi, belongs "
    "where origin.ts = aqi.ts and belongs.stationId = origin.stationId "
    "and belongs.city = lower(aqi.cityName) and minute(origin.ts) = 0"
)
_TRAILING_LIMIT = re.compile(r"\blimit\s+\d+\s*;?\s*$", re.IGNORECASE)


def has_trailing_limit(text: str) -> bool:
    return bool(_TRAILING_LIMIT.search(text.strip()))


def capped(spark: SparkSession, text: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Run SQL, returning at most ``cap`` rows unless it ends in its own LIMIT or ``cap <= 0``.

    ``orderBy(...).limit`` is planned as a top-k, so a capped ordered query never sorts
    the whole result.
    """
    df = spark.sql(text)
    if cap <= 0 or has_trailing_limit(text):
        return df
    return df.limit(cap)


def register_views(spark: SparkSession, observations: DataFrame, targets: DataFrame,
                   origin: str = "origin", aqi: str = "aqi") -> None:
    """Publish the cleaned series under SQL names (source line columns left out)."""
    observations.drop("source_file", "line_no").createOrReplaceTempView(origin)
    targets.drop("source_file", "line_no").createOrReplaceTempView(aqi)


def _written_series(spark: SparkSession, data_dir: str, cleaned_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Both cleaned series as stored tables, so that many queries over them parse nothing."""
    obs, tgt = common.cleaned_observations(spark, data_dir, cleaned_dir), common.cleaned_targets(spark, data_dir, cleaned_dir)
    if cleaned_dir:
        return obs, tgt
    return common.write_table(spark, obs, "observations"), common.write_table(spark, tgt, "targets")


def capped_sql(spark: SparkSession, data_dir: str, text: str = SHIPPED_QUERY, cap: int = DEFAULT_CAP,
               cleaned_dir: str | None = None) -> DataFrame:
    """Register ``origin`` and ``aqi`` over the cleaned series and run capped SQL.

    With ``cleaned_dir`` they come from a folder that ``cleaning.ingest_series`` filled.
    """
    register_views(spark, *_written_series(spark, data_dir, cleaned_dir))
    return capped(spark, text, cap)


def _temporary_view(spark: SparkSession, name: str) -> DataFrame | None:
    """What the temporary view of this name shows; None if there is none, be there a table or not."""
    try:
        return spark.table(name) if spark.catalog.getTable(name).isTemporary else None
    except AnalysisException:
        return None


@contextmanager
def restored_views(spark: SparkSession, names: Sequence[str]):
    """Put the named temporary views back as they were when the block ends.

    A permanent table of the same name is hidden meanwhile and visible again afterwards.
    """
    saved = {name: _temporary_view(spark, name) for name in names}
    try:
        yield
    finally:
        for name, df in saved.items():
            if df is None:
                spark.catalog.dropTempView(name)
            else:
                df.createOrReplaceTempView(name)


WORST_DAYS_QUERY = "select cityName, cast(ts as date) as day, max(aqi) as worst from aqi group by cityName, cast(ts as date) LIMIT 5000"
CALM_HAZE_QUERY = (
    "select cityName, count(*) as pairs from origin, aqi, belongs where origin.ts = aqi.ts "
    "and belongs.stationId = origin.stationId and belongs.city = lower(cityName) and windSpd < 2 and aqi > 100 group by cityName"
)


def sql_batch(spark: SparkSession, data_dir: str, texts: Mapping[str, str], cap: int = DEFAULT_CAP,
              out_dir: str | None = None, cleaned_dir: str | None = None) -> DataFrame:
    """Run named SQL texts over series cleaned once, and save each result as table ``<out_dir>/<name>``.

    The views are ``origin``, ``aqi`` and ``belongs`` (stationId, city); ``cap`` applies to each text as in
    :func:`capped`.  Returns one row per text: ``name, result_rows, result_columns, failed``.  A
    text that Spark refuses, or that fails on the data, has ``failed`` set, and the others still run.
    """
    out, found = out_dir or new_run_dir(spark, "sql_batch"), []
    obs, tgt = _written_series(spark, data_dir, cleaned_dir)
    links = common.write_table(spark, common.city_links(spark, data_dir).select("stationId", "city"), "links")
    with restored_views(spark, ["origin", "aqi", "belongs"]):
        register_views(spark, obs, tgt)
        links.createOrReplaceTempView("belongs")
        for name, text in texts.items():
            try:
                saved = common.write_table(spark, capped(spark, text, cap), name, f"{out}/{name}")
                found.append((name, saved.count(), saved.columns, False))
            except PySparkException:
                found.append((name, None, None, True))
    return spark.createDataFrame(found, "name string, result_rows bigint, result_columns array<string>, failed boolean")


def weather_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch of everyday questions: each city's worst days, haze in calm air, and all reports.

    Its last text asks for a measure that stations don't report; the batch notes that and goes on.
    """
    return sql_batch(spark, data_dir, {
        "worst_days": WORST_DAYS_QUERY, "calm_haze": CALM_HAZE_QUERY,
        "reports": "select stationId, ts, temp from origin", "typo": "select humidity from origin"})


def rows_per_lag(spark: SparkSession, observations: DataFrame, targets: DataFrame, links: DataFrame,
                 text: str, offsets: Sequence[int]) -> DataFrame:
    """The rows of ``text``, run once per lag with ``origin`` shifted by that many hours, with their ``offset_hours``.

    Each lag's query is analysed while its views are in place; they are restored afterwards.
    """
    parts = []
    with restored_views(spark, ["origin", "aqi", "belongs"]):
        targets.createOrReplaceTempView("aqi")
        links.select("stationId", "city").createOrReplaceTempView("belongs")
        for k in offsets:
            align.shift_hours(observations, k).createOrReplaceTempView("origin")
            parts.append(spark.sql(text).withColumn("offset_hours", F.lit(int(k))))
    return reduce(DataFrame.unionByName, parts)


def lag_sweep_custom_sql(spark: SparkSession, data_dir: str, text: str = CITY_PAIRS_QUERY,
                         offsets: Sequence[int] = range(-3, 4)) -> DataFrame:
    """Lag sweep where each lag's joined rows come from caller SQL over the views."""
    obs, tgt = _written_series(spark, data_dir, None)
    rows = rows_per_lag(spark, obs, tgt, common.city_links(spark, data_dir), text, offsets)
    return correlate.target_correlations(rows).select(*correlate.CORRELATION_COLUMNS)


COMPUTED_FIELDS_QUERY = (
    "select origin.ts, aqi, visby, cloudHigh, cast(temp as double) - dewpt as spread, "
    "case when windSpd > 0 then windDir end as blownFrom from origin, aqi, belongs where origin.ts = aqi.ts "
    "and belongs.stationId = origin.stationId and belongs.city = lower(cityName)"
)


def sql_chosen_target_sweep(spark: SparkSession, data_dir: str, target: str = "visby",
                            fields: Sequence[str] = ("aqi", "spread", "blownFrom", "humidity"), text: str = COMPUTED_FIELDS_QUERY,
                            offsets: Sequence[int] = range(-3, 4), cleaned_dir: str | None = None) -> DataFrame:
    """Lag correlations of ``target`` with the named ``fields``, over whatever columns the SQL text returns.

    Columns that are not named are listed with ``flag`` 1 and no coefficient; named fields that the
    result lacks are left out; without the target there is an error.
    """
    obs, tgt = _written_series(spark, data_dir, cleaned_dir)
    rows = rows_per_lag(spark, obs, tgt, common.city_links(spark, data_dir), text, offsets)
    return correlate.chosen_correlations(rows, target, fields)
