"""What weather is normal for a city, answered from stored daily summaries.

A summary is a quantile sketch (KLL) of one measure at one station on one day.  Sketches merge, so
the quantiles of any period and set of stations follow from them alone, and new files only
change the summaries of the days they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.operators import ingest
from sensorlag.plans import common
from sensorlag.plans.maintenance import CommitLog, file_marks, lines_not_in, new_attempt
from sensorlag.session import new_run_dir
from sensorlag.sources import tables

NORMAL_FIELDS = ["temp", "dewpt", "windSpd", "visby", "cloudHigh"]
NORMAL_QUANTILES = [0.1, 0.5, 0.9]
SKETCH_SIZE = 2000  # ranks are off by some 0.15%; up to this many values they are exact
SUMMARY_KEY = ["stationId", "day", "field"]


class DailySummaries:
    """Sketches per station, day and measure under ``root``, kept current as files arrive.

    Every update writes folders of its own and then names them in the log: ``days`` (the
    summaries it changed), ``lines`` (those it brought) and ``files`` (marks of them).
    A repeated or stopped update therefore neither counts a line twice nor loses one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log")

    def _read(self, name: str) -> DataFrame | None:
        batches = self.log.committed()
        return self.spark.read.parquet(f"{self.root}/{name}").filter(F.col("batch").isin(*batches)) if batches else None

    def update(self, lines: DataFrame) -> None:
        """Add the lines that are new to the summaries of their days."""
        batch = new_attempt(f"{len(self.log.committed()):08d}")
        write = lambda name, df: common.write_table(self.spark, df, name, f"{self.root}/{name}/batch={batch}")
        files = self._read("files")
        new = common.write_table(self.spark, lines if files is None else lines_not_in(lines, files, self._read("lines")), "new_lines")
        if new.isEmpty():
            return
        write("files", file_marks(write("lines", new.select("source_file", "line_no").distinct())))
        values = ingest.distinct_lines(ingest.valid_observations(new)).select(
            "stationId", F.to_date("ts").alias("day"), F.inline(F.array(*[F.struct(F.lit(m).alias("field"), F.col(m).cast("long").alias("value")) for m in NORMAL_FIELDS])))
        added = values.filter("value IS NOT NULL").groupBy(*SUMMARY_KEY).agg(F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"))
        stored = self.table()
        if stored is not None:
            added = common.write_table(self.spark, added, "added_summaries")
            added = added.unionByName(stored.join(added, SUMMARY_KEY, "left_semi")).groupBy(*SUMMARY_KEY).agg(
                F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        write("days", added)
        self.log.commit(batch)

    def table(self) -> DataFrame | None:
        """``(stationId, day, field, sketch)`` as the latest update of each left it; None before the first."""
        days = self._read("days")
        if days is None:
            return None
        latest = days.groupBy(*SUMMARY_KEY).agg(F.max("batch").alias("batch"))
        return days.join(latest, [*SUMMARY_KEY, "batch"], "left_semi").drop("batch")


def city_weather_normals(spark: SparkSession, data_dir: str, root: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The low, usual and high value of each weather measure per city and calendar month, all years together.

    Summaries are kept under ``root``: with the same folder, a later run reads only files that are
    new or have changed.  The table of normals is written.
    """
    summaries = DailySummaries(spark, root or new_run_dir(spark, "daily_summaries"))
    summaries.update(tables.observation_lines(spark, data_dir))
    days = summaries.table()
    if days is None:
        days = spark.createDataFrame([], "stationId string, day date, field string, sketch binary")
    merged = days.join(common.city_links(spark, data_dir), "stationId").groupBy("city", F.month("day").alias("month"), "field").agg(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    wanted = F.array(*[F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias("value")) for q in NORMAL_QUANTILES])
    normals = merged.select("city", "month", "field", F.kll_sketch_get_n_bigint("sketch").alias("n"), F.inline(wanted))
    return common.write_table(spark, normals.select("city", "month", "field", "q", "value", "n"), "city_weather_normals", out_dir)
