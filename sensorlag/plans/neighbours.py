"""Gap filling from neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor
from sensorlag.layouts import MEASURES
from sensorlag.operators import ingest
from sensorlag.operators.fill import fill_gaps
from sensorlag.plans import common, stations


def station_gap_fill_by_neighbours(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """Fill missing measures from stations within ``max_km`` in the same hour, else from the station's past.

    Only reported values fill others.  Stations are summed up per hour before they meet
    their neighbours, so the join moves one row per pair of neighbours and hour.
    """
    rows = common.write_table(spark, common.masked_observations(spark, data_dir), "observations_typed")
    near = stations.nearby_station_pairs(spark, data_dir, max_km)
    near = near.select("usaf_a", "usaf_b").unionByName(near.select(F.col("usaf_b").alias("usaf_a"), F.col("usaf_a").alias("usaf_b")))

    sums = [F.sum(m).alias(f"sum_{m}") for m in MEASURES] + [F.count(m).alias(f"n_{m}") for m in MEASURES]
    hourly = rows.groupBy("stationId", hour_floor("ts").alias("_hour")).agg(*sums)
    around = hourly.join(near, hourly["stationId"] == near["usaf_b"]).groupBy(F.col("usaf_a").alias("stationId"), "_hour").agg(*[
        F.try_divide(F.sum(f"sum_{m}"), F.sum(f"n_{m}")).cast("int").alias(f"near_{m}") for m in MEASURES])

    reported = rows.withColumns({f"own_{m}": F.col(m) for m in MEASURES})
    filled = fill_gaps(reported, ["stationId"], MEASURES, dedupe_cols=None).withColumn("_hour", hour_floor("ts"))
    best = {m: F.coalesce(f"own_{m}", f"near_{m}", m) for m in MEASURES}
    return filled.join(around, ["stationId", "_hour"], "left").withColumns(best).select(*ingest.OBSERVATION_COLUMNS)
