"""Jobs over the station catalogue and the providers' report counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor
from sensorlag.functions.stats import great_circle_km
from sensorlag.layouts import JOINED_ORDER
from sensorlag.operators import stations
from sensorlag.plans import common
from sensorlag.sources import tables


def station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines parsed into stations with coordinates, city and ring."""
    return stations.parse_catalogue(tables.station_lines(spark, data_dir))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed report counts per station line and month."""
    return stations.parse_inventory(tables.inventory_lines(spark, data_dir))


def station_city_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and city: the rings it is listed in and how many listings."""
    return stations.station_city_links(station_catalogue(spark, data_dir))


def nearby_station_pairs(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """Pairs of catalogued stations at most ``max_km`` apart."""
    return stations.pairs_within(stations.first_listing(station_catalogue(spark, data_dir)), max_km)


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed monthly counts beside the observation rows actually delivered.

    Observations are counted per (station, year, month) before the join, so the join
    sees one row per station-month on each side.
    """
    claims = (
        station_inventory(spark, data_dir)
        .groupBy("usaf", "year", "month").agg(F.max("reported").alias("claimed"))
    )
    observed = (
        common.masked_observations(spark, data_dir)
        .groupBy(F.col("stationId").alias("usaf"), F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("observed"))
    )
    joined = claims.join(observed, on=["usaf", "year", "month"], how="left")
    observed_col = F.coalesce(F.col("observed"), F.lit(0)).cast("long")
    return joined.select(
        "usaf", F.col("year").cast("int"), F.col("month").cast("int"), F.col("claimed").cast("long"),
        observed_col.alias("observed"), (observed_col - F.col("claimed")).cast("long").alias("diff"),
    )


RINGS = ["100km", "300km", "600km", "1000km", "ocean"]


def city_centres(catalogue: DataFrame) -> DataFrame:
    """Estimated city location: the spherical centroid of the stations in its innermost ring.

    The catalogue has no city coordinates; stations of a ring surround the city, so their
    mean unit vector is an estimate, the better the smaller the ring.  Every city takes the
    innermost ring that has a station with coordinates.
    """
    located = catalogue.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    place = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in RINGS]), F.col("ring")), F.lit(0))
    located = located.withColumn("_ring", F.when(place > 0, place).otherwise(len(RINGS) + 1))
    innermost = located.groupBy("city").agg(F.min("_ring").alias("_ring"))
    pts = located.join(innermost, ["city", "_ring"])
    lat, lon = F.radians("latitude"), F.radians("longitude")
    agg = pts.groupBy("city").agg(
        F.avg(F.cos(lat) * F.cos(lon)).alias("x"), F.avg(F.cos(lat) * F.sin(lon)).alias("y"),
        F.avg(F.sin(lat)).alias("z"),
    )
    return agg.select(
        "city",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("city_lat"),
        F.degrees(F.atan2("y", "x")).alias("city_lon"),
    )


def city_distance_features(spark: SparkSession, data_dir: str, scale_km: float = 100.0) -> DataFrame:
    """Hourly city weather weighted by each station's distance to the city.

    Each station's hourly means get weight ``1 / (1 + d / scale_km)`` where ``d`` is its
    great-circle distance to the city centre; the result sits beside the hour's mean
    reading, one row per city-hour with both.  Stations without coordinates are left out.
    """
    catalogue = station_catalogue(spark, data_dir)
    centres = city_centres(catalogue)
    located = stations.first_listing(catalogue)
    links = common.city_links(spark, data_dir)
    weights = (
        links.join(located.withColumnRenamed("usaf", "stationId"), on="stationId")
        .join(centres, on="city")
        .withColumn("distance_km", great_circle_km("latitude", "longitude", "city_lat", "city_lon"))
        .select("stationId", "city", "distance_km",
                (F.lit(1.0) / (F.lit(1.0) + F.col("distance_km") / F.lit(scale_km))).alias("w"))
    )
    hourly = (
        common.cleaned_observations(spark, data_dir)
        .withColumn("hour", hour_floor("ts"))
        .groupBy("stationId", "hour").agg(*[F.avg(m).alias(m) for m in JOINED_ORDER])
    )
    weighted = (
        hourly.join(weights, on="stationId")
        .groupBy("city", "hour")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.avg("distance_km").alias("mean_distance_km"),
            *[(F.sum(F.col(m) * F.col("w")) / F.sum("w")).alias(m) for m in JOINED_ORDER],
        )
    )
    readings = (
        common.cleaned_targets(spark, data_dir)
        .groupBy("cityName", F.lower("cityName").alias("city"), F.col("ts").alias("hour"))
        .agg(F.avg("aqi").alias("aqi"))
    )
    return readings.join(weighted, on=["city", "hour"]).select(
        "cityName", "hour", "stations", "mean_distance_km", "aqi", *JOINED_ORDER
    )
