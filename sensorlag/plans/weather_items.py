"""Jobs on humidity and precipitation, which observations do not report themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlag.functions.fields import hour_floor
from sensorlag.functions.stats import great_circle_km
from sensorlag.layouts import MEASURES
from sensorlag.operators import correlate, model, stations
from sensorlag.operators.fill import fill_gaps
from sensorlag.operators.ingest import quarantine
from sensorlag.operators.precipitation import classify_precipitation_lines, hourly_precipitation
from sensorlag.plans import common, features, modeling
from sensorlag.sources import tables

ITEMS = ["humidity", "precipitation"]
PLANNED_FEATURES = ["distance_km", "temp", "humidity", "windSpd", "windDir", "precipitation"]
PLAUSIBLE_DEGREES = 100


def ingest_precipitation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly precipitation per station (written); rejected lines go to a table of their own."""
    classified = common.write_table(
        spark, classify_precipitation_lines(tables.precipitation_lines(spark, data_dir)), "precipitation_typed")
    common.write_table(spark, quarantine(classified), "precipitation_quarantine")
    return common.write_table(spark, hourly_precipitation(classified.filter("reason IS NULL")), "precipitation", out_dir)


def humidity(temp: str = "temp", dewpt: str = "dewpt") -> F.Column:
    """Relative humidity in percent; NULL unless both temperatures are plausible."""
    def exponent(t: F.Column) -> F.Column:
        return features.MAGNUS_A * t / (features.MAGNUS_B + t)

    t, d = F.col(temp).cast("double"), F.col(dewpt).cast("double")
    plausible = F.abs(t).between(0, PLAUSIBLE_DEGREES) & F.abs(d).between(0, PLAUSIBLE_DEGREES)
    return F.when(plausible, 100 * F.exp(exponent(d) - exponent(t)))


def with_items(rows: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rows of observations with ``humidity`` and the ``precipitation`` of the last full hour before ``ts``."""
    rain = hourly.select("stationId", F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("_hour"), F.col("mm").alias("precipitation"))
    rows = rows.withColumns({"humidity": humidity(), "_hour": hour_floor("ts")})
    # Hourly values take little room in files and much in memory, so their size on disk must not get them broadcast.
    return rows.join(rain.hint("merge"), ["stationId", "_hour"], "left").drop("_hour")


def humidity_precipitation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned observations with relative humidity, the last full hour's precipitation and sea-level pressure.

    Humidity follows from the filled temperature and dew point.  Precipitation is NULL where the
    station reported none for that hour.
    """
    typed = common.write_table(spark, features.with_pressure(tables.observation_lines(spark, data_dir)), "observations_typed")
    rows = with_items(fill_gaps(typed, ["stationId"], MEASURES), ingest_precipitation(spark, data_dir))
    return rows.select("source_file", "line_no", "stationId", "ts", "temp", "dewpt", features.relative_humidity().alias("rel_humidity"),
                       "precipitation", "pressure_hpa")


def humidity_rain_lag_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag sweep of humidity and precipitation: how strongly each tracks air quality at every lag.

    Every observation gives one row per item it has, and one that only counts pairs, so
    both items and the lags without any value come out of a single sweep.
    """
    obs = with_items(common.cleaned_observations(spark, data_dir), ingest_precipitation(spark, data_dir))
    entries = [F.struct(F.lit("pairs").alias("item"), F.lit(0.0).alias("value"))]
    entries += [F.struct(F.lit(i).alias("item"), F.col(i).alias("value")) for i in ITEMS]
    values = obs.select("stationId", "ts", F.inline(F.array(*entries))).filter("value IS NOT NULL")
    sweep = common.write_table(spark, correlate.lagged_correlations(
        values, common.cleaned_targets(spark, data_dir), common.city_links(spark, data_dir), common.SWEEP_OFFSETS,
        fields=["value"], obs_group=["item"], report_time=False), "item_sweep")
    lags = sweep.filter("item = 'pairs'").select("offset_hours", F.explode(F.array(*[F.lit(i) for i in ITEMS])).alias("item"))
    return lags.join(sweep, ["offset_hours", "item"], "left").select(
        F.col("offset_hours").cast("int"), F.col("item").alias("y"), "cr", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def planned_items_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the forest on station distance, temperature, humidity, wind and precipitation.

    Pairs lacking any of them (a station or city without a place, an hour without a
    report) are left out of training and testing.
    """
    located = stations.first_listing(stations.parse_catalogue(tables.station_lines(spark, data_dir)))
    cities = stations.parse_cities(tables.city_lines(spark, data_dir))
    pairs = with_items(common.pairs(spark, data_dir), ingest_precipitation(spark, data_dir))
    placed = pairs.withColumn("city", F.lower(F.trim("cityName"))).join(cities, "city").join(
        located.withColumnRenamed("usaf", "stationId"), "stationId")
    placed = placed.withColumn("distance_km", great_circle_km("latitude", "longitude", "city_lat", "city_lon"))
    split = modeling.split_features(spark, model.feature_table(placed, PLANNED_FEATURES).dropna(subset=PLANNED_FEATURES))
    fitted, _ = modeling.fit_forest(spark, split, PLANNED_FEATURES)
    return model.evaluate(fitted, split.filter("is_train"), split.filter("NOT is_train"))
