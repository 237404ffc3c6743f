"""Station catalogue, report-count inventory, station-city links and neighbour pairs.

Catalogue and count files are fixed-width text listed per city and distance ring:
``stations/<city>/<city>-<ring>/<digits>stn.txt`` (and ``...inv.txt``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlag.functions import fields as fx
from sensorlag.functions.stats import great_circle_km
from sensorlag.layouts import (
    CATALOGUE_COLUMNS,
    CATALOGUE_HEADER_LINES,
    ELEVATION_MISSING,
    INVENTORY_COLUMNS,
    INVENTORY_COUNT_WIDTH,
    INVENTORY_FIRST_COUNT_COLUMN,
    PLACE_LATITUDE,
    PLACE_LONGITUDE,
    PLACE_NAME,
)

# stations/<city>/<city>-<ring>/<file>: the ring folder repeats the city name.
_LISTING_PATH = r"(?:^|/)stations/([^/]+)/\1-([^/]+)/[^/]+$"
_CITY_FOLDER = r"(?:^|/)stations/([^/]+)/"


def _decimal(text) -> F.Column:
    return F.when(text.rlike(fx.DECIMAL_PATTERN), text.try_cast("double"))


def listing_city(path_col: str = "source_file") -> F.Column:
    """The city folder a listing file lives under (NULL if not under ``stations/<city>/``)."""
    v = F.regexp_extract(F.col(path_col), _CITY_FOLDER, 1)
    return F.when(v != "", v)


def listing_ring(path_col: str = "source_file") -> F.Column:
    v = F.regexp_extract(F.col(path_col), _LISTING_PATH, 2)
    return F.when(v != "", v)


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """One row per non-blank catalogue line after the header lines of each file."""
    body = lines.filter(
        (F.col("line_no") > CATALOGUE_HEADER_LINES) & (F.length(F.trim(F.col("line"))) > 0)
    )
    cols = {name: fx.fixed_width("line", *pos) for name, pos in CATALOGUE_COLUMNS.items()}
    for name in ("latitude", "longitude", "elevation"):
        cols[name] = _decimal(cols[name])
    elevation = F.when(cols["elevation"] != F.lit(ELEVATION_MISSING), cols["elevation"])
    cols["elevation"] = elevation
    full_city = F.regexp_extract(F.col("source_file"), _LISTING_PATH, 1)
    return body.select(
        "source_file", "line_no",
        *[cols[n].alias(n) for n in CATALOGUE_COLUMNS],
        F.when(full_city != "", full_city).alias("city"),
        listing_ring().alias("ring"),
    )


def parse_inventory(lines: DataFrame) -> DataFrame:
    """Claimed report counts: one row per station-year line and month (twelve per line)."""
    year_text = F.substring(F.col("line"), *INVENTORY_COLUMNS["year"])
    body = lines.filter(fx.all_digits(year_text, 4))
    counts = F.array(*[
        F.trim(F.substring(F.col("line"), INVENTORY_FIRST_COUNT_COLUMN + INVENTORY_COUNT_WIDTH * m,
                           INVENTORY_COUNT_WIDTH))
        for m in range(12)
    ])
    full_city = F.regexp_extract(F.col("source_file"), _LISTING_PATH, 1)
    return body.select(
        "source_file", "line_no",
        fx.fixed_width("line", *INVENTORY_COLUMNS["usaf"]).alias("usaf"),
        fx.fixed_width("line", *INVENTORY_COLUMNS["wban"]).alias("wban"),
        year_text.cast("int").alias("year"),
        F.posexplode(counts).alias("pos", "count_text"),
        F.when(full_city != "", full_city).alias("city"),
        listing_ring().alias("ring"),
    ).select(
        "source_file", "line_no", "usaf", "wban", "year",
        (F.col("pos") + 1).cast("int").alias("month"),
        F.col("count_text").try_cast("bigint").alias("reported"),
        "city", "ring",
    )


def station_memberships(lines: DataFrame) -> DataFrame:
    """``(stationId, city, ring)`` for every station listing; several listings count once.

    ``city`` is the listing's city folder; ``ring`` is NULL when the path names none.
    """
    body = lines.filter(F.col("line_no") > CATALOGUE_HEADER_LINES)
    usaf = fx.fixed_width("line", *CATALOGUE_COLUMNS["usaf"])
    return (
        body.select(usaf.alias("stationId"), listing_city().alias("city"), listing_ring().alias("ring"))
        .filter(F.col("stationId").isNotNull() & F.col("city").isNotNull())
        .distinct()
    )


def station_city(lines: DataFrame) -> DataFrame:
    """``(stationId, city)``: which stations feed which city (lower-case folder name)."""
    return station_memberships(lines).select("stationId", "city").distinct()


def station_city_links(catalogue: DataFrame) -> DataFrame:
    """Per station and city: the distinct rings it is listed under and its listing count."""
    return (
        catalogue.filter(F.col("city").isNotNull())
        .groupBy("usaf", "city")
        .agg(F.sort_array(F.collect_set("ring")).alias("rings"), F.count(F.lit(1)).alias("listings"))
    )


def first_listing(catalogue: DataFrame) -> DataFrame:
    """One catalogue row per usaf with coordinates: the one with the smallest (source_file, line_no)."""
    located = catalogue.filter(
        F.col("usaf").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    best = located.groupBy("usaf").agg(
        F.min(F.struct("source_file", "line_no", "latitude", "longitude")).alias("s")
    )
    return best.select("usaf", F.col("s.latitude").alias("latitude"), F.col("s.longitude").alias("longitude"))


def parse_cities(lines: DataFrame) -> DataFrame:
    """``(city, city_lat, city_lon)`` from a place list; the name trimmed and in lower case.

    Of several lines of a city the one with the smallest (source_file, line_no) counts.
    """
    parts = F.split("line", ",")
    first = lines.groupBy(F.lower(F.trim(F.get(parts, PLACE_NAME))).alias("city")).agg(F.min(F.struct(
        "source_file", "line_no", _decimal(F.trim(F.get(parts, PLACE_LATITUDE))).alias("lat"),
        _decimal(F.trim(F.get(parts, PLACE_LONGITUDE))).alias("lon"))).alias("_first"))
    return first.select("city", F.col("_first.lat").alias("city_lat"), F.col("_first.lon").alias("city_lon"))


def _unit_cell(df: DataFrame, cell_km: float, radius_km: float) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    xyz = {
        "_x": F.lit(radius_km) * F.cos(lat) * F.cos(lon),
        "_y": F.lit(radius_km) * F.cos(lat) * F.sin(lon),
        "_z": F.lit(radius_km) * F.sin(lat),
    }
    df = df.withColumns(xyz)
    return df.withColumns({f"_c{a}": F.floor(F.col(f"_{a}") / cell_km) for a in "xyz"})


def pairs_within(points: DataFrame, max_km: float = 100.0, radius_km: float = 6371.0,
                 id_col: str = "usaf") -> DataFrame:
    """Unordered pairs of points at most ``max_km`` apart on the sphere.

    Points go into cubes of a 3-D grid whose side is at least the straight-line
    distance ``max_km`` of arc can span, so partners lie in the same or an adjacent
    cube.  One side is replicated into its 27 neighbour cubes and equi-joined on the
    cube; candidates are then checked by great-circle distance.  Work grows with the
    number of close pairs, not with the square of the number of points.
    """
    cell = max_km  # an arc of max_km never spans a chord longer than max_km
    cells = _unit_cell(points.select(id_col, "latitude", "longitude"), cell, radius_km)
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    probe = (
        cells.select(
            F.col(id_col).alias("a_id"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"),
            "_cx", "_cy", "_cz",
        )
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select("a_id", "a_lat", "a_lon",
                (F.col("_cx") + F.col("_dx")).alias("_cx"),
                (F.col("_cy") + F.col("_dy")).alias("_cy"),
                (F.col("_cz") + F.col("_dz")).alias("_cz"))
    )
    build = cells.select(
        F.col(id_col).alias("b_id"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"),
        "_cx", "_cy", "_cz",
    )
    cand = probe.join(build, on=["_cx", "_cy", "_cz"]).filter(F.col("a_id") < F.col("b_id"))
    dist = great_circle_km("a_lat", "a_lon", "b_lat", "b_lon", radius_km)
    return (
        cand.withColumn("distance_km", dist)
        .filter(F.col("distance_km") <= max_km)
        .select(F.col("a_id").alias(f"{id_col}_a"), F.col("b_id").alias(f"{id_col}_b"), "distance_km")
    )
