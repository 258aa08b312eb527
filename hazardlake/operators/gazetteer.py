"""Place lookups against a gazetteer table: coordinates for missing points, ISO3 countries, distances.

The gazetteer replaces a per-row network geocoder. It is first reduced to one row per normalised name
(highest importance, then smallest latitude, then longitude), so the join key is unique on the lookup
side; the report side is never shuffled when the reduced gazetteer is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.geo import haversine_m
from hazardlake.functions.loss import strip_space
from hazardlake.tables import bounded_broadcast

# Built-in ISO2 -> ISO3 pairs used when no code table is supplied.
DEFAULT_COUNTRY_CODES = [
    ("US", "USA"), ("IN", "IND"), ("CN", "CHN"), ("JP", "JPN"),
    ("GB", "GBR"), ("FR", "FRA"), ("DE", "DEU"), ("IT", "ITA"),
    ("BR", "BRA"), ("MX", "MEX"), ("CA", "CAN"), ("AU", "AUS"),
    ("ID", "IDN"), ("PK", "PAK"), ("BD", "BGD"), ("NP", "NPL"),
]


def default_country_codes(spark) -> DataFrame:
    """The built-in code table (16 countries), for deployments without a full ISO code table."""
    return spark.createDataFrame(DEFAULT_COUNTRY_CODES, "country_iso2 STRING, country_iso3 STRING")


def place_key(text: Column) -> Column:
    """Lookup name: the text up to its first ',' or '(', trimmed of white space and lower-cased."""
    return F.lower(strip_space(F.regexp_extract(text, r"^([^,(]*)", 1)))


def best_places(gazetteer: DataFrame) -> DataFrame:
    """One row per non-empty normalised name: place_key, g_latitude, g_longitude, g_country_iso2."""
    best = F.min_by(F.struct("latitude", "longitude", "country_iso2"),
                    F.struct((-F.col("importance")).alias("i"), "latitude", "longitude"))
    return (gazetteer
            .select(place_key(F.col("name")).alias("place_key"), "latitude", "longitude", "country_iso2",
                    "importance")
            .where(F.col("place_key") != "")
            .groupBy("place_key").agg(best.alias("hit"))
            .select("place_key", F.col("hit.latitude").alias("g_latitude"),
                    F.col("hit.longitude").alias("g_longitude"), F.col("hit.country_iso2").alias("g_country_iso2")))


def attach_place(reports: DataFrame, gazetteer: DataFrame, text_col: str = "location_text") -> DataFrame:
    """Left join each report to its gazetteer hit (g_latitude, g_longitude, g_country_iso2, null on a miss)."""
    places = bounded_broadcast(best_places(gazetteer))
    keyed = reports.withColumn("place_key", place_key(F.col(text_col)))
    return keyed.join(places, "place_key", "left").drop("place_key")


def fill_coordinates(df: DataFrame, zero_is_missing: bool = False) -> DataFrame:
    """Replace both coordinates by the hit's when either is missing and there is a hit.

    Only null is missing unless ``zero_is_missing`` also treats 0.0 as missing. Adds ``geocoded``.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    if zero_is_missing:
        missing = missing | (lat == 0) | (lon == 0)
    use_hit = missing & F.col("g_latitude").isNotNull()
    # One projection, so both coordinates are decided on the original values.
    return df.withColumns({"geocoded": use_hit,
                           "latitude": F.when(use_hit, F.col("g_latitude")).otherwise(lat),
                           "longitude": F.when(use_hit, F.col("g_longitude")).otherwise(lon)})


def attach_country(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """country_iso3 from the hit's upper-cased ISO2 code through the code table."""
    codes = bounded_broadcast(country_codes.select(F.col("country_iso2").alias("cc_iso2"),
                                                   F.col("country_iso3").alias("country_iso3")))
    return (df.withColumn("cc_iso2", F.upper(F.col("g_country_iso2")))
            .join(codes, "cc_iso2", "left").drop("cc_iso2"))


def geocode(reports: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """staging_id, latitude, longitude, geocoded for every report."""
    hit = attach_place(reports.select("staging_id", "location_text", "latitude", "longitude"), gazetteer)
    return fill_coordinates(hit).select("staging_id", "latitude", "longitude", "geocoded")


def resolve_country(reports: DataFrame, gazetteer: DataFrame, country_codes: DataFrame) -> DataFrame:
    """staging_id, country_iso3 from the location text alone."""
    hit = attach_place(reports.select("staging_id", "location_text"), gazetteer)
    return attach_country(hit, country_codes).select("staging_id", "country_iso3")


def place_distance(reports: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distance from each report's own point to its gazetteer hit (reports with both coordinates)."""
    given = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    hit = attach_place(given.select("staging_id", "location_text", "latitude", "longitude"), gazetteer)
    return (hit.where(F.col("g_latitude").isNotNull())
            .select("staging_id", haversine_m(F.col("latitude"), F.col("longitude"),
                                              F.col("g_latitude"), F.col("g_longitude")).alias("distance_m")))
