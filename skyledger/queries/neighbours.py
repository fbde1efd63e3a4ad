"""Queries that compare and cluster neighbouring locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import clusters, neighbours
from skyledger.queries.inputs import load_raw_readings, load_readings
from skyledger.queries.terms import READINGS_CTES, distance_sql
from skyledger.schema import DRY, PRECIPITATION, WIND

_NEIGHBOUR_DAYS = f"""{READINGS_CTES},
daily AS (SELECT lat, lon, x, y, day, avg(dry) AS dry FROM globe WHERE dry IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a, b FROM daily a JOIN daily b ON a.day = b.day WHERE {distance_sql("a", "b")} <= 100)"""


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest neighbours of each location."""
    return neighbours.nearest_locations(load_raw_readings(spark, data_dir))


NEAREST_LOCATIONS_SQL = f"""
WITH {READINGS_CTES},
places AS (SELECT DISTINCT lat, lon, x, y FROM readings WHERE on_globe),
others AS (
    SELECT a.lat, a.lon, b.lat AS near_lat, b.lon AS near_lon,
           round({distance_sql("a", "b")} * 1000)::BIGINT AS distance_m
    FROM places a JOIN places b ON [a.lat, a.lon] <> [b.lat, b.lon])
SELECT lat, lon, (row_number() OVER (PARTITION BY lat, lon ORDER BY distance_m, near_lat, near_lon))::INT AS rank,
       near_lat, near_lon, distance_m
FROM others QUALIFY rank <= 3
"""


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily temperature with the median of neighbours within 100 km to find faulty stations."""
    return neighbours.neighbour_check(load_readings(spark, data_dir, [DRY]))


NEIGHBOUR_CHECK_SQL = f"""
WITH {_NEIGHBOUR_DAYS}
SELECT a.lat, a.lon, a.day, a.dry, count(*)::INT AS neighbours, median(b.dry) AS neighbour_median,
       a.dry - neighbour_median AS difference
FROM pairs WHERE [a.lat, a.lon] <> [b.lat, b.lon] GROUP BY a HAVING count(*) >= 2
"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily temperatures for each pair of locations within 100 km."""
    return neighbours.neighbour_correlation(load_readings(spark, data_dir, [DRY]))


NEIGHBOUR_CORRELATION_SQL = f"""
WITH {_NEIGHBOUR_DAYS}
SELECT a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b, count(*)::INT AS days,
       if(least(max(a.dry) - min(a.dry), max(b.dry) - min(b.dry)) < 1e-9, NULL, corr(a.dry, b.dry)) AS correlation,
       avg(a.dry - b.dry) AS mean_difference
FROM pairs WHERE [a.lat, a.lon] < [b.lat, b.lon] GROUP BY ALL HAVING count(*) >= 5
"""


def similar_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar months at other stations for each station and month."""
    return neighbours.similar_station_months(
        load_readings(spark, data_dir, [DRY, WIND])
    )


def merge_location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to a canonical site, merging coordinate variants and station relocations."""
    return clusters.merge_location_aliases(load_raw_readings(spark, data_dir))


MERGE_LOCATION_ALIASES_SQL = f"""
WITH RECURSIVE {READINGS_CTES},
seen AS (SELECT DISTINCT station, [lat, lon] AS place, x, y FROM readings WHERE on_globe),
links AS (
    SELECT DISTINCT a.place, b.place AS other FROM seen a JOIN seen b
    ON (a.station = b.station AND a.station <> '') OR {distance_sql("a", "b")} <= 1),
reach AS (SELECT * FROM links UNION SELECT reach.place, links.other FROM reach JOIN links ON reach.other = links.place)
SELECT place[1] AS lat, place[2] AS lon, min(other)[1] AS site_lat, min(other)[2] AS site_lon,
       count(*) AS site_locations
FROM reach GROUP BY place
"""


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wet days at nearby locations into weather systems and return each system's extent and duration."""
    return clusters.rain_systems(load_readings(spark, data_dir, [PRECIPITATION]))


RAIN_SYSTEMS_SQL = f"""
WITH RECURSIVE {READINGS_CTES},
wet_days AS (
    SELECT *, row_number() OVER (ORDER BY day, lat, lon) AS id
    FROM (SELECT DISTINCT day, lat, lon, x, y FROM globe WHERE precipitation > 0)),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM wet_days a JOIN wet_days b ON b.day BETWEEN a.day - 1 AND a.day + 1
    WHERE {distance_sql("a", "b")} <= 100),
reach AS (
    SELECT id, id AS origin FROM wet_days
    UNION SELECT other, origin FROM reach JOIN links USING (id) WHERE origin < other)
SELECT min(day) AS first_day, arg_min(lat, id) AS lat, arg_min(lon, id) AS lon, max(day) AS last_day,
       count(DISTINCT [lat, lon]) AS locations, count(*) AS location_days
FROM wet_days JOIN (SELECT id, min(origin) AS system FROM reach GROUP BY id) USING (id) GROUP BY system
"""
