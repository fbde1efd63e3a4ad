"""Single-linkage spatial clustering of locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, unix_date

from skyledger.operators.components import with_component
from skyledger.operators.proximity import (
    micro_cluster_edges,
    with_cartesian_position,
    with_micro_cluster,
)
from skyledger.schema import LOCATION
from skyledger.workspace import materialize


def merge_location_aliases(readings: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Group locations into sites, transitively linking those that share a station or are within ``radius_km``."""
    station_locations = materialize(
        with_micro_cluster(
            with_cartesian_position(readings.select("station", *LOCATION).distinct()),
            radius_km,
        )
    )
    # Model each station as a node, so a station that moved often needs one edge per location rather than one per pair.
    station_edges = station_locations.filter(col("station") != "").select(
        col("clump").alias("a"), concat(lit("station "), F.hex("station")).alias("b")
    )
    locations = station_locations.select(*LOCATION, "clump").distinct()
    members = with_component(
        locations,
        "clump",
        micro_cluster_edges(station_locations, radius_km).unionByName(station_edges),
    )
    sites = members.groupBy("component").agg(
        F.min(struct(*LOCATION)).alias("site"), count("*").alias("site_locations")
    )
    return members.join(sites, "component").select(
        *LOCATION,
        col("site.lat").alias("site_lat"),
        col("site.lon").alias("site_lon"),
        "site_locations",
    )


def rain_systems(readings: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Cluster wet location-days that are at most ``radius_km`` and one day apart, and summarise each rain system.

    Each location-day is assigned to two time buckets: the night before and the night after. Two days share a bucket if
    and only if they are equal or consecutive, which reduces the problem to spatial clustering within each bucket.
    """
    wet_days = with_cartesian_position(
        readings.filter(col("precipitation") > 0).select(*LOCATION, "day").distinct()
    )
    wet_days = materialize(wet_days)

    def cluster_by_night(df: DataFrame, offset: int) -> DataFrame:
        return with_micro_cluster(
            df.withColumn("night", unix_date("day") + offset), radius_km, ["night"]
        )

    night_before = cluster_by_night(wet_days, 0)
    night_after = cluster_by_night(wet_days, 1)
    temporal_edges = cluster_by_night(
        night_before.withColumnRenamed("clump", "a"), 1
    ).select("a", col("clump").alias("b"))
    edges = micro_cluster_edges(
        night_before.unionByName(night_after), radius_km, ["night"]
    ).unionByName(temporal_edges)
    return (
        with_component(night_before, "clump", edges)
        .groupBy("component", *LOCATION)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("days"),
        )
        .groupBy("component")
        .agg(
            F.min(struct("first_day", *LOCATION)).alias("origin"),
            F.max("last_day").alias("last_day"),
            count("*").alias("locations"),
            F.sum("days").alias("location_days"),
        )
        .select("origin.*", "last_day", "locations", "location_days")
    )
