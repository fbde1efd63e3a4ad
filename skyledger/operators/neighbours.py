"""Comparisons between neighbouring locations, and similarity search over station-months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    dayofyear,
    flatten,
    floor,
    forall,
    get,
    hour,
    least,
    lit,
    make_date,
    median,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from skyledger.functions.expressions import bind
from skyledger.functions.sphere import distance_km
from skyledger.operators.averages import mean_temperatures
from skyledger.operators.nearest import nearest_candidates
from skyledger.operators.proximity import (
    join_nearest_candidates,
    join_within_distance,
    with_cartesian_position,
)
from skyledger.operators.skew import top_n_per_key
from skyledger.schema import LOCATION
from skyledger.workspace import materialize

# Distances are compared in whole metres, so locations up to a metre beyond the k-th neighbour can still tie with it.
_TIE_TOLERANCE_KM = 0.0011

# A series with a smaller range is constant apart from rounding error, so its correlation is undefined.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def _location_struct() -> Column:
    return struct(*LOCATION)


def _neighbour_location_struct() -> Column:
    return struct("near.lat", "near.lon")


def nearest_locations(readings: DataFrame, k: int = 3) -> DataFrame:
    """Return each location's ``k`` nearest neighbours at any distance, ranked by whole metres, then coordinate text."""
    pairs = join_nearest_candidates(
        with_cartesian_position(readings.select(*LOCATION).distinct()),
        k,
        _TIE_TOLERANCE_KM,
    )
    candidates = pairs.filter(
        _location_struct() != _neighbour_location_struct()
    ).select(
        *LOCATION,
        col("near.lat").alias("near_lat"),
        col("near.lon").alias("near_lon"),
        F.round(distance_km("position", "near.position") * 1000)
        .cast("bigint")
        .alias("distance_m"),
    )
    ranked = top_n_per_key(
        candidates, LOCATION, ["distance_m", "near_lat", "near_lon"], k
    )
    return ranked.select(*LOCATION, "rank", "near_lat", "near_lon", "distance_m")


def similar_station_months(readings: DataFrame, k: int = 5) -> DataFrame:
    """For each station-month, return the ``k`` months at other stations with the most similar diurnal profile.

    The profile is the mean temperature and wind speed in each quarter of the day. Months with an incomplete profile
    are excluded. The search is approximate: each month is compared with a few thousand nearby profiles.
    """
    mean_exprs = [
        avg(when(col("quarter") == quarter, col(name)))
        for name in ("dry", "wind")
        for quarter in range(4)
    ]
    profiles = (
        readings.withColumn("quarter", floor(hour("ts") / 6))
        .groupBy("station", "month")
        .agg(array(*mean_exprs).alias("vector"))
        .filter(forall("vector", lambda mean: mean.isNotNull()))
        .select(
            struct("station", "month").alias("item"),
            col("station").alias("owner"),
            "vector",
        )
    )
    return top_n_per_key(
        nearest_candidates(profiles, k), ["item"], ["distance", "near"], k
    ).selectExpr(
        "item.*",
        "rank",
        "near.station AS match_station",
        "near.month AS match_month",
        "distance",
    )


def _yearly_temperature_arrays(readings: DataFrame) -> DataFrame:
    """Collect daily mean temperatures into one ``means`` array per ``place`` and year, padding gaps with nulls."""

    def pad_missing_days(days: Column) -> Column:
        def pad_preceding_gap(day: Column, index: Column) -> Column:
            gap = day["number"] - coalesce(get(days, index - 1)["number"], lit(0)) - 1
            return array_append(array_repeat(lit(None).cast("double"), gap), day["dry"])

        return flatten(transform(days, pad_preceding_gap))

    sorted_days = sort_array(
        collect_list(struct(dayofyear("day").alias("number"), "dry"))
    )
    by_location_year = mean_temperatures(readings, *LOCATION, "day").groupBy(
        *LOCATION, year("day").alias("year")
    )
    return by_location_year.agg(
        bind(sorted_days, pad_missing_days).alias("means")
    ).select(_location_struct().alias("place"), "year", "means")


def _join_neighbours_by_day(
    readings: DataFrame, radius_km: float, pair_filter: Column
) -> DataFrame:
    """Return (a, b, year, index, dry_a, dry_b) per shared day for pairs within ``radius_km`` matching ``pair_filter``.

    Location pairs are computed once and joined to yearly arrays, which are exploded into days after the last shuffle.
    """
    yearly_means = materialize(_yearly_temperature_arrays(readings))
    locations = materialize(
        with_cartesian_position(yearly_means.select("place.*").distinct())
    )
    pairs = materialize(
        join_within_distance(locations, locations, radius_km)
        .filter(pair_filter)
        .select(_location_struct().alias("a"), _neighbour_location_struct().alias("b"))
    )
    means_a, means_b = (
        yearly_means.selectExpr(f"place AS {side}", "year", f"means AS dry_{side}")
        for side in "ab"
    )
    joined = pairs.join(means_b, "b").join(means_a, ["a", "year"])
    daily_pairs = joined.select(
        "a",
        "b",
        "year",
        posexplode(arrays_zip("dry_a", "dry_b")).alias("index", "means"),
    )
    both_not_null = col("dry_a").isNotNull() & col("dry_b").isNotNull()
    return daily_pairs.select("a", "b", "year", "index", "means.*").filter(
        both_not_null
    )


def neighbour_check(
    readings: DataFrame, radius_km: float = 100.0, min_neighbours: int = 2
) -> DataFrame:
    """Compare each location's daily mean temperature with that day's median of other locations within ``radius_km``.

    The median is computed in the same stage that joins a location's yearly array to those of its neighbours.
    """
    day = date_add(make_date("year", lit(1), lit(1)), "index").alias("day")
    return (
        _join_neighbours_by_day(
            readings, radius_km, _location_struct() != _neighbour_location_struct()
        )
        .groupBy("a", "year", "index", "dry_a")
        .agg(
            count("*").cast("int").alias("neighbours"),
            median("dry_b").alias("neighbour_median"),
        )
        .select("a.*", day, col("dry_a").alias("dry"), "neighbours", "neighbour_median")
        .filter(col("neighbours") >= min_neighbours)
        .withColumn("difference", col("dry") - col("neighbour_median"))
    )


def neighbour_correlation(
    readings: DataFrame, radius_km: float = 100.0, min_days: int = 5
) -> DataFrame:
    """Compute the Pearson correlation of daily mean temperatures for each pair of locations within ``radius_km``."""
    a, b = col("dry_a"), col("dry_b")
    both_vary = (
        least(F.max(a) - F.min(a), F.max(b) - F.min(b)) >= _ZERO_VARIANCE_TOLERANCE
    )
    return (
        _join_neighbours_by_day(
            readings, radius_km, _location_struct() < _neighbour_location_struct()
        )
        .groupBy(
            *(
                col(f"{side}.{name}").alias(f"{name}_{side}")
                for side in "ab"
                for name in LOCATION
            )
        )
        .agg(
            count("*").cast("int").alias("days"),
            when(
                both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
            ).alias("correlation"),
            avg(a - b).alias("mean_difference"),
        )
        .filter(col("days") >= min_days)
    )
