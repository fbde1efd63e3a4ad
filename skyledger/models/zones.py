"""Cluster locations into climate zones with k-means."""

from __future__ import annotations

import functools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop, when

from skyledger.schema import LOCATION
from skyledger.workspace import cached, materialize, run_concurrently

FEATURES = ("dry", "dry_range", "wind")

_POINTS_PER_TASK = 500_000


def _standardize_features(monthly: DataFrame) -> DataFrame:
    """Return each location's features, plus a ``point`` array of them scaled to zero mean and unit variance."""
    features = (
        avg("dry").alias("dry"),
        (F.max("dry") - F.min("dry")).alias("dry_range"),
        avg("wind").alias("wind"),
    )
    has_dry_and_wind = col("dry").isNotNull() & col("wind").isNotNull()
    locations = materialize(
        monthly.groupBy(*LOCATION).agg(*features).filter(has_dry_and_wind)
    )
    moments = locations.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    # Round so that floating-point differences caused by summation order do not change the zones.
    scaled = [
        (
            F.round((col(name) - mean) / stddev, 8)
            if stddev and 1e-9 < stddev < float("inf")
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    return locations.withColumn("point", array(*scaled))


def _fit_best_kmeans(
    points: DataFrame, n_zones: int, n_init: int, seed: int
) -> KMeansModel:
    """Fit ``n_init`` models concurrently and return the lowest-cost one, since k-means finds only a local optimum."""
    seeds = (hash((seed, run)) for run in range(n_init))
    fits = (
        functools.partial(
            KMeans(k=n_zones, seed=run_seed, weightCol="count").fit, points
        )
        for run_seed in seeds
    )
    return min(
        run_concurrently(points.sparkSession, *fits),
        key=lambda model: model.summary.trainingCost,
    )


def _assign_zone(model: KMeansModel, points: DataFrame, n_zones: int) -> Column:
    """Return each point's predicted zone, reassigning the point farthest from its centroid to each empty zone."""
    zone = col("prediction")
    sizes = dict.fromkeys(range(n_zones), 0) | dict(
        enumerate(model.summary.clusterSizes)
    )
    centroid = lit([centroid.tolist() for centroid in model.clusterCenters()])[zone]
    squared_distance = sum(
        (col("point")[axis] - centroid[axis]) ** 2 for axis in range(len(FEATURES))
    )
    for empty_zone in [zone_id for zone_id, size in sizes.items() if not size]:
        candidates = model.transform(points).filter(
            zone.isin([zone_id for zone_id, size in sizes.items() if size > 1])
        )
        farthest = candidates.orderBy(squared_distance.desc(), "point").first()
        sizes[farthest.prediction] -= 1
        zone = when(col("point") == lit(farthest.point), empty_zone).otherwise(zone)
    return zone


def climate_zones(
    monthly: DataFrame, n_zones: int = 5, n_init: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster locations by mean temperature, seasonal range and mean wind, given monthly averages of dry and wind."""
    locations = _standardize_features(monthly)
    points = locations.groupBy("point").count()
    n_points = points.count()
    if n_points <= n_zones:
        sorted_points = lit(sorted(row.point for row in points.collect())).cast(
            "array<array<double>>"
        )
        zone = (array_position(sorted_points, col("point")) - 1).cast("int")
        return locations.select(*LOCATION, *FEATURES, zone.alias("zone"))

    # Initial centroids are sampled per partition, so a seed is reproducible only if the partitioning and row order
    # depend on the points alone.
    partitioned = points.repartition(
        n_points // _POINTS_PER_TASK + 2, "point"
    ).sortWithinPartitions("point")
    with cached(
        partitioned.withColumn("features", array_to_vector("point"))
    ) as training:
        model = _fit_best_kmeans(training, n_zones, n_init, seed)
        zone = _assign_zone(model, training, n_zones)
    predictions = model.transform(
        locations.withColumn("features", array_to_vector("point"))
    )
    return predictions.select(*LOCATION, *FEATURES, zone.alias("zone"))
