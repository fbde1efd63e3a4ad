"""Monthly temperature maps with per-cell uncertainty, using ordinary kriging with a fitted lapse rate.

Locations are first averaged over fixed-width cubes, called *sites*. The number of sites within any radius is bounded,
which limits both the number of training pairs and the size of each kriging system regardless of network density.
Every location still contributes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    hypot,
    lit,
    pandas_udf,
    when,
)

from skyledger.functions.cells import number
from skyledger.functions.sphere import AXES, distance_km, to_cartesian
from skyledger.operators.proximity import (
    grid_cell_centre,
    join_within_distance,
    explode_nearby_grid_cells,
    with_cartesian_position,
    with_micro_cluster,
)
from skyledger.operators.quality import valid_temperature_or_null
from skyledger.operators.skew import repartition_by_keys
from skyledger.schema import LOCATION
from skyledger.workspace import materialize

# The standard-atmosphere lapse rate, in °F per metre, and the range of plausible station elevations. The data
# outweigh the standard rate once the sum of squared elevation differences reaches _LAPSE_PRIOR.
STANDARD_LAPSE_RATE = -0.0117
VALID_ELEVATION_RANGE = (-450, 9000)
_LAPSE_PRIOR = 1e6

_DISTANCE_BINS = 12
_ENTRIES_PER_BATCH = 2_000_000

# Number of columns in the global ground elevation grid. Cells are numbered from the south-west corner.
_GROUND_COLUMNS = 720


class Variogram(NamedTuple):
    """Exponential variogram of temperature, in °F²."""

    nugget: float = 1.0
    sill: float = 25.0
    range_km: float = 500.0

    def covariance(self, km: np.ndarray) -> np.ndarray:
        """Return the covariance of the true temperatures at two points ``km`` apart."""
        return self.sill * np.exp(-km / self.range_km)


class SpatialModel(NamedTuple):
    """A lapse rate (``lapse``, in °F per metre) and variograms with and without elevation correction.

    ``at_sea_level`` models the variation left after correcting for elevation. ``at_stations`` models the measured
    temperatures, so it also includes lapse² times the variation in station elevation.
    """

    lapse: float
    at_stations: Variogram
    at_sea_level: Variogram


def monthly_sites(readings: DataFrame, site_km: float = 60.0) -> DataFrame:
    """Aggregate readings by month and site into clump, x, y, position, locations, elevation and dry.

    Requires dry and the raw ELEVATION column. A site's elevation is null if none of its stations reports a valid one.
    """
    elevation = number("ELEVATION")
    valid_dry = valid_temperature_or_null("dry")
    locations = (
        readings.groupBy(*LOCATION, "month", "ELEVATION")
        .agg(F.sum(valid_dry).alias("total"), count(valid_dry).alias("numbers"))
        .where(col("numbers") > 0)
        .groupBy(*LOCATION, "month")
        .agg(
            (F.sum("total") / F.sum("numbers")).alias("dry"),
            avg(when(elevation.between(*VALID_ELEVATION_RANGE), elevation)).alias(
                "elevation"
            ),
        )
    )
    x, y, z = (avg(col("position")[axis]) for axis in AXES)
    sites = (
        with_micro_cluster(with_cartesian_position(locations), site_km)
        .groupBy("month", "clump")
        .agg(
            F.degrees(atan2(y, x)).alias("x"),
            F.degrees(atan2(z, hypot(x, y))).alias("y"),
            count("*").alias("locations"),
            avg("elevation").alias("elevation"),
            avg("dry").alias("dry"),
        )
    )
    return sites.withColumn("position", to_cartesian("y", "x"))


def _fit_variogram(
    n_pairs: np.ndarray, distance: np.ndarray, sum_squares: np.ndarray, km: float
) -> Variogram:
    """Fit a variogram by weighted least squares from each distance bin's pair count and sum of squared differences."""
    if not n_pairs.any():
        return Variogram()
    semivariance = sum_squares / (2 * np.maximum(n_pairs, 1))
    weight = np.sqrt(n_pairs)
    min_variance = max(0.01, 0.01 * semivariance.mean())

    def fit(range_km: float) -> tuple[float, Variogram]:
        design = np.column_stack(
            [np.ones_like(distance), 1 - np.exp(-distance / range_km)]
        )
        params = np.maximum(
            np.linalg.lstsq(design * weight[:, None], semivariance * weight)[0],
            min_variance,
        )
        return n_pairs @ (design @ params - semivariance) ** 2, Variogram(
            *map(float, (*params, range_km))
        )

    return min(map(fit, np.geomspace(km / 20, km * 4, 16)))[1]


def fit_spatial_model(sites: DataFrame, km: float) -> SpatialModel:
    """Fit the lapse rate and the variograms to the differences between same-month sites at most ``km`` apart.

    Spark aggregates the differences to a few sums per distance bin, and the variograms are fitted to those dozen rows
    on the driver. Sites with unknown elevation contribute only to the variogram of the measured temperatures.
    """
    pair_distance = distance_km("position", "near.position")
    temp_diff = col("dry") - col("near.dry")
    elev_diff = col("elevation") - col("near.elevation")
    all_pair_aggs = count("*"), avg(pair_distance), F.sum(temp_diff * temp_diff)
    products = (
        when(elev_diff.isNotNull(), temp_diff * temp_diff),
        temp_diff * elev_diff,
        elev_diff * elev_diff,
    )
    bins = (
        join_within_distance(sites, sites, km, on=["month"])
        .where(col("clump") < col("near.clump"))
        .groupBy(floor(pair_distance * _DISTANCE_BINS / km).alias("bin"))
        .agg(*all_pair_aggs, count(elev_diff), *map(F.sum, products))
        .collect()
    )
    bin_stats = np.nan_to_num(np.array(sorted(bins), dtype=float).reshape(-1, 8))
    (
        _,
        n_pairs,
        distance,
        sum_squares,
        n_elev_pairs,
        sum_temp_sq,
        sum_cross,
        sum_elev_sq,
    ) = bin_stats.T
    lapse = float(
        (sum_cross.sum() + STANDARD_LAPSE_RATE * _LAPSE_PRIOR)
        / (sum_elev_sq.sum() + _LAPSE_PRIOR)
    )
    sum_residual_sq = sum_temp_sq - 2 * lapse * sum_cross + lapse**2 * sum_elev_sq
    at_stations = _fit_variogram(n_pairs, distance, sum_squares, km)
    return SpatialModel(
        lapse, at_stations, _fit_variogram(n_elev_pairs, distance, sum_residual_sq, km)
    )


def _solve_kriging_system(
    variogram: Variogram,
    offsets: np.ndarray,
    n_locations: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return the estimate and standard error for targets with equal site counts. NaN values get zero weight."""
    (n_targets, n_sites), known = values.shape, ~np.isnan(values)
    diagonal = np.arange(n_sites)
    distances = np.linalg.norm(offsets[:, :, None] - offsets[:, None], axis=-1)
    system = np.zeros((n_targets, n_sites + 1, n_sites + 1))
    system[:, :n_sites, :n_sites] = (
        variogram.covariance(distances) * known[:, :, None] * known[:, None]
    )
    system[:, diagonal, diagonal] += variogram.nugget / n_locations
    system[:, :n_sites, n_sites] = system[:, n_sites, :n_sites] = known
    system[:, n_sites, n_sites] = ~known.any(axis=1)
    rhs = np.column_stack(
        [
            variogram.covariance(np.linalg.norm(offsets, axis=-1)) * known,
            known.any(axis=1),
        ]
    )
    weights = np.linalg.solve(system, rhs[..., None])[..., 0]
    variance = variogram.nugget + variogram.sill - (weights * rhs).sum(axis=1)
    results = np.column_stack(
        [(weights[:, :n_sites] * np.nan_to_num(values)).sum(axis=1), np.sqrt(variance)]
    )
    return np.where(known.any(axis=1)[:, None], results, np.nan)


def _estimate_temperatures(model: SpatialModel, sites: np.ndarray) -> np.ndarray:
    """Krige the measured and sea-level temperatures. Each site is (offset x, y, z, locations, elevation, dry)."""
    offsets = sites[..., :3]
    n_locations = sites[..., 3]
    elevation = sites[..., 4]
    dry = sites[..., 5]
    at_stations = _solve_kriging_system(model.at_stations, offsets, n_locations, dry)
    return np.hstack(
        [
            at_stations,
            _solve_kriging_system(
                model.at_sea_level, offsets, n_locations, dry - model.lapse * elevation
            ),
        ]
    )


def krige(
    target_site_pairs: DataFrame, keys: Sequence[str], model: SpatialModel
) -> DataFrame:
    """Estimate the temperature at each target, given one row per target and nearby site.

    Input rows have the target's ``keys``, its position as ``target``, and the site's columns. The result has one row
    per target, with the number of ``locations`` used and two estimates. ``dry`` is what a station there would measure,
    and its ``std_error`` accounts for that station's unknown elevation. ``sea_level_dry`` and ``sea_level_std_error``
    are for a station at sea level, and are null if no nearby site has a known elevation.
    """
    output_cols = ["dry", "std_error", "sea_level_dry", "sea_level_std_error"]

    def estimate(neighbourhoods: pd.Series) -> pd.DataFrame:
        sizes = neighbourhoods.map(len).to_numpy() // 6
        results = np.empty((len(neighbourhoods), len(output_cols)))
        for size in np.unique(sizes):
            indices = np.flatnonzero(sizes == size)
            for batch in np.array_split(
                indices,
                min(len(indices), len(indices) * size**2 // _ENTRIES_PER_BATCH + 1),
            ):
                results[batch] = _estimate_temperatures(
                    model,
                    np.stack(neighbourhoods.iloc[batch].tolist()).reshape(-1, size, 6),
                )
        return pd.DataFrame(results, columns=output_cols)

    offset = (col("position")[axis] - col("target")[axis] for axis in AXES)
    site = array(
        *offset,
        col("locations").cast("double"),
        coalesce("elevation", lit(np.nan)),
        "dry",
    )
    return (
        target_site_pairs.groupBy(*keys)
        .agg(
            F.sum("locations").alias("locations"),
            flatten(collect_list(site)).alias("sites"),
        )
        .withColumn(
            "estimate",
            pandas_udf(estimate, ", ".join(f"{name} double" for name in output_cols))(
                "sites"
            ),
        )
        .select(*keys, "locations", "estimate.*")
    )


def _mean_ground_elevations(ground: DataFrame, degrees: float) -> DataFrame:
    """Downsample the elevation grid to a mean ``ground_elevation`` per map cell, ignoring unknown elevations."""
    column = col("cell_id") % _GROUND_COLUMNS
    row = floor(col("cell_id") / _GROUND_COLUMNS)
    cell_x, cell_y = (
        floor((index + 0.5) * 360 / _GROUND_COLUMNS / degrees).cast("int")
        for index in (column, row)
    )
    by_cell = ground.where(F.abs("elevation") < float("inf")).groupBy(
        cell_x.alias("cell_x"), cell_y.alias("cell_y")
    )
    return by_cell.agg(avg("elevation").alias("ground_elevation"))


def kriged_surface(
    readings: DataFrame, ground: DataFrame, km: float = 250.0, degrees: float = 1.0
) -> DataFrame:
    """Return :func:`krige` estimates for every month and map cell (cell_x, cell_y, x, y) within ``km`` of a site.

    For cells with an elevation in ``ground`` (cell_id, elevation), ``ground_dry`` is the sea-level estimate adjusted
    to that elevation.
    """
    sites = materialize(monthly_sites(readings))
    model, (latitude, longitude) = fit_spatial_model(sites, 2 * km), grid_cell_centre(
        degrees
    )
    target_site_pairs = explode_nearby_grid_cells(
        repartition_by_keys(sites, "clump"), km, degrees
    )
    target_site_pairs = target_site_pairs.withColumn(
        "target", to_cartesian(latitude, longitude)
    )
    cells = krige(target_site_pairs, ["month", "cell_x", "cell_y"], model)
    return cells.join(
        _mean_ground_elevations(ground, degrees), ["cell_x", "cell_y"], "left"
    ).select(
        *cells.columns,
        "ground_elevation",
        (col("sea_level_dry") + col("ground_elevation") * model.lapse).alias(
            "ground_dry"
        ),
        longitude.alias("x"),
        latitude.alias("y"),
    )
