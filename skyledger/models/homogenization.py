"""Detect and correct shifts in station temperatures caused by relocations and instrument changes.

Differencing nearby stations cancels out the weather but preserves shifts. A shift appears in every difference series
of the affected station but in only one series of each neighbour, so it can be attributed to the right station (based
on Menne and Williams, Journal of Climate 22, 2009).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, desc, median, struct
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.clock import month_label
from skyledger.functions.sphere import AXES, arc_to_chord
from skyledger.operators.nearest import nearest_candidates
from skyledger.operators.proximity import with_cartesian_position
from skyledger.operators.quality import valid_temperature_or_null
from skyledger.operators.skew import top_n_per_key, repartition_by_keys
from skyledger.schema import LOCATION
from skyledger.workspace import materialize

# A shift in a station pair requires this many months on each side and a large enough t statistic. The threshold is
# lower at a known relocation than for a changepoint found by testing every month.
MIN_MONTHS = 3
MIN_T = 4.0
MIN_T_AT_MOVE = 2.0

# Minimum standard deviation of monthly differences, in °F. Prevents spurious changepoints in near-identical series.
_NOISE_FLOOR = 0.15

_SHIFT_SCHEMA = pa.schema(
    {"station": pa.string(), "month": pa.string(), "shift": pa.float64()}
)


def _step_statistics(differences: np.ndarray) -> np.ndarray:
    """Return the t statistic of a step after each month of a months-by-neighbours matrix, or NaN if untestable."""
    observed = ~np.isnan(differences)
    values = np.nan_to_num(differences)
    count = observed.sum(axis=0)
    total = values.sum(axis=0)
    n_before = observed.cumsum(axis=0)
    sum_before = values.cumsum(axis=0)
    n_after = count - n_before
    with np.errstate(divide="ignore", invalid="ignore"):
        step = ((total - sum_before) / n_after - sum_before / n_before) * np.sqrt(
            n_before * n_after / count
        )
        variance = ((values**2).sum(axis=0) - total**2 / count - step**2) / (count - 2)
        t = step / np.sqrt(np.maximum(variance, _NOISE_FLOOR**2))
    return np.where((n_before >= MIN_MONTHS) & (n_after >= MIN_MONTHS), t, np.nan)


def _find_changepoints(differences: np.ndarray, locations: np.ndarray) -> Iterator[int]:
    """Yield the row indices where a shift starts, in order, using binary segmentation.

    A shift must be confirmed by at least two neighbours and by a majority of the testable ones.
    """
    precedes_move = np.append(locations[1:] != locations[:-1], False)
    scores = (
        _step_statistics(differences)
        / np.where(precedes_move, MIN_T_AT_MOVE, MIN_T)[:, None]
    )
    votes = np.maximum((scores >= 1).sum(axis=1), (scores <= -1).sum(axis=1))
    confirmed = (votes >= 2) & (2 * votes > np.isfinite(scores).sum(axis=1))
    if confirmed.any():
        best_idx = (
            int(np.argmax(np.where(confirmed, np.abs(np.nansum(scores, axis=1)), -1)))
            + 1
        )
        yield from _find_changepoints(differences[:best_idx], locations[:best_idx])
        yield best_idx
        yield from (
            best_idx + split
            for split in _find_changepoints(
                differences[best_idx:], locations[best_idx:]
            )
        )


def _find_shifts(pair_months: pa.Table) -> pa.Table:
    """Return one station's shifts, each estimated as the median step in its differences from its neighbours."""
    months, first_idx, row_idx = np.unique(
        pair_months["month"].to_numpy(), return_index=True, return_inverse=True
    )
    neighbours, col_idx = np.unique(
        pair_months["neighbour"].to_numpy(), return_inverse=True
    )
    differences = np.full((len(months), len(neighbours)), np.nan)
    differences[row_idx, col_idx] = pair_months["difference"].to_numpy()

    splits = list(
        _find_changepoints(differences, pair_months["place"].to_numpy()[first_idx])
    )
    segment_means = [
        np.ma.masked_invalid(segment).mean(axis=0)
        for segment in np.split(differences, splits)
    ]
    shifts, mean_before = [], segment_means[0]
    for split, mean_after in zip(splits, segment_means[1:]):
        if len(steps := (mean_after - mean_before).compressed()):
            shifts.append(
                {
                    "station": pair_months["station"][0],
                    "month": months[split],
                    "shift": np.median(steps),
                }
            )
            mean_before = mean_after
    return pa.Table.from_pylist(shifts, _SHIFT_SCHEMA)


def _find_nearest_stations(daily_totals: DataFrame, k: int, km: float) -> DataFrame:
    """Return each station's ``k`` nearest neighbours within ``km``, using its location with the most readings."""
    sites = with_cartesian_position(
        daily_totals.groupBy("station", *LOCATION).agg(
            F.sum("numbers").alias("numbers")
        )
    )
    points = top_n_per_key(sites, ["station"], [desc("numbers"), *LOCATION], 1).select(
        col("station").alias("item"),
        col("station").alias("owner"),
        array(*(col("position")[axis] for axis in AXES)).alias("vector"),
    )
    nearest = top_n_per_key(
        nearest_candidates(points, k), ["item"], ["distance", "near"], k
    )
    return nearest.where(col("distance") <= arc_to_chord(km)).selectExpr(
        "item AS station", "near AS neighbour"
    )


def _mean_temperature() -> Column:
    return (F.sum("total") / F.sum("numbers")).alias("dry")


def _aggregate_monthly(daily_totals: DataFrame) -> DataFrame:
    """Return the mean temperature and the location with the most readings for each station and month."""
    return (
        daily_totals.groupBy(
            "station",
            month_label("day").alias("month"),
            concat_ws(",", *LOCATION).alias("place"),
        )
        .agg(F.sum("total").alias("total"), F.sum("numbers").alias("numbers"))
        .groupBy("station", "month")
        .agg(
            _mean_temperature(),
            F.max(struct("numbers", "place"))["place"].alias("place"),
        )
    )


def homogenize_station_series(
    readings: DataFrame, neighbours: int = 8, km: float = 500.0
) -> DataFrame:
    """Return each named station's monthly temperatures, both raw and adjusted to its current location and instruments.

    The result has station, month, dry, the number of ``neighbours`` compared that month, the ``shift`` starting that
    month (usually null), the ``adjustment`` that corrects for all later shifts, and ``adjusted``. Each station is
    compared with its nearest ``neighbours`` within ``km`` on the days both have readings. Stations with too few
    neighbours are not adjusted.
    """
    valid_dry = valid_temperature_or_null("dry")
    daily_totals = materialize(
        readings.where(col("station") != "")
        .groupBy("station", *LOCATION, "day")
        .agg(F.count(valid_dry).alias("numbers"), F.sum(valid_dry).alias("total"))
        .where(col("numbers") > 0)
    )
    daily_means = daily_totals.groupBy("station", "day").agg(_mean_temperature())
    pair_months = materialize(
        daily_means.join(
            materialize(_find_nearest_stations(daily_totals, neighbours, km)), "station"
        )
        .join(
            daily_means.toDF("neighbour", "day", "theirs").hint("merge"),
            ["neighbour", "day"],
        )
        .groupBy("station", "neighbour", month_label("day").alias("month"))
        .agg(median(col("dry") - col("theirs")).alias("difference"))
    )
    join_keys = ["station", "month"]
    monthly_means = _aggregate_monthly(daily_totals)
    # Each station's group has one row per month and neighbour.
    by_station = repartition_by_keys(
        pair_months.join(monthly_means, join_keys), "station"
    ).groupBy("station")
    shifts = by_station.applyInArrow(_find_shifts, from_arrow_schema(_SHIFT_SCHEMA))
    neighbour_counts = pair_months.groupBy(join_keys).agg(
        F.count("*").cast("int").alias("neighbours")
    )

    later_months = (
        Window.partitionBy("station")
        .orderBy(desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_means.drop("place")
        .join(neighbour_counts, join_keys, "left")
        .join(shifts, join_keys, "left")
        .withColumn("adjustment", F.sum("shift").over(later_months))
        .fillna({"neighbours": 0, "adjustment": 0.0})
        .withColumn("adjusted", col("dry") + col("adjustment"))
    )
