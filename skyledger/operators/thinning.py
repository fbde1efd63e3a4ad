"""Spatial thinning to select non-overlapping map markers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from skyledger.functions.sphere import AXES, arc_to_chord
from skyledger.operators.proximity import join_within_distance, with_cartesian_position
from skyledger.operators.skew import top_n_per_key
from skyledger.schema import LOCATION
from skyledger.workspace import materialize, materialize_with_cleanup

# Maximum number of locations processed per tile in one iteration. The rest are deferred to a later iteration.
TILE_CAPACITY = 1000

# Tile width and overlap with neighbouring tiles, in multiples of the marker spacing.
_TILE_WIDTH = 20
_TILE_MARGIN = 4


def _select_tile_markers(tile: pa.Table, chord_length: float) -> pa.Table:
    """Greedily select a tile's markers in rank order, returning only those that no location outside it can affect."""
    tile = tile.sort_by("rank")
    positions = np.column_stack(
        [axis.to_numpy() for axis in tile["position"].flatten()]
    )
    enclosed = tile["enclosed"].to_numpy()
    selected, suppressed, deferred = (
        np.zeros(len(positions), dtype=bool) for _ in range(3)
    )
    for index in range(len(positions)):
        if suppressed[index]:
            continue
        within_radius = (
            np.square(positions - positions[index]).sum(axis=1) <= chord_length**2
        )
        if enclosed[index] and not deferred[index]:
            selected[index] = True
            suppressed |= within_radius
        else:
            deferred |= within_radius
    return tile.filter(selected)


def _select_marker_batch(
    candidates: DataFrame, spacing_km: float, capacity: int
) -> DataFrame:
    """Select one batch of markers, always including the highest-priority candidate.

    Each location is replicated to every tile that covers it, margin included. It is marked ``enclosed`` in the tiles
    that also receive all of its neighbours within ``spacing_km``.
    """
    tiles, enclosed = candidates, lit(True)
    for axis in AXES:
        offset = col("position")[axis] / spacing_km
        outer_bounds, inner_bounds = (
            [floor((offset + sign * margin) / _TILE_WIDTH) for sign in (-1, 1)]
            for margin in (_TILE_MARGIN, _TILE_MARGIN - 1.01)
        )
        tiles = tiles.withColumn(f"tile_{axis}", explode(sequence(*outer_bounds)))
        enclosed &= col(f"tile_{axis}").between(*inner_bounds)
    keys = [f"tile_{axis}" for axis in AXES]
    top_candidates = top_n_per_key(
        tiles.withColumn("enclosed", enclosed),
        keys,
        [desc("readings"), *LOCATION],
        capacity,
    )
    markers = top_candidates.groupBy(*keys).applyInArrow(
        lambda tile: _select_tile_markers(tile, arc_to_chord(spacing_km)),
        top_candidates.schema,
    )
    return markers.select(candidates.columns).distinct()


def _select_markers(
    locations: DataFrame, spacing_km: float, capacity: int
) -> DataFrame:
    markers = locations.limit(0)
    candidates = locations
    while not candidates.isEmpty():
        new_markers = materialize(
            _select_marker_batch(candidates, spacing_km, capacity)
        )
        markers = markers.unionByName(new_markers)
        candidates = materialize(
            candidates.join(
                join_within_distance(candidates, new_markers, spacing_km),
                list(LOCATION),
                "left_anti",
            )
        )
    return markers


def thin_map_points(
    readings: DataFrame, spacing_km: float = 50.0, capacity: int = TILE_CAPACITY
) -> DataFrame:
    """Flag the locations to show as markers, and assign each location the marker that represents it.

    A location is shown unless a marker with more readings lies within ``spacing_km``. The result matches a sequential
    greedy pass in priority order. Overlapping tiles run in parallel and defer decisions that their boundaries could
    affect; only locations that are neither selected nor covered carry over to the next iteration.
    """
    locations = materialize(
        with_cartesian_position(
            readings.groupBy(*LOCATION).agg(count("*").alias("readings"))
        )
    )
    markers = materialize_with_cleanup(
        readings.sparkSession, lambda: _select_markers(locations, spacing_km, capacity)
    )
    top_marker = F.min(
        struct((-col("near.readings")).alias("priority"), "near.lat", "near.lon")
    )
    assignments = (
        join_within_distance(locations, markers, spacing_km)
        .groupBy(*LOCATION, "readings")
        .agg(top_marker.alias("marker"))
    )
    return assignments.select(
        *LOCATION,
        "readings",
        ((col("marker.lat") == col("lat")) & (col("marker.lon") == col("lon"))).alias(
            "shown"
        ),
        col("marker.lat").alias("shown_lat"),
        col("marker.lon").alias("shown_lon"),
    )
