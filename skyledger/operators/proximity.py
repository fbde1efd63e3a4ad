"""Spatial distance joins. *Locations* are rows with a ``position``, as added by :func:`with_cartesian_position`.

Space is partitioned into cubic grid cells sized to the search range, so a distance join is an equi-join on cell ID.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat_ws,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    sqrt,
    struct,
    when,
)

from skyledger.functions.expressions import evaluate_once
from skyledger.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    arc_to_chord,
    distance_km,
    is_within_distance,
    to_cartesian,
    squared_chord,
)
from skyledger.operators.layers import with_valid_coordinates
from skyledger.operators.skew import top_n_per_key, salt_skewed_keys
from skyledger.schema import LOCATION
from skyledger.workspace import materialize

LOCATIONS_PER_SHARD = 512

# Base for packing a cell's three indices into one ID. Supports cells down to ten metres wide.
_CELL_ID_BASE = 2**21

# The nearest neighbour search uses nested cells 4**level metres wide. One top-level cell covers the whole globe.
_MAX_GRID_LEVEL = 12


def with_cartesian_position(df: DataFrame) -> DataFrame:
    """Filter to rows with valid lat and lon, and add their Cartesian ``position``."""
    return (
        with_valid_coordinates(df)
        .withColumn("position", to_cartesian("y", "x"))
        .drop("x", "y")
    )


def _grid_cell_id(cell_size: float, shift: float = 0.0) -> Column:
    x, y, z = (floor((col("position")[axis] - shift) / cell_size) for axis in AXES)
    return (x * _CELL_ID_BASE + y) * _CELL_ID_BASE + z


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    places_per_shard: int = LOCATIONS_PER_SHARD,
) -> DataFrame:
    """Join each location in ``left`` to those in ``right`` that are within ``radius_km`` and match on ``on``.

    The result has the columns of ``left``, the matching right row as the struct ``near``, and the join keys ``cube``
    and ``shard``. Both keys are constant per left row, so including them when grouping by that row avoids a shuffle.
    ``left`` is read twice and should be materialized.
    """
    chord_radius = arc_to_chord(radius_km) * (1 + 1e-6)
    cell_offsets = [
        (x * _CELL_ID_BASE + y) * _CELL_ID_BASE + z
        for x, y, z in itertools.product((0, 1), repeat=3)
    ]
    right_struct = struct(
        *(column for column in right.columns if column not in on)
    ).alias("near")
    # A search sphere overlaps at most two cells per axis when the cell size equals its diameter.
    first_cell = _grid_cell_id(2 * chord_radius, shift=chord_radius).alias("first")
    exploded_right = right.select(
        *on, right_struct, first_cell, explode(lit(cell_offsets)).alias("step")
    )
    salted_left, salted_right = salt_skewed_keys(
        left.withColumn("cube", _grid_cell_id(2 * chord_radius)),
        exploded_right.select(*on, "near", (col("first") + col("step")).alias("cube")),
        [*on, "cube"],
        places_per_shard,
    )
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows and could trigger a broadcast.
    return salted_left.join(salted_right.hint("merge"), [*on, "cube", "shard"]).filter(
        is_within_distance("position", "near.position", radius_km)
    )


def _grid_index_at_level(axis: str, offset: Column | float = 0.0) -> Column:
    return floor(
        (col("position")[axis] + offset + EARTH_RADIUS_KM + 1)
        * 1000
        / F.pow(lit(4), "level")
    )


def _explode_grid_levels(locations: DataFrame) -> DataFrame:
    levels = locations.withColumn(
        "level", explode(sequence(lit(0), lit(_MAX_GRID_LEVEL)))
    )
    return levels.withColumns({axis: _grid_index_at_level(axis) for axis in AXES})


def join_nearest_candidates(
    locations: DataFrame, k: int, tolerance_km: float = 0.0
) -> DataFrame:
    """Join each location to a small candidate set (``near``) guaranteed to include its ``k`` nearest neighbours.

    ``locations`` must be distinct. Locations up to ``tolerance_km`` beyond the k-th neighbour are also included,
    except that those sharing a position are limited to the first ``k + 1`` by coordinate text.

    Each location uses its smallest enclosing grid cell with enough neighbours, and their bounding box limits the search
    radius. Few locations need a large cell, so the cost stays linear in their number regardless of clustering.
    """
    locations = materialize(locations)
    cell_keys = ["level", *AXES]
    position = col("position")
    candidates = _explode_grid_levels(
        materialize(
            top_n_per_key(locations, ["position"], LOCATION, k + 1).drop("rank")
        )
    )
    bound_exprs = (
        agg_fn(position[axis]).alias(f"{agg_fn.__name__}_{axis}")
        for axis in AXES
        for agg_fn in (F.min, F.max)
    )
    bounding_boxes = candidates.groupBy(*cell_keys).agg(
        count("*").alias("places"), *bound_exprs
    )
    eligible_cells = materialize(
        bounding_boxes.filter((col("places") > k) | (col("level") == _MAX_GRID_LEVEL))
    )

    x, y, z = (
        greatest(
            position[axis] - col(f"min_{axis}"), col(f"max_{axis}") - position[axis]
        )
        for axis in AXES
    )
    radius = F.min(sqrt(x * x + y * y + z * z)) * (1 + 1e-9) + tolerance_km
    cells_by_location = (
        _explode_grid_levels(locations)
        .join(eligible_cells, cell_keys)
        .groupBy(*locations.columns)
    )
    probes = cells_by_location.agg(
        F.min("level").alias("level"), radius.alias("radius")
    )
    for axis in AXES:
        index_bounds = (
            _grid_index_at_level(axis, sign * col("radius")) for sign in (-1, 1)
        )
        probes = probes.withColumn(axis, explode(sequence(*index_bounds)))
    pairs = probes.join(
        candidates.select(*cell_keys, struct(*locations.columns).alias("near")).hint(
            "merge"
        ),
        cell_keys,
    )
    return pairs.filter(
        squared_chord(position, "near.position") <= col("radius") ** 2
    ).select(*locations.columns, "near")


def with_micro_cluster(
    locations: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Add the micro-cluster ID ``clump``: a grid cell whose locations are all within ``radius_km`` of each other."""
    cell_size = arc_to_chord(radius_km) / math.sqrt(3) * (1 - 1e-6)
    return locations.withColumn("clump", concat_ws("/", *on, _grid_cell_id(cell_size)))


def micro_cluster_edges(
    clustered: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Return edges (a, b) between micro-clusters that have at least one pair of locations within ``radius_km``.

    The edges give the same connectivity as location pairs without generating those pairs. Each location probes only
    the micro-clusters whose bounding box is in range, and the semi join stops at the first match in each.
    """
    position = col("position")
    bounding_boxes = clustered.groupBy(*on, "clump").agg(
        struct(
            *(
                ((F.min(position[axis]) + F.max(position[axis])) / 2).alias(axis)
                for axis in AXES
            )
        ).alias("position"),
        struct(
            *(
                ((F.max(position[axis]) - F.min(position[axis])) / 2).alias(axis)
                for axis in AXES
            )
        ).alias("extent"),
    )
    x, y, z = (
        greatest(
            F.abs(position[axis] - col("near.position")[axis])
            - col("near.extent")[axis],
            lit(0.0),
        )
        for axis in AXES
    )
    box_in_range = x * x + y * y + z * z <= (arc_to_chord(radius_km) * (1 + 1e-6)) ** 2
    # A micro-cluster's centre is at most radius_km / 2 from each of its locations.
    probes = (
        join_within_distance(
            clustered.select(*on, "clump", "position"),
            bounding_boxes,
            1.6 * radius_km,
            on,
        )
        .filter((col("clump") < col("near.clump")) & box_in_range)
        .select(
            col("clump").alias("a"),
            col("near.clump").alias("b"),
            position.alias("origin"),
        )
    )
    join_condition = (col("b") == col("clump")) & is_within_distance(
        "origin", "position", radius_km
    )
    return (
        probes.join(clustered.select("clump", "position"), join_condition, "left_semi")
        .select("a", "b")
        .distinct()
    )


def grid_cell_centre(cell_degrees: float) -> tuple[Column, Column]:
    """Return the centre latitude and longitude of map cell (cell_x, cell_y), indexed from the south-west corner."""
    return (col("cell_y") + 0.5) * cell_degrees - 90, (
        col("cell_x") + 0.5
    ) * cell_degrees - 180


def explode_nearby_grid_cells(
    points: DataFrame, radius_km: float, cell_degrees: float
) -> DataFrame:
    """Explode each point (x, y) into one row per map cell centred within ``radius_km``, adding cell_x, cell_y and km.

    Cells are derived from the point's coordinates, so no join is needed and empty regions cost nothing.
    """
    num_cols = int(360 / cell_degrees)
    num_rows = int(180 / cell_degrees)
    angular_radius = radius_km / EARTH_RADIUS_KM * (1 + 1e-6)
    lat_delta = math.degrees(angular_radius)
    lon_delta = degrees(asin(math.sin(angular_radius) / cos(radians("y"))))

    def cell_index_range(centre: Column, delta: Column | float) -> Column:
        return sequence(
            *(
                floor(bound / cell_degrees).cast("int")
                for bound in (centre - delta, centre + delta)
            )
        )

    covers_pole = F.abs("y") + lat_delta >= 90 - 1e-6
    x_indices = when(covers_pole, sequence(lit(0), lit(num_cols - 1))).otherwise(
        cell_index_range(col("x") + 180, lon_delta)
    )
    return (
        points.select(
            "*", to_cartesian("y", "x").alias("origin"), x_indices.alias("across")
        )
        .withColumn("cell_y", explode(cell_index_range(col("y") + 90, lat_delta)))
        .filter(col("cell_y").between(0, num_rows - 1))
        .withColumn("cell_x", explode("across"))
        .withColumn("cell_x", pmod("cell_x", lit(num_cols)))
        .withColumn("centre", to_cartesian(*grid_cell_centre(cell_degrees)))
        .select(
            *points.columns,
            "cell_x",
            "cell_y",
            evaluate_once(km=distance_km("origin", "centre")),
        )
        .filter(col("km") <= radius_km + 1e-9)
    )
