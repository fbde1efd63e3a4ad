"""Spatial aggregation of per-location means over grid cells and land polygons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
)

from skyledger.operators.averages import unpivot_non_null_fields, unpivot_fields
from skyledger.operators.layers import with_valid_coordinates
from skyledger.operators.proximity import explode_nearby_grid_cells
from skyledger.operators.skew import repartition_by_keys
from skyledger.schema import LOCATION, Field

_BAND_DEGREES = 0.5

# Floating-point tolerance, in degrees, for treating a point as lying on an edge.
_EDGE_TOLERANCE = 1e-12


def interpolated_surface(
    means: DataFrame,
    fields: Sequence[Field],
    radius_km: float = 200.0,
    cell_degrees: float = 0.5,
) -> DataFrame:
    """Interpolate location means onto a regular grid by inverse squared distance weighting within ``radius_km``."""
    nearby_cells = explode_nearby_grid_cells(
        repartition_by_keys(with_valid_coordinates(means), "x", "y"),
        radius_km,
        cell_degrees,
    )
    weight = 1 / greatest(col("km") * col("km"), lit(1.0))
    return (
        unpivot_non_null_fields(nearby_cells, fields, ["cell_x", "cell_y", "km"])
        .groupBy("field", "cell_x", "cell_y")
        .agg(
            count("*").cast("int").alias("locations"),
            (F.sum(weight * col("value")) / F.sum(weight)).alias("value"),
        )
    )


def polygon_edges(lands: DataFrame) -> DataFrame:
    """Return the edges, from (x1, y1) to (x2, y2), of each valid ring, with its land_id and minimum longitude."""
    ring = col("ring")
    has_finite_vertices = forall(
        ring, lambda vertex: F.abs(vertex["lon"]) + F.abs(vertex["lat"]) < float("inf")
    )
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return (
        lands.filter(has_finite_vertices & (size(ring) >= 3))
        .select(
            "land_id",
            array_min("ring.lon").alias("west"),
            ring.alias("start"),
            next_vertices.alias("end"),
        )
        .select("land_id", "west", inline(arrays_zip("start", "end")))
        .selectExpr(
            "land_id",
            "west",
            "start.lon AS x1",
            "start.lat AS y1",
            "end.lon AS x2",
            "end.lat AS y2",
        )
    )


def _latitude_band(latitude: Column) -> Column:
    return floor(greatest(least(latitude, lit(90.0)), lit(-90.0)) / _BAND_DEGREES)


def points_on_land(points: DataFrame, lands: DataFrame) -> DataFrame:
    """Join each distinct point (x, y) to the land_id of every polygon that contains it, boundary included.

    Uses a ray casting point-in-polygon test: a point is inside if an eastward ray crosses an odd number of edges. Only
    edges in the point's latitude band can be crossed, so the band is the join key.
    """
    x, y, x1, y1, x2, y2 = map(col, ("x", "y", "x1", "y1", "x2", "y2"))
    south, north = least(y1, y2), greatest(y1, y2)
    edges = polygon_edges(lands).withColumn(
        "band", explode(sequence(_latitude_band(south), _latitude_band(north)))
    )
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = (
        F.abs(cross_product) <= (F.abs(x2 - x1) + F.abs(y2 - y1)) * _EDGE_TOLERANCE
    ) & (x >= least(x1, x2))
    crosses_edge = ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    return (
        points.withColumn("band", _latitude_band(y))
        .join(edges, "band")
        .filter(y.between(south, north) & x.between(col("west"), greatest(x1, x2)))
        .groupBy("land_id", *points.columns)
        .agg((bool_or(on_edge) | (count_if(crosses_edge) % 2 == 1)).alias("inside"))
        .filter("inside")
        .drop("inside")
    )


def land_means(
    means: DataFrame, fields: Sequence[Field], lands: DataFrame
) -> DataFrame:
    """Count and average the non-null location means for each land polygon and field."""
    points = with_valid_coordinates(
        means.select(*LOCATION, *(field.name for field in fields))
    )
    agg_exprs = [
        struct(
            count(field.name).alias("locations"), avg(field.name).alias("mean")
        ).alias(field.name)
        for field in fields
    ]
    land_stats = points_on_land(points, lands).groupBy("land_id").agg(*agg_exprs)
    all_lands = lands.select("land_id", "land_name").join(land_stats, "land_id", "left")
    by_field = unpivot_fields(all_lands, fields, ["land_id", "land_name"])
    return by_field.select("land_id", "land_name", "field", "value.*").fillna(
        {"locations": 0}
    )
