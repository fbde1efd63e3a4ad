"""Plot-ready map layers. A ``values`` DataFrame has lat, lon, field and value columns, plus any additional keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from skyledger.functions.cells import number
from skyledger.functions.expressions import evaluate_once
from skyledger.functions.labels import layer_name, layer_title
from skyledger.operators.averages import unpivot_non_null_fields, location_means
from skyledger.operators.skew import top_n_per_key, with_row_number
from skyledger.schema import LOCATION, Field

POINTS_PER_PART = 50_000

# A range within this relative tolerance is floating-point noise from summing the same values in different orders.
_FLAT_SCALE_TOLERANCE = 1e-13


def with_coordinates(df: DataFrame) -> DataFrame:
    """Parse the coordinates into x (longitude) and y (latitude), dropping rows where either is not numeric."""
    parsed = df.select("*", evaluate_once(x=number("lon"), y=number("lat")))
    return parsed.filter(col("x").isNotNull() & col("y").isNotNull())


def with_valid_coordinates(df: DataFrame) -> DataFrame:
    """Apply :func:`with_coordinates` and drop rows with out-of-range coordinates."""
    return with_coordinates(df).filter((F.abs("x") <= 180) & (F.abs("y") <= 90))


def _intensity() -> Column:
    span = col("high") - col("low")
    return when(
        span > F.abs("high") * _FLAT_SCALE_TOLERANCE, (col("value") - col("low")) / span
    ).otherwise(0.0)


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("low"), F.max("value").alias("high")]


def heatmap_points(values: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add map coordinates and an intensity, which is the value min-max scaled to [0, 1].

    Each field is scaled separately for each combination of ``group_keys``.
    """
    points = with_coordinates(values.filter(col("value").isNotNull()))
    scales = points.groupBy(*group_keys, "field").agg(*_min_max_aggregates())
    if not group_keys:
        # Small enough to broadcast: one row per field, with at most 16 fields.
        scales = broadcast(scales)
    other_columns = [
        column
        for column in values.columns
        if column not in (*group_keys, "field", "value")
    ]
    return points.join(scales, [*group_keys, "field"]).select(
        *group_keys,
        "field",
        *other_columns,
        "x",
        "y",
        "value",
        _intensity().alias("intensity"),
    )


def heatmap_from_monthly_averages(
    monthly: DataFrame, fields: Sequence[Field], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build heatmap points from monthly averages, weighting every month equally."""
    keys = [*group_keys, *LOCATION]
    return heatmap_points(
        unpivot_non_null_fields(location_means(monthly, fields, keys), fields, keys),
        group_keys,
    )


def with_layer_names(points: DataFrame) -> DataFrame:
    """Add each point's map title and output layer name."""
    return points.withColumns(
        {"title": layer_title("field"), "layer": layer_name("field")}
    )


def heatmap_frames(monthly_values: DataFrame) -> DataFrame:
    """Build one numbered frame per field and month, using a shared colour scale for each field's frames."""
    points = with_coordinates(monthly_values)
    field_window = Window.partitionBy("field")
    frames = (
        points.groupBy("field", "month")
        .agg(*_min_max_aggregates())
        .select(
            "field",
            "month",
            row_number().over(field_window.orderBy("month")).alias("frame"),
            F.min("low").over(field_window).alias("low"),
            F.max("high").over(field_window).alias("high"),
        )
    )
    # Small enough to broadcast: 12 frames per year and field, with at most 16 fields.
    return points.join(broadcast(frames), ["field", "month"]).select(
        "field",
        "month",
        "frame",
        *LOCATION,
        "x",
        "y",
        "value",
        _intensity().alias("intensity"),
    )


def assign_layer_positions(means: DataFrame) -> DataFrame:
    """Number locations in lexicographic order. All layers have the same points, so the positions apply to every field."""
    return with_row_number(means, [], LOCATION)


def build_layer_parts(
    points: DataFrame, points_per_part: int = POINTS_PER_PART
) -> DataFrame:
    """Split each field's points, ordered by position, into (field, part, points) records of bounded size."""
    part = floor((col("position") - 1) / points_per_part).cast("int") + 1
    collected_points = collect_list(struct("position", *LOCATION, "value"))
    return points.groupBy("field", part.alias("part")).agg(
        sort_array(collected_points).alias("points")
    )


def nest_layers(points: DataFrame, points_per_part: int = POINTS_PER_PART) -> DataFrame:
    """Collect each field's points, in order, into one record. Parts are sorted in parallel and then concatenated.

    Spark limits a record to 2 GB, or about 20 million locations. For larger layers, use :func:`build_layer_parts`.
    """
    parts = sort_array(collect_list(struct("part", "points")))
    return (
        build_layer_parts(points, points_per_part)
        .groupBy("field")
        .agg(flatten(parts["points"]).alias("points"))
    )


def grid_pyramid(values: DataFrame, max_level: int = 8) -> DataFrame:
    """Aggregate the values on nested grids, whose cells at ``level`` are 90 / 2^level degrees wide.

    Locations are aggregated once, on the finest grid, and the coarser grids are rolled up from its cells.
    """
    cell_degrees = 90 / 2**max_level
    finest_grid = (
        with_valid_coordinates(values)
        .groupBy(
            "field",
            least(
                floor((col("x") + 180) / cell_degrees), lit(4 * 2**max_level - 1)
            ).alias("column"),
            least(
                floor((col("y") + 90) / cell_degrees), lit(2 * 2**max_level - 1)
            ).alias("row"),
        )
        .agg(
            count("*").alias("locations"),
            F.sum("value").alias("total"),
            *_min_max_aggregates(),
        )
    )
    scale_factor = F.pow(lit(2), max_level - col("level"))
    return (
        finest_grid.withColumn("level", explode(sequence(lit(0), lit(max_level))))
        .groupBy(
            "field",
            "level",
            (col("column") / scale_factor).cast("int").alias("cell_x"),
            (col("row") / scale_factor).cast("int").alias("cell_y"),
        )
        .agg(
            F.sum("locations").alias("locations"),
            (F.sum("total") / F.sum("locations")).alias("mean"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def extreme_locations(monthly_values: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom ``n`` locations per field and month. Values equal to six decimal places are tied."""
    candidates = monthly_values.withColumn("side", explode(lit(["high", "low"])))
    sort_key = F.round("value", 6) * when(col("side") == "high", -1).otherwise(1)
    ranked = top_n_per_key(
        candidates, ["field", "month", "side"], [sort_key, *LOCATION], n
    )
    return ranked.select("field", "month", "side", "rank", *LOCATION, "value")
