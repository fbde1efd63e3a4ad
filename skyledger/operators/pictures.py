"""SVG heatmap rendering. Points and outlines are rasterized first, so the canvas size bounds the output size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    hypot,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from skyledger.functions.labels import layer_name, layer_title
from skyledger.operators.surfaces import polygon_edges
from skyledger.schema import Field

WIDTH, HEIGHT = 1080, 540

# Five evenly spaced RGB stops from the viridis colour map.
COLOUR_SCALE = (
    (68, 1, 84),
    (59, 82, 139),
    (33, 145, 140),
    (94, 201, 98),
    (253, 231, 37),
)

_LEGEND_STOPS = "".join(
    f'<stop offset="{index / (len(COLOUR_SCALE) - 1)}" stop-color="rgb{colour}"/>'
    for index, colour in enumerate(COLOUR_SCALE)
)
_SVG_TEMPLATE = f"""\
<svg xmlns="http://www.w3.org/2000/svg" viewBox="-20 -50 {WIDTH + 140} {HEIGHT + 70}" font-family="sans-serif">
<linearGradient id="scale" x2="0" y1="1" y2="0">{_LEGEND_STOPS}</linearGradient>
<rect width="{WIDTH}" height="{HEIGHT}" fill="white" stroke="gray"/>
<rect x="{WIDTH + 20}" width="20" height="{HEIGHT}" fill="url(#scale)"/>
<text x="{WIDTH // 2}" y="-18" font-size="22" text-anchor="middle">%s</text>
<text x="{WIDTH + 46}" y="12">%.2f</text>
<text x="{WIDTH + 46}" y="{HEIGHT}">%.2f</text>
%s
</svg>
"""


def _interpolate_colour(intensity: Column) -> list[Column]:
    position = intensity * (len(COLOUR_SCALE) - 1)
    lower_stop = least(position.cast("int"), lit(len(COLOUR_SCALE) - 2))
    channels = (lit(list(channel)) for channel in zip(*COLOUR_SCALE))
    return [
        F.round(
            ramp[lower_stop]
            + (ramp[lower_stop + 1] - ramp[lower_stop]) * (position - lower_stop)
        ).cast("int")
        for ramp in channels
    ]


def _project_to_pixels(points: DataFrame) -> DataFrame:
    in_bounds = points.filter((F.abs("x") <= 180) & (F.abs("y") <= 90))
    pixel_x = (col("x") + 180) * WIDTH / 360
    pixel_y = (90 - col("y")) * HEIGHT / 180
    return in_bounds.withColumns(
        {"across": F.round(pixel_x).cast("int"), "down": F.round(pixel_y).cast("int")}
    )


def _coastline_pixels(land_polygons: DataFrame, fields: Sequence[Field]) -> DataFrame:
    dx = col("x2") - col("x1")
    dy = col("y2") - col("y1")
    num_steps = ceil(least(hypot(dx, dy) * WIDTH / 360, lit(2 * WIDTH))) + 1
    fraction = col("step") / num_steps
    edge_points = (
        polygon_edges(land_polygons)
        .withColumn("step", explode(sequence(lit(0), num_steps)))
        .select(
            (col("x1") + dx * fraction).alias("x"),
            (col("y1") + dy * fraction).alias("y"),
        )
    )
    pixels = _project_to_pixels(edge_points).select(
        format_string('<path d="M%d %dh1v1h-1"/>', "across", "down").alias("shape")
    )
    return pixels.distinct().withColumn(
        "field", explode(lit([field.label for field in fields]))
    )


def draw_heatmaps(
    points: DataFrame, fields: Sequence[Field], land_polygons: DataFrame | None = None
) -> DataFrame:
    """Render heatmaps, returning one row per field with its file_name, marker count and SVG markup.

    Points on the same pixel share one marker, coloured by mean intensity. Out-of-range coordinates are not drawn.
    """
    marker = format_string(
        '<circle cx="%d" cy="%d" r="6" fill="rgb(%d,%d,%d)"/>',
        "across",
        "down",
        *_interpolate_colour(avg("intensity")),
    )
    shapes = (
        _project_to_pixels(points)
        .groupBy("field", "across", "down")
        .agg(marker.alias("shape"), lit(True).alias("on_top"))
    )
    if land_polygons is not None:
        shapes = shapes.unionByName(
            _coastline_pixels(land_polygons, fields), allowMissingColumns=True
        )
    svg_bodies = shapes.groupBy("field").agg(
        count("on_top").alias("markers"),
        array_join(
            sort_array(collect_list(struct("on_top", "shape")))["shape"], "\n"
        ).alias("drawing"),
    )
    value_ranges = points.groupBy("field").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    return svg_bodies.join(value_ranges, "field").select(
        "field",
        concat(layer_name("field"), lit(".svg")).alias("file_name"),
        "markers",
        format_string(
            _SVG_TEMPLATE, layer_title("field"), "high", "low", "drawing"
        ).alias("svg"),
    )
