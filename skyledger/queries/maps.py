"""Queries that build map layers and surfaces from the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import averages, layers, surfaces, thinning
from skyledger.plans.analysis import write_heatmaps
from skyledger.queries.inputs import load_means, load_monthly, load_readings
from skyledger.queries.terms import (
    MEANS_CTES,
    READINGS_CTES,
    distance_sql,
    intensity_sql,
    unpivot_sql,
)
from skyledger.schema import DEFAULT_FIELDS, HOURLY_FIELDS, LOCATION, select_fields
from skyledger.sources.tables import load_table
from skyledger.workspace import new_scratch_path, write_table


def _load_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return averages.monthly_values(
        load_readings(spark, data_dir, DEFAULT_FIELDS), DEFAULT_FIELDS
    )


def heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one heatmap point per location and default field, with intensity scaled per field."""
    return layers.heatmap_from_monthly_averages(
        load_monthly(spark, data_dir), DEFAULT_FIELDS
    )


HEATMAP_POINTS_SQL = f"""
WITH {MEANS_CTES}
SELECT field, lat, lon, x, y, value, {intensity_sql("field")} FROM means WHERE value + x + y IS NOT NULL
"""


def heatmap_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each default field's heatmap to an SVG file with a base map, title and legend."""
    points = heatmap_points(spark, data_dir)
    land_outlines = load_table(spark, data_dir, "land_outlines")
    return write_heatmaps(
        points, DEFAULT_FIELDS, land_outlines, new_scratch_path(spark, "pictures")
    )


def field_layers(
    spark: SparkSession, data_dir: str, req_fields: str = "hourly"
) -> DataFrame:
    """Write each field's layer as a nested record and return its numbered points. Defaults to all 16 hourly fields."""
    fields = select_fields(req_fields)
    means = layers.assign_layer_positions(load_means(spark, data_dir, fields))
    points = averages.unpivot_fields(means, fields, ["position", *LOCATION])
    write_table(layers.nest_layers(points), new_scratch_path(spark, "field-layers"))
    return points.select("field", "position", *LOCATION, "value")


FIELD_LAYERS_SQL = f"""
WITH {READINGS_CTES},
monthly AS (SELECT field, lat, lon, month, avg(value) AS value FROM {unpivot_sql("dated", HOURLY_FIELDS)} GROUP BY ALL)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY lat, lon) AS position, lat, lon, avg(value) AS value
FROM monthly GROUP BY field, lat, lon
"""


def monthly_heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one heatmap animation frame per field and month to a table partitioned by field."""
    frames = layers.heatmap_frames(_load_monthly_values(spark, data_dir))
    return write_table(frames, new_scratch_path(spark, "frames"), "field")


MONTHLY_HEATMAP_FRAMES_SQL = f"""
WITH {MEANS_CTES}
SELECT field, month, (dense_rank() OVER (PARTITION BY field ORDER BY month))::INT AS frame, lat, lon, x, y, value,
       {intensity_sql("field")}
FROM monthly WHERE value + x + y IS NOT NULL
"""


def heatmap_grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the long-term means into a nine-level grid pyramid for zoomable maps with many stations."""
    return layers.grid_pyramid(
        averages.unpivot_non_null_fields(
            load_means(spark, data_dir), DEFAULT_FIELDS, LOCATION
        )
    )


HEATMAP_GRID_PYRAMID_SQL = f"""
WITH {MEANS_CTES}
SELECT field, level::INT AS level,
       least(floor((x + 180) / (90 / 2 ^ level)), 4 * 2 ^ level - 1)::INT AS cell_x,
       least(floor((y + 90) / (90 / 2 ^ level)), 2 * 2 ^ level - 1)::INT AS cell_y,
       count(*) AS locations, avg(value) AS mean, min(value) AS low, max(value) AS high
FROM (SELECT *, unnest(range(9)) AS level FROM means) WHERE on_globe AND value IS NOT NULL GROUP BY ALL
"""


def monthly_extreme_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten locations by value for each default field and month."""
    return layers.extreme_locations(_load_monthly_values(spark, data_dir))


MONTHLY_EXTREME_LOCATIONS_SQL = f"""
WITH {MEANS_CTES}
SELECT field, month, side,
       (row_number() OVER (PARTITION BY field, month, side
                           ORDER BY round(value, 6) * if(side = 'high', -1, 1), lat, lon))::INT AS rank,
       lat, lon, value
FROM (SELECT *, unnest(['high', 'low']) AS side FROM monthly WHERE value IS NOT NULL) QUALIFY rank <= 10
"""


def interpolated_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the long-term means onto a half-degree grid using inverse distance weighting within 200 km."""
    return surfaces.interpolated_surface(load_means(spark, data_dir), DEFAULT_FIELDS)


INTERPOLATED_SURFACE_SQL = f"""
WITH {MEANS_CTES},
cells AS (
    SELECT (i % 720)::INT AS cell_x, (i // 720)::INT AS cell_y, -179.75 + cell_x / 2 AS x, -89.75 + cell_y / 2 AS y
    FROM range(720 * 360) AS grid(i)),
reached AS (
    SELECT field, cell_x, cell_y, value, {distance_sql("m", "c")} AS km
    FROM means m JOIN cells c ON c.y BETWEEN m.y - 2 AND m.y + 2 WHERE on_globe AND value IS NOT NULL)
SELECT field, cell_x, cell_y, count(*)::INT AS locations,
       sum(value / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS value
FROM reached WHERE km <= 200 GROUP BY ALL
"""


def land_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the long-term means of the locations within each land polygon of the base map."""
    land_outlines = load_table(spark, data_dir, "land_outlines")
    return surfaces.land_means(
        load_means(spark, data_dir), DEFAULT_FIELDS, land_outlines
    )


LAND_MEANS_SQL = f"""
WITH {MEANS_CTES},
edges AS (
    SELECT land_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM land_outlines
    WHERE len(ring) >= 3 AND len([v FOR v IN ring IF v.lon + v.lat IS NULL]) = 0),
inside AS (
    SELECT land_id, lat, lon, field, value
    FROM means JOIN edges ON y BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat) WHERE on_globe GROUP BY ALL
    HAVING bool_or((b.lon - a.lon) * (y - a.lat) = (b.lat - a.lat) * (x - a.lon)
                   AND x BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
        OR count_if((a.lat > y) <> (b.lat > y)
                    AND x < a.lon + (y - a.lat) * (b.lon - a.lon) / nullif(b.lat - a.lat, 0)) % 2 = 1)
SELECT land_id, land_name, field, count(value) AS locations, avg(value) AS mean
FROM (SELECT land_id, land_name, unnest({[field.label for field in DEFAULT_FIELDS]}) AS field FROM land_outlines)
LEFT JOIN inside USING (land_id, field) GROUP BY ALL
"""


def thin_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin locations to markers more than 50 km apart and assign each omitted location a representative marker."""
    return thinning.thin_map_points(load_readings(spark, data_dir))
