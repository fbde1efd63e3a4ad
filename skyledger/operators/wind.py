"""Wind aggregations that treat direction as an angle. Readings must include the wind and direction fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    degrees,
    floor,
    get,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    when,
)

from skyledger.functions.expressions import evaluate_once
from skyledger.schema import DIRECTION, LOCATION

# Compass sectors, clockwise from north, and the raw value that indicates a variable wind direction.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
VARIABLE_DIRECTION = "VRB"

# Lower bounds of the wind rose speed classes, in mph.
SPEED_CLASSES = (0, 10, 20, 30)

# A mean vector with a magnitude below this is floating-point noise and has no direction.
_CALM_THRESHOLD_MPH = 1e-6


def _valid_wind_readings(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    parsed = readings.select(
        *passthrough_cols, evaluate_once(wind=col("wind"), direction=col("direction"))
    )
    return parsed.filter(col("wind") >= 0)


def monthly_vector_wind(readings: DataFrame) -> DataFrame:
    """Compute each location's monthly mean wind vector, with its bearing in whole degrees and north as 360."""
    angle = radians("direction")
    monthly = (
        _valid_wind_readings(readings, *LOCATION, "month")
        .filter(col("direction").between(0, 360))
        .groupBy(*LOCATION, "month")
        .agg(
            count("*").alias("readings"),
            avg("wind").alias("mean_speed"),
            avg(col("wind") * sin(angle)).alias("east"),
            avg(col("wind") * cos(angle)).alias("north"),
        )
    )
    magnitude = hypot("east", "north")
    # Round half up; the epsilon absorbs floating-point error that depends on summation order.
    bearing = floor(degrees(atan2("east", "north")) + 0.5 + 1e-9).cast("int")
    return monthly.withColumns(
        {
            "vector_speed": when(magnitude >= _CALM_THRESHOLD_MPH, magnitude).otherwise(
                0.0
            ),
            "direction": when(
                magnitude >= _CALM_THRESHOLD_MPH, pmod(bearing - 1, 360) + 1
            ),
        }
    ).drop("east", "north")


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute each station's wind frequency by sector and speed class. Also requires the raw direction column."""
    sector_width = 360 / len(SECTORS)
    compass_sector = get(
        lit(list(SECTORS)),
        ((col("direction") + sector_width / 2) / sector_width).cast("int")
        % len(SECTORS),
    )
    sector = (
        when(col("wind") == 0, "calm")
        .when(col(DIRECTION.column) == VARIABLE_DIRECTION, "variable")
        .when(col("direction").between(0, 360), compass_sector)
    )
    speed_from = coalesce(
        *(when(col("wind") >= speed, speed) for speed in reversed(SPEED_CLASSES))
    )
    return (
        _valid_wind_readings(readings, "station", DIRECTION.column)
        .groupBy("station", sector.alias("sector"), speed_from.alias("speed_from"))
        .agg(count("*").alias("readings"))
        .filter(col("sector").isNotNull())
        .withColumn(
            "share",
            col("readings") / F.sum("readings").over(Window.partitionBy("station")),
        )
    )
