"""Per-station time series operators: resampling, rolling windows, gap detection and metadata history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from skyledger.functions.cells import text
from skyledger.functions.clock import (
    HOUR,
    from_epoch_hours,
    from_epoch_seconds,
    to_epoch_hours,
    to_epoch_seconds,
)
from skyledger.operators.averages import mean_temperatures
from skyledger.operators.skew import with_row_number
from skyledger.operators.timeline import (
    constant_runs,
    latest_points,
    overlapping_blocks,
)
from skyledger.schema import LOCATION, STATION

_BLOCK_HOURS = 24 * 365


def hourly_resample(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each station's temperature to hourly means, filling short gaps by linear interpolation."""
    observed = mean_temperatures(
        readings, "station", to_epoch_hours("ts").alias("hour")
    )
    blocks, block_window = overlapping_blocks(
        observed, STATION, "hour", _BLOCK_HOURS, after=max_gap_hours
    )
    segments = blocks.withColumns(
        {
            "gap": lead("hour").over(block_window) - col("hour"),
            "rise": lead("dry").over(block_window) - col("dry"),
        }
    ).filter("at_home")
    last_step = when(col("gap") <= max_gap_hours, col("gap") - 1).otherwise(0)
    step = col("step")
    return segments.withColumn("step", explode(sequence(lit(0), last_step))).select(
        "station",
        from_epoch_hours(col("hour") + step).alias("hour"),
        (
            col("dry") + when(step > 0, col("rise") * step / col("gap")).otherwise(0.0)
        ).alias("dry"),
        (step > 0).alias("filled"),
    )


def rolling_statistics(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Compute statistics over the trailing ``hours`` clock hours for each station and hour with a temperature."""
    hourly = (
        readings.groupBy("station", to_epoch_hours("ts").alias("clock"))
        .agg(
            count("dry").alias("count"),
            F.sum("dry").alias("total"),
            F.min("dry").alias("least"),
            F.max("dry").alias("most"),
        )
        .filter(col("count") > 0)
        .withColumn("own_mean", col("total") / col("count"))
    )
    blocks, block_window = overlapping_blocks(
        hourly, STATION, "clock", _BLOCK_HOURS, before=hours
    )
    trailing_window = block_window.rangeBetween(1 - hours, 0)
    statistics = blocks.select(
        "at_home",
        "station",
        from_epoch_hours("clock").alias("hour"),
        F.sum("count").over(trailing_window).alias("numbers"),
        (
            F.sum("total").over(trailing_window) / F.sum("count").over(trailing_window)
        ).alias("mean"),
        F.min("least").over(trailing_window).alias("low"),
        F.max("most").over(trailing_window).alias("high"),
        (
            col("own_mean")
            - first("own_mean").over(block_window.rangeBetween(-hours, -hours))
        ).alias("day_change"),
    )
    return statistics.filter("at_home").drop("at_home")


def reporting_gaps(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find gaps longer than ``min_hours`` between a station's consecutive readings.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last timestamps are shuffled.
    """
    threshold_seconds = min_hours * HOUR
    buckets = (
        readings.select("station", to_epoch_seconds("ts").alias("second"))
        .groupBy("station", floor(col("second") / threshold_seconds).alias("slot"))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .withColumn(
            "before", lag("last").over(Window.partitionBy("station").orderBy("slot"))
        )
    )
    return buckets.select(
        "station",
        from_epoch_seconds("before").alias("last_before"),
        from_epoch_seconds("first").alias("first_after"),
        (col("first") - col("before")).alias("gap_seconds"),
    ).filter(col("gap_seconds") > threshold_seconds)


def station_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station name, location and elevation. Requires line_id, NAME and ELEVATION."""
    attributes = struct(
        text("NAME").alias("name"), *LOCATION, text("ELEVATION").alias("elevation")
    )
    snapshots = readings.select(
        "station",
        "line_id",
        to_epoch_seconds("ts").alias("second"),
        attributes.alias("description"),
    )
    points = latest_points(
        snapshots.filter(col("station") != ""), STATION, "description"
    )
    versions = with_row_number(
        constant_runs(points, STATION, "description"), STATION, ["first"], "version"
    )
    next_versions = versions.select(
        "station", (col("version") - 1).alias("version"), col("first").alias("next")
    )
    return versions.join(next_versions, ["station", "version"], "left").select(
        "station",
        col("version").cast("int"),
        "description.*",
        from_epoch_seconds("first").alias("valid_from"),
        from_epoch_seconds("next").alias("valid_to"),
    )
