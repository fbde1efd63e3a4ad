"""Data quality checks for completeness, validity and consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    map_from_arrays,
    month,
    sequence,
    struct,
    trim,
    when,
    year,
)

from skyledger.functions.cells import flagged_number, number, text
from skyledger.functions.clock import (
    DAY,
    HOUR,
    from_epoch_seconds,
    hour_bitmask,
    month_label,
    month_start,
    to_epoch_hours,
    to_epoch_seconds,
)
from skyledger.functions.expressions import evaluate_once
from skyledger.operators.averages import mean_temperatures, unpivot_fields
from skyledger.operators.readings import REPORT_KEY, VERSION_COLUMNS, newest_per_key
from skyledger.operators.timeline import (
    BLOCK_SECONDS,
    constant_runs,
    latest_points,
    overlapping_blocks,
)
from skyledger.schema import (
    DEW,
    DIRECTION,
    DRY,
    GUST,
    HUMIDITY,
    LOCATION,
    STATION,
    WET,
    WIND,
    Field,
)

# Physically plausible air temperatures, in degrees Fahrenheit.
VALID_TEMPERATURE_RANGE = (-130, 135)

CHECKED_FIELDS = (DEW, DRY, HUMIDITY, WET, DIRECTION, GUST, WIND)

# The report type of a station's daily summary, and the columns holding its reported high and low.
DAY_SUMMARY = "SOD"
REPORTED_HIGH = "DailyMaximumDryBulbTemperature"
REPORTED_LOW = "DailyMinimumDryBulbTemperature"

# The report type of a station's monthly summary, and the column holding its reported mean.
MONTH_SUMMARY = "SOM"
REPORTED_MEAN = "MonthlyMeanTemperature"


def valid_temperature_or_null(col_name: str) -> Column:
    """Return the temperature in ``col_name``, or null if it is out of range (e.g. the sentinels 999 and -9999)."""
    return when(col(col_name).between(*VALID_TEMPERATURE_RANGE), col(col_name))


def field_quality_profile(
    raw_readings: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Count empty, usable, suspect-flagged and other values per station and field."""
    count_exprs = [
        struct(
            count_if(col(field.name) == "").alias("empty_cells"),
            count(number(field.name)).alias("numbers"),
            count(flagged_number(field.name)).alias("flagged"),
        ).alias(field.name)
        for field in fields
    ]
    station_counts = raw_readings.groupBy("station").agg(
        count("*").alias("cells"), *count_exprs
    )
    return (
        unpivot_fields(station_counts, fields, ["station", "cells"])
        .select("station", "field", "value.*", "cells")
        .withColumn(
            "other_cells",
            col("cells") - col("empty_cells") - col("numbers") - col("flagged"),
        )
        .withColumn("usable_share", col("numbers") / col("cells"))
        .drop("cells")
    )


def monthly_completeness(readings: DataFrame, late_hours: int = 48) -> DataFrame:
    """Compute coverage and late arrival counts for every month from each station's first to its last.

    Requires dry, line_id and received_at. Only late lines are grouped by ID; the rest are combined before the shuffle.
    """
    is_late = col("received_at") > col("ts") + expr(f"INTERVAL {late_hours:d} HOURS")
    daily = (
        readings.groupBy(
            "station", "day", when(is_late, col("line_id")).alias("late_line")
        )
        .agg(
            bit_or(when(col("dry").isNotNull(), hour_bitmask("ts")).otherwise(0)).alias(
                "hours"
            )
        )
        .groupBy("station", "day")
        .agg(bit_or("hours").alias("hours"), count("late_line").alias("late_lines"))
    )
    monthly = daily.groupBy(
        "station", month_start(month_label("day")).alias("reported")
    ).agg(
        count("*").cast("int").alias("days"),
        F.sum(bit_count("hours")).cast("int").alias("hours"),
        F.sum("late_lines").alias("late_lines"),
    )
    month_index = year("reported") * 12 + month("reported")
    gap_months = (
        lead(month_index).over(Window.partitionBy("station").orderBy("reported"))
        - month_index
        - 1
    )
    gap_filled = (
        monthly.withColumn("silent_after", coalesce(gap_months, lit(0)))
        .withColumn("step", explode(sequence(lit(0), "silent_after")))
        .withColumns(
            {
                name: when(col("step") == 0, col(name)).otherwise(0)
                for name in monthly.columns[2:]
            }
        )
    )
    start_date = add_months("reported", "step")
    return gap_filled.select(
        "station",
        month_label(start_date).alias("month"),
        col("days").alias("days_reported"),
        col("hours").alias("hours_with_dry"),
        (col("hours") / (dayofmonth(last_day(start_date)) * 24)).alias("coverage"),
        "late_lines",
    )


def physical_consistency_checks(readings: DataFrame) -> DataFrame:
    """Return one row per line and violated physical constraint. Requires line_id and the :data:`CHECKED_FIELDS`."""
    min_temp, max_temp = VALID_TEMPERATURE_RANGE
    violation_conditions = {
        "temperature_range": (least("dry", "wet", "dew") < min_temp)
        | (greatest("dry", "wet", "dew") > max_temp),
        "humidity_range": ~col("humidity").between(0, 100),
        "direction_range": ~col("direction").between(0, 360),
        "wet_above_dry": col("wet") > col("dry") + 1,
        "dew_above_dry": col("dew") > col("dry") + 1,
        "gust_below_wind": col("gust") < col("wind"),
    }
    violated_rules = array(
        *(when(condition, rule) for rule, condition in violation_conditions.items())
    )
    violations = readings.select(
        "line_id", explode(violated_rules).alias("rule"), "station"
    )
    return violations.filter(col("rule").isNotNull()).distinct()


def temperature_points(readings: DataFrame) -> DataFrame:
    """Deduplicate non-null temperatures by station and ``second``, keeping the one with the highest line_id."""
    points = readings.select(
        "station",
        "line_id",
        evaluate_once(second=to_epoch_seconds("ts"), dry=col("dry")),
    )
    return latest_points(points.filter(col("dry").isNotNull()), STATION, "dry")


def temperature_spikes(
    points: DataFrame, min_jump: float = 20.0, max_gap_hours: int = 6
) -> DataFrame:
    """Return points that are more than ``min_jump`` above both the previous and next point, or that far below both."""
    max_gap_seconds = max_gap_hours * HOUR
    blocks, window = overlapping_blocks(
        points,
        STATION,
        "second",
        BLOCK_SECONDS,
        before=max_gap_seconds,
        after=max_gap_seconds,
    )
    second, dry = col("second"), col("dry")
    with_adjacent = blocks.withColumns(
        {
            "previous_dry": when(
                second - lag(second).over(window) <= max_gap_seconds,
                lag(dry).over(window),
            ),
            "next_dry": when(
                lead(second).over(window) - second <= max_gap_seconds,
                lead(dry).over(window),
            ),
        }
    )
    prev_delta = dry - col("previous_dry")
    next_delta = dry - col("next_dry")
    is_spike = ((prev_delta > min_jump) & (next_delta > min_jump)) | (
        (prev_delta < -min_jump) & (next_delta < -min_jump)
    )
    return with_adjacent.filter(col("at_home") & is_spike).select(
        "station",
        from_epoch_seconds(second).alias("ts"),
        "dry",
        "previous_dry",
        "next_dry",
    )


def stuck_sensor_runs(
    points: DataFrame, min_hours: int = 24, max_gap_hours: int = 6
) -> DataFrame:
    """Return runs of at least ``min_hours`` during which a station's temperature stayed constant."""
    runs = constant_runs(
        points,
        STATION,
        "dry",
        max_gap=max_gap_hours * HOUR,
        min_length=min_hours * HOUR,
    )
    return runs.select(
        "station",
        from_epoch_seconds("first").alias("first_ts"),
        from_epoch_seconds("last").alias("last_ts"),
        "dry",
        "points",
    )


def daily_summary_mismatches(readings: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Return days whose hourly temperatures fall outside the range in the station's latest summary for that day.

    Requires dry, line_id, received_at, REPORT_TYPE and the raw :data:`REPORTED_HIGH` and :data:`REPORTED_LOW`.
    """
    summaries = readings.filter(trim("REPORT_TYPE") == DAY_SUMMARY).select(
        "station",
        "day",
        *VERSION_COLUMNS,
        number(REPORTED_HIGH).alias("reported_high"),
        number(REPORTED_LOW).alias("reported_low"),
    )
    observed = readings.groupBy("station", "day").agg(
        F.max("dry").alias("hourly_high"), F.min("dry").alias("hourly_low")
    )
    too_high = col("hourly_high") > col("reported_high") + tolerance
    too_low = col("hourly_low") < col("reported_low") - tolerance
    latest_summaries = newest_per_key(summaries, ["station", "day"]).drop(
        *VERSION_COLUMNS
    )
    return latest_summaries.join(observed, ["station", "day"]).filter(
        too_high | too_low
    )


def check_monthly_summaries(readings: DataFrame) -> DataFrame:
    """Compare each station's latest reported monthly mean temperature with the mean of its hourly readings.

    ``coverage`` is the fraction of the month's days with a temperature. A large ``difference`` suggests a faulty
    summary when coverage is near 1, or an unreliable hourly mean when it is low. Requires dry, line_id, received_at,
    REPORT_TYPE and the raw :data:`REPORTED_MEAN`.
    """
    keys = ["station", "month"]
    summaries = readings.filter(trim("REPORT_TYPE") == MONTH_SUMMARY)
    latest_summaries = newest_per_key(
        summaries.select(
            *keys, *VERSION_COLUMNS, number(REPORTED_MEAN).alias("reported_mean")
        ),
        keys,
    )
    day_bit = when(
        col("dry").isNotNull(),
        call_function("shiftleft", lit(1), dayofmonth("day") - 1),
    )
    observed = readings.groupBy(keys).agg(
        avg("dry").alias("hourly_mean"),
        (bit_count(bit_or(day_bit)) / dayofmonth(last_day(month_start("month")))).alias(
            "coverage"
        ),
    )
    joined = latest_summaries.drop(*VERSION_COLUMNS).join(observed, keys)
    return joined.withColumn(
        "difference", col("hourly_mean") - col("reported_mean")
    ).dropna()


def arrival_delays(
    readings: DataFrame, threshold_days: Sequence[int] = (1, 2, 7, 30, 90, 365)
) -> DataFrame:
    """Count late readings per month and delay threshold, i.e. those a watermark of that length would drop.

    Requires received_at.
    """
    delay = to_epoch_seconds("received_at") - to_epoch_seconds("ts")
    late_counts = [count_if(col("delay") > days * DAY) for days in threshold_days]
    return (
        readings.withColumn("delay", delay)
        .groupBy("month")
        .agg(
            count("*").alias("readings"),
            map_from_arrays(lit(list(threshold_days)), array(*late_counts)).alias("by"),
        )
        .select("month", explode("by").alias("limit_days", "late"), "readings")
        .withColumn("late_share", col("late") / col("readings"))
    )


def screened_monthly_averages(readings: DataFrame) -> DataFrame:
    """Compare monthly mean temperatures before and after corrections, range validation and equal hourly weighting.

    Requires dry, line_id, received_at and REPORT_TYPE.
    """
    raw_means = mean_temperatures(readings, *LOCATION, "month").withColumnRenamed(
        "dry", "raw_mean"
    )
    reports = readings.select(
        "station",
        "ts",
        text("REPORT_TYPE").alias("report_type"),
        *VERSION_COLUMNS,
        *LOCATION,
        "dry",
    )
    corrected = newest_per_key(reports, REPORT_KEY).withColumn(
        "dry", valid_temperature_or_null("dry")
    )
    screened_means = (
        mean_temperatures(
            corrected,
            *LOCATION,
            month_label("ts").alias("month"),
            to_epoch_hours("ts").alias("hour"),
        )
        .groupBy(*LOCATION, "month")
        .agg(count("*").cast("int").alias("hours"), avg("dry").alias("screened_mean"))
    )
    joined = raw_means.join(screened_means, [*LOCATION, "month"], "left").fillna(
        {"hours": 0}
    )
    return joined.withColumn("shift", col("screened_mean") - col("raw_mean"))
