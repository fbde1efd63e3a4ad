"""Enrichment and routing by day of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    format_string,
    initcap,
    lit,
    translate,
    when,
)

from skyledger.functions.clock import DAY_NAMES, day_name, day_type

# Route group prefixes and the weekday message template.
WEEKDAY_GROUP = "weekday_activities"
WEEKEND_GROUP = "weekend_activities"
BUSY_MESSAGE = "It's %s and I'm busy with %s."


def lookup_day_activity(
    df: DataFrame, day_lookup: DataFrame, time_col: str
) -> DataFrame:
    """Add day_name from ``time_col``, plus is_weekday and activity from ``day_lookup`` (null if there is no match)."""
    # Safe to broadcast: day names are unique, so at most seven rows pass the filter.
    broadcast_lookup = broadcast(day_lookup.filter(col("day_name").isin(*DAY_NAMES)))
    with_day_name = df.withColumn("day_name", day_name(time_col))
    return with_day_name.join(broadcast_lookup, "day_name", "left").select(
        *with_day_name.columns, "is_weekday", "activity"
    )


def with_day_labels(df: DataFrame) -> DataFrame:
    """Add the route for each row's activity and, on weekdays, its message."""
    route_group = when(col("is_weekday"), WEEKDAY_GROUP).otherwise(WEEKEND_GROUP)
    return df.withColumns(
        {
            "route": concat(route_group, lit("."), translate("activity", " ", "_")),
            "message": when(
                col("is_weekday"),
                format_string(BUSY_MESSAGE, initcap("day_name"), "activity"),
            ),
        }
    )


def with_day_type(df: DataFrame, time_col: str) -> DataFrame:
    """Add day_type based only on the calendar: 'weekday', 'weekend', or null if ``time_col`` is null."""
    return df.withColumn("day_type", day_type(time_col))
