"""Climate summaries of dated readings.

Each operator first reduces the readings to hours, days or months with a partial aggregation. The size of each
station's window partition is therefore bounded by the date range, regardless of how often the station reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    count_if,
    date_from_unix_date,
    explode,
    first,
    floor,
    greatest,
    hour,
    least,
    lit,
    radians,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    unix_date,
    when,
)

from skyledger.functions.clock import (
    from_epoch_hours,
    hour_bitmask,
    month_label,
    to_epoch_hours,
)
from skyledger.operators.averages import (
    field_means,
    unpivot_non_null_fields,
    mean_temperatures,
)
from skyledger.operators.layers import with_valid_coordinates
from skyledger.operators.routing import lookup_day_activity
from skyledger.operators.timeline import merge_intervals
from skyledger.schema import LOCATION, SKY, STATION, WEATHER, Field

# Matches a space-delimited weather token such as -RA:02: an optional intensity, a two-letter code and a number.
_WEATHER_TOKEN = r"(?<![^ ])([+-]?[A-Z]{2}):[0-9]++(?![^ ])"

# A cloud layer such as BKN:07 50 has a cover type, a code and, unless the sky is clear, a base in hundreds of feet.
# Cover types are ordered by increasing coverage; BKN and above count as a ceiling.
SKY_COVERS = ("CLR", "FEW", "SCT", "BKN", "OVC", "VV")
_SKY_COVER = rf"(?<![^ ])({'|'.join(SKY_COVERS)}):[0-9]++(?![^ ])"
_CEILING = r"(?<![^ ])(?:BKN|OVC|VV):[0-9]++ ([0-9]{1,3})(?![^ ])"


def _year() -> Column:
    return substring("month", 1, 4).cast("int")


def _calendar_month() -> Column:
    return substring("month", 6, 2).cast("int")


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per station and day. Requires the dry, wind and gust fields."""
    hottest_first = when(col("dry").isNotNull(), struct(-col("dry"), "ts"))
    return readings.groupBy("station", "day").agg(
        count("*").alias("readings"),
        F.min("dry").alias("low"),
        F.max("dry").alias("high"),
        avg("dry").alias("mean"),
        F.min(hottest_first)["ts"].alias("high_at"),
        avg("wind").alias("mean_wind"),
        greatest(F.max("wind"), F.max("gust")).alias("peak_wind"),
    )


def diurnal_cycle(readings: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute means per location, calendar month and hour of day, plus the dry-bulb departure from the cycle mean."""
    hourly = readings.groupBy(
        *LOCATION, _calendar_month().alias("calendar_month"), hour("ts").alias("hour")
    ).agg(count("*").alias("readings"), *field_means(fields))
    cycle_window = Window.partitionBy(*LOCATION, "calendar_month")
    return hourly.withColumn(
        "dry_departure", col("dry") - avg("dry").over(cycle_window)
    )


def weekday_weekend_means(
    readings: DataFrame, fields: Sequence[Field], days: DataFrame
) -> DataFrame:
    """Average each location's daily means over weekdays and weekends, as classified by the ``days`` lookup table."""
    daily = readings.groupBy(*LOCATION, "day").agg(*field_means(fields))
    classified_days = lookup_day_activity(daily, days, "day").filter(
        col("is_weekday").isNotNull()
    )
    weekday_value = when(col("is_weekday"), col("value"))
    weekend_value = when(~col("is_weekday"), col("value"))
    return (
        unpivot_non_null_fields(classified_days, fields, [*LOCATION, "is_weekday"])
        .groupBy(*LOCATION, "field")
        .agg(
            count(weekday_value).cast("int").alias("weekdays"),
            count(weekend_value).cast("int").alias("weekend_days"),
            avg(weekday_value).alias("weekday_mean"),
            avg(weekend_value).alias("weekend_mean"),
        )
        .withColumn("difference", col("weekend_mean") - col("weekday_mean"))
    )


def monthly_anomalies(
    values: DataFrame, keys: Sequence[str] = (*LOCATION, "field")
) -> DataFrame:
    """Compute monthly anomalies and year-over-year changes. A calendar month's normal requires two years of data."""
    month_window = Window.partitionBy(*keys, "calendar_month")
    prior_year_window = month_window.orderBy("year").rangeBetween(-1, -1)
    normal = when(
        count("value").over(month_window) >= 2, avg("value").over(month_window)
    )
    return (
        values.withColumns({"year": _year(), "calendar_month": _calendar_month()})
        .withColumns(
            {
                "normal": normal,
                "year_change": col("value") - first("value").over(prior_year_window),
            }
        )
        .select(
            *keys,
            "month",
            "value",
            "normal",
            (col("value") - col("normal")).alias("anomaly"),
            "year_change",
        )
    )


def global_anomaly_series(readings: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Compute the global monthly temperature anomaly. Grid cells are area-weighted so dense clusters don't dominate."""
    monthly = mean_temperatures(readings, *LOCATION, "month").withColumnRenamed(
        "dry", "value"
    )
    anomalies = with_valid_coordinates(
        monthly_anomalies(monthly, LOCATION).filter(col("anomaly").isNotNull())
    )
    cells = anomalies.groupBy(
        "month",
        least(
            floor((col("x") + 180) / cell_degrees), lit(360 // cell_degrees - 1)
        ).alias("column"),
        least(
            floor((col("y") + 90) / cell_degrees), lit(180 // cell_degrees - 1)
        ).alias("row"),
    ).agg(count("*").alias("locations"), avg("anomaly").alias("anomaly"))
    area_weight = cos(radians((col("row") + 0.5) * cell_degrees - 90))
    return cells.groupBy("month").agg(
        F.sum("locations").alias("locations"),
        count("*").cast("int").alias("cells"),
        (F.sum(area_weight * col("anomaly")) / F.sum(area_weight)).alias("anomaly"),
    )


def degree_days(readings: DataFrame, base: float = 65.0) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    daily = readings.groupBy("station", "day").agg(
        ((F.min("dry") + F.max("dry")) / 2 - base).alias("excess")
    )
    monthly = (
        daily.filter(col("excess").isNotNull())
        .groupBy("station", month_label("day").alias("month"))
        .agg(
            count("*").cast("int").alias("days"),
            F.sum(greatest(-col("excess"), lit(0.0))).alias("heating"),
            F.sum(greatest("excess", lit(0.0))).alias("cooling"),
        )
    )
    ytd_window = Window.partitionBy("station", _year()).orderBy("month")
    return monthly.withColumns(
        {
            f"{kind}_to_date": F.sum(kind).over(ytd_window)
            for kind in ("heating", "cooling")
        }
    )


def heat_waves(
    readings: DataFrame, percentile: int = 85, min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive days whose high is at or above the given percentile of the station's daily highs."""
    highs = (
        readings.groupBy("station", "day")
        .agg(F.max("dry").alias("high"))
        .filter(col("high").isNotNull())
    )
    station_window = Window.partitionBy("station")
    is_hot = (
        count("*").over(station_window.orderBy("high")) * 100
        >= count("*").over(station_window) * percentile
    )
    hot_days = (
        highs.withColumn("hot", is_hot)
        .filter("hot")
        .withColumn("threshold", F.min("high").over(station_window))
        .withColumns({"first": unix_date("day"), "last": unix_date("day")})
    )
    aggs = (
        count("*").cast("int").alias("days"),
        F.max("high").alias("peak"),
        F.min("threshold").alias("threshold"),
    )
    return (
        merge_intervals(hot_days, STATION, 1, *aggs)
        .filter(col("days") >= min_days)
        .select(
            "station",
            date_from_unix_date("first").alias("first_day"),
            date_from_unix_date("last").alias("last_day"),
            "days",
            "peak",
            "threshold",
        )
    )


def precipitation_events(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize each station's wet hours into events. Reports within an hour are cumulative, so use their maximum."""
    wet_hours = (
        readings.filter(col("precipitation") > 0)
        .groupBy("station", to_epoch_hours("ts").alias("first"))
        .agg(F.max("precipitation").alias("amount"))
        .withColumn("last", col("first"))
    )
    aggs = (
        count("*").cast("int").alias("wet_hours"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("peak"),
    )
    return merge_intervals(wet_hours, STATION, max_gap_hours, *aggs).select(
        "station",
        from_epoch_hours("first").alias("first_hour"),
        from_epoch_hours("last").alias("last_hour"),
        "wet_hours",
        "total",
        "peak",
    )


def weather_type_hours(readings: DataFrame) -> DataFrame:
    """Count hours and days per station, month and weather code. Requires the raw present-weather column."""
    tokens = regexp_extract_all(
        substring_index(WEATHER.column, "|", 1), lit(_WEATHER_TOKEN), 1
    )
    daily = (
        readings.filter(col(WEATHER.column) != "")
        .select(
            "station",
            "day",
            hour_bitmask("ts").alias("hour"),
            explode(tokens).alias("token"),
        )
        .groupBy("station", "day", substring("token", -2, 2).alias("code"))
        .agg(
            bit_or("hour").alias("hours"),
            bit_or(when(col("token").startswith("+"), col("hour")).otherwise(0)).alias(
                "heavy_hours"
            ),
        )
    )
    return daily.groupBy("station", month_label("day").alias("month"), "code").agg(
        F.sum(bit_count("hours")).cast("int").alias("hours"),
        count("*").cast("int").alias("days"),
        F.sum(bit_count("heavy_hours")).cast("int").alias("heavy_hours"),
    )


def sky_cover_hours(readings: DataFrame, low_ceiling_feet: int = 1000) -> DataFrame:
    """Count hours per station, month and sky cover, using each hour's cloudiest report. Requires the raw sky column.

    Also counts how many of those hours had a ceiling below ``low_ceiling_feet`` and returns the lowest ceiling in feet.
    """
    covers = regexp_extract_all(SKY.column, lit(_SKY_COVER), 1)
    ceiling = (
        array_min(regexp_extract_all(SKY.column, lit(_CEILING), 1).cast("array<int>"))
        * 100
    )
    cover_order = lit(list(SKY_COVERS))
    hourly = (
        readings.withColumn("ceiling", ceiling)
        .withColumn("cover", explode(covers))
        .groupBy("station", "month", to_epoch_hours("ts"))
        .agg(
            F.max(array_position(cover_order, col("cover"))).alias("rank"),
            F.min("ceiling").alias("ceiling"),
        )
    )
    return hourly.groupBy(
        "station", "month", cover_order[col("rank") - 1].alias("cover")
    ).agg(
        count("*").cast("int").alias("hours"),
        count_if(col("ceiling") < low_ceiling_feet)
        .cast("int")
        .alias("low_ceiling_hours"),
        F.min("ceiling").alias("lowest_ceiling"),
    )
