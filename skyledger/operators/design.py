"""Weather statistics for engineering design: rainfall return levels and the typical meteorological year."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    cume_dist,
    explode,
    lit,
    ln,
    min_by,
    month,
    stddev_samp,
    year,
)

from skyledger.functions.clock import from_epoch_hours, to_epoch_hours
from skyledger.operators.averages import field_means
from skyledger.schema import DEFAULT_FIELDS
from skyledger.workspace import materialize

# Scores that differ by no more than this are tied.
_TIE_TOLERANCE = 1e-9


def rainfall_return_levels(
    readings: DataFrame,
    durations: Sequence[int] = (1, 3, 6, 12, 24),
    return_years: Sequence[int] = (2, 10, 100),
) -> DataFrame:
    """Estimate rainfall return levels per station, duration (hours) and return period (years) with a Gumbel fit.

    Reports within an hour are cumulative, so the hourly amount is their maximum. The fit uses the method of moments
    and requires at least two annual maxima. Readings are aggregated by hour first, so the date range bounds the size
    of each station's window partition.
    """
    hourly = (
        readings.filter(col("precipitation") >= 0)
        .groupBy(
            "station", to_epoch_hours("ts").alias("hour"), year("day").alias("year")
        )
        .agg(F.max("precipitation").alias("amount"))
    )
    window = Window.partitionBy("station").orderBy("hour")
    rolling_totals = (
        F.sum("amount").over(window.rangeBetween(1 - hours, 0)).alias(str(hours))
        for hours in durations
    )
    moments = (
        hourly.select("station", "year", *rolling_totals)
        .unpivot(["station", "year"], None, "hours", "total")
        .groupBy("station", col("hours").cast("int").alias("hours"), "year")
        .agg(F.max("total").alias("maximum"))
        .groupBy("station", "hours")
        .agg(
            count("*").cast("int").alias("years"),
            F.max("maximum").alias("record"),
            avg("maximum").alias("mean"),
            stddev_samp("maximum").alias("deviation"),
        )
    )
    frequency_factor = (
        -math.sqrt(6)
        / math.pi
        * (np.euler_gamma + ln(-ln(1 - 1 / col("return_years"))))
    )
    return_level = (col("mean") + col("deviation") * frequency_factor).alias("level")
    periods = moments.filter(col("years") >= 2).withColumn(
        "return_years", explode(lit(list(return_years)))
    )
    return periods.select(
        "station", "hours", "return_years", "years", "record", return_level
    )


def _select_typical_months(hourly: DataFrame) -> DataFrame:
    """Select the most typical year per station and calendar month using the Finkelstein-Schafer statistic."""
    month_keys = ["station", "calendar_month"]
    metrics = {"high": F.max, "low": F.min, "peak_wind": F.max}
    daily = hourly.groupBy(*month_keys, "year", "day").agg(
        *(agg(name).alias(name) for name, agg in metrics.items())
    )
    long_term_window = Window.partitionBy(*month_keys)
    year_window = Window.partitionBy(*month_keys, "year")
    cdf_differences = (
        F.abs(
            cume_dist().over(year_window.orderBy(name))
            - cume_dist().over(long_term_window.orderBy(name))
        )
        for name in metrics
    )
    return (
        daily.dropna(subset=list(metrics))
        .repartition(*month_keys)
        .withColumn("gap", sum(cdf_differences) / len(metrics))
        .groupBy(*month_keys, "year")
        .agg(count("*").alias("days"), avg("gap").alias("score"))
        .withColumn("most_days", F.max("days").over(long_term_window))
        .filter(2 * col("days") >= col("most_days"))
        .withColumn("least_score", F.min("score").over(long_term_window))
        .filter(col("score") <= col("least_score") + _TIE_TOLERANCE)
        .groupBy(*month_keys)
        .agg(F.min("year").alias("year"), min_by("score", "year").alias("score"))
    )


def typical_weather_year(readings: DataFrame) -> DataFrame:
    """Return each station's hourly means, taking each calendar month from its most representative year.

    Months are compared with the long-term distributions of daily high, low and peak wind, using days that have both
    temperature and wind data. A month is eligible if it has at least half as many such days as the same month in the
    best-covered year. Ties are broken by earliest year.
    """
    hourly = materialize(
        readings.groupBy("station", "day", to_epoch_hours("ts").alias("hour")).agg(
            *field_means(DEFAULT_FIELDS),
            F.max("dry").alias("high"),
            F.min("dry").alias("low"),
            F.max("wind").alias("peak_wind"),
        )
    ).withColumns({"calendar_month": month("day"), "year": year("day")})
    return hourly.join(
        _select_typical_months(hourly), ["station", "calendar_month", "year"]
    ).select(
        "station",
        from_epoch_hours("hour").alias("hour"),
        "calendar_month",
        "score",
        "dry",
        "wet",
        "wind",
    )
