"""Forecast a station's mean temperature one day ahead."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    date_add,
    first,
    hour,
    pmod,
    sin,
    struct,
    unix_date,
    when,
)

from skyledger.functions.clock import DAY, to_epoch_seconds
from skyledger.models.linear import clip_and_fill, fit_robust
from skyledger.operators.quality import valid_temperature_or_null
from skyledger.workspace import materialize

# Lookback windows as day offsets: the previous day, two recent periods and the same season last year.
_LOOKBACKS = {
    "day_before": (-1, -1),
    "ten_days": (-10, 0),
    "forty_days": (-40, 0),
    "last_year": (-390, -340),
}
_EVENING_HOUR = 18


def _diurnal_phase(epoch_seconds: Column) -> Column:
    return pmod(epoch_seconds, DAY) * (2 * math.pi / DAY)


def _build_daily_features(readings: DataFrame) -> DataFrame:
    temperatures = readings.select(
        "station",
        "day",
        "ts",
        "dry",
        to_epoch_seconds("ts").alias("second"),
        valid_temperature_or_null("dry").alias("sound"),
    )
    valid_seconds = when(col("sound").isNotNull(), col("second"))
    daily_features = temperatures.groupBy("station", "day").agg(
        avg("dry").alias("previous"),
        coalesce(avg("sound"), avg("dry")).alias("level"),
        avg(when(hour("ts") >= _EVENING_HOUR, col("sound"))).alias("evening"),
        avg(cos(_diurnal_phase(valid_seconds))).alias("mean_cos"),
        avg(sin(_diurnal_phase(valid_seconds))).alias("mean_sin"),
        F.max(struct(valid_seconds.alias("second"), "sound")).alias("latest"),
    )
    return daily_features.filter(col("previous").isNotNull())


def forecast_next_day(readings: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Train on days before ``cutoff_date`` and forecast each day from then on whose previous day has a temperature.

    A single model for all stations predicts the change in daily mean temperature. Its features cover end-of-day
    readings, observation times and differences from the lookback averages. Returns the columns station, day, previous,
    actual and predicted.
    """
    station_window = Window.partitionBy("station").orderBy(unix_date("day"))
    daily_mean = col("level")
    features = {
        "last_reading": col("latest.sound") - daily_mean,
        "last_cos": cos(_diurnal_phase(col("latest.second"))),
        "last_sin": sin(_diurnal_phase(col("latest.second"))),
        "mean_cos": col("mean_cos"),
        "mean_sin": col("mean_sin"),
        "evening": col("evening") - daily_mean,
        **{
            name: avg(daily_mean).over(station_window.rangeBetween(*bounds))
            - daily_mean
            for name, bounds in _LOOKBACKS.items()
        },
    }
    examples = materialize(
        _build_daily_features(readings).select(
            "station",
            date_add("day", 1).alias("target"),
            "previous",
            first("previous").over(station_window.rangeBetween(1, 1)).alias("actual"),
            "level",
            *(clip_and_fill(value, 15).alias(name) for name, value in features.items()),
        )
    )
    is_before_cutoff = col("target") < cutoff_date
    training = examples.filter(is_before_cutoff & col("actual").isNotNull())
    predicted_change = fit_robust(
        training,
        list(features),
        clip_and_fill(col("actual") - daily_mean, 30),
        usual_error=4.0,
        ridge=0.05,
    )
    return examples.filter(~is_before_cutoff).select(
        "station",
        col("target").alias("day"),
        "previous",
        "actual",
        clip_and_fill(daily_mean + predicted_change, 1e6).alias("predicted"),
    )
