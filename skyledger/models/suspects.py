"""Score how likely a temperature is to be suspect, using a classifier trained on the source's quality flags."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    log,
    try_divide,
    when,
)

from skyledger.functions.cells import flagged_number
from skyledger.functions.clock import HOUR, to_epoch_seconds
from skyledger.functions.expressions import evaluate_once
from skyledger.models.linear import clip_and_fill, fit_probability
from skyledger.operators.timeline import BLOCK_SECONDS, overlapping_blocks
from skyledger.schema import DEW, DRY, HUMIDITY, STATION, WET
from skyledger.workspace import materialize

FIELDS = (DEW, DRY, HUMIDITY, WET)

_WINDOW_RADIUS_SECONDS = 13 * HOUR

# The constants of the Magnus formula for saturation vapour pressure, in degrees Celsius.
_MAGNUS_A, _MAGNUS_B = 17.625, 243.04


def _implied_temperature() -> Column:
    """Return the dry-bulb temperature implied by the reading's dew point and relative humidity."""
    dew_celsius = (col("dew") - 32) / 1.8
    humidity = when(col("humidity").between(1, 100), col("humidity") / 100)
    exponent = try_divide(dew_celsius * _MAGNUS_A, dew_celsius + _MAGNUS_B) - log(
        humidity
    )
    return try_divide(exponent * _MAGNUS_B, _MAGNUS_A - exponent) * 1.8 + 32


def detect_suspect_readings(
    readings: DataFrame, train_cutoff: datetime.date
) -> DataFrame:
    """Train on temperatures before ``train_cutoff`` and return (line_id, value, flagged, score) for the rest.

    The features measure how far a temperature deviates from adjacent readings in time and from the value implied by
    the other fields in its row. Flags are used only as labels. Requires line_id, the raw dry-bulb column and the
    :data:`FIELDS`.
    """
    deduplicated = (
        readings.select(
            "line_id",
            "station",
            to_epoch_seconds("ts").alias("second"),
            (col("day") < train_cutoff).alias("early"),
            evaluate_once(plain=col("dry"), doubted=flagged_number(DRY.column)),
            "dew",
            "humidity",
            "wet",
        )
        .withColumns(
            {
                "value": coalesce("plain", "doubted"),
                "flagged": col("doubted").isNotNull(),
            }
        )
        .filter(col("value").isNotNull())
        .drop("plain", "doubted")
        .distinct()
    )
    blocks, window = overlapping_blocks(
        deduplicated,
        STATION,
        "second",
        BLOCK_SECONDS,
        _WINDOW_RADIUS_SECONDS,
        _WINDOW_RADIUS_SECONDS,
    )
    ordered_window = window.orderBy("second", "line_id")
    value = col("value")

    def abs_diff_at(offset: int) -> Column:
        in_range = (
            F.abs(lead("second", offset).over(ordered_window) - col("second"))
            <= _WINDOW_RADIUS_SECONDS
        )
        return when(in_range, F.abs(lead(value, offset).over(ordered_window) - value))

    diffs = array_sort(array(*map(abs_diff_at, (-2, -1, 1, 2))))
    features = {
        "nearest_gap": col("gaps")[0],
        "typical_gap": coalesce(col("gaps")[1], col("gaps")[0]),
        "moisture_gap": F.abs(value - _implied_temperature()),
        "below_wet": greatest(greatest("wet", "dew") - value, lit(0.0)),
    }
    with_features = blocks.withColumn("gaps", diffs).withColumns(
        {name: clip_and_fill(expr, 30) for name, expr in features.items()}
    )
    examples = materialize(
        with_features.filter("at_home").select(
            "line_id", "value", "flagged", "early", *features
        )
    )
    score = fit_probability(
        examples.filter("early"), list(features), col("flagged"), ridge=1e-3
    )
    return examples.filter(~col("early")).select(
        "line_id", "value", "flagged", score.alias("score")
    )
