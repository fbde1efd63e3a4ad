"""Impute wet-bulb temperature where stations don't report it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, when

from skyledger.models.linear import clip_and_fill, fit_robust
from skyledger.operators.quality import valid_temperature_or_null
from skyledger.schema import DEW, DRY, HUMIDITY, WET
from skyledger.workspace import materialize

FIELDS = (DEW, DRY, HUMIDITY, WET)


def impute_wet_bulb(readings: DataFrame, train_cutoff: datetime.date) -> DataFrame:
    """Train on wet-bulb readings before ``train_cutoff`` and return (line_id, observed, predicted) for all other rows.

    The wet-bulb depression (dry bulb minus wet bulb) is modelled as a polynomial in temperature and dryness of the air.
    Readings without a temperature or humidity are dropped. Requires line_id and the :data:`FIELDS`.
    """
    records = readings.select(
        "line_id",
        (col("day") < train_cutoff).alias("early"),
        *(field.name for field in FIELDS),
    )
    records = materialize(records.distinct()).filter(
        col("dry").isNotNull() & col("humidity").isNotNull()
    )

    # Fallback for sentinel values such as 999: relative humidity decays by about 3.5% per degree above the dew point.
    estimated_humidity = exp(-0.035 * F.abs(col("dry") - col("dew")))
    reported_humidity = when(col("humidity").between(0, 100), col("humidity") / 100)
    dryness = 1 - coalesce(reported_humidity, estimated_humidity, lit(0.7))
    scaled_temp = clip_and_fill(valid_temperature_or_null("dry") / 100, 2)
    terms = {
        f"term_{i}_{j}": dryness**i * scaled_temp**j
        for i in (1, 2, 3)
        for j in (0, 1, 2)
    }
    examples = records.withColumns(terms)

    is_training = col("early") & col("wet").isNotNull()
    depression = valid_temperature_or_null("dry") - valid_temperature_or_null("wet")
    training = examples.filter(is_training & depression.isNotNull())
    prediction = fit_robust(
        training, list(terms), depression, usual_error=1.0, ridge=1e-3
    )
    return examples.filter(~is_training).select(
        "line_id",
        col("wet").alias("observed"),
        (col("dry") - clip_and_fill(prediction, 60)).alias("predicted"),
    )
