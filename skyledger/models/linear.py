"""Linear models fitted with MLlib and applied as column expressions, so that scoring stays in whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, greatest, least, lit, nanvl

from skyledger.operators.skew import estimate_num_partitions
from skyledger.workspace import cached

# Cached examples take about twenty times their size on disk, so a scan's input splits are too large for one task.
_EXAMPLES_PER_TASK = 250_000


def clip_and_fill(value: Column, limit: float) -> Column:
    """Clip a feature or label to ±``limit`` to bound the leverage of outliers, and fill nulls and NaNs with 0."""
    filled = coalesce(nanvl(value, lit(0.0)), lit(0.0))
    return least(greatest(filled, lit(-float(limit))), lit(float(limit)))


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], features: Sequence[str]
) -> Column:
    return sum(
        (col(name) * float(weight) for name, weight in zip(features, coefficients)),
        lit(float(intercept)),
    )


def _assemble_features(
    examples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labelled = examples.select(*features, label.cast("double").alias("label"))
    count = examples.count()
    if count > _EXAMPLES_PER_TASK:
        labelled = labelled.repartition(
            estimate_num_partitions(examples.sparkSession, count, _EXAMPLES_PER_TASK)
        )
    return assembler.transform(labelled)


def fit_robust(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    usual_error: float,
    ridge: float,
) -> Column:
    """Fit a robust linear regression and return a column predicting ``label``, or 0 if there are no examples.

    A second fit downweights examples whose absolute residual in the first exceeds ``usual_error``, as in Huber loss.
    """
    with cached(_assemble_features(examples, features, label)) as training:
        if training.isEmpty():
            return lit(0.0)
        regression = LinearRegression(
            solver="normal", regParam=ridge, weightCol="weight"
        )
        weight = lit(1.0)
        for _ in range(2):
            model = regression.fit(training.withColumn("weight", weight))
            prediction = _linear_predictor(
                model.intercept, model.coefficients, features
            )
            weight = usual_error / greatest(
                F.abs(col("label") - prediction), lit(usual_error)
            )
        return prediction


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: Column, ridge: float
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true, or 0 if there are no examples."""
    with cached(_assemble_features(examples, features, label)) as training:
        positive_rate = training.agg(avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return lit(float(positive_rate or 0))
        model = LogisticRegression(regParam=ridge, tol=1e-4).fit(training)
        return 1 / (
            1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
        )
