"""Exact order statistics and robust means.

Both require all of a group's distinct values. Groups too large for a single task fall back to a slower, distributed
algorithm that produces the same result.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    first,
    floor,
    lit,
    max_by,
    median,
    size,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from skyledger.functions.expressions import bind
from skyledger.operators.averages import unpivot_non_null_fields, unpivot_fields
from skyledger.operators.skew import with_row_number
from skyledger.schema import Field
from skyledger.workspace import materialize

# Per-group limits on the readings aggregated in a single task and the distinct values collected into a single row.
MAX_READINGS = 1_000_000
MAX_BINS = 100_000

# Prevents floating-point error from clipping a group whose values are all equal.
_CLIP_MARGIN = 1e-6


def _find_large_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    return materialize(
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )


def spread_statistics(
    readings: DataFrame,
    fields: Sequence[Field],
    keys: Sequence[str],
    max_readings: int = MAX_READINGS,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, exact median and maximum per group and field."""
    large_groups = _find_large_groups(readings, keys, max_readings)
    if large_groups.isEmpty():
        return _compute_spread_directly(readings, fields, keys)
    small_group_stats = _compute_spread_directly(
        readings.join(large_groups, list(keys), "left_anti"), fields, keys
    )
    values = unpivot_non_null_fields(
        readings.join(large_groups, list(keys), "left_semi"), fields, keys
    )
    return small_group_stats.unionByName(
        _compute_spread_in_blocks(values, [*keys, "field"], max_readings)
    )


def _compute_spread_directly(
    readings: DataFrame, fields: Sequence[Field], keys: Sequence[str]
) -> DataFrame:
    aggs = {
        "numbers": F.count,
        "mean": avg,
        "stddev": F.stddev,
        "low": F.min,
        "median": median,
        "high": F.max,
    }
    summaries = (
        struct(*(agg(field.name).alias(name) for name, agg in aggs.items())).alias(
            field.name
        )
        for field in fields
    )
    field_stats = unpivot_fields(readings.groupBy(*keys).agg(*summaries), fields, keys)
    return field_stats.select(*keys, "field", "value.*").filter(col("numbers") > 0)


def _compute_spread_in_blocks(
    values: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Compute spread statistics from a sorted histogram, accumulating counts in blocks of distinct values."""
    value = col("value")
    count = col("count")
    total_count = col("numbers")
    bins = with_row_number(
        materialize(values.groupBy(*keys, "value").count()), keys, ["value"]
    )
    bins = bins.withColumn("block", floor(col("position") / block_size))
    group_window = Window.partitionBy(*keys)
    blocks = bins.groupBy(*keys, "block").agg(
        (F.sum(F.sum(count)).over(group_window.orderBy("block")) - F.sum(count)).alias(
            "before"
        ),
        F.sum(F.sum(count)).over(group_window).alias("numbers"),
        F.sum(F.sum(value * count)).over(group_window).alias("total"),
    )
    cumulative_count = col("before") + F.sum(count).over(
        Window.partitionBy(*keys, "block").orderBy("value")
    )
    deviation = value - col("total") / total_count
    lower_median = F.min(when(col("so_far") * 2 >= total_count, value))
    upper_median = F.min(when(col("so_far") * 2 > total_count, value))
    return (
        bins.join(blocks, [*keys, "block"])
        .withColumn("so_far", cumulative_count)
        .groupBy(*keys, "numbers")
        .agg(
            (first("total") / total_count).alias("mean"),
            sqrt(
                try_divide(F.sum(deviation * deviation * count), total_count - 1)
            ).alias("stddev"),
            F.min(value).alias("low"),
            ((lower_median + upper_median) / 2).alias("median"),
            F.max(value).alias("high"),
        )
    )


def clipped_means(
    values: DataFrame,
    keys: Sequence[str],
    sigmas: float = 3.0,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Compute each group's mean ``value`` after iteratively removing outliers beyond ``sigmas`` standard deviations.

    Returns the keys, ``numbers``, ``kept``, ``clipped_mean`` and ``rounds`` (the number of passes that removed values).
    Values must not be null.
    """
    histogram = materialize(values.groupBy(*keys, "value").count())
    large_groups = _find_large_groups(histogram, keys, max_bins)
    if large_groups.isEmpty():
        return _clip_within_rows(histogram, keys, sigmas)
    small_group_means = _clip_within_rows(
        histogram.join(large_groups, list(keys), "left_anti"), keys, sigmas
    )
    return small_group_means.unionByName(
        _clip_iteratively(
            values.join(large_groups, list(keys), "left_semi"), keys, sigmas
        )
    )


def _is_within_sigmas(
    value: Column, mean: Column, stddev: Column, sigmas: float
) -> Column:
    return F.abs(value - mean) <= stddev * sigmas + _CLIP_MARGIN


def _histogram_count(bins: Column) -> Column:
    return aggregate(bins, lit(0).cast("bigint"), lambda acc, item: acc + item["count"])


def _histogram_mean(
    bins: Column, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    return aggregate(
        bins, lit(0.0), lambda acc, item: acc + transform(item["value"]) * item["count"]
    ) / _histogram_count(bins)


def _sigma_clip_once(bins: Column, sigmas: float) -> Column:
    """Return the bin values that remain after one sigma-clipping pass."""

    def remove_outliers(mean: Column) -> Column:
        return bind(
            sqrt(_histogram_mean(bins, lambda value: (value - mean) * (value - mean))),
            lambda stddev: F.filter(
                bins["value"],
                lambda value: _is_within_sigmas(value, mean, stddev, sigmas),
            ),
        )

    return bind(_histogram_mean(bins), remove_outliers)


def _clip_within_rows(
    histogram: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Sigma-clip each group's histogram within a single row.

    Clipping only trims the tails, so the state between passes only needs the range of the retained values.
    """

    def build_state(values: Column, passes: Column, converged: Column) -> Column:
        low = array_min(values).alias("low")
        high = array_max(values).alias("high")
        return struct(low, high, passes.alias("passes"), converged.alias("settled"))

    def filter_bins(state: Column) -> Column:
        return F.filter(
            "bins", lambda item: item["value"].between(state["low"], state["high"])
        )

    def clip_once(bins: Column, passes: Column) -> Column:
        return bind(
            _sigma_clip_once(bins, sigmas),
            lambda inliers: build_state(
                inliers, passes + 1, size(inliers) == size(bins)
            ),
        )

    def update_state(state: Column, _: Column) -> Column:
        next_state = bind(
            filter_bins(state), lambda bins: clip_once(bins, state["passes"])
        )
        return when(state["settled"], state).otherwise(next_state)

    # Every pass but the last removes at least one bin, and one bin always remains, so one iteration per bin is enough.
    final_state = aggregate(
        "bins", build_state(col("bins.value"), lit(0), lit(False)), update_state
    )
    return (
        histogram.groupBy(*keys)
        .agg(collect_list(struct("value", "count")).alias("bins"))
        .withColumn("final", final_state)
        .withColumn("kept", filter_bins(col("final")))
        .select(
            *keys,
            _histogram_count(col("bins")).alias("numbers"),
            _histogram_count(col("kept")).alias("kept"),
            _histogram_mean(col("kept")).alias("clipped_mean"),
            (col("final.passes") - 1).alias("rounds"),
        )
    )


def _clip_iteratively(
    values: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    def is_inlier(column: str) -> Column:
        return _is_within_sigmas(col(column), col("mean"), col("deviation"), sigmas)

    history = []
    for iteration in itertools.count():
        values = materialize(values.select(*keys, "value"))
        summary = values.groupBy(*keys).agg(
            F.count("*").alias("size"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        history.append(materialize(summary.withColumn("done", lit(iteration))))
        unconverged_groups = history[-1].filter(~(is_inlier("low") & is_inlier("high")))
        if unconverged_groups.isEmpty():
            break
        values = values.join(unconverged_groups, list(keys)).filter(is_inlier("value"))
    return (
        functools.reduce(DataFrame.unionByName, history)
        .groupBy(*keys)
        .agg(
            F.max("size").alias("numbers"),
            F.min("size").alias("kept"),
            max_by("mean", "done").alias("clipped_mean"),
            F.max("done").alias("rounds"),
        )
    )
