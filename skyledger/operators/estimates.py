"""Approximate statistics across all stations. Each uses a single scan and shuffles only a small summary per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sqrt,
    stddev,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from skyledger.operators.averages import unpivot_fields
from skyledger.schema import Field

COLOUR_SCALE_PERCENTS = (2, 25, 50, 75, 98)

# Sketch sizes that give a rank error of about 0.15 percentage points and a count error of about 0.6%.
_QUANTILE_SKETCH_SIZE = 2048
_COUNT_SKETCH_BITS = 15


def approximate_quantiles(
    readings: DataFrame,
    fields: Sequence[Field],
    percentiles: Sequence[int] = COLOUR_SCALE_PERCENTS,
) -> DataFrame:
    """Estimate each field's percentiles per month with KLL sketches, merging the sketches for the 'all' period."""
    sketches = [
        struct(
            count(field.name).alias("numbers"),
            kll_sketch_agg_double(field.name, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        ).alias(field.name)
        for field in fields
    ]
    period_sketches = (
        unpivot_fields(readings.groupBy("month").agg(*sketches), fields, ["month"])
        .filter(col("value.numbers") > 0)
        .select("field", explode(array("month", lit("all"))).alias("period"), "value.*")
        .groupBy("field", "period")
        .agg(
            F.sum("numbers").alias("numbers"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return period_sketches.select(
        "field", "period", "numbers", posexplode(quantiles).alias("index", "value")
    ).select(
        "field",
        "period",
        get(lit(list(percentiles)), "index").alias("percent"),
        "numbers",
        "value",
    )


def approximate_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations and station-hours per month, per year and for the 'all' period."""
    monthly = readings.groupBy("month").agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64("station"), _COUNT_SKETCH_BITS).alias("stations"),
        hll_sketch_agg(
            xxhash64("station", "day", hour("ts")), _COUNT_SKETCH_BITS
        ).alias("station_hours"),
    )
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("stations", "station_hours")
            ),
        )
    )


def sampled_monthly_means(
    readings: DataFrame,
    fields: Sequence[Field],
    id_columns: Sequence[Column | str],
    seed: int = 0,
    fraction: float = 0.1,
    max_exact_count: int = 500,
) -> DataFrame:
    """Estimate each field's monthly mean and its standard error from a random ``fraction`` of the non-null values.

    Months with at most ``max_exact_count`` values are computed exactly. Sampling depends only on the seed and
    ``id_columns``, which must uniquely identify each reading, so it is deterministic across clusters and retries.
    """
    is_sampled = xxhash64(lit(seed), *id_columns) / 2.0**64 + 0.5 < fraction

    def build_summary(field: Field) -> Column:
        is_exact = count(field.name) <= max_exact_count
        sample = when(col("drawn"), col(field.name))
        return struct(
            count(field.name).alias("numbers"),
            when(is_exact, count(field.name)).otherwise(count(sample)).alias("sampled"),
            when(is_exact, avg(field.name)).otherwise(avg(sample)).alias("estimate"),
            when(is_exact, 0.0)
            .otherwise(try_divide(stddev(sample), sqrt(count(sample))))
            .alias("std_error"),
        ).alias(field.name)

    monthly = (
        readings.withColumn("drawn", is_sampled)
        .groupBy("month")
        .agg(*map(build_summary, fields))
    )
    return (
        unpivot_fields(monthly, fields, ["month"])
        .select("field", "month", "value.*")
        .filter(col("numbers") > 0)
    )
