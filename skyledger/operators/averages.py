"""The main analysis: monthly averages, and long-term means that weight every month equally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from skyledger.schema import DRY, LOCATION, Field


def field_means(fields: Sequence[Field]) -> list[Column]:
    """Return one mean expression per field. Nulls are ignored per field, so the denominators can differ."""
    return [avg(field.name).alias(field.name) for field in fields]


def monthly_averages(
    readings: DataFrame, fields: Sequence[Field], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Return the reading count and the mean of each field for every key and month with readings."""
    return readings.groupBy(*keys, "month").agg(
        count("*").alias("readings"), *field_means(fields)
    )


def monthly_averages_by_source(
    sources: dict[str, DataFrame], fields: Sequence[Field]
) -> DataFrame:
    """Return monthly averages over the union of all sources, with a reading count column named after each source.

    Readings are not deduplicated: one that appears in two sources counts twice.
    """
    combined = None
    for name, readings in sources.items():
        tagged = readings.select(
            *LOCATION,
            "month",
            *(field.name for field in fields),
            lit(name).alias("origin"),
        )
        combined = tagged if combined is None else combined.unionByName(tagged)
    counts = [count_if(col("origin") == name).alias(name) for name in sources]
    return combined.groupBy(*LOCATION, "month").agg(*counts, *field_means(fields))


def monthly_series(
    monthly: DataFrame, fields: Sequence[Field], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Collect each key's labelled monthly averages into a chronological ``series`` array, at most twelve per year."""
    months = collect_list(struct("month", *(field.name for field in fields)))
    return monthly.groupBy(*keys).agg(sort_array(months).alias("series"))


def location_means(
    monthly: DataFrame, fields: Sequence[Field], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Return the mean of each key's monthly averages, weighting months equally regardless of their reading counts."""
    return monthly.groupBy(*keys).agg(
        count("*").cast("int").alias("months"), *field_means(fields)
    )


def unpivot_fields(
    wide: DataFrame, fields: Sequence[Field], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Unpivot the field columns into rows of ``keys``, field (its label) and value. Nulls are kept."""
    return wide.unpivot(
        list(keys),
        [col(field.name).alias(field.label) for field in fields],
        "field",
        "value",
    )


def unpivot_non_null_fields(
    wide: DataFrame, fields: Sequence[Field], keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`unpivot_fields` and drop rows with a null value."""
    return unpivot_fields(wide, fields, keys).filter(col("value").isNotNull())


def monthly_values(
    readings: DataFrame, fields: Sequence[Field], keys: Sequence[str] = LOCATION
) -> DataFrame:
    """Return the non-null monthly averages in long format: ``keys``, month, field and value."""
    return unpivot_non_null_fields(
        monthly_averages(readings, fields, keys), fields, [*keys, "month"]
    )


def mean_temperatures(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each group's mean dry-bulb temperature as ``dry``, dropping groups where it is null."""
    return (
        readings.groupBy(*keys).agg(*field_means([DRY])).filter(col("dry").isNotNull())
    )
