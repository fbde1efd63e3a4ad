"""Exact-size random sampling of files. Samples are reproducible: they depend only on the seed and the candidates."""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from skyledger.operators.skew import with_row_number
from skyledger.workspace import materialize


def _validate_sample_size(size: int | Fraction) -> None:
    if size < 0:
        raise ValueError(f"cannot draw {size} files")


def sample_files(
    files: DataFrame,
    size: int | Fraction,
    seed: int,
    group_cols: Sequence[str] = ("year",),
) -> DataFrame:
    """Sample distinct URLs uniformly from each group, and number them by URL in the ``draw`` column.

    An integer ``size`` is the sample size per group; a ``Fraction`` is a proportion of each group's candidates, rounded
    up. Raises ``ValueError`` if the size is negative or any group has too few candidates.
    """
    _validate_sample_size(size)
    candidates = materialize(files.select(*group_cols, "url").distinct())
    if isinstance(size, Fraction):
        sample_size = expr(
            f"(candidates * {size.numerator} + {size.denominator - 1}) div {size.denominator}"
        )
    else:
        sample_size = lit(size)
    group_counts = materialize(
        candidates.groupBy(*group_cols).agg(F.count("*").alias("candidates"))
    )
    if undersized_group := group_counts.where(col("candidates") < sample_size).first():
        raise ValueError(
            f"too few candidates to draw {size}: {undersized_group.asDict()}"
        )

    ranked = with_row_number(
        candidates.withColumn("lot", xxhash64(lit(seed), *group_cols, "url")),
        group_cols,
        ["lot", "url"],
        "turn",
    )
    sampled = (
        ranked.join(group_counts, list(group_cols))
        .where(col("turn") <= sample_size)
        .select(*group_cols, "url", "candidates")
    )
    return with_row_number(sampled, group_cols, ["url"], "draw").select(
        *group_cols, "draw", "url", "candidates"
    )


def sample_url_array(urls: Column | str, size: int, seed: int) -> Column:
    """Sample ``size`` elements from an array column of distinct URLs, and return them in ascending order."""
    _validate_sample_size(size)
    hashed_urls = transform(
        urls,
        lambda url: struct(xxhash64(lit(seed), url).alias("lot"), url.alias("url")),
    )
    return sort_array(F.slice(sort_array(hashed_urls), 1, size)["url"])


def sample_indexes(
    sample_key: Column | str,
    size: Column | str,
    population_size: Column | str,
    seed: int,
) -> Column:
    """Sample ``size`` distinct indexes below ``population_size``, seeded separately for each ``sample_key``.

    The cost depends only on the sample size, so repeated sampling from a long list never scans the whole list.
    """

    def sample_batch(keys: pd.Series, sizes: pd.Series, limits: pd.Series) -> pd.Series:
        rows = zip(keys.tolist(), sizes.tolist(), limits.tolist())
        return pd.Series(
            [
                random.Random(f"{seed}/{key}").sample(range(limit), count)
                for key, count, limit in rows
            ]
        )

    return pandas_udf(sample_batch, "array<int>")(sample_key, size, population_size)
