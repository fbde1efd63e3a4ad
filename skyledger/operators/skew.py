"""Row numbering, join and partitioning helpers for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from skyledger.workspace import materialize

# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 10_000


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add an exact 1-based row number per key, in ascending ``order``. Ties get consecutive numbers.

    ``row_number`` would sort all of a key's rows in one task. Instead, the data is range-partitioned evenly regardless
    of key skew, and a row's number is its position in its partition plus its key's row count in earlier partitions.
    Spark reads ``df`` twice to determine the range boundaries, so materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = materialize(
        partition_stats.select(
            *keys, "_range", (running_count - col("_last")).alias("_shift")
        )
    )
    join_condition = [
        partitioned[column].eqNullSafe(offsets[column]) for column in (*keys, "_range")
    ]
    return partitioned.join(offsets, join_condition).select(
        *(partitioned[column] for column in df.columns),
        (col("_row") + col("_shift")).alias(output_col),
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a ``rank`` column.

    For ``n`` up to 1000, Spark applies the limit in each task before the shuffle, so skewed keys are safe.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join with a ``shard`` column to use as a join key alongside ``keys``.

    Adaptive query execution only splits partitions that are large in bytes, so it misses keys with modest input but
    large join output. A key with more than ``rows_per_shard`` rows in ``left`` is hashed across shards, and its rows in
    ``right`` are replicated to each shard. ``left`` is read twice, so it should be materialized.
    """
    shard_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    skewed_keys = materialize(shard_counts.filter(col("_shards") > 1))
    num_shards = coalesce("_shards", lit(1))
    salted_left = left.join(skewed_keys, list(keys), "left").withColumn(
        "shard", pmod(xxhash64(*left.columns), num_shards)
    )
    replicated_right = right.join(skewed_keys, list(keys), "left").withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted_left.drop("_shards"), replicated_right.drop("_shards")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return the partition count needed for at most ``rows_per_task`` rows each, or more if cores would be idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, usable_cores, math.ceil(num_rows / rows_per_task))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an expensive step on small input, which Spark would run with too few tasks."""
    return df.repartition(get_shuffle_partitions(df), *keys)
