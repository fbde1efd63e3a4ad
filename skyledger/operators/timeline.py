"""Ordered time series operations, partitioned so that no task holds all of a high-volume station's readings.

Times are integers in any unit, such as seconds, hours or days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    max_by,
    sequence,
    when,
)

from skyledger.functions.clock import DAY
from skyledger.operators.skew import estimate_num_partitions

# A series with one point per second has about 600,000 points in a block.
BLOCK_SECONDS = 7 * DAY
_READINGS_PER_TASK = 500_000


def _block() -> Column:
    return floor(col("second") / BLOCK_SECONDS)


def latest_points(readings: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Deduplicate readings by key and ``second``, keeping the ``value`` with the highest line_id.

    Duplicates are rare, so map-side aggregation would only buffer a task's entire input split in memory. Instead, the
    readings are first repartitioned by key and block, with the partition count derived from the row count.
    :func:`constant_runs` requires the same partitioning, so it avoids another shuffle.
    """
    num_partitions = estimate_num_partitions(
        readings.sparkSession, readings.count(), _READINGS_PER_TASK
    )
    blocks = readings.repartition(num_partitions, *keys, _block()).withColumn(
        "_block", _block()
    )
    points = blocks.groupBy("second", *keys, "_block").agg(
        max_by(value, "line_id").alias(value)
    )
    return points.select(*keys, "second", value)


def overlapping_blocks(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    length: int,
    before: int = 0,
    after: int = 0,
) -> tuple[DataFrame, WindowSpec]:
    """Split series into blocks of ``length``, overlapping by a lookback of ``before`` and a lookahead of ``after``.

    Returns the points, replicated where blocks overlap, and the window spec to apply to them. After computing the
    window functions, filter on ``at_home``, which is true for exactly one copy of each point.
    """
    timestamp = col(time_col)
    block_ids = sequence(
        floor((timestamp - after) / length), floor((timestamp + before) / length)
    )
    replicated = points.withColumn("_block", explode(block_ids))
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    return (
        replicated.withColumn("at_home", col("_block") == floor(timestamp / length)),
        window,
    )


def _assign_session_ids(
    df: DataFrame, continues_session: Column, window: WindowSpec, name: str
) -> DataFrame:
    flagged = df.withColumn(name, when(continues_session, 0).otherwise(1))
    return flagged.withColumn(
        name, F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Merge intervals (first, last) that overlap or are at most ``max_gap`` apart, computing ``agg_exprs`` per result.

    All of a key's intervals are sorted in one task, so pre-aggregate the readings to one interval per hour or longer
    time bucket. The interval count is then bounded by the time range, regardless of how often a station reports.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        _assign_session_ids(
            intervals, col("first") - prev_max_end <= max_gap, window, "_span"
        )
        .groupBy(*keys, "_span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *agg_exprs)
        .drop("_span")
    )


def constant_runs(
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    max_gap: float = float("inf"),
    min_length: int = 0,
) -> DataFrame:
    """Find maximal runs of a constant ``value`` (gaps and islands). Returns keys, value, first, last and points.

    ``points`` must have one row per key and ``second``. A gap of more than ``max_gap`` seconds ends a run, and runs
    shorter than ``min_length`` seconds are dropped. Runs are first detected within each block. Only each block's first
    and last segments then enter a per-key window, which merges runs that cross block boundaries.
    """
    current_value = col(value)
    second = col("second")
    block_window = Window.partitionBy(*keys, "_block").orderBy("second")
    continues_segment = (lag(value).over(block_window) == current_value) & (
        second - lag(second).over(block_window) <= max_gap
    )
    blocks = points.withColumn("_block", _block())
    blocks = blocks.withColumn("_closes", lead(second).over(block_window).isNull())
    segments = (
        _assign_session_ids(blocks, continues_segment, block_window, "_piece")
        .groupBy(*keys, "_block", "_piece", value)
        .agg(
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            count("*").alias("points"),
            F.max("_closes").alias("_closes"),
        )
    )

    is_first_segment = col("_piece") == 1
    is_boundary_segment = is_first_segment | col("_closes")
    meets_min_length = col("last") - col("first") >= min_length
    candidates = segments.filter(is_boundary_segment | meets_min_length).withColumn(
        "_inside", when(~is_boundary_segment, col("_block"))
    )
    merge_window = Window.partitionBy(*keys, "_inside").orderBy("first")
    continues_run = (
        is_first_segment
        & (lag(value).over(merge_window) == current_value)
        & (col("first") - lag("last").over(merge_window) <= max_gap)
    )
    return (
        _assign_session_ids(candidates, continues_run, merge_window, "_run")
        .groupBy(*keys, "_inside", "_run", value)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("points").alias("points"),
        )
        .filter(meets_min_length)
        .drop("_inside", "_run")
    )
