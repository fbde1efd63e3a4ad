"""Parquet tables that apply each batch ID exactly once, even if the batch is interrupted or replayed.

Each table is a partitioned Parquet directory and supports one writer at a time.
"""

from __future__ import annotations

import itertools
import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    floor,
    from_json,
    lit,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.operators.skew import estimate_num_partitions
from skyledger.sources.files import (
    existing_paths,
    exists,
    list_files,
    make_folder,
    matching_paths,
    read_marker,
    write_marker,
)
from skyledger.workspace import enable_concurrent_writers, write_table

Partitions = Sequence[int | str]
Resolver = Callable[[DataFrame], DataFrame]

# Compact a partition once it has this many batches and the later ones total at least a quarter of the first's size.
COMPACT_AFTER = 16
# Approximate cost, in bytes read, of opening a batch's files, regardless of how small the batch is.
_OPENING_BYTES = 4 * 2**20
# Target number of incoming rows and existing keys per deduplication task, small enough to sort in memory.
_ROWS_PER_TASK = 200_000
# Limit open files per task, since each Parquet writer holds buffers for all its columns.
_OPEN_FILES = 8


def hash_bucket(key: Column | str, buckets: int) -> Column:
    """Hash ``key`` into one of ``buckets`` roughly equal-sized buckets."""
    return pmod(xxhash64(key), buckets).cast("int").alias("bucket")


def _row_counts(df: DataFrame, partition: Column) -> Counter[str]:
    return Counter(dict(df.groupBy(partition).count().collect()))


def _repartition_balanced(
    df: DataFrame, partition: Column, key: str, row_counts: Counter[str]
) -> DataFrame:
    """Repartition rows evenly by a new ``_task`` column, keeping each table partition in as few tasks as possible.

    Each partition gets a contiguous range of offsets, and each key is hashed to an offset in its partition's range.
    The combined range is then split evenly across tasks.
    """
    total_rows = max(1, row_counts.total())
    num_tasks = estimate_num_partitions(df.sparkSession, total_rows, _ROWS_PER_TASK)
    offset_ranges = dict(
        zip(
            row_counts,
            itertools.pairwise(itertools.accumulate(row_counts.values(), initial=0)),
        )
    )
    bounds = try_element_at(
        from_json(lit(json.dumps(offset_ranges)), "map<string, array<bigint>>"),
        partition,
    )
    offset = coalesce(bounds[0] + pmod(xxhash64(key), bounds[1] - bounds[0]), lit(0))
    return df.withColumn(
        "_task", floor(offset * num_tasks / total_rows).cast("int")
    ).repartitionById(num_tasks, "_task")


class PartitionedTable:
    """A table with an explicit schema, partitioned by one column whose values are numbers or simple strings."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        make_folder(spark, path)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        reader = self.spark.read.schema(self.schema)
        if partitions is None:
            return reader.parquet(self.path)
        partition_paths = existing_paths(
            self.spark, self.path, [f"{self.partition}={value}" for value in partitions]
        )
        return reader.option("basePath", self.path).parquet(*partition_paths)

    def overwrite(self, partitions: Partitions, df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``. Not atomic: an interrupted call must be retried."""
        old_files = set(self.read(partitions).inputFiles())
        self._write(df.to(self.schema), self.partition)
        # Dynamic overwrite skips partitions with no new rows, so truncate any that still contain their old files.
        stale_files = old_files and old_files.intersection(
            self.read(partitions).inputFiles()
        )
        for partition_dir in {file.split("/")[-2] for file in stale_files}:
            self.read([]).drop(self.partition).write.parquet(
                f"{self.path}/{partition_dir}", "overwrite"
            )

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values in ``df``. These are periods or fixed buckets, so cardinality is low."""
        return df.agg(collect_set(self.partition)).first()[0]

    def _write(self, df: DataFrame, *partition_by: str) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", list(partition_by)
        )


class AppendedTable(PartitionedTable):
    """An append-only table. Each batch writes to its own directories, so a retry overwrites the previous attempt."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str = "batch"
    ):
        super().__init__(spark, path, f"{schema}, batch bigint", partition)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows of a batch."""
        self._write(
            df.withColumn("batch", lit(batch_id)),
            *dict.fromkeys([self.partition, "batch"]),
        )

    def append_new(
        self,
        batch_id: int,
        df: DataFrame,
        key: str,
        deserialize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Deduplicate ``df`` by ``key``, then append and return the rows whose key no other batch has written.

        Rows with the same key must belong to the same partition; only the keys in the batch's partitions are read.
        ``df`` is counted before its single shuffle, so materialize it if it is expensive to compute. Wide rows can be
        shuffled in serialized form, with ``deserialize`` restoring the table's columns.
        """
        partitioned_by_batch = self.partition == "batch"
        partition = (
            lit("") if partitioned_by_batch else col(self.partition).cast("string")
        )
        incoming_counts = _row_counts(df, partition)
        partitions = (
            None
            if partitioned_by_batch
            else [value for value in incoming_counts if value is not None]
        )
        existing_df = self.read(partitions).filter(
            (col("batch") != batch_id) & col(key).isNotNull()
        )
        existing_counts = _row_counts(existing_df, partition)
        if incoming_counts.total() <= _ROWS_PER_TASK < existing_counts.total():
            # Broadcast a small batch's keys to avoid shuffling existing keys that cannot match.
            existing_df = existing_df.join(broadcast(df.select(key)), key, "left_semi")
            existing_counts = Counter()
        keys_df = existing_df.select(key, self.partition, lit(True).alias("_stored"))
        balanced_df = _repartition_balanced(
            df.unionByName(keys_df, allowMissingColumns=True),
            partition,
            key,
            incoming_counts + existing_counts,
        )
        rank = row_number().over(
            Window.partitionBy(key, "_task").orderBy(desc_nulls_last("_stored"))
        )
        new_df = (
            balanced_df.withColumn("_rank", rank)
            .filter("_rank = 1 AND _stored IS NULL")
            .select(df.columns)
        )
        with enable_concurrent_writers(df.sparkSession, _OPEN_FILES):
            self.append(batch_id, deserialize(new_df) if deserialize else new_df)
        return self.read(partitions).filter(col("batch") == batch_id).drop("batch")


class MergedTable:
    """A merge-on-read table: each batch appends only its changes, and reads combine them with ``resolve``.

    ``resolve`` receives the stored rows with their ``batch`` column. Its result must not change when a subset of the
    rows is replaced by that subset's resolved output, because periodic compaction relies on this. Compaction cost is
    proportional to the data appended since the previous compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        resolve: Resolver,
    ):
        self.spark = spark
        self.path = path
        self.resolve = resolve
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self.changes = AppendedTable(spark, path, schema, partition)
        self._journal = f"{path}.log/journal"

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current state of the whole table or of the given partitions."""
        return self.resolve(self.changes.read(partitions)).to(self.schema)

    def merge(self, batch_id: int, changes_df: DataFrame) -> Partitions:
        """Apply a batch idempotently and return the partitions that contain its rows."""
        self._publish_compaction()
        if not self._is_applied(batch_id):
            last_id = read_marker(self.spark, f"{self.path}.log/started")
            if (
                last_id not in ("", str(batch_id))
                and not self._is_applied(last_id)
                and self._touched_by(last_id)
            ):
                raise RuntimeError(
                    f"batch {last_id} of {self.path} was interrupted, and must be merged again first"
                )
            write_marker(self.spark, f"{self.path}.log/started", str(batch_id))
            self.changes.append(
                batch_id, changes_df.to(self.schema).hint("rebalance", self.partition)
            )
            write_marker(self.spark, f"{self.path}.log/applied/{batch_id}")
        affected_partitions = self._touched_by(batch_id)
        for partition in affected_partitions:
            self._compact_if_due(partition)
        return affected_partitions

    def _is_applied(self, batch_id: int | str) -> bool:
        return exists(self.spark, f"{self.path}.log/applied/{batch_id}")

    def _touched_by(self, batch_id: int | str) -> list[str]:
        batch_dirs = matching_paths(
            self.spark, f"{self.path}/{self.partition}=*/batch={batch_id}"
        )
        return [batch_dir.split("/")[-2].partition("=")[2] for batch_dir in batch_dirs]

    def _compact_if_due(self, partition: str) -> None:
        batch_sizes: Counter[int] = Counter()
        for file in list_files(
            self.spark, f"{self.path}/{self.partition}={partition}", ".parquet"
        ):
            batch_sizes[int(file.path.split("/")[-2].partition("=")[2])] += file.length
        base_size, *delta_sizes = (
            max(size, _OPENING_BYTES) for _, size in sorted(batch_sizes.items())
        )
        if len(batch_sizes) >= COMPACT_AFTER and 4 * sum(delta_sizes) >= base_size:
            self.read([partition]).drop(self.partition).hint("rebalance").write.parquet(
                self._journal, "overwrite"
            )
            write_marker(
                self.spark,
                f"{self._journal}/_replaces",
                json.dumps([partition, max(batch_sizes)]),
            )
            self._publish_compaction()

    def _publish_compaction(self) -> None:
        """Commit any pending compaction. Partition overwrite is not atomic, so the journal allows recovery on restart."""
        pending = read_marker(self.spark, f"{self._journal}/_replaces")
        if pending:
            partition, batch_id = json.loads(pending)
            compacted_df = self.spark.read.parquet(self._journal).withColumn(
                "batch", lit(batch_id)
            )
            write_table(
                compacted_df, f"{self.path}/{self.partition}={partition}", "batch"
            )
            write_marker(self.spark, f"{self._journal}/_replaces")
