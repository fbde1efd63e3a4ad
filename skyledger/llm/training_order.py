"""Write sequences to disk in shuffled training order.

A keyed permutation assigns each sequence a slot, and slot s is stored at a fixed offset in shard ``s // shard_slots``.
A trainer reads the shards sequentially and needs only its last slot number to resume.

A complete output folder contains ``shard-<number>.bin`` files, a Parquet table ``index`` that maps slots to sequences,
and ``layout.json``, which is written last.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from skyledger.llm.corpus import Batches, map_batches
from skyledger.llm.words import mix_hashes
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.sources.files import (
    open_file,
    publish_file,
    qualify_path,
    read_marker,
    write_marker,
)
from skyledger.workspace import materialize, temporary_tables

INDEX_SCHEMA = "slot long, sequence_id long, n_tokens long"

_FEISTEL_ROUNDS = 8
_SLOT_BATCH_SIZE = 256


def permute(positions: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``positions`` through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes integers of an even bit width. Results at or above ``size`` are permuted again until they
    are in range (cycle walking), which takes under four passes on average (Black and Rogaway, CT-RSA 2002).
    """
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = positions.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix_hashes(right ^ round_key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Shard format: a slot holds ``sequence_tokens`` little-endian unsigned ids of ``id_bytes``, padded with ``pad_id``."""

    sequence_tokens: int = 4096
    id_bytes: int = 4
    pad_id: int = 0
    shard_slots: int = 4096

    @property
    def stride(self) -> int:
        """The size of a slot in bytes."""
        return self.sequence_tokens * self.id_bytes

    def padded(self, ids: bytes) -> bytes:
        """Pad the encoded token ids to the slot size."""
        if len(ids) > self.stride or len(ids) % self.id_bytes:
            raise ValueError(
                f"{len(ids)} bytes are not up to {self.sequence_tokens} ids of {self.id_bytes} bytes"
            )
        return ids + self.pad_id.to_bytes(self.id_bytes, "little") * (
            (self.stride - len(ids)) // self.id_bytes
        )


@dataclass(frozen=True)
class TrainingOrder:
    """A sharded dataset of ``slots`` shuffled sequences stored in ``folder``."""

    folder: str
    slots: int
    layout: ShardLayout

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TrainingOrder:
        """Open a dataset written by :func:`write_training_order`."""
        layout_json = read_marker(spark, f"{folder}/layout.json")
        if not layout_json:
            raise FileNotFoundError(f"{folder} holds no finished training order")
        fields = json.loads(layout_json)
        return cls(
            qualify_path(spark, folder), fields.pop("slots"), ShardLayout(**fields)
        )

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.slots // self.layout.shard_slots)

    def shard_path(self, shard: int) -> str:
        """Return the path of a shard file."""
        return f"{self.folder}/shard-{shard:08d}.bin"

    def stream(self, start: int = 0, stop: int | None = None) -> Iterator[bytes]:
        """Yield slots from ``start`` to ``stop`` (exclusive) in training order. Does not require a Spark session."""
        stop = self.slots if stop is None else min(stop, self.slots)
        shard_slots = self.layout.shard_slots
        for shard, slots in itertools.groupby(
            range(start, stop), lambda slot: slot // shard_slots
        ):
            with open_file(self.shard_path(shard)) as file:
                file.seek(max(0, start - shard * shard_slots) * self.layout.stride)
                for _ in slots:
                    yield file.read(self.layout.stride)

    def scan(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Read padded (slot, ids) rows starting at slot ``start``, shard by shard on the executors."""
        shard_slots = self.layout.shard_slots

        def read_shards(batches: Batches) -> Iterator[dict]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                first_slot = max(start, shard * shard_slots)
                for rows in itertools.batched(
                    enumerate(
                        self.stream(first_slot, (shard + 1) * shard_slots), first_slot
                    ),
                    _SLOT_BATCH_SIZE,
                ):
                    yield dict(zip(("slot", "ids"), zip(*rows)))

        return map_batches(
            spark.range(start // shard_slots, self.shards),
            read_shards,
            "slot long, ids binary",
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index table (slot, sequence_id, n_tokens). ``n_tokens`` excludes padding."""
        return spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")


def _assign_slots(sequences: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return (slot, sequence_id, packed) rows, with token ids compressed for the shuffle, and the row count.

    A sequence's position is its index within its partition plus the sizes of all preceding partitions. The rows are
    materialized first so that positions are stable across retries, and only one count per partition is collected.
    """
    materialized = materialize(
        sequences.select(
            "sequence_id", "ids", monotonically_increasing_id().alias("serial")
        )
    )
    indexed = materialized.select(
        "*",
        shiftright("serial", 33).alias("part"),
        (col("serial") % 2**33).alias("place"),
    )
    counts = indexed.groupBy("part").count().toArrow().sort_by("part")
    partition_ids = counts["part"].to_numpy()
    sizes = counts["count"].to_numpy()
    offsets = np.cumsum(sizes) - sizes
    n_rows = int(sizes.sum())

    def assign(batches: Batches) -> Iterator[dict]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            positions = (
                offsets[np.searchsorted(partition_ids, batch["part"].to_numpy())]
                + batch["place"].to_numpy()
            )
            yield {
                "slot": permute(positions, n_rows, key),
                "sequence_id": batch["sequence_id"],
                "packed": [
                    compressor.compress(ids or b"") for ids in batch["ids"].to_pylist()
                ],
            }

    return (
        map_batches(indexed, assign, "slot long, sequence_id long, packed binary"),
        n_rows,
    )


def _write_shards(batches: Batches, order: TrainingOrder) -> Iterator[dict]:
    layout = order.layout
    decompressor = zstandard.ZstdDecompressor()
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in itertools.groupby(
        rows, lambda row: row["slot"] // layout.shard_slots
    ):
        index_rows = []
        with publish_file(order.shard_path(shard)) as file:
            for row in shard_rows:
                ids = decompressor.decompress(row["packed"])
                file.write(layout.padded(ids))
                index_rows.append(
                    (row["slot"], row["sequence_id"], len(ids) // layout.id_bytes)
                )
        yield dict(zip(("slot", "sequence_id", "n_tokens"), zip(*index_rows)))


def write_training_order(
    sequences: DataFrame, folder: str, key: str, layout: ShardLayout = ShardLayout()
) -> TrainingOrder:
    """Shuffle the rows (sequence_id, ids) by ``key`` into fixed-stride shards in a new ``folder``.

    The order is deterministic for the same key and input partitions. Slots are contiguous, so whole shards are range
    partitioned across tasks without sampling or skew. Shards are published atomically, and retries write identical
    bytes.

    Every row gets its own slot, including duplicates and rows with null ids. Null or empty ``ids`` produce a slot of
    padding, other columns are ignored, and empty input produces no shards. Pack long texts first: a sequence that
    exceeds the slot size fails the job.
    """
    spark = sequences.sparkSession
    with temporary_tables(spark):
        slotted, n_slots = _assign_slots(sequences, key)
        order = TrainingOrder(qualify_path(spark, folder), n_slots, layout)
        n_partitions = max(1, min(order.shards, get_shuffle_partitions(sequences)))
        partition_id = expr(
            f"(slot div {layout.shard_slots}) * {n_partitions} div {max(1, order.shards)}"
        ).cast("int")
        partitioned = slotted.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("slot")
        index = map_batches(
            partitioned, lambda batches: _write_shards(batches, order), INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")
    write_marker(
        spark, f"{folder}/layout.json", json.dumps({"slots": n_slots, **asdict(layout)})
    )
    return order
