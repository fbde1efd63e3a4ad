"""Tests for the keyed permutation and lossless shard round trips."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from skyledger.llm.training_order import (
    ShardLayout,
    TrainingOrder,
    permute,
    write_training_order,
)
from tests.comparing import assert_dataframe_rows
from tests.llm.corpora import make_corpus_df

SEQUENCE_SCHEMA = "sequence_id long, ids binary"
LAYOUT = ShardLayout(sequence_tokens=4, id_bytes=2, pad_id=0x0109, shard_slots=7)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 255, 256, 257, 10_001])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_depends_on_key_and_not_on_adjacent_positions():
    positions = np.arange(20_000)
    epoch0_slots, epoch1_slots = (
        permute(positions, len(positions), key) for key in ("epoch-0", "epoch-1")
    )
    assert all(
        abs(np.corrcoef(epoch0_slots, series)[0, 1]) < 0.03
        for series in (positions, epoch1_slots, np.roll(epoch0_slots, 1))
    )
    assert (
        permute(positions[::7], len(positions), "epoch-0") == epoch0_slots[::7]
    ).all()
    sparse_slots = permute(positions, 10**15, "epoch-0")
    assert (
        len(set(sparse_slots)) == len(positions)
        and 0 <= sparse_slots.min() < 10**12
        and 10**14 < sparse_slots.max() < 10**15
    )


def test_shards_store_sequences_in_slot_order_and_resume_from_any_slot(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (sequence_id, rng.randbytes(2 * rng.randint(0, 4))) for sequence_id in range(50)
    ]
    rows += [rows[3], (None, b"ab"), (99, None)]
    write_training_order(
        make_corpus_df(spark, rows, SEQUENCE_SCHEMA).withColumn("slot", lit("x")),
        f"{tmp_path}/a",
        "key",
        LAYOUT,
    )

    order = TrainingOrder.open(spark, f"{tmp_path}/a")
    slots = permute(np.arange(len(rows)), len(rows), "key").tolist()
    expected = [
        ((ids or b"") + b"\x09\x01" * 4)[:8] for _, (_, ids) in sorted(zip(slots, rows))
    ]
    shard_files = sorted(tmp_path.glob("a/shard-*.bin"))
    assert [file.stat().st_size for file in shard_files] == [56] * 7 + [32]
    assert b"".join(file.read_bytes() for file in shard_files) == b"".join(expected)
    assert all(
        list(order.stream(start)) == expected[start:]
        for start in (0, 6, 7, 8, 52, 53, 99)
    )
    assert_dataframe_rows(order.scan(spark, start=17), list(enumerate(expected))[17:])
    assert_dataframe_rows(
        order.index(spark),
        [
            (slot, sequence_id, len(ids or b"") // 2)
            for slot, (sequence_id, ids) in zip(slots, rows)
        ],
    )


def test_oversized_sequence_fails_without_committing_output(spark, tmp_path):
    with pytest.raises(PySparkException, match="not up to 4 ids"):
        write_training_order(
            make_corpus_df(spark, [(1, bytes(10))], SEQUENCE_SCHEMA),
            str(tmp_path),
            "key",
            LAYOUT,
        )
    with pytest.raises(FileNotFoundError):
        TrainingOrder.open(spark, str(tmp_path))


def test_empty_input_writes_no_shards(spark, tmp_path):
    order = write_training_order(
        make_corpus_df(spark, [], SEQUENCE_SCHEMA), str(tmp_path), "key", LAYOUT
    )
    assert (
        order.shards == 0
        and order.scan(spark).isEmpty()
        and order.index(spark).isEmpty()
    )
