"""Tests for tokenization and sequence packing: no token loss, low padding and balanced attention cost."""

import os
import random
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    AttentionCost,
    Piece,
    pack_balanced,
    pack_sequences,
    explode_sequence_pieces,
)
from skyledger.llm.queries import build_token_encoder
from skyledger.llm.tokens import TokenEncoder
from tests.brute_force import group_by_key
from tests.comparing import assert_dataframe_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text, assign_ids


def load_reference_tokenizer(filename="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encoder():
    return build_token_encoder()


# Characters that could tokenize differently when the text is first split into words.
EDGE_CASE_TEXT_STRATEGY = st.text("aB's ~\t\x0b\x1f\x85\xa0\u0301Σ.,1Jÿß\u030c")


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text() | EDGE_CASE_TEXT_STRATEGY,
        max_size=6,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, ids_of, texts):
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoded = TokenEncoder.from_file("byte_bpe_50k.json", end_id=2).encode(
        pa.array(EDGE_CASE_TEXTS)
    )
    assert [ids.tolist() for ids in encoded] == list(
        map(load_reference_tokenizer("byte_bpe_50k.json"), EDGE_CASE_TEXTS)
    )


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    """The 2-token piece fills the longer but lower-cost second sequence, so the 1-token piece goes to the first."""
    assert pack_balanced([7, 4, 4, 2, 1], 10, AttentionCost(0, 1)) == [
        [Piece(0, 0, 7), Piece(4, 0, 1)],
        [Piece(1, 0, 4), Piece(2, 0, 4), Piece(3, 0, 2)],
    ]


def test_splits_piece_only_when_no_sequence_has_capacity():
    assert pack_balanced([6, 6, 6, 10], 10, AttentionCost()) == [
        [Piece(3, 0, 10)],
        [Piece(0, 0, 6), Piece(2, 0, 4)],
        [Piece(1, 0, 6), Piece(2, 4, 2)],
    ]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    rng = random.Random(1)
    cost = AttentionCost(1, 1 / 1000)
    lengths = [min(2000, 1 + int(rng.lognormvariate(5.5, 1))) for _ in range(5000)]
    starts = np.cumsum([0, *lengths])
    boundaries = np.union1d(starts, np.arange(0, starts[-1], 4096))
    sequential_costs = np.bincount(
        boundaries[:-1] // 4096, cost.of(np.diff(boundaries))
    )[:-1]
    balanced_costs = [
        sum(cost.of(piece.length) for piece in pieces)
        for pieces in pack_balanced(lengths, 4096, cost)
    ]
    assert (
        pstdev(balanced_costs) < 0.7 * sequential_costs.std()
        and max(balanced_costs) < 0.85 * sequential_costs.max()
    )


def test_packs_every_token_exactly_once_without_gaps(spark, ids_of):
    rng = random.Random(2)
    docs = assign_ids(
        [generate_text(rng, count) for count in [30_000, *range(0, 400, 2)]]
        + EDGE_CASE_TEXTS
    )
    conflicting_df = make_corpus_df(spark, docs).withColumns(
        {"partition": lit("x"), "ids": lit(1)}
    )
    pieces = explode_sequence_pieces(
        pack_sequences(
            conflicting_df, build_token_encoder(), capacity=512, pool_tokens=20_000
        )
    ).collect()

    pieces_by_doc = group_by_key(
        (piece.doc_id, piece) for piece in sorted(pieces, key=lambda piece: piece.start)
    )
    for doc_id, text in docs:
        doc_pieces, expected = pieces_by_doc[doc_id], ids_of(text)
        assert (
            np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4").tolist()
            == expected
        )
        assert [piece.start for piece in doc_pieces] == np.cumsum(
            [0, *(piece.length for piece in doc_pieces)]
        )[:-1].tolist()
        assert {piece.doc_tokens for piece in doc_pieces} == {len(expected)}
    sequences = group_by_key(
        (piece.sequence_id, (piece.offset, piece.length)) for piece in pieces
    )
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == np.cumsum([0, *lengths])[:-1].tolist()
            and sum(lengths) <= 512
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 512 * len(sequences)


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_sequences(
        make_corpus_df(spark, [(1, ""), (None, None), (1, "")], partitions=1),
        build_token_encoder(),
        id_bytes=2,
    )
    expected = [(None, 0, b"\2\0"), (1, 1, b"\2\0"), (1, 2, b"\2\0")]
    assert_dataframe_rows(
        explode_sequence_pieces(packed_df, id_bytes=2).select(
            "doc_id", "offset", "ids"
        ),
        expected,
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = assign_ids(["a b c"] * 9 + ["d e"] * 9)
    input_dfs = (
        make_corpus_df(spark, rows, partitions=1) for rows in (docs, docs[::-1])
    )
    forward_df, reversed_df = (
        pack_sequences(df, build_token_encoder(), 8) for df in input_dfs
    )
    assert collect_rows(forward_df) == collect_rows(reversed_df)


def test_rejects_token_ids_that_overflow_id_bytes(spark):
    with pytest.raises(PySparkException, match="does not fit in 1 bytes"):
        pack_sequences(
            make_corpus_df(spark, [(1, "weather")]), build_token_encoder(), id_bytes=1
        ).collect()


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_corpus_df(spark, []), build_token_encoder()).isEmpty()
