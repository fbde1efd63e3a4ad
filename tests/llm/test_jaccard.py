"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.jaccard import (
    TokenOrder,
    drop_near_duplicates,
    jaccard_components,
    build_prefix_entries,
)
from tests.comparing import assert_dataframe_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    generate_words,
    assign_ids,
)


def get_index_entries(
    order: TokenOrder, tokens: np.ndarray, threshold: Fraction
) -> list[tuple[int, int]]:
    tokens = np.sort(tokens)
    entries, misses = build_prefix_entries(
        *order.arrange(tokens, (tokens % 7).astype(np.int64)), threshold
    )
    return list(zip(entries.tolist(), misses.tolist()))


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.85", "1"])
def test_similar_sets_share_prefix_entry_satisfying_overlap_bound(threshold):
    rng = np.random.default_rng(1)
    threshold = Fraction(threshold)
    for _ in range(1500):
        size = int(rng.choice([1, 2, 3, 5, 8, 20, 60, 200])) + int(rng.integers(4))
        tokens = np.sort(rng.integers(2**64, size=size, dtype=np.uint64))
        counts = rng.choice([0, 20, 1000], size, p=rng.dirichlet([0.3] * 3))
        # Tokens exclusive to one set sort first, which is the worst case for prefix filtering.
        ordered_tokens, _ = (order := TokenOrder(tokens, counts)).arrange(
            tokens, (tokens % 7).astype(np.int64)
        )
        ordered_tokens = (
            ordered_tokens if rng.random() < 0.7 else rng.permutation(ordered_tokens)
        )
        exclusive, shared = np.split(ordered_tokens, [int(size * (1 - threshold))])
        in_left = rng.random(len(exclusive)) < rng.choice([0, 0.5])
        left, right = np.append(exclusive[in_left], shared), np.append(
            exclusive[~in_left], shared
        )
        left_entries, right_entries = get_index_entries(order, left, threshold), dict(
            get_index_entries(order, right, threshold)
        )
        miss_pairs = [
            (misses, right_entries[key])
            for key, misses in left_entries
            if key in right_entries
        ]
        bounds = [
            min(len(left) - left_misses, len(right) - right_misses)
            for left_misses, right_misses in miss_pairs
        ]
        assert bounds and max(bounds) >= len(shared)


def test_frequent_token_combinations_scale_with_prefix_length():
    tokens = np.sort(
        np.random.default_rng(2).integers(2**64, size=20_000, dtype=np.uint64)
    )
    index_keys = {
        key
        for key, _ in get_index_entries(
            TokenOrder(tokens, np.full(20_000, 1000)), tokens, Fraction("0.85")
        )
    }
    assert 3_001 < len(index_keys) < 30_000 and index_keys.isdisjoint(tokens.tolist())


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (1, 0.6)])
def test_components_match_brute_force(spark, width, threshold):
    rng, texts = random.Random(3), []
    for length in (2, 5, 12, 40, 150, 150, 20_000):
        variants = [generate_words(rng, length)]
        for _ in range(3 if length > 1000 else 12):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants[-2:]), rng.randint(0, 1 + length // 45)
                )
            )
        texts += variants
    cluster_base = generate_words(rng, 110)
    passage = generate_words(rng, 90)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4)) for _ in range(330)
    ]
    texts += [passage + generate_words(rng, rng.randint(5, 25)) for _ in range(60)]
    docs = assign_ids(
        [rng.choice([str.upper, str])(" ".join(words)) for words in texts]
        + EDGE_CASE_TEXTS * 2
    )
    expected = plain.jaccard_components(docs, width, threshold)
    assert_dataframe_rows(
        jaccard_components(make_corpus_df(spark, docs), width, threshold), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    docs = [
        (1, " ".join(words[:23])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[4:23])),
        (4, "a b"),
        (5, "A\tB"),
    ]
    docs += [docs[1], (None, "a b"), (6, None)]
    expected = [
        (1, 20, 1),
        (2, 17, 1),
        (2, 17, 1),
        (3, 16, 3),
        (4, 1, 4),
        (5, 1, 4),
        (None, 1, None),
        (6, 0, 6),
    ]
    assert_dataframe_rows(
        jaccard_components(make_corpus_df(spark, docs), 4, 0.85), expected
    )


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs = [
        (2, "a b c"),
        (1, "A B C"),
        (1, "A B C"),
        (3, ""),
        (4, ""),
        (5, None),
        (None, "a b c"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, docs).withColumn("component_id", lit("own"))
    )
    assert_dataframe_rows(
        deduplicated_df,
        [
            (1, "A B C", "own"),
            (3, "", "own"),
            (4, "", "own"),
            (5, None, "own"),
            (None, "a b c", "own"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_corpus_df(spark, [])).isEmpty()
