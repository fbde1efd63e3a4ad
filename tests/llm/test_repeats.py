"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql.functions import lit

from skyledger.llm.repeats import find_repeats, remove_repeats
from tests.comparing import assert_dataframe_rows, assert_rows_equal, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    generate_words,
    assign_ids,
)


def generate_overlapping_corpus(window: int) -> list[tuple]:
    """Generate exact and near duplicates, overlapping excerpts, a frequent passage, and periodic and very long texts."""
    rng = random.Random(window)
    source, common_passage, long_doc = (
        generate_words(rng, count) for count in (12 * window, window + 3, 30_000)
    )
    texts = [source, source, long_doc, apply_random_edits(rng, long_doc, 40)]
    texts += [apply_random_edits(rng, source, rng.randint(1, 8)) for _ in range(25)]
    for length in [window - 1, window, window + 1, 3 * window] * 6:
        start = rng.randrange(len(source) - length)
        texts.append(
            generate_words(rng, 9)
            + source[start : start + length]
            + generate_words(rng, 9)
        )
    for _ in range(400):
        texts.append(
            generate_words(rng, rng.randint(0, 2))
            + common_passage
            + generate_words(rng, 1)
        )
    texts += [["la"] * count for count in (window - 1, window, 9 * window)] + [
        ["la", "di"] * 2 * window
    ] * 2
    texts += [rng.choices(["a", "b"], [9, 1], k=3 * window) for _ in range(20)]
    texts.append(generate_words(rng, window) * 2)
    return assign_ids(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
    )


@pytest.mark.parametrize("window", [3, 50])
def test_remove_repeats_matches_brute_force(spark, window):
    docs = generate_overlapping_corpus(window)
    docs += [docs[5], docs[5], (None, docs[0][1]), (docs[6][0], docs[40][1])]
    actual = collect_rows(
        remove_repeats(make_corpus_df(spark, docs), window, 2**12).select(
            "doc_id", "n_words", "n_removed", "text"
        )
    )
    assert_rows_equal(
        [(*row[:3], " ".join(plain.split_words(row[3]))) for row in actual],
        plain.remove_repeated_spans(docs, window),
    )


def test_preserves_whitespace_and_extra_columns(spark):
    docs = [(1, "a b c d"), (2, "x\ty\na  b c\nz\n"), (3, None), (4, "A b c")]
    extra_columns = {
        "n_words": lit("replaced"),
        "removed": lit(0),
        "text_hash": lit("kept"),
        "a.b": lit("kept"),
    }
    result_df = remove_repeats(
        make_corpus_df(spark, docs).withColumns(extra_columns), window=3
    )
    assert result_df.columns == [
        "doc_id",
        "text_hash",
        "a.b",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_dataframe_rows(
        result_df.drop("a.b"),
        [
            (1, "kept", "a b c d", 4, 0, []),
            (2, "kept", "x\ty\nz\n", 6, 3, [{"start": 2, "end": 5}]),
            (3, "kept", None, 0, 0, []),
            (4, "kept", "A b c", 3, 0, []),
        ],
    )


def test_find_repeats_returns_all_occurrences_with_first_doc_id(spark):
    docs = [(7, "p a b c q a b c"), (5, "r s a b c"), (9, "a b d")]
    repeats_df = find_repeats(make_corpus_df(spark, docs), window=3).drop("text_hash")
    assert_dataframe_rows(repeats_df, [(5, 2, 5, 5), (7, 1, 4, 5), (7, 5, 8, 5)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).isEmpty()
