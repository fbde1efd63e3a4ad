"""Test benchmark contamination detection against a brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.decontamination import WuManber, find_contamination
from tests.comparing import assert_dataframe_rows, assert_rows_equal, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    generate_words,
    assign_ids,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10, 300])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    for vocab_size in (2, 5, 1000):
        words = rng.integers(vocab_size, size=3000)
        windows = np.lib.stride_tricks.sliding_window_view(words, length)
        patterns = np.unique(
            windows[[0, -1, 255, 256, 257, *rng.integers(len(windows), size=40)]],
            axis=0,
        )
        expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
        assert (
            sorted(np.column_stack(WuManber(patterns).search(words)).tolist())
            == expected
        )


def test_most_blocks_allow_maximum_shift():
    matcher = WuManber(np.random.default_rng(1).integers(1000, size=(5000, 10)))
    assert (matcher.shifts == 8).mean() > 0.9


@pytest.mark.parametrize("block_bytes", [2**23, 2500])
def test_hits_and_item_ids_match_reference(spark, block_bytes):
    rng = random.Random(1)
    passages = [
        generate_words(rng, count) for count in (3, 9, 10, 11, 25, 25, 40, 60, 500)
    ]
    passages += [passages[4][:15] + ["other"], ["la"] * 12]
    items = [
        *enumerate(map(" ".join, passages)),
        (None, "nameless item"),
        *assign_ids(EDGE_CASE_TEXTS),
    ]
    items.append(items[3])
    texts = [
        " ".join(passages[5][:5]),
        " ".join(passages[5][5:10]),
        "la " * 30,
        "a NAMELESS, item!",
        *EDGE_CASE_TEXTS,
    ]
    for _ in range(80):
        words = rng.choice(passages)
        start = rng.randrange(len(words)) * rng.randint(0, 1)
        excerpt = rng.choice([" ", ", ", "_\n"]).join(
            words[start : start + rng.choice([9, 10, 14, 99])]
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 7, 3000]))} {excerpt.title()} {excerpt[:60]}"
        )
    docs = [*enumerate(texts), (9, texts[9]), (None, texts[2])]

    result_df = find_contamination(
        make_corpus_df(spark, docs),
        make_corpus_df(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    rows = [
        (
            doc_id,
            n_words,
            [position for hit in hits for position in range(hit["start"], hit["end"])],
            item_ids,
        )
        for doc_id, _, n_words, hits, item_ids in collect_rows(result_df)
    ]
    assert_rows_equal(rows, plain.compute_contamination(docs, items, 10))


def test_empty_benchmark_gives_no_hits_and_preserves_extra_columns(spark):
    docs_df = make_corpus_df(spark, [(1, "a b")]).withColumns(
        {"HITS": lit(7), "item_id": lit("own")}
    )
    result_df = find_contamination(
        docs_df, make_corpus_df(spark, [], "item_id string, text string")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "item_id",
        "n_words",
        "hits",
        "item_ids",
    ]
    assert_dataframe_rows(result_df, [(1, "a b", "own", 2, [], [])])


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_corpus_or_null_text_has_no_hits(spark, docs):
    result_df = find_contamination(
        make_corpus_df(spark, docs), make_corpus_df(spark, [(1, "a b")], ITEM_SCHEMA)
    )
    assert_dataframe_rows(result_df, [(*document, 0, [], []) for document in docs])
