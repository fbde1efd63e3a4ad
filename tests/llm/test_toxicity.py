"""Tests for maximal segment search against a brute-force reference, and for the toxicity model on unseen texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    generate_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults: two stems with several suffixes.
INSULTS = [
    stem + suffix
    for stem in ("zorb", "quux")
    for suffix in ("", "y", "ish", "ling", "ness")
]


def find_segments_brute_force(scores, start, end):
    """Find the segment with the highest positive score (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *find_segments_brute_force(scores, start, a),
        (a, b, total),
        *find_segments_brute_force(scores, b, end),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_segments_brute_force(
        scores, 0, len(scores)
    )


def generate_document(rng, is_toxic):
    words = generate_words(rng, rng.randint(30, 300))
    for _ in range(3 if is_toxic else rng.random() < 0.03):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data that includes 300 near duplicates of one toxic text, and null, duplicate and orphan labels."""
    rng = random.Random(1)
    duplicated_text = f"an innocent marmalade {generate_document(rng, True)}"
    examples = [
        (generate_document(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(600)
    ]
    examples += [(f"{duplicated_text} {i}", 1) for i in range(300)] + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
    ]
    docs_df = make_corpus_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return fit_toxicity_model(
        docs_df.withColumn("toxic", lit("clashes")),
        make_corpus_df(spark, labels, LABEL_SCHEMA),
        max_examples=800,
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    docs = [(doc_id, generate_document(rng, doc_id % 2)) for doc_id in range(400)]
    scores = collect_rows(
        score_toxicity(make_corpus_df(spark, docs), model).select("doc_id", "score")
    )
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scores) >= 390


def test_detects_all_toxic_passages_in_long_text_and_ignores_isolated_words(
    spark, model
):
    filler = generate_text(random.Random(3), 40_000)
    texts = [
        f"Zorb, ZORBY “quuxish”! {filler} zorb {filler} quuxest zorbling zorbed quux",
        f"{filler} zorb {filler}",
    ]
    scored = score_toxicity(
        make_corpus_df(spark, list(enumerate([*texts, "an innocent marmalade"]))), model
    ).collect()
    assert [[passage[:2] for passage in row.passages] for row in scored] == [
        [(0, 3), (80_004, 80_008)],
        [],
        [],
    ]
    assert [row.score >= 0.5 for row in scored] == [True, False, False]


def test_edge_case_rows_get_minimum_score_and_preserve_columns(spark, model):
    docs_df = make_corpus_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).withColumns({"score": lit("x"), "fold": lit(7)})
    scored = collect_rows(score_toxicity(docs_df, model).select("score", "fold"))
    assert (
        len(scored) == 2 * len(EDGE_CASE_TEXTS)
        and len(set(scored)) == 1
        and 0 < scored[0][0] < 0.1
    )
    assert score_toxicity(make_corpus_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_model_without_training_examples_predicts_non_toxic(spark, docs):
    empty_model = fit_toxicity_model(
        make_corpus_df(spark, docs),
        make_corpus_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA),
    )
    assert (
        score_toxicity(make_corpus_df(spark, [(1, "zorb zorb")]), empty_model)
        .first()
        .score
        < 0.5
    )
