"""Tests for language identification on known mixtures of three synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm.languages import (
    estimate_proportions,
    fit_language_model,
    identify_languages,
)
from tests.comparing import assert_dataframe_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_words

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ba de fi go la", "bb": "ßu tö kri mö la", "cc": "жи ва но ри то"}


def generate_multilingual_text(rng, **word_counts):
    return " ".join(
        " ".join(generate_words(rng, count, SYLLABLES[lang]))
        for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_multilingual_text(rng, **{lang: 100}), lang)
        for lang in ["aa"] * 40 + ["bb"] * 10 + ["cc"] * 3
    ]
    return fit_language_model(
        make_corpus_df(
            spark,
            [*rows, (None, "aa"), ("xyz", None), ("123", "no letters")],
            LABELLED_SCHEMA,
        )
    )


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((500, 2)) ** 6 * [2, 1] + 1e-6
    optimum = max(
        (np.log(likelihoods @ [weight, 1 - weight]).sum(), weight)
        for weight in np.linspace(0, 1, 1001)
    )
    proportions, log_likelihood = estimate_proportions(likelihoods)
    assert log_likelihood == pytest.approx(optimum[0], abs=0.02) and proportions[
        0
    ] == pytest.approx(optimum[1], abs=0.01)


def test_identifies_languages_and_proportions(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 200},
        {"cc": 2},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
    ]
    mixtures.append({"aa": 9000, "bb": 41_000})
    texts = [
        generate_multilingual_text(rng, **counts).upper() for counts in mixtures
    ] + [generate_multilingual_text(rng, aa=300, cc=1)]
    predictions = identify_languages(
        make_corpus_df(spark, list(enumerate(texts))), model
    ).collect()
    for row, counts in zip(predictions, [*mixtures, {"aa": 1}], strict=True):
        proportions = {
            lang: count / sum(counts.values()) for lang, count in counts.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́ ²½ — 😀", "漢"] * 2
    docs_df = make_corpus_df(spark, [(None, text) for text in texts]).withColumns(
        {"score": lit("x"), "lang": lit("cc")}
    )
    predictions = collect_rows(
        identify_languages(docs_df, model).select("text", "lang_pred", "score")
    )
    assert model.languages == ["aa", "bb", "cc"] and len(predictions) == len(texts)
    for text, lang, score in predictions:
        assert (lang != "und") == (0 < score <= 1) == any(map(str.isalpha, text or ""))


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_corpus_df(
            spark, [("same words", "yy"), ("same words", "xx")], LABELLED_SCHEMA
        )
    )
    assert_dataframe_rows(
        identify_languages(make_corpus_df(spark, [(1, "same")]), tied_model).select(
            "lang_pred", "score"
        ),
        [("xx", 0.5)],
    )


def test_handles_empty_and_null_inputs(spark, model):
    empty_model = fit_language_model(make_corpus_df(spark, [], LABELLED_SCHEMA))
    assert_dataframe_rows(
        identify_languages(make_corpus_df(spark, [(1, "words")]), empty_model),
        [(1, "words", [], "und", 0.0)],
    )
    assert_dataframe_rows(
        identify_languages(make_corpus_df(spark, [(1, None)]), model),
        [(1, None, [], "und", 0.0)],
    )
    assert identify_languages(make_corpus_df(spark, []), model).isEmpty()


def test_rejects_too_many_languages_to_broadcast(spark):
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(
            make_corpus_df(spark, [("a", lang) for lang in "xyz"], LABELLED_SCHEMA),
            max_languages=2,
        )
