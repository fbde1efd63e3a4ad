"""Test that fingerprint collision rates match the weighted (generalised) Jaccard similarity."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import fingerprints
from skyledger.llm.fingerprints import (
    add_fingerprints,
    fingerprint_to_hex,
    estimate_similarity,
    compute_minhash_signatures,
    extract_weighted_terms,
)
from tests.comparing import assert_dataframe_rows, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    generate_text,
    generate_words,
)


def weights_of(text):
    return Counter(
        {
            word: count * len(word)
            for word, count in Counter(plain.split_words(text)).items()
        }
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def mean_agreement(pairs):
    agreements = [
        a == b for left, right in pairs for a, b in zip(left, right, strict=True)
    ]
    return sum(agreements) / len(agreements)


def test_term_weight_is_frequency_times_length(spark):
    texts = [*EDGE_CASE_TEXTS, "a bb a\tbb ab aa A a", "😀 " * 50_000]
    expected = [
        (doc_id, float(weight), float(weights.total()))
        for doc_id, weights in enumerate(map(weights_of, texts))
        for weight in weights.values()
    ]
    assert_dataframe_rows(
        extract_weighted_terms(make_corpus_df(spark, list(enumerate(texts)))).select(
            "doc_id", "weight", "total"
        ),
        expected,
    )


def test_collision_rate_matches_weighted_jaccard(spark):
    """Both sides of each pair have the same terms, so only the weights affect their similarity."""
    cases = [
        ([1.0], [4.0]),
        ([0.01, 0.03], [0.03, 0.01]),
        ([1.0, 50.0, 2.5], [3.0, 40.0, 2.5]),
    ]
    cases.append(([1e6, 1.0], [1.0, 1e6]))
    rows = [
        (case, trial, side, 10 * trial + term, weight, sum(weights))
        for case, pair in enumerate(cases)
        for trial in range(300)
        for side, weights in enumerate(pair)
        for term, weight in enumerate(weights)
    ]
    terms_df = make_corpus_df(
        spark,
        rows,
        "example int, trial int, side int, term long, weight double, total double",
    )
    signatures = {
        row[:3]: row[3]
        for row in collect_rows(
            compute_minhash_signatures(terms_df, ["example", "trial", "side"])
        )
    }
    for case, pair in enumerate(cases):
        collision_rate = mean_agreement(
            (signatures[case, trial, 0], signatures[case, trial, 1])
            for trial in range(300)
        )
        assert collision_rate == pytest.approx(
            weighted_jaccard(*(Counter(dict(enumerate(side))) for side in pair)),
            abs=0.012,
        )


def test_text_fingerprints_approximate_weighted_jaccard(spark):
    rng, texts = random.Random(1), []
    for length in [5, 40, 300] * 50 + [30_000]:
        words = generate_words(rng, length)
        texts += [
            " ".join(words),
            " ".join(apply_random_edits(rng, words, rng.randint(0, min(length, 9000)))),
        ]
    fingerprint_by_id = dict(
        collect_rows(
            add_fingerprints(make_corpus_df(spark, list(enumerate(texts)))).drop("text")
        )
    )
    errors = [
        mean_agreement([(fingerprint_by_id[i], fingerprint_by_id[i + 1])])
        - weighted_jaccard(*map(weights_of, texts[i : i + 2]))
        for i in range(0, len(texts), 2)
    ]
    assert max(map(abs, errors)) < 0.25 and sum(errors) / len(errors) == pytest.approx(
        0, abs=0.015
    )


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    rng = random.Random(2)
    docs_df = make_corpus_df(
        spark, [(count, generate_text(rng, count)) for count in (1, 2, 10, 100, 3000)]
    )
    rows_with_pruning = collect_rows(add_fingerprints(docs_df))
    monkeypatch.setattr(fingerprints, "_KEY_HORIZON", 1e30)
    assert_dataframe_rows(add_fingerprints(docs_df), rows_with_pruning)


def test_handles_edge_cases_and_extra_columns_without_python_udfs(spark, capsys):
    docs_df = make_corpus_df(
        spark,
        [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (1, 1, 2, None)],
    )
    result_df = add_fingerprints(
        docs_df.withColumns({"fingerprint": lit("x"), "text_hash": lit("kept")}),
        samples=8,
    )
    rows = collect_rows(
        result_df.select(
            "text",
            fingerprint_to_hex("fingerprint"),
            "text_hash",
            estimate_similarity("fingerprint", "fingerprint"),
        )
    )
    assert set(Counter(rows).values()) == {4} and {row[2:] for row in rows} == {
        ("kept", 1.0)
    }
    assert all(
        (hex_digest == "0" * 64) == (not plain.split_words(text))
        and len(hex_digest) == 64
        for text, hex_digest, _, _ in rows
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_corpus_returns_no_rows(spark):
    assert add_fingerprints(make_corpus_df(spark, [])).isEmpty()
