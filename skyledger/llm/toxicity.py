"""Detect toxic passages as maximal-scoring segments, and score documents by their statistical significance.

1. Each word's score is the log-odds that it comes from a toxic document, estimated under a Dirichlet mixture prior.
2. One linear scan finds all maximal segments of those scores (Ruzzo and Tompa, ISMB 1999).
3. In a clean text of n words, the best segment exceeds s with probability 1 - exp(-K n exp(-lambda s)) (Karlin and
   Altschul, PNAS 1990). That gives each segment a p-value, so that long documents are not flagged by chance.
4. Logistic regression converts the total surprisal of the significant segments into a probability.

Words are lowercased runs of letters and digits. A word's terms are the word itself and its stems (prefixes of
``STEM_LENGTHS`` characters), so that unseen forms of a known toxic word still match.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    pmod,
    size,
    substring,
    transform,
)

from skyledger.llm.corpus import (
    Batches,
    with_batch_columns,
    bounded_sample,
    map_batches,
)
from skyledger.llm.words import ALPHANUMERIC, EncodedWords
from skyledger.workspace import materialize, temporary_tables

STEM_LENGTHS = (3, 4, 5, 6, 7)

# Mixture prior on a term's split between toxic and clean documents. Nearly all terms follow the corpus base rate, and a
# few have much higher odds of being toxic. A strength is a Dirichlet concentration (the sum of its pseudo-counts).
_LEANING_SHARE = 1e-3
_LEANING_ODDS = 50.0
_LEANING_STRENGTH = 4.0
_NEUTRAL_STRENGTH = 50.0
# Cap the background score below zero so that passages end even if the training examples contain no toxic words.
_MAX_BACKGROUND_LOG_ODDS = -0.01
_FOLDS = 4
_SEGMENTS_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)


class Segment(NamedTuple):
    """A word span from ``start`` to ``end`` (exclusive) with its total score."""

    start: int
    end: int
    log_odds: float


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Stack index of the nearest candidate that starts at a lower cumulative score, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in linear time: the best one and, recursively, the best on either side."""
    positive_indices = np.flatnonzero(scores > 0)
    totals = np.cumsum(scores)[positive_indices]
    stack: list[_CandidateSegment] = []
    for index, before, after in zip(
        positive_indices.tolist(),
        (totals - scores[positive_indices]).tolist(),
        totals.tolist(),
    ):
        start, lower = index, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].total_before >= before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].total_after >= after:
                break
            merged = stack[lower]
            del stack[lower:]
            start = merged.start
            before = merged.total_before
            lower = merged.lower
        stack.append(_CandidateSegment(start, index + 1, before, after, lower))
    return [
        Segment(segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in stack
    ]


def _normalize_vocabulary(words: EncodedWords) -> pa.Array:
    """Normalize the vocabulary, appending a space to distinguish whole words from stems."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", "")
    )
    return pc.binary_join_element_wise(
        normalized, pa.scalar(" ", normalized.type), pa.scalar("", normalized.type)
    )


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms with their log-odds, and a background score for all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def find_segments(self, texts: pa.Array) -> dict:
        """Return each text's word count and maximal segments. A word takes the score of its most toxic term."""
        words = EncodedWords.of(texts, ALPHANUMERIC)
        vocabulary = _normalize_vocabulary(words)
        scores = np.append(self.log_odds, self.background)
        terms = [
            vocabulary,
            *(
                pc.utf8_slice_codeunits(vocabulary, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
        max_scores = np.max(
            [
                scores[pc.index_in(term, self.terms).fill_null(-1).to_numpy()]
                for term in terms
            ],
            axis=0,
        )
        return {
            "n_words": words.counts,
            "passages": list(
                map(maximal_segments, words.by_text(max_scores[words.codes]))
            ),
        }


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _estimate_lexicon(
    terms: pa.Array, counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Estimate a lexicon from per-term (clean, toxic) counts and the corresponding totals over all words."""
    (clean, toxic), (total_clean, total_toxic) = counts.T, totals + 1.0

    def compute_posterior(
        odds: float, strength: float, weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        a = strength * odds / (1 + odds)
        b = strength / (1 + odds)
        log_joint = math.log(weight) + _log_beta(toxic + a, clean + b) - _log_beta(a, b)
        return log_joint, (toxic + a) / (toxic + clean + strength)

    neutral_log_joint, neutral_mean = compute_posterior(
        total_toxic / total_clean, _NEUTRAL_STRENGTH, 1 - _LEANING_SHARE
    )
    toxic_log_joint, toxic_mean = compute_posterior(
        _LEANING_ODDS * total_toxic / total_clean, _LEANING_STRENGTH, _LEANING_SHARE
    )
    toxic_weight = np.exp(
        toxic_log_joint - np.logaddexp(toxic_log_joint, neutral_log_joint)
    )
    posterior_mean = toxic_weight * toxic_mean + (1 - toxic_weight) * neutral_mean
    log_odds = np.log(posterior_mean / (1 - posterior_mean) * total_clean / total_toxic)

    is_toxic_term = (toxic_weight >= 0.5) & (log_odds > 0)
    is_toxic_word = is_toxic_term & pc.ends_with(terms, " ").to_numpy(
        zero_copy_only=False
    )
    background = math.log(
        (1 - toxic[is_toxic_word].sum() / total_toxic)
        / (1 - clean[is_toxic_word].sum() / total_clean)
    )
    return Lexicon(
        terms.filter(is_toxic_term),
        log_odds[is_toxic_term],
        min(background, _MAX_BACKGROUND_LOG_ODDS),
    )


@dataclass(frozen=True)
class ExtremeValueModel:
    """Karlin-Altschul model of segment scores, where ``rate`` is K and ``decay`` is lambda.

    Clean text is expected to have ``rate * exp(-decay * s)`` segments per word that score above s.
    """

    rate: float
    decay: float
    significance: float

    def significant(self) -> Column:
        """Add a ``p_value`` to each of the ``passages`` and keep those that are significant for a text of ``n_words``."""

        def with_p_value(passage: Column) -> Column:
            expected = (
                self.rate * col("n_words") * exp(-self.decay * passage["log_odds"])
            )
            return passage.withField("p_value", -expm1(-expected))

        return F.filter(
            transform("passages", with_p_value),
            lambda passage: passage["p_value"] <= self.significance,
        )


def _aggregate_evidence(passages: Column) -> Column:
    def add_surprisal(total: Column, passage: Column) -> Column:
        return total - ln(greatest(passage["p_value"], lit(1e-300)))

    return log1p(aggregate(passages, lit(0.0), add_surprisal))


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for scoring text. The lexicon size is bounded."""

    lexicon: Lexicon
    extremes: ExtremeValueModel
    intercept: float
    slope: float


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Build labelled examples (text, toxic, fold), keeping one per label from each near-duplicate cluster.

    Texts with the same minimum shingle hash form a cluster (``family``). Without deduplication, every word of a heavily
    duplicated toxic document would look toxic, and its duplicates would leak across folds.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, ["doc_id"], max_examples))
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")

    def compute_min_hashes(batch: pa.RecordBatch) -> dict:
        shingles = EncodedWords.of(batch["text"], ALPHANUMERIC).shingles(5)
        return {
            "family": [
                hashes.view(np.int64).min(initial=2**63 - 1) for hashes in shingles
            ]
        }

    grouped = with_batch_columns(labelled, compute_min_hashes, "family long").groupBy(
        "family", "toxic"
    )
    fold = pmod("family", lit(_FOLDS)).alias("fold")
    return grouped.agg(F.min("text").alias("text")).select("text", "toxic", fold)


def _count_words(batches: Batches) -> Iterator[dict]:
    """Compute each word's document frequency per cell, where a cell is a (fold, label) pair."""
    for batch in batches:
        words = EncodedWords.of(batch["text"], ALPHANUMERIC)
        vocab_size = max(1, len(words.vocabulary))
        cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        rows, codes = np.divmod(
            np.unique(words.rows * vocab_size + words.codes, return_counts=True)[0],
            vocab_size,
        )
        counts = np.bincount(
            cells[rows] * vocab_size + codes, minlength=2 * _FOLDS * vocab_size
        ).reshape(-1, vocab_size)
        columns = {
            f"cell{cell}": column[: len(words.vocabulary)]
            for cell, column in enumerate(counts)
        }
        yield {"word": _normalize_vocabulary(words), **columns}


def _compute_term_counts(
    examples: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the top toxic terms by likelihood ratio, their counts by fold and label, and the totals over all words."""
    cells = [f"cell{cell}" for cell in range(2 * _FOLDS)]
    sums = [F.sum(cell).alias(cell) for cell in cells]
    batch_counts = map_batches(
        examples,
        _count_words,
        ", ".join(["word string", *(f"{cell} long" for cell in cells)]),
    )
    word_counts = materialize(
        batch_counts.filter(col("word") != " ").groupBy("word").agg(*sums)
    )
    totals = np.array([total or 0 for total in word_counts.agg(*sums).first()]).reshape(
        _FOLDS, 2
    )

    stems = [substring("word", 1, length) for length in STEM_LENGTHS]
    terms = word_counts.select(
        explode(array_distinct(array("word", *stems))).alias("term"), *cells
    )
    clean, toxic = (sum(map(col, cells[label::2])) for label in (0, 1))
    base_rate = float((totals[:, 1].sum() + 1) / (totals.sum() + 2))
    toxic_rate = (toxic + 0.01) / (toxic + clean + 0.02)
    likelihood_ratio = toxic * ln(toxic_rate / base_rate) + clean * ln(
        (1 - toxic_rate) / (1 - base_rate)
    )
    candidates = (
        terms.groupBy("term")
        .agg(*sums)
        .filter((toxic_rate > base_rate) & (likelihood_ratio > 3))
    )
    top_terms = (
        candidates.orderBy(likelihood_ratio.desc(), "term").limit(max_terms).toArrow()
    )
    counts = np.column_stack([top_terms[cell].to_numpy() for cell in cells]).reshape(
        -1, _FOLDS, 2
    )
    return top_terms["term"].combine_chunks(), counts, totals


def _score_held_out_segments(
    batches: Batches, lexicons: Sequence[Lexicon]
) -> Iterator[dict]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_rows = batch.filter(pc.equal(batch["fold"], fold))
            yield {
                "toxic": fold_rows["toxic"],
                **lexicon.find_segments(fold_rows["text"]),
            }


def _fit_extreme_value_model(
    clean_docs: DataFrame, significance: float
) -> ExtremeValueModel:
    """Fit an exponential tail to the excess of clean-text segment scores over their minimum.

    A prior worth ten segments shrinks lambda toward 1, its value for exact log-odds.
    """
    doc_score = aggregate("passages.log_odds", lit(0.0), lambda acc, score: acc + score)
    aggregates = (
        F.sum("n_words"),
        F.sum(size("passages")),
        F.sum(doc_score),
        F.min(array_min("passages.log_odds")),
    )
    n_words, n_segments, total_score, min_score = (
        value or 0 for value in clean_docs.agg(*aggregates).first()
    )
    decay = (n_segments + 10) / (total_score - n_segments * min_score + 10)
    return ExtremeValueModel(
        (n_segments + 1) / (n_words + 1) * math.exp(decay * min_score),
        decay,
        significance,
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return (intercept, slope).

    A weak prior treats texts with no evidence as clean and texts with strong evidence as toxic.
    """
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    prior = np.array([-3.0, 2.0])
    precision = 0.5
    weights = prior.copy()
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (labels - probs) - precision * (weights - prior)
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + precision * np.eye(2), gradient
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), max(0.0, float(weights[1]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled in ``labels`` (doc_id, toxic).

    Uses at most ``max_examples`` labels, sampled by a hash of their ids, and at most ``max_terms`` terms. The extreme
    value model and the logistic regression are fitted on out-of-fold scores.

    Labels with a null id or value are ignored, and a document with multiple labels is toxic if any of them is. Duplicate
    texts count once. With no training examples, the model flags nothing as toxic.
    """
    with temporary_tables(docs.sparkSession):
        examples = materialize(_build_training_examples(docs, labels, max_examples))
        terms, counts, totals = _compute_term_counts(examples, max_terms)
        all_counts = counts.sum(axis=1)
        all_totals = totals.sum(axis=0)
        lexicons = [
            _estimate_lexicon(
                terms, all_counts - counts[:, fold], all_totals - totals[fold]
            )
            for fold in range(_FOLDS)
        ]
        score_batches = functools.partial(_score_held_out_segments, lexicons=lexicons)
        held_out = materialize(
            map_batches(examples, score_batches, f"toxic int, {_SEGMENTS_SCHEMA}")
        )
        extremes = _fit_extreme_value_model(
            held_out.filter(col("toxic") == 0), significance
        )
        calibration_data = held_out.select(
            _aggregate_evidence(extremes.significant()).alias("evidence"), "toxic"
        ).toArrow()
    coefficients = _fit_logistic(
        calibration_data["evidence"].to_numpy(), calibration_data["toxic"].to_numpy()
    )
    return ToxicityModel(
        _estimate_lexicon(terms, all_counts, all_totals), extremes, *coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_words``, the significant ``passages`` (start, end, log_odds, p_value) and a ``score`` from 0 to 1.

    Passages are zero-based, end-exclusive word spans. The score depends only on the text, so no shuffle is needed.

    Null or empty texts get no passages and the lowest score. Texts are never truncated, and ties between segments go to
    the shorter one. Duplicate rows are each scored. Other columns pass through unless an output column overwrites
    them. Empty input returns no rows.
    """
    lexicon = model.lexicon
    segmented = with_batch_columns(
        docs, lambda batch: lexicon.find_segments(batch["text"]), _SEGMENTS_SCHEMA
    )
    logit = model.intercept + model.slope * _aggregate_evidence(col("passages"))
    return segmented.withColumn("passages", model.extremes.significant()).withColumn(
        "score", 1 / (1 + exp(-logit))
    )
