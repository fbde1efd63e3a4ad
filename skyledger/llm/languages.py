"""Identify the languages in a document and estimate their proportions.

Each document is modelled as a mixture: every word comes from one language, with a likelihood based on its character
n-grams. Expectation-maximisation (EM) estimates the proportions, and a language is selected only if it improves the
log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm.corpus import (
    Batches,
    with_batch_columns,
    map_batches,
    broadcast_by_value,
)
from skyledger.llm.words import LETTERS, EncodedWords, chained

UNDETERMINED = "und"
LONGEST_NGRAM = 4

# Total pseudo-counts added to each language's n-gram counts, in proportion to the pooled counts of all languages.
_SMOOTHING = 2_000.0
# Maximum log-likelihood penalty that a single word can contribute against a language.
_MAX_WORD_EVIDENCE = 12.0
# EM stops when an iteration improves the log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 0.02


def _normalize_vocabulary(words: EncodedWords) -> pa.Array:
    """Lowercase each vocabulary word and strip everything except letters and their combining marks."""
    return pc.utf8_lower(
        pc.replace_substring_regex(words.vocabulary, r"^\PL+|[^\pL\pM]+", "")
    )


def _hash_ngrams(
    vocabulary: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hash buckets) for the n-grams of each length. Words are space-padded on both sides."""
    padded = "  ".join(["", *vocabulary.to_numpy(zero_copy_only=False), ""])[1:-1]
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_ids = np.repeat(
        np.arange(len(vocabulary), dtype=np.int32),
        pc.utf8_length(vocabulary).to_numpy() + 2,
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(LONGEST_NGRAM):
        hashes = chained(hashes[:-1], code_points[offset:])
        within_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield word_ids[offset:][within_word], (
            hashes[within_word] >> np.uint64(64 - bits)
        ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of character n-grams, hashed into ``2**bits`` buckets."""

    languages: list[str]
    log_probabilities: np.ndarray
    bits: int

    def word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the likelihood of each word (row) in each language (column), relative to its most likely language."""
        log_likelihoods = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for word_ids, buckets in _hash_ngrams(vocabulary, self.bits):
            for log_likelihood, log_probs in zip(
                log_likelihoods, self.log_probabilities
            ):
                log_likelihood += np.bincount(
                    word_ids, log_probs[buckets], len(vocabulary)
                )
        # Average over the n-gram lengths, since each length covers the whole word once.
        return np.exp(
            np.maximum(
                (log_likelihoods - log_likelihoods.max(axis=0)) / LONGEST_NGRAM,
                -_MAX_WORD_EVIDENCE,
            )
        ).T.copy()


def _count_ngrams(batches: Batches, languages: list[str], bits: int) -> Iterator[dict]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        lang_ids = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            words = EncodedWords.of(batch["text"].filter(lang_ids == lang_id), LETTERS)
            vocabulary = _normalize_vocabulary(words)
            word_counts = np.bincount(words.codes, minlength=len(vocabulary)) * (
                pc.binary_length(vocabulary).to_numpy() > 0
            )
            for word_ids, buckets in _hash_ngrams(vocabulary, bits):
                counts[lang_id] = counts.get(lang_id, 0) + np.bincount(
                    buckets, word_counts[word_ids], 2**bits
                )
    for lang_id, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield {
            "cell": (lang_id << bits) + buckets,
            "count": bucket_counts[buckets].astype(np.int64),
        }


def fit_language_model(
    docs: DataFrame, bits: int = 17, max_languages: int = 256
) -> LanguageModel:
    """Fit a character n-gram model on the documents (text, lang) with a non-null ``lang``.

    Counts are pre-aggregated within each task. The model stores ``2**bits`` values per language regardless of corpus
    size, and more than ``max_languages`` languages raises ``ValueError``, which bounds the broadcast size. Languages
    whose texts contain no letters are excluded.
    """
    labelled_docs = docs.select("text", "lang").filter(col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"the documents have over {max_languages} languages; raise max_languages or lower bits"
        )
    partial_counts = map_batches(
        labelled_docs,
        functools.partial(_count_ngrams, languages=languages, bits=bits),
        "cell long, count long",
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 2**bits))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    has_ngrams = counts.any(axis=1)
    counts, pooled = counts[has_ngrams], counts.sum(axis=0)
    smoothed = (counts + _SMOOTHING * pooled / max(1.0, pooled.sum())) / (
        counts.sum(axis=1)[:, None] + _SMOOTHING
    )
    # N-grams unseen in every language carry no evidence, so give them a log-probability of 0.
    log_probabilities = np.log(np.where(pooled > 0, smoothed, 1.0)).astype(np.float32)
    return LanguageModel(
        [name for name, included in zip(languages, has_ngrams) if included],
        log_probabilities,
        bits,
    )


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a word-by-language likelihood matrix and return the language proportions and their log-likelihood."""
    n_words, n_languages = likelihoods.shape
    proportions = np.full(n_languages, 1 / n_languages)
    prev_log_likelihood = -math.inf
    while True:
        mixture = likelihoods @ proportions
        log_likelihood = float(np.log(mixture).sum())
        if (
            log_likelihood - prev_log_likelihood < _CONVERGENCE_TOLERANCE
            or n_languages == 1
        ):
            return proportions, log_likelihood
        proportions = proportions * ((1 / mixture) @ likelihoods) / n_words
        prev_log_likelihood = log_likelihood


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select languages by penalised likelihood and return their indices and proportions.

    Candidates are tried in descending order of their proportion in the full mixture. Each language after the first must
    improve the log-likelihood by more than ``penalty`` plus half the log of the word count, as in the Bayesian
    information criterion (BIC).
    """
    full_proportions, max_log_likelihood = estimate_proportions(likelihoods)
    top_lang_id, *candidates = np.argsort(-full_proportions, kind="stable").tolist()
    selected = [top_lang_id]
    min_gain = penalty + math.log(len(likelihoods)) / 2
    proportions, log_likelihood = estimate_proportions(likelihoods[:, selected])
    for lang_id in candidates:
        if max_log_likelihood - log_likelihood <= min_gain:
            break
        new_proportions, new_log_likelihood = estimate_proportions(
            likelihoods[:, [*selected, lang_id]]
        )
        if new_log_likelihood - log_likelihood > min_gain:
            selected = [*selected, lang_id]
            proportions = new_proportions
            log_likelihood = new_log_likelihood
    return selected, proportions


def _predict_languages(
    likelihoods: np.ndarray, languages: list[str], penalty: float
) -> tuple[list[tuple], str, float]:
    if not likelihoods.size:
        return [], UNDETERMINED, 0.0
    selected, proportions = select_languages(likelihoods, penalty)
    ranked = sorted(
        zip(selected, proportions.tolist()), key=lambda entry: (-entry[1], entry[0])
    )
    top_lang_id, top_proportion = ranked[0]
    log_likelihoods = np.log(likelihoods).sum(axis=0)
    likelihood_ratios = np.exp(
        np.minimum(log_likelihoods - log_likelihoods[top_lang_id], 50.0)
    )
    likelihood_ratios[selected] = 0
    return (
        [(languages[lang_id], proportion) for lang_id, proportion in ranked],
        languages[top_lang_id],
        min(1.0, top_proportion / (1 + likelihood_ratios.sum())),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add ``languages`` (lang, proportion; largest first), the primary language ``lang_pred`` and its ``score``.

    The score is the primary language's proportion of the words, multiplied by its probability relative to the
    unselected languages. Each text is scored independently, with no shuffle.

    Texts that are null, empty or contain no letters get an empty language list, ``und`` and a score of 0, as do all
    texts if the model has no languages. Texts are never truncated, and ties are broken by language name. Duplicate rows
    each get a result. Other columns are preserved unless an output column overwrites them. Empty input returns no rows.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        words = EncodedWords.of(batch["text"], LETTERS)
        languages = broadcast_model.value.languages
        vocabulary = _normalize_vocabulary(words)
        likelihoods = (
            broadcast_model.value.word_likelihoods(vocabulary)
            if languages
            else np.zeros((len(vocabulary), 0))
        )
        has_letters = pc.binary_length(vocabulary).to_numpy() > 0
        predictions = [
            _predict_languages(
                likelihoods[codes[has_letters[codes]]].astype(np.float64),
                languages,
                penalty,
            )
            for codes in words.by_text(words.codes)
        ]
        return dict(zip(("languages", "lang_pred", "score"), zip(*predictions)))

    schema = "languages array<struct<lang: string, proportion: double>>, lang_pred string, score double"
    return with_batch_columns(docs, predict_batch, schema)
