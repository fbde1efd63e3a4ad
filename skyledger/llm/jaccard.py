"""Exact Jaccard self-join on word shingles, using k-wise prefix filtering (Wang et al., SIGMOD 2016).

A document's tokens are its shingles, sorted in a global order with the rarest first. Similar documents must share a
token early in that order, so only a prefix is indexed. Rare tokens are indexed individually. Frequent tokens would
generate too many candidate pairs, so they are indexed in combinations of two or three, depending on frequency class,
and the prefix is extended to compensate. Documents that share an index entry are then verified on their actual words.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, desc, inline, least, when

from skyledger.llm.corpus import Batches, map_batches, broadcast_by_value
from skyledger.llm.linking import (
    link_buckets,
    materialize_shared_buckets,
    with_root,
    join_pair_texts,
)
from skyledger.llm.words import LOWER_CASE, EncodedWords, sizes_to_offsets, chained
from skyledger.operators.skew import repartition_by_keys
from skyledger.workspace import cached, materialize, materialize_with_cleanup

# Minimum document frequencies at which a token is indexed in pairs and in triples, respectively.
FREQUENCY_CLASS_LIMITS = (8, 256)

_POOL_TOKENS = 2**22
_INDEX_SCHEMA = "doc_id long, n_shingles long, content binary, buckets array<long>, misses array<int>"


@dataclass(frozen=True)
class TokenOrder:
    """Global token order, stored as the sorted frequent tokens and their counts. Unlisted tokens are treated as rare.

    The counts affect only performance. The join returns the same result under any order.
    """

    tokens: np.ndarray
    counts: np.ndarray

    def arrange(
        self, tokens: np.ndarray, byte_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort ascending tokens into the global order and return them with the combination size used to index each.

        Ties on count put the token with more bytes first, since long words tend to be rare.
        """
        counts = np.zeros(len(tokens), np.int64)
        if len(self.tokens):
            indices = np.minimum(
                np.searchsorted(self.tokens, tokens), len(self.tokens) - 1
            )
            counts = np.where(self.tokens[indices] == tokens, self.counts[indices], 0)
        order = np.lexsort((-byte_lengths, counts))
        return tokens[order], 1 + np.searchsorted(
            FREQUENCY_CLASS_LIMITS, counts[order], "right"
        )


def _count_repeated_tokens(batches: Batches, shingle_words: int) -> Iterator[dict]:
    """Yield document frequencies of the tokens that repeat within each size-limited pool of deduplicated documents."""
    documents = (
        tokens
        for batch in batches
        for tokens in EncodedWords.of(batch["text"], LOWER_CASE).shingles(shingle_words)
    )
    for first_doc in documents:
        pool, pool_size = {}, 0
        for shingles in itertools.chain([first_doc], documents):
            pool[xxhash.xxh3_64_intdigest(shingles)] = np.unique(
                shingles, return_counts=True
            )[0]
            pool_size += 20 + len(shingles)
            if pool_size >= _POOL_TOKENS:
                break
        tokens = np.concatenate(list(pool.values()))
        tokens.sort()
        repeated_tokens, repeat_counts = np.unique(
            tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True
        )
        yield {"token": repeated_tokens.view(np.int64), "count": repeat_counts + 1}


def _build_token_order(
    docs: DataFrame, shingle_words: int, frequent_tokens: int
) -> TokenOrder:
    count_tokens = functools.partial(
        _count_repeated_tokens, shingle_words=shingle_words
    )
    partial_counts = map_batches(
        docs.select("text"), count_tokens, "token long, count long"
    )
    totals = (
        partial_counts.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 2)
    )
    top_tokens = totals.orderBy(desc("count"), "token").limit(frequent_tokens).toArrow()
    tokens = top_tokens["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return TokenOrder(tokens[order], top_tokens["count"].to_numpy()[order])


def _min_misses_to_prune(set_size: int, threshold: Fraction) -> int:
    """Return how many of a set's tokens must be missing from another set to rule out a match."""
    return set_size - math.ceil(threshold * set_size) + 1


def _iter_prefix_combinations(
    tokens: np.ndarray,
    combination_sizes: np.ndarray,
    n_groups: int,
    required_misses: int,
) -> Iterator[tuple[int, tuple]]:
    """Yield (misses, combination), extending the prefix over frequent tokens until it guarantees ``required_misses``.

    Each frequency class is hashed into ``n_groups`` groups, and tokens are combined only within a group. A document
    that shares no k-combination of a group's n tokens is missing at least n - k + 1 of them, so the first k - 1 tokens
    of a group add no misses.
    """
    groups, misses = defaultdict(list), 0
    for token, size in zip(tokens.tolist(), combination_sizes.tolist()):
        group_tokens = groups[size, token % n_groups]
        for other_tokens in itertools.combinations(group_tokens, size - 1):
            yield misses, (token, *other_tokens)
        group_tokens.append(token)
        misses += len(group_tokens) >= size
        if misses == required_misses:
            return


def build_prefix_entries(
    tokens: np.ndarray, combination_sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Build the prefix index entries for a token set sorted in the global order.

    Any two sets with similarity of at least ``threshold`` share an entry. Also returns each entry's miss count: the
    number of this set's tokens that another set must be missing if it shares no earlier entry.
    """
    required_misses = _min_misses_to_prune(len(tokens), threshold)
    n_rare = int(np.searchsorted(combination_sizes, 2))
    if n_rare >= min(required_misses, len(tokens)):
        return tokens[:required_misses], np.arange(min(required_misses, len(tokens)))
    # Larger sets use more groups, keeping the number of combinations proportional to the prefix length. Two sets match
    # under the smaller set's group count, so also index under the group counts down to the smallest possible match.
    min_required_misses = _min_misses_to_prune(
        math.ceil(threshold * len(tokens)), threshold
    )
    entry_misses, n_singletons = {}, n_rare
    for level in range(
        min_required_misses.bit_length(), required_misses.bit_length() + 1
    ):
        prefix_misses = n_rare
        for misses, combination in _iter_prefix_combinations(
            tokens[n_rare:],
            combination_sizes[n_rare:],
            max(1, 2**level // 4),
            required_misses - n_rare,
        ):
            padded = (
                *combination,
                *[0] * (len(FREQUENCY_CLASS_LIMITS) + 1 - len(combination)),
            )
            entry_misses[padded], prefix_misses = (
                min(entry_misses.get(padded, required_misses), n_rare + misses),
                n_rare + misses + 1,
            )
        # Combinations can overlook a match only if both sets are too small for a full extended prefix, so such sets
        # also index the standard single-token prefix.
        n_singletons = (
            required_misses if prefix_misses < required_misses else n_singletons
        )
    combination_hashes = functools.reduce(
        chained,
        np.array(list(entry_misses), np.uint64)
        .reshape(-1, len(FREQUENCY_CLASS_LIMITS) + 1)
        .T,
    )
    return np.append(tokens[:n_singletons], combination_hashes), np.array(
        [*range(n_singletons), *entry_misses.values()]
    )


def _index_documents(
    batches: Batches, order: Broadcast, shingle_words: int, threshold: Fraction
) -> Iterator[dict]:
    for batch in batches:
        words = EncodedWords.of(batch["text"], LOWER_CASE)
        offsets = sizes_to_offsets(
            pc.binary_length(words.vocabulary).to_numpy()[words.codes]
        )
        lengths = np.append(
            offsets[shingle_words:] - offsets[:-shingle_words],
            np.zeros(shingle_words, np.int64),
        )
        rows = []
        for start, shingles in zip(
            words.bounds.tolist(), words.shingles(shingle_words)
        ):
            tokens, positions = np.unique(shingles, return_index=True)
            entries, misses = build_prefix_entries(
                *order.value.arrange(tokens, lengths[start + positions]), threshold
            )
            rows.append(
                (
                    len(tokens),
                    xxhash.xxh3_128_digest(tokens),
                    entries.view(np.int64),
                    misses.astype(np.int32),
                )
            )
        yield {
            "doc_id": batch["doc_id"],
            **dict(zip(("n_shingles", "content", "buckets", "misses"), zip(*rows))),
        }


def _passes_overlap_filter(threshold: Fraction) -> Column:
    """Check whether two sets can still reach the required overlap, assuming this is their first shared index entry."""
    max_overlap = least(
        *(col(f"{side}.n_shingles") - col(f"{side}.misses") for side in "xy")
    )
    total_size = col("x.n_shingles") + col("y.n_shingles")
    return (
        max_overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _verify_candidate_pairs(
    batches: Batches, shingle_words: int, threshold: Fraction
) -> Iterator[dict]:
    def to_shingles(text: pa.Scalar) -> set[tuple]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[offset:] for offset in range(shingle_words)))) or {
            tuple(words)
        }

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap >= threshold * (len(a) + len(b) - overlap)

    for batch in batches:
        matches = batch.filter(
            list(
                map(
                    is_similar,
                    map(to_shingles, batch["text_a"]),
                    map(to_shingles, batch["text_b"]),
                )
            )
        )
        yield {"a": matches["a"], "b": matches["b"]}


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: Fraction, frequent_tokens: int
) -> DataFrame:
    token_order = broadcast_by_value(
        docs.sparkSession, _build_token_order(docs, shingle_words, frequent_tokens)
    )
    index_docs = functools.partial(
        _index_documents,
        order=token_order,
        shingle_words=shingle_words,
        threshold=threshold,
    )
    indexed_docs = materialize(map_batches(docs, index_docs, _INDEX_SCHEMA))

    # Deduplicate identical shingle sets, using the smallest doc_id as the representative.
    representatives = materialize(
        indexed_docs.filter(col("n_shingles") > 0)
        .groupBy("content")
        .agg(F.min("doc_id").alias("node"))
    )
    unique_docs = indexed_docs.join(
        representatives.withColumn("doc_id", col("node")), ["content", "doc_id"]
    )
    entries = inline(arrays_zip("buckets", "misses")).alias("bucket", "misses")
    shared_buckets = materialize_shared_buckets(
        materialize(unique_docs.drop("content", "doc_id")).select(
            "node", "n_shingles", entries
        )
    )

    # Repartition the texts once and cache them, so each verification round shuffles only the texts it needs.
    candidates = materialize(shared_buckets.select("node").distinct())
    texts = repartition_by_keys(docs.withColumnRenamed("doc_id", "node"), "node").join(
        candidates.hint("shuffle_hash"), "node"
    )
    verify_pairs = functools.partial(
        _verify_candidate_pairs, shingle_words=shingle_words, threshold=threshold
    )
    with cached(texts, StorageLevel.DISK_ONLY):
        forest = link_buckets(
            shared_buckets,
            rank=col("misses"),
            may_link=_passes_overlap_filter(threshold),
            confirm=lambda pairs: map_batches(
                join_pair_texts(pairs, texts), verify_pairs, "a long, b long"
            ),
        )

    doc_nodes = indexed_docs.select("doc_id", "n_shingles", "content").join(
        representatives, "content", "left"
    )
    node = when(col("doc_id").isNotNull(), coalesce("node", "doc_id"))
    components = with_root(
        doc_nodes.withColumn("node", node), forest, root="component_id"
    )
    return components.select("doc_id", "n_shingles", "component_id")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    frequent_tokens: int = 2**18,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row (doc_id, n_shingles, component_id) per document, where ``component_id`` is the smallest id in the
    component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct sequences of
    ``shingle_words`` consecutive words; a shorter document is a single shingle. Two documents match if the Jaccard
    similarity of their shingle sets is greater than or equal to ``threshold``. There are no false negatives, although
    large components are not compared pairwise. ``frequent_tokens`` caps the size of the broadcast token order and
    affects only performance.

    Null or empty texts have no shingles and no matches. Texts are never truncated. Rows with a null id have no matches
    and a null component. Duplicate rows each get a result, and texts that contain words and share an id belong to the
    same component. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select("doc_id", "text")
    exact_threshold = Fraction(str(threshold))
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_components(
            texts, shingle_words, exact_threshold, frequent_tokens
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each of the :func:`jaccard_components`.

    All columns are preserved. Documents with no words or a null id are kept. Rows with the same id and text are
    deduplicated.
    """
    duplicates = jaccard_components(docs, shingle_words, threshold).filter(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        materialize(duplicates.select("doc_id")), "doc_id", "anti"
    ).dropDuplicates(["doc_id", "text"])
