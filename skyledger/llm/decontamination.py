"""Detect benchmark contamination in documents using word-level Wu-Manber search.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A benchmark item's windows
are its n-grams of ``window`` words, or the whole item if it is shorter.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, octet_length, pmod, xxhash64

from skyledger.llm.corpus import with_batch_columns, broadcast_by_value
from skyledger.llm.words import (
    ALPHANUMERIC,
    EncodedWords,
    sizes_to_offsets,
    chained,
    merge_spans,
    concat_ranges,
    split_words,
)
from skyledger.workspace import materialize

# Each batch is split into lanes of this many words, with one cursor per lane. Cursor updates are vectorized.
_LANE_WORDS = 256


class WuManber:
    """Multi-pattern matcher for distinct, equal-length patterns given as rows of word codes (Wu and Manber, 1994).

    ``shifts`` maps the hash of the block of words before a cursor to how far the cursor can safely advance. A shift of
    zero means the block may be a pattern's suffix. Candidate patterns are then looked up by suffix and prefix hash.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns, (num_patterns, self.length) = patterns, patterns.shape
        self.block = 3 if self.length >= 6 else min(2, self.length)
        self.bits = min(26, max(12, (8 * num_patterns * self.length).bit_length()))
        max_shift = min(255, self.length - self.block + 1)
        self.shifts = np.full(2**self.bits, max_shift, np.uint8)
        words = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_before(words, ends - shift)] = shift
        buckets = self._bucket(words, ends)
        self.by_bucket = np.argsort(buckets, kind="stable").astype(np.int32)
        self.buckets = buckets[self.by_bucket]

    def _block_before(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self.block + 1):
            hashes = chained(hashes, words[ends - offset].astype(np.uint64))
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _bucket(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._block_before(words, ends) << self.bits | self._block_before(
            words, ends - self.length + self.block
        )

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, which no shift can skip."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_before(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        ends = self._stops(words)
        buckets = self._bucket(words, ends)
        cursors = np.searchsorted(self.buckets, buckets)
        bucket_ends = np.searchsorted(self.buckets, buckets, "right")
        starts, pattern_ids = [ends[:0]], [ends[:0]]
        while (is_active := cursors < bucket_ends).any():
            ends = ends[is_active]
            cursors = cursors[is_active]
            bucket_ends = bucket_ends[is_active]
            candidates = self.by_bucket[cursors]
            is_match = (
                words[ends[:, None] + np.arange(-self.length, 0)]
                == self.patterns[candidates]
            ).all(axis=1)
            starts.append(ends[is_match] - self.length)
            pattern_ids.append(candidates[is_match])
            cursors = np.where(is_match, bucket_ends, cursors + 1)
        return np.concatenate(starts), np.concatenate(pattern_ids)


class _WindowIndex:
    """Inverted index from distinct windows of one length to the benchmark items that contain them."""

    def __init__(self, items: EncodedWords, indices: np.ndarray, length: int):
        counts = items.counts[indices] - length + 1
        windows = np.lib.stride_tricks.sliding_window_view(items.codes, length)[
            concat_ranges(items.bounds[indices], counts)
        ]
        patterns, pattern_ids, pattern_counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        self.tables = WuManber(patterns)
        self._owners = np.repeat(indices, counts)[
            np.argsort(pattern_ids.ravel(), kind="stable")
        ].astype(np.int32)
        self._bounds = sizes_to_offsets(pattern_counts)

    def hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row index, match starts within the text, matched item indices) for each text with matches."""
        starts, pattern_ids = self.tables.search(words)
        order = np.argsort(starts)
        starts = starts[order]
        pattern_ids = pattern_ids[order]
        lower_bounds = np.searchsorted(starts, offsets[:-1])
        upper_bounds = np.searchsorted(
            starts, offsets[1:] - self.tables.length, "right"
        )
        for row in np.flatnonzero(upper_bounds > lower_bounds):
            row_slice = slice(lower_bounds[row], upper_bounds[row])
            matched = np.unique(pattern_ids[row_slice])
            item_indices = self._owners[
                concat_ranges(
                    self._bounds[matched],
                    self._bounds[matched + 1] - self._bounds[matched],
                )
            ]
            yield row, starts[row_slice] - offsets[row], np.unique(item_indices)


class _BenchmarkIndex:
    """Search index over benchmark items (item_id, text)."""

    def __init__(self, items: pa.Table, window: int):
        words = EncodedWords.of(items["text"].combine_chunks(), ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = words.vocabulary
        self.windows = [
            _WindowIndex(words, np.flatnonzero(lengths == length), length)
            for length in set(lengths.tolist()) - {0}
        ]


def _add_hits(batch: pa.RecordBatch, shared: Broadcast) -> dict:
    benchmark: _BenchmarkIndex = shared.value
    words, offsets = split_words(batch["text"], ALPHANUMERIC)
    codes = (
        pc.index_in(words, benchmark.vocabulary)
        .fill_null(len(benchmark.vocabulary))
        .to_numpy()
    )
    hits = batch["hits"].to_pylist()
    item_ids = batch["item_ids"].to_pylist()
    for index in benchmark.windows:
        for row, starts, item_indices in index.hits(codes, offsets):
            existing = np.array(
                [(hit["start"], hit["end"]) for hit in hits[row]], np.int64
            ).reshape(-1, 2)
            spans = merge_spans(
                np.append(existing[:, 0], starts),
                np.append(existing[:, 1], starts + index.tables.length),
            )
            hits[row] = [{"start": start, "end": end} for start, end in zip(*spans)]
            item_ids[row] = sorted(
                {*item_ids[row], *(benchmark.item_ids[i] for i in item_indices)}
                - {None}
            )
    return {"n_words": np.diff(offsets), "hits": hits, "item_ids": item_ids}


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield distinct items in blocks of at most ``block_bytes`` of text. An oversized item gets its own block."""
    items = benchmark.select("item_id", "text").distinct()
    pending = [(1, 0)]
    while pending:
        num_buckets, bucket = pending.pop()
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_buckets)) == bucket
        )
        total_bytes, item_count = block.agg(
            F.sum(octet_length("text")), count("text")
        ).first()
        if item_count > 1 and total_bytes > block_bytes:
            pending += [
                (2 * num_buckets, bucket),
                (2 * num_buckets, bucket + num_buckets),
            ]
        else:
            yield block.filter(col("text") != "").toArrow()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 2**23
) -> DataFrame:
    """Match documents against ``benchmark`` items (item_id, text), adding ``n_words``, ``hits`` and ``item_ids``.

    ``hits`` holds the merged word spans (start, end) of all matching windows, zero-based and end-exclusive.
    ``item_ids`` holds the sorted ids of the matched items.

    Documents are not shuffled. The benchmark is indexed and broadcast in blocks with a measured text size of at most
    ``block_bytes``, and the corpus is scanned once per block.

    Null or empty document and item texts have no words. Texts are never truncated. Duplicate documents each get a
    result, while duplicate items count once. Items with a null id contribute to ``hits`` but not to ``item_ids``.
    Other columns pass through unless overwritten. An empty corpus yields no rows, and an empty benchmark no hits.
    """
    hit_types = {
        "hits": "array<struct<start: long, end: long>>",
        "item_ids": f"array<{dict(benchmark.dtypes)['item_id']}>",
    }
    schema = ", ".join(
        ["n_words long", *(f"{name} {dtype}" for name, dtype in hit_types.items())]
    )
    docs = docs.withColumns(
        {name: array().cast(dtype) for name, dtype in hit_types.items()}
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search = functools.partial(
            _add_hits,
            shared=broadcast_by_value(
                docs.sparkSession, _BenchmarkIndex(items, window)
            ),
        )
        # Materialize between passes so that each executor holds only one block in memory at a time.
        docs = with_batch_columns(
            materialize(docs) if block_index else docs, search, schema
        )
    return docs
