"""Line similarity and its three character-level steps: MinHash banding, bitmap filtering and exact verification.

:class:`LineSimilarity` implements these steps with built-in Spark functions only. :class:`VectorizedLineSimilarity`
uses NumPy, which takes less CPU time but requires Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    col,
    count,
    count_if,
    encode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from skyledger.functions.expressions import bind, evaluate_once
from skyledger.llm.corpus import Batches, map_batches
from skyledger.llm.words import GOLDEN, sizes_to_offsets, chained

# Shingles per exploded row (must be a power of two). Batching them amortises the lookup of their line's minima.
_SIGNATURE_STEPS = range(8)
_BITMAP_WORDS = 32
# Lines per NumPy chunk, sized so that their hashes stay in the CPU cache.
_LINE_BATCH_SIZE = 128


def _compute_minhashes(shingles: DataFrame, masks: list[int]) -> DataFrame:
    """Compute each node's ``copies`` and one ``first<k>`` column per mask: the hash that minimises hash XOR mask.

    The leading bits split the hash range into bins with an equal number of masks, and each row of shingles updates only
    the masks of the few bins its hashes fall into. Empty bins are filled from the nearest bin by XOR distance, so the
    result is the same as evaluating every mask against all shingles.
    """
    mask_indices = range(len(masks))
    n_bins = math.gcd(len(masks), 32)
    masks_per_bin = len(masks) // n_bins
    bin_bits = n_bins.bit_length() - 1
    touched_bins_sql = " | ".join(
        f"shiftleft(1L, hash{step} >>> 27 >> {5 - bin_bits})"
        for step in _SIGNATURE_STEPS
    )
    # Hashes from other bins never rank below this cap, which makes their comparisons easy for the branch predictor.
    max_rank = 2**32 // n_bins - 1 - 2**31

    def build_minhash_agg(k: int) -> Column:
        ranks_sql = ", ".join(
            f"hash{step} ^ int({masks[k]})" for step in _SIGNATURE_STEPS
        )
        min_rank = expr(
            f"min(least({max_rank}, {ranks_sql})) FILTER (WHERE (touched & {2 ** (k // masks_per_bin)}L) != 0)"
        )
        return min_rank.bitwiseXOR(masks[k]).alias(f"first{k}")

    copy_count = count_if(col("start") == 1).alias("copies")
    minhashes = (
        shingles.withColumn("touched", expr(touched_bins_sql))
        .groupBy("node")
        .agg(copy_count, *map(build_minhash_agg, mask_indices))
    )
    # Referencing every column twice makes codegen emit a separate method for each projection. A single method for all
    # of them would be too large to compile.
    passthrough_exprs = [
        f"least({name}, {name}) AS {name}" for name in ("node", "copies")
    ]
    for bit in range(bin_bits):
        fallbacks = (
            ((k // masks_per_bin) ^ 2**bit) * masks_per_bin + k % masks_per_bin
            for k in mask_indices
        )
        fill_exprs = (
            f"coalesce(first{k}, first{fallback}) AS first{k}"
            for k, fallback in enumerate(fallbacks)
        )
        minhashes = minhashes.selectExpr(*passthrough_exprs, *fill_exprs)
    return minhashes


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines whose ``shingle_chars``-character shingles have a Jaccard similarity of at least ``threshold``.

    A line shorter than ``shingle_chars`` is a single shingle. A pair with similarity s becomes an LSH candidate with
    probability 1 - (1 - s**band_size)**bands. The defaults give 98.5% at 0.8, 99.7% at 0.85 and 99.98% at 0.9. Above
    10**11 lines, increase ``bands`` and ``band_size`` to keep random bucket collisions rare.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    band_size: int = 4

    @property
    def band_columns(self) -> list[str]:
        """Names of the LSH band hash columns."""
        return [f"band{band}" for band in range(self.bands)]

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def banded(self, lines: DataFrame) -> DataFrame:
        """Compute LSH band hashes from (node, line) rows, returning (node, copies, band columns) per distinct line.

        Each shingle is hashed once. The k-th ordering ranks shingles by their hash XOR the k-th of a set of evenly
        spaced masks, so each ordering starts in a different bin of the hash range. This is one-permutation hashing (Li,
        Owen and Zhang, NIPS 2012). Empty bins are filled from a neighbour, so each band uses bins that are far apart.
        """
        # UTF-16 gives constant-time access to a shingle. Surrogate pairs count as two characters in this estimate only.
        shingle_bytes = 2 * self.shingle_chars
        n_hashes = self.bands * self.band_size
        steps = _SIGNATURE_STEPS
        # The start and step offsets share no bits, so bitwise OR adds them without an overflow check.
        hash_exprs = (
            f"hash(substr(wide, least(start | {2 * step}, last), {shingle_bytes})) AS hash{step}"
            for step in steps
        )
        shingles = (
            lines.select("node", encode("line", "UTF-16BE").alias("wide"))
            .selectExpr("*", f"greatest(length(wide) - {shingle_bytes - 1}, 1) AS last")
            .selectExpr("*", f"explode(sequence(1, last, {2 * len(steps)})) AS start")
            .selectExpr("node", "start", *hash_exprs)
        )
        masks = [k * 2**32 // n_hashes - 2**31 for k in range(n_hashes)]
        signature = [expr(f"first{k} ^ int({mask})") for k, mask in enumerate(masks)]
        band_hashes = (
            xxhash64(*signature[i :: self.bands]).alias(name)
            for i, name in enumerate(self.band_columns)
        )
        return _compute_minhashes(shingles, masks).select(
            "node", "copies", *band_hashes
        )

    def _shingle_hashes(self, line_col: str) -> Column:
        def hash_shingles(utf32: Column) -> Column:
            starts = sequence(
                lit(1),
                greatest(length(utf32) - 4 * self.shingle_chars + 1, lit(1)),
                lit(4),
            )
            return transform(
                starts,
                lambda start: xxhash64(
                    utf32.substr(start, lit(4 * self.shingle_chars))
                ),
            )

        return bind(encode(line_col, "UTF-32"), hash_shingles)

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """For each (node, line) row, count its distinct ``shingles`` and XOR one bit per shingle into a ``bitmap``."""
        hashed_lines = lines.select(
            "node", evaluate_once(listed=self._shingle_hashes("line"))
        )
        shingle_bits = (
            hashed_lines.select("node", evaluate_once(hashes=array_distinct("listed")))
            .selectExpr("node", "bigint(size(hashes)) AS shingles", "hashes")
            .selectExpr("node", "shingles", "explode(hashes) AS hash")
            .selectExpr(
                "*",
                f"hash >> 6 & {_BITMAP_WORDS - 1} AS word",
                "shiftleft(1L, int(hash & 63)) AS bit",
            )
        )
        words = (
            expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {word}), 0)")
            for word in range(_BITMAP_WORDS)
        )
        return shingle_bits.groupBy("node", "shingles").agg(
            array(*words).alias("bitmap")
        )

    def may_link(self) -> Column:
        """Check whether lines x and y can match. Each differing bitmap bit implies a shingle that only one line has."""
        words, (numerator, denominator) = range(_BITMAP_WORDS), self._ratio
        hamming_distance = expr(
            " + ".join(
                f"bit_count(x.bitmap[{word}] ^ y.bitmap[{word}])" for word in words
            )
        )
        bound = (col("x.shingles") + col("y.shingles")) * (denominator - numerator)
        size_diff = F.abs(col("x.shingles") - col("y.shingles"))
        return (size_diff * (denominator + numerator) <= bound) & (
            hamming_distance.cast("long") * (denominator + numerator) <= bound
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter (a, b, text_a, text_b) pairs to those meeting the threshold, comparing shingles by 64-bit hash."""
        hashes = {f"of_{side}": self._shingle_hashes(f"text_{side}") for side in "ab"}
        overlap, union_size = (
            size(set_op("of_a", "of_b")).cast("long")
            for set_op in (array_intersect, array_union)
        )
        numerator, denominator = self._ratio
        pair_overlaps = pairs.select("a", "b", evaluate_once(**hashes)).select(
            "*", evaluate_once(common=overlap)
        )
        # Duplicate shingles can only overestimate the union size, so most matches pass without computing the union.
        max_union_size = size("of_a") - col("common") + size("of_b")
        scaled_overlap = col("common") * denominator
        return pair_overlaps.filter(
            (scaled_overlap >= max_union_size * numerator)
            | (scaled_overlap >= union_size * numerator)
        ).drop("common")


def _rolling_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Compute a multiplicative hash of each ``width``-character window. The high bits are the most uniform."""
    code_points, n_windows = code_points.astype(np.uint64), len(code_points) - width + 1
    hashes = np.ones(n_windows, np.uint64)
    for offset in range(width):
        hashes ^= code_points[offset : offset + n_windows]
        hashes *= GOLDEN
    return hashes


class VectorizedLineSimilarity(LineSimilarity):
    """NumPy implementation with the same similarity measure and expected recall, but different hash functions."""

    def _shingles(
        self, lines: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (line count, line index per shingle, hash per shingle) for each chunk of lines."""
        width = self.shingle_chars
        for start in range(0, len(lines), _LINE_BATCH_SIZE):
            padded = [
                line.ljust(width, "\n")
                for line in lines[start : start + _LINE_BATCH_SIZE].to_numpy(False)
            ]
            lengths = np.fromiter(map(len, padded), np.int64)
            hashes = _rolling_hashes(
                np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), width
            )
            within_line = np.ones(len(hashes), bool)
            within_line[sizes_to_offsets(lengths)[1:-1, None] - np.arange(1, width)] = (
                False
            )
            yield len(padded), np.repeat(
                np.arange(len(padded)), lengths - width + 1
            ), hashes[within_line]

    def _band_hashes(
        self, n_lines: int, line_ids: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        n_bins = self.bands * self.band_size
        sentinel = np.iinfo(np.uint64).max
        signatures = np.full((n_lines, n_bins), sentinel, np.uint64)
        np.minimum.at(
            signatures.ravel(),
            line_ids * n_bins
            + (hashes // np.uint64(sentinel // n_bins + 1)).view(np.int64),
            hashes,
        )
        for power in range(n_bins.bit_length()):
            signatures = np.where(
                signatures == sentinel,
                np.roll(signatures, -(2**power), axis=1),
                signatures,
            )
        band_hashes = np.arange(self.bands, dtype=np.uint64)
        for minhashes in np.split(signatures, self.band_size, axis=1):
            band_hashes = chained(band_hashes, minhashes)
        return band_hashes.view(np.int64)

    def banded(self, lines: DataFrame) -> DataFrame:
        def compute_band_hashes(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                band_hashes = np.vstack(
                    [
                        self._band_hashes(*chunk)
                        for chunk in self._shingles(batch["line"])
                    ]
                )
                yield {
                    "node": batch["node"],
                    **dict(zip(self.band_columns, band_hashes.T)),
                }

        schema = ", ".join(f"{name} long" for name in ["node", *self.band_columns])
        hashed_lines = map_batches(
            lines.select("node", "line"), compute_band_hashes, schema
        )
        return hashed_lines.groupBy(hashed_lines.columns).agg(
            count("*").alias("copies")
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        def compute_bitmaps(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                bit_positions = [
                    np.unique(line_hashes, return_counts=True)[0]
                    // np.uint64(2**58 // _BITMAP_WORDS)
                    for n_lines, line_ids, hashes in self._shingles(batch["line"])
                    for line_hashes in np.split(
                        hashes, np.searchsorted(line_ids, np.arange(1, n_lines))
                    )
                ]
                bit_counts = (
                    np.bincount(bits.view(np.int64), minlength=64 * _BITMAP_WORDS)
                    for bits in bit_positions
                )
                bitmaps = [
                    np.packbits(counts.astype(np.uint8) & 1).view(np.int64)
                    for counts in bit_counts
                ]
                yield {
                    "node": batch["node"],
                    "shingles": list(map(len, bit_positions)),
                    "bitmap": bitmaps,
                }

        return map_batches(
            lines, compute_bitmaps, "node long, shingles long, bitmap array<long>"
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter (a, b, text_a, text_b) pairs to those meeting the threshold, comparing shingles as strings."""
        width, (numerator, denominator) = self.shingle_chars, self._ratio

        def is_similar(*lines: str) -> bool:
            a, b = (
                {line[i : i + width] for i in range(max(1, len(line) - width + 1))}
                for line in lines
            )
            return (
                len(a & b) * (denominator + numerator) >= (len(a) + len(b)) * numerator
            )

        def verify_pairs(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                matches = batch.filter(
                    list(
                        map(
                            is_similar,
                            batch["text_a"].to_pylist(),
                            batch["text_b"].to_pylist(),
                        )
                    )
                )
                yield {"a": matches["a"], "b": matches["b"]}

        return map_batches(pairs, verify_pairs, "a long, b long")
