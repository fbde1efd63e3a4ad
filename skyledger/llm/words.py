"""Tokenize batches of text into flat arrays so that operators can avoid per-word Python loops."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation tables, applied before splitting text on ASCII whitespace.
LOWER_CASE = bytes(range(256)).lower()
ALPHANUMERIC = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)
LETTERS = bytes(
    ord(" ") if chr(byte) in string.digits else byte for byte in ALPHANUMERIC
)

# The odd multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def chained(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into hashes of the ordered pairs."""
    return mix_hashes(before * GOLDEN + after)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items by combining smaller windows, at most doubling the width per pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = chained(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start. Ends are exclusive."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [max_ends[:-1][has_gap], max_ends[-1:]]
    )


def split_words(
    texts: pa.Array, translation: bytes | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and per-text offsets into it. Null texts have no words."""
    texts = texts.fill_null("")
    validity, offsets, data = texts.buffers()
    if translation and data:
        data = pa.py_buffer(data.to_pybytes().translate(translation))
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, data], offset=texts.offset
        )
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> EncodedWords:
        """Apply the byte translation, split on ASCII whitespace and dictionary-encode the words."""
        words, bounds = split_words(texts, translation)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        bounds = self.bounds.tolist()
        return [values[start:end] for start, end in zip(bounds, bounds[1:])]

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return each text's ``width``-word shingle hashes in order. A shorter text with any words has one shingle."""
        hashes = self.hashes()
        shingle_hashes = window_hashes(hashes, width)
        bounds = self.bounds.tolist()
        return [
            (
                shingle_hashes[start : end - width + 1]
                if end - start >= width
                else window_hashes(~hashes[start:end], end - start)
            )
            for start, end in zip(bounds, bounds[1:])
        ]
