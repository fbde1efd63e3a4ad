"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.words import EncodedWords, sizes_to_offsets, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Maximum words cached per Python worker (about 200 MB). Frequent words tend to appear early and are never evicted.
_WORD_CACHE_SIZE = 1_200_000
# Uncached words are tokenized in batches of this size, joined by a single-token separator that marks word boundaries.
_WORDS_AT_ONCE, _SEPARATOR = 64, "~"
_NORMAL_FORM = "^[a-zß-öø-ÿ.,]+$"


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _tokenize(tokenizer: Tokenizer, texts: Iterable[str]) -> list[bytes]:
    return [array("I", _encode_text(tokenizer, text)).tobytes() for text in texts]


def _tokenize_joined(
    tokenizer: Tokenizer, words: Iterable[str]
) -> Iterator[tuple[str, bytes]]:
    separator_ids = _encode_text(tokenizer, _SEPARATOR)
    for chunk in itertools.batched(words, _WORDS_AT_ONCE):
        ids = np.array(
            _encode_text(tokenizer, f" {_SEPARATOR} ".join([*chunk, ""])), np.uint32
        )
        ends = (
            (4 * np.flatnonzero(ids == separator_ids[0])).tolist()
            if len(separator_ids) == 1
            else []
        )
        serialized_ids = ids.tobytes()
        parts = [
            serialized_ids[prev_end + 4 : end]
            for prev_end, end in zip([-4, *ends], ends)
        ]
        yield from zip(
            chunk, parts if len(parts) == len(chunk) else _tokenize(tokenizer, chunk)
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial letters and insert a space before periods and commas after words (ASCII only)."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]).copy()
    upper_indices = 1 + np.flatnonzero(data[1:-1] - ord("A") < 26)
    data[
        upper_indices[
            (data[upper_indices - 1] <= ord(" ")) & (data[upper_indices + 1] < 0x80)
        ]
    ] += ord("a") - ord("A")
    punct_indices = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    punct_indices = punct_indices[data[punct_indices - 1] - ord("a") < 26]
    buffers = offsets + np.searchsorted(punct_indices, offsets), np.insert(
        data, punct_indices, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


@dataclass
class TokenEncoder:
    """Encodes texts as token ids, omitting the tokenizer's own special tokens and appending ``end_id`` to each text.

    Enable ``by_word`` only if the tokenizer discards whitespace, splits punctuation from letters, and applies no
    normalization to Latin-1 letters other than lowercasing. Each distinct word is then tokenized once, which is several
    times faster and produces the same ids.
    """

    definition: str
    end_id: int
    by_word: bool = False
    _known_words: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def from_file(
        cls,
        filename: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> TokenEncoder:
        """Load ``filename`` from ``folder`` (default: ``$TOKENIZER_DIR``). The file is not needed on executors."""
        return cls(
            Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
                "utf-8"
            ),
            end_id,
            by_word,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        """A copy of the tokenizer with its normalizer disabled, for text that is already normalized."""
        tokenizer = Tokenizer.from_str(self._tokenizer.to_str())
        tokenizer.normalizer = None
        return tokenizer

    def _tokenize_words(self, vocabulary: pa.Array) -> list[bytes]:
        words = vocabulary.to_numpy(zero_copy_only=False)
        cache = self._known_words
        ids_per_word = list(map(cache.get, words))
        misses = np.array(
            [idx for idx, ids in enumerate(ids_per_word) if ids is None], np.int64
        )
        is_normalized = pc.match_substring_regex(
            vocabulary.take(misses), _NORMAL_FORM
        ).to_numpy(zero_copy_only=False)
        for tokenizer, indices in (
            (self._plain_tokenizer, misses[is_normalized]),
            (self._tokenizer, misses[~is_normalized]),
        ):
            for idx, (word, ids) in zip(
                indices.tolist(), _tokenize_joined(tokenizer, words[indices])
            ):
                ids_per_word[idx] = ids
                if len(cache) < _WORD_CACHE_SIZE and len(ids) <= 64:
                    cache[word] = ids
        return ids_per_word

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. Null or empty text produces only ``end_id``."""
        if self.by_word:
            words = EncodedWords.of(_normalize_texts(texts))
            parts = self._tokenize_words(words.vocabulary)
            indices, bounds = words.codes, words.bounds
        else:
            parts = _tokenize(self._tokenizer, texts.fill_null("").to_pylist())
            indices = np.arange(len(texts))
            bounds = np.arange(len(texts) + 1)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ids = np.frombuffer(b"".join(parts), np.uint32)[
            concat_ranges(sizes_to_offsets(sizes)[indices], sizes[indices])
        ]
        ends = sizes_to_offsets(sizes[indices])[bounds[1:]]
        return np.split(
            np.insert(ids, ends, self.end_id), ends + np.arange(1, len(ends) + 1)
        )[:-1]
