"""Find and remove duplicate passages across documents using sharded Aho-Corasick automata.

Words are split on ASCII whitespace and are not normalized. A window is a fixed number of consecutive words.

1. Compute each window's anchor (minimizer): the minimum hash of its shorter word n-grams. Adjacent windows usually
   share an anchor, so only about one anchor per sixteen words is shuffled. A window can repeat only if its anchor does.
2. Count the windows with repeated anchors to confirm which occur in multiple documents. Consecutive windows that always
   co-occur form a passage, which is extracted as one or more phrases from the first document that contains it.
3. Compile the phrases into automata of bounded size. Route each document's candidate spans to the shards that hold the
   relevant phrases, and report the matches as occurrences.

Hashes are used only to select phrases and shards. Every occurrence is an exact match of an earlier document's words.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from skyledger.llm.corpus import (
    Batches,
    with_batch_columns,
    map_batches,
    text_hash,
    join_annotations,
)
from skyledger.llm.words import (
    EncodedWords,
    chained,
    merge_spans,
    concat_ranges,
    split_words,
    window_hashes,
)
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.workspace import materialize, materialize_with_cleanup

# Size of a document part, in words. Phrases from the same part are routed to the same shard.
_PART_WORDS = 2048
# Replicate a phrase to one lane (salt bucket) per this many occurrences to avoid skew from very frequent passages.
_OCCURRENCES_PER_LANE = 128
_ROW_BATCH_SIZE = 10_000

_BLOCK_SCHEMA = (
    "content long, doc_id long, text_hash long, start long, windows long, before int"
)
_EXCERPT_FIELDS = (
    "route",
    "lane",
    "is_phrase",
    "doc_id",
    "text_hash",
    "start",
    "words",
)
_EXCERPT_SCHEMA = "route long, lane long, is_phrase boolean, doc_id long, text_hash long, start long, words string"
_OCCURRENCE_FIELDS = ("doc_id", "text_hash", "start", "end", "first_doc_id")


class _AnchorRuns:
    """Maximal runs of consecutive windows that share an anchor in a batch of texts.

    ``rows``, ``anchors``, ``contents``, ``firsts`` and ``sizes`` have one entry per run. ``firsts`` indexes into
    ``starts`` and ``windows``, which hold each window's starting word offset and hash, respectively.
    """

    def __init__(self, texts: pa.Array, window: int):
        self.words = EncodedWords.of(texts)
        self.word_hashes = self.words.hashes()
        counts = np.maximum(self.words.counts - window + 1, 0)
        self.starts = concat_ranges(self.words.bounds[:-1], counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        self.windows = window_hashes(self.word_hashes, window)[self.starts]

        ngram_size = max(1, 2 * window // 5)
        min_hashes = window_hashes(self.word_hashes, ngram_size)
        for step in _doubling_steps(window - ngram_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        min_hashes = min_hashes[self.starts]

        self.firsts, self.sizes = _group_consecutive(
            len(min_hashes),
            (min_hashes[1:] == min_hashes[:-1]) & (rows[1:] == rows[:-1]),
        )
        self.rows, self.anchors = rows[self.firsts], min_hashes[self.firsts]
        positional_hashes = chained(
            self.windows, concat_ranges(0 * self.firsts, self.sizes).astype(np.uint64)
        )
        self.contents = np.add.reduceat(positional_hashes, self.firsts)


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _group_consecutive(
    num_items: int, continues_group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's start index and size, given whether each item after the first continues the current group."""
    group_starts = np.flatnonzero(np.append(True, ~continues_group)[:num_items])
    return group_starts, np.diff(group_starts, append=num_items)


def _extract_anchors(batches: Batches, window: int) -> Iterator[dict]:
    for batch in batches:
        runs = _AnchorRuns(batch["text"], window)
        yield {
            "anchor": runs.anchors.view(np.int64),
            "content": runs.contents.view(np.int64),
            "doc_id": batch["doc_id"].take(runs.rows),
        }


def _find_candidate_documents(docs: DataFrame, window: int) -> DataFrame:
    """Return documents that share ``anchors`` with another. An anchor is ``uniform`` if all its runs are identical."""
    extract_anchors = functools.partial(_extract_anchors, window=window)
    runs = materialize(
        map_batches(docs, extract_anchors, "anchor long, content long, doc_id long")
    )
    anchor_stats = runs.groupBy("anchor").agg(
        (F.min("doc_id") != F.max("doc_id")).alias("recurs"),
        (F.min("content") == F.max("content")).alias("uniform"),
    )
    shared_runs = runs.join(
        materialize(anchor_stats.filter("recurs").drop("recurs")), "anchor"
    )
    anchors_by_doc = shared_runs.groupBy("doc_id").agg(
        collect_set(struct("anchor", "uniform")).alias("anchors")
    )
    return docs.join(anchors_by_doc, "doc_id")


def _extract_blocks(batches: Batches, window: int) -> Iterator[dict]:
    """Yield the blocks of windows to count: one per run for uniform anchors, otherwise one per window."""
    for batch in batches:
        runs, anchors = _AnchorRuns(batch["text"], window), batch["anchors"].flatten()
        hashes, is_uniform = anchors.field("anchor").to_numpy(), anchors.field(
            "uniform"
        ).to_numpy(zero_copy_only=False)
        uniform_mask, split_mask = (
            np.isin(runs.anchors.view(np.int64), hashes[mask])
            for mask in (is_uniform, ~is_uniform)
        )
        window_indices = concat_ranges(runs.firsts[split_mask], runs.sizes[split_mask])
        starts = runs.starts[np.append(runs.firsts[uniform_mask], window_indices)]
        rows = np.append(
            runs.rows[uniform_mask],
            np.repeat(runs.rows[split_mask], runs.sizes[split_mask]),
        )
        word_offsets = starts - runs.words.bounds[rows]
        yield {
            "content": np.append(
                runs.contents[uniform_mask], runs.windows[window_indices]
            ).view(np.int64),
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "start": word_offsets,
            "windows": np.append(
                runs.sizes[uniform_mask], np.ones(len(window_indices), np.int64)
            ),
            "before": np.where(
                word_offsets > 0, runs.word_hashes[starts - 1], 0
            ).astype(np.int32),
        }


def _find_shared_blocks(candidates: DataFrame, window: int) -> DataFrame:
    """Return each document's ``blocks`` that also occur in another document, sorted by position.

    ``led`` is true if every occurrence of a block is preceded by the same word. Such a block belongs to the same
    passage as the previous block, provided the previous block is no more frequent.
    """
    extract_blocks = functools.partial(_extract_blocks, window=window)
    blocks = materialize(
        map_batches(candidates.select("*", text_hash()), extract_blocks, _BLOCK_SCHEMA)
    )
    block_stats = blocks.groupBy("content").agg(
        F.min("doc_id").alias("first"),
        (F.min("doc_id") != F.max("doc_id")).alias("recurs"),
        floor(F.min("start") / _PART_WORDS).alias("part"),
        count("*").alias("copies"),
        (F.min("before") == F.max("before")).alias("led"),
    )
    shared_blocks = blocks.join(
        materialize(block_stats.filter("recurs").drop("recurs")), "content"
    )
    block_struct = struct("start", "windows", "first", "part", "copies", "led")
    return shared_blocks.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set(block_struct)).alias("blocks")
    )


def _iter_document_excerpts(
    doc_id: int, doc_hash: int, text: str, blocks: pa.StructArray, window: int
) -> Iterator[tuple]:
    """Yield the document's candidate spans to search, then the phrases whose first occurrence is in this document."""
    words = text.encode().split()
    start, num_windows, first_doc_id, part, counts, same_prev_word = (
        field.to_numpy(zero_copy_only=False) for field in blocks.flatten()
    )
    end = start + num_windows + window - 1
    routing_key = chained(first_doc_id.view(np.uint64), part.view(np.uint64)).view(
        np.int64
    )
    # Round up to a power of two so that a document's blocks of similar frequency usually get the same salt.
    num_salts = 2 ** np.ceil(
        np.log2(np.maximum(counts / _OCCURRENCES_PER_LANE, 1))
    ).astype(np.int64)
    salt = hash((doc_id, doc_hash)) % num_salts
    can_merge = (start[1:] == (start + num_windows)[:-1]) & (
        routing_key[1:] == routing_key[:-1]
    )

    def join_words(begin: int, stop: int) -> bytes:
        return b" ".join([b"", *words[begin:stop], b""])

    for idx, size in zip(
        *_group_consecutive(len(start), can_merge & (salt[1:] == salt[:-1]))
    ):
        yield routing_key[idx], salt[idx], False, doc_id, doc_hash, start[
            idx
        ], join_words(start[idx], end[idx + size - 1])
    for idx, size in zip(
        *_group_consecutive(
            len(start), can_merge & same_prev_word[1:] & (counts[1:] == counts[:-1])
        )
    ):
        if first_doc_id[idx] == doc_id:
            # Each phrase is one to two windows long, which keeps failure-link chains short even for periodic text.
            length = end[idx + size - 1] - start[idx]
            split_points = start[idx] + np.arange(length // window + 1) * length // (
                length // window
            )
            for (begin, stop), replica in itertools.product(
                itertools.pairwise(split_points), range(num_salts[idx])
            ):
                yield routing_key[
                    idx
                ], replica, True, doc_id, doc_hash, begin, join_words(begin, stop)


def _rows_to_batches(fields: tuple[str, ...], rows: Iterable[tuple]) -> Iterator[dict]:
    return (
        dict(zip(fields, zip(*chunk)))
        for chunk in itertools.batched(rows, _ROW_BATCH_SIZE)
    )


def _extract_excerpts(batches: Batches, window: int) -> Iterator[dict]:
    for batch in batches:
        documents = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "text_hash", "text")),
            batch["blocks"],
        )
        rows = (
            row
            for *document, blocks in documents
            for row in _iter_document_excerpts(*document, blocks.values, window)
        )
        yield from _rows_to_batches(_EXCERPT_FIELDS, rows)


def _search_shard(rows: Iterable[dict]) -> Iterator[tuple]:
    """Build an automaton from a shard's phrases and search its candidate spans. Phrase rows must come first."""
    automaton = ahocorasick.Automaton()
    for row in rows:
        words = row["words"]
        if row["is_phrase"]:
            automaton.add_word(words, (row["doc_id"], words.count(" ") - 1))
        elif len(automaton):
            automaton.make_automaton()
            prev_match_end, end = 0, row["start"]
            for match_end, (first_doc_id, length) in automaton.iter(words):
                prev_match_end, end = match_end, end + words.count(
                    " ", prev_match_end, match_end
                )
                yield row["doc_id"], row["text_hash"], end - length, end, first_doc_id


def _search_shards(batches: Batches) -> Iterator[dict]:
    shards = itertools.groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: row["shard"],
    )
    return _rows_to_batches(
        _OCCURRENCE_FIELDS,
        (match for _, rows in shards for match in _search_shard(rows)),
    )


def _find_occurrences(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    candidates = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_candidate_documents(docs, window)
    )
    annotated_docs = join_annotations(
        candidates.select("doc_id", "text"),
        _find_shared_blocks(candidates, window),
        "inner",
    )
    extract_excerpts = functools.partial(_extract_excerpts, window=window)
    excerpts = materialize(
        map_batches(
            annotated_docs.select("*", text_hash()), extract_excerpts, _EXCERPT_SCHEMA
        )
    )

    phrase_bytes = (
        excerpts.filter("is_phrase").agg(F.sum(octet_length("words"))).first()[0] or 0
    )
    num_partitions = get_shuffle_partitions(docs)
    num_shards = num_partitions * (1 + phrase_bytes // (shard_bytes * num_partitions))
    sharded = excerpts.withColumn(
        "shard", pmod(xxhash64("route", "lane"), lit(num_shards))
    ).drop("route", "lane")
    repartitioned = sharded.repartitionById(
        num_partitions, (col("shard") % num_partitions).cast("int")
    )
    schema = ", ".join(f"{name} long" for name in _OCCURRENCE_FIELDS)
    return map_batches(
        repartitioned.sortWithinPartitions("shard", desc("is_phrase")),
        _search_shards,
        schema,
    )


def find_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Find phrases of at least ``window`` words that occur in multiple documents.

    Returns (doc_id, text_hash, start, end, first_doc_id): a zero-based, end-exclusive word span and the smallest id of
    any document containing that phrase. The spans cover every window shared by two or more documents, including in the
    first document. Each automaton holds about ``shard_bytes`` of phrases and uses roughly 60 times that in memory.
    """
    docs_with_id = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _find_occurrences(docs_with_id, window, shard_bytes)
    )


def _strip_word_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace, preserving all other whitespace."""
    encoded = text.encode()
    byte_values = np.frombuffer(b" " + encoded, np.uint8)
    is_whitespace = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(encoded)
    )
    return b"".join(
        encoded[begin:stop]
        for begin, stop in zip([0, *offsets[ends]], [*offsets[starts], len(encoded)])
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    removed = [spans or [] for spans in batch["removed"].to_pylist()]
    counts = np.zeros(len(texts), np.int64)
    for row_idx, spans in enumerate(removed):
        if spans:
            starts, ends = merge_spans(
                *np.array([(span["start"], span["end"]) for span in spans]).T
            )
            texts[row_idx], removed[row_idx] = _strip_word_spans(
                texts[row_idx], starts, ends
            ), list(zip(starts, ends))
            counts[row_idx] = (ends - starts).sum()
    return {
        "text": texts,
        "n_words": np.diff(split_words(batch["text"])[1]),
        "n_removed": counts,
        "removed": removed,
    }


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove from ``text`` every window of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. Adds ``n_words``, ``n_removed`` and ``removed``,
    the merged (start, end) spans of the removed words. Repeats within a single document are kept.

    Null and empty texts are unchanged and have zero words. Long texts are searched without truncation. Rows with the
    same id are not deduplicated against each other, and each gets its own result. Rows with a null id are kept but
    excluded from matching. Other columns pass through unless an added column overwrites them. Empty input produces no
    rows.
    """
    duplicates = find_repeats(docs, window, shard_bytes).filter(
        col("doc_id") > col("first_doc_id")
    )
    spans = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("start", "end")).alias("removed")
    )
    schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return with_batch_columns(join_annotations(docs, spans), _remove_spans, schema)
