"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a sequence holding one long document costs more than one holding many
short documents, and each training step is bottlenecked by its most expensive sequence. Pieces are therefore assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id

from skyledger.llm.corpus import Batches, map_batches, broadcast_by_value
from skyledger.llm.tokens import TokenEncoder

_PIECE_SCHEMA = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)
SEQUENCE_SCHEMA = (
    f"sequence_id long, ids binary, cost double, pieces array<{_PIECE_SCHEMA}>"
)


class AttentionCost(NamedTuple):
    """Cost model in which a piece of n tokens costs ``linear * n + quadratic * n**2``.

    A transformer layer with hidden size h takes ``24 * h**2 * n`` operations outside attention and ``4 * h * n**2``
    in attention. The defaults assume h = 4096.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 4096)

    def of(self, num_tokens: int) -> float:
        """Return the cost of a piece with ``num_tokens`` tokens."""
        return num_tokens * (self.linear + self.quadratic * num_tokens)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at token offset ``start`` in the document at index ``document``."""

    document: int
    start: int
    length: int


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences, balancing their cost.

    Documents are split at multiples of ``capacity``. A piece is split further only if it no longer fits in any
    sequence: its prefix fills the sequence with the most free space and the remainder is requeued.
    """
    queue = [
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(queue)
    sequences: list[list[Piece]] = [[] for _ in range(-(-sum(lengths) // capacity))]
    # Piece lengths never increase, so a sequence can move from `space_heap` to `cost_heap` as soon as a piece fits.
    space_heap = [(-capacity, 0.0, seq_idx) for seq_idx in range(len(sequences))]
    cost_heap = []
    while queue:
        neg_length, doc_idx, start = heapq.heappop(queue)
        while space_heap and space_heap[0][0] <= neg_length:
            neg_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, neg_space))
        if cost_heap:
            seq_cost, seq_idx, neg_space = heapq.heappop(cost_heap)
        else:
            neg_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(queue, (neg_length - neg_space, doc_idx, start - neg_space))
        piece_length = min(-neg_length, -neg_space)
        sequences[seq_idx].append(Piece(doc_idx, start, piece_length))
        heapq.heappush(
            space_heap,
            (neg_space + piece_length, seq_cost + cost_model.of(piece_length), seq_idx),
        )
    return sequences


def _iter_token_pools(
    batches: Batches, encoder: TokenEncoder, pool_tokens: int
) -> Iterator[tuple[int, list, list[np.ndarray]]]:
    """Yield a task's documents as (partition, doc_ids, token ids) pools, flushing once ``pool_tokens`` is reached."""
    documents = (
        document
        for batch in batches
        for document in zip(
            batch["partition"].to_pylist(),
            batch["doc_id"].to_pylist(),
            encoder.encode(batch["text"]),
        )
    )
    for partition, partition_docs in itertools.groupby(
        documents, lambda document: document[0]
    ):
        doc_ids, tokens, num_tokens = [], [], 0
        for _, doc_id, ids in partition_docs:
            if num_tokens >= pool_tokens:
                yield partition, doc_ids, tokens
                doc_ids, tokens, num_tokens = [], [], 0
            doc_ids.append(doc_id)
            tokens.append(ids)
            num_tokens += len(ids)
        yield partition, doc_ids, tokens


def _serialize_token_ids(
    pieces: list[Piece], tokens: list[np.ndarray], id_bytes: int
) -> bytes:
    ids = np.concatenate(
        [tokens[doc_idx][start : start + length] for doc_idx, start, length in pieces]
    )
    if int(ids.max()) >> 8 * id_bytes:
        raise ValueError(f"token id {ids.max()} does not fit in {id_bytes} bytes")
    return ids.astype(f"<u{id_bytes}").tobytes()


def _build_piece_metadata(
    pieces: list[Piece], doc_ids: list, tokens: list[np.ndarray]
) -> list[tuple]:
    offsets = itertools.accumulate((piece.length for piece in pieces), initial=0)
    return [
        (doc_ids[doc_idx], start, length, len(tokens[doc_idx]), offset)
        for (doc_idx, start, length), offset in zip(pieces, offsets)
    ]


def pack_sequences(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    id_bytes: int = 4,
    pool_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: a unique ``sequence_id``, its unpadded ``ids`` as little-endian unsigned integers of
    ``id_bytes`` bytes each, its ``cost``, and its ``pieces`` (doc_id, start, length, doc_tokens, offset).

    No shuffle is required. Each task packs its documents in pools of about ``pool_tokens`` tokens to bound memory use,
    and each pool needs less than one sequence of padding. Rows are sorted within partitions first so that task retries
    are deterministic.

    Every token belongs to exactly one piece. Null or empty text produces only the end token, long text spans multiple
    sequences, and ties in document length are broken by id. Duplicate rows are each packed, null ids are preserved,
    other columns are ignored, and empty input produces no sequences.
    """
    broadcast_encoder = broadcast_by_value(docs.sparkSession, encoder)

    def pack_batches(batches: Batches) -> Iterator[dict]:
        counters = defaultdict(itertools.count)
        for partition, doc_ids, tokens in _iter_token_pools(
            batches, broadcast_encoder.value, pool_tokens
        ):
            sequences = pack_balanced(
                [len(ids) for ids in tokens], capacity, cost_model
            )
            yield {
                "sequence_id": [
                    (partition << 32) + next(counters[partition]) for _ in sequences
                ],
                "ids": [
                    _serialize_token_ids(pieces, tokens, id_bytes)
                    for pieces in sequences
                ],
                "cost": [
                    sum(cost_model.of(piece.length) for piece in pieces)
                    for pieces in sequences
                ],
                "pieces": [
                    _build_piece_metadata(pieces, doc_ids, tokens)
                    for pieces in sequences
                ],
            }

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return map_batches(
        sorted_docs.withColumn("partition", spark_partition_id()),
        pack_batches,
        SEQUENCE_SCHEMA,
    )


def explode_sequence_pieces(sequences: DataFrame, id_bytes: int = 4) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing ``ids`` to that piece's tokens."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    first_byte = (col("offset") * id_bytes + 1).cast("int")
    num_bytes = (col("length") * id_bytes).cast("int")
    return pieces.withColumn("ids", col("ids").substr(first_byte, num_bytes))
