"""Approximate nearest neighbour search using a multi-probe inverted file (IVF) index.

Random pivots partition the space into cells of similar size, regardless of how the vectors are clustered. Each vector
is assigned to its nearest pivot's cell and probes a fixed number of the next nearest, so its replication factor in the
shuffle does not grow with the data. A second-level index of hubs finds those pivots without scanning them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from skyledger.operators.skew import top_n_per_key
from skyledger.workspace import materialize

VECTORS_PER_CELL = 256
PROBES = 12

# Caps the number of pivots, since they are collected and broadcast. Past this limit, cell size grows instead.
MAX_PIVOTS = 2**18

_DISTANCES_PER_BATCH = 1_000_000


def _extract_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = (
        pa.chunked_array(batch["vector"])
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
    )
    # Clip extreme values so that squaring them does not overflow.
    return np.clip(np.nan_to_num(flat), -1e150, 1e150).reshape(batch.num_rows, -1)


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared_distances = np.zeros((len(a), len(b)))
    for axis in range(a.shape[1]):
        squared_distances += np.square(a[:, axis, None] - b[None, :, axis])
    return np.sqrt(squared_distances)


def _top_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest distances, with the minimum first."""
    k = min(k, distances.shape[1])
    return np.argpartition(distances, (0, k - 1), axis=1)[:, :k]


def _split_into_chunks(
    row_indices: np.ndarray, num_candidates: int
) -> list[np.ndarray]:
    return np.array_split(
        row_indices,
        min(
            len(row_indices),
            1 + len(row_indices) * num_candidates // _DISTANCES_PER_BATCH,
        ),
    )


def _build_hub_index(pivots: np.ndarray, num_probes: int) -> np.ndarray:
    """Return the candidate pivot indices for vectors near each hub. The first sqrt(n) pivots serve as hubs."""
    num_hubs = math.isqrt(len(pivots))
    return np.vstack(
        [
            _top_k_indices(
                _pairwise_distances(pivots[[hub]], pivots), 2 * num_probes * num_hubs
            )
            for hub in range(num_hubs)
        ]
    ).astype("i4")


def _assign_probe_cells(
    batch: pa.RecordBatch, pivots: np.ndarray, hub_index: np.ndarray, num_probes: int
) -> Iterator[pa.RecordBatch]:
    vectors = _extract_vectors(batch)
    hubs = pivots[: len(hub_index)]
    nearest_hub = _pairwise_distances(vectors, hubs).argmin(axis=1)
    cells = np.empty((len(vectors), min(num_probes, len(pivots))), np.int32)
    for hub in np.unique(nearest_hub):
        pivot_indices = hub_index[hub]
        for chunk in _split_into_chunks(
            np.flatnonzero(nearest_hub == hub), len(pivot_indices)
        ):
            cells[chunk] = pivot_indices[
                _top_k_indices(
                    _pairwise_distances(vectors[chunk], pivots[pivot_indices]),
                    num_probes,
                )
            ]
    for probe, cell_ids in enumerate(cells.T):
        yield batch.append_column("cell", pa.array(cell_ids)).append_column(
            "at_home", pa.repeat(probe == 0, len(cell_ids))
        )


def _search_cell(queries: pa.Table, fallback_candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's k nearest neighbours with a different owner among the cell's members and the fallback set."""
    cell_members = queries.filter(queries["at_home"]).select(
        fallback_candidates.column_names
    )
    candidates = pa.concat_tables(
        [cell_members, fallback_candidates.cast(cell_members.schema)]
    )
    candidates = candidates.take(
        np.unique(candidates["item_hash"], return_index=True)[1]
    )
    candidate_vectors = _extract_vectors(candidates)
    candidate_owners = candidates["owner_hash"].to_numpy()
    query_vectors = _extract_vectors(queries)
    query_owners = queries["owner_hash"].to_numpy()
    results = []
    for chunk in _split_into_chunks(
        np.arange(len(query_vectors)), len(candidate_vectors)
    ):
        distances = np.where(
            query_owners[chunk, None] == candidate_owners,
            np.inf,
            _pairwise_distances(query_vectors[chunk], candidate_vectors),
        )
        top_k = _top_k_indices(distances, k)
        row_indices, ranks = np.nonzero(
            np.isfinite(np.take_along_axis(distances, top_k, axis=1))
        )
        match_indices = top_k[row_indices, ranks]
        columns = {
            "near": candidates["item"].take(match_indices),
            "near_owner": candidates["owner"].take(match_indices),
        }
        vector_col = queries["vector"].take(chunk[row_indices])
        results.append(
            pa.table(
                {
                    "vector": vector_col,
                    **columns,
                    "distance": distances[row_indices, match_indices],
                }
            )
        )
    return pa.concat_tables(results)


def nearest_candidates(
    points: DataFrame,
    k: int,
    per_cell: int = VECTORS_PER_CELL,
    num_probes: int = PROBES,
) -> DataFrame:
    """Return at least ``k`` approximate nearest neighbours with a different owner per point, or all if fewer exist.

    ``points`` must have a unique ``item``, an ``owner`` and a ``vector`` of doubles. The result has item, near (the
    candidate's item) and their Euclidean distance.
    """
    points = materialize(points.select("item", "owner", "vector"))
    # Cap duplicate vectors. The retained rows always include the first k with a different owner than any query.
    top_per_owner = top_n_per_key(points, ["vector", "owner"], ["item"], k).drop("rank")
    hash_cols = {f"{name}_hash": xxhash64(name) for name in ("item", "owner")}
    ranked = materialize(
        top_n_per_key(top_per_owner, ["vector"], ["item"], 2 * k).withColumns(hash_cols)
    )
    search_points = ranked.drop("rank")
    num_points = ranked.count()
    if not num_points:
        return points.selectExpr("item", "item AS near", "double(0) AS distance")

    pivot_candidates = ranked.filter(col("rank") == 1).orderBy(
        xxhash64("vector"), "item"
    )
    pivots = _extract_vectors(
        pivot_candidates.limit(min(math.ceil(num_points / per_cell), MAX_PIVOTS))
        .select("vector")
        .toArrow()
    )
    broadcast_index = points.sparkSession.sparkContext.broadcast(
        (pivots, _build_hub_index(pivots, num_probes))
    )
    # Searched in every cell, in case a point's probed cells have too few candidates with a different owner.
    fallback_candidates = (
        top_n_per_key(search_points, ["owner"], ["item"], k)
        .drop("rank")
        .orderBy("item")
        .limit(2 * k)
        .toArrow()
    )

    dtypes = dict(points.dtypes)
    point_schema = f"item {dtypes['item']}, owner {dtypes['owner']}, vector array<double>, item_hash bigint, owner_hash bigint"
    matches = (
        search_points.mapInArrow(
            lambda batches: (
                probe_batch
                for batch in batches
                for probe_batch in _assign_probe_cells(
                    batch, *broadcast_index.value, num_probes
                )
            ),
            f"{point_schema}, cell int, at_home boolean",
        )
        .groupBy("cell")
        .applyInArrow(
            lambda queries: _search_cell(queries, fallback_candidates, k),
            f"vector array<double>, near {dtypes['item']}, near_owner {dtypes['owner']}, distance double",
        )
        .distinct()
    )
    candidates = points.join(matches, "vector").filter(
        col("owner") != col("near_owner")
    )
    return candidates.select("item", "near", "distance")
