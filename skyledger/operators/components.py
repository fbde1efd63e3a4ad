"""Connected components by iterative graph contraction."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from skyledger.workspace import materialize, materialize_with_cleanup

# With Arrow's default batch size, a task holds a million edges at a time.
_BATCHES_PER_CHUNK = 100


def _min_connected_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given the edges (a, b)."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _propose_leaders(
    batches: Iterator[pd.DataFrame], level: int
) -> Iterator[pd.DataFrame]:
    """Yield a candidate leader for each node in a chunk of edges: the connected node with the lowest seeded hash."""
    batches = iter(batches)
    while chunk := list(itertools.islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints, node_ids = pd.factorize(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        )
        hashes = pd.util.hash_array(
            node_ids, hash_key=f"{level:016d}", categorize=False
        ).view("int64")
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[endpoints].reshape(2, -1)
        leaders = hash_order[_min_connected_nodes(a, b, len(node_ids))]
        yield pd.DataFrame(
            {
                "node": node_ids[hash_order],
                "leader": node_ids[leaders],
                "lot": hashes[leaders],
            }
        )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = df.join(leaders.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).select(df.columns)


def _contract_graph(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    labelled = df.withColumn("component", col(node_column))
    for level in itertools.count():
        edges = materialize(
            edges.select("a", "b").where(col("a") != col("b")).distinct()
        )
        if edges.isEmpty():
            return labelled
        candidates = edges.hint("rebalance", "a").mapInPandas(
            functools.partial(_propose_leaders, level=level),
            "node string, leader string, lot bigint",
        )
        leaders = materialize(
            candidates.groupBy("node").agg(min_by("leader", "lot").alias("leader"))
        )
        labelled = _relabel(labelled, "component", leaders)
        edges = _relabel(_relabel(edges, "a", leaders), "b", leaders)


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the connected component label of ``node_column`` in the graph defined by ``edges`` (a, b).

    Node IDs are strings. At each level, every task finds the components of its local edges, each node is relabelled
    with its lowest-hash candidate leader, and the edges between different leaders form the next, smaller graph. Leader
    selection is pseudorandom, so the expected number of levels is logarithmic even for a long chain
    (Bögeholz, Brand and Todor, ICDE 2020).
    """
    return materialize_with_cleanup(
        df.sparkSession, lambda: _contract_graph(df, node_column, edges)
    )
