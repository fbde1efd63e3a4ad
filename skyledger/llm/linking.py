"""Build connected components from buckets of candidate matches, using only DataFrame operations.

Items are nodes with 64-bit ids. A forest is a union-find table (node, root) that maps each node to the smallest node in
its component. Nodes that are their own root are omitted.

No step collects a whole bucket or component in a single task. Aggregations combine map-side before the shuffle, and
joins run on materialized tables so that adaptive query execution (AQE) can split skewed partitions.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from skyledger.operators.skew import get_shuffle_partitions, repartition_by_keys
from skyledger.workspace import (
    materialize,
    materialize_coalesced,
    materialize_with_cleanup,
)

# These tables are much smaller than the corpus and go through many stages, so size the task count by row count.
_EDGES_PER_TASK = 250_000
_MEMBERS_PER_TASK = 100_000
# Factor by which the number of pivots per bucket may grow in each comparison round.
_PIVOT_GROWTH = 16
# The Bloom filter uses 1024-bit blocks, with 16 bits per key and a maximum size of 16 MB.
_KEYS_PER_BLOCK, _MOST_BLOCKS = 64, 2**17


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` may be in the materialized ``keys_df``, without shuffling ``df``.

    This reduces the shuffle in a subsequent join with ``keys_df``. Each key sets one bit in a size-capped broadcast
    Bloom filter. The false positive rate is about 6% and rises gradually above eight million keys.
    """
    n_blocks = min(1 + keys_df.count() // _KEYS_PER_BLOCK, _MOST_BLOCKS)
    hash_sql = f"xxhash64({key})"
    block_sql = f"pmod({hash_sql} >> 10, {n_blocks})"
    word_sql = f"int({hash_sql} >> 6 & 15)"
    bit_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    word_aggs_sql = ", ".join(f"bit_or(if(word = {i}, bit, 0))" for i in range(16))
    key_bits = keys_df.selectExpr(
        f"{block_sql} AS _block", f"{word_sql} AS word", f"{bit_sql} AS bit"
    )
    bloom_filter = key_bits.groupBy("_block").agg(
        expr(f"array({word_aggs_sql}) AS _words")
    )
    might_contain = expr(
        f"_block = {block_sql} AND (_words[{word_sql}] & {bit_sql}) != 0"
    )
    return df.join(broadcast(bloom_filter), might_contain).drop("_block", "_words")


def with_root(
    df: DataFrame, forest: DataFrame, node: str = "node", root: str = "root"
) -> DataFrame:
    """Look up each value of the ``node`` column in ``forest`` and add its root as the ``root`` column."""
    roots = forest.select(col("node").alias(node), col("root").alias(root))
    return df.join(roots, node, "left").withColumn(root, coalesce(root, node))


def _compress_paths(forest: DataFrame, n_partitions: int) -> DataFrame:
    """Point every node directly at its root by pointer jumping. Each pass shortens paths by a factor of three."""
    while True:
        ancestors = with_root(
            with_root(forest, forest, "root", "second"), forest, "second", "third"
        )
        ancestors = materialize_coalesced(ancestors, n_partitions)
        forest = ancestors.select("node", col("third").alias("root"))
        if ancestors.filter(col("third") != col("second")).isEmpty():
            return forest


def union(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by the materialized ``edges`` (a, b) and return the updated union-find forest.

    Each round attaches every root to its smallest adjacent root, then compresses paths. Every two rounds at least halve
    the number of trees left to merge, regardless of the graph's shape.
    """
    n_partitions = 1 + forest.union(edges).count() // _EDGES_PER_TASK
    while True:
        endpoint_roots = with_root(
            with_root(edges.coalesce(n_partitions), forest, "a", "root_a"),
            forest,
            "b",
            "root_b",
        )
        contracted_edges = endpoint_roots.select(
            least("root_a", "root_b").alias("a"),
            greatest("root_a", "root_b").alias("b"),
        )
        edges = materialize_coalesced(
            contracted_edges.filter(col("a") != col("b")), n_partitions
        )
        if edges.isEmpty():
            return forest
        new_parents = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("root")
        )
        forest = _compress_paths(forest.union(new_parents), n_partitions)


def materialize_shared_buckets(members: DataFrame) -> DataFrame:
    """Materialize the rows (bucket, node, ...) of buckets with more than one row. ``members`` is scanned twice."""
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1).drop("count")
    )
    return materialize(
        prefilter_by_key(members, shared_buckets, "bucket").join(
            shared_buckets.hint("shuffle_hash"), "bucket"
        )
    )


def _with_initial_pivots(
    members: DataFrame, rank: Column, n_partitions: int
) -> DataFrame:
    pivots = members.groupBy("bucket").agg(
        F.min(struct(rank, "node"))["node"].alias("best")
    )
    joined = members.join(materialize_coalesced(pivots, n_partitions), "bucket")
    return joined.withColumns(
        {"root": col("node"), "pivot": col("node") == col("best")}
    ).drop("best")


def _select_unresolved_members(
    members: DataFrame, n_pivots: int, n_partitions: int
) -> DataFrame:
    """Return the members of buckets that still span multiple components, flagging about ``n_pivots`` pivots per bucket.

    Every cross-component pair has a member outside the bucket's largest component, so pivots are sampled from those.
    """
    components = members.groupBy("bucket", "root").agg(
        count("*").alias("size"), F.min("node").alias("least")
    )
    bucket_stats = components.groupBy("bucket").agg(
        max_by("root", "size").alias("largest"),
        min_by("least", "size").alias("sure_pivot"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
    )
    sample_hash = pmod(xxhash64("node", lit(n_pivots)), col("outsiders"))
    is_pivot = (col("node") == col("sure_pivot")) | (
        (col("root") != col("largest")) & (sample_hash < n_pivots)
    )
    unresolved_buckets = materialize_coalesced(
        bucket_stats.filter(col("outsiders") > 0), n_partitions
    )
    unresolved_members = members.join(unresolved_buckets, "bucket").select(
        *members.columns, is_pivot.alias("pivot")
    )
    return (
        unresolved_members.limit(0)
        if unresolved_buckets.isEmpty()
        else unresolved_members
    )


def link_buckets(
    shared: DataFrame,
    rank: Column,
    may_link: Column,
    confirm: Callable[[DataFrame], DataFrame],
    traits: DataFrame | None = None,
) -> DataFrame:
    """Build the forest of verified matches between nodes that share a bucket (see :func:`materialize_shared_buckets`).

    ``confirm`` filters candidate pairs (a, b) to the true matches, where a is the pivot. ``may_link`` is a cheap
    prefilter that every true match must pass in at least one of its buckets. It references the two members' columns,
    and their per-node columns from ``traits``, as ``x.<name>`` and ``y.<name>``. The ``traits`` columns are null for
    nodes missing from that table.

    The result is identical to verifying all pairs in every bucket, but the pairs are never enumerated. Each pivot is
    compared with the members outside its component and then removed from the bucket. A bucket is resolved once all its
    members are in one component, so n near-duplicates take about n comparisons. The first pivot is the member with the
    lowest ``rank``, which should be the one most likely to match the others.
    """
    forest = shared.select("node", col("node").alias("root")).limit(0)
    tested_pairs = forest.toDF("a", "b")
    n_partitions = 1 + shared.count() // _MEMBERS_PER_TASK
    members = _with_initial_pivots(shared, rank, n_partitions)
    for iteration in itertools.count(1):
        members = materialize_coalesced(members, n_partitions)
        if members.isEmpty():
            return forest
        enriched_members = (
            members if traits is None else members.join(traits, "node", "left")
        )
        bucket_pairs = (
            enriched_members.filter("pivot")
            .alias("x")
            .join(enriched_members.alias("y"), "bucket")
        )
        candidate_pairs = (
            bucket_pairs.filter((col("x.root") != col("y.root")) & may_link)
            .groupBy(
                least("x.node", "y.node").alias("a"),
                greatest("x.node", "y.node").alias("b"),
            )
            .agg(F.min("x.node").alias("pivot"))
        )
        untested_pairs = materialize_coalesced(
            candidate_pairs.join(tested_pairs, ["a", "b"], "anti"), n_partitions
        )
        if not untested_pairs.isEmpty():
            pivot_first_pairs = untested_pairs.selectExpr(
                "`pivot` AS a", "if(`pivot` = a, b, a) AS b"
            )
            edges = materialize(
                confirm(pivot_first_pairs).select("a", "b").repartition(n_partitions)
            )
            forest = materialize_with_cleanup(
                shared.sparkSession, functools.partial(union, forest, edges)
            )
            tested_pairs = tested_pairs.union(untested_pairs.drop("pivot"))
        remaining_members = with_root(
            members.filter("NOT pivot").drop("root", "pivot"), forest
        )
        members = _select_unresolved_members(
            remaining_members, _PIVOT_GROWTH**iteration, n_partitions
        )


def join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the pairs (a, b) to a (node, text) table to add ``text_a`` and ``text_b``.

    A pivot a can be a hot key, so the join is salted and its text is replicated once per salt value.
    """
    texts_a, texts_b = (
        texts.selectExpr(f"node AS {side}", f"text AS text_{side}") for side in "ab"
    )
    salted_pairs = pairs.withColumn(
        "lane", pmod(xxhash64("b"), lit(get_shuffle_partitions(pairs)))
    )
    salted_texts = repartition_by_keys(
        salted_pairs.select("a", "lane").distinct().join(texts_a, "a"), "a", "lane"
    )
    return (
        salted_pairs.join(salted_texts, ["a", "lane"]).drop("lane").join(texts_b, "b")
    )
