"""Tests for skew-handling operators, with thresholds lowered so that small inputs exercise the large-scale code paths."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import distributions, skew, timeline
from skyledger.operators.components import with_component
from skyledger.operators.nearest import nearest_candidates
from skyledger.operators.neighbours import nearest_locations
from skyledger.operators.proximity import (
    micro_cluster_edges,
    join_nearest_candidates,
    join_within_distance,
    with_cartesian_position,
    with_micro_cluster,
)
from skyledger.operators.thinning import thin_map_points
from skyledger.schema import DRY
from tests.brute_force import group_by_key, haversine_km, thin_locations
from tests.comparing import assert_dataframe_rows, collect_rows


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, to mimic shuffles of large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def generate_locations(seed, count, spread):
    """Generate distinct locations around the North Pole, the antimeridian and a mid-latitude point."""
    rng = random.Random(seed)
    locations = [
        (rng.uniform(90 - spread, 90), rng.uniform(-180, 180)) for _ in range(count)
    ]
    locations += [
        (rng.gauss(0, spread), rng.gauss(0, spread) % 360 - 180) for _ in range(count)
    ]
    locations += [(rng.gauss(-45, spread), rng.gauss(30, spread)) for _ in range(count)]
    return sorted({(f"{lat:.3f}", f"{lon:.3f}") for lat, lon in locations})


def group_by_label(labelled):
    return {frozenset(members) for members in group_by_key(labelled).values()}


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        old_label, new_label = labels[a], labels[b]
        if old_label != new_label:
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return group_by_label((label, node) for node, label in labels.items())


def test_row_numbers_are_consecutive_across_partitions_and_hot_key_is_distributed(
    uncoalesced,
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "z", None]),
            rng.choice([7, rng.randrange(100)]),
        )
        for _ in range(4000)
    ]
    result_df = skew.with_row_number(
        uncoalesced.createDataFrame(rows, "key string, value int"), ["key"], ["value"]
    )
    expected = [
        (key, value, n)
        for key, values in group_by_key(rows).items()
        for n, value in enumerate(sorted(values), 1)
    ]
    assert_dataframe_rows(result_df, expected)
    assert (
        max(
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(rows) / 3
    )


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.createDataFrame(
        [(min(n, 3), n) for n in range(100)], "key int, id int"
    )
    right_df = spark.createDataFrame(
        [(key, tag) for key in range(1, 6) for tag in "xy"], "key int, tag string"
    )
    salted_df, replicated_df = skew.salt_skewed_keys(
        left_df, right_df, ["key"], rows_per_shard=10
    )
    assert_dataframe_rows(
        salted_df.join(replicated_df, ["key", "shard"]).drop("shard"),
        collect_rows(left_df.join(right_df, "key")),
    )
    assert (
        salted_df.groupBy("key", "shard").count().agg(F.max("count")).first()[0] <= 25
    )


def test_all_skewed_keys_are_salted(spark):
    left_df = spark.range(60_000).selectExpr("id % 15000 AS key", "id")
    _, replicated_df = skew.salt_skewed_keys(
        left_df, left_df.select("key").distinct(), ["key"], rows_per_shard=2
    )
    assert replicated_df.count() == 30_000


@pytest.mark.parametrize(("max_gap", "min_length"), [(math.inf, 0), (200_000, 300_000)])
def test_constant_runs_are_merged_across_blocks(spark, max_gap, min_length):
    rng = random.Random(2)
    points = []
    runs = []
    second = -5_000_000
    value = 0
    for _ in range(1500):
        gap = rng.choice([1] * 8 + [90_000] * 30 + [200_000, 200_001, 2_000_000])
        value_changed = rng.random() < 0.1
        second = second + gap
        value = (value + value_changed) % 2
        points.append(("A", second, value))
        if value_changed or gap > max_gap or not runs:
            runs.append(["A", value, second, second, 0])
        runs[-1][3:] = second, runs[-1][4] + 1
    df = spark.createDataFrame(points, "station string, second bigint, value int")
    expected = [run for run in runs if run[3] - run[2] >= min_length]
    assert_dataframe_rows(
        timeline.constant_runs(df, ["station"], "value", max_gap, min_length), expected
    )


def test_connected_components_of_chain_star_and_isolated_nodes(uncoalesced):
    node_ids = [str(n) for n in random.Random(3).sample(range(10_000), 1500)]
    edges = [
        *itertools.pairwise(node_ids[:1000]),
        *((node_ids[1000], leaf) for leaf in node_ids[1000:1490]),
    ]
    nodes_df = uncoalesced.createDataFrame(
        [(node_id,) for node_id in node_ids], "node string"
    )
    labelled_df = with_component(
        nodes_df, "node", uncoalesced.createDataFrame(edges, "a string, b string")
    )
    assert group_by_label(
        collect_rows(labelled_df.select("component", "node"))
    ) == find_connected_components(node_ids, edges)


@pytest.mark.parametrize("km", [1.0, 100.0, 3000.0])
def test_distance_join_finds_each_pair_once(spark, km):
    locations = generate_locations(4, 40, min(km / 80, 10))
    df = with_cartesian_position(
        spark.createDataFrame(locations, "lat string, lon string")
    )
    pairs_df = join_within_distance(df, df, km, places_per_shard=3).select(
        "lat", "lon", "near.lat", "near.lon"
    )
    assert_dataframe_rows(
        pairs_df.toDF("a", "b", "c", "d"),
        [(*a, *b) for a in locations for b in locations if haversine_km(a, b) <= km],
    )


def test_micro_clusters_preserve_connected_components_with_fewer_edges(spark):
    locations = sorted(
        {*generate_locations(5, 60, 3), *generate_locations(6, 150, 0.1)}
    )
    clustered_df = with_micro_cluster(
        with_cartesian_position(
            spark.createDataFrame(locations, "lat string, lon string")
        ),
        100.0,
    )
    edges_df = micro_cluster_edges(clustered_df, 100.0)
    pairs = [
        (a, b)
        for a, b in itertools.combinations(locations, 2)
        if haversine_km(a, b) <= 100
    ]
    labelled_rows = with_component(clustered_df, "clump", edges_df).collect()
    assert group_by_label(
        (row.component, (row.lat, row.lon)) for row in labelled_rows
    ) == find_connected_components(locations, pairs)
    assert edges_df.count() < len(locations) < len(pairs) / 50


@pytest.mark.parametrize("size", [2_000, 30_000])
def test_approximate_nearest_neighbours_have_high_recall_with_many_cells(spark, size):
    rng = np.random.default_rng(7)
    vectors = np.vstack(
        [rng.normal(size=(size, 8)) * [20, 8, 4, 3, 3, 2, 2, 1], np.ones((200, 8))]
    )
    owners = np.where(
        rng.random(len(vectors)) < 1 / 3, 0, rng.integers(500, size=len(vectors))
    )
    points = pa.table(
        {"item": np.arange(len(vectors)), "owner": owners, "vector": vectors.tolist()}
    )
    candidates_df = nearest_candidates(spark.createDataFrame(points), 5, per_cell=32)
    distances_by_item = group_by_key(
        collect_rows(
            skew.top_n_per_key(candidates_df, ["item"], ["distance", "near"], 5).select(
                "item", "distance"
            )
        )
    )
    assert len(distances_by_item) == len(vectors) and {
        len(distances) for distances in distances_by_item.values()
    } == {5}
    hits = []
    for item in range(0, len(vectors), 50):
        kth_distance = np.sort(
            np.linalg.norm(vectors[owners != owners[item]] - vectors[item], axis=1)
        )[4]
        hits += [
            distance <= kth_distance + 1e-9 for distance in distances_by_item[item]
        ]
    assert np.mean(hits) >= 0.9


def test_nearest_locations_are_exact_with_dense_clusters_and_equivalent_coordinates(
    spark,
):
    equivalent_coordinates = [("-45." + "0" * zeros, "30") for zeros in range(40)]
    locations = sorted(
        {
            *generate_locations(9, 20, 5),
            *generate_locations(10, 150, 0.01),
            *equivalent_coordinates,
            ("-80", "-100"),
            ("20", "0"),
        }
    )
    df = spark.createDataFrame(locations, "lat string, lon string")
    expected = [
        (*location, rank, *neighbour, metres)
        for location in locations
        for rank, (metres, neighbour) in enumerate(
            sorted(
                (round(haversine_km(location, other) * 1000), other)
                for other in locations
                if other != location
            )[:3],
            1,
        )
    ]
    assert_dataframe_rows(nearest_locations(df), expected)
    assert join_nearest_candidates(with_cartesian_position(df), 3).count() < 60 * len(
        locations
    )


def test_thinning_matches_brute_force_when_tiles_exceed_capacity(spark):
    locations = generate_locations(8, 40, 0.8)
    observations = locations + random.Random(8).choices(locations, k=100)
    thinned_df = thin_map_points(
        spark.createDataFrame(observations, "lat string, lon string"), capacity=8
    )
    assert_dataframe_rows(thinned_df, thin_locations(Counter(observations)))


@pytest.fixture
def temperatures(spark):
    rng = random.Random(9)
    rows = [
        (name, round(rng.gauss(0, 1), 1))
        for name in ("wide", "wider")
        for _ in range(200)
    ]
    rows += [("wide", 1e3), ("wide", 1e5), ("wider", 1e2), ("narrow", 51.0)] + [
        ("narrow", 1.0)
    ] * 24
    return spark.createDataFrame(rows, "name string, dry double")


def test_spread_statistics_match_on_large_group_path(temperatures):
    expected = collect_rows(
        distributions.spread_statistics(temperatures, [DRY], ["name"])
    )
    assert (
        "narrow",
        DRY.label,
        25,
        pytest.approx(3),
        pytest.approx(10),
        1.0,
        1.0,
        51.0,
    ) in expected
    assert_dataframe_rows(
        distributions.spread_statistics(temperatures, [DRY], ["name"], max_readings=25),
        expected,
    )
    assert_dataframe_rows(
        distributions.spread_statistics(temperatures, [DRY], ["name"], max_readings=3),
        expected,
    )


def test_clipped_means_match_on_high_cardinality_path(temperatures):
    values_df = temperatures.withColumnRenamed("dry", "value")
    expected = collect_rows(distributions.clipped_means(values_df, ["name"]))
    assert ("narrow", 25, 24, 1.0, 1) in expected
    assert_dataframe_rows(
        distributions.clipped_means(values_df, ["name"], max_bins=10), expected
    )
