"""Tests for line deduplication and bucket linking against a brute-force all-pairs reference."""

import itertools
import random
import re
from contextlib import contextmanager
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, lit

from skyledger.llm.line_similarity import LineSimilarity, VectorizedLineSimilarity
from skyledger.llm.lines import drop_similar_lines
from skyledger.llm.linking import (
    link_buckets,
    materialize_shared_buckets,
    prefilter_by_key,
    union,
)
from skyledger.workspace import prefer_shuffled_hash_join
from tests.comparing import assert_dataframe_rows, collect_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_corpus_df,
    generate_text,
    generate_words,
    assign_ids,
)

PARAMETRIZE_IMPLEMENTATIONS = pytest.mark.parametrize(
    "kind", [LineSimilarity, VectorizedLineSimilarity]
)


@contextmanager
def sql_settings(spark, settings):
    original_conf = {
        f"spark.sql.{key}": spark.conf.get(f"spark.sql.{key}", None) for key in settings
    }
    for key, value in zip(original_conf, settings.values()):
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_union_find_resolves_long_chains_in_any_order(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1040), 40)
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(shuffled_nodes),
        (7, 7),
        (-5, 2**62),
    ]
    forest_df = union(
        make_corpus_df(spark, [(500, 150)], "node long, root long"),
        make_corpus_df(spark, edges, "a long, b long"),
    )
    expected = [(node, 0) for node in [*range(1, 200), 500]] + [
        (node, 1000) for node in range(1001, 1040)
    ]
    assert_dataframe_rows(forest_df, [*expected, (2**62, -5)])


def test_links_large_bucket_exactly_without_comparing_all_pairs(spark):
    """Node 0 is isolated, nodes 1 and 2 match only each other, and the remaining nodes form a clique."""
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.where(
            "least(a, b) >= 3 OR (least(a, b) = 1 AND greatest(a, b) = 2)"
        )

    members_df = spark.range(3000).select(
        lit(0).alias("bucket"), col("id").alias("node")
    )
    forest_df = link_buckets(
        materialize_shared_buckets(members_df), lit(0), lit(True), verify_pairs
    )
    assert_dataframe_rows(forest_df, [(2, 1), *((node, 3) for node in range(4, 3000))])
    assert sum(pair_counts) < 40 * 3000


def test_linking_over_many_partitions_does_not_run_out_of_memory(spark):
    """A task holding one hash table per partition would exceed the session's memory."""
    compared_pairs = []

    def verify_pairs(pairs_df):
        compared_pairs.extend(tuple(sorted(pair)) for pair in pairs_df.collect())
        return pairs_df.limit(0)

    shared_buckets = materialize_shared_buckets(
        spark.range(3000).selectExpr("id div 3 AS bucket", "id AS node")
    )
    settings = {
        "shuffle.partitions": 400,
        "adaptive.coalescePartitions.enabled": False,
        "autoBroadcastJoinThreshold": -1,
    }
    with sql_settings(spark, settings), prefer_shuffled_hash_join(spark):
        assert link_buckets(shared_buckets, lit(0), lit(True), verify_pairs).isEmpty()
    buckets = itertools.batched(range(3000), 3)
    assert sorted(compared_pairs) == [
        pair for nodes in buckets for pair in itertools.combinations(nodes, 2)
    ]


@pytest.mark.parametrize("most_blocks, others", [(2**17, 0.07), (2, 0.42)])
def test_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, most_blocks, others
):
    monkeypatch.setattr("skyledger.llm.linking._MOST_BLOCKS", most_blocks)
    df = spark.range(-20_000, 20_000).selectExpr("id >> 1 AS node", "id")
    filtered_rows = collect_rows(prefilter_by_key(df, df.where("id % 40 = 0"), "node"))
    expected = [(i >> 1, i) for i in range(-20_000, 20_000) if i % 40 < 2]
    assert sorted(row for row in filtered_rows if row[0] % 20 == 0) == expected
    assert len(filtered_rows) - len(expected) < others * 38_000
    assert prefilter_by_key(df, df.limit(0), "node").isEmpty()


@pytest.fixture(scope="module")
def edited_lines(spark):
    """Return a (node, line) DataFrame of original (even) and edited (odd) lines, and each pair's Jaccard similarity."""
    rng = random.Random(2)
    originals = [
        generate_words(rng, rng.choice([12, 25, 60, 200])) for _ in range(1200)
    ]
    lines = [
        " ".join(words)
        for original in originals
        for words in (
            original,
            apply_random_edits(rng, original, 1 + len(original) // 30),
        )
    ]
    shingle_sets = [plain.shingle_set(line, 8) for line in lines]
    similarities = [
        len(left & right) / len(left | right)
        for left, right in itertools.batched(shingle_sets, 2)
    ]
    return (
        make_corpus_df(spark, list(enumerate(lines)), "node long, line string"),
        similarities,
    )


@PARAMETRIZE_IMPLEMENTATIONS
def test_lsh_bands_have_expected_collision_rate_and_recall(edited_lines, kind):
    lines_df, similarities = edited_lines
    bands = [
        row[1:]
        for row in sorted(
            collect_rows(kind().banded(lines_df).select("node", *kind().band_columns))
        )
    ]
    collision_rates = [
        sum(a == b for a, b in zip(left, right)) / 8
        for left, right in itertools.batched(bands, 2)
    ]
    assert fmean(collision_rates) == pytest.approx(
        fmean(similarity**4 for similarity in similarities), abs=0.02
    )
    detected = [
        rate > 0
        for rate, similarity in zip(collision_rates, similarities)
        if similarity >= 0.8
    ]
    assert len(detected) > 400 and fmean(detected) >= 0.985


@pytest.mark.parametrize("bands, band_size", [(8, 4), (4, 3), (3, 1)])
def test_band_hashes_match_minhash_over_all_shingles(spark, bands, band_size):
    rng = random.Random(4)
    num_hashes = bands * band_size
    texts = [
        "a",
        "ab" * 300,
        "😀" * 9,
        *(generate_text(rng, num_words) for num_words in range(1, 90)),
    ]
    lines_df = make_corpus_df(spark, list(enumerate(texts)), "node long, line string")
    hashes_expr = "transform(sequence(1, greatest(length(wide) - 15, 1), 2), at -> hash(substr(wide, at, 16))) AS hashes"
    hashed_df = lines_df.selectExpr(
        "node", "encode(line, 'UTF-16BE') AS wide"
    ).selectExpr("node", hashes_expr)
    minhash_exprs = [
        f"array_min(transform(hashes, h -> h ^ int({i * 2**32 // num_hashes - 2**31})))"
        for i in range(num_hashes)
    ]
    expected_df = hashed_df.selectExpr(
        "node",
        "1",
        *(
            f"xxhash64({', '.join(minhash_exprs[band::bands])})"
            for band in range(bands)
        ),
    )
    assert_dataframe_rows(
        LineSimilarity(bands=bands, band_size=band_size).banded(lines_df),
        collect_rows(expected_df),
    )


def test_signature_codegen_stays_within_jit_method_size_limit(spark, capsys):
    with sql_settings(spark, {"adaptive.enabled": False}):
        LineSimilarity().banded(
            make_corpus_df(spark, [(1, "one line")], "node long, line string")
        ).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert method_sizes and all(0 < size <= 8000 for size in method_sizes)


def test_builds_bitmaps_only_for_lines_in_large_buckets(spark):
    bitmap_lines = []

    class LineSimilaritySpy(LineSimilarity):
        def bitmaps(self, lines):
            bitmap_lines.extend(row.line for row in lines.collect())
            return super().bitmaps(lines)

    rng = random.Random(5)
    common, rare = (" ".join(generate_words(rng, 80)) for _ in range(2))
    large_cluster = [f"{common} {i}" for i in range(9)]
    pair = [f"{rare} {rare}", f"{rare} {rare} {rare}"]
    result_df = drop_similar_lines(
        make_corpus_df(spark, list(enumerate(large_cluster + pair))),
        LineSimilaritySpy(),
    )
    assert_dataframe_rows(
        result_df.where("text != ''").select("doc_id", "text"),
        [(0, large_cluster[0]), (9, pair[0])],
    )
    assert sorted(bitmap_lines) == large_cluster


def test_applies_and_restores_codegen_and_join_settings(spark):
    conf_keys = [
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    ]
    observed_values = []

    class LineSimilaritySpy(LineSimilarity):
        def may_link(self):
            observed_values.extend(map(spark.conf.get, conf_keys))
            return super().may_link()

    drop_similar_lines(make_corpus_df(spark, [(1, "one line")]), LineSimilaritySpy())
    assert observed_values == [
        "8000",
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
    ]
    assert [spark.conf.get(key, None) for key in conf_keys] == [None, None]


@PARAMETRIZE_IMPLEMENTATIONS
def test_bitmap_filter_keeps_all_similar_pairs_with_few_false_positives(
    edited_lines, kind
):
    (lines_df, similarities), similarity = edited_lines, kind(threshold=0.85)
    bitmaps_df = similarity.bitmaps(lines_df).withColumn("pair", expr("node div 2"))
    pairs_df = (
        bitmaps_df.alias("x")
        .join(bitmaps_df.alias("y"), "pair")
        .where("x.node < y.node")
        .where(similarity.may_link())
    )
    candidate_scores = sorted(
        similarities[row.pair] for row in pairs_df.select("pair").collect()
    )
    assert [score for score in candidate_scores if score >= 0.85] == sorted(
        score for score in similarities if score >= 0.85
    )
    assert candidate_scores[0] > 0.82


def test_default_implementation_uses_no_python_udfs(edited_lines, capsys):
    lines_df = edited_lines[0]
    similarity = LineSimilarity()
    pairs_df = lines_df.selectExpr(
        "node AS a", "node AS b", "line AS text_a", "line AS text_b"
    )
    for step_df in (
        similarity.banded(lines_df),
        similarity.bitmaps(lines_df),
        similarity.confirmed(pairs_df),
    ):
        step_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@PARAMETRIZE_IMPLEMENTATIONS
def test_keeps_first_line_per_component(spark, kind):
    rng, lines = random.Random(3), [
        "",
        " ",
        "\r",
        "ok",
        "ok",
        "OK",
        "😀" * 9,
        "😀" * 12,
    ]
    for length in (3, 20, 20, 45, 45, 8000):
        variants = [generate_words(rng, length)]
        for _ in range(2 if length > 100 else 25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-3:]), rng.randint(0, 2))
            )
        lines += [" ".join(words) for words in variants]
    texts = [
        "\n".join(
            [*rng.choices(lines, k=2), generate_text(rng, 6), "All rights reserved."]
        )
        for _ in range(120)
    ]
    docs = assign_ids(texts + lines[-3:] + EDGE_CASE_TEXTS * 2)
    result_df = drop_similar_lines(
        make_corpus_df(spark, docs), kind(bands=16, band_size=2)
    )
    assert_dataframe_rows(
        result_df.select("doc_id", "text"), plain.remove_similar_lines(docs, 8, 0.8)
    )


def test_handles_ties_duplicate_rows_and_extra_columns(spark):
    docs = [
        (1, "abcdefghijk\n\nx\nx"),
        (2, "abcdefghijkl\n\ny"),
        (2, "abcdefghijkl\n\ny"),
        (None, "y"),
        (3, None),
    ]
    extra_columns = {
        "line": lit("kept"),
        "n_lines": lit("replaced"),
        "dropped_lines": lit(0),
    }
    result_df = drop_similar_lines(
        make_corpus_df(spark, docs).withColumns(extra_columns),
        LineSimilarity(bands=16, band_size=2),
    )
    assert_dataframe_rows(
        result_df.select("doc_id", "text", "line", "n_lines", "dropped_lines"),
        [
            (1, "abcdefghijk\n\nx", "kept", 4, [3]),
            (2, "\ny", "kept", 3, [0]),
            (2, "\ny", "kept", 3, [0]),
            (None, "", "kept", 1, [0]),
            (3, None, "kept", 0, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(make_corpus_df(spark, [])).isEmpty()
