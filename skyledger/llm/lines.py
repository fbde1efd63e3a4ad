"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions by default.

Each line gets a MinHash signature of its character shingles. Lines that share an LSH band are verified by exact Jaccard
similarity, union-find merges the matches into connected components, and the first line of each component is kept.

A line's 64-bit hash serves as its node id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.expressions import bind
from skyledger.llm.corpus import text_hash, join_annotations
from skyledger.llm.line_similarity import LineSimilarity
from skyledger.llm.linking import (
    link_buckets,
    materialize_shared_buckets,
    prefilter_by_key,
    with_root,
    join_pair_texts,
)
from skyledger.workspace import (
    limit_codegen_method_size,
    materialize,
    materialize_with_cleanup,
    disable_parquet_dictionary,
    prefer_shuffled_hash_join,
)

# Building two bitmaps costs about as much as one exact comparison, so they only pay off in buckets larger than this.
_SMALL_BUCKET_SIZE = 4


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row (doc_id, text_hash, position, line, node) per non-blank line."""
    lines = docs.select("doc_id", text_hash(), "text").select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("position", "line")
    )
    # Checking the first character short-circuits the regex for almost every line.
    is_non_blank = (F.ascii("line") > ord(" ")) | col("line").rlike(r"\S")
    return lines.filter(is_non_blank).withColumn("node", xxhash64("line"))


def _find_large_bucket_nodes(shared: DataFrame) -> DataFrame:
    """Return the distinct nodes of the (bucket, node) rows in buckets larger than ``_SMALL_BUCKET_SIZE``."""
    large_buckets = materialize(
        shared.groupBy("bucket")
        .count()
        .filter(col("count") > _SMALL_BUCKET_SIZE)
        .drop("count")
    )
    return shared.join(large_buckets, "bucket").select("node").distinct()


def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    lines = _explode_lines(docs)
    band_hashes = materialize(similarity.banded(lines))
    shared_buckets = materialize_shared_buckets(
        band_hashes.unpivot(
            ["node", "copies"], similarity.band_columns, "band", "bucket"
        ).drop("band")
    )

    # Only exact duplicates and near-duplicate candidates are processed further, and only the latter need their text.
    exact_duplicates = band_hashes.filter(col("copies") > 1).select(
        "node", lit(False).alias("compared")
    )
    flagged_nodes = exact_duplicates.union(shared_buckets.select("node", lit(True)))
    candidates = materialize(
        flagged_nodes.groupBy("node").agg(F.max("compared").alias("compared"))
    )
    location = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "position"
    ).alias("place")
    line = when(col("compared"), col("line")).alias("line")
    occurrences = materialize(
        prefilter_by_key(lines, candidates, "node")
        .join(candidates, "node")
        .select("node", location, line)
    )
    lines_to_compare = materialize(
        occurrences.select("node", "line").dropna().distinct()
    )

    texts = lines_to_compare.withColumnRenamed("line", "text")
    forest = link_buckets(
        shared_buckets,
        rank=-col("copies"),
        may_link=isnull("x.bitmap") | isnull("y.bitmap") | similarity.may_link(),
        confirm=lambda pairs: similarity.confirmed(join_pair_texts(pairs, texts)),
        traits=materialize(
            similarity.bitmaps(
                lines_to_compare.join(_find_large_bucket_nodes(shared_buckets), "node")
            )
        ),
    )
    components = materialize(with_root(occurrences.select("node", "place"), forest))
    first_occurrences = materialize(
        components.groupBy("root").agg(F.min("place").alias("first"))
    )
    duplicates = (
        components.join(first_occurrences, "root")
        .filter(col("place") != col("first"))
        .select("place.*")
    )
    return duplicates.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set("position")).alias("dropped_lines")
    )


def drop_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate similar lines in ``text`` within and across documents, keeping the first occurrence.

    Text is split on line feeds. Occurrences are ordered by document id, then by position. Adds ``n_lines``, the line
    count before removal, and ``dropped_lines``, the zero-based positions of the removed lines.

    Exact duplicates are aggregated before any shuffle, and a line's near-duplicates are not compared pairwise.

    Blank lines are always kept. A null text stays null and has no lines, an empty text counts as one blank line, and a
    document that loses all its lines is kept with an empty text. Lines are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one document and each
    gets its result. Other columns are preserved unless an output column overwrites them. Empty input returns no rows.
    """
    spark = docs.sparkSession
    with limit_codegen_method_size(spark), prefer_shuffled_hash_join(
        spark
    ), disable_parquet_dictionary(spark):
        duplicate_lines = materialize_with_cleanup(
            spark, lambda: _find_duplicate_lines(docs, similarity)
        )
    dropped_positions = col("dropped_lines")
    lines = split("text", "\n")
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))

    def remove_duplicate_lines(all_lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), dropped_positions
        )
        return array_join(
            transform(retained_positions, lambda position: all_lines[position]), "\n"
        )

    return join_annotations(docs, duplicate_lines).withColumns(
        {
            "text": when(dropped_positions.isNull(), col("text")).otherwise(
                bind(lines, remove_duplicate_lines)
            ),
            "n_lines": coalesce(newline_count + 1, lit(0)),
            "dropped_lines": coalesce(dropped_positions, array()),
        }
    )
