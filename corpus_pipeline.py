"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``labels`` and ``benchmark``
tables. Every stage except the last returns only the columns of ``documents``. All stages handle nulls and texts of any
length, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from skyledger.llm.corpus import DOCUMENT_COLUMNS, read_table
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.lines import drop_similar_lines
from skyledger.llm.queries import build_packing_report, train_toxicity_model
from skyledger.llm.toxicity import score_toxicity
from skyledger.workspace import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents that score 0.5 or higher.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    scored_df = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, docs, sf_dir)
    )
    return scored_df.filter(col("score") < 0.5).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Duplicate rows and texts that were already null or blank are kept.
    """
    is_modified = size("dropped_lines") > 0
    deduped_df = drop_similar_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words or a null id are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    annotated_df = find_contamination(
        docs.select(*DOCUMENT_COLUMNS),
        read_table(spark, sf_dir, "benchmark"),
        window=10,
    )
    return annotated_df.filter(size("hits") == 0).select(*DOCUMENT_COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 4096 tokens and return a report of the packed segments.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return build_packing_report(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
