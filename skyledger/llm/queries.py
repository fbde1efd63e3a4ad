"""Predefined corpus queries. Each runs one operator with production settings on a full table in a data directory.

Where a query can be expressed in DuckDB SQL, the equivalent SQL is defined directly after it.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from skyledger.llm.corpus import assign_fold, read_documents, read_table
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.jaccard import jaccard_components
from skyledger.llm.languages import fit_language_model, identify_languages
from skyledger.llm.lines import drop_similar_lines
from skyledger.llm.packing import pack_sequences, explode_sequence_pieces
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.tokens import TokenEncoder
from skyledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from skyledger.llm.training_order import ShardLayout, write_training_order
from skyledger.llm.warc import read_warc, write_warc
from skyledger.workspace import new_scratch_path

SEQUENCE_TOKENS = 4096

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def build_token_encoder() -> TokenEncoder:
    """Build the encoder used by these queries, with a 49,408-subword vocabulary and end-of-document token id 2."""
    return TokenEncoder.from_file("word_bpe_49k.json", end_id=2, by_word=True)


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack the documents and return each piece with its position and the CRC-32 of its 32-bit token ids."""
    pieces = explode_sequence_pieces(
        pack_sequences(docs, build_token_encoder(), SEQUENCE_TOKENS)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on four of five folds of the labels table, holding out the fifth for evaluation."""
    return fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into cost-balanced sequences of 4096 tokens and return one row per piece."""
    return build_packing_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that also occurs in a document with a smaller id, and hash the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    cleaned = remove_repeats(read_documents(spark, data_dir), window=50)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM split),
ahead AS (
    SELECT *, sha256(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS run
    FROM placed),
opened AS (SELECT *, place + 49 <= total AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM ahead),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM opened)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, predict every document's primary language, and flag the holdout set."""
    docs = read_documents(spark, data_dir, "lang")
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(assign_fold(3) != 1))
    )
    held_out = (assign_fold(3) == 1).alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("languages").alias("n_languages")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by ten-word benchmark windows and the benchmark items matched."""
    matches = find_contamination(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    hit_word_count = aggregate(
        "hits", lit(0).cast("long"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    return matches.select(
        "doc_id",
        "n_words",
        hit_word_count.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)),
windows AS (
    SELECT item, least(10, len(words)) AS width,
           unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(2, len(words) - 8))]) AS run
    FROM split WHERE item IS NOT NULL AND len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM split WHERE doc_id IS NOT NULL)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicate lines removed, keeping the first of each group."""
    return drop_similar_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", size("dropped_lines").alias("n_dropped")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^ \t-\r]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(2, len(words) - 2)) IF len(words) > 0
    ]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (SELECT doc_id, doc_id AS other FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def training_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, write the sequences to shards in shuffled order, and read every slot back."""
    docs = read_table(spark, data_dir, "documents")
    layout = ShardLayout(SEQUENCE_TOKENS, id_bytes=2)
    sequences = pack_sequences(
        docs, build_token_encoder(), SEQUENCE_TOKENS, id_bytes=layout.id_bytes
    )
    training_order = write_training_order(
        sequences, new_scratch_path(spark, "shards"), "epoch-0", layout
    )
    slot_checksums = training_order.scan(spark).select(
        "slot", crc32("ids").alias("slot_crc32")
    )
    # Force a sort-merge join: Spark estimates the scan's size from the small shard list and might broadcast it.
    return (
        slot_checksums.hint("merge")
        .join(training_order.index(spark), "slot")
        .select(
            "slot",
            expr(f"slot div {layout.shard_slots}").alias("shard"),
            (col("slot") % layout.shard_slots * layout.stride).alias("byte_offset"),
            "sequence_id",
            "n_tokens",
            "slot_crc32",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through dictionary-compressed WARC files, using revisit records for duplicate payloads."""
    records = read_warc(
        write_warc(
            read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
        )
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           '{string.ascii_uppercase}234567'[
               1 + (('0x' || substr(digits, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) % 32]
           FOR n IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""
