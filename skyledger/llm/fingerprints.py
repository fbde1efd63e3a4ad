"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, ICDM 2010), using only Spark built-ins.

The probability that two fingerprints match at a given position equals the generalised Jaccard similarity of their
texts: sum(min(a, b)) / sum(max(a, b)), where a and b are each term's weights in the two texts.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    length,
    lit,
    ln,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from skyledger.functions.expressions import as_column, evaluate_once
from skyledger.llm.corpus import text_hash, join_annotations

# Each sample picks the term with the minimum key, which is exponentially distributed with the text's total weight as
# its rate. It exceeds this multiple of its mean once in ten million samples, so keys known to exceed it are pruned.
_KEY_HORIZON = 16.0


def extract_weighted_terms(docs: DataFrame) -> DataFrame:
    """Return one row (doc_id, text_hash, term, weight, total) for each distinct word in each document.

    ``term`` is the word's hash and ``weight`` is its frequency times its length, which downweights common short words
    without corpus statistics. Words are split on ASCII whitespace and counted within the row by sorting them into runs.
    """
    sorted_text = concat(array_join(sort_array(split("text", r"\s+")), " "), lit(" "))
    total_weight = length(replace("in_order", lit(" "))).cast("double")
    runs = regexp_extract_all("in_order", lit(r"([^ ]++ )\1*+"), 0)
    word = substring_index("run", " ", 1)
    weight = octet_length("run") / (octet_length(word) + 1) * length(word)
    return (
        docs.select(
            "doc_id", evaluate_once(text_hash=text_hash(), in_order=sorted_text)
        )
        .select("doc_id", "text_hash", evaluate_once(total=total_weight, runs=runs))
        .select("doc_id", "text_hash", "total", explode("runs").alias("run"))
        .select(
            "doc_id",
            "text_hash",
            evaluate_once(term=xxhash64(word), weight=weight),
            "total",
        )
    )


def _hash_to_uniform(bits: Column, part: int) -> Column:
    """Map one of the four 16-bit parts of a 64-bit hash to a uniform value in (0, 1)."""
    return (shiftright(bits, 16 * part).bitwiseAND(0xFFFF) + 0.5) * 2.0**-16


def compute_minhash_signatures(
    terms: DataFrame, keys: Sequence[str], samples: int = 64, seed: int = 0
) -> DataFrame:
    """Aggregate rows (keys, term, weight, total) by ``keys`` into a ``fingerprint`` of ``samples`` integers.

    Within each group, terms must be distinct 64-bit integers, weights must be positive and ``total`` must be their sum.
    A term's random values depend only on the term, the sample index and ``seed``, which makes the sampling consistent.
    """
    rng = random.Random(seed)
    salts = array(*(lit(rng.getrandbits(63)).cast("long") for _ in range(samples)))
    key_cutoff = try_divide(lit(_KEY_HORIZON), "total")
    prepared_df = terms.select(
        *keys,
        "term",
        ln("weight").alias("log_weight"),
        ln(key_cutoff).alias("log_horizon"),
        (key_cutoff * col("weight")).alias("reach"),
    )
    salted_df = prepared_df.select("*", posexplode(salts).alias("sample", "salt"))
    bits = xxhash64(col("term").bitwiseXOR(col("salt")))
    # The negative log of each product of two uniform values follows a Gamma(2, 1) distribution.
    step_product = _hash_to_uniform(bits, 0) * _hash_to_uniform(bits, 1)
    scale_product = _hash_to_uniform(bits, 2) * _hash_to_uniform(bits, 3)

    # The key is at least step_product * (1 - scale_product) / weight, which prunes most terms without computing a log.
    pruned_df = salted_df.filter(step_product * (1 - scale_product) < col("reach"))
    step = -ln(step_product)
    scale = -ln(scale_product)
    shift = _hash_to_uniform(xxhash64(bits), 0)
    level = floor(col("log_weight") / step + shift)
    keyed_df = pruned_df.withColumn("log_key", ln(scale) - step * (level - shift + 1))

    # Within a sample, the key depends only on (term, level), so it can be hashed in place of that pair.
    min_log_keys = [
        expr(f"min(log_key) FILTER (WHERE sample = {sample})")
        for sample in range(samples)
    ]
    candidates_df = keyed_df.filter(col("log_key") < col("log_horizon"))
    return candidates_df.groupBy(*keys).agg(
        array(*map(F.hash, min_log_keys)).alias("fingerprint")
    )


def add_fingerprints(docs: DataFrame, samples: int = 64, seed: int = 0) -> DataFrame:
    """Add a ``fingerprint`` column based on :func:`extract_weighted_terms`. Identical texts get identical fingerprints.

    Terms are aggregated map-side, in the task that reads their text, so they are never shuffled.

    Null texts and texts with no words get an all-zero fingerprint. Texts are never truncated. Duplicate rows and rows
    with a null id each get a result. An existing ``fingerprint`` column is overwritten and other columns pass through.
    Empty input yields no rows.
    """
    signatures = compute_minhash_signatures(
        extract_weighted_terms(docs), ["doc_id", "text_hash"], samples, seed
    )
    zeros = array_repeat(lit(0), samples)
    return join_annotations(docs, signatures).withColumn(
        "fingerprint", coalesce("fingerprint", zeros)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of positions at which their fingerprints match."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hexadecimal string with eight digits per sample."""

    def to_hex(sample: Column) -> Column:
        return lpad(F.hex(sample.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")

    return lower(array_join(transform(as_column(fingerprint), to_hex), ""))
