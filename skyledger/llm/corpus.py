"""Corpus table readers and the batch, join and sampling utilities shared by the operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.tables import table_path, ensure_min_parallelism

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Word-level processing in a Python task needs about twenty times the batch size in memory.
BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read document ids, texts and any extra columns, repartitioning a small table to use idle cores."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Mapping[str, Any]]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield name-to-column mappings matching ``schema``.

    Batches are limited to ``BATCH_BYTES``, or one row if that is larger, unless the session sets its own limit.
    """
    return _map_batches(df, func, StructType.fromDDL(schema))


def _map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_batch_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, computed per batch by ``func``, overwriting columns of the same name."""
    added_schema = StructType.fromDDL(schema)
    # Spark cannot pass a column to Python if its name contains a dot or is duplicated.
    names = df.columns
    safe_df = df.toDF(
        *(
            n if n.isidentifier() and names.count(n) == 1 else f"column {i}"
            for i, n in enumerate(names)
        )
    )
    passthrough_schema = safe_df.drop(*added_schema.names).schema
    passthrough_columns = passthrough_schema.names

    def add_columns(batches: Batches) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            yield {**{name: batch[name] for name in passthrough_columns}, **func(batch)}

    annotated_df = _map_batches(
        safe_df,
        add_columns,
        StructType([*passthrough_schema.fields, *added_schema.fields]),
    )
    return annotated_df.toDF(*df.drop(*added_schema.names).columns, *added_schema.names)


def text_hash() -> Column:
    """Return the ``text_hash`` column, which distinguishes different texts that share a ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``annotations_df`` to the documents on (doc_id, text_hash), overwriting columns of the same name."""
    added_columns = annotations_df.drop("doc_id", "text_hash").columns
    same_id = col("docs.doc_id").eqNullSafe(col("findings.doc_id"))
    base_df = docs.drop(*added_columns)
    # Hash before the join to avoid shuffling the text column when the caller does not need it.
    hash_col = f"hash_{uuid.uuid4().hex}"
    keyed_df = base_df.withColumn(hash_col, text_hash()).alias("docs")
    joined_df = keyed_df.join(
        annotations_df.alias("findings"),
        same_id & (col(hash_col) == col("findings.text_hash")),
        how,
    )
    return joined_df.select(
        "docs.*", *(f"findings.{name}" for name in added_columns)
    ).drop(hash_col)


class _PickledByValue:
    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, so the result is independent of partitioning."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    sample_key = pmod(xxhash64(*keys), lit(2**53)) / 2**53
    return (
        df.where(sample_key < (1.2 * max_rows + 50) / row_count)
        .orderBy(sample_key, *keys)
        .limit(max_rows)
    )
