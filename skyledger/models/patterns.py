"""The leading patterns of temperature anomalies, known as empirical orthogonal functions.

The anomalies form a sparse matrix A with a row per location and a column per day. Its rows stay on the executors. Only
a few vectors are exchanged with the driver, and their length is bounded by the number of days.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    inline,
    month,
    struct,
    unix_date,
    when,
)

from skyledger.operators.averages import mean_temperatures
from skyledger.operators.layers import with_valid_coordinates
from skyledger.schema import LOCATION
from skyledger.workspace import materialize

# Minimum variance a pattern must explain, in °F² and as a fraction of the first pattern's. Anything smaller is
# rounding noise.
_LEAST_VARIANCE, _LEAST_RATIO = 1e-6, 1e-13
# An eigenvector has converged when its residual is at most this fraction of its eigenvalue.
_TOLERANCE = 1e-4
_MAX_PASSES = 500


def _build_anomaly_rows(readings: DataFrame) -> DataFrame:
    """Return each location's ``days`` and their ``anomalies`` relative to its mean for the calendar month."""
    daily = with_valid_coordinates(
        mean_temperatures(readings, *LOCATION, "day")
    ).repartition(*LOCATION)
    anomaly = col("dry") - avg("dry").over(Window.partitionBy(*LOCATION, month("day")))
    finite_anomaly = (
        when(F.abs("anomaly") < float("inf"), col("anomaly"))
        .otherwise(0.0)
        .alias("anomaly")
    )
    entries = collect_list(struct(unix_date("day").alias("day"), finite_anomaly))
    rows = (
        daily.withColumn("anomaly", anomaly)
        .groupBy(*LOCATION)
        .agg(entries.alias("entries"))
    )
    return rows.selectExpr(
        *LOCATION, "entries.day AS days", "entries.anomaly AS anomalies"
    )


def _iter_sparse_rows(
    batch: pa.RecordBatch, days: np.ndarray, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_days, anomalies in zip(batch["days"], batch["anomalies"]):
        yield np.searchsorted(
            days, row_days.values.to_numpy()
        ), anomalies.values.to_numpy() / scale


def _multiply_gram_matrix(
    rows: DataFrame, days: np.ndarray, scale: float, block: np.ndarray
) -> np.ndarray:
    """Multiply AᵀA by a block of vectors in one pass, pre-aggregating within each partition."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros_like(block)
        for indices, values in (
            row for batch in batches for row in _iter_sparse_rows(batch, days, scale)
        ):
            partial_sum[indices] += np.outer(values, values @ block[indices])
        nonzero_idx = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_idx, "part": partial_sum.flat[nonzero_idx]}
        )

    partial_sums = rows.select("days", "anomalies").mapInArrow(
        multiply, "cell long, part double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("part")).toArrow()
    product = np.zeros(block.shape)
    product.flat[sums["cell"].to_numpy()] = sums["part"].to_numpy()
    return product


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int
) -> tuple:
    """Compute the ``count`` largest eigenpairs of a positive semi-definite operator by block Lanczos.

    Each iteration extends the basis with the residuals of the leading Ritz vectors, then truncates it to the vectors
    with the largest Ritz values.
    """
    block_size = 5 * count
    basis = products = np.zeros((size, 0))
    block = np.random.default_rng(0).normal(size=(size, block_size))
    for _ in range(_MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, multiply(block)])
        is_full_basis = basis.shape[1] == size
        eigvals, rotation = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][: 6 * block_size]
        rotation = rotation[:, ::-1][:, : 6 * block_size]
        basis = basis @ rotation
        products = products @ rotation
        block = (products - basis * eigvals)[:, :block_size]
        leading_idx = np.flatnonzero(eigvals[:count] > eigvals[0] * _LEAST_RATIO)
        # Projecting from days to locations can amplify a residual by the square root of the ratio of the first
        # eigenvalue to its own.
        max_residuals = (
            np.maximum(
                _TOLERANCE * (eigvals[leading_idx] / eigvals[0]) ** 1.5, _LEAST_RATIO
            )
            * eigvals[0]
        )
        if (
            is_full_basis
            or (np.linalg.norm(block[:, leading_idx], axis=0) <= max_residuals).all()
        ):
            return eigvals[leading_idx], basis[:, leading_idx]
    raise RuntimeError(f"the leading patterns did not settle in {_MAX_PASSES} passes")


def temperature_patterns(readings: DataFrame, count: int = 3) -> DataFrame:
    """Return each location's ``loading`` in the ``count`` leading patterns, and each pattern's ``share`` of variance.

    Only locations with valid coordinates are included. A pattern is a unit eigenvector of A·Aᵀ, with missing daily
    means treated as zero anomalies. Its sign is arbitrary.
    """
    rows = materialize(_build_anomaly_rows(readings))
    schema = "pattern int, lat string, lon string, loading double, share double"
    entries = rows.select(inline(arrays_zip("days", "anomalies")))
    daily_max = (
        entries.groupBy("days")
        .agg(F.max(F.abs("anomalies")).alias("greatest"))
        .toArrow()
    )
    # Scale by the largest absolute anomaly to avoid overflow when squaring.
    days = np.sort(daily_max["days"].to_numpy())
    scale = float(daily_max["greatest"].to_numpy().max(initial=0))
    if not scale:
        return readings.sparkSession.createDataFrame([], schema)
    total_variance = entries.agg(F.sum((col("anomalies") / scale) ** 2)).first()[0]
    eigvals, eigvecs = leading_eigenpairs(
        functools.partial(_multiply_gram_matrix, rows, days, scale), len(days), count
    )
    significant_idx = np.flatnonzero(np.sqrt(eigvals) >= _LEAST_VARIANCE**0.5 / scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array(
                [
                    values @ eigvecs[indices]
                    for indices, values in _iter_sparse_rows(batch, days, scale)
                ]
            )
            for index in significant_idx:
                yield pa.record_batch(
                    {
                        "pattern": np.full(len(batch), index + 1, np.int32),
                        **{name: batch[name] for name in LOCATION},
                        "loading": scores[:, index] / np.sqrt(eigvals[index]),
                        "share": np.full(len(batch), eigvals[index] / total_variance),
                    }
                )

    return rows.mapInArrow(project, schema)
