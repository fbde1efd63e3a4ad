"""Least-squares models of temperature over time: per-station trends and month effects shared by all stations."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    datediff,
    first,
    hypot,
    lit,
    map_from_entries,
    month,
    sin,
    size,
    sqrt,
    struct,
    substring,
    try_divide,
    year,
)

from skyledger.operators.averages import mean_temperatures

DAYS_PER_YEAR = 365.25


def fit_seasonal_trend(
    readings: DataFrame, origin: datetime.date, min_days: int = 12
) -> DataFrame:
    """Fit level + trend × t + an annual harmonic to each station's daily means, with t in years since ``origin``.

    A station needs ``min_days`` days in at least three calendar months and two years. The fit uses Gram-Schmidt
    orthogonalisation implemented as per-station window sums, so it shuffles the daily means once and stays numerically
    stable when a short record makes the trend and the harmonic nearly collinear.
    """
    years = datediff("day", lit(origin)) / DAYS_PER_YEAR
    terms = {
        "level": lit(1.0),
        "trend": years,
        "cos": cos(2 * math.pi * years),
        "sin": sin(2 * math.pi * years),
    }

    def dot(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b)).over(Window.partitionBy("station"))

    daily, projection_cols = (
        mean_temperatures(readings, "station", "day").withColumns(terms),
        [],
    )
    for index, term in enumerate(terms):
        remaining_cols = [*terms, "dry"][index + 1 :]
        projections = {
            f"{term}_in_{name}": try_divide(dot(term, name), dot(term, term))
            for name in remaining_cols
        }
        residuals = {
            name: col(name) - col(coef) * col(term)
            for name, coef in zip(remaining_cols, projections)
        }
        daily = daily.withColumns(projections).withColumns(residuals)
        projection_cols += projections

    fits = daily.groupBy("station").agg(
        count("*").cast("int").alias("days"),
        size(collect_set(month("day"))).alias("calendar_months"),
        (year(F.max("day")) > year(F.min("day"))).alias("spans_years"),
        sqrt(avg(col("dry") * col("dry"))).alias("rmse"),
        *(first(coef).alias(coef) for coef in projection_cols),
    )
    coefficients = {}
    for term in reversed(terms):
        solved_sum = sum(
            col(f"{term}_in_{name}") * value for name, value in coefficients.items()
        )
        coefficients[term] = col(f"{term}_in_dry") - solved_sum
    return fits.where(
        (col("days") >= min_days) & (col("calendar_months") >= 3) & col("spans_years")
    ).select(
        "station",
        "days",
        coefficients["level"].alias("level"),
        coefficients["trend"].alias("trend"),
        hypot(coefficients["cos"], coefficients["sin"]).alias("amplitude"),
        "rmse",
    )


def _partial_normal_equations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield partial sums of each calendar month's normal equations for each batch of station records."""
    for batch in batches:
        for calendar_month, records in batch.groupby("calendar_month"):
            means = pd.DataFrame(records["means"].tolist())
            observed = means.notna().astype(float)
            matrix = (
                np.diag(observed.sum())
                - observed.div(observed.sum(axis=1), axis=0).T @ observed
            )
            entries = (
                matrix.stack()
                .rename_axis(["month", "other"])
                .reset_index(name="weight")
            )
            on_diagonal = entries["month"] == entries["other"]
            yield entries.assign(
                calendar_month=calendar_month,
                departure=entries["month"]
                .map(means.sub(means.mean(axis=1), axis=0).sum())
                .where(on_diagonal, 0.0),
                stations=entries["month"].map(means.count()).where(on_diagonal, 0),
            )


def _solve_normal_equations(entries: pd.DataFrame) -> pd.DataFrame:
    matrix = entries.pivot(index="month", columns="other", values="weight").fillna(0.0)
    months = entries.groupby("month")[["departure", "stations"]].sum()
    effects = np.linalg.solve(
        matrix.to_numpy() + np.eye(len(months)), months["departure"].to_numpy()
    )
    return pd.DataFrame(
        {
            "month": months.index,
            "stations": months["stations"].to_numpy(),
            "effect": effects,
        }
    )


def station_month_effects(readings: DataFrame) -> DataFrame:
    """Estimate month effects shared by all stations, controlling for a baseline per station and calendar month.

    Minimises the squared residuals plus a ridge penalty on the effects. For given effects each baseline is a simple
    mean, so the baselines can be eliminated, leaving a linear system per calendar month with one unknown per year.
    Tasks sum its coefficients over the stations, and it is solved directly rather than iteratively.
    """
    records = (
        mean_temperatures(readings, "station", "month")
        .groupBy("station", substring("month", 6, 2).alias("calendar_month"))
        .agg(map_from_entries(collect_list(struct("month", "dry"))).alias("means"))
        .drop("station")
    )
    entry_schema = "calendar_month string, month string, other string, weight double, departure double, stations bigint"
    return (
        records.mapInPandas(_partial_normal_equations, entry_schema)
        .groupBy("calendar_month", "month", "other")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "departure", "stations")))
        .groupBy("calendar_month")
        .applyInPandas(
            _solve_normal_equations, "month string, stations bigint, effect double"
        )
    )
