"""Locally weighted regression (LOWESS, Cleveland 1979) over all points of a scatter plot."""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, posexplode, when

from tallyframe.charts.trends import scatter_points
from tallyframe.columns import double_array
from tallyframe.functions import statistics
from tallyframe.functions.categories import EvenBins
from tallyframe.functions.numbers import clip, ratio
from tallyframe.operators.inspection import value_ranges
from tallyframe.operators.quantiles import accumulate_counts, value_at
from tallyframe.plans.staging import stage

# Number of histogram bins used to bound each radius before computing it exactly.
BRACKET_BINS = 4096


def loess_trend(
    df: DataFrame, x: str, y: str, span: Fraction = Fraction(2, 3), points: int = 50
) -> DataFrame:
    """Return the `fitted` values of a local linear regression at evenly spaced `x` values.

    Each fit applies tricube weights to the nearest `span` fraction of rows, which lie within its
    `radius`. Weights depend only on x, so rows are pre-aggregated by x.
    """
    xy_df = scatter_points(df, x, y)
    sums = stage(
        xy_df.groupBy("_x").agg(F.count("*").alias("_count"), F.sum("_y").alias("_y"))
    )
    low, high = value_ranges(sums, "_x").get("_x", (0.0, 0.0))
    grid = low + np.arange(points) * (high - low) / (points - 1)
    exploded = _explode_grid(sums, grid)
    exploded = exploded.withColumn(
        "radius", _lookup_by_point(_compute_radii(sums, grid, span))
    )
    offset = col("_x") - col("x")
    weight = when(F.abs(offset) < col("radius"), _tricube(offset / col("radius")))
    grouped = exploded.withColumn("_w", weight).groupBy("point", "x", "radius")
    w, count = col("_w"), col("_count")

    def weighted_mean(term: Column) -> Column:
        return ratio(F.sum(w * term), F.sum(w * count))

    # Compute each fit's centre in a first pass to avoid catastrophic cancellation in the second.
    centres = sorted(
        grouped.agg(coalesce(weighted_mean(count * col("_x")), lit(0.0))).collect()
    )
    centre = _lookup_by_point(row[-1] for row in centres)
    u = col("_x") - centre
    mean_u = weighted_mean(count * u)
    mean_y = weighted_mean(col("_y"))
    slope = ratio(
        weighted_mean(col("_y") * u) - mean_u * mean_y,
        weighted_mean(count * u * u) - mean_u * mean_u,
    )
    fitted = mean_y + slope * (col("x") - centre - mean_u)
    return grouped.agg(
        when(statistics.is_non_constant(when(w > 0, col("_x"))), fitted).alias("fitted")
    )


def _explode_grid(sums: DataFrame, grid: np.ndarray) -> DataFrame:
    return sums.select("*", posexplode(double_array(grid)).alias("point", "x"))


def _lookup_by_point(values: Iterable[float]) -> Column:
    return get(double_array(values), "point")


def _tricube(offset: Column) -> Column:
    base = 1 - F.abs(offset * offset * offset)
    return base * base * base


def _compute_radii(sums: DataFrame, grid: np.ndarray, span: Fraction) -> np.ndarray:
    """Compute the exact radius around each grid point that contains the `span` fraction of rows.

    A histogram of x gives lower and upper bounds on the radius. Clipping distances to these bounds
    does not change the result, and collapses nearly all of them to two values before the shuffle.
    """
    bins = EvenBins.spanning(grid[0], grid[-1], BRACKET_BINS)
    histogram = sums.groupBy(bins.index("_x")).agg(
        F.min("_x"), F.max("_x"), F.sum("_count")
    )
    _, starts, ends, counts = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    if not len(counts):
        return np.zeros(len(grid))
    num_neighbours = math.ceil(int(counts.sum()) * span)

    def find_radius(distances: np.ndarray) -> float:
        order = np.argsort(distances)
        return distances[order][
            np.searchsorted(np.cumsum(counts[order]), num_neighbours)
        ]

    lower = np.array(
        [find_radius(np.maximum(np.maximum(starts - x, x - ends), 0)) for x in grid]
    )
    upper = np.array([find_radius(np.maximum(ends - x, x - starts)) for x in grid])
    if np.array_equal(lower, upper):
        return upper

    distance = clip(
        F.abs(col("_x") - col("x")), _lookup_by_point(lower), _lookup_by_point(upper)
    )
    distance_counts = _explode_grid(sums, grid).groupBy(
        "point", distance.alias("_value")
    )
    distance_counts = distance_counts.agg(F.sum("_count").alias("_count"))
    distances = accumulate_counts(distance_counts, "point").frame
    radii = distances.groupBy("point").agg(F.max(value_at(lit(num_neighbours - 1))))
    return np.array([radius for _, radius in sorted(radii.collect())])
