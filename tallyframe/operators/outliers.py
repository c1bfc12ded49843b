"""Outlier removal by iterative sigma clipping."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from tallyframe.columns import Names, as_names
from tallyframe.functions.missing import measured
from tallyframe.plans.passes import CONVERGED, Points, weighted_sum

_RESULT_COLUMNS = ("n", "n_kept", "rounds", "mean", "std", "minimum", "maximum")


def sigma_clip(
    df: DataFrame, column: str, by: Names = (), sigmas: float = 3.0
) -> DataFrame:
    """Remove values more than `sigmas` standard deviations from the mean, until convergence.

    Returns one row per group with the finite value count `n`, the retained count `n_kept`, the
    number of `rounds` that removed values, and the mean, std and range of the retained values.
    Rows with a null key are excluded.
    """
    if sigmas < 1:
        raise ValueError(f"sigmas below 1 could remove every value; got {sigmas}")
    values_df = measured(df, by, column).withColumn("_x", col(column).cast("double"))
    points = Points.of(values_df, by, "_x")
    x = col("_x")
    initial_state = points.summarise(
        n=F.sum("_count"),
        n_kept=lit(0).cast("long"),
        rounds=lit(-1),
        mean=weighted_sum(x) / F.sum("_count"),
        std=lit(math.inf),
        minimum=F.min(x),
        maximum=F.max(x),
        **{CONVERGED: lit(False)},
    )

    is_within_threshold = F.abs(x - col("mean")) <= sigmas * col("std")
    inlier = when(x.between(col("minimum"), col("maximum")) & is_within_threshold, x)
    offset = inlier - col("_centre")
    aggregates = {
        "_n": weighted_sum(inlier.isNotNull().cast("int")),
        "_offsets": weighted_sum(offset),
        "_squares": weighted_sum(offset * offset),
        "_low": F.min(inlier),
        "_high": F.max(inlier),
    }
    final_state = points.settle(
        initial_state.withColumn("_centre", col("mean")),
        aggregates,
        _compute_pass_stats,
    )
    return final_state.select(*as_names(by), *_RESULT_COLUMNS)


def _compute_pass_stats(state: DataFrame) -> DataFrame:
    """Compute statistics for the values retained in a pass, from their sums around `_centre`.

    Removing an extreme outlier can leave the centre far enough from the remaining values to cause
    catastrophic cancellation. The same values are then aggregated again around their own mean.
    """
    n = col("_n")
    low = col("_low")
    high = col("_high")
    mean_offset = col("_offsets") / n
    mean = when(low == high, low).otherwise(col("_centre") + mean_offset)
    sum_sq_dev = col("_squares") - mean_offset * col("_offsets")
    is_precise = (
        (low == high) | (sum_sq_dev * 1e4 >= col("_squares")) | (mean == col("_centre"))
    )
    stats = {
        "n_kept": n,
        "rounds": col("rounds") + (n != col("n_kept")).cast("int"),
        "mean": mean,
        "std": when(low < high, sqrt(F.abs(sum_sq_dev) / (n - 1))).when(n > 1, 0.0),
        "minimum": low,
        "maximum": high,
        CONVERGED: (n == col("n_kept")) | (low == high),
    }
    updates = {
        name: when(is_precise, expr).otherwise(col(name))
        for name, expr in stats.items()
    }
    return state.withColumns({**updates, "_centre": mean})
