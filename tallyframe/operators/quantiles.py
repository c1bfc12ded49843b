"""Exact and approximate quantiles.

Spark's exact `percentile` collects all of a group's values in one task's memory. This module
instead counts each distinct value, computes cumulative counts over the sorted values slice by
slice, and derives each quantile from the one or two values that cover its position.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from tallyframe.columns import (
    ColumnOrName,
    Names,
    alias_columns,
    as_column,
    as_names,
    double_array,
)
from tallyframe.functions.missing import is_missing, known
from tallyframe.functions.numbers import ratio
from tallyframe.functions.statistics import interpolate
from tallyframe.plans import folds
from tallyframe.plans.ordered import OrderedGroups, order_aggregated_groups
from tallyframe.plans.sizing import MAX_SKETCHES, estimated_tasks


def distribution(
    df: DataFrame,
    column: str,
    by: Names = (),
    *,
    dropna: bool = True,
    only_for: Iterable[float] | None = None,
    weight: str | None = None,
) -> OrderedGroups:
    """Build a sorted frequency table of each group's non-missing values.

    Each distinct `_value` has its `_count` and its inclusive cumulative count `_up_to`. Every row
    also has the group's value count `_total`, its `_sum`, and its `_size`, which includes missing
    values when `dropna` is false. `only_for` lists every quantile that will be read; slices of a
    large group that contain none of them are pruned before sorting. `weight` names an optional
    column of frequency weights.
    """
    input_df = df.filter(~is_missing(df, column)) if dropna else df
    grouped = input_df.groupBy(*as_names(by), known(df, column).alias("_value"))
    count = F.sum(weight) if weight else F.count("*")
    return accumulate_counts(grouped.agg(count.alias("_count")), by, only_for)


def accumulate_counts(
    counts_df: DataFrame, by: Names, only_for: Iterable[float] | None = None
) -> OrderedGroups:
    """Build a `distribution` from pre-aggregated data with one `_count` per group and `_value`."""
    value_count = folds.total(
        when(col("_value").isNotNull(), col("_count")).otherwise(0)
    )
    group_totals = {
        "_total": value_count,
        "_sum": folds.total(col("_value").cast("double") * col("_count")),
        "_size": folds.total("_count"),
    }

    def contains_quantile(current_slice: Column, other_slices: Column) -> Column:
        start = coalesce(other_slices["_up_to"], lit(0))
        total = current_slice["_total"] + coalesce(other_slices["_total"], lit(0))
        end = start + current_slice["_total"]
        return exists(
            double_array(only_for),
            lambda p: _quantile_position(p, total).between(start - 1, end),
        )

    slice_filter = None if only_for is None else contains_quantile
    groups = order_aggregated_groups(counts_df, "_value", by)
    return groups.scan(
        running={"_up_to": value_count}, whole=group_totals, keep_slice=slice_filter
    )


def value_at(position: Column) -> Column:
    """Return a distribution row's value if it covers the 0-based `position`, otherwise null."""
    covers_position = (col("_up_to") - col("_count") <= position) & (
        position < col("_up_to")
    )
    return when(covers_position, col("_value"))


def quantile(p: float | Column) -> Column:
    """Aggregate a distribution to its quantile `p`, interpolated at position p(n-1)."""
    lower, upper = _neighbours(p)
    return interpolate(F.max(lower), F.max(upper), F.max(_quantile_position(p)) % 1)


def weighted_mean() -> Column:
    """Aggregate a distribution to its mean."""
    return ratio(F.max("_sum"), F.max("_total"))


def group_size() -> Column:
    """Aggregate a distribution to its source row count."""
    return F.max("_size")


def with_quantiles(
    dist: OrderedGroups, probabilities: Mapping[str, float]
) -> OrderedGroups:
    """Add each group's named quantiles to every row of a distribution."""
    bounds, quantile_exprs = {}, {}
    for name, p in probabilities.items():
        lower_col = f"_below_{name}"
        upper_col = f"_above_{name}"
        bounds[lower_col], bounds[upper_col] = map(folds.highest, _neighbours(p))
        quantile_exprs[name] = interpolate(
            col(lower_col), col(upper_col), _quantile_position(p) % 1
        )
    return dist.scan(whole=bounds).with_columns(quantile_exprs).drop(*bounds)


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Names = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count `n` and the named exact quantiles for each group with non-missing values."""
    aggregates = {
        "n": F.max("_total"),
        **{name: quantile(p) for name, p in probabilities.items()},
    }
    dist = distribution(df, column, by, only_for=probabilities.values(), weight=weight)
    return dist.frame.groupBy(*as_names(by)).agg(*alias_columns(aggregates))


def quantile_rows(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Names = ()
) -> DataFrame:
    """Compute many `quantiles` in long format: one row per group and `p`, with its `quantile`."""
    dist = distribution(df, column, by, only_for=probabilities)
    exploded_df = dist.select("*", explode(double_array(probabilities)).alias("p"))
    neighbours_df = exploded_df.filter(coalesce(*_neighbours(col("p"))).isNotNull())
    return neighbours_df.groupBy(*as_names(by), "p").agg(
        F.max("_total").alias("n"), quantile(col("p")).alias("quantile")
    )


def approximate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Names = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate quantiles in a single pass, without sorting the input.

    Returns the count `n` and an `estimate` per group and `p`. The estimate is an observed value
    whose rank is within `rank_error * n` of the exact quantile's rank.
    """
    by = as_names(by)
    valid_df = df.filter(~is_missing(df, column))
    # The sketch is built for half the allowed error, which leaves room for merging sketches.
    accuracy = math.ceil(2 / rank_error)
    if estimated_tasks(df) > MAX_SKETCHES:
        return _approximate_in_two_levels(
            valid_df, column, probabilities, by, 2 * accuracy
        )
    sketch = percentile_approx(column, double_array(probabilities), accuracy)
    estimates_df = valid_df.groupBy(*by).agg(
        F.count("*").alias("n"), sketch.alias("estimate")
    )
    paired_df = estimates_df.withColumn("p", double_array(probabilities))
    return paired_df.select(*by, "n", inline(arrays_zip("p", "estimate")))


def _approximate_in_two_levels(
    valid_df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: list[str],
    grid_size: int,
) -> DataFrame:
    """Summarise each batch of partitions as evenly spaced quantiles, then merge them by weight."""
    grid = percentile_approx(
        column, double_array((k + 0.5) / grid_size for k in range(grid_size)), grid_size
    )
    batched_df = valid_df.withColumn(
        "_team", floor(spark_partition_id() / MAX_SKETCHES)
    )
    summaries_df = batched_df.groupBy(*by, "_team").agg(
        F.count("*").alias("_n"), grid.alias("_grid")
    )
    points_df = summaries_df.select(*by, "_n", posexplode("_grid").alias("_k", "_x"))
    start, stop = (floor(col("_n") * (col("_k") + k) / grid_size) for k in (0, 1))
    points_df = points_df.withColumn("_n", stop - start).filter(col("_n") > 0)
    dist = distribution(points_df, "_x", by, only_for=probabilities, weight="_n")
    estimate = F.max(value_at(floor(_quantile_position(col("p"))))).alias("estimate")
    grouped = dist.select("*", explode(double_array(probabilities)).alias("p")).groupBy(
        *by, "p"
    )
    return grouped.agg(F.max("_total").alias("n"), estimate).select(
        *by, "n", "p", "estimate"
    )


def _quantile_position(p: float | Column, total: ColumnOrName = "_total") -> Column:
    if not isinstance(p, Column) and not 0 <= p <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1; got {p}")
    return (as_column(total) - 1).cast("double") * p


def _neighbours(p: float | Column) -> tuple[Column, Column]:
    position = _quantile_position(p)
    return value_at(floor(position)), value_at(ceil(position))
