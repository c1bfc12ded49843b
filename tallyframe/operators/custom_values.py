"""User-defined column transformations and group aggregations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pandas_udf, sqrt, when
from pyspark.sql.types import DataType

from tallyframe.columns import Names, alias_columns, as_names
from tallyframe.functions.missing import is_missing
from tallyframe.functions.numbers import ratio
from tallyframe.operators import quantiles
from tallyframe.plans.joins import join_on_keys, lookup_join
from tallyframe.plans.passes import Points
from tallyframe.plans.staging import stage

Position = int | Column


def apply_to_column(
    df: DataFrame,
    column: str,
    func: Callable[[pd.Series], pd.Series | pd.DataFrame],
    result_type: DataType | str,
    into: str,
) -> DataFrame:
    """Apply `func` to a column as a pandas UDF. For a struct type, it must return a DataFrame."""
    return df.withColumn(
        into, pandas_udf(lambda batch: func(batch), result_type)(column)
    )


def aggregate_with(
    df: DataFrame,
    column: str,
    by: Names,
    /,
    **agg_funcs: Callable[[Values], Column | float],
) -> DataFrame:
    """Compute each group's non-missing count `n` and each named function of its `Values`.

    Each function is called once to build an expression for all groups. This takes one pass over
    the value counts, plus one per `Values.map`, regardless of the number or size of groups.
    """
    views: list[Values] = []
    values = Values(col("_value"), views)
    result_exprs = {
        name: lit(func(values)).cast("double") for name, func in agg_funcs.items()
    }

    non_missing_df = df.where(~is_missing(df, column))
    points = Points.of(
        non_missing_df.withColumn("_value", col(column).cast("double")), by, "_value"
    )
    stats_df = values.measured(points.table, points.keys)
    for view in views[1:]:
        stats_df = stage(stats_df)
        joined_df = lookup_join(points.table, stats_df, points.keys, null_safe=True)
        grouped = joined_df.groupBy(*points.keys, view.value.alias("_value"))
        view_stats_df = view.measured(
            grouped.agg(F.sum("_count").alias("_count")), points.keys
        )
        stats_df = join_on_keys(stats_df, view_stats_df.drop("n"), points.keys)
    return stats_df.select(*as_names(by), "n", *alias_columns(result_exprs))


class Values:
    """A distributed view of a group's values in ascending order. The values are never collected.

    Every statistic is a Spark expression that supports arithmetic. Positions are zero-based, count
    from the end if negative, and may be computed from `size`.
    """

    def __init__(self, value: Column, views: list[Values]):
        self.value = value
        self._views = views
        self._number = len(views)
        self._measures: dict[str, Column] = {}
        views.append(self)

    @property
    def size(self) -> Column:
        return col("n")

    def __getitem__(self, place: Position) -> Column:
        """Return the value at the given position, or null if it is out of bounds."""
        return self._measure(F.max(quantiles.value_at(self._from_start(place))))

    def map(self, func: Callable[[Column], Column]) -> Values:
        """Transform the values with `func`, which may use statistics of this or earlier views."""
        return Values(func(self.value).cast("double"), self._views)

    def min(self) -> Column:
        return self[0]

    def max(self) -> Column:
        return self[-1]

    def sum(self, start: Position = 0, stop: Position | None = None) -> Column:
        """Sum the values from position `start` (inclusive) to `stop` (exclusive)."""
        count_in_range = self._used(start, stop)
        return self._measure(
            F.sum(
                when(count_in_range > 0, count_in_range * col("_value")).otherwise(0.0)
            )
        )

    def mean(self, start: Position = 0, stop: Position | None = None) -> Column:
        return ratio(
            self.sum(start, stop), self._measure(F.sum(self._used(start, stop)))
        )

    def std(self, ddof: int = 1) -> Column:
        mean = self.mean()
        return sqrt(
            ratio(self.map(lambda value: (value - mean) ** 2).sum(), self.size - ddof)
        )

    def quantile(self, p: float) -> Column:
        """Return the quantile `p`, interpolated at position p(n-1)."""
        return self._measure(quantiles.quantile(p))

    def median(self) -> Column:
        return self.quantile(0.5)

    def measured(self, counts_df: DataFrame, keys: list[str]) -> DataFrame:
        """Compute `n` and all registered statistics per group from `_value` and `_count`."""
        cumulative_df = quantiles.accumulate_counts(counts_df, keys).frame.withColumn(
            "n", col("_total")
        )
        return cumulative_df.groupBy(*keys).agg(
            F.max("_total").alias("n"), *alias_columns(self._measures)
        )

    def __array_function__(self, func, types, args, kwargs):
        """Dispatch NumPy reductions, such as `np.median(values)`, to the matching methods."""
        if func not in (
            np.min,
            np.max,
            np.sum,
            np.mean,
            np.std,
            np.median,
            np.quantile,
        ):
            return NotImplemented
        defaults = {"ddof": 0} if func is np.std else {}
        return getattr(self, func.__name__)(*args[1:], **{**defaults, **kwargs})

    def __array__(self, dtype=None, copy=None):
        raise TypeError(
            "A group's values stay spread over the cluster; use the methods of Values"
        )

    __iter__ = None

    def _measure(self, aggregate: Column) -> Column:
        name = f"_measure_{self._number}_{len(self._measures)}"
        self._measures[name] = aggregate
        return col(name)

    def _from_start(self, place: Position) -> Column:
        place = lit(place)
        return when(place < 0, place + self.size).otherwise(place)

    def _used(self, start: Position, stop: Position | None) -> Column:
        """Count the occurrences of a value within the position range [start, stop)."""
        stop = self.size if stop is None else self._from_start(stop)
        overlap_start = greatest(col("_up_to") - col("_count"), self._from_start(start))
        return greatest(least(col("_up_to"), stop) - overlap_start, lit(0))
