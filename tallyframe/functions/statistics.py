"""Aggregate expressions for sample statistics.

All aggregates skip nulls; pass values through `missing.finite` or `missing.known` first. Constant
columns are detected by comparing min and max, because merging partial moments leaves rounding
error where the variance should be exactly 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    count,
    count_distinct,
    covar_samp,
    floor,
    get,
    lit,
    signum,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tallyframe.columns import ColumnOrName, as_column


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no values."""
    return coalesce(F.sum(value), lit(0))


def mean(value: ColumnOrName) -> Column:
    """Return the mean as a double. Integers and decimals are summed exactly before dividing."""
    return try_divide(F.sum(value).cast("double"), count(value))


def is_non_constant(value: ColumnOrName) -> Column:
    return F.min(value) < F.max(value)


def variance(value: ColumnOrName) -> Column:
    """Return the sample variance (divisor n-1): null if n < 2, exactly 0 for constant input."""
    return when(is_non_constant(value), var_samp(value)).when(count(value) > 1, 0.0)


def std(value: ColumnOrName) -> Column:
    return sqrt(variance(value))


def standard_error(value: ColumnOrName) -> Column:
    return sqrt(try_divide(variance(value), count(value)))


def skewness(value: ColumnOrName) -> Column:
    """Return the bias-corrected skewness, or null if n < 3 or the input is constant."""
    n = count(value).cast("double")
    return when(
        (n > 2) & is_non_constant(value),
        F.skewness(value) * sqrt(n * (n - 1)) / (n - 2),
    )


def kurtosis(value: ColumnOrName) -> Column:
    """Return the bias-corrected excess kurtosis, or null if n < 4 or the input is constant."""
    n = count(value).cast("double")
    corrected = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return when((n > 3) & is_non_constant(value), corrected)


def covariance(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the sample covariance over pairwise-complete rows."""
    x, y = _pairwise_complete(x, y)
    return when(is_non_constant(x) & is_non_constant(y), covar_samp(x, y)).when(
        count(x) > 1, 0.0
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over pairwise-complete rows, or null if either column is constant."""
    x, y = _pairwise_complete(x, y)
    r = try_divide(covar_samp(x, y), sqrt(var_samp(x)) * sqrt(var_samp(y)))
    return when(
        is_non_constant(x) & is_non_constant(y),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    """Linearly interpolate from `low` to `high` by `fraction`."""
    low = low.cast("double")
    high = high.cast("double")
    return when((fraction == 0) | (low == high), low).otherwise(
        low + (high - low) * fraction
    )


def sorted_quantile(values: ColumnOrName, p: float) -> Column:
    """Return the quantile of a sorted array without nulls, interpolated at position p(n-1)."""
    position = (array_size(values) - 1) * float(p)
    lower_index = floor(position).cast("int")
    upper_index = ceil(position).cast("int")
    return interpolate(
        get(values, lower_index), get(values, upper_index), position - lower_index
    )


def _pairwise_complete(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x, y = as_column(x), as_column(y)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


AGGREGATES_BY_NAME: dict[str, Callable[[Column], Column]] = {
    "size": lambda value: count("*"),
    "count": count,
    "nunique": count_distinct,
    "sum": total,
    "mean": mean,
    "min": F.min,
    "max": F.max,
    "var": variance,
    "std": std,
    "sem": standard_error,
    "skew": skewness,
    "kurt": kurtosis,
}
