"""Helpers that treat both null and NaN as missing. Spark treats NaN as the largest number."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType

from tallyframe.columns import (
    ColumnOrName,
    Names,
    all_of,
    as_column,
    as_names,
    not_null,
)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nan_to_null(number: ColumnOrName) -> Column:
    number = as_column(number)
    return when(~isnan(number), number)


def known(df: DataFrame, name: str) -> Column:
    """Return the column `name`, replacing NaN with null if it has a floating-point type."""
    return nan_to_null(name) if is_floating(df, name) else col(name)


def is_missing(df: DataFrame, name: str) -> Column:
    """Check for null or NaN. Zero, infinities and empty strings are not considered missing."""
    return known(df, name).isNull()


def is_finite(number: ColumnOrName) -> Column:
    """Build a predicate that excludes null, NaN and infinities and supports Parquet pushdown."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def finite(number: ColumnOrName) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), as_column(number))


def measured(df: DataFrame, by: Names, *numeric_columns: str) -> DataFrame:
    """Filter to rows with non-null `by` keys and finite values in all `numeric_columns`."""
    return df.filter(not_null(*as_names(by)) & all_of(map(is_finite, numeric_columns)))
