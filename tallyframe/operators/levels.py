"""Discover a column's distinct levels to build pivot columns, indicators and cross tables."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_list, explode, sort_array
from pyspark.sql.types import ArrayType

from tallyframe.columns import typed_literal
from tallyframe.functions.missing import is_missing
from tallyframe.plans.staging import stage_with_count

# Spark's built-in limit on the number of distinct pivot values.
MAX_LEVELS_SETTING = "spark.sql.pivotMaxValues"


def level_list(df: DataFrame, column: str) -> Column:
    """Return a column's distinct non-missing values or elements as a sorted array expression."""
    return _distinct_levels(df, column).agg(sort_array(collect_list("level"))).scalar()


def column_per_level(
    df: DataFrame, column: str, build_expr: Callable[[Column], Column]
) -> list[Column]:
    """Build one column per level with `build_expr`, in ascending level order.

    Column names include the level's index, since levels may differ only in case or punctuation.
    Use `get_column_levels` to map the columns back to their levels.
    """
    levels_df = _distinct_levels(df, column)
    level_type = levels_df.schema["level"].dataType
    exprs = []
    for index, (level,) in enumerate(sorted(levels_df.collect())):
        name = "_".join([column, str(index), *re.findall(r"\w+", str(level)[:30])])
        label = level if isinstance(level, (str, int)) else str(level)
        exprs.append(
            build_expr(typed_literal(level, level_type)).alias(
                name, metadata={"level": label}
            )
        )
    return exprs


def get_column_levels(wide_df: DataFrame) -> dict[str, Any]:
    """Map each `column_per_level` column to its level. Non-integer levels are given as strings."""
    return {
        f.name: f.metadata["level"] for f in wide_df.schema if "level" in f.metadata
    }


def with_indicators(df: DataFrame, column: str) -> DataFrame:
    """Add a 0/1 indicator column for each level of a scalar or array column."""

    def build_indicator(level: Column) -> Column:
        is_array = isinstance(df.schema[column].dataType, ArrayType)
        has_level = array_contains(column, level) if is_array else col(column) == level
        return has_level.eqNullSafe(True).cast("int")

    return df.select("*", *column_per_level(df, column, build_indicator))


def _distinct_levels(df: DataFrame, column: str) -> DataFrame:
    is_array = isinstance(df.schema[column].dataType, ArrayType)
    values_df = df.select((explode(column) if is_array else col(column)).alias("level"))
    levels_df, count = stage_with_count(
        values_df.filter(~is_missing(values_df, "level")).distinct()
    )
    if count > int(df.sparkSession.conf.get(MAX_LEVELS_SETTING)):
        raise ValueError(
            f"{column} has {count} levels; raise {MAX_LEVELS_SETTING} to allow that"
        )
    return levels_df
