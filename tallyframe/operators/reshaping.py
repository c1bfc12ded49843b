"""Reshape DataFrames: pivot, cross-tabulate, unpivot, explode arrays and flatten structs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    first,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StructType

from tallyframe.columns import Names, alias_columns, any_of, as_names, not_null
from tallyframe.functions.missing import known
from tallyframe.functions.numbers import ratio
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.grouping import subtotals
from tallyframe.operators.levels import column_per_level, level_list
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage


class DuplicateCellError(ValueError):
    """Raised when multiple rows map to the same cell in a pivot without aggregation."""


def pivot_table(
    df: DataFrame,
    index: Names,
    columns: str,
    values: str,
    levels: Sequence[Any] | None = None,
    statistic: str | float = "mean",
    fill_value: Any = None,
    margins: bool = False,
) -> DataFrame:
    """Aggregate `values` into one `<values>_<level>` column per level, plus a value count `n`.

    `statistic` can be any supported by `group_aggregate`. If `levels` is omitted, all levels in the
    data are used and `column_per_level` names the columns. Rows with an unlisted level, a null
    index or a missing value are excluded. `margins` adds a `<values>_all` column and a row flagged
    `is_total`, even for empty input. Both are computed from the source rows, not the pivoted cells.
    """
    index = as_names(index)
    pivot_key = known(df, columns)
    is_selected = (
        pivot_key.isNotNull() if levels is None else pivot_key.isin(list(levels))
    )
    valid_df = df.filter(not_null(*index) & is_selected & known(df, values).isNotNull())
    valid_df = valid_df.select(*index, columns, col(values).alias("_value"))
    grouping_sets = [[*index, columns], *([index, [columns], []] if margins else [])]
    long_df = subtotals(
        valid_df,
        grouping_sets[0],
        grouping_sets,
        _cell=("_value", statistic),
        _n=F.count("*"),
    )
    is_margin = col("totalled") % 2 == 1

    def build_cell(condition: Column) -> Column:
        return coalesce(F.max(when(condition, col("_cell"))), lit(fill_value))

    if levels is None:
        long_df = stage(long_df)
        cells = column_per_level(
            long_df, columns, lambda level: build_cell(col(columns) == level)
        )
    else:
        cells = [
            build_cell(col(columns) == level).alias(f"{values}_{level}")
            for level in levels
        ]
    n = F.sum(when(is_margin, 0).otherwise(col("_n"))).alias("n")
    if not margins:
        return long_df.groupBy(*index).agg(*cells, n)
    grouped = long_df.groupBy((col("totalled") > 1).alias("is_total"), *index)
    return grouped.agg(*cells, build_cell(is_margin).alias(f"{values}_all"), n)


def pivot(
    df: DataFrame,
    index: Names,
    columns: str,
    values: str,
    levels: Sequence[str],
    strict: bool = True,
) -> DataFrame:
    """Pivot `values` into one column per level without aggregating. Unlisted levels are excluded.

    Multiple rows for the same cell raise `DuplicateCellError`. If `strict` is false, the output
    row is instead flagged as `refused` and all of its cells are null.
    """
    index = as_names(index)
    filtered_df = df.filter(col(columns).isin(list(levels)))
    if strict and (
        duplicate := _duplicate_cells(filtered_df, [*index, columns]).first()
    ):
        raise DuplicateCellError(f"More than one row for the cell {duplicate.asDict()}")
    level_conditions = {level: col(columns) == level for level in levels}
    has_duplicates = any_of(
        count_if(condition) > 1 for condition in level_conditions.values()
    )
    cells = {
        level: when(
            ~has_duplicates, first(when(condition, col(values)), ignorenulls=True)
        )
        for level, condition in level_conditions.items()
    }
    wide_df = filtered_df.groupBy(*index).agg(
        has_duplicates.alias("refused"), *alias_columns(cells)
    )
    return wide_df.drop("refused") if strict else wide_df


def find_duplicate_cell_rows(df: DataFrame, index: Names, columns: str) -> DataFrame:
    """Return the rows that share a pivot cell, to help diagnose `pivot` failures."""
    cell_keys = [*as_names(index), columns]
    return lookup_join(
        df, stage(_duplicate_cells(df, cell_keys)), cell_keys, "semi", null_safe=True
    )


def crosstab(
    df: DataFrame, rows: str, columns: str, weight: str | None = None
) -> DataFrame:
    """Count every combination of two columns' non-missing values, including unobserved ones.

    Returns the count `n` and its normalised forms `row_share`, `column_share` and `total_share`.
    `weight` names an optional column of frequency weights. The cardinality of `columns` is subject
    to the pivot limit; that of `rows` is unbounded.
    """
    count = F.sum(weight) if weight else F.count("*")
    counts_df = stage(
        df.filter(not_null(rows, columns)).groupBy(rows, columns).agg(count.alias("n"))
    )
    column_totals_df = counts_df.groupBy(columns).agg(F.sum("n").alias("_column"))
    grid_df = complete_levels(counts_df, rows, columns, level_list(counts_df, columns))
    grid_df = grid_df.withColumn("_row", F.sum("n").over(Window.partitionBy(rows)))
    grid_df = grid_df.join(broadcast(column_totals_df), columns)
    n = coalesce("n", lit(0))
    return grid_df.select(
        rows,
        columns,
        n.alias("n"),
        ratio(n, "_row").alias("row_share"),
        ratio(n, "_column").alias("column_share"),
        ratio(n, counts_df.agg(F.sum("n")).scalar()).alias("total_share"),
    )


def melt(
    df: DataFrame,
    ids: Names,
    values: Sequence[str],
    name: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and value column. Missing values are kept as nulls."""
    cleaned_df = df.withColumns({column: known(df, column) for column in values})
    return cleaned_df.unpivot(as_names(ids), list(values), name, value)


def explode(
    df: DataFrame, column: str, into: str, position_col: str = "pos"
) -> DataFrame:
    """Return one row per array element. A null or empty array yields one row at position -1."""
    exploded_df = df.select(
        "*", posexplode_outer(column).alias(position_col, "_element")
    )
    exploded_df = exploded_df.drop(column).withColumnRenamed("_element", into)
    return exploded_df.withColumn(position_col, coalesce(position_col, lit(-1)))


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path."""

    def iter_leaf_columns(
        schema: StructType, parent: Column | None, prefix: str
    ) -> Iterator[Column]:
        for field in schema:
            value = df[field.name] if parent is None else parent[field.name]
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(
                    field.dataType, value, prefix + field.name + separator
                )
            else:
                yield value.alias(prefix + field.name)

    return df.select(*iter_leaf_columns(df.schema, None, ""))


def _duplicate_cells(df: DataFrame, cell_keys: list[str]) -> DataFrame:
    counts_df = df.groupBy(*cell_keys).agg(F.count("*").alias("_rows"))
    return counts_df.filter(col("_rows") > 1).drop("_rows")
