"""Densify aggregated tables by adding the empty cells that matrices and charts require."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from tallyframe.columns import Names, as_names, record


def complete_levels(
    df: DataFrame, by: Names, column: str, levels: range | Column
) -> DataFrame:
    """Add a row for each level of `column` missing from a group, with nulls in the other columns.

    `levels` is a range or an array expression. `df` must have at most one row per group and level,
    so the size of a group is bounded by the number of levels.
    """
    by = as_names(by)
    if isinstance(levels, range):
        levels = sequence(lit(levels[0]), lit(levels[-1]), lit(levels.step))
    fields = [field for field in df.schema if field.name not in by]
    null_fields = {field.name: lit(None).cast(field.dataType) for field in fields}
    nested_df = df.groupBy(*by).agg(collect_list(struct(*null_fields)).alias("_cells"))
    nested_df = nested_df.withColumn(
        "_absent", array_except(levels, col("_cells").getField(column))
    )
    missing_rows = transform(
        "_absent", lambda level: record(**{**null_fields, column: level})
    )
    return nested_df.select(*by, inline(concat("_cells", missing_rows)))
