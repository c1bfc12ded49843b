"""Chainable transforms for filtering rows and deriving, renaming, parsing or recoding columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trim, when

from tallyframe.columns import ColumnOrName, all_of, as_column, resolve_option, record
from tallyframe.plans.joins import balanced_join


def filter_rows(frame: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows that meet all conditions, given as Columns or SQL strings. Null counts as false."""
    return frame.filter(
        all_of(F.expr(c) if isinstance(c, str) else c for c in conditions)
    )


def between(
    value: ColumnOrName, low: Any, high: Any, inclusive: str = "both"
) -> Column:
    """Build a range predicate that includes `both`, `neither`, or the `left` or `right` bound."""
    value = as_column(value)
    predicates = {
        "both": lambda: (value >= low) & (value <= high),
        "neither": lambda: (value > low) & (value < high),
        "left": lambda: (value >= low) & (value < high),
        "right": lambda: (value > low) & (value <= high),
    }
    return resolve_option(predicates, inclusive, "inclusive")()


def derive(frame: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns in the given order, so later ones can reference earlier ones."""
    for name, expr in columns.items():
        frame = frame.withColumn(name, expr)
    return frame


def rename(frame: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `withColumnsRenamed`, raise if a source column does not exist."""
    if missing_cols := [name for name in names if name not in frame.columns]:
        raise ValueError(f"No such columns: {', '.join(missing_cols)}")
    return frame.toDF(*(names.get(name, name) for name in frame.columns))


def coerce(
    frame: DataFrame, column: str, parse: Callable[[Column], Column], into: str
) -> DataFrame:
    """Trim and parse a free-text column without failing on invalid values.

    `parse` must return null for unparseable text. `<into>_state` is set to `ok`, `blank` or `bad`.
    """
    text = trim(column)
    state = when(col(into).isNotNull(), "ok").when(text != "", "bad").otherwise("blank")
    return frame.withColumn(into, parse(text)).withColumn(f"{into}_state", state)


def count_coercion_failures(*columns: str) -> list[Column]:
    """Return aggregates for `agg` or `observe` that count `coerce` failures per output column."""
    return [
        count_if(col(f"{name}_state") == "bad").alias(f"{name}_failed")
        for name in columns
    ]


def map_with_lookup(
    frame: DataFrame, column: str, lookup_df: DataFrame, into: str, default: Any = None
) -> DataFrame:
    """Map a column through `lookup_df`, which has two columns: a unique key, then its value.

    Unmatched keys map to `default`, matched keys map to their value even if it is null, and null
    keys stay null.
    """
    key_col, value_col = lookup_df.columns
    entries_df = lookup_df.select(
        col(key_col).alias("_key"), record(value=value_col).alias("_entry")
    )
    mapped_value = when(col("_key").isNotNull(), col("_entry.value"))
    mapped_value = mapped_value.when(col(column).isNotNull(), default)
    joined_df = balanced_join(frame, entries_df, {column: "_key"})
    return joined_df.withColumn(into, mapped_value).drop("_key", "_entry")
