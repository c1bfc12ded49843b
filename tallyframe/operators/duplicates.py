"""Count, drop and flag duplicates. Aggregating before the shuffle avoids skew from repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tallyframe.columns import Names, as_names, resolve_option
from tallyframe.plans import folds
from tallyframe.plans.ordered import OrderedGroups


def count_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*df.columns).agg(count("*").alias(name))


def drop_duplicates(
    df: DataFrame, subset: Names, order_by: Names, keep: str = "first"
) -> DataFrame:
    """Deduplicate on `subset`, keeping the `first` or `last` duplicate by `order_by`, or `none`.

    Nulls compare equal. Spark's built-in `dropDuplicates` keeps an arbitrary row instead.
    """
    agg_func = resolve_option(
        {"first": min_by, "last": max_by, "none": min_by}, keep, "keep"
    )
    subset = as_names(subset)
    non_key_struct = struct(*(name for name in df.columns if name not in subset))
    aggregated_df = df.groupBy(*subset).agg(
        agg_func(non_key_struct, struct(*as_names(order_by))).alias("_rest"),
        count("*").alias("_rows"),
    )
    deduplicated_df = (
        aggregated_df.filter(col("_rows") == 1) if keep == "none" else aggregated_df
    )
    return deduplicated_df.select(*subset, "_rest.*").select(*df.columns)


def mark_duplicates(groups: OrderedGroups) -> OrderedGroups:
    """Flag the rows that each `keep` option would retain, treating each group as duplicates.

    Adds `group_size`, the sort key of the group's `first` row as a struct, and the flags
    `keep_first`, `keep_last` and `keep_none`.
    """
    sort_key = struct(*groups.order_by)
    aggregates = {
        "group_size": folds.size(),
        "first": folds.lowest(sort_key),
        "_last": folds.highest(sort_key),
    }
    flags = {
        "keep_first": sort_key == col("first"),
        "keep_last": sort_key == col("_last"),
        "keep_none": col("group_size") == 1,
    }
    return groups.scan(whole=aggregates).with_columns(flags).drop("_last")
