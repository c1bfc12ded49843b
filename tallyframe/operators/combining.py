"""Combine DataFrames: joins, cardinality validation, upserts, unions and set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    least,
    lit,
    when,
)

from tallyframe.columns import Names, alias_columns, as_names, resolve_option, record
from tallyframe.functions import statistics
from tallyframe.functions.missing import known
from tallyframe.plans.joins import balanced_join, lookup_join
from tallyframe.plans.staging import stage

Keys = Names | Mapping[str, str]

# Whether each join type keeps unmatched (left, right) rows.
_PRESERVED_SIDES = {
    "inner": (False, False),
    "left": (True, False),
    "right": (False, True),
    "outer": (True, True),
}


class CardinalityError(ValueError):
    """Raised when a merge has duplicate join keys on a side expected to be unique."""


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_keys_match: bool = True,
    indicator: str | None = None,
    validate: str | None = None,
) -> DataFrame:
    """Perform an `inner`, `left`, `right` or `outer` join. Pass the larger table as `left`.

    `on` names shared join keys, which appear once in the output, or maps left keys to right keys.
    Other overlapping columns get the `suffixes`. `indicator` names a column containing `both`,
    `left_only` or `right_only`. `validate` is the cardinality to check with `validate_cardinality`.

    Spark can neither broadcast nor split a skewed key in a full outer join, so unmatched right
    rows are found with a separate anti join against the distinct left keys.
    """
    keep_left, keep_right = resolve_option(_PRESERVED_SIDES, how, "how")
    join_keys = _key_pairs(on)
    if validate:
        validate_cardinality(left, right, join_keys, validate)

    shared_keys = [
        left_key for left_key, right_key in join_keys.items() if left_key == right_key
    ]
    overlapping_cols = [
        name
        for name in left.columns
        if name in right.columns and name not in shared_keys
    ]
    left_renames = {name: name + suffixes[0] for name in overlapping_cols}
    right_renames = {name: name + suffixes[1] for name in overlapping_cols}
    right_key_aliases = {name: f"_right_{name}" for name in shared_keys}
    right_renames |= right_key_aliases
    left, right = left.withColumnsRenamed(left_renames), right.withColumnsRenamed(
        right_renames
    )
    join_keys = {
        left_renames.get(a, a): right_renames.get(b, b) for a, b in join_keys.items()
    }

    tagged_right_df = right.withColumn("_found", lit("both"))
    join_type = "left" if keep_left else "inner"
    merged_df = balanced_join(
        left, tagged_right_df, join_keys, join_type, null_safe=null_keys_match
    )
    merged_df = merged_df.withColumn("_found", coalesce("_found", lit("left_only")))
    if keep_right:
        left_keys_df = stage(left.select(*join_keys).distinct())
        swapped_keys = {b: a for a, b in join_keys.items()}
        unmatched_df = balanced_join(
            right, left_keys_df, swapped_keys, "anti", null_safe=null_keys_match
        )
        restored_keys = {name: col(alias) for name, alias in right_key_aliases.items()}
        unmatched_df = unmatched_df.withColumns(
            {**restored_keys, "_found": lit("right_only")}
        )
        merged_df = merged_df.unionByName(unmatched_df, allowMissingColumns=True)
    merged_df = merged_df.drop(*right_key_aliases.values())
    return (
        merged_df.withColumnRenamed("_found", indicator)
        if indicator
        else merged_df.drop("_found")
    )


def filter_by_key_presence(
    left: DataFrame, right: DataFrame, on: Keys, present: bool = True
) -> DataFrame:
    """Semi join `left` to `right`, or anti join if `present` is false. Null keys never match."""
    join_keys = _key_pairs(on)
    right_keys_df = right.select(*alias_columns(join_keys)).distinct()
    return lookup_join(
        left, right_keys_df, list(join_keys), "semi" if present else "anti"
    )


def estimate_join_stats(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Compute join statistics from per-key counts without running the join. Null keys match.

    Returns one row with each side's unmatched row count, the `matched_pairs` of an inner join,
    each side's duplicate key count, and the cardinality as `relation`, such as `m:1`.
    """
    join_keys = _key_pairs(on)
    counts_df = _counts_per_side(
        left.select(*join_keys), right.select(*join_keys.values())
    )
    left_count = col("_left")
    right_count = col("_right")
    duplicate_counts = [count_if(count > 1) for count in (left_count, right_count)]
    agg_exprs = {
        "left_only": statistics.total(when(right_count == 0, left_count)),
        "right_only": statistics.total(when(left_count == 0, right_count)),
        "matched_pairs": statistics.total(
            left_count.cast("decimal(18,0)") * right_count.cast("decimal(18,0)")
        ),
        "left_repeated": duplicate_counts[0],
        "right_repeated": duplicate_counts[1],
        "relation": concat_ws(
            ":", *(when(n > 0, "m").otherwise("1") for n in duplicate_counts)
        ),
    }
    return counts_df.agg(*alias_columns(agg_exprs))


def validate_cardinality(
    left: DataFrame, right: DataFrame, on: Keys, expected: str
) -> None:
    """Raise `CardinalityError` if a side marked 1 in `expected` (e.g. `m:1`) has duplicate keys."""
    sides_by_cardinality = {
        "1:1": ["left", "right"],
        "1:m": ["left"],
        "m:1": ["right"],
        "m:m": [],
    }
    unique_sides = resolve_option(sides_by_cardinality, expected, "expected")
    stats = estimate_join_stats(left, right, on).first() if unique_sides else None
    for side in unique_sides:
        if duplicate_count := stats[f"{side}_repeated"]:
            raise CardinalityError(
                f"Expected a {expected} merge but found {stats.relation}: "
                f"{duplicate_count} keys repeat in the {side} table"
            )


def coalesce_tables(
    first: DataFrame, second: DataFrame, on: Names, overwrite: bool = False
) -> DataFrame:
    """Fill missing values in `first` from `second`.

    With `overwrite`, non-missing values in `second` take precedence. Both tables must have the same
    columns and unique, non-null keys. Returns one row per key in either table, with `in_first` and
    `n_patched`, the number of values taken from `second`.
    """
    on = as_names(on)
    value_cols = [name for name in first.columns if name not in on]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *on, record(**{c: known(df, c) for c in value_cols}).alias(name)
        )

    joined_df = pack_values(first, "_first").join(
        pack_values(second, "_second"), on, "full"
    )
    old, new = col("_first"), col("_second")
    should_update = {
        c: new[c].isNotNull() & (old[c].isNull() | overwrite) for c in value_cols
    }
    return joined_df.select(
        *on,
        *alias_columns(
            {c: when(should_update[c], new[c]).otherwise(old[c]) for c in value_cols}
        ),
        sum(flag.cast("int") for flag in should_update.values()).alias("n_patched"),
        old.isNotNull().alias("in_first"),
    )


def union_tables(
    dfs: Mapping[str, DataFrame], label: str, join: str = "outer"
) -> DataFrame:
    """Union named tables by column name, recording each row's source table in `label`.

    `outer` keeps the columns found in any table, and `inner` keeps only those common to all.
    """
    tagged_dfs = [df.select(lit(name).alias(label), "*") for name, df in dfs.items()]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    should_keep = resolve_option({"outer": any, "inner": all}, join, "join")
    return union_df.select(
        *(
            c
            for c in union_df.columns
            if should_keep(c in df.columns for df in tagged_dfs)
        )
    )


def set_operations(
    first: DataFrame, second: DataFrame, operations: Sequence[str] | None = None
) -> DataFrame:
    """Run several set operations in one shuffle, adding `operation` and `copies` to each row.

    Supports `union`, `intersect` and `except`, plus `_all` variants that preserve duplicate
    counts. All six run by default. Comparisons are null-safe.
    """
    left_count = col("_left")
    right_count = col("_right")
    count_exprs = {
        "union_all": left_count + right_count,
        "intersect_all": least(left_count, right_count),
        "except_all": left_count - right_count,
        "union": lit(1),
        "intersect": (left_count > 0) & (right_count > 0),
        "except": (left_count > 0) & (right_count == 0),
    }
    result_structs = [
        record(
            operation=lit(name),
            copies=resolve_option(count_exprs, name, "operation").cast("long"),
        )
        for name in operations or count_exprs
    ]
    counts_df = _counts_per_side(first, second.select(*first.columns))
    exploded_df = counts_df.select(*first.columns, inline(array(*result_structs)))
    return exploded_df.filter(col("copies") > 0).select(
        "operation", *first.columns, "copies"
    )


def _key_pairs(on: Keys) -> dict[str, str]:
    return (
        dict(on) if isinstance(on, Mapping) else {name: name for name in as_names(on)}
    )


def _counts_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in each table, matching columns by position."""
    union_df = left.withColumn("_is_left", lit(True)).union(
        right.select("*", lit(False))
    )
    return union_df.groupBy(*left.columns).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )
