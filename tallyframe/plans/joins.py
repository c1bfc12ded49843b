"""Equi-joins that handle skewed join keys on the large side."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tallyframe.columns import Names, all_of, as_names
from tallyframe.plans.sizing import (
    SplitRule,
    estimated_rows,
    fits_broadcast,
    group_hash,
)


def join_on_keys(
    left: DataFrame, right: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Run a plain null-safe join on identically named keys, keeping the key columns of `left`."""
    keys = _right_key_aliases(on)
    joined = left.join(
        right.withColumnsRenamed(keys), _join_condition(keys, null_safe=True), how
    )
    return joined.drop(*keys.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run `balanced_join` on keys that have the same names on both sides."""
    keys = _right_key_aliases(on)
    lookup_df = lookup_df.withColumnsRenamed(keys)
    joined = balanced_join(
        df,
        lookup_df,
        keys,
        how,
        null_safe=null_safe,
        sample_from=sample_from,
        partitions=partitions,
    )
    return joined.drop(*keys.values())


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Mapping[str, str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join; `keys` maps left columns to right columns.

    `right` is broadcast if it is small enough. Otherwise the hot keys of `left` are detected by
    sampling and salted, and only the right rows with those keys are replicated. `sample_from` can
    be a cheaper DataFrame with about the same key distribution as `left`. Unless `right` is
    broadcast, `partitions` sets the number of join tasks; see `sizing.required_partitions`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"how must be inner, left, semi or anti; got {how!r}")
    condition = _join_condition(keys, null_safe)
    if fits_broadcast(right):
        return left.join(broadcast(right), condition, how)

    def maybe_repartition(df: DataFrame, *by: str) -> DataFrame:
        return df.repartition(partitions, *by) if partitions else df

    hot_hashes, num_salts = _hot_keys(
        left if sample_from is None else sample_from, list(keys)
    )
    if not hot_hashes:
        return maybe_repartition(left, *keys).join(right, condition, how)

    # Salting by input partition id spreads even exact duplicates and, unlike a random salt, is
    # deterministic across task retries.
    salt = when(group_hash(keys).isin(hot_hashes), spark_partition_id() % num_salts)
    cast_right_keys = [
        col(b).try_cast(left.schema[a].dataType) for a, b in keys.items()
    ]
    max_salt = when(
        group_hash(cast_right_keys).isin(hot_hashes), num_salts - 1
    ).otherwise(0)
    salted = maybe_repartition(
        left.withColumn("_salt", salt.otherwise(0)), *keys, "_salt"
    )
    replicated = right.withColumn("_copy", explode(sequence(lit(0), max_salt)))
    joined = salted.join(replicated, condition & (col("_salt") == col("_copy")), how)
    return joined.drop("_salt", "_copy")


def _hot_keys(df: DataFrame, keys: list[str]) -> tuple[list[int], int]:
    """Return the hashes of the hot keys and the number of salt values the hottest key needs."""
    rule = SplitRule.for_table(df.sparkSession, estimated_rows(df))
    if not rule.may_split:
        return [], 1
    counts = rule.sample(df.select(*keys)).groupBy(group_hash(keys)).count()
    hot_counts = dict(counts.filter(col("count") > rule.sampled_hot_rows).collect())
    return list(hot_counts), math.ceil(
        max(hot_counts.values(), default=1) / rule.sampled_slice_rows
    )


def _right_key_aliases(on: Names) -> dict[str, str]:
    return {name: f"_right_{name}" for name in as_names(on)}


def _join_condition(keys: Mapping[str, str], null_safe: bool) -> Column:
    pairs = [(col(a), col(b)) for a, b in keys.items()]
    return all_of(a.eqNullSafe(b) if null_safe else a == b for a, b in pairs)
