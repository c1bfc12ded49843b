"""Sorting, global top-N and top-N per group. Nulls and NaNs compare equal and sort last."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_first,
    desc_nulls_last,
    get,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from tallyframe.columns import Names, any_of, as_names, typed_literal
from tallyframe.functions.missing import is_missing, known
from tallyframe.plans.numbering import number_stored_rows
from tallyframe.plans.sizing import shuffle_partitions

# Spark pads the numbers in file names to five digits, so more files would not sort by name.
MAX_SORTED_FILES = 100_000
BUCKETS_PER_RANK = 4


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and null ordering. A plain column name sorts ascending."""

    column: str
    descending: bool = False
    missing_first: bool = False

    def order(self, df: DataFrame) -> Column:
        ascending = asc_nulls_first if self.missing_first else asc_nulls_last
        descending = desc_nulls_first if self.missing_first else desc_nulls_last
        return (descending if self.descending else ascending)(known(df, self.column))


SortOrder = Sequence[str | SortKey]


def descending(column: str) -> SortKey:
    return SortKey(column, descending=True)


def sort_values(df: DataFrame, order: SortOrder) -> DataFrame:
    return df.orderBy(*_sort_orders(df, order))


def sort_for_files(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort so that reading the output files in file name order preserves the row order."""
    sort_exprs = _sort_orders(df, order)
    if shuffle_partitions(df.sparkSession) <= MAX_SORTED_FILES:
        return df.orderBy(*sort_exprs)
    return df.repartitionByRange(MAX_SORTED_FILES, *sort_exprs).sortWithinPartitions(
        *sort_exprs
    )


def number_sorted_files(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to rows read from sorted Parquet files, without sorting again."""
    with_metadata = df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    return number_stored_rows(with_metadata, "_file", "_row", output_col).select(
        output_col, *df.columns
    )


def top_n_rows(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `n` rows, ranked from 1. Each task emits only its local top `n`."""
    sort_exprs = _sort_orders(df, order)
    return (
        df.orderBy(*sort_exprs)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*sort_exprs)))
    )


def top_per_group(
    df: DataFrame, by: Names, order: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Spark applies a small limit before the shuffle, so a hot group sends at most `n` rows per task.
    Above Spark's window group limit threshold, a salted first pass has the same effect.
    """
    by = as_names(by)
    sort_exprs = _sort_orders(df, order)
    spark = df.sparkSession

    def rank_and_limit(rows: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted = df.withColumn(
            "_salt", spark_partition_id() % shuffle_partitions(spark)
        )
        df = rank_and_limit(salted, *by, "_salt").drop("_salt")
    return rank_and_limit(df, *by)


def top_n_distinct_rows(
    df: DataFrame, orders: Mapping[str, SortOrder], n: int
) -> DataFrame:
    """Return the top `n` distinct rows for each named sort order, with `list_name` and `place`.

    Rows with a missing value in an order's first key are excluded from that list.
    """
    candidates = top_n_candidates(
        df, [order[0] for order in orders.values()], n
    ).distinct()
    rankings = [
        top_n_rows(candidates, order, n)
        .filter(~is_missing(df, _as_sort_key(order[0]).column))
        .select(lit(name).alias("list_name"), "place", *df.columns)
        for name, order in orders.items()
    ]
    return reduce(DataFrame.union, rankings)


def top_n_candidates(df: DataFrame, keys: SortOrder, n: int) -> DataFrame:
    """Prefilter to the rows, usually few, that may be in the distinct top `n` by any of `keys`.

    This avoids shuffling the whole table just to deduplicate it. Rows are hashed into buckets, and
    each bucket is aggregated to its best value. Duplicates share a bucket, so at least `n` distinct
    rows match or beat the `n`-th best bucket value, and no worse row can be in the top `n`.
    """
    keys = [_as_sort_key(key) for key in keys]
    if any(key.missing_first for key in keys):
        return df
    bucket_aggs, bound_exprs = [], []
    for index, key in enumerate(keys):
        best = (F.max if key.descending else F.min)(known(df, key.column))
        bucket_aggs.append(best.alias(f"_best_{index}"))
        bucket_values = sort_array(
            collect_list(f"_best_{index}"), asc=not key.descending
        )
        bound_exprs.append(get(bucket_values, n - 1))
    bucket = pmod(xxhash64(*df.columns), lit(BUCKETS_PER_RANK * n))
    bounds = df.groupBy(bucket).agg(*bucket_aggs).agg(*bound_exprs).first()
    if any(bound is None for bound in bounds):
        return df

    def is_within_bound(key: SortKey, bound: Any) -> Column:
        bound = typed_literal(bound, df.schema[key.column].dataType)
        value = known(df, key.column)
        return value >= bound if key.descending else value <= bound

    return df.filter(any_of(map(is_within_bound, keys, bounds)))


def _as_sort_key(key: str | SortKey) -> SortKey:
    return SortKey(key) if isinstance(key, str) else key


def _sort_orders(df: DataFrame, order: SortOrder) -> list[Column]:
    return [_as_sort_key(key).order(df) for key in order]
