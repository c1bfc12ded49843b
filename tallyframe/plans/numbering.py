"""Consecutive row numbers for data already stored in sorted files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyframe.columns import Names, as_names
from tallyframe.plans import folds
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordered import order_aggregated_groups


def number_stored_rows(
    df: DataFrame, block_keys: Names, index_col: str, name: str
) -> DataFrame:
    """Number rows from 1 by `block_keys`, then by `index_col`, which has no gaps within a block.

    Only the per-block row counts are sorted and accumulated; the rows themselves are not sorted.
    """
    block_keys = as_names(block_keys)
    block_sizes = df.groupBy(*block_keys).agg(
        count("*").alias("_rows"), F.min(index_col).alias("_first")
    )
    cumulative_sizes = order_aggregated_groups(block_sizes, block_keys).scan(
        running={"_end": folds.total("_rows")}
    )
    offset = col("_end") - col("_rows") - col("_first") + 1
    with_offsets = lookup_join(
        df, cumulative_sizes.select(*block_keys, offset.alias("_offset")), block_keys
    )
    return with_offsets.withColumn(name, col(index_col) + col("_offset")).drop(
        "_offset"
    )
