"""Deduplication for large tables in which nearly every row is unique.

`distinct` builds a hash table of all rows on both sides of its shuffle, which gains nothing on such
a table. This module shuffles without partial aggregation, and each task sorts a bounded partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.plans.cuts import choose_slice_boundaries
from tallyframe.plans.sizing import (
    SplitRule,
    estimated_rows,
    group_hash,
    required_partitions,
)


@dataclass(frozen=True)
class DuplicateSkew:
    """A table's required `partitions` and the hashes of its heavily duplicated keys (`floods`)."""

    partitions: int
    floods: list[int]

    @classmethod
    def in_table(cls, table: DataFrame, key: str) -> DuplicateSkew:
        """Size a stored table and sample its keys. Sampling affects load balance, not results."""
        rule = SplitRule.for_table(table.sparkSession, estimated_rows(table))
        boundaries = choose_slice_boundaries(table.select(key), [key], [key], rule)
        return cls(
            required_partitions(table),
            sorted({key_hash for key_hash, _ in boundaries.places}),
        )

    def drop(self, df: DataFrame, key: str) -> DataFrame:
        """Drop duplicate rows and partition by `key`, which holds the sampled table's keys."""
        if self.floods:
            # A hot key's duplicates would all go to one task, so deduplicate them map-side first.
            is_hot_key = group_hash([key]).isin(self.floods)
            df = df.filter(~is_hot_key).unionByName(df.filter(is_hot_key).distinct())
        row_number = F.row_number().over(Window.partitionBy(*df.columns).orderBy(key))
        numbered = df.repartition(self.partitions, key).withColumn("_copy", row_number)
        return numbered.filter("_copy = 1").drop("_copy")
