"""Range partitioning of hot groups: choose slice boundaries and assign rows to slices."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    row_number,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyframe.columns import record
from tallyframe.plans.sizing import SplitRule, group_hash
from tallyframe.plans.staging import with_column_evaluated_once
from tallyframe.sources.files import FULL_PRECISION_TIMES


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted lower bounds of slices, stored in `places` as (group hash, boundary JSON) pairs.

    There are at most about `MAX_SLICES` boundaries. `has_flood` is true if rows with identical
    group and sort keys fill more than one slice.
    """

    by: list[str]
    order_by: list[str]
    places: list[tuple[int, str]]
    has_flood: bool = False

    @cached_property
    def hot(self) -> Column | None:
        """A predicate matching rows of split groups, or None if no group is split."""
        hot_hashes = sorted({key_hash for key_hash, _ in self.places})
        return group_hash(self.by).isin(hot_hashes) if hot_hashes else None

    def number_slices(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice id: the number of boundaries at or before the row, or 0 outside hot groups.

        This is a binary search with one projection per level, which keeps it in generated code.
        Boundaries are embedded as literals, so every task and every retry sees the same slices.
        """
        numbered = df.withColumn(name, lit(0))
        if not self.places:
            return numbered
        search_key = record(group=group_hash(self.by), order=struct(*self.order_by))
        numbered = numbered.withColumn("_place", when(self.hot, search_key))
        pivots_schema = ArrayType(numbered.schema["_place"].dataType)
        for level in reversed(range(len(self.places).bit_length())):
            pivots_json = ",".join(
                text for _, text in self.places[2**level - 1 :: 2 ** (level + 1)]
            )
            pivot = get(
                from_json(lit(f"[{pivots_json}]"), pivots_schema, FULL_PRECISION_TIMES),
                name,
            )
            branch_bit = (pivot <= col("_place")).eqNullSafe(True).cast("int")
            numbered = numbered.withColumn(
                name, shiftleft(name, 1).bitwiseOR(branch_bit)
            )
        return with_column_evaluated_once(numbered, name, col(name)).drop("_place")


def choose_slice_boundaries(
    df: DataFrame, by: list[str], order_by: list[str], rule: SplitRule
) -> SliceBoundaries:
    """Sample the keys and pick evenly spaced boundaries from each hot group's sorted sample."""
    if not rule.may_split:
        return SliceBoundaries(by, order_by, [])

    sample = rule.sample(df.select(*by, *order_by)).select(
        group_hash(by).alias("group"), struct(*order_by).alias("order")
    )
    group_window = Window.partitionBy("group")
    numbered = sample.withColumns(
        {
            "index": row_number().over(group_window.orderBy("order")) - 1,
            "sampled": count("*").over(group_window),
        }
    )
    hot_rows = numbered.filter(col("sampled") > rule.sampled_hot_rows)
    # A group's first boundary has a null sort key, so it sorts before all of the group's rows.
    boundary = record(group="group", order=when(col("index") > 0, col("order")))
    boundary_rows = hot_rows.filter(col("index") % rule.sampled_slice_rows == 0)
    candidates = sorted(
        boundary_rows.select(
            "group", "index", to_json(boundary, FULL_PRECISION_TIMES)
        ).collect()
    )
    boundaries = list(
        dict.fromkeys((key_hash, text) for key_hash, _, text in candidates)
    )
    return SliceBoundaries(
        by, order_by, boundaries, has_flood=len(boundaries) < len(candidates)
    )
