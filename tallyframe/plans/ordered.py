"""Skew-aware window operations on ordered groups of any size.

A window partitioned by a key sends each group to one task, and an unpartitioned window sends the
whole table to one task. `order_groups` instead samples the table and range-partitions every hot
group into consecutive slices. Windows then run per slice, and small side tables supply the context
from neighbouring slices. Other groups are not split, and a table without hot groups uses plain
windows. Sampling affects only load balance: any slice boundaries give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from tallyframe.columns import ColumnOrName, Names, alias_columns, as_names, record
from tallyframe.plans.cuts import choose_slice_boundaries
from tallyframe.plans.folds import Fold
from tallyframe.plans.joins import join_on_keys
from tallyframe.plans.sizing import MIN_SPLIT_SUMMARY_ROWS, SplitRule, estimated_rows
from tallyframe.plans.staging import stage, stage_with_count

SLICE = "_slice"

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def order_groups(
    df: DataFrame,
    order_by: Names,
    by: Names = (),
    *,
    drop_copies: bool = False,
    count_copies: str | None = None,
    partitions: int | None = None,
) -> OrderedGroups:
    """Group `df` by `by` and order each group by `order_by`, ascending with nulls first.

    `order_by` should be unique within a group; end it with an id as a tiebreaker. Null keys form
    their own group. The keys are sampled eagerly, so stage `df` first if it is costly to compute.

    `drop_copies` deduplicates rows that tie on `order_by`, which must be exact duplicates. This
    usually needs no extra shuffle. `count_copies` also deduplicates, and names a column for the
    number of occurrences.

    `partitions` sets the number of sort tasks; see `sizing.required_partitions`.
    """
    by, order_by = as_names(by), as_names(order_by)
    rule = SplitRule.for_table(df.sparkSession, estimated_rows(df))
    boundaries = choose_slice_boundaries(df, by, order_by, rule)
    groups = OrderedGroups(
        boundaries.number_slices(df, SLICE), by, order_by, boundaries.hot, partitions
    )

    def maybe_repartition(rows: DataFrame) -> DataFrame:
        return groups.deal(rows) if partitions else rows

    if not (drop_copies or count_copies):
        return groups.with_rows(maybe_repartition(groups.rows))

    if boundaries.has_flood:
        # No boundary can split a heavily duplicated row, so aggregate it before any shuffle.
        rows = maybe_repartition(
            groups.rows.groupBy(*groups.rows.columns).agg(count("*").alias("_copies"))
        )
    else:
        sort_key = struct(*order_by)
        window = groups.window()
        dedup_cols = {
            "_copies": count("*").over(window.rangeBetween(0, 0)),
            "_repeats": lag(sort_key).over(window).eqNullSafe(sort_key),
        }
        rows = (
            maybe_repartition(groups.rows)
            .withColumns(dedup_cols)
            .filter(~col("_repeats"))
            .drop("_repeats")
        )
    rows = (
        rows.withColumnRenamed("_copies", count_copies)
        if count_copies
        else rows.drop("_copies")
    )
    return groups.with_rows(rows)


def order_aggregated_groups(
    summary: DataFrame, order_by: Names, by: Names = ()
) -> OrderedGroups:
    """Like `order_groups`, but stage an aggregation result first so that it is computed once."""
    by, order_by = as_names(by), as_names(order_by)
    summary, row_count = stage_with_count(summary)
    rule = SplitRule.for_table(summary.sparkSession, row_count, MIN_SPLIT_SUMMARY_ROWS)
    boundaries = choose_slice_boundaries(summary, by, order_by, rule)
    return OrderedGroups(
        boundaries.number_slices(summary, SLICE), by, order_by, boundaries.hot
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with group keys and a sort order, as returned by `order_groups`.

    `rows` has the extra column `SLICE`, which increases in sort order within hot groups and is 0
    elsewhere. `hot` is a predicate matching the rows of hot groups, or None if there are none.
    """

    rows: DataFrame
    by: list[str]
    order_by: list[str]
    hot: Column | None
    partitions: int | None = None

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all columns added so far, without `SLICE`."""
        return self.rows.drop(SLICE)

    @property
    def is_sliced(self) -> bool:
        return self.hot is not None

    @property
    def slice_keys(self) -> list[str]:
        """Partition keys that split the rows into slices small enough for one task."""
        return [*self.by, SLICE] if self.is_sliced else self.by

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by slice, using `partitions` if set and Spark's default otherwise."""
        if self.partitions:
            return rows.repartition(self.partitions, *self.slice_keys)
        return rows.repartition(*self.slice_keys)

    def window(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by slice."""
        sort_exprs = [desc(name) if backward else asc(name) for name in self.order_by]
        return Window.partitionBy(*self.slice_keys).orderBy(*sort_exprs)

    def select(self, *columns: ColumnOrName) -> DataFrame:
        return self.rows.select(*columns)

    def with_rows(self, rows: DataFrame) -> OrderedGroups:
        return replace(self, rows=rows)

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedGroups:
        return self.with_rows(self.rows.withColumns(dict(columns)))

    def drop(self, *names: str) -> OrderedGroups:
        return self.with_rows(self.rows.drop(*names))

    def transform(
        self, step: Callable[..., OrderedGroups], /, *args, **kwargs
    ) -> OrderedGroups:
        """Chain a transformation, like `DataFrame.transform`."""
        return step(self, *args, **kwargs)

    def scan(
        self,
        *,
        running: Mapping[str, Fold] | None = None,
        remaining: Mapping[str, Fold] | None = None,
        whole: Mapping[str, Fold] | None = None,
        keep_slice: Callable[[Column, Column], Column] | None = None,
    ) -> OrderedGroups:
        """Add prefix (`running`), suffix (`remaining`) or full-group (`whole`) aggregates.

        All include the current row. Each slice is aggregated separately and merged with the partial
        aggregates of the other slices. That side table has one row per slice of a hot group, and is
        therefore safe to broadcast.

        `keep_slice` is a predicate for pruning slices before the shuffle. It receives two structs:
        the aggregates of the slice itself and those of the surrounding slices.
        """
        scopes = {
            "running": running or {},
            "remaining": remaining or {},
            "whole": whole or {},
        }
        fold_specs = [
            (scope, name, fold)
            for scope in scopes
            for name, fold in scopes[scope].items()
        ]
        windows = {
            "running": self.window().rowsBetween(_FIRST, 0),
            "remaining": self.window(backward=True).rowsBetween(_FIRST, 0),
            "whole": self.window().rowsBetween(_FIRST, _LAST),
        }
        local_aggs = {
            name: fold.aggregate(fold.value).over(windows[scope])
            for scope, name, fold in fold_specs
        }
        rows = self.rows.withColumns(local_aggs)
        merged = {name: col(name) for name in local_aggs}
        if self.is_sliced:
            for _, name, fold in fold_specs:
                combined = fold.merge(col("_others")[name], col(name))
                merged[name] = combined.cast(rows.schema[name].dataType)
            slices = self._slice_folds(fold_specs)
            if keep_slice is None:
                rows = join_on_keys(rows, broadcast(slices), self.slice_keys)
            else:
                slices = slices.withColumn(
                    "_keep", keep_slice(col("_own"), col("_others"))
                )
                rows = join_on_keys(self.rows, broadcast(slices), self.slice_keys)
                rows = rows.filter(coalesce("_keep", lit(True))).withColumns(local_aggs)
        results = {name: fold.finish(merged[name]) for _, name, fold in fold_specs}
        return self.with_rows(
            rows.withColumns(results).drop("_own", "_others", "_keep")
        )

    def windowed(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> OrderedGroups:
        """Add window columns that read at most `before` preceding and `after` following rows.

        Each slice is padded with that many overlap rows from its neighbours, dropped afterwards.
        """
        rows = self.rows.withColumn("_borrowed", lit(False))
        for overlap, backward in ((before, False), (after, True)):
            if self.is_sliced and overlap > 0:
                # If the rows are already partitioned by slice, co-partitioning saves a shuffle.
                overlap_rows = self.deal(self._lent_rows(overlap, backward))
                rows = rows.unionByName(overlap_rows.withColumn("_borrowed", lit(True)))
        rows = rows.withColumns(dict(build_columns(self.window())))
        return self.with_rows(rows.filter(~col("_borrowed")).drop("_borrowed"))

    def map_slices(
        self, func: Callable[[pa.Table, np.ndarray], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Call `func` on sorted Arrow tables of complete slices, with each slice's start offset.

        Many small groups share one call, and an unsplit group counts as one slice. Slices grow with
        a very large table, so split them to a bounded size first, or use `stream`.
        """

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _complete_slices(batches):
                slice_starts = np.flatnonzero(table["_opens"].to_numpy())
                yield from func(table.drop_columns("_opens"), slice_starts).to_batches()

        return self.stream(map_batches, schema)

    def stream(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Stream each sorted partition through `func`; `_opens` flags each slice's first row."""
        flagged = self.rows.withColumn("_opens", row_number().over(self.window()) == 1)
        sorted_rows = flagged.sortWithinPartitions(*self.slice_keys, *self.order_by)
        return sorted_rows.mapInArrow(func, schema)

    def _slice_folds(self, fold_specs: list[tuple[str, str, Fold]]) -> DataFrame:
        """Aggregate each slice of a hot group (`_own`) and other slices in scope (`_others`)."""
        partial_aggs = {
            f"_part_{name}": fold.aggregate(fold.value) for _, name, fold in fold_specs
        }
        per_slice = (
            self.rows.filter(self.hot)
            .groupBy(*self.slice_keys)
            .agg(*alias_columns(partial_aggs))
        )
        forward_window = Window.partitionBy(*self.by).orderBy(SLICE)
        backward_window = Window.partitionBy(*self.by).orderBy(desc(SLICE))
        other_aggs = {}
        for scope, name, fold in fold_specs:
            agg_expr = fold.aggregate(col(f"_part_{name}"))
            preceding = agg_expr.over(forward_window.rowsBetween(_FIRST, -1))
            following = agg_expr.over(backward_window.rowsBetween(_FIRST, -1))
            by_scope = {
                "running": preceding,
                "remaining": following,
                "whole": fold.merge(preceding, following),
            }
            other_aggs[name] = by_scope[scope]
        own_aggs = record(**{name: f"_part_{name}" for name in other_aggs}).alias(
            "_own"
        )
        return per_slice.select(
            *self.slice_keys, own_aggs, record(**other_aggs).alias("_others")
        )

    def _lent_rows(self, overlap: int, backward: bool) -> DataFrame:
        """Replicate each slice's trailing rows to the following slices whose windows need them.

        If a slice has fewer than `overlap` rows, the overlap spans several slices. The mapping from
        source to target slices is built from one row per slice, so the data stays distributed.
        """
        rank_from_end = row_number().over(self.window(not backward))
        tail_rows = self.rows.filter(self.hot).withColumn("_from_end", rank_from_end)
        tail_rows = stage(tail_rows.filter(col("_from_end") <= overlap))

        group_window = Window.partitionBy(*self.by)
        ordered_window = group_window.orderBy(desc(SLICE) if backward else SLICE)
        slices = tail_rows.groupBy(*self.slice_keys).agg(count("*").alias("_rows"))
        slices = slices.withColumns(
            {
                "_end": F.sum("_rows").over(ordered_window),
                "_borrower": lead(SLICE).over(ordered_window),
            }
        )
        overlap_window = group_window.orderBy("_end").rangeBetween(1 - overlap, 0)
        source_slices = collect_list(record(number=SLICE, end="_end")).over(
            overlap_window
        )
        slice_mapping = slices.withColumn("_lenders", source_slices).filter(
            col("_borrower").isNotNull()
        )
        slice_mapping = slice_mapping.withColumn("_lender", explode("_lenders")).select(
            *self.by,
            col("_lender.number").alias(SLICE),
            "_borrower",
            (overlap - col("_end") + col("_lender.end")).alias("_wanted"),
        )
        overlap_rows = join_on_keys(tail_rows, slice_mapping, self.slice_keys, "inner")
        overlap_rows = overlap_rows.filter(col("_from_end") <= col("_wanted"))
        return overlap_rows.withColumn(SLICE, col("_borrower")).select(
            self.rows.columns
        )


def _complete_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no slice is split across two tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        slice_starts = np.flatnonzero(batch["_opens"].to_numpy(zero_copy_only=False))
        if len(slice_starts) and (pending or slice_starts[-1] > 0):
            yield pa.Table.from_batches([*pending, batch.slice(0, slice_starts[-1])])
            pending, batch = [], batch.slice(slice_starts[-1])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)
