"""Apply a user-defined pandas DataFrame function to each ordered group.

A function that processes rows sequentially usually depends on only a few earlier rows, called its
context. Given a context function, a group is streamed through in batches of bounded size. If a
mergeable summary of consecutive rows is also provided, the slices of a hot group run in parallel:
their summaries are merged in order to derive the initial context of each slice.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.plans.ordered import SLICE, OrderedGroups

OUTPUT_BATCH_ROWS = 10_000

GroupFunction = Callable[[pd.DataFrame], pd.DataFrame]
ContextFunction = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


@dataclass(frozen=True)
class ContextSummary:
    """Callbacks that summarise how a range of rows updates any context, as a small picklable value.

    `of` summarises consecutive rows, and `merge` combines the summaries of two adjacent ranges.
    `context` returns the context after a range that starts at the first row of its group.
    """

    of: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    context: Callable[[Any], pd.DataFrame]


def apply_to_groups(
    groups: OrderedGroups,
    func: GroupFunction,
    schema: StructType | str,
    context: ContextFunction | None = None,
    summary: ContextSummary | None = None,
) -> DataFrame:
    """Apply `func` to each group's ordered rows and return the combined output.

    `context(rows, result)` returns the few input rows to prepend to the next batch so that `func`
    continues as if it had seen all earlier rows; `func` must then never revise earlier output.
    Without `context`, `func` receives each group in full. Each group runs in a single task unless
    both `context` and `summary` are given.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    columns = groups.frame.columns
    flagged_groups = groups.with_columns({"_is_context": lit(False)})
    if groups.is_sliced and context and summary:
        # Context rows are earlier rows of the group, so they sort to the front of their slice.
        context_df = _build_slice_contexts(groups, summary).withColumn(
            "_is_context", lit(True)
        )
        flagged_groups = flagged_groups.with_rows(
            flagged_groups.rows.unionByName(context_df)
        )
    else:
        flagged_groups = OrderedGroups(
            flagged_groups.rows, groups.by, groups.order_by, None
        )

    def process_slice(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous = None
        for chunk in chunks if context else [pd.concat(chunks)]:
            context_size = int(chunk["_is_context"].sum())
            pdf = chunk[columns].reset_index(drop=True)
            if previous:
                context_pdf = context(*previous)
                context_size = context_size + len(context_pdf)
                pdf = pd.concat([context_pdf, pdf], ignore_index=True)
            result = func(pdf.copy())
            yield (
                result.iloc[len(func(pdf[:context_size].copy())) :]
                if context_size
                else result
            )
            previous = pdf, result

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (out for chunks in _iter_slices(batches) for out in process_slice(chunks)),
            arrow_schema,
        )

    return flagged_groups.stream(process_partition, schema)


def _build_slice_contexts(groups: OrderedGroups, summary: ContextSummary) -> DataFrame:
    """Return the context rows to prepend to each slice of a hot group, tagged with that slice."""
    keys = groups.slice_keys
    columns = groups.frame.columns
    schema = StructType([groups.rows.schema[key] for key in keys]).add(
        "_summary", "binary"
    )
    summary_schema = to_arrow_schema(schema)
    row_schema = to_arrow_schema(groups.rows.schema)

    def summarise_slice(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
        first_chunk = next(chunks)
        remaining_summaries = (summary.of(chunk[columns]) for chunk in chunks)
        merged = reduce(
            summary.merge, remaining_summaries, summary.of(first_chunk[columns])
        )
        return first_chunk[keys][:1].assign(_summary=[pickle.dumps(merged)])

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            map(summarise_slice, _iter_slices(batches)), summary_schema
        )

    def propagate_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for chunks in _iter_slices(batches):
            acc = None
            for chunk in chunks:
                for slice_summary, next_slice in zip(
                    map(pickle.loads, chunk["_summary"]), chunk["_next"]
                ):
                    acc = (
                        slice_summary
                        if acc is None
                        else summary.merge(acc, slice_summary)
                    )
                    yield summary.context(acc).assign(**{SLICE: next_slice})

    summaries_df = groups.with_rows(groups.rows.where(groups.hot)).stream(
        summarise_partition, schema
    )
    next_slice = lead(SLICE).over(Window.partitionBy(*groups.by).orderBy(SLICE))
    linked_df = summaries_df.withColumn("_next", next_slice).where(
        col("_next").isNotNull()
    )
    summary_groups = OrderedGroups(linked_df, groups.by, [SLICE], None)
    return summary_groups.stream(
        lambda batches: _to_record_batches(propagate_contexts(batches), row_schema),
        groups.rows.schema,
    )


def _iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[pd.DataFrame]]:
    """Return one iterator of pandas chunks per slice. No chunk is larger than an input batch."""

    def iter_indexed_chunks() -> Iterator[tuple[int, pd.DataFrame]]:
        slice_index = 0
        for batch in batches:
            is_slice_start = batch["_opens"].to_numpy(zero_copy_only=False)
            # Keep integers with nulls as Python objects; large IDs would lose precision as floats.
            pdf = batch.drop_columns("_opens").to_pandas(integer_object_nulls=True)
            for start, stop in pairwise(
                np.union1d(np.flatnonzero(is_slice_start), [0, len(pdf)])
            ):
                slice_index += int(is_slice_start[start])
                yield slice_index, pdf.iloc[start:stop]

    return (
        map(itemgetter(1), chunks)
        for _, chunks in groupby(iter_indexed_chunks(), itemgetter(0))
    )


def _to_record_batches(
    pdfs: Iterable[pd.DataFrame], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert small pandas DataFrames to Arrow in bulk, which is much faster than one at a time."""
    buffer, row_count = [], 0
    for pdf in filter(len, pdfs):
        buffer.append(pdf)
        row_count += len(pdf)
        if row_count >= OUTPUT_BATCH_ROWS:
            yield pa.RecordBatch.from_pandas(
                pd.concat(buffer), schema, preserve_index=False
            )
            buffer, row_count = [], 0
    if buffer:
        yield pa.RecordBatch.from_pandas(
            pd.concat(buffer), schema, preserve_index=False
        )
