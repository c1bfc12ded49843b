"""Mergeable aggregates, computed as partial results over parts of a group."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, when

from tallyframe.columns import ColumnOrName, Names, as_column, as_names, record


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate.

    `aggregate` reduces values or partial results; `merge` combines two partial results. Nulls are
    ignored, and empty input gives null. If `field` is set, the result is that field of the merged
    struct.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    field: str | None = None

    def finish(self, merged: Column) -> Column:
        return merged[self.field] if self.field else merged

    def of_group(self) -> Column:
        """Return the fold as a regular aggregate expression."""
        return self.finish(self.aggregate(self.value))


def total(value: ColumnOrName) -> Fold:
    return Fold(as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def product(value: ColumnOrName) -> Fold:
    return Fold(as_column(value), F.product, lambda a, b: coalesce(a * b, a, b))


def lowest(value: ColumnOrName) -> Fold:
    return Fold(as_column(value), F.min, least)


def highest(value: ColumnOrName) -> Fold:
    return Fold(as_column(value), F.max, greatest)


def size() -> Fold:
    """Count all rows."""
    return total(lit(1))


def count(value: ColumnOrName) -> Fold:
    """Count non-null values."""
    return total(as_column(value).isNotNull().cast("int"))


def first_non_null(value: ColumnOrName, order_by: Names) -> Fold:
    """Select the first non-null value in the given order."""
    return replace(lowest(_with_order_key(value, order_by)), field="value")


def last_non_null(value: ColumnOrName, order_by: Names) -> Fold:
    """Select the last non-null value in the given order."""
    return replace(highest(_with_order_key(value, order_by)), field="value")


def _with_order_key(value: ColumnOrName, order_by: Names) -> Column:
    value = as_column(value)
    return when(
        value.isNotNull(), record(place=struct(*as_names(order_by)), value=value)
    )
