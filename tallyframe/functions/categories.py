"""Categorical encoding: value mapping, one-hot encoding and binning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, when

from tallyframe.columns import ColumnOrName, as_column, double_array


def replace_values(value: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Replace the values in `mapping`, possibly with null, and leave all others unchanged."""
    return map_values(value, mapping, default=as_column(value))


def map_values(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in `mapping`, using `default` for unmatched ones. Nulls are preserved."""
    value = as_column(value)
    mapped = when(value.isNull(), None)
    for old, new in mapping.items():
        mapped = mapped.when(value == old, new)
    return mapped.otherwise(default)


def indicators(value: ColumnOrName, levels: Sequence[Any], prefix: str) -> list[Column]:
    """One-hot encode into 0/1 columns named `<prefix>_<level>`; None is named `missing`."""
    value = as_column(value)
    names = [f"{prefix}_{'missing' if level is None else level}" for level in levels]
    return [
        value.eqNullSafe(level).cast("int").alias(name)
        for level, name in zip(levels, names)
    ]


def cut(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[Any] | None = None,
    right: bool = True,
) -> Column:
    """Return the label of the interval containing the value, or null if it is out of range.

    Intervals include their upper edge, or their lower one if `right` is false. Without `labels`
    they are numbered from 1.
    """
    intervals = list(pairwise(edges))
    if not intervals or any(low >= high for low, high in intervals):
        raise ValueError("edges must be at least two rising numbers")
    labels = range(1, len(edges)) if labels is None else labels
    if len(labels) != len(intervals):
        raise ValueError(f"{len(edges)} edges need {len(intervals)} labels")
    value = as_column(value)
    binned = when(value <= edges[0] if right else value < edges[0], None)
    for high, label in zip(edges[1:], labels):
        binned = binned.when(value <= high if right else value < high, label)
    return binned


@dataclass(frozen=True)
class Bins:
    """Histogram bins with increasing edges. Each includes its lower edge; the last includes both."""

    edges: Sequence[float]

    @property
    def count(self) -> int:
        return len(self.edges) - 1

    def holds(self, value: ColumnOrName) -> Column:
        return as_column(value).between(self.edges[0], self.edges[-1])

    def index(self, value: ColumnOrName) -> Column:
        """Return the zero-based bin index of an in-range value, or null for null input."""
        return cut(value, [*self.edges[:-1], math.inf], range(self.count), right=False)

    def edge(self, index: ColumnOrName) -> Column:
        """Return the lower edge of a bin, which is also the upper edge of the previous bin."""
        return get(double_array(self.edges), index)


class EvenBins(Bins):
    """Equal-width bins whose index is computed arithmetically, in constant time."""

    @classmethod
    def spanning(cls, low: float, high: float, count: int) -> EvenBins:
        """Create bins from `low` to `high`; equal bounds are padded to a range of width 1."""
        margin = 0.5 if low == high else 0.0
        low, high = float(low) - margin, float(high) + margin
        return cls(
            [*(low + index * (high - low) / count for index in range(count)), high]
        )

    def index(self, value: ColumnOrName) -> Column:
        low, high = self.edges[0], self.edges[-1]
        scaled = ((as_column(value) - low) * self.count) / (high - low)
        return (
            when(scaled >= self.count, self.count - 1)
            .otherwise(floor(scaled))
            .cast("int")
        )
