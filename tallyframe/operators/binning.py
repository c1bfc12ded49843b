"""Bins whose edges come from the data. Each function runs a job and returns plain expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tallyframe.functions.missing import is_finite, known
from tallyframe.operators.quantiles import distribution, quantiles


@dataclass(frozen=True)
class Binning:
    """A column and its evenly spaced quantiles, from the minimum to the maximum."""

    value: Column
    edges: Sequence[float]

    def by_width(self, count: int) -> Column:
        """Which of `count` equally wide bins, from 1; each includes its upper edge."""
        low, high = self.edges[0], self.edges[-1]
        scaled = try_divide((self.value.cast("double") - low) * count, lit(high - low))
        number = least(greatest(ceil(scaled), lit(1)), lit(count))
        number = when(self.value > high, count).otherwise(number)
        return when(self.value.isNotNull(), number.cast("int"))

    def by_frequency(self) -> Column:
        """Which of the equally filled bins, from 1. Equal values always share a bin."""
        return _bin_index(self.value, [self.value > edge for edge in self.edges[1:-1]])


def fit_bins(frame: DataFrame, column: str, parts: int = 4) -> Binning:
    """Find the range of a column's finite values, and the quantiles that divide them into `parts`.

    Infinities fall in the outermost bins.
    """
    wanted = {f"edge_{part}": part / parts for part in range(parts + 1)}
    edges = (
        quantiles(frame.filter(is_finite(column)), column, wanted)
        .select(*wanted)
        .first()
    )
    return Binning(known(frame, column), [edge or 0.0 for edge in edges])


def fit_rank_scores(
    frame: DataFrame, columns: Sequence[str], levels: int
) -> dict[str, Column]:
    """For each column a score from 1 to `levels`: `levels` times rank over n, rounded up.

    Tied values share the mean of their places. Only the lowest value of each score is looked up,
    so the rows themselves are never sorted.
    """
    values = distribution(
        frame.unpivot([], list(columns), "name", "x"), "x", "name"
    ).frame
    twice_rank = 2 * col("_up_to") - col("_count") + 1
    starts = [
        F.min(when(twice_rank * levels > col("_total") * 2 * level, col("_value")))
        for level in range(1, levels)
    ]
    found = dict(values.groupBy("name").agg(array_compact(array(*starts))).collect())
    scores = {}
    for name in columns:
        value = known(frame, name)
        scores[name] = _bin_index(
            value, [value >= start for start in found.get(name, [])]
        )
    return scores


def _bin_index(value: Column, thresholds: list[Column]) -> Column:
    return when(
        value.isNotNull(), sum((passed.cast("int") for passed in thresholds), lit(1))
    )
