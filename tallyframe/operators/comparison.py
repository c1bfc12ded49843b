"""Comparing two tables cell by cell, and two groups by the values of a measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    when,
)
from pyspark.sql.types import NumericType

from tallyframe.columns import Names, aliased, as_names, record
from tallyframe.functions import statistics
from tallyframe.functions.missing import known, measured
from tallyframe.functions.numbers import ratio
from tallyframe.plans import folds
from tallyframe.plans.ordered import ordered_summary


def differences(
    left: DataFrame, right: DataFrame, on: Names, columns: Sequence[str]
) -> DataFrame:
    """What differs between two tables that are each unique in `on`.

    `difference` is `left_only` or `right_only` for a whole row, or `cell` with its `column_name`.
    The two values are in `left_number` and `right_number`, or in `left_text` and `right_text` for
    other types. Missing equals missing, and a null key matches nothing.
    """
    on = as_names(on)
    blank = {
        "column_name": lit(None).cast("string"),
        "difference": when(col("_right").isNull(), "left_only").otherwise("right_only"),
        **dict.fromkeys(["left_text", "right_text"], lit(None).cast("string")),
        **dict.fromkeys(["left_number", "right_number"], lit(None).cast("double")),
    }

    def packed(frame: DataFrame, side: str) -> DataFrame:
        return frame.select(
            *on, record(**{c: known(frame, c) for c in columns}).alias(side)
        )

    def cell(name: str) -> Column:
        a, b = col("_left")[name], col("_right")[name]
        is_number = isinstance(left.schema[name].dataType, NumericType)
        slot, kind = ("number", "double") if is_number else ("text", "string")
        values = {f"left_{slot}": a.cast(kind), f"right_{slot}": b.cast(kind)}
        found = {**blank, "column_name": lit(name), "difference": lit("cell"), **values}
        return when(~a.eqNullSafe(b), record(**found))

    both = packed(left, "_left").join(packed(right, "_right"), on, "full")
    is_matched = col("_left").isNotNull() & col("_right").isNotNull()
    cells = array_compact(array(*map(cell, columns)))
    return both.select(
        *on, inline(when(is_matched, cells).otherwise(array(record(**blank))))
    )


def compare_groups(
    frame: DataFrame, column: str, is_a: Column, by: Names = ()
) -> DataFrame:
    """Set the finite values of the rows where `is_a` holds against those of all others.

    Per group: both sizes and means, Welch's `std_error` and `welch_t`, the `superiority` of A (the
    share of pairs that it wins, ties counting half) and the Kolmogorov-Smirnov `ks_distance`. All
    follow from running counts along the distinct values, so no pairs are formed.
    """
    by, x = as_names(by), col("_x")
    sides = {"a": is_a.eqNullSafe(True), "b": ~is_a.eqNullSafe(True)}
    values = measured(frame, by, column).groupBy(
        *by, col(column).cast("double").alias("_x")
    )
    counts = values.agg(
        *(count_if(is_in).alias(f"_{side}") for side, is_in in sides.items())
    )
    whole = {f"_n_{side}": folds.total(f"_{side}") for side in sides}
    whole |= {f"_sum_{side}": folds.total(x * col(f"_{side}")) for side in sides}
    running = {f"_up_to_{side}": folds.total(f"_{side}") for side in sides}
    scanned = ordered_summary(counts, "_x", by).scan(running=running, whole=whole).frame

    n = {side: F.max(f"_n_{side}") for side in sides}
    means = {side: ratio(f"_sum_{side}", f"_n_{side}") for side in sides}

    def squared_error(side: str) -> Column:
        count = col(f"_{side}")
        squares = F.sum(count * (x - means[side]) ** 2)
        squares = when(statistics.varies(when(count > 0, x)), squares).otherwise(0.0)
        return when(n[side] > 1, ratio(ratio(squares, n[side] - 1), n[side]))

    error = sqrt(squared_error("a") + squared_error("b"))
    beaten = ratio(col("_up_to_b") - col("_b") / 2, "_n_b")
    results = {
        **{f"n_{side}": n[side] for side in sides},
        **{f"mean_{side}": F.max(means[side]) for side in sides},
        "std_error": error,
        "welch_t": ratio(F.max(means["a"]) - F.max(means["b"]), error),
        "superiority": F.sum(ratio("_a", "_n_a") * beaten),
        "ks_distance": F.max(
            F.abs(ratio("_up_to_a", "_n_a") - ratio("_up_to_b", "_n_b"))
        ),
    }
    return scanned.groupBy(*by).agg(*aliased(results))
