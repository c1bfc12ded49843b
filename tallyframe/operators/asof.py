"""As-of joins on the nearest timestamp.

To avoid generating row pairs, both tables are unioned and sorted by time within each key. Each
left row then takes the last preceding or the first following right row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from tallyframe.columns import Names, alias_columns, as_names, resolve_option, not_null
from tallyframe.plans import folds
from tallyframe.plans.ordered import order_groups

# Sort position of a right row relative to left rows with the same timestamp, which have side 0.
_AHEAD, _BEHIND = -1, 1


@dataclass(frozen=True)
class Match:
    """Options for a `backward`, `forward` or `nearest` match. Ties in distance pick the earlier row.

    If `allow_exact` is false, rows with exactly the same timestamp are skipped.
    """

    direction: str = "backward"
    allow_exact: bool = True
    tolerance: timedelta | None = None


def asof_join(
    left: DataFrame,
    right: DataFrame,
    /,
    *,
    left_order: Names,
    right_order: Names,
    by: Names = (),
    drop_copies: bool = False,
    **into: Match,
) -> DataFrame:
    """Add one struct column to `left` per named match, holding the matching right row or null.

    Each order is a time column followed by tiebreaker columns. Among right rows with the same
    timestamp, a backward match picks the last and a forward match the first. Null keys and
    timestamps never match. See `order_groups` for `drop_copies`.
    """
    by = as_names(by)
    left_order, right_order = as_names(left_order), as_names(right_order)
    left_time = left_order[0]
    right_time = right_order[0]
    left_tiebreakers = {f"_left_{name}": col(name) for name in left_order[1:]}
    right_tiebreakers = {f"_match_{name}": col(name) for name in right_order[1:]}
    # Put the order columns first so that struct comparison matches the row order.
    value_cols = [name for name in right.columns if name not in (*by, *right_order)]
    builder = _AsofAggregateBuilder(right_time)
    matches = {name: builder.find(match) for name, match in into.items()}

    candidates_df = right.filter(not_null(*by, right_time)).select(
        *by,
        col(right_time).alias("_time"),
        explode(lit(sorted(builder.sides))).alias("_side"),
        *alias_columns(right_tiebreakers),
        struct(*right_order, *value_cols).alias("_match"),
    )
    tagged_left_df = left.withColumns(
        {"_time": col(left_time), "_side": lit(0), **left_tiebreakers}
    )
    combined = tagged_left_df.unionByName(candidates_df, allowMissingColumns=True)
    combined = order_groups(
        combined,
        ["_time", "_side", *left_tiebreakers, *right_tiebreakers],
        by,
        drop_copies=drop_copies,
    )
    scanned_df = combined.scan(
        running=builder.backward, remaining=builder.forward
    ).frame
    return (
        scanned_df.filter(col("_side") == 0)
        .withColumns(matches)
        .select(*left.columns, *matches)
    )


class _AsofAggregateBuilder:
    """Collects the aggregates and the right-row sort positions that the matches require."""

    def __init__(self, right_time: str):
        self.right_time = right_time
        self.backward: dict[str, folds.Fold] = {}
        self.forward: dict[str, folds.Fold] = {}
        self.sides: set[int] = set()

    def find(self, match: Match) -> Column:
        backward_flags = {
            "backward": [True],
            "forward": [False],
            "nearest": [True, False],
        }
        best_match, *alternatives = (
            self._neighbour(backward, match.allow_exact)
            for backward in resolve_option(backward_flags, match.direction, "direction")
        )
        for candidate in alternatives:
            is_closer = best_match.isNull() | (
                self._distance(candidate) < self._distance(best_match)
            )
            best_match = when(is_closer, candidate).otherwise(best_match)
        if match.tolerance is None:
            return when(col("_time").isNotNull(), best_match)
        return when(self._distance(best_match) <= lit(match.tolerance), best_match)

    def _neighbour(self, backward: bool, allow_exact: bool) -> Column:
        side = _AHEAD if backward == allow_exact else _BEHIND
        self.sides.add(side)
        row = when(col("_side") == side, col("_match"))
        name = (
            f"_{'last' if backward else 'next'}_{'exact' if allow_exact else 'strict'}"
        )
        if backward:
            self.backward[name] = folds.highest(row)
        else:
            self.forward[name] = folds.lowest(row)
        return col(name)

    def _distance(self, row: Column) -> Column:
        return F.abs(row[self.right_time] - col("_time"))
