"""Grouped aggregates with analysts' rules for missing keys and values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations, compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    lag,
    lit,
    sqrt,
    when,
)

from tallyframe.columns import Names, alias_columns, as_names, resolve_option, not_null
from tallyframe.functions import statistics
from tallyframe.functions.missing import known
from tallyframe.functions.numbers import ratio
from tallyframe.operators.quantiles import quantiles
from tallyframe.plans import folds
from tallyframe.plans.joins import join_on_keys, lookup_join
from tallyframe.plans.ordered import OrderedGroups
from tallyframe.plans.staging import stage

Aggregate = tuple[str, str | float] | Column


def group_aggregate(
    frame: DataFrame, by: Names, /, *, dropna: bool = True, **named: Aggregate
) -> DataFrame:
    """One row per group, with aggregates named as in `revenue=("fare", "sum")`, or expressions.

    Besides the names in `statistics.BY_NAME`, `median` or a fraction asks for that exact quantile,
    at the cost of one more pass per column. NaN is skipped like null, and a sum of nothing is 0.
    Rows with a missing key are left out, unless `dropna` is false. With no keys the whole table is
    one group.
    """
    by = as_names(by)
    rows = frame.withColumns({name: known(frame, name) for name in by})
    rows = rows.filter(not_null(*by)) if dropna else rows

    plain, fractions = _resolve_aggregates(rows, named)
    result = rows.groupBy(*by).agg(*plain)
    for column, wanted in fractions.items():
        found = quantiles(rows, column, wanted, by).select(*by, *wanted)
        if by:
            result = join_on_keys(result, found, by)
        else:
            result = result.withColumns(
                {name: found.select(name).scalar() for name in wanted}
            )
    return result.select(*by, *named)


def subtotals(
    frame: DataFrame,
    dimensions: Names,
    subsets: Sequence[Sequence[str]] | None = None,
    /,
    **named: Aggregate,
) -> DataFrame:
    """Aggregates, named as in `group_aggregate`, for `subsets` of the dimensions; by default all.

    `totalled` has one bit per dimension, the first as the highest, which is set where that
    dimension is totalled over. It tells such rows from those where the value is null. The grand
    total appears even if there are no rows.
    """
    dimensions = as_names(dimensions)
    if subsets is None:
        subsets = [
            kept
            for n in range(len(dimensions) + 1)
            for kept in combinations(dimensions, n)
        ]
    bits = {name: 1 << place for place, name in enumerate(reversed(dimensions))}
    masks = [
        sum(bit for name, bit in bits.items() if name not in kept) for kept in subsets
    ]
    keys = ["totalled", *dimensions]
    totalled = col("totalled")

    plain, fractions = _resolve_aggregates(frame, named)
    sets = frame.groupingSets([list(kept) for kept in subsets], *dimensions)
    result = sets.agg(grouping_id().cast("int").alias("totalled"), *plain)
    if not all(subsets):
        of_nothing = frame.limit(0).agg(lit(max(masks)).alias("totalled"), *plain)
        result = result.unionByName(
            of_nothing.filter(~frame.exists()), allowMissingColumns=True
        )
    for column, wanted in fractions.items():
        counts = frame.groupBy(*dimensions, col(column).alias("_x")).agg(
            count("*").alias("_n")
        )
        repeated = counts.withColumn("totalled", explode(lit(masks))).withColumns(
            {
                name: when(totalled.bitwiseAND(bit) == 0, col(name))
                for name, bit in bits.items()
            }
        )
        found = quantiles(repeated, "_x", wanted, keys, weight="_n").select(
            *keys, *wanted
        )
        result = join_on_keys(result, found, keys)
    return result.select(*keys, *named)


def mark_first_occurrences(
    frame: DataFrame, column: str, dimensions: Names
) -> tuple[DataFrame, list[str]]:
    """Add a 0/1 column per subset of the dimensions, and name them in the order of `totalled`.

    In each group of a subset, one row per known value of `column` has a 1. The marks therefore add
    up to the group's number of distinct values, and may be summed ahead of `subtotals`. A value's
    rows meet in one task, so reduce `frame` to one row per value and cell first.
    """
    dimensions = as_names(dimensions)
    is_known = known(frame, column).isNotNull()
    # One sort serves every subset that its order starts with.
    rotations = [dimensions[at:] + dimensions[:at] for at in range(len(dimensions))]
    changes, marks = {}, {}
    for totalled, keeps in enumerate(product((True, False), repeat=len(dimensions))):
        kept = list(compress(dimensions, keeps))
        order = tuple(
            next((r for r in rotations if set(r[: len(kept)]) == set(kept)), kept)
        )
        if order not in changes:
            changes[order] = f"_change_{totalled}"
            frame = frame.withColumn(changes[order], _first_change(column, order))
        is_first = is_known & (col(changes[order]) <= len(kept))
        marks[f"_first_{totalled}"] = when(is_first, 1).otherwise(0)
    return frame.withColumns(marks).drop(*changes.values()), list(marks)


def keep_groups(frame: DataFrame, by: Names, condition: Column) -> DataFrame:
    """All rows of the groups that meet an aggregate `condition`. A null key forms no group."""
    by = as_names(by)
    verdicts = frame.filter(not_null(*by)).groupBy(*by).agg(condition.alias("_keep"))
    return lookup_join(frame, stage(verdicts.filter("_keep").select(*by)), by, "semi")


def compare_with_group(
    groups: OrderedGroups, column: str, /, **into: str
) -> OrderedGroups:
    """Put on each row its group's `sum`, `mean` or `std`, or the row's `share` or `z_score`.

    The spread is measured around the mean in a second scan, which needs no second shuffle.
    """
    value = known(groups.rows, column)
    n, total = col("_n"), col("_sum")
    # In the column's own type this difference is exactly 0 for a value that equals the mean.
    deviation = ratio(value * n - total, n)
    varies = col("_low") < col("_high")
    std = when(varies, sqrt(ratio("_squares", n - 1))).when(n > 1, 0.0)
    options = {
        "sum": coalesce(total, lit(0)),
        "mean": ratio(total, n),
        "std": std,
        "share": ratio(value, total),
        "z_score": ratio(deviation, std),
    }
    basics = {
        "_n": folds.count(value),
        "_sum": folds.total(value),
        "_low": folds.lowest(value),
        "_high": folds.highest(value),
    }
    return (
        groups.scan(whole=basics)
        .scan(whole={"_squares": folds.total(deviation**2)})
        .with_columns(
            {name: resolve_option(options, how, name) for name, how in into.items()}
        )
        .drop(*basics, "_squares")
    )


def _first_change(column: str, order: Sequence[str]) -> Column:
    """The first place in `order`, from 1, at which a row differs from its value's previous row.

    It is 0 on the first row of a value of `column`, and null if nothing differs.
    """
    window = Window.partitionBy(column).orderBy(*order)
    differs = (
        ~lag(name).over(window).eqNullSafe(col(name)) for name in (column, *order)
    )
    return coalesce(*(when(changed, place) for place, changed in enumerate(differs)))


def _resolve_aggregates(
    frame: DataFrame, named: Mapping[str, Aggregate]
) -> tuple[list[Column], dict[str, dict[str, float]]]:
    """Part named aggregates into plain expressions, and the quantiles asked of each column."""
    plain = {"_rows": count("*")}
    fractions = defaultdict(dict)
    for name, wanted in named.items():
        match wanted:
            case Column():
                plain[name] = wanted
            case (column, "median"):
                fractions[column][name] = 0.5
            case (column, float(p)):
                fractions[column][name] = p
            case (column, statistic):
                plain[name] = resolve_option(
                    statistics.AGGREGATES_BY_NAME, statistic, name
                )(known(frame, column))
    return alias_columns(plain), fractions
