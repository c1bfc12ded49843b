"""Ranks under each usual tie rule, even where one value fills a large part of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    lag,
    lit,
    row_number,
    when,
)

from tallyframe.columns import Names, as_names, resolve_option, not_null, record
from tallyframe.functions.missing import is_missing, known
from tallyframe.functions.numbers import ratio
from tallyframe.operators.quantiles import distribution
from tallyframe.plans import folds
from tallyframe.plans.joins import join_on_keys, lookup_join
from tallyframe.plans.ordered import (
    SLICE,
    OrderedGroups,
    order_groups,
    order_aggregated_groups,
)
from tallyframe.plans.staging import stage


def rank(
    frame: DataFrame,
    column: str,
    tie_break: Names,
    by: Names = (),
    /,
    *,
    descending: bool = False,
    drop_copies: bool = False,
    **into: str,
) -> DataFrame:
    """Add ranks of `column` within each group, from 1; only numbers can be ranked `descending`.

    Tied values get their lowest place (`min`), their highest (`max`) or the mean (`average`), a
    place each in the order of `tie_break` (`first`), or the number of the value (`dense`). `share`
    is the average rank over the number of ranked rows. Rows with a missing value or a null key
    take no place. `drop_copies` is as in `ordered`.
    """
    by = as_names(by)
    value = known(frame, column)
    value = when(not_null(*by), -value if descending else value)
    keys = {"_value": value, "_ranked": value.isNotNull()}
    order = ["_value", *as_names(tie_break)]
    groups = order_groups(
        frame.withColumns(keys), order, [*by, "_ranked"], drop_copies=drop_copies
    )
    low = col("_places.low")
    high = col("_places.high")
    methods = {
        "min": low,
        "max": high,
        "average": (low + high) / 2,
        "first": col("_places.own"),
        "dense": col("_places.dense"),
        "share": ratio((low + high) / 2, "_places.rows"),
    }
    is_ranked = col("_ranked")
    ranks = {
        name: when(is_ranked, resolve_option(methods, how, name))
        for name, how in into.items()
    }
    return _with_ranks(groups).withColumns(ranks).drop(*keys, "_places", SLICE)


def factorize(frame: DataFrame, column: str, name: str) -> DataFrame:
    """Number the distinct values of a column from 0 in ascending order; a missing one gets -1."""
    present = frame.filter(~is_missing(frame, column))
    values = order_aggregated_groups(present.select(column).distinct(), column)
    codes = stage(values.scan(running={name: folds.size()}).frame)
    return lookup_join(frame, codes, column).withColumn(
        name, coalesce(name, lit(0)) - 1
    )


def rank_table(frame: DataFrame, column: str, name: str) -> DataFrame:
    """Each known value of `column` with its average rank, stored and ready to be looked up."""
    values = distribution(frame, column)
    return stage(values.select(col("_value").alias(column), average_rank().alias(name)))


def average_rank(up_to: str = "_up_to", count: str = "_count") -> Column:
    """On a distribution: the mean of the places, from 1, that a value occupies."""
    return col(up_to) - (col(count) - 1) / 2


def _with_ranks(groups: OrderedGroups) -> DataFrame:
    """Rank each slice on its own, then shift the ranks by what lies outside the slice."""
    by_value = Window.partitionBy(*groups.slice_keys).orderBy("_value")
    whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = groups.rows.withColumn("_own", row_number().over(groups.window()))
    rows = rows.withColumns(
        {
            "_low": F.rank().over(by_value),
            "_high": F.count("*").over(by_value),
            "_dense": dense_rank().over(by_value),
            "_rows": F.count("*").over(whole),
        }
    )
    parts = ("own", "low", "high", "dense", "rows")
    local = {name: col(f"_{name}").cast("long") for name in parts}
    places = local
    if groups.is_sliced:
        surroundings = _slice_rank_offsets(groups.with_rows(rows))
        rows = join_on_keys(rows, broadcast(surroundings), groups.slice_keys)
        outside = ("rows_before", "values_before", "tied_before", "tied_after")
        zeros = dict.fromkeys(outside, lit(0))
        around = coalesce("_around", record(rows=local["rows"], **zeros))
        tied_before = when(local["low"] == 1, around["tied_before"]).otherwise(0)
        tied_after = when(
            local["high"] == local["rows"], around["tied_after"]
        ).otherwise(0)
        places = {
            "own": local["own"] + around["rows_before"],
            "low": local["low"] + around["rows_before"] - tied_before,
            "high": local["high"] + around["rows_before"] + tied_after,
            "dense": local["dense"] + around["values_before"],
            "rows": around["rows"],
        }
    return rows.withColumn("_places", record(**places)).drop(
        *(f"_{n}" for n in local), "_around"
    )


def _slice_rank_offsets(groups: OrderedGroups) -> DataFrame:
    """Per slice of a hot group: the rows and values before it, and the ties across its two ends.

    All of that shows on a ranked slice's first and last row. They are picked by one condition that
    cannot move below the window, so this reads the ranking's own shuffle again and not the table.
    """
    ends = groups.rows.filter(when(groups.hot, col("_own")).isin(lit(1), col("_rows")))
    run = record(value="_value", rows=col("_high") - col("_low") + 1)
    slices = ends.groupBy(*groups.slice_keys).agg(
        F.max("_rows").alias("_rows"),
        F.max("_dense").alias("_values"),
        F.min(run).alias("_opening"),
        F.max(run).alias("_closing"),
    )
    group = Window.partitionBy(*groups.by)
    forward = group.orderBy(SLICE)
    # With the widest window first, the finer ones below need no shuffles of their own.
    slices = slices.withColumn("_all_rows", F.sum("_rows").over(group))

    def tied(own_end: str, their_end: str, order: Column) -> Column:
        same_value = Window.partitionBy(*groups.by, f"{their_end}.value").orderBy(order)
        rows = F.sum(f"{their_end}.rows").over(same_value)
        so_far = record(value=f"{their_end}.value", rows=rows)
        return so_far.alias(f"{own_end}_meets")

    slices = slices.select(
        "*",
        tied("_opening", "_closing", asc(SLICE)),
        tied("_closing", "_opening", desc(SLICE)),
    )

    def continued(own_end: str, offset: int) -> Column:
        neighbour = lag(f"{own_end}_meets", offset).over(forward)
        is_tied = neighbour["value"] == col(f"{own_end}.value")
        return when(is_tied, neighbour["rows"]).otherwise(0)

    slices = slices.withColumns(
        {
            "_tied_before": continued("_opening", 1),
            "_tied_after": continued("_closing", -1),
        }
    )
    new_values = col("_values") - (col("_tied_before") > 0).cast("int")
    around = record(
        rows="_all_rows",
        rows_before=F.sum("_rows").over(forward) - col("_rows"),
        values_before=F.sum(new_values).over(forward) - col("_values"),
        tied_before="_tied_before",
        tied_after="_tied_after",
    )
    return slices.select(*groups.slice_keys, around.alias("_around"))
