"""Drop and fill missing values (null or NaN)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tallyframe.columns import (
    Names,
    alias_columns,
    as_names,
    resolve_option,
    not_null,
    record,
)
from tallyframe.functions.dates import epoch_micros
from tallyframe.functions.missing import known
from tallyframe.functions.numbers import ratio
from tallyframe.functions.statistics import interpolate
from tallyframe.operators.quantiles import distribution, quantile, weighted_mean
from tallyframe.plans import folds
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordered import OrderedGroups
from tallyframe.plans.staging import stage


def count_present(frame: DataFrame, columns: Sequence[str]) -> Column:
    return sum(known(frame, name).isNotNull().cast("int") for name in columns)


def drop_missing(
    frame: DataFrame, columns: Sequence[str], rule: str | int = "any"
) -> DataFrame:
    """Drop rows where `any` or `all` of the columns are missing, or fewer than `rule` are present."""
    return frame.filter(
        count_present(frame, columns) >= _min_present_count(columns, rule)
    )


def count_dropped(
    frame: DataFrame, columns: Sequence[str], /, **rules: str | int
) -> list[Column]:
    """Build `agg` or `observe` expressions counting the rows `drop_missing` would drop per rule."""
    present_count = count_present(frame, columns)
    counts = {
        name: count_if(present_count < _min_present_count(columns, rule))
        for name, rule in rules.items()
    }
    return alias_columns(counts)


def fill_constants(frame: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a constant per column. Filling with None converts NaN to null."""
    return frame.withColumns(
        {
            name: coalesce(known(frame, name), lit(value))
            for name, value in values.items()
        }
    )


def fill_from_group(
    frame: DataFrame, column: str, by: Names, /, **into: str
) -> DataFrame:
    """Add copies of `column` with missing values imputed from the group `mean` or exact `median`.

    Rows with a null key belong to no group and stay unfilled. `frame` is read once for the
    statistics and again for the result, so stage it first if it is expensive to compute.
    """
    by = as_names(by)
    strategies = {"mean": weighted_mean(), "median": quantile(0.5)}
    fill_aggregates = {
        f"_fill_{name}": resolve_option(strategies, strategy, name)
        for name, strategy in into.items()
    }
    distribution_df = distribution(
        frame.filter(not_null(*by)), column, by, only_for=[0.5]
    ).frame
    group_stats_df = stage(
        distribution_df.groupBy(*by).agg(*alias_columns(fill_aggregates))
    )
    fill_exprs = {
        name: coalesce(known(frame, column), f"_fill_{name}") for name in into
    }
    return (
        lookup_join(frame, group_stats_df, by)
        .withColumns(fill_exprs)
        .drop(*fill_aggregates)
    )


@dataclass(frozen=True)
class FillSpec:
    """A `forward` or `backward` fill of at most `limit` consecutive rows."""

    direction: str
    limit: int | None = None


def fill_ordered(
    groups: OrderedGroups, column: str, /, **into: FillSpec
) -> OrderedGroups:
    """Add copies of `column` that are forward- or backward-filled within each group."""
    neighbour_columns = {"forward": "_before", "backward": "_after"}
    fill_exprs = {}
    for name, spec in into.items():
        source = col(resolve_option(neighbour_columns, spec.direction, "direction"))
        fill_exprs[name] = source["value"]
        if spec.limit is not None:
            fill_exprs[name] = when(
                F.abs(source["row"] - col("_row")) <= spec.limit, fill_exprs[name]
            )
    return _fill_from_neighbours(groups, column, fill_exprs, {})


def interpolate_along(
    groups: OrderedGroups, column: str, /, **into: str
) -> OrderedGroups:
    """Add copies of `column` with missing values filled by linear interpolation.

    Rows are spaced evenly (`row`) or by the first sort column (`time`). Rows before the first
    non-missing value stay null, and rows after the last one are forward-filled.
    """
    before, after = col("_before"), col("_after")
    axes = {"row": col("_row"), "time": epoch_micros(groups.order_by[0])}
    fill_exprs = {}
    for name, axis in into.items():
        fraction = ratio(
            resolve_option(axes, axis, name) - before[axis], after[axis] - before[axis]
        )
        fill_exprs[name] = interpolate(
            before["value"], after["value"], coalesce(fraction, lit(0.0))
        )
    extra_fields = {"time": axes["time"]} if "time" in into.values() else {}
    return _fill_from_neighbours(groups, column, fill_exprs, extra_fields)


def _fill_from_neighbours(
    groups: OrderedGroups,
    column: str,
    fill_exprs: dict[str, Column],
    extra_fields: dict[str, Column],
) -> OrderedGroups:
    """Evaluate `fill_exprs` using `_row` and its nearest non-missing `_before` and `_after` points."""
    value = known(groups.rows, column)
    point = when(value.isNotNull(), record(row="_row", value=value, **extra_fields))
    return (
        groups.scan(running={"_row": folds.size()})
        .scan(
            running={"_before": folds.highest(point)},
            remaining={"_after": folds.lowest(point)},
        )
        .with_columns(fill_exprs)
        .drop("_row", "_before", "_after")
    )


def _min_present_count(columns: Sequence[str], rule: str | int) -> int:
    return (
        rule
        if isinstance(rule, int)
        else resolve_option({"any": len(columns), "all": 1}, rule, "rule")
    )
