"""Event sequence analysis: sessionization, run-length encoding, transitions and funnels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    get,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tallyframe.columns import not_null, record
from tallyframe.plans import folds
from tallyframe.plans.ordered import SLICE, OrderedGroups

FUNNEL_BLOCK_ROWS = 4096


def sessionize(groups: OrderedGroups, max_gap: timedelta, name: str) -> OrderedGroups:
    """Add each row's session start time. Inactivity longer than `max_gap` ends a session.

    The first sort column is used as the event time.
    """
    event_time = col(groups.order_by[0])

    def mark_session_starts(window: WindowSpec) -> dict[str, Column]:
        is_same_session = event_time - lag(event_time).over(window) <= lit(max_gap)
        return {"_begins": when(is_same_session, None).otherwise(event_time)}

    marked = groups.windowed(mark_session_starts, before=1)
    return marked.scan(running={name: folds.highest("_begins")}).drop("_begins")


def run_length_encode(groups: OrderedGroups, column: str) -> DataFrame:
    """Return one row per run of consecutive equal values, using null-safe equality.

    Each row has its 1-based `run` number within the group, its `length`, and the values of the
    first sort column at its `start` and `end`.
    """
    value = struct(column)
    time_col = groups.order_by[0]

    def flag_changes(window: WindowSpec) -> dict[str, Column]:
        return {"_changes": (~value.eqNullSafe(lag(value).over(window))).cast("int")}

    numbered = groups.windowed(flag_changes, before=1).scan(
        running={"run": folds.total("_changes")}
    )
    return numbered.rows.groupBy(*groups.by, "run", column).agg(
        count("*").alias("length"),
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
    )


def transitions(groups: OrderedGroups, column: str, max_gap: timedelta) -> DataFrame:
    """Count transitions between non-null values in consecutive rows at most `max_gap` apart.

    Returns `source`, `target` and the count `n`, which form the links of a Sankey diagram. The
    first sort column is used as the event time.
    """
    event_time = col(groups.order_by[0])

    def get_next_value(window: WindowSpec) -> dict[str, Column]:
        is_within_gap = lead(event_time).over(window) - event_time <= lit(max_gap)
        return {"_target": when(is_within_gap, lead(column).over(window))}

    links_df = (
        groups.windowed(get_next_value, after=1)
        .select(column, "_target")
        .toDF("source", "target")
    )
    valid_links_df = links_df.filter(not_null("source", "target"))
    return valid_links_df.groupBy("source", "target").agg(count("*").alias("n"))


def funnel_depth(
    groups: OrderedGroups,
    session_col: str,
    event_col: str,
    stages: Sequence[str],
    block_rows: int = FUNNEL_BLOCK_ROWS,
) -> DataFrame:
    """Return the number of funnel stages completed in order, as `depth`, per group and session.

    Other events may occur before and between stages. To support sessions of any length, each block
    of rows is reduced to a transition table from starting depth to ending depth. These tables are
    composed across the blocks of each slice, and then across slices.
    """
    stage_names = lit(list(stages))
    depths = lit(list(range(len(stages) + 1)))

    def advance_depth(depth: Column, step: Column) -> Column:
        return when(get(stage_names, depth) == step["event"], depth + 1).otherwise(
            depth
        )

    def compose_transitions(order_col: str) -> Column:
        tables = sort_array(collect_list(struct(order_col, "_ends")))["_ends"]
        end_depths = aggregate(
            tables, depths, lambda acc, table: transform(acc, lambda d: get(table, d))
        )
        return end_depths.alias("_ends")

    numbered_df = groups.rows.withColumn("_place", row_number().over(groups.window()))
    step = when(
        col(event_col).isin(list(stages)), record(place="_place", event=event_col)
    )
    block_index = floor(col("_place") / block_rows).alias("_block")
    partials_df = numbered_df.groupBy(*groups.slice_keys, session_col, block_index).agg(
        sort_array(collect_list(step)).alias("_steps")
    )
    end_depths = transform(
        depths, lambda start_depth: aggregate("_steps", start_depth, advance_depth)
    )
    partials_df = partials_df.withColumn("_ends", end_depths)
    partials_df = partials_df.groupBy(*groups.slice_keys, session_col).agg(
        compose_transitions("_block")
    )
    if groups.is_sliced:
        partials_df = partials_df.groupBy(*groups.by, session_col).agg(
            compose_transitions(SLICE)
        )
    return partials_df.select(*groups.by, session_col, get("_ends", 0).alias("depth"))
