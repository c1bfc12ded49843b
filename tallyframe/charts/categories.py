"""Bar, pie, stacked bar, sunburst and funnel charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from tallyframe.columns import Names, as_names, not_null, record
from tallyframe.functions.missing import is_missing, known
from tallyframe.functions.numbers import ratio
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.sorting import descending, top_n_rows
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage


def top_categories(
    df: DataFrame, category: str, value: str, top: int, other_label: str = "other"
) -> DataFrame:
    """Return bars or pie slices for the `top` categories by summed value, plus one for the rest.

    Each row has a rank (`place`), `label`, counts of `categories` and `rows`, `total` and `share`.
    """
    valid_df = df.filter(not_null(category) & ~is_missing(df, value))
    totals = valid_df.groupBy(col(category).cast("string").alias("label")).agg(
        count("*").alias("rows"), F.sum(value).alias("total")
    )
    totals = stage(totals)
    top_labels = top_n_rows(totals, [descending("total"), "label"], top).select(
        "label", "place"
    )
    ranked = totals.join(broadcast(top_labels), "label", "left")
    bars = ranked.groupBy(
        coalesce("place", lit(top + 1)).alias("place"),
        when(not_null("place"), col("label")).otherwise(other_label).alias("label"),
    ).agg(
        count("*").alias("categories"),
        F.sum("rows").alias("rows"),
        F.sum("total").alias("total"),
    )
    return bars.withColumn("share", ratio("total", totals.agg(F.sum("total")).scalar()))


def stacked_bars(
    df: DataFrame, bar: str, segment: str, levels: Sequence, weight: str | None = None
) -> DataFrame:
    """Return one segment per bar and level, stacked in `levels` order; other values are excluded.

    Each segment has a height `n` and offset `n_below`, normalized as `share` and `share_below` for
    100% stacked charts. The height is the sum of `weight` if given, otherwise the row count.
    """
    levels = list(levels)
    valid_df = df.filter(not_null(bar) & col(segment).isin(levels))
    height = F.sum(known(df, weight)) if weight else count("*")
    counts = valid_df.groupBy(bar, segment).agg(height.alias("n"))
    cells = complete_levels(counts, bar, segment, lit(levels)).fillna({"n": 0})
    window = Window.partitionBy(bar)
    cum_n = F.sum("n").over(window.orderBy(array_position(lit(levels), col(segment))))
    stacked = cells.withColumns(
        {"n_below": cum_n - col("n"), "_bar": F.sum("n").over(window)}
    )
    shares = {"share": ratio("n", "_bar"), "share_below": ratio("n_below", "_bar")}
    return stacked.withColumns(shares).drop("_bar")


def hierarchy(df: DataFrame, path: Sequence[str], weight: str) -> DataFrame:
    """Return sunburst or treemap nodes with their 1-based `depth`, path prefix and total weight.

    `parent_share` and `total_share` are the node's fraction of its parent and of the grand total.
    """
    path = list(path)
    depth = len(path) - bit_count(grouping_id())
    nodes = stage(
        df.rollup(*path).agg(depth.alias("depth"), F.sum(weight).alias(weight))
    )
    parent_key = record(
        depth=col("depth") - 1,
        **{name: when(col("depth") > i, col(name)) for i, name in enumerate(path, 1)},
    )
    children = nodes.filter(col("depth") > 0).withColumn("_parent", parent_key)
    parents = nodes.select(
        struct("depth", *path).alias("_parent"), col(weight).alias("_base")
    )
    grand_total = nodes.filter(col("depth") == 0).select(weight).scalar()
    return lookup_join(children, parents, "_parent").select(
        "depth",
        *path,
        weight,
        ratio(weight, "_base").alias("parent_share"),
        ratio(weight, grand_total).alias("total_share"),
    )


def funnel(
    sessions: DataFrame, depth: str, stages: Sequence[str], by: Names = ()
) -> DataFrame:
    """Count the `sessions` reaching each 1-based `stage` per group, with the `conversion` rate.

    Conversion is relative to the previous stage, or to all sessions for the first stage.
    """
    stage_counts = [count_if(col(depth) >= i) for i in range(len(stages) + 1)]
    steps = [
        record(
            stage=lit(i),
            stage_name=lit(name),
            sessions=stage_counts[i],
            conversion=ratio(stage_counts[i], stage_counts[i - 1]),
        )
        for i, name in enumerate(stages, 1)
    ]
    aggregated = sessions.groupBy(*as_names(by)).agg(array(*steps).alias("_steps"))
    return aggregated.select(*as_names(by), inline("_steps"))
