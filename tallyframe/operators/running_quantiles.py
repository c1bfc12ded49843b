"""Exact running (expanding-window) quantiles for groups of any size.

Partial quantiles cannot be merged. However, a block of m values can only move a quantile within a
window of about m positions in the sorted preceding values. Each block of a large group is
therefore seeded with that window and the count of values below it, then processed independently.

The windows are located by searching a tree over bands of the sorted values. Each search visits
only the few nodes that its window overlaps, so the auxiliary tables grow linearly rather than
quadratically with the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyframe.columns import alias_columns, double_array
from tallyframe.functions import statistics
from tallyframe.plans import folds
from tallyframe.plans.joins import join_on_keys
from tallyframe.plans.ordered import (
    SLICE,
    OrderedGroups,
    order_groups,
    order_aggregated_groups,
)
from tallyframe.plans.sizing import max_group_rows
from tallyframe.plans.staging import stage

# Each tree node has 2**FANOUT_BITS children.
FANOUT_BITS = 4


def running_quantiles(
    groups: OrderedGroups, value: Column, probabilities: Mapping[str, float]
) -> OrderedGroups:
    """Add the named quantiles of the group's non-null values up to and including each row."""
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"quantiles must lie between 0 and 1; got {list(probabilities.values())}"
        )
    max_rows = max_group_rows(groups.rows.sparkSession)
    seed_defaults = {
        "_for": lit(-1),
        "_copies": lit(1),
        "_under": lit(0),
        "_over": lit(0),
    }
    blocks = groups.with_columns(
        {"_x": value.cast("double"), **seed_defaults, "_home": col(SLICE)}
    )
    sizes_df = groups.rows.groupBy(*groups.by).agg(count("*").alias("_rows"))
    if groups.is_sliced or not sizes_df.where(col("_rows") > max_rows).isEmpty():
        blocks = _seeded_blocks(blocks, list(probabilities.values()), max_rows)
    temp_cols = ["_x", *seed_defaults, SLICE]

    def add_quantiles(table: pa.Table, starts: np.ndarray) -> pa.Table:
        x, quantile_ids, counts, *outside_counts = (
            table[name].to_numpy() for name in temp_cols[:-1]
        )
        block_starts = starts.repeat(np.diff(starts, append=len(x)))
        result = table.filter(quantile_ids < 0).drop_columns(temp_cols)
        for index, (name, p) in enumerate(probabilities.items()):
            weights = np.where(
                np.isin(quantile_ids, [-1, index]) & ~np.isnan(x), counts, 0
            )
            ends = np.cumsum(weights)
            omitted_counts = np.zeros((2, len(x)), np.int64)
            omitted_counts[:, block_starts[quantile_ids == index]] = [
                side[quantile_ids == index] for side in outside_counts
            ]
            ranges = (
                (ends - weights)[block_starts],
                ends,
                *omitted_counts[:, block_starts],
            )
            quantiles = _range_quantiles(
                x.repeat(weights), *(array[quantile_ids < 0] for array in ranges), p
            )
            result = result.append_column(name, pa.array(quantiles, from_pandas=True))
        return result

    quantile_fields = [StructField(name, DoubleType()) for name in probabilities]
    schema = StructType([*blocks.rows.drop(*temp_cols).schema, *quantile_fields])
    result_df = blocks.map_slices(add_quantiles, schema)
    return groups.with_rows(result_df.withColumnRenamed("_home", SLICE))


def _range_quantiles(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    n_below: np.ndarray,
    n_above: np.ndarray,
    p: float,
) -> np.ndarray:
    """Compute each range's quantile, accounting for `n_below` and `n_above` omitted values."""
    quantiles = np.full(len(ends), np.nan)
    non_empty = ends > starts
    position = (n_below + ends - starts + n_above - 1)[non_empty] * p
    k = (
        np.stack([np.floor(position), np.ceil(position)]).astype(np.int64)
        - n_below[non_empty]
    )
    low, high = _range_kth_smallest(values, starts[non_empty], ends[non_empty], k)
    with np.errstate(invalid="ignore"):
        quantiles[non_empty] = np.where(
            low == high, low, low + (high - low) * (position % 1)
        )
    return quantiles


def _range_kth_smallest(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Find the k-th smallest value (0-based) of every range at once, using a wavelet matrix.

    Each result's rank is determined bit by bit. Every step stably partitions the ranks by the
    current bit, zeros first, and narrows each range to the side containing its k-th value.
    """
    distinct_values, ranks = np.unique(values, return_inverse=True)
    result_ranks = np.zeros_like(k)
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_zero = ranks >> bit & 1 == 0
        zero_counts = np.append(0, np.cumsum(is_zero))
        start_zeros = zero_counts[starts]
        end_zeros = zero_counts[ends]
        is_one = k >= end_zeros - start_zeros
        result_ranks = result_ranks * 2 + is_one
        k = k - is_one * (end_zeros - start_zeros)
        starts = np.where(is_one, zero_counts[-1] + starts - start_zeros, start_zeros)
        ends = np.where(is_one, zero_counts[-1] + ends - end_zeros, end_zeros)
        ranks = np.append(ranks[is_zero], ranks[~is_zero])
    return distinct_values[result_ranks]


def _seeded_blocks(
    groups: OrderedGroups, probabilities: list[float], max_rows: int
) -> OrderedGroups:
    """Replace slices with blocks of at most `max_rows` rows, then add each block's seed rows."""
    block_index = floor((row_number().over(groups.window()) - 1) / max_rows)
    is_oversized = count("*").over(Window.partitionBy(*groups.slice_keys)) > max_rows
    block_cols = {
        SLICE: col(SLICE) * 2**32 + block_index,
        "_is_long": is_oversized | (col(SLICE) > 0),
    }
    blocks_df = stage(groups.rows.withColumns(block_cols))
    grouped = blocks_df.where("_is_long").groupBy(
        *groups.by, col(SLICE).alias("_block"), "_x"
    )
    # Seed rows have null sort keys, so they sort before the block's own rows.
    seeds_df = _seeds(
        stage(grouped.agg(count("_x").alias("_n"))), groups.by, probabilities
    )
    blocks_df = blocks_df.drop("_is_long").unionByName(
        seeds_df, allowMissingColumns=True
    )
    return replace(groups, rows=blocks_df, hot=lit(True))


def _seeds(
    counts_df: DataFrame, by: list[str], probabilities: list[float]
) -> DataFrame:
    """Return the window of values per block and quantile, with counts `_under` and `_over` it."""
    banded_df, requests_df = locate_windows(counts_df, by, probabilities)
    history_df = _grid_join(
        banded_df.withColumnRenamed("_block", "_source"), requests_df, [*by, "_band"]
    )
    history_df = history_df.where(col("_source") < col("_block"))
    value_window = Window.partitionBy(*by, "_block", "_for").orderBy("_x", "_source")
    running_count = F.min("_below").over(value_window) + F.sum("_n").over(value_window)
    overlap = least(running_count, col("_stop")) - greatest(
        running_count - col("_n"), col("_under")
    )
    seed_cols = [col("_block").alias(SLICE), "_for", "_x", "_under", "_over"]
    return history_df.select(*by, *seed_cols, overlap.alias("_copies")).where(
        col("_copies") > 0
    )


def locate_windows(
    counts_df: DataFrame, by: list[str], probabilities: list[float]
) -> tuple[DataFrame, DataFrame]:
    """Assign values to bands and find the bands that each block's quantile windows overlap.

    `counts_df` has a count `_n` per `_block` and value `_x`. Returns those counts with their
    `_band`, and the band requests. Each request identifies a band that overlaps positions `_under`
    to `_stop` of a block's sorted preceding values, and counts how many of them are `_below` it.
    """
    blocks_df = counts_df.groupBy(*by, "_block").agg(
        F.sum("_n").alias("_held"), count("*").alias("_m")
    )
    band_width = blocks_df.agg(F.max("_m")).first()[0] or 1
    sorted_counts = order_groups(counts_df.where("_n > 0"), ["_x", "_block"], by)
    numbered_df = sorted_counts.scan(running={"_band": folds.size()}).frame
    banded_df = stage(
        numbered_df.withColumn("_band", floor((col("_band") - 1) / band_width))
    )

    totals = order_aggregated_groups(blocks_df, "_block", by).scan(
        running={"_up_to": folds.total("_held")}
    )
    exploded_df = totals.select(
        "*", posexplode(double_array(probabilities)).alias("_for", "_p")
    )
    prior_count = col("_up_to") - col("_held")
    final_position = (col("_up_to") - 1) * col("_p")
    stop = least(ceil(final_position) + 1, prior_count)
    window_cols = {
        "_under": greatest(floor(final_position) - col("_held") - 1, lit(0)),
        "_stop": stop,
        "_over": prior_count - stop,
        "_band": lit(0),
        "_below": lit(0),
    }
    requests_df = exploded_df.where(prior_count > 0).select(
        *by, "_block", "_for", *alias_columns(window_cols)
    )
    band_bits = (banded_df.agg(F.max("_band")).first()[0] or 0).bit_length()
    for level in reversed(range(math.ceil(band_bits / FANOUT_BITS))):
        requests_df = _expand_to_child_nodes(
            requests_df, banded_df, by, level * FANOUT_BITS
        )
    return banded_df, stage(requests_df)


def _expand_to_child_nodes(
    requests_df: DataFrame, banded_df: DataFrame, by: list[str], shift: int
) -> DataFrame:
    """Replace each node request with requests for the child nodes that its window overlaps."""
    child_index = shiftright("_band", shift) % 2**FANOUT_BITS
    size_cols = [f"_child_{i}" for i in range(2**FANOUT_BITS)]
    node = shiftright("_band", shift + FANOUT_BITS).alias("_node")
    counts_df = banded_df.groupBy(*by, node, "_block").agg(
        *(
            statistics.total(when(child_index == i, col("_n"))).alias(name)
            for i, name in enumerate(size_cols)
        )
    )
    # Sort a block's counts after its requests so their running totals cover only earlier blocks.
    counts_df = counts_df.withColumnRenamed("_node", "_band").withColumn(
        "_for", lit(2**31 - 1)
    )
    combined_df = requests_df.unionByName(counts_df, allowMissingColumns=True).fillna(
        0, size_cols
    )
    totals = order_aggregated_groups(combined_df, ["_block", "_for"], [*by, "_band"])
    totals = totals.scan(running={name: folds.total(name) for name in size_cols}).frame

    children_df = totals.where(col("_stop").isNotNull()).select(
        *requests_df.columns, F.array(*size_cols).alias("_sizes")
    )
    children_df = children_df.select("*", posexplode("_sizes").alias("_child", "_n"))
    preceding_sizes = F.slice("_sizes", 1, col("_child"))
    n_below = aggregate(
        preceding_sizes, col("_below").cast("long"), lambda acc, size: acc + size
    )
    children_df = children_df.withColumns(
        {"_below": n_below, "_band": shiftleft("_band", FANOUT_BITS) + col("_child")}
    )
    overlaps_window = greatest("_below", "_under") < least(
        col("_below") + col("_n"), "_stop"
    )
    return children_df.where(overlaps_window).select(requests_df.columns)


def _grid_join(
    values_df: DataFrame, requests_df: DataFrame, band_keys: list[str]
) -> DataFrame:
    """Join values to requests, salting each band across a grid of tasks.

    A stable quantile sends every block to the same band, which would otherwise skew the join.
    """
    grid_sizes_df = requests_df.groupBy(*band_keys).agg(
        ceil(sqrt(count("*"))).alias("_side")
    )
    all_salts = explode(sequence(lit(0).cast("long"), col("_side") - 1))

    def add_salt(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), "_side")
        sized_df = join_on_keys(df, grid_sizes_df, band_keys, "inner")
        return (
            sized_df.withColumn(hashed_col, salt)
            .withColumn(replicated_col, all_salts)
            .drop("_side")
        )

    join_keys = [*band_keys, "_row", "_column"]
    return join_on_keys(
        add_salt(values_df, "_row", "_column"),
        add_salt(requests_df, "_column", "_row"),
        join_keys,
        "inner",
    )
