"""Window operators on ordered groups: shifts and cumulative, rolling and expanding statistics.

Each operator takes and returns `OrderedGroups`, so several can share one sample and one shuffle.
Result columns are named by keyword, as in `rolling(groups, "fare", 7, weekly="mean")`.
"""

from __future__ import annotations

import math
import sys
from datetime import timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sort_array,
    sqrt,
    var_samp,
    when,
)

from tallyframe.columns import resolve_option
from tallyframe.functions.dates import MICROSECOND, epoch_micros
from tallyframe.functions.missing import is_floating, known
from tallyframe.functions.numbers import clip, ratio
from tallyframe.functions.statistics import sorted_quantile
from tallyframe.operators.running_quantiles import running_quantiles
from tallyframe.plans import folds
from tallyframe.plans.ordered import SLICE, OrderedGroups, order_groups
from tallyframe.plans.staging import stage

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
# Maximum ratio between weights within one block of an exponentially weighted sum.
_BLOCK_WEIGHT_RANGE = 1e30


def compare_rows(
    groups: OrderedGroups, column: str, /, **into: tuple[str, int]
) -> OrderedGroups:
    """Compare each value with the one `k` rows before it (lag), or after it if negative (lead).

    `("shift", k)` gives that value, `("diff", k)` the difference, and `("pct_change", k)` the
    fractional change. Missing values are not skipped and produce null.
    """
    value = known(groups.rows, column)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        results = {}
        for name, (method, periods) in into.items():
            shifted = F.lag(value, periods).over(window)
            diff = value - shifted
            options = {
                "shift": shifted,
                "diff": diff,
                "pct_change": ratio(diff, shifted),
            }
            results[name] = resolve_option(options, method, name)
        return results

    offsets = [periods for _, periods in into.values()]
    return groups.windowed(build_columns, before=max(offsets), after=-min(offsets))


def number_rows(groups: OrderedGroups, name: str, start: int = 1) -> OrderedGroups:
    numbered = groups.scan(running={name: folds.size()})
    return numbered.with_columns({name: col(name) + (start - 1)})


def cumulative(groups: OrderedGroups, /, **into: tuple[str, str]) -> OrderedGroups:
    """Add the running `sum`, `min`, `max`, `product` or `count` of columns.

    Rows with a missing value get null, and accumulation continues after them.
    """
    fold_factories = {
        "sum": folds.total,
        "min": folds.lowest,
        "max": folds.highest,
        "product": folds.product,
        "count": folds.count,
    }
    running, results = {}, {}
    for name, (column, stat) in into.items():
        value = known(groups.rows, column)
        running[f"_so_far_{name}"] = resolve_option(fold_factories, stat, name)(value)
        results[name] = when(value.isNotNull(), col(f"_so_far_{name}"))
    return groups.scan(running=running).with_columns(results).drop(*running)


def rolling(
    groups: OrderedGroups,
    column: str,
    size: int,
    /,
    *,
    min_periods: int | None = None,
    **into: str | float,
) -> OrderedGroups:
    """Add rolling statistics over the current row and the `size - 1` preceding rows.

    Choose from `count`, `sum`, `mean`, `min`, `max`, `median`, `var` and `std`, or pass a fraction
    for that quantile. Missing values count towards the window size. With fewer than `min_periods`
    non-missing values (default `size`), every statistic except the count is null.
    """
    value = known(groups.rows, column)
    is_exact_type = not is_floating(groups.rows, column)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - size, 0)
        total = (
            exact_moving_sum(value, window, size)
            if is_exact_type
            else F.sum(value).over(rolling_window)
        )
        return {
            "_n": exact_moving_sum(value.isNotNull().cast("int"), window, size),
            "_sum": total,
            "_low": F.min(value).over(rolling_window),
            "_high": F.max(value).over(rolling_window),
            "_variance": var_samp(value).over(rolling_window),
            "_sorted": sort_array(collect_list(value).over(rolling_window)),
        }

    quantiles = {
        stat: sorted_quantile("_sorted", p)
        for stat, p in _requested_quantiles(into).items()
    }
    aggregated = groups.windowed(build_columns, before=size - 1)
    return _finalize_statistics(
        aggregated, quantiles, into, size if min_periods is None else min_periods
    )


def exact_moving_sum(value: Column, window: WindowSpec, size: int) -> Column:
    """Sum integers or decimals over the last `size` rows, as a difference of running sums.

    Spark recomputes a sliding window frame for every row, but updates a growing one incrementally.
    """
    upper = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    lower = window.rowsBetween(_UNBOUNDED_PRECEDING, -size)
    return F.sum(value).over(upper) - coalesce(F.sum(value).over(lower), lit(0))


def rolling_correlation(
    groups: OrderedGroups,
    x: str,
    y: str,
    size: int,
    name: str,
    min_periods: int | None = None,
) -> OrderedGroups:
    """Add the Pearson correlation over the current row and the `size - 1` preceding rows.

    The result is null with fewer than `min_periods` complete pairs (default `size`), or if either
    column is constant within the window.
    """
    x_value = known(groups.rows, x)
    y_value = known(groups.rows, y)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        agg_funcs = {
            "_n": regr_count,
            "_xy": regr_sxy,
            "_xx": regr_sxx,
            "_yy": regr_syy,
        }
        rolling_window = window.rowsBetween(1 - size, 0)
        return {
            column: func(y_value, x_value).over(rolling_window)
            for column, func in agg_funcs.items()
        }

    correlation = clip(ratio("_xy", sqrt("_xx") * sqrt("_yy")), -1.0, 1.0)
    has_min_periods = col("_n") >= (size if min_periods is None else min_periods)
    aggregated = groups.windowed(build_columns, before=size - 1)
    return aggregated.with_columns({name: when(has_min_periods, correlation)}).drop(
        "_n", "_xy", "_xx", "_yy"
    )


def expanding(
    groups: OrderedGroups, column: str, /, *, min_periods: int = 1, **into: str | float
) -> OrderedGroups:
    """Add expanding statistics from the start of the group through the current row.

    Choose from `count`, `sum`, `mean`, `min`, `max`, `median`, `var` and `std`, or pass a fraction
    for that exact quantile. With fewer than `min_periods` non-missing values, every statistic
    except the count is null.
    """
    value = known(groups.rows, column)
    base_folds = {
        "_n": folds.count(value),
        "_sum": folds.total(value),
        "_low": folds.lowest(value),
        "_high": folds.highest(value),
        "_origin": folds.first_non_null(value, groups.order_by),
    }
    # Subtract the group's first value before squaring to avoid catastrophic cancellation when the
    # values share a large offset.
    deviation = value.cast("double") - col("_origin").cast("double")
    moments = {
        "_steps": folds.total(deviation),
        "_squares": folds.total(deviation * deviation),
    }
    sum_squared_deviations = F.abs(
        col("_squares") - ratio(col("_steps") * col("_steps"), "_n")
    )
    aggregated = (
        groups.scan(running=base_folds)
        .scan(running=moments)
        .with_columns({"_variance": ratio(sum_squared_deviations, col("_n") - 1)})
        .drop("_origin", *moments)
    )
    probabilities = _requested_quantiles(into)
    quantile_cols = {
        stat: f"_quantile_{index}" for index, stat in enumerate(probabilities)
    }
    if probabilities:
        aggregated = running_quantiles(
            aggregated,
            value,
            {quantile_cols[stat]: p for stat, p in probabilities.items()},
        )
    quantiles = {stat: col(name) for stat, name in quantile_cols.items()}
    return _finalize_statistics(aggregated, quantiles, into, min_periods).drop(
        *quantile_cols.values()
    )


def rolling_span(
    groups: OrderedGroups, column: str, span: timedelta, /, **into: str
) -> OrderedGroups:
    """Add the `size`, `count`, `sum` or `mean` of each row and those less than `span` before it.

    The first sort column is the timestamp, which is bucketed into blocks of length `span`. Each
    result adds a prefix sum of the current block to a suffix sum of the previous one, so the cost
    is independent of `span`. Nothing is subtracted, so a huge or infinite value affects only the
    windows that contain it.
    """
    time_col, *tiebreakers = groups.order_by
    value = known(groups.rows, column)
    span_micros = span // MICROSECOND
    terms = {"size": lit(1), "count": value.isNotNull().cast("int"), "sum": value}

    # Duplicate each row into the next block, at the time when it expires from the window.
    is_original = col("_is_own")
    rows = stage(groups.rows) if groups.is_sliced else groups.rows
    exploded = (
        rows.withColumnRenamed(SLICE, "_home")
        .withColumn("_is_own", explode(lit([False, True])))
        .withColumn(
            "_at", epoch_micros(time_col) + when(is_original, 0).otherwise(span_micros)
        )
        .withColumn("_block", col("_at") - pmod("_at", lit(span_micros)))
    )
    by = [*groups.by, "_block"]
    order_by = ["_at", "_is_own", *tiebreakers]
    if groups.is_sliced:
        blocks = order_groups(exploded, order_by, by)
    else:
        blocks = OrderedGroups(exploded.withColumn(SLICE, lit(0)), by, order_by, None)
    prefix_sums = {
        f"_new_{name}": folds.total(when(is_original, term))
        for name, term in terms.items()
    }
    suffix_sums = {
        f"_old_{name}": folds.total(when(~is_original, term))
        for name, term in terms.items()
    }
    aggregated = blocks.scan(running=prefix_sums, remaining=suffix_sums).frame.filter(
        is_original
    )

    options = {}
    for name in terms:
        prefix = col(f"_new_{name}")
        suffix = col(f"_old_{name}")
        options[name] = coalesce(prefix + suffix, prefix, suffix)
    options["mean"] = ratio(options["sum"], options["count"])
    results = aggregated.withColumns(
        {name: resolve_option(options, stat, name) for name, stat in into.items()}
    )
    results = results.drop("_is_own", "_at", "_block", *prefix_sums, *suffix_sums)
    return groups.with_rows(results.withColumnRenamed("_home", SLICE))


def smooth_exponentially(
    groups: OrderedGroups, column: str, decay: float, name: str
) -> OrderedGroups:
    """Add an exponentially weighted moving average, with weight `decay ** k` at lag k.

    As in `cumulative`, rows with a missing value are skipped and get null.

    Within a block of values, the weighted sum is a running sum of rescaled values. Each block's
    total is carried forward to later blocks until its weight underflows a double.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1; got {decay}")
    block_size = max(int(math.log(_BLOCK_WEIGHT_RANGE, 1 / decay)), 1)
    max_carry_blocks = math.ceil(math.log(sys.float_info.min, decay) / block_size)
    value = known(groups.rows, column).cast("double")

    def weight(lag: Column | int) -> Column:
        return F.pow(lit(decay), lit(lag))

    counted = groups.scan(running={"_n": folds.count(value)}).rows
    index = col("_n") - 1
    offset = index % block_size
    # Missing values could make a block arbitrarily large, so they get a separate block per slice.
    block_id = when(value.isNull(), -1 - col(SLICE)).otherwise(
        floor(index / block_size)
    )
    rows = counted.withColumns({"_block": block_id, "_term": value * weight(-offset)})

    block_totals = rows.groupBy(*groups.by, "_block").agg(
        F.sum("_term").alias("_term"), count("_term").alias("_values")
    )
    carried_totals = (
        block_totals.filter(col("_values") == block_size)
        .withColumn("_ahead", explode(sequence(lit(1), lit(max_carry_blocks))))
        .select(
            *groups.by,
            (col("_block") + col("_ahead")).alias("_block"),
            (col("_term") * weight(col("_ahead") * block_size)).alias("_term"),
        )
    )

    # Carried totals have null sort keys, so they sort before the block's own rows.
    block_window = Window.partitionBy(*groups.by, "_block").orderBy(
        "_n", *groups.order_by
    )
    weighted_sum = F.sum("_term").over(
        block_window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    ) * weight(offset)
    total_weight = (1 - weight(col("_n"))) / (1 - decay)
    smoothed = rows.unionByName(carried_totals, allowMissingColumns=True).withColumn(
        name, ratio(weighted_sum, total_weight)
    )
    return groups.with_rows(
        smoothed.filter(col("_n").isNotNull()).drop("_n", "_block", "_term")
    )


def _finalize_statistics(
    aggregated: OrderedGroups,
    quantiles: dict[str, Column],
    into: dict,
    min_periods: int,
) -> OrderedGroups:
    """Derive the requested statistics from the temporary columns of `rolling` and `expanding`."""
    options = {
        "count": col("_n"),
        "sum": col("_sum"),
        "mean": ratio("_sum", "_n"),
        "min": col("_low"),
        "max": col("_high"),
        "var": col("_variance"),
        "std": sqrt("_variance"),
        **quantiles,
    }
    has_min_periods = col("_n") >= max(min_periods, 1)
    results = {}
    for name, stat in into.items():
        result = resolve_option(options, str(stat), name)
        results[name] = result if stat == "count" else when(has_min_periods, result)
    temp_cols = ("_n", "_sum", "_low", "_high", "_variance", "_sorted")
    return aggregated.with_columns(results).drop(*temp_cols)


def _requested_quantiles(into: dict[str, str | float]) -> dict[str, float]:
    """Map each requested quantile to its probability."""
    requested = [
        stat for stat in into.values() if stat == "median" or not isinstance(stat, str)
    ]
    return {str(stat): 0.5 if stat == "median" else stat for stat in requested}
