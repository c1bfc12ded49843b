"""Histograms, box plots and cumulative curves.

Rows with a null group key or a non-finite value are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    floor,
    inline,
    least,
    lit,
    rint,
    row_number,
    sort_array,
    when,
)

from tallyframe.columns import Names, as_names, not_null, record
from tallyframe.functions import statistics
from tallyframe.functions.categories import Bins, EvenBins
from tallyframe.functions.missing import finite, measured
from tallyframe.functions.numbers import ratio
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.inspection import value_ranges
from tallyframe.operators.quantiles import distribution, with_quantiles
from tallyframe.plans import folds


def histogram(
    df: DataFrame, column: str, bins: int | Sequence[float], by: Names = ()
) -> DataFrame:
    """Compute the count `n`, density and cumulative share per group and bin, including empty bins.

    All groups share the same bins. An integer `bins` splits the value range into equal-width bins,
    which takes an extra pass. If `bins` lists the edges, out-of-range values are excluded.
    """
    by = as_names(by)
    valid_df = measured(df, by, column)
    if isinstance(bins, int):
        axis = EvenBins.spanning(
            *value_ranges(valid_df, column).get(column, (0, 0)), bins
        )
    else:
        axis = Bins(bins)
        valid_df = valid_df.filter(axis.holds(column))
    counts = valid_df.groupBy(*by, axis.index(column).alias("bin")).agg(
        count("*").alias("n")
    )
    cells = complete_levels(counts, by, "bin", range(axis.count)).fillna({"n": 0})
    group_window = Window.partitionBy(*by)
    total = F.sum("n").over(group_window)
    low = axis.edge("bin")
    high = axis.edge(col("bin") + 1)
    return cells.select(
        *by,
        "bin",
        low.alias("bin_low"),
        high.alias("bin_high"),
        "n",
        ratio("n", total * (high - low)).alias("density"),
        ratio(F.sum("n").over(group_window.orderBy("bin")), total).alias(
            "cumulative_share"
        ),
    )


def pair_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute a 2D histogram per column pair `x`, `y`: the count `n` in each cell of a square grid.

    Each column uses the same bins across its pairs. Columns with no finite values are excluded.
    """
    numeric_df = df.select(
        *(finite(col(name).cast("double")).alias(name) for name in columns)
    )
    ranges = value_ranges(numeric_df, *columns)
    axes = {
        name: EvenBins.spanning(*ranges.get(name, (0, 0)), bins) for name in columns
    }
    pairs = list(combinations(columns, 2))

    binned = numeric_df.select(
        *(axes[name].index(name).alias(name) for name in columns)
    )
    cells = [record(_pair=lit(i), x_bin=x, y_bin=y) for i, (x, y) in enumerate(pairs)]
    keys = ["_pair", "x_bin", "y_bin"]
    counts = (
        binned.select(inline(array(*cells))).groupBy(*keys).agg(count("*").alias("n"))
    )

    x_bin = floor(col("id") / bins).cast("int")
    y_bin = (col("id") % bins).cast("int")
    grid_cells = [
        record(
            _pair=lit(i if x in ranges and y in ranges else None).cast("int"),
            x=lit(x),
            y=lit(y),
            x_bin=x_bin,
            y_bin=y_bin,
            x_low=axes[x].edge(x_bin),
            y_low=axes[y].edge(y_bin),
        )
        for i, (x, y) in enumerate(pairs)
    ]
    grid = df.sparkSession.range(bins * bins).select(inline(array(*grid_cells)))
    filled = (
        grid.filter(not_null("_pair"))
        .join(broadcast(counts), keys, "left")
        .fillna({"n": 0})
    )
    return filled.select("x", "y", "x_bin", "y_bin", "x_low", "y_low", "n")


def hexagon_bins(
    df: DataFrame, x: str, y: str, width: float, height: float
) -> DataFrame:
    """Return the count `n` for each non-empty hexagonal bin, keyed by its centre `x` and `y`.

    Centres lie on two `width` by `height` grids, one through the origin and one offset by half a
    cell on both axes. Each point is assigned to the nearer candidate; ties go to the first grid.
    """
    u = col(x).cast("double") / width
    v = col(y).cast("double") / height
    candidates = [
        record(x=rint(u - shift) + shift, y=rint(v - shift) + shift)
        for shift in (0.0, 0.5)
    ]
    base_dist_sq, shifted_dist_sq = (
        (u - c["x"]) ** 2 + 3 * (v - c["y"]) ** 2 for c in candidates
    )
    centre = when(base_dist_sq <= shifted_dist_sq, candidates[0]).otherwise(
        candidates[1]
    )
    cells = measured(df, [], x, y).groupBy(
        (centre["x"] * width).alias("x"), (centre["y"] * height).alias("y")
    )
    return cells.agg(count("*").alias("n"))


def box_plot(
    df: DataFrame,
    column: str,
    by: Names = (),
    iqr_factor: float = 1.5,
    max_fliers: int = 10,
) -> DataFrame:
    """Compute exact quartiles, whiskers, the outlier count and the most extreme `fliers` per group.

    Outliers lie more than `iqr_factor` interquartile ranges outside the box. Fliers are sorted by
    descending distance from the median and include duplicates.
    """
    by = as_names(by)
    values = distribution(measured(df, by, column), column, by)
    values = with_quantiles(values, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    value = col("_value")
    fence_offset = (col("q3") - col("q1")) * iqr_factor
    is_inlier = value.between(col("q1") - fence_offset, col("q3") + fence_offset)

    # Preselect the most extreme outliers in each slice to keep the per-group collect_list small.
    outlier = when(
        ~is_inlier, record(nearness=-F.abs(value - col("median")), value=value)
    )
    rank_window = Window.partitionBy(*values.slice_keys).orderBy(
        outlier.asc_nulls_last()
    )
    flagged = values.rows.withColumn(
        "_nominated", row_number().over(rank_window) <= max_fliers
    )
    copies = array_repeat(value, least("_count", lit(max_fliers)).cast("int"))
    candidate = when(
        col("_nominated") & ~is_inlier, record(outlier=outlier, copies=copies)
    )
    fliers = flatten(sort_array(collect_list(candidate)).getField("copies"))
    return flagged.groupBy(*by).agg(
        F.sum("_count").alias("n"),
        *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
        F.min(when(is_inlier, value)).alias("whisker_low"),
        F.max(when(is_inlier, value)).alias("whisker_high"),
        statistics.total(when(~is_inlier, col("_count"))).alias("n_outliers"),
        F.slice(fliers, 1, max_fliers).alias("fliers"),
    )


def concentration_curve(df: DataFrame, column: str, by: Names = ()) -> DataFrame:
    """Return each distinct `value` with its `count` and cumulative shares of the rows and the sum.

    `row_share` is the empirical CDF; plotting `sum_share` against it gives the Lorenz curve.
    """
    by = as_names(by)
    value_sum = folds.total(col("_value") * col("_count").cast("decimal(15,0)"))
    values = distribution(measured(df, by, column), column, by)
    return values.scan(
        running={"_so_far": value_sum}, whole={"_all": value_sum}
    ).select(
        *by,
        col("_value").alias("value"),
        col("_count").alias("count"),
        ratio("_up_to", "_total").alias("row_share"),
        ratio("_so_far", "_all").alias("sum_share"),
    )
