"""1D and 2D Gaussian kernel density estimation (KDE) over all finite values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, rint, sequence, when

from tallyframe.columns import Names, as_names
from tallyframe.functions.missing import measured
from tallyframe.functions.numbers import clip, ratio
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.inspection import value_ranges
from tallyframe.plans.staging import stage

# Grid padding beyond the minimum and maximum values, in bandwidths.
MARGIN_BANDWIDTHS = 3
# Beyond this many bandwidths, the kernel underflows to 0 in double precision.
UNDERFLOW_Z_SCORE = math.ceil(math.sqrt(-2 * math.log(math.ulp(0.0))))


def density_curve(
    df: DataFrame,
    column: str,
    bandwidth: float,
    by: Names = (),
    num_points: int = 200,
    floor: float = 0.0,
) -> DataFrame:
    """Estimate the `density` of each non-null group on a shared grid of evenly spaced `x` values.

    Rows are pre-aggregated by value, and each value is exploded only to the grid points it can
    affect. Densities below `floor` are returned as 0.
    """
    by, value = as_names(by), col("_value")
    grouped = measured(df, by, column).groupBy(
        *by, col(column).cast("double").alias("_value")
    )
    counts = stage(grouped.agg(count("*").alias("_rows")))
    axis = _Axis.around(
        value_ranges(counts, "_value").get("_value"), bandwidth, num_points
    )

    cutoff = UNDERFLOW_Z_SCORE * bandwidth
    support = sequence(axis.nearest(value - cutoff), axis.nearest(value + cutoff))
    pairs = counts.withColumn("_home", axis.nearest(value)).withColumn(
        "point", explode(support)
    )
    z = (axis.at("point") - value) / bandwidth
    sums = pairs.groupBy(*by, "point").agg(
        (F.sum(col("_rows") * exp(-z * z / 2)) * axis.peak).alias("_mass"),
        F.sum(when(col("point") == col("_home"), col("_rows"))).alias("_rows"),
    )
    n = F.sum("_rows").over(Window.partitionBy(*by))
    curve = complete_levels(sums, by, "point", range(num_points))
    return curve.select(*by, "point", axis.at("point").alias("x"), _density(n, floor))


def density_surface(
    df: DataFrame, x: str, y: str, bandwidths: tuple[float, float], num_points: int = 50
) -> DataFrame:
    """Estimate the joint `density` on a square grid of `x` and `y` values, for a contour plot.

    The kernel is separable, so one matrix multiplication gives a batch's contribution to the whole
    grid. Only the per-task partial grids are shuffled.
    """
    valid_df = measured(df, [], x, y).select(
        col(x).cast("double"), col(y).cast("double")
    )
    ranges = value_ranges(valid_df, x, y)
    x_axis = _Axis.around(ranges.get(x), bandwidths[0], num_points)
    y_axis = _Axis.around(ranges.get(y), bandwidths[1], num_points)

    def sum_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros((num_points, num_points))
        row_count = 0
        for batch in batches:
            mass += (
                x_axis.kernels(batch[x].to_numpy())
                @ y_axis.kernels(batch[y].to_numpy()).T
            )
            row_count += len(batch)
        if row_count:
            x_point, y_point = np.indices(mass.shape, dtype="int32").reshape(2, -1)
            sums = {"_mass": mass.ravel(), "_rows": np.full(mass.size, row_count)}
            yield pa.record_batch({"x_point": x_point, "y_point": y_point, **sums})

    grids = valid_df.mapInArrow(
        sum_kernels, "x_point int, y_point int, _mass double, _rows bigint"
    )
    keys = ["x_point", "y_point"]
    grid = grids.groupBy(*keys).agg(
        F.sum("_mass").alias("_mass"), F.sum("_rows").alias("_rows")
    )
    coordinates = [x_axis.at("x_point").alias("x"), y_axis.at("y_point").alias("y")]
    return grid.select(*keys, *coordinates, _density(col("_rows")))


@dataclass(frozen=True)
class _Axis:
    low: float
    high: float
    bandwidth: float
    points: int

    @classmethod
    def around(
        cls, bounds: tuple[float, float] | None, bandwidth: float, points: int
    ) -> _Axis:
        low, high = bounds or (0.0, 0.0)
        return cls(
            low - MARGIN_BANDWIDTHS * bandwidth,
            high + MARGIN_BANDWIDTHS * bandwidth,
            bandwidth,
            points,
        )

    @property
    def peak(self) -> float:
        """The height of the kernel at its centre."""
        return 1 / (self.bandwidth * math.sqrt(2 * math.pi))

    def at(self, index_col: str) -> Column:
        return self.low + col(index_col) * (self.high - self.low) / (self.points - 1)

    def nearest(self, value: Column) -> Column:
        fractional_index = (
            (value - self.low) / (self.high - self.low) * (self.points - 1)
        )
        return rint(clip(fractional_index, 0, self.points - 1)).cast("int")

    def kernels(self, values: np.ndarray) -> np.ndarray:
        """Return the kernel matrix, with one row per grid point and one column per value."""
        z = (
            np.linspace(self.low, self.high, self.points)[:, None] - values
        ) / self.bandwidth
        return (
            np.exp(-z * z / 2, out=np.zeros_like(z), where=abs(z) < UNDERFLOW_Z_SCORE)
            * self.peak
        )


def _density(row_count: Column, floor: float = 0.0) -> Column:
    density = ratio("_mass", row_count)
    return when(density >= floor, density).otherwise(0.0).alias("density")
