"""Trend lines for scatter plots, fitted on all rows where both coordinates are finite."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    log1p,
    nanvl,
    sequence,
    sqrt,
    var_pop,
    when,
)

from tallyframe.columns import Names, alias_columns, as_names, not_null
from tallyframe.functions import statistics
from tallyframe.functions.missing import measured
from tallyframe.functions.numbers import clip, ratio
from tallyframe.plans.passes import CONVERGED, Points, weighted_sum

MAX_PASSES = 500
# The loss terms aggregated in each pass, and how many powers of x each is weighted by.
_POWERS = {"value": 1, "slope": 2, "curvature": 3, "stiffness": 3}
_SUMS = [
    f"{term}_{power}"
    for term, num_powers in _POWERS.items()
    for power in range(num_powers)
]
# Lines are parameterised as y = level + tilt * (x - centre). Centring limits cancellation error.
_LINE = ["centre", "level", "tilt"]


def linear_trend(
    df: DataFrame, x: str, y: str, by: Names = (), points: int = 20, z: float = 1.96
) -> DataFrame:
    """Fit a least-squares line per group in one pass and evaluate it at evenly spaced `x`.

    `half_width` is `z` standard errors of the `fitted` value. Groups with fewer than three rows or
    a constant x are dropped.
    """
    by = as_names(by)
    n = count("*")
    moments = {
        "n": n,
        "_mean_x": avg("_x"),
        "_mean_y": avg("_y"),
        "_xx": var_pop("_x") * n,
        "_yy": statistics.variance("_y") * (n - 1),
        "_xy": statistics.covariance("_x", "_y") * (n - 1),
        "_low": F.min("_x"),
        "_high": F.max("_x"),
    }
    fits = scatter_points(df, x, y, by).groupBy(*by).agg(*alias_columns(moments))
    fits = fits.filter((col("n") > 2) & (col("_low") < col("_high")))

    slope = ratio("_xy", "_xx")
    explained_ss = least(slope * col("_xy"), col("_yy"))
    mse = (col("_yy") - explained_ss) / (col("n") - 2)
    grid_x = grid_coordinate(col("_low"), col("_high"), points)
    offset = grid_x - col("_mean_x")
    results = {
        "slope": slope,
        "intercept": col("_mean_y") - slope * col("_mean_x"),
        "r_squared": ratio(explained_ss, "_yy"),
        "x": grid_x,
        "fitted": col("_mean_y") + slope * offset,
        "half_width": z * sqrt(mse * (1 / col("n") + ratio(offset * offset, "_xx"))),
    }
    grid_df = fits.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
    return grid_df.select(*by, "point", "n", *alias_columns(results))


def robust_trend(
    df: DataFrame, x: str, y: str, threshold: float, by: Names = ()
) -> DataFrame:
    """Fit a line per group by minimising mean Huber loss; groups with a constant x are dropped.

    The loss is quadratic for residuals up to `threshold` and linear beyond it, which limits the
    influence of outliers.
    """

    def huber_loss(fitted: Column, actual: Column) -> Loss:
        error = fitted - actual
        grad = clip(error, -threshold, threshold)
        abs_error = F.abs(error)
        weight = threshold / greatest(abs_error, lit(threshold))
        return Loss(
            grad * (error - grad / 2),
            grad,
            (abs_error <= threshold).cast("double"),
            weight,
        )

    points = Points.of(scatter_points(df, x, y, by), by, ["_x", "_y"])
    initial_state = points.summarise(
        n=F.sum("_count"),
        _has_fit=statistics.is_non_constant("_x"),
        **_least_squares_start(),
    )
    fits = _fit_lines(points, initial_state, huber_loss).filter(not_null("slope"))
    return fits.select(
        *as_names(by), "n", "intercept", "slope", col("loss").alias("mean_loss")
    )


def logistic_trend(df: DataFrame, x: str, outcome: str, by: Names = ()) -> DataFrame:
    """Fit a maximum-likelihood logistic regression of `outcome` on `x` for each group.

    The fit is null where none exists, because a class is absent or x separates the two classes.
    """

    def log_loss(logit: Column, actual: Column) -> Loss:
        sign = 2 * actual - 1
        margin = sign * logit
        exp_term = exp(-F.abs(logit))
        other_class_prob = when(margin > 0, exp_term).otherwise(1.0) / (1 + exp_term)
        curvature = exp_term / ((1 + exp_term) * (1 + exp_term))
        loss = greatest(-margin, lit(0.0)) + log1p(exp_term)
        return Loss(loss, -sign * other_class_prob, curvature, curvature)

    labelled_df = df.withColumn("_outcome", col(outcome).cast("int"))
    points = Points.of(scatter_points(labelled_df, x, "_outcome", by), by, ["_x", "_y"])
    n = F.sum("_count")
    n_true = weighted_sum(col("_y").cast("long"))
    x_false, x_true = (when(col("_y") == label, col("_x")) for label in (0, 1))
    classes_overlap = (F.max(x_false) > F.min(x_true)) & (
        F.max(x_true) > F.min(x_false)
    )
    initial_state = points.summarise(
        n=n,
        n_true=n_true,
        _centre=weighted_sum(col("_x")) / n,
        _level=ln(ratio(n_true, n - n_true)),
        _tilt=lit(0.0),
        _has_fit=classes_overlap.eqNullSafe(True),
    )
    fits = _fit_lines(points, initial_state, log_loss).withColumnRenamed(
        "loss", "log_loss"
    )
    return fits.select(*as_names(by), "n", "n_true", "intercept", "slope", "log_loss")


def scatter_points(df: DataFrame, x: str, y: str, by: Names = ()) -> DataFrame:
    """Select the group keys, `_x` and `_y` from rows with non-null keys and finite coordinates."""
    coordinates = {"_x": col(x).cast("double"), "_y": col(y).cast("double")}
    return measured(df, by, x, y).select(*as_names(by), *alias_columns(coordinates))


def grid_coordinate(low: Column, high: Column, points: int) -> Column:
    """Map the `point` index column to x, from `low` at index 0 to `high` at `points - 1`."""
    return low + col("point") * (high - low) / (points - 1)


class Loss(NamedTuple):
    """A convex per-point loss and its first two derivatives with respect to the fitted value.

    `stiffness` is a positive surrogate for the curvature, added to it to damp the Newton step.
    """

    value: Column
    slope: Column
    curvature: Column
    stiffness: Column


def _least_squares_start() -> dict[str, Column]:
    """Build aggregates for an initial least-squares fit, with slope 0 if numerically unstable."""
    x, y = col("_x"), col("_y")
    mean_x, mean_y, xx, xy = (
        weighted_sum(term) / F.sum("_count") for term in (x, y, x * x, x * y)
    )
    var_x = xx - mean_x * mean_x
    slope = when(var_x > 1e-9 * xx, (xy - mean_x * mean_y) / var_x).otherwise(0.0)
    return {"_centre": mean_x, "_level": mean_y, "_tilt": nanvl(slope, lit(0.0))}


def _fit_lines(
    points: Points, start: DataFrame, loss: Callable[[Column, Column], Loss]
) -> DataFrame:
    """Add the fitted `intercept`, `slope` and mean `loss` for each group where `_has_fit` is true.

    The state holds the best line so far with its nine aggregates, and the next candidate line.
    `start` provides the initial line as `_centre`, `_level` and `_tilt`.
    """
    offset = col("_x") - col("_centre")
    loss_terms = loss(col("_level") + col("_tilt") * offset, col("_y"))._asdict()
    powers = [lit(1.0), offset, offset * offset]
    aggregates = {
        f"_{term}_{power}": weighted_sum(loss_terms[term] * powers[power])
        / F.sum("_count")
        for term, num_powers in _POWERS.items()
        for power in range(num_powers)
    }
    null_columns = [
        *(f"_best_{name}" for name in _LINE + _SUMS),
        "_gain",
        "_drop",
        "_turn",
    ]
    state = start.withColumns(
        {
            **dict.fromkeys(null_columns, lit(None).cast("double")),
            "_damping": lit(1.0),
            CONVERGED: ~col("_has_fit"),
        }
    )
    steps = [*_accept_or_reject_step(), *_newton_step()]

    def update_state(evaluated_df: DataFrame) -> DataFrame:
        return reduce(lambda df, columns: df.withColumns(columns), steps, evaluated_df)

    state = points.settle(state, aggregates, update_state, MAX_PASSES)
    intercept = _best_column("level") - _best_column("tilt") * _best_column("centre")
    return state.withColumns(
        {
            "intercept": intercept,
            "slope": _best_column("tilt"),
            "loss": _best_column("value_0"),
        }
    )


def _accept_or_reject_step() -> Iterator[dict[str, Column]]:
    """Accept a candidate that lowers the loss and reduce the damping; otherwise increase it."""
    # Near the optimum the improvement is below rounding error, so check the gradient instead.
    gradient = col("_slope_0") * col("_drop") + col("_slope_1") * col("_turn")
    gain = col("_gain")
    best_loss = _best_column("value_0")
    has_smaller_gradient = (gain < 1e-12 * best_loss) & (F.abs(gradient) < gain / 2)
    yield {
        "_is_better": best_loss.isNull()
        | (col("_value_0") < best_loss)
        | has_smaller_gradient
    }

    def if_better(new: Column, old: Column) -> Column:
        return when(col("_is_better"), new).otherwise(old)

    updates = {
        f"_best_{name}": if_better(col(f"_{name}"), _best_column(name))
        for name in _LINE + _SUMS
    }
    increased_damping = greatest("_damping", lit(1e-6)) * 4
    yield {**updates, "_damping": if_better(col("_damping") / 10, increased_damping)}


def _newton_step() -> Iterator[dict[str, Column]]:
    """Take a damped Newton step from the best line to get a candidate and its predicted gain."""
    weight, moment1, moment2 = (
        _best_column(f"curvature_{power}")
        + col("_damping") * _best_column(f"stiffness_{power}")
        for power in range(3)
    )
    central_moment = greatest(moment2 - moment1 / weight * moment1, 1e-15 * moment2)
    yield {
        "_shift": moment1 / weight,
        "_spread": central_moment,
        "_drop": _best_column("slope_0") / weight,
    }

    shift = col("_shift")
    level_step = col("_drop")
    slope_gradient = _best_column("slope_1") - shift * _best_column("slope_0")
    slope_step = slope_gradient / col("_spread")
    gain = level_step * _best_column("slope_0") + slope_step * slope_gradient
    yield {
        "_centre": _best_column("centre") + shift,
        "_level": _best_column("level") + _best_column("tilt") * shift - level_step,
        "_tilt": _best_column("tilt") - slope_step,
        "_turn": slope_step,
        "_gain": gain,
        CONVERGED: gain <= 1e-22 * (1 + _best_column("value_0")),
    }


def _best_column(name: str) -> Column:
    return col(f"_best_{name}")
