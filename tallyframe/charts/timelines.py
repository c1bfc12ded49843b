"""Time series charts: line, candlestick, autocorrelation, area, weekly heat map and cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    hour,
    inline,
    least,
    lit,
    sequence,
    weekday,
)

from tallyframe.columns import Names, alias_columns, as_names, not_null, record
from tallyframe.functions import statistics
from tallyframe.functions.dates import (
    Step,
    date_of,
    epoch_micros,
    floor_time,
    month_start,
    calendar_months_between,
)
from tallyframe.functions.missing import finite, known, measured
from tallyframe.functions.numbers import ratio
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.grouping import Aggregate, group_aggregate
from tallyframe.operators.inspection import value_ranges
from tallyframe.plans import folds
from tallyframe.plans.ordered import OrderedGroups
from tallyframe.plans.staging import stage


def downsample_line(
    df: DataFrame, time: str, value: str, tie_breaker: str, width: int, by: Names = ()
) -> DataFrame:
    """Downsample each series to four points per `pixel` column without changing the rendered line.

    Uses M4 aggregation (Jugel et al., VLDB 2014) to keep the `first`, `last`, `low` and `high`
    points, each as `<point>_at` and `<point>_y`. Ties on value go to the earliest point. All series
    share one time axis.
    """
    by = as_names(by)
    valid_df = measured(df, [*by, time], value)
    bounds = valid_df.agg(epoch_micros(F.min(time)), epoch_micros(F.max(time))).first()
    start, end = bounds[0] or 0, bounds[1] or 0
    # Integer arithmetic keeps pixel boundaries exact; use decimal only if a long would overflow.
    exact_type = "long" if (end - start) * width < 2**63 else "decimal(20,0)"
    scaled = (epoch_micros(time) - start).cast(exact_type) * width
    pixel = least(
        call_function("div", scaled, lit(max(end - start, 1))), lit(width - 1)
    )

    y = col(value).cast("double")
    sort_key = record(at=time, id=tie_breaker, y=y)
    points = {
        "first": F.min(sort_key),
        "last": F.max(sort_key),
        "low": F.min(record(y=y, at=time)),
        "high": F.min(record(depth=-y, at=time, y=y)),
    }
    per_pixel = valid_df.groupBy(*by, pixel.cast("int").alias("pixel")).agg(
        *alias_columns(points)
    )
    fields = {
        f"{name}_{axis}": col(name)[axis] for name in points for axis in ("at", "y")
    }
    return per_pixel.select(*by, "pixel", *alias_columns(fields))


def ohlc_candles(
    df: DataFrame, time: str, value: str, tie_breaker: str, step: Step, by: Names = ()
) -> DataFrame:
    """Compute `open`, `high`, `low`, `close` and count `n` of finite values per non-empty step."""
    by, order_by = as_names(by), [time, tie_breaker]
    aggregates = {
        "n": folds.size(),
        "open": folds.first_non_null(value, order_by),
        "high": folds.highest(value),
        "low": folds.lowest(value),
        "close": folds.last_non_null(value, order_by),
    }
    buckets = measured(df, [*by, time], value).groupBy(
        *by, floor_time(time, step).alias("start")
    )
    return buckets.agg(
        *(agg.of_group().alias(name) for name, agg in aggregates.items())
    )


def autocorrelation(
    series: OrderedGroups, column: str, lags: Sequence[int]
) -> DataFrame:
    """Compute the autocorrelation `r` of a regularly spaced series per group and `lag` (in rows).

    `n` counts the pairs in which both values are finite.
    """
    value = finite(col(column).cast("double"))

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"_lag_{lag}": F.lag(value, lag).over(window) for lag in lags}

    lag_structs = array(*(record(lag=lit(lag), _earlier=f"_lag_{lag}") for lag in lags))
    lagged = series.windowed(build_lag_columns, before=max(lags))
    pairs = lagged.select(*series.by, value.alias("_value"), inline(lag_structs))
    return pairs.groupBy(*series.by, "lag").agg(
        count(col("_value") + col("_earlier")).alias("n"),
        statistics.correlation("_value", "_earlier").alias("r"),
    )


def stacked_area(df: DataFrame, time: str, series: str, value: str) -> DataFrame:
    """Compute each series' `total` per `date` over a shared date range, stacked in series order.

    Each band spans `band_low` to `band_high` and has zero height on days with no rows.
    """
    valid_df = df.filter(not_null(time, series))
    daily = valid_df.groupBy(date_of(time).alias("date"), series)
    daily = stage(daily.agg(statistics.total(known(valid_df, value)).alias("total")))
    date_spine = daily.agg(sequence(F.min("date"), F.max("date"))).scalar()
    grid = daily.select(series).distinct().withColumn("_calendar", date_spine)
    grid = grid.select(explode("_calendar").alias("date"), series)
    filled = grid.join(daily, ["date", series], "left")
    filled = filled.withColumn("total", coalesce("total", lit(0)))
    band_high = F.sum("total").over(Window.partitionBy("date").orderBy(series))
    return filled.withColumns(
        {"band_low": band_high - col("total"), "band_high": band_high}
    )


def week_heat_map(
    df: DataFrame, time: str, by: Names = (), /, **named: Aggregate
) -> DataFrame:
    """Return the count `n` for all 168 `weekday` (Monday is 0) and `hour` cells per group.

    `intensity` is `n` divided by the group's maximum. Additional aggregates are named as in
    `group_aggregate`, and are null in empty cells.
    """
    by = as_names(by)
    hour_of_week = weekday(date_of(time)) * 24 + hour(time)
    valid_df = df.filter(not_null(*by, time)).withColumn("_cell", hour_of_week)
    counts = group_aggregate(
        valid_df, [*by, "_cell"], dropna=False, n=count("*"), **named
    )
    cells = complete_levels(counts, by, "_cell", range(7 * 24)).fillna({"n": 0})
    return cells.select(
        *by,
        floor(col("_cell") / 24).cast("int").alias("weekday"),
        (col("_cell") % 24).alias("hour"),
        "n",
        *named,
        ratio("n", F.max("n").over(Window.partitionBy(*by))).alias("intensity"),
    )


def cohort_retention(df: DataFrame, member: str, time: str) -> DataFrame:
    """Compute monthly `active` members and retention per `cohort` (the month of the first event).

    Each cohort has one row per `months_after` offset, up to the last month in the data.
    """
    valid_df = df.filter(not_null(member, time))
    # Deduplicate to one row per member and month, regardless of the member's event count.
    months = valid_df.select(member, month_start(time).alias("_month")).distinct()
    months = months.withColumn(
        "cohort", F.min("_month").over(Window.partitionBy(member))
    )
    counts = stage(months.groupBy("cohort", "_month").agg(count("*").alias("active")))
    _, last_month = value_ranges(counts, "_month").get("_month", (None, None))

    cells = counts.withColumn(
        "months_after", calendar_months_between("cohort", "_month")
    ).drop("_month")
    offsets = sequence(
        lit(0), calendar_months_between("cohort", lit(last_month).cast("date"))
    )
    cells = complete_levels(cells, "cohort", "months_after", offsets).fillna(
        {"active": 0}
    )
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    cohorts = cells.select(
        "cohort", "months_after", cohort_size.alias("cohort_size"), "active"
    )
    return cohorts.withColumn("retention", ratio("active", "cohort_size"))
