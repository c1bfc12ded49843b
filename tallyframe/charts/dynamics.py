"""Time series breakdowns: concurrency curves, waterfalls and seasonal decompositions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tallyframe.columns import Names, alias_columns, as_names, not_null, record
from tallyframe.functions.dates import (
    MICROSECOND,
    Step,
    date_of,
    epoch_micros,
    month_start,
    time_bucket_index,
    step_start,
)
from tallyframe.functions.missing import known
from tallyframe.functions.numbers import floor_divide, ratio
from tallyframe.operators.resampling import resample
from tallyframe.plans import folds
from tallyframe.plans.ordered import order_aggregated_groups

WATERFALL_STEPS = ("opening", "new", "returned", "grew", "shrank", "lost", "guests")


def concurrency_curve(
    df: DataFrame, start: str, end: str, step: timedelta, by: Names = ()
) -> DataFrame:
    """Count active intervals per time bucket, from each group's first active bucket to its last.

    Intervals are half-open: [start, end). Each `step_start` has the number `n` of intervals that
    overlap the bucket, `mean_active`, `peak_active`, and `peak_at`, when the peak is first reached.
    A single sweep over the start and end events avoids a self-join of overlapping intervals.
    """
    by, step_us = as_names(by), step // MICROSECOND
    intervals = df.filter(not_null(*by) & (col(start) < col(end)))
    events = (
        record(_at=epoch_micros(ts), _change=lit(c))
        for ts, c in ((start, 1), (end, -1))
    )
    grouped_events = intervals.select(*by, inline(array(*events))).groupBy(*by, "_at")
    deltas = grouped_events.agg(
        F.sum("_change").alias("_change"), count_if(col("_change") > 0).alias("_starts")
    )
    segments = (
        order_aggregated_groups(deltas, "_at", by)
        .windowed(lambda window: {"_until": lead("_at").over(window)}, after=1)
        .scan(running={"_active": folds.total("_change")})
    )
    first, last = (floor_divide(ts, lit(step_us)) for ts in ("_at", col("_until") - 1))
    bucketed = segments.select("*", explode(sequence(first, last)).alias("_step"))

    bucket_start = col("_step") * step_us
    active = col("_active")
    seg_start = greatest("_at", bucket_start)
    seg_end = least("_until", bucket_start + step_us)
    peak = F.min(record(less=-active, at=seg_start))
    aggregates = {
        "step_start": step_start("_step", step),
        "n": F.sum(when(seg_start == bucket_start, active).otherwise(col("_starts"))),
        "mean_active": F.sum(active * ((seg_end - seg_start) / step_us)),
        "peak_active": F.max(active),
        "peak_at": when(F.max(active) > 0, step_start(peak["at"], MICROSECOND)),
    }
    return bucketed.groupBy(*by, "_step").agg(*alias_columns(aggregates)).drop("_step")


def waterfall(df: DataFrame, member: str, time: str, amount: str) -> DataFrame:
    """Break down the monthly change in total positive amounts into the seven `WATERFALL_STEPS`.

    The previous month's total is followed by new, reactivated, expanded, contracted and churned
    members, then by rows with a null member. `level` is the running total over the steps.
    """
    payments = df.filter(not_null(time) & (known(df, amount) > 0))
    monthly = payments.groupBy(member, month_start(time).alias("month"))
    monthly = monthly.agg(F.sum(amount).alias("_paid"))
    member_window = Window.partitionBy(member).orderBy("month")
    month = col("month")
    next_month = add_months("month", 1)
    paid = col("_paid")
    last_paid_month = lag("month").over(member_window)
    prev_paid = when(
        last_paid_month == add_months(month, -1), lag(paid).over(member_window)
    )
    is_guest = col(member).isNull()
    monthly = monthly.withColumns(
        {
            "_change": paid - coalesce(prev_paid, lit(0)),
            "_comes": when(is_guest, "guests")
            .when(last_paid_month.isNull(), "new")
            .when(prev_paid.isNull(), "returned")
            .when(paid > prev_paid, "grew")
            .otherwise("shrank"),
            "_goes": when(lead("month").over(member_window) == next_month, None)
            .when(is_guest, "guests")
            .otherwise("lost"),
        }
    )
    entries = array(
        record(month=month, name="_comes", amount="_change"),
        record(month=next_month, name="_goes", amount=-paid),
        record(month=next_month, name=lit("opening"), amount=paid),
    )
    step_cols = {
        name: when(col("name") == name, col("amount")) for name in WATERFALL_STEPS
    }
    aggregates = {name: (name, "sum") for name in WATERFALL_STEPS}
    amounts = monthly.select(inline(entries)).withColumns(step_cols)
    totals = resample(amounts, "month", "month", **aggregates)

    def build_bar(step_number: int, name: str) -> Column:
        level = sum(map(col, WATERFALL_STEPS[:step_number]))
        return record(
            step=lit(step_number), step_name=lit(name), amount=name, level=level
        )

    bars = array(*(build_bar(*entry) for entry in enumerate(WATERFALL_STEPS, 1)))
    # Drop the extra month generated after the last month with payments.
    totals = totals.filter(month < totals.agg(F.max("month")).scalar())
    return totals.select(date_of("month").alias("month"), inline(bars))


def seasonal_decompose(
    series: DataFrame, time: str, value: str, step: Step, period: int, by: Names = ()
) -> DataFrame:
    """Add `trend`, `seasonal` and `remainder` columns using classical multiplicative decomposition.

    `series` must have one row per step, as produced by `resample`, so a group's size is bounded by
    its time range. The trend is a centred moving average over one period and is null near both
    ends. Seasonal factors average 1, and are null unless every phase has a positive trend value.
    """
    by, half = as_names(by), period // 2
    group_window = Window.partitionBy(*by)
    window = group_window.orderBy(time)
    edge_sum = lag(value, half).over(window) + lead(value, half).over(window)
    # For an even period, the window spans one extra step and both endpoints get half weight.
    total = (
        F.sum(value).over(window.rowsBetween(-half, half))
        - edge_sum * (1 - period % 2) / 2
    )
    phase = pmod(time_bucket_index(time, step), lit(period))
    df = series.withColumns({"trend": ratio(total, lit(period)), "_phase": phase})

    phase_window = Window.partitionBy(*by, "_phase")
    raw_factor = avg(when(col("trend") > 0, ratio(value, "trend"))).over(phase_window)
    first_row_factor = when(col(time) == F.min(time).over(phase_window), raw_factor)
    df = df.withColumns({"_raw": raw_factor, "_once": first_row_factor})
    has_all_phases = count("_once").over(group_window) == period
    seasonal_factor = ratio("_raw", avg("_once").over(group_window))
    df = df.withColumn("seasonal", when(has_all_phases, seasonal_factor))
    remainder = ratio(value, col("trend") * col("seasonal"))
    return df.withColumn("remainder", remainder).drop("_phase", "_raw", "_once")
