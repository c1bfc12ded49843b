"""Resample irregular events into regular time series."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when

from tallyframe.columns import Names, alias_columns, as_names, not_null
from tallyframe.functions.dates import (
    Step,
    time_bucket_index,
    step_start,
    timestamp_ntz_literal,
)
from tallyframe.operators.grouping import group_aggregate
from tallyframe.plans import folds
from tallyframe.plans.ordered import order_aggregated_groups

# Statistics that are 0 rather than null for an empty time bucket.
_ZERO_WHEN_EMPTY = ("size", "count", "nunique", "sum")


def date_range(
    spark: SparkSession,
    start: datetime,
    end: datetime,
    step: timedelta,
    name: str = "time",
) -> DataFrame:
    """Generate timezone-naive timestamps `step` apart, from `start` up to and including `end`."""
    steps_df = spark.range(max((end - start) // step + 1, 0))
    return steps_df.select(
        (timestamp_ntz_literal(start) + lit(step) * col("id")).alias(name)
    )


def resample(
    df: DataFrame,
    time: str,
    step: Step,
    by: Names = (),
    /,
    *,
    carry: Mapping[str, str] | None = None,
    **named: tuple[str, str | float],
) -> DataFrame:
    """Aggregate each group into time buckets from its first to last event, including empty ones.

    Aggregates are specified as in `group_aggregate`, and `time` becomes the bucket's start time.
    `carry` maps extra output columns to the aggregates they forward-fill. Rows with a null key or
    time are excluded.
    """
    by, carry = as_names(by), carry or {}
    bucketed_df = df.filter(not_null(*by, time)).withColumn(
        "_step", time_bucket_index(time, step)
    )
    aggregated_df = group_aggregate(bucketed_df, [*by, "_step"], dropna=False, **named)
    buckets = order_aggregated_groups(aggregated_df, "_step", by)
    buckets = buckets.windowed(
        lambda window: {"_next": lead("_step").over(window)}, after=1
    )
    if carry:
        forward_fills = {
            name: folds.last_non_null(source, "_step") for name, source in carry.items()
        }
        buckets = buckets.scan(running=forward_fills)

    # Fill gaps by having each non-empty bucket also emit the empty buckets that follow it.
    gap_end = coalesce(col("_next") - 1, col("_step"))
    exploded_df = buckets.select("*", explode(sequence("_step", gap_end)).alias("_at"))
    values = {}
    for name, (_, statistic) in named.items():
        fill_value = 0 if statistic in _ZERO_WHEN_EMPTY else None
        values[name] = when(col("_at") == col("_step"), col(name)).otherwise(fill_value)
    return exploded_df.select(
        *by, step_start("_at", step).alias(time), *alias_columns(values), *carry
    )
