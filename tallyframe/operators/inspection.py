"""Data profiling: column profiles, summary statistics, value counts and missing-value patterns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyframe.columns import Names, alias_columns, all_of, as_names, not_null, record
from tallyframe.functions import statistics
from tallyframe.functions.missing import finite, is_floating, is_missing, known
from tallyframe.functions.numbers import ratio
from tallyframe.operators.quantiles import quantiles
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.sizing import MAX_SKETCHES
from tallyframe.plans.staging import stage

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# 2^15 HyperLogLog registers give a standard error of 0.6% with a 16 KB sketch.
SKETCH_BITS = 15

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns of the given types, such as `NumericType` or `StringType`."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def value_ranges(df: DataFrame, *columns: str) -> dict[str, tuple[Any, Any]]:
    """Return the min and max of each column that has non-null values. Triggers one Spark job."""
    bounds = df.agg(*(struct(F.min(name), F.max(name)) for name in columns)).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, missing counts, exact distinct count and range.

    The table is scanned once to count each column's values; all metrics derive from those counts.
    """
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))
    slots = {f"_slot_{index}": dtype for index, dtype in enumerate(dtypes)}
    null_slots = {slot: lit(None).cast(dtype) for slot, dtype in slots.items()}

    def pack_cell(index: int, field: StructField) -> Column:
        value_slot = {f"_slot_{dtypes.index(field.dataType)}": col(field.name)}
        return record(_column=lit(index), **{**null_slots, **value_slot})

    long_df = df.select(
        inline(array(*(pack_cell(*entry) for entry in enumerate(df.schema))))
    )
    counts_df = long_df.groupBy("_column", *slots).count()

    def coalesce_slots(
        source_types: type | tuple[type, ...], target_type: str
    ) -> Column:
        matching_slots = [
            col(slot).cast(target_type)
            for slot, dtype in slots.items()
            if isinstance(dtype, source_types)
        ]
        return coalesce(*matching_slots, lit(None).cast(target_type))

    def count_rows_where(condition: Column) -> Column:
        return statistics.total(when(condition, col("count")))

    number = coalesce_slots(NumericType, "double")
    text = coalesce_slots(StringType, "string")
    time = coalesce_slots(_TIME_TYPES, "timestamp_ntz")
    is_null = all_of(col(slot).isNull() for slot in slots)
    count_exprs = {
        "n_rows": F.sum("count"),
        "n_null": count_rows_where(is_null),
        "n_nan": count_rows_where(isnan(number)),
        "n_infinite": count_rows_where(F.abs(number) == float("inf")),
        "n_distinct": count_if(~is_null & ~isnan(number)),
    }
    range_exprs = {}
    for name, value in {"number": finite(number), "text": text, "time": time}.items():
        range_exprs[f"min_{name}"], range_exprs[f"max_{name}"] = F.min(value), F.max(
            value
        )
    stats_df = counts_df.groupBy("_column").agg(
        *alias_columns(count_exprs), *alias_columns(range_exprs)
    )

    # Build the rows from the schema so every column appears even when the table is empty.
    column_metadata = [
        record(_column=lit(index), column_name=lit(name), data_type=lit(dtype))
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    zero_filled = {name: coalesce(name, lit(0)) for name in count_exprs}
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*column_metadata)))
        .join(broadcast(stats_df), "_column", "left")
        .select("column_name", "data_type", *alias_columns(zero_filled), *range_exprs)
    )


def describe(
    df: DataFrame, columns: Sequence[str], percentiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return summary statistics and exact quantiles of finite values, one row per numeric column."""
    numeric_df = df.select(
        *(finite(col(name).cast("double")).alias(name) for name in columns)
    )
    summary_stats = {
        "n": "count",
        "total": "sum",
        "mean": "mean",
        "std": "std",
        "minimum": "min",
    }

    def summarise_column(name: str) -> Column:
        aggregates = {
            label: statistics.AGGREGATES_BY_NAME[statistic](name)
            for label, statistic in summary_stats.items()
        }
        return record(column_name=lit(name), **aggregates, maximum=F.max(name))

    summaries_df = numeric_df.agg(
        array(*map(summarise_column, columns)).alias("_all")
    ).select(inline("_all"))
    long_df = numeric_df.unpivot([], list(columns), "column_name", "x")
    quantiles_df = quantiles(long_df, "x", percentiles, "column_name").drop("n")
    result_df = summaries_df.join(broadcast(quantiles_df), "column_name", "left")
    return result_df.select("column_name", *summary_stats, *percentiles, "maximum")


def value_counts(df: DataFrame, columns: Names, dropna: bool = False) -> DataFrame:
    """Count each value per column, with its share of all rows and of non-missing rows."""
    columns = as_names(columns)
    strings_df = df.select(
        *(known(df, name).cast("string").alias(name) for name in columns)
    )
    long_df = strings_df.unpivot([], columns, "column_name", "category")
    counts_df = long_df.groupBy("column_name", "category").agg(count("*").alias("n"))
    non_missing_count = when(col("category").isNotNull(), col("n"))
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n").alias("_all"), F.sum(non_missing_count).alias("_known")
    )
    shares_df = counts_df.join(broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        ratio("n", "_all").alias("share_all"),
        ratio(non_missing_count, "_known").alias("share_known"),
    )
    return shares_df.filter(not_null("category")) if dropna else shares_df


def modes(df: DataFrame, column: str, by: Names = ()) -> DataFrame:
    """Return each group's non-missing modes, with their count `n` and the number of tied `modes`.

    Values are counted and then grouped by frequency, so the work stays distributed even when all
    values tie.
    """
    by = as_names(by)
    non_missing_df = df.filter(not_null(*by) & ~is_missing(df, column))
    counts_df = stage(non_missing_df.groupBy(*by, column).agg(count("*").alias("n")))
    ties_df = counts_df.groupBy(*by, "n").agg(count("*").alias("modes"))
    max_counts_df = ties_df.groupBy(*by).agg(
        F.max("n").alias("n"), max_by("modes", "n").alias("modes")
    )
    return lookup_join(counts_df, max_counts_df, [*by, "n"], "inner")


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per missing-value `pattern`, a bit string with a 1 for each missing column."""
    flags = [is_missing(df, name).cast("int").alias(name) for name in columns]
    counts_df = df.groupBy(*flags).agg(count("*").alias("n_rows"))
    return counts_df.select(
        concat(*(col(name).cast("string") for name in columns)).alias("pattern"),
        sum(col(name) for name in columns).alias("n_missing"),
        "n_rows",
        ratio("n_rows", counts_df.agg(F.sum("n_rows")).scalar()).alias("share"),
    )


def approximate_distinct(df: DataFrame, columns: Sequence[str], by: Names) -> DataFrame:
    """Return each column's exact `n_present` and a HyperLogLog `estimate` of its distinct count.

    There is one row per group, and always an `is_total` row that merges the groups' sketches.
    Per-partition sketches are merged in two stages, so this scales to any number of partitions.
    """
    by = as_names(by)

    def summarise_column(name: str) -> Column:
        value = known(df, name)
        # Adding 0.0 normalises -0.0 to 0.0.
        hashed = xxhash64(value + 0.0 if is_floating(df, name) else value)
        sketch = hll_sketch_agg(when(value.isNotNull(), hashed), SKETCH_BITS)
        return record(column_name=lit(name), n_present=count(value), sketch=sketch)

    summaries = array(*map(summarise_column, columns)).alias("_columns")
    bucketed_df = df.withColumn("_team", floor(spark_partition_id() / MAX_SKETCHES))
    wide_df = bucketed_df.groupBy(*by, "_team").agg(summaries)
    wide_df = wide_df.unionByName(df.limit(0).agg(summaries), allowMissingColumns=True)
    long_df = wide_df.select(*by, "_team", inline("_columns"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    merged_df = long_df.groupingSets(
        [["column_name", *by], ["column_name"]], "column_name", *by
    ).agg(
        (grouping_id() > 0).alias("is_total"),
        F.sum("n_present").alias("n_present"),
        least(estimate, F.sum("n_present")).alias("estimate"),
        count("_team").alias("_teams"),
    )
    return merged_df.filter(col("is_total") | (col("_teams") > 0)).drop("_teams")
