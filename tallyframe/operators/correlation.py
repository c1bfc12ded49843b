"""Correlation matrices in long format. Each column pair uses all rows where both are finite."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    signum,
    sqrt,
    when,
)

from tallyframe.columns import alias_columns, not_null, record
from tallyframe.functions import statistics
from tallyframe.functions.missing import finite
from tallyframe.functions.numbers import ratio
from tallyframe.operators.ranking import factorize, average_rank
from tallyframe.plans import folds
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordered import order_aggregated_groups
from tallyframe.plans.staging import stage, stage_by_key


def pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n`, `covariance` and `r` for every ordered column pair `x`, `y` in one pass."""
    numeric_df = _finite_doubles(df, columns)
    pairs = {
        (x, y): (col(x), col(y)) for x, y in combinations_with_replacement(columns, 2)
    }
    upper_triangle_df = _correlate(numeric_df, pairs)
    symmetric_pairs = array_distinct(array(record(x="x", y="y"), record(x="y", y="x")))
    r = when(col("x") == col("y"), signum("r")).otherwise(col("r"))
    return upper_triangle_df.withColumn("r", r).select(
        inline(symmetric_pairs), "n", "covariance", "r"
    )


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n` and the rank correlation `rho` for each pair with `x` before `y` in `columns`.

    Ranks are computed over each pair's complete rows only, and ties get their average rank.
    """
    numeric_df = _finite_doubles(df, columns)
    ranks_df = _pairwise_ranks(numeric_df)
    # Stage each column's ranks separately so low-cardinality ones are recognised as broadcastable.
    rank_tables = stage_by_key(ranks_df, "_index")
    ranked_df = numeric_df
    for index, name in enumerate(columns, 1):
        lookup_df = rank_tables.get(index, ranks_df.drop("_index").limit(0))
        ranked_df = lookup_join(
            ranked_df,
            lookup_df.toDF(name, f"_ranks_{name}"),
            name,
            sample_from=numeric_df,
        )
    pairs = {
        (x, y): (col(f"_ranks_{x}")[y], col(f"_ranks_{y}")[x])
        for x, y in combinations(columns, 2)
    }
    return _correlate(ranked_df, pairs).select("x", "y", "n", col("r").alias("rho"))


def kendall(df: DataFrame, ordinal: str, columns: Sequence[str]) -> DataFrame:
    """Compute `n` and Kendall's `tau` (tau-b) between `ordinal` and each column `x`.

    Columns that have no complete row with `ordinal` are omitted.

    Tau is defined over all row pairs, but these are never materialised. The values of `ordinal`
    are encoded as integers, and two codes are ordered by their highest differing bit. For each
    bit, cumulative counts over `x` give the concordant minus discordant pairs. The cost grows with
    the number of bits, so `ordinal` should be the column with the lowest cardinality.
    """
    numeric_df = _finite_doubles(df, [ordinal, *columns]).withColumnRenamed(
        ordinal, "_y"
    )
    long_df = numeric_df.unpivot(["_y"], list(columns), "x", "_x").filter(
        not_null("_x", "_y")
    )
    counts_df = stage(
        long_df.groupBy("x", "_x", "_y").agg(count("*").cast("double").alias("_n"))
    )

    encoded_df = factorize(counts_df, "_y", "_code")
    num_bits = max((encoded_df.agg(F.max("_code")).first()[0] or 0).bit_length(), 1)
    bit_value = getbit("_code", "_bit")
    bit_counts_df = (
        encoded_df.withColumn("_bit", explode(lit(list(range(num_bits)))))
        .groupBy(
            "x", "_bit", expr("shiftright(_code, _bit + 1)").alias("_shared_bits"), "_x"
        )
        .agg(
            F.sum(col("_n") * bit_value).alias("_high"),
            F.sum(col("_n") * (1 - bit_value)).alias("_low"),
        )
    )
    running_counts = {"_highs": folds.total("_high"), "_lows": folds.total("_low")}
    bit_counts_df = (
        order_aggregated_groups(bit_counts_df, "_x", ["x", "_bit", "_shared_bits"])
        .scan(running=running_counts)
        .frame
    )
    net_concordant = col("_high") * col("_lows") - col("_low") * col("_highs")
    scores_df = bit_counts_df.groupBy("x").agg(F.sum(net_concordant).alias("_score"))

    def count_untied_pairs(axis: str) -> DataFrame:
        ties_df = counts_df.groupBy("x", axis).agg(F.sum("_n").alias("_n"))
        num_untied = (F.sum("_n") ** 2 - F.sum(col("_n") ** 2)) / 2
        return ties_df.groupBy("x").agg(
            F.sum("_n").cast("long").alias("n"), num_untied.alias(axis)
        )

    totals_df = scores_df.join(count_untied_pairs("_x"), "x").join(
        count_untied_pairs("_y"), ["x", "n"]
    )
    return totals_df.select(
        "x", "n", ratio("_score", sqrt("_x") * sqrt("_y")).alias("tau")
    )


def _finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(finite(col(name).cast("double")).alias(name) for name in columns)
    )


def _pairwise_ranks(numeric_df: DataFrame) -> DataFrame:
    """Rank each column's values among the rows where each other column is non-null.

    Returns one row per 1-based column `_index` and distinct `_value`.
    """
    columns = numeric_df.columns
    not_null_flags = {f"_with_{name}": col(name).isNotNull() for name in columns}
    long_df = numeric_df.withColumns(not_null_flags).unpivot(
        list(not_null_flags), columns, "_column", "_value"
    )
    counts = long_df.filter(col("_value").isNotNull()).groupBy("_column", "_value")
    counts = counts.agg(*(count_if(flag).alias(flag) for flag in not_null_flags))
    cumulative = order_aggregated_groups(counts, "_value", "_column").scan(
        running={f"_up_to_{name}": folds.total(f"_with_{name}") for name in columns}
    )
    ranks = record(
        **{name: average_rank(f"_up_to_{name}", f"_with_{name}") for name in columns}
    )
    index = array_position(lit(columns), col("_column"))
    return cumulative.select(index.alias("_index"), "_value", ranks.alias("_ranks"))


def _correlate(
    df: DataFrame, pairs: dict[tuple[str, str], tuple[Column, Column]]
) -> DataFrame:
    """Correlate all pairs in a single aggregation by exploding each row into one row per pair."""
    null_double = lit(None).cast("double")
    pair_structs = [record(a=a, b=b) for a, b in pairs.values()]
    exploded_df = df.select(posexplode(array(*pair_structs)))
    # Add a null placeholder row per pair so every pair appears even when the input is empty.
    placeholders = array_repeat(record(a=null_double, b=null_double), len(pairs))
    exploded_df = exploded_df.union(
        df.sparkSession.range(1, numPartitions=1).select(posexplode(placeholders))
    )

    aggregates = {
        "n": count(col("col.a") + col("col.b")),
        "covariance": statistics.covariance("col.a", "col.b"),
        "r": statistics.correlation("col.a", "col.b"),
    }
    x_name, y_name = (get(lit(list(names)), "pos") for names in zip(*pairs))
    pair_stats_df = exploded_df.groupBy("pos").agg(*alias_columns(aggregates))
    return pair_stats_df.select(x_name.alias("x"), y_name.alias("y"), *aggregates)
