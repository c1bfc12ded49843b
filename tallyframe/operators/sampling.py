"""Deterministic random sampling based only on each row's key and the seed.

`DataFrame.sample` returns different rows when the partitioning changes. Hashing the key makes these
samples reproducible across reruns, row orders and cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tallyframe.columns import Names, as_names
from tallyframe.operators.sorting import top_n_candidates


def draw(key_cols: Names, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *as_names(key_cols)), 11) / float(
        2**53
    )


def sample_fraction(
    df: DataFrame, key_cols: Names, fraction: float, seed: int
) -> DataFrame:
    """Sample each key independently with probability `fraction`, keeping all of its rows."""
    return df.filter(draw(key_cols, seed) < fraction)


def sample_rows(df: DataFrame, key_cols: Names, n: int, seed: int) -> DataFrame:
    """Sample exactly `n` distinct rows, or all if there are fewer. Duplicate rows count once."""
    hashed_df = df.withColumn("_draw", draw(key_cols, seed))
    candidates_df = (
        top_n_candidates(hashed_df, ["_draw"], n)
        .distinct()
        .orderBy("_draw", *as_names(key_cols))
    )
    return candidates_df.limit(n).drop("_draw")
