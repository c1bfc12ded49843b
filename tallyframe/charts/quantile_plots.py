"""Quantile-based charts: letter-value plots and normal Q-Q plots.

Rows with a null group key or a non-finite value are excluded.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, least, lit, map_from_arrays

from tallyframe.columns import Names, as_names
from tallyframe.functions.missing import measured
from tallyframe.operators.quantiles import quantile_rows


def letter_values(
    df: DataFrame, column: str, by: Names = (), num_levels: int = 8
) -> DataFrame:
    """Compute the nested boxes of a letter-value plot (Hofmann, Wickham and Kafadar 2017).

    These show more tail detail than a box plot. At `level` 1, `low` and `high` are the quartiles,
    and each further level halves the `tail` probability. Levels whose tail would contain less than
    one value are omitted.
    """
    by = as_names(by)
    tails = [0.5 ** (level + 1) for level in range(1, num_levels + 1)]
    probs = [*tails, *(1 - tail for tail in tails)]
    quantiles = quantile_rows(measured(df, by, column), column, probs, by)
    tail = least("p", 1 - col("p"))
    boxes = quantiles.groupBy(*by, "n", tail.alias("tail")).agg(
        F.min("quantile").alias("low"), F.max("quantile").alias("high")
    )
    level = array_position(lit(tails), col("tail")).cast("int").alias("level")
    return boxes.filter(col("n") * col("tail") >= 1).select(
        *by, level, "tail", "low", "high"
    )


def normal_qq_points(
    df: DataFrame, column: str, by: Names = (), num_points: int = 99
) -> DataFrame:
    """Return `observed` and standard normal `expected` quantiles at evenly spaced `p` values.

    The points of the Q-Q plot lie on a straight line if the values are normally distributed.
    """
    by = as_names(by)
    probs = [i / (num_points + 1) for i in range(1, num_points + 1)]
    z_scores = map_from_arrays(
        lit(probs), lit([NormalDist().inv_cdf(p) for p in probs])
    )
    quantiles = quantile_rows(measured(df, by, column), column, probs, by)
    return quantiles.select(
        *by,
        "p",
        z_scores[col("p")].alias("expected"),
        col("quantile").alias("observed"),
    )
