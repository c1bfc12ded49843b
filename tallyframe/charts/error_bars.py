"""Bootstrap confidence intervals for group means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyframe.columns import Names, as_names
from tallyframe.functions.missing import measured
from tallyframe.functions.numbers import clip, ratio
from tallyframe.functions.statistics import sorted_quantile

# Limits the number of Poisson draws held in one Arrow batch.
DRAWS_PER_BATCH = 1_000_000


def bootstrap_means(
    df: DataFrame,
    column: str,
    by: Names = (),
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute the count `n`, `mean` and percentile interval (`ci_low`, `ci_high`) per group.

    Uses the Poisson bootstrap: each resample gives a row a Poisson(1) weight, so a value that
    occurs c times gets a Poisson(c) weight. The cost scales with the number of distinct values,
    and the draws are deterministic given the group, value and seed.
    """
    by = as_names(by)
    valid_df = measured(df, by, column)
    counts = valid_df.groupBy(*by, col(column).cast("double").alias("_value"))
    counts = counts.agg(F.count("*").alias("_count"))
    seeded = counts.withColumn("_seed", xxhash64(lit(seed), *by, "_value"))

    def draw_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(DRAWS_PER_BATCH // resamples, 1)
        chunks = (
            b.slice(i, chunk_size)
            for b in batches
            for i in range(0, len(b), chunk_size)
        )
        for chunk in chunks:
            seed_counts = zip(chunk["_seed"].to_pylist(), chunk["_count"].to_pylist())
            # Prepend the observed count so that resample 0 is the original data.
            weights = [
                np.append(
                    count,
                    np.random.default_rng(row_seed % 2**64).poisson(count, resamples),
                )
                for row_seed, count in seed_counts
            ]
            yield chunk.append_column("_taken", pa.array(weights, pa.list_(pa.int64())))

    schema = StructType([*seeded.schema, *StructType.fromDDL("_taken array<bigint>")])
    weighted = seeded.mapInArrow(draw_weights, schema)
    weighted = weighted.select(
        *by, "_value", posexplode("_taken").alias("_resample", "_times")
    )
    means = weighted.groupBy(*by, "_resample").agg(
        F.sum("_times").alias("n"),
        ratio(F.sum(col("_value") * col("_times")), F.sum("_times")).alias("mean"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )

    is_observed = col("_resample") == 0
    mean = F.max(when(is_observed, col("mean")))
    resampled_means = sort_array(collect_list(when(~is_observed, col("mean"))))
    tail = (1 - confidence) / 2
    return means.groupBy(*by).agg(
        F.max(when(is_observed, col("n"))).alias("n"),
        mean.alias("mean"),
        clip(sorted_quantile(resampled_means, tail), F.min("_low"), mean).alias(
            "ci_low"
        ),
        clip(sorted_quantile(resampled_means, 1 - tail), mean, F.max("_high")).alias(
            "ci_high"
        ),
    )
