"""Mix sources to target weights by Poisson replication, using built-in Spark expressions.

A source's repetition rate is its target size divided by its current size. Each document's copy
count is drawn from a Poisson distribution with that mean, which handles both downsampling and
upsampling and meets the targets in expectation. All randomness is hash-based, so reruns and
retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tallyframe.columns import ColumnOrName, as_column, record
from tallyframe.llm.corpus import unwrap_rows, wrap_rows
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.sizing import shuffle_partitions
from tallyframe.plans.staging import with_column_evaluated_once, stage

# Beyond this many standard deviations, the tail probability is too small for a 52-bit draw.
POISSON_TAIL_STDDEVS = 12
# Above this rate, a document's copies are split across tasks in batches of this size.
COPIES_PER_BATCH = 16


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Compute the `size`, `target_share` and repetition `rate` for each `source`.

    Shares are `weights` normalized over the sources present; unlisted sources get 0. Without
    weights, shares are proportional to size raised to `exponent`, which upweights small sources.
    The mix is `epochs` times the corpus size. `size` is the size of each document (e.g. in
    tokens), with a minimum and default of 1. A null source is treated as its own group.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = lit(1) if size is None else greatest(as_column(size), lit(1))
    source_sizes = docs.groupBy(col(source).alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sources = stage(source_sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 0,
    annotate: bool = False,
) -> DataFrame:
    """Replicate each document at its source's `rate` and shuffle into a global random order.

    The order holds across partitions and the files written from them. `annotate` adds `rate`,
    `copies`, `copy` (zero-based) and the ascending `shuffle_key`. Sampling is seeded by key and
    text, including nulls, so duplicate rows get the same count. Sources without a rate are dropped.
    """
    cdf_lookup = rates.filter(col("rate") > 0).select("source", "rate")
    cdf_lookup = stage(_with_poisson_cdf(cdf_lookup))
    df = wrap_rows(docs, source=source, draw=xxhash64(lit(seed), key, text))
    df = lookup_join(df, cdf_lookup, "source", "inner", null_safe=True)

    uniform = (shiftrightunsigned("draw", 12) + 0.5) * 2.0**-52
    num_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob < uniform)
    )
    df = with_column_evaluated_once(df, "copies", num_copies).filter(col("copies") > 0)
    num_partitions = shuffle_partitions(docs.sparkSession)
    first, last = lit(0), col("copies") - 1
    if not cdf_lookup.filter(col("rate") > COPIES_PER_BATCH).isEmpty():
        batches = df.withColumn(
            "first", explode(sequence(first, last, lit(COPIES_PER_BATCH)))
        )
        df = batches.repartition(num_partitions, "draw", "first")
        first = col("first")
        last = least(last, first + COPIES_PER_BATCH - 1)
    df = df.withColumn("copy", explode(sequence(first, last)))
    df = df.withColumn("shuffle_key", shiftrightunsigned(xxhash64("draw", "copy"), 1))

    # Keys are uniform, so their high bits give balanced range partitions without a sampling pass.
    partition_id = shiftright(shiftright("shuffle_key", 32) * num_partitions, 31).cast(
        "int"
    )
    shuffled = df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return unwrap_rows(
        shuffled, *(("rate", "copies", "copy", "shuffle_key") if annotate else ())
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = when(lit(False), 0.0)
    for name, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(name), float(value))
    return weight.otherwise(0.0)


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add the Poisson CDF as the array column `cumulative`, starting at the count `fewest`.

    Uses the recurrence P(k) = P(k - 1) * rate / k. Starting near the mean and normalizing at the
    end avoids exp(-rate), which underflows in double precision for rates above 745.
    """
    rate = col("rate")
    half_width = POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc["chance"] * rate / count
        total = element_at(acc["totals"], -1) + mass
        return record(chance=mass, totals=array_append(acc["totals"], total))

    def normalize(acc: Column) -> Column:
        return transform(
            acc["totals"], lambda total: total / element_at(acc["totals"], -1)
        )

    initial = record(chance=lit(1.0), totals=array(lit(1.0)))
    cdf = aggregate(
        sequence(min_count + 1, ceil(rate + half_width)), initial, accumulate, normalize
    )
    return rates.withColumns({"fewest": min_count, "cumulative": cdf})
