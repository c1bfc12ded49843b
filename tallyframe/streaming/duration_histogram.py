"""Streaming histogram of ride durations per tariff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyframe.sources.store import Transaction, Store
from tallyframe.streaming.live import stream_to_store

BIN_SECONDS = 300
# Special bins for durations of an hour or more, negative durations and null durations.
LONG_BIN, NEGATIVE_BIN, MISSING_BIN = 12, -1, -2


def start_duration_histogram(
    rides: DataFrame,
    riders: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream maintaining the count `n` per tariff and duration `bin`.

    Input rows are not deduplicated.
    """
    tariffs = riders.select("rider_id", "tariff")

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        # Pre-aggregate to one row per rider and bin so that frequent riders do not skew the join.
        binned = batch.withColumn("bin", _duration_bin())
        counts = binned.groupBy("rider_id", "bin").agg(count("*").alias("n"))
        tariff_counts = counts.join(tariffs, "rider_id", "left").fillna(
            {"tariff": "unknown"}
        )
        tariff_counts = tariff_counts.select("tariff", "bin", "n")
        if "histogram" in txn.state.tables:
            tariff_counts = tariff_counts.unionByName(txn.read("histogram"))
        txn.replace(
            "histogram",
            tariff_counts.groupBy("tariff", "bin").agg(F.sum("n").alias("n")),
        )

    return stream_to_store(
        rides.select("rider_id", "duration_s"), output, process_batch, trigger_interval
    )


def read_duration_histogram(store: Store) -> DataFrame:
    return store.read("histogram")


def _duration_bin() -> Column:
    seconds = col("duration_s")
    bin_index = least(floor(seconds / BIN_SECONDS), lit(LONG_BIN)).cast("int")
    return (
        when(seconds >= 0, bin_index)
        .when(seconds < 0, NEGATIVE_BIN)
        .otherwise(MISSING_BIN)
    )
