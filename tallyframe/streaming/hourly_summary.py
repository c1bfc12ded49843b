"""Streaming hourly ride aggregates for a live line chart.

A deduplication table, partitioned by start date, records each counted ride with its batch ID.
A replayed batch ignores its own entries, so that table does not need transactional writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions import statistics
from tallyframe.functions.dates import HOUR, date_of, floor_time, month_start
from tallyframe.plans.staging import staged
from tallyframe.sources.files import read_files
from tallyframe.sources.folders import Folder
from tallyframe.sources.store import Transaction, Store
from tallyframe.streaming.live import stream_to_store

DEDUP_TABLE = "counted"


def start_hourly_summary(
    rides: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ride count, revenue and max duration per city and hour, counting each ride once."""
    columns = ["ride_id", "started_at", "city", "fare", "duration_s"]
    return stream_to_store(
        rides.select(*columns), output_path, _add_rides, trigger_interval
    )


def read_hourly_summary(store: Store) -> DataFrame:
    return store.read("hours").drop("month")


def _add_rides(batch: DataFrame, draft: Transaction) -> None:
    merge_aggs = {
        "rides": F.sum("rides"),
        "revenue": F.sum("revenue").cast("decimal(20,2)"),
        "longest_s": F.max("longest_s"),
    }
    dedup_dir = draft.store.root / DEDUP_TABLE
    batch_id = draft.state.progress["batch"]
    with staged(filter_unprocessed_rides(batch, dedup_dir, batch_id)) as rides:
        hourly_groups = rides.fillna({"city": "unknown"}).groupBy(
            month_start("started_at").alias("month"),
            "city",
            floor_time("started_at", HOUR).alias("hour_start"),
        )
        updates = hourly_groups.agg(
            count("*").alias("rides"),
            statistics.total("fare").alias("revenue"),
            F.max("duration_s").alias("longest_s"),
        )
        draft.merge("hours", updates, ["city", "hour_start"], "month", merge_aggs)
        entries = rides.select("ride_id", date_of("started_at").alias("day"))
        entries = entries.withColumn("batch", lit(batch_id).cast("long"))
        entries.hint("rebalance", "day").write.parquet(
            dedup_dir.path, "append", partitionBy="day"
        )


def filter_unprocessed_rides(
    batch: DataFrame, dedup_dir: Folder, number: int
) -> DataFrame:
    """Return the batch's distinct rides, excluding those recorded by batches before `number`.

    Duplicates share a start time, so only the partitions for this batch's start dates are read.
    """
    rides = batch.distinct()
    partitions = (
        f"day={day}"
        for (day,) in batch.select(date_of("started_at")).distinct().collect()
    )
    paths = [
        f"{dedup_dir.path}/{partition}"
        for partition in partitions
        if dedup_dir.has(partition)
    ]
    if not paths:
        return rides
    processed_rides = read_files(
        batch.sparkSession, paths, "ride_id bigint, batch bigint"
    )
    return rides.join(processed_rides.filter(col("batch") < number), "ride_id", "anti")
