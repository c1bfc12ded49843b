"""Incrementally aggregate a file stream into stored tables with exactly-once semantics.

Late rows must never be dropped, so no watermark could evict entries from Spark's state store. The
output table holds the state instead: each micro-batch is aggregated, and only its changes are
written. The batch ID is recorded in the same commit, so a batch that Spark replays after a restart
is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.sources.store import Transaction, Store
from tallyframe.sources.tables import schema_of

# Spark ignores files that are this much older than the newest file. The default is one week.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in `input_dir` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(input_dir)


def stream_to_store(
    stream: DataFrame,
    output_path: str,
    update_fn: Callable[[DataFrame, Transaction], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start applying `update_fn` to each micro-batch as one commit to the store at `output_path`.

    With a `trigger_interval` such as "1 minute", the query runs until it is stopped. Without
    one, it processes all available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output_path)
        if batch_id > store.latest().progress.get("batch", -1):
            with store.commit(batch=batch_id) as transaction:
                update_fn(batch, transaction)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_path}/_stream").start()
