"""Track the last known values for each vehicle from a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyframe.columns import alias_columns, record
from tallyframe.functions.missing import known
from tallyframe.sources.store import Transaction, Store
from tallyframe.streaming.live import stream_to_store

TRACKED_COLUMNS = ("battery_pct", "lock_state")


def start_vehicle_state(
    readings: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each vehicle's reading count and latest non-missing values.

    Each value is stored with its reading's timestamp and ID, so a late reading never overwrites a
    newer one. Each micro-batch writes one row per vehicle present in that batch.
    """
    columns = ["reading_id", "vehicle_id", "read_at", *TRACKED_COLUMNS]
    return stream_to_store(
        readings.select(*columns), output_path, _upsert_readings, trigger_interval
    )


def read_vehicle_state(store: Store) -> DataFrame:
    return _merge_vehicle_states(store.read("vehicles")).select(
        "vehicle_id",
        "readings",
        "last_seen",
        col("battery_pct.value").alias("battery_pct"),
        col("battery_pct.at").alias("battery_at"),
        col("lock_state.value").alias("lock_state"),
    )


def _upsert_readings(batch: DataFrame, draft: Transaction) -> None:
    state_columns = {"readings": lit(1), "last_seen": col("read_at")}
    for name in TRACKED_COLUMNS:
        value = known(batch, name)
        state_columns[name] = when(
            value.isNotNull(), record(at="read_at", id="reading_id", value=value)
        )
    draft.upsert(
        "vehicles",
        batch.select("vehicle_id", *alias_columns(state_columns)),
        _merge_vehicle_states,
    )


def _merge_vehicle_states(states: DataFrame) -> DataFrame:
    latest_aggs = {name: F.max(name) for name in ("last_seen", *TRACKED_COLUMNS)}
    return states.groupBy("vehicle_id").agg(
        F.sum("readings").alias("readings"), *alias_columns(latest_aggs)
    )
