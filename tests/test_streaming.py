"""Streaming table tests for late data, duplicates, failures and restarts. All data is synthetic."""

import itertools
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe import cli
from tallyframe.sources.store import Store
from tallyframe.sources.tables import schema_of
from tallyframe.streaming.duration_histogram import (
    read_duration_histogram,
    start_duration_histogram,
)
from tallyframe.streaming.hourly_summary import (
    DEDUP_TABLE,
    filter_unprocessed_rides,
    read_hourly_summary,
    start_hourly_summary,
)
from tallyframe.streaming.live import read_file_stream
from tallyframe.streaming.vehicle_state import read_vehicle_state, start_vehicle_state
from tests.support import (
    NAN,
    assert_rows_equal,
    interrupt_after_commit,
    interrupt_before_commit,
    table,
)

NOON = datetime(2024, 6, 1, 12)
LAST_YEAR = datetime(2023, 1, 1, 8)


class FileStreamSource:
    """A file source where each `deliver` call writes one Parquet file, read as one micro-batch."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.name = name
        self.folder = base_dir / "inbox"
        self.output = str(base_dir / "live")
        self.store = Store(spark, self.output)
        self.numbers = itertools.count(1)
        self.folder.mkdir()

    def deliver(self, *rows):
        file_number = next(self.numbers)
        path = self.folder / f"{file_number}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema_of(self.name))), path
        )
        os.utime(path, (file_number, file_number))

    def stream(self):
        return read_file_stream(
            self.spark, str(self.folder), self.name, files_per_batch=1
        )


def make_ride(ride_id, started_at=NOON, **columns):
    return {"ride_id": ride_id, "started_at": started_at, "loaded_at": NOON, **columns}


def reading(reading_id, vehicle_id, read_at, **columns):
    return {
        "reading_id": reading_id,
        "vehicle_id": vehicle_id,
        "read_at": read_at,
        **columns,
    }


def test_hourly_summary_deduplicates_rides_across_batches_and_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "rides")
    paid_ride = make_ride(
        1, NOON + timedelta(minutes=59), city="A", fare=Decimal("2.50"), duration_s=60
    )
    source.deliver(paid_ride, paid_ride, make_ride(2))
    cheap_ride = make_ride(3, city="A", fare=Decimal("1.00"), duration_s=9)
    source.deliver(paid_ride, cheap_ride, make_ride(4, LAST_YEAR, city=""))
    source.deliver()
    with interrupt_before_commit(2), pytest.raises(StreamingQueryException):
        start_hourly_summary(source.stream(), source.output).awaitTermination()
    partial_summary_df = read_hourly_summary(source.store).select("city", "rides")
    assert_rows_equal(partial_summary_df, [("A", 1), ("unknown", 1)])

    start_hourly_summary(source.stream(), source.output).awaitTermination()
    expected = [
        ("A", NOON, 2, Decimal("3.50"), 60),
        ("unknown", NOON, 1, Decimal(0), None),
        ("", LAST_YEAR, 1, Decimal(0), None),
    ]
    assert_rows_equal(read_hourly_summary(source.store), expected)


def test_late_ride_reads_and_writes_only_affected_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "rides")
    source.deliver(*(make_ride(day, NOON - timedelta(days=day)) for day in range(120)))
    start_hourly_summary(source.stream(), source.output).awaitTermination()
    files_before = set(Path(source.output).rglob("*.parquet"))

    rows = [(0, NOON), (500, NOON), (501, NOON - timedelta(days=110))]
    batch_df = table(spark, "ride_id bigint, started_at timestamp_ntz", rows)
    unprocessed_df = filter_unprocessed_rides(
        batch_df, source.store.root / DEDUP_TABLE, number=1
    )
    assert_rows_equal(unprocessed_df, rows[1:])
    assert len(unprocessed_df.inputFiles()) == 2

    source.deliver(*(make_ride(*row) for row in rows))
    start_hourly_summary(source.stream(), source.output).awaitTermination()
    assert (
        len(set(Path(source.output).rglob("*.parquet")) - files_before)
        == 4
        < len(files_before) / 25
    )


def test_duration_histogram_is_idempotent_on_batch_replay(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "rides")
    riders_df = table(spark, "rider_id bigint, tariff string", [(1, "plus"), (2, None)])
    source.deliver(
        *(
            make_ride(1, rider_id=1, duration_s=s)
            for s in (0, 299, 300, 3599, 3600, -1, None)
        )
    )
    source.deliver(
        make_ride(1, rider_id=1, duration_s=0),
        *(make_ride(2, rider_id=r) for r in (2, 3, None)),
    )
    with interrupt_after_commit(1), pytest.raises(StreamingQueryException):
        start_duration_histogram(
            source.stream(), riders_df, source.output
        ).awaitTermination()

    start_duration_histogram(
        source.stream(), riders_df, source.output
    ).awaitTermination()
    expected_plus_rows = [
        ("plus", 0, 3),
        *(("plus", bucket, 1) for bucket in (1, 11, 12, -1, -2)),
    ]
    assert_rows_equal(
        read_duration_histogram(source.store), [*expected_plus_rows, ("unknown", -2, 3)]
    )


def test_late_reading_is_counted_without_overwriting_newer_values(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "telemetry")
    source.deliver(
        reading(5, 1, NOON, battery_pct=NAN, lock_state="riding"), reading(6, 2, NOON)
    )
    start_vehicle_state(source.stream(), source.output).awaitTermination()

    late_reading = reading(9, 1, LAST_YEAR, battery_pct=80.0)
    source.deliver(reading(4, 1, NOON, lock_state="locked"), late_reading)
    cli.main(
        [
            "stream",
            "vehicle_state",
            "--inbox",
            str(source.folder),
            "--output",
            source.output,
        ]
    )
    expected = [(1, 3, NOON, 80.0, LAST_YEAR, "riding"), (2, 1, NOON, None, None, None)]
    assert_rows_equal(read_vehicle_state(source.store), expected)
