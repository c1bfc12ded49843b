"""Ride and telemetry inputs shared across queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tallyframe.columns import ColumnOrName, Names, as_column
from tallyframe.functions.missing import finite
from tallyframe.plans.ordered import OrderedGroups, order_groups
from tallyframe.sources.tables import read_table

RIDE_ORDER = ("started_at", "ride_id")
READING_ORDER = ("read_at", "reading_id")
VEHICLE_KINDS = ("bike", "cargo", "ebike", "scooter")


def read_unique_rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `ride_id` and `columns`, deduplicated. Rows sharing an ID are exact duplicates."""
    return read_table(spark, data_dir, "rides", "ride_id", *columns).distinct()


def rider_histories(rides: DataFrame) -> OrderedGroups:
    """Return each rider's deduplicated rides in time order."""
    return order_groups(rides, RIDE_ORDER, "rider_id", drop_copies=True)


def rider_and_guest_histories(
    rides: DataFrame, order_by: Names = RIDE_ORDER
) -> OrderedGroups:
    """Like `rider_histories`, but put each guest ride in its own group to avoid null-key skew."""
    keyed_rides = rides.withColumn(
        "guest_ride", when(isnull("rider_id"), col("ride_id"))
    )
    return order_groups(
        keyed_rides, order_by, ["rider_id", "guest_ride"], drop_copies=True
    )


def sensor_series(spark: SparkSession, data_dir: str, *sensors: str) -> OrderedGroups:
    """Return each vehicle's readings in time order, with non-finite `sensors` values set to null."""
    readings = read_table(
        spark, data_dir, "telemetry", "vehicle_id", *READING_ORDER, *sensors
    )
    readings = readings.withColumns({sensor: finite(sensor) for sensor in sensors})
    return order_groups(readings, READING_ORDER, "vehicle_id")


def ride_end() -> Column:
    return col("started_at") + lit(timedelta(seconds=1)) * col("duration_s")


def as_money(amount: ColumnOrName) -> Column:
    """Cast `amount` to the decimal type used to report fare totals."""
    return as_column(amount).cast("decimal(20,2)")
