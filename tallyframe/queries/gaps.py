"""Dropping and filling missing values in readings, rides and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from tallyframe.functions.missing import finite
from tallyframe.operators import filling
from tallyframe.operators.combining import coalesce_tables
from tallyframe.operators.duplicates import drop_duplicates
from tallyframe.operators.filling import FillSpec
from tallyframe.plans.ordered import order_groups
from tallyframe.plans.staging import stage
from tallyframe.queries.inputs import READING_ORDER, sensor_series, read_unique_rides
from tallyframe.sources.tables import read_table


def drop_and_fill_missing(
    spark: SparkSession,
    data_dir: str,
    observation: Observation | str = "dropped_readings",
) -> DataFrame:
    """Keep readings with at least three of five values and fill the rest with per-column defaults.

    The same scan records how many rows each common drop rule would remove. The counts go to
    `observation`, which is an Observation or a metric name.
    """
    defaults = {
        "battery_pct": -1.0,
        "voltage": 0.0,
        "temp_c": 15.0,
        "odometer_km": None,
        "lock_state": "unknown",
    }
    readings = read_table(spark, data_dir, "telemetry")
    columns = list(defaults)
    drop_counts = filling.count_dropped(
        readings,
        columns,
        any_missing="any",
        all_missing="all",
        fewer_than_three_present=3,
    )
    return (
        filling.drop_missing(readings.observe(observation, *drop_counts), columns, 3)
        .withColumn("n_present", filling.count_present(readings, columns))
        .transform(filling.fill_constants, defaults)
        .select("reading_id", "n_present", *columns)
    )


DROP_AND_FILL_MISSING_SQL = """
SELECT reading_id,
       list_count([battery_pct, voltage, temp_c, odometer_km]) + (lock_state IS NOT NULL)::INTEGER
           AS n_present,
       coalesce(battery_pct, -1) AS battery_pct, coalesce(voltage, 0) AS voltage,
       coalesce(temp_c, 15) AS temp_c, odometer_km, coalesce(lock_state, 'unknown') AS lock_state
FROM (SELECT reading_id, lock_state, if(isnan(battery_pct), NULL, battery_pct) AS battery_pct,
             if(isnan(voltage), NULL, voltage) AS voltage,
             if(isnan(temp_c), NULL, temp_c) AS temp_c,
             if(isnan(odometer_km), NULL, odometer_km) AS odometer_km FROM telemetry)
WHERE n_present >= 3
"""


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backfill each vehicle's battery level, with and without a two-row limit."""
    readings = read_table(
        spark, data_dir, "telemetry", "vehicle_id", *READING_ORDER, "battery_pct"
    )
    fill_specs = {
        "filled_forward": FillSpec("forward"),
        "filled_backward": FillSpec("backward"),
        "forward_limited": FillSpec("forward", limit=2),
        "backward_limited": FillSpec("backward", limit=2),
    }
    series = order_groups(readings, READING_ORDER, "vehicle_id")
    filled = filling.fill_ordered(series, "battery_pct", **fill_specs)
    return filled.select("reading_id", "vehicle_id", *fill_specs)


FILL_FORWARD_BACKWARD_SQL = """
SELECT reading_id, vehicle_id,
       coalesce(v, lag(v IGNORE NULLS) OVER w) AS filled_forward,
       coalesce(v, lead(v IGNORE NULLS) OVER w) AS filled_backward,
       coalesce(v, lag(v) OVER w, lag(v, 2) OVER w) AS forward_limited,
       coalesce(v, lead(v) OVER w, lead(v, 2) OVER w) AS backward_limited
FROM (SELECT *, if(isnan(battery_pct), NULL, battery_pct) AS v FROM telemetry)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY read_at, reading_id)
"""


def fill_from_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing distances with the mean and the median per station and vehicle kind."""
    group_keys = ["station_id", "vehicle_kind"]
    rides = read_unique_rides(spark, data_dir, *group_keys, "distance_km")
    rides = rides.withColumn("distance_km", finite("distance_km"))
    # Both the aggregation and the fill read the rides, so stage them to deduplicate only once.
    filled = filling.fill_from_group(
        stage(rides), "distance_km", group_keys, by_mean="mean", by_median="median"
    )
    was_missing = col("distance_km").isNull().alias("was_missing")
    return filled.select("ride_id", was_missing, "by_mean", "by_median")


FILL_FROM_GROUP_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, station_id, vehicle_kind,
           CASE WHEN isfinite(distance_km) THEN distance_km END AS km
    FROM rides
), typical AS (
    SELECT station_id, vehicle_kind, avg(km) AS mean_km, median(km) AS median_km FROM r GROUP BY ALL
)
SELECT ride_id, km IS NULL AS was_missing, coalesce(km, mean_km) AS by_mean,
       coalesce(km, median_km) AS by_median
FROM r LEFT JOIN typical USING (station_id, vehicle_kind)
"""


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each vehicle's missing voltages, by row position and by time."""
    return (
        sensor_series(spark, data_dir, "voltage")
        .transform(
            filling.interpolate_along, "voltage", by_position="row", by_time="time"
        )
        .select("reading_id", "vehicle_id", "by_position", "by_time")
    )


INTERPOLATE_GAPS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY read_at, reading_id) AS i,
           epoch_us(read_at) AS t
    FROM telemetry
), points AS (
    SELECT * FROM numbered WHERE isfinite(voltage)
)
SELECT r.reading_id, r.vehicle_id,
       a.voltage + coalesce((b.voltage - a.voltage) * (r.i - a.i) / nullif(b.i - a.i, 0), 0)
           AS by_position,
       a.voltage + coalesce((b.voltage - a.voltage) * (r.t - a.t) / nullif(b.t - a.t, 0), 0)
           AS by_time
FROM numbered r ASOF LEFT JOIN points a ON r.vehicle_id = a.vehicle_id AND r.i >= a.i
                ASOF LEFT JOIN points b ON r.vehicle_id = b.vehicle_id AND r.i <= b.i
"""


def fill_from_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing account values from each rider's latest update, preserving existing values."""
    columns = ["rider_id", "home_city", "tariff", "balance"]
    updates = read_table(spark, data_dir, "rider_updates")
    latest = drop_duplicates(
        updates, "rider_id", ["changed_at", "update_id"], keep="last"
    )
    return coalesce_tables(
        read_table(spark, data_dir, "riders", *columns), latest, "rider_id"
    )


FILL_FROM_OTHER_TABLE_SQL = """
WITH a AS (
    SELECT * REPLACE (if(isnan(balance), NULL, balance) AS balance) FROM riders
), b AS (
    SELECT * REPLACE (if(isnan(balance), NULL, balance) AS balance) FROM rider_updates
    QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT rider_id, coalesce(a.home_city, b.home_city) AS home_city,
       coalesce(a.tariff, b.tariff) AS tariff, coalesce(a.balance, b.balance) AS balance,
       (a.home_city IS NULL AND b.home_city IS NOT NULL)::INTEGER
           + (a.tariff IS NULL AND b.tariff IS NOT NULL)::INTEGER
           + (a.balance IS NULL AND b.balance IS NOT NULL)::INTEGER AS n_patched,
       a.rider_id IS NOT NULL AS in_first
FROM a FULL JOIN b USING (rider_id)
"""
