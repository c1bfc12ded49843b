"""Exploratory queries on the rides table. Duplicate rows are included unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    date_format,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tallyframe.columns import not_null
from tallyframe.functions.dates import month_start
from tallyframe.functions.missing import finite
from tallyframe.operators import duplicates, inspection
from tallyframe.operators.sampling import sample_fraction
from tallyframe.operators.sorting import descending, top_n_distinct_rows
from tallyframe.plans.ordered import order_groups
from tallyframe.queries.inputs import RIDE_ORDER, read_unique_rides
from tallyframe.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rides column: data type, missing values, exact distinct count and range."""
    return inspection.profile(read_table(spark, data_dir, "rides"))


COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT column_name, cell FROM (SELECT COLUMNS(*)::VARCHAR FROM rides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name, cell,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           CASE WHEN column_type NOT IN ('VARCHAR', 'TIMESTAMP') THEN cell::DOUBLE END AS number,
           CASE WHEN column_type = 'VARCHAR' THEN cell END AS words,
           CASE WHEN column_type = 'TIMESTAMP' THEN cell::TIMESTAMP END AS moment
    FROM cells JOIN (DESCRIBE rides) USING (column_name)
)
SELECT column_name, data_type, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (isnan(number)) AS n_nan, count(*) FILTER (isinf(number)) AS n_infinite,
       count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN NULL ELSE cell END)
           AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_number,
       max(number) FILTER (isfinite(number)) AS max_number,
       min(words) AS min_text, max(words) AS max_text,
       min(moment) AS min_time, max(moment) AS max_time
FROM typed GROUP BY ALL
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean, stddev, min, max and quartiles for each numeric ride measure."""
    rides = read_table(spark, data_dir, "rides")
    numeric_cols = inspection.columns_of_type(rides, NumericType)
    return inspection.describe(
        rides, [name for name in numeric_cols if not name.endswith("_id")]
    )


DESCRIBE_NUMERIC_SQL = """
WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS v
    FROM (SELECT COLUMNS('^(duration_s|distance_km|top_speed|fare|rating)$')::DOUBLE FROM rides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(v) AS n, coalesce(sum(v), 0) AS total, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS minimum, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS maximum
FROM cells GROUP BY ALL
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each payment method, promo code and vehicle kind, including nulls."""
    rides = read_table(
        spark, data_dir, "rides", "pay_method", "promo_code", "vehicle_kind"
    )
    return inspection.value_counts(rides, rides.columns)


VALUE_COUNTS_SQL = """
SELECT column_name, category, count(*) AS n,
       count(*) / sum(count(*)) OVER w AS share_all,
       nullif(count(category), 0) / sum(count(category)) OVER w AS share_known
FROM rides
UNPIVOT INCLUDE NULLS (category FOR column_name IN (pay_method, promo_code, vehicle_kind))
GROUP BY column_name, category WINDOW w AS (PARTITION BY column_name)
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of rides, riders, vehicles and routes per city and month."""
    rides = read_table(spark, data_dir, "rides").filter(not_null("city"))
    rides = rides.withColumn("start_month", month_start("started_at"))
    keys = ["city", "start_month"]
    high_cardinality_counts = rides.groupBy(*keys).agg(
        count_distinct("ride_id").alias("rides"),
        count_distinct("rider_id").alias("riders"),
        count_distinct("vehicle_id").alias("vehicles"),
        count_distinct("station_id", "end_station_id").alias("routes"),
    )
    # Each distinct count adds a copy of every row, so aggregate low-cardinality columns separately.
    combinations = rides.groupBy(*keys, "pay_method", "vehicle_kind").count()
    low_cardinality_counts = combinations.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        count_distinct(struct("pay_method")).alias("pay_methods"),
        sort_array(collect_set("vehicle_kind")).alias("kinds"),
    )
    return high_cardinality_counts.join(low_cardinality_counts, keys).select(
        *keys, "n_rows", "rides", "riders", "vehicles", "routes", "pay_methods", "kinds"
    )


DISTINCT_COUNTS_SQL = """
SELECT city, date_trunc('month', started_at)::DATE AS start_month, count(*) AS n_rows,
       count(DISTINCT ride_id) AS rides, count(DISTINCT rider_id) AS riders,
       count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT station_id || '>' || end_station_id) AS routes,
       count(DISTINCT [pay_method]) AS pay_methods,
       list_sort(list_distinct(list(vehicle_kind))) AS kinds
FROM rides WHERE city IS NOT NULL GROUP BY ALL
"""


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column, per month and overall."""
    rides = read_table(spark, data_dir, "rides")
    rides_with_month = rides.withColumn("month", month_start("started_at"))
    period = when(col("is_total"), "all").otherwise(date_format("month", "yyyy-MM"))
    return inspection.approximate_distinct(
        rides_with_month, rides.columns, "month"
    ).select("column_name", period.alias("period"), "n_present", "estimate")


def group_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's most frequent start stations, including ties. Rides are deduplicated."""
    rides = read_unique_rides(spark, data_dir, "rider_id", "station_id")
    return inspection.modes(rides, "station_id", "rider_id")


GROUP_MODES_SQL = """
SELECT *, count(*) OVER (PARTITION BY rider_id) AS modes FROM (
    SELECT rider_id, station_id, count(DISTINCT ride_id) AS n FROM rides
    WHERE rider_id IS NOT NULL AND station_id IS NOT NULL
    GROUP BY rider_id, station_id QUALIFY n = max(n) OVER (PARTITION BY rider_id))
"""


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate bookings and the rides retained by keep-first, keep-last and keep-none."""
    booking_keys = ["rider_id", "vehicle_id", "started_at"]
    rides = read_table(spark, data_dir, "rides", "ride_id", *booking_keys)
    bookings = order_groups(rides, "ride_id", booking_keys, count_copies="copies")
    return duplicates.mark_duplicates(bookings).select(
        "ride_id",
        "copies",
        "group_size",
        col("first.ride_id").alias("first_ride_id"),
        "keep_first",
        "keep_last",
        "keep_none",
    )


MARK_DUPLICATES_SQL = """
SELECT ride_id, count(*) AS copies, count(*) OVER w AS group_size,
       min(ride_id) OVER w AS first_ride_id, ride_id = min(ride_id) OVER w AS keep_first,
       ride_id = max(ride_id) OVER w AS keep_last, count(*) OVER w = 1 AS keep_none
FROM rides GROUP BY ride_id, rider_id, vehicle_id, started_at
WINDOW w AS (PARTITION BY rider_id, vehicle_id, started_at)
"""


def head_and_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest, 20 latest, 20 longest-distance and 20 cheapest distinct rides."""
    rides = read_table(
        spark, data_dir, "rides", "ride_id", "started_at", "distance_km", "fare"
    )
    orders = {
        "head": RIDE_ORDER,
        "tail": [descending(name) for name in RIDE_ORDER],
        "largest": [descending("distance_km"), "ride_id"],
        "smallest": ["fare", "ride_id"],
    }
    return top_n_distinct_rows(
        rides.withColumn("distance_km", finite("distance_km")), orders, 20
    )


HEAD_AND_EXTREMES_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, started_at,
           CASE WHEN isfinite(distance_km) THEN distance_km END AS distance_km, fare
    FROM rides
)
SELECT * FROM (
    SELECT 'head' AS list_name, row_number() OVER (ORDER BY started_at, ride_id) AS place, * FROM r
    UNION ALL
    SELECT 'tail', row_number() OVER (ORDER BY started_at DESC, ride_id DESC), * FROM r
    UNION ALL
    SELECT 'largest', row_number() OVER (ORDER BY distance_km DESC, ride_id), * FROM r
    WHERE distance_km IS NOT NULL
    UNION ALL
    SELECT 'smallest', row_number() OVER (ORDER BY fare, ride_id), * FROM r WHERE fare IS NOT NULL
) WHERE place <= 20
"""


def repeatable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of deduplicated rides, reproducible across runs and clusters."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at", "fare")
    return sample_fraction(rides, "ride_id", 0.1, seed=42)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each missing-value pattern across seven rides columns."""
    id_cols = ["rider_id", "end_station_id"]
    measure_cols = ["duration_s", "distance_km", "top_speed", "fare", "rating"]
    return inspection.missing_patterns(
        read_table(spark, data_dir, "rides"), id_cols + measure_cols
    )


MISSING_PATTERNS_SQL = """
SELECT array_to_string(flags, '') AS pattern, list_sum(flags) AS n_missing, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT [rider_id IS NULL, end_station_id IS NULL, duration_s IS NULL,
              coalesce(isnan(distance_km), true), coalesce(isnan(top_speed), true),
              fare IS NULL, rating IS NULL]::INTEGER[] AS flags FROM rides)
GROUP BY flags
"""
