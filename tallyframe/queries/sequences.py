"""Rankings and window statistics over rider and vehicle histories. Rides are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lag, when

from tallyframe.columns import not_null
from tallyframe.functions.dates import DAY
from tallyframe.functions.missing import is_finite
from tallyframe.functions.numbers import ratio
from tallyframe.operators import ranking, sorting, windows
from tallyframe.operators.sessions import run_length_encode
from tallyframe.plans import folds
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordered import order_groups
from tallyframe.plans.staging import stage
from tallyframe.queries.inputs import (
    READING_ORDER,
    RIDE_ORDER,
    as_money,
    rider_histories,
    rider_and_guest_histories,
    sensor_series,
    read_unique_rides,
)
from tallyframe.sources.tables import read_table


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's three most expensive rides, breaking ties by earliest start time."""
    rides = read_unique_rides(spark, data_dir, "rider_id", "started_at", "fare")
    order = [sorting.descending("fare"), *RIDE_ORDER]
    top = sorting.top_per_group(
        rides.filter(not_null("rider_id", "fare")), "rider_id", order, 3
    )
    return top.select("rider_id", "place", "ride_id", "started_at", "fare")


TOP_PER_GROUP_SQL = """
SELECT rider_id,
       row_number() OVER (PARTITION BY rider_id ORDER BY fare DESC, started_at, ride_id) AS place,
       ride_id, started_at, fare
FROM (SELECT DISTINCT * FROM rides) WHERE rider_id IS NOT NULL AND fare IS NOT NULL
QUALIFY place <= 3
"""


def rank_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rides by distance per city, using five tie-handling methods and a percentile rank."""
    rides = read_table(spark, data_dir, "rides", "ride_id", "city", "distance_km")
    ranks = {
        f"rank_{rule}": rule
        for rule in ("average", "min", "max", "first", "dense", "share")
    }
    ranked = ranking.rank(
        rides, "distance_km", "ride_id", "city", drop_copies=True, **ranks
    )
    return ranked.select("ride_id", "city", *ranks)


RANK_METHODS_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, distance_km FROM rides
), ranked AS (
    SELECT ride_id, rank() OVER w AS rank_min, count(*) OVER w AS rank_max,
           row_number() OVER (PARTITION BY city ORDER BY distance_km, ride_id) AS rank_first,
           dense_rank() OVER w AS rank_dense, count(*) OVER (PARTITION BY city) AS n
    FROM r WHERE city IS NOT NULL AND NOT isnan(distance_km)
    WINDOW w AS (PARTITION BY city ORDER BY distance_km)
)
SELECT ride_id, city, (rank_min + rank_max) / 2 AS rank_average, rank_min, rank_max, rank_first,
       rank_dense, rank_average / n AS rank_share
FROM r LEFT JOIN ranked USING (ride_id)
"""


def shift_diff_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag, lead, differences and relative change for each battery reading."""
    comparisons = {
        "previous_value": ("shift", 1),
        "next_value": ("shift", -1),
        "diff_1": ("diff", 1),
        "diff_3": ("diff", 3),
        "rel_change": ("pct_change", 1),
    }
    return (
        sensor_series(spark, data_dir, "battery_pct")
        .transform(windows.compare_rows, "battery_pct", **comparisons)
        .select("reading_id", "vehicle_id", *comparisons)
    )


SHIFT_DIFF_CHANGE_SQL = """
SELECT reading_id, vehicle_id, lag(v) OVER w AS previous_value, lead(v) OVER w AS next_value,
       v - lag(v) OVER w AS diff_1, v - lag(v, 3) OVER w AS diff_3,
       (v - lag(v) OVER w) / nullif(lag(v) OVER w, 0) AS rel_change
FROM (SELECT *, CASE WHEN isfinite(battery_pct) THEN battery_pct END AS v FROM telemetry)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY read_at, reading_id)
"""


def cumulative_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider's running count, fare statistics and rating product; null for guests."""
    rides = read_table(
        spark, data_dir, "rides", "rider_id", *RIDE_ORDER, "fare", "rating"
    )
    histories = (
        rider_and_guest_histories(rides)
        .with_columns(
            {"approval": when(col("rating").between(1, 5), col("rating") / 5)}
        )
        .transform(
            windows.cumulative,
            rides=("ride_id", "count"),
            fare_sum=("fare", "sum"),
            fare_max=("fare", "max"),
            fare_min=("fare", "min"),
            product=("approval", "product"),
        )
    )
    metrics = {
        "rides_before": col("rides") - 1,
        "fare_sum": as_money("fare_sum"),
        "fare_max": col("fare_max"),
        "fare_min": col("fare_min"),
        "rating_product": when(col("product") < 1e-200, 0.0).otherwise(col("product")),
    }
    output_cols = (
        when(not_null("rider_id"), expr).alias(name) for name, expr in metrics.items()
    )
    return histories.select("ride_id", "rider_id", *output_cols)


CUMULATIVE_BY_RIDER_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, rider_id, started_at, fare,
           CASE WHEN rating BETWEEN 1 AND 5 THEN rating / 5 END AS approval
    FROM rides
), running AS (
    SELECT ride_id, row_number() OVER w - 1 AS rides_before,
           CASE WHEN fare IS NOT NULL THEN sum(fare) OVER w END AS fare_sum,
           CASE WHEN fare IS NOT NULL THEN max(fare) OVER w END AS fare_max,
           CASE WHEN fare IS NOT NULL THEN min(fare) OVER w END AS fare_min,
           CASE WHEN approval IS NULL THEN NULL WHEN product(approval) OVER w < 1e-200 THEN 0
                ELSE product(approval) OVER w END AS rating_product
    FROM r WHERE rider_id IS NOT NULL
    WINDOW w AS (PARTITION BY rider_id ORDER BY started_at, ride_id)
)
SELECT ride_id, rider_id, running.* EXCLUDE (ride_id) FROM r LEFT JOIN running USING (ride_id)
"""


def rolling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute battery statistics over each vehicle's last 7 readings, requiring 3 valid values."""
    aggregations = {
        "total": "sum",
        "mean": "mean",
        "minimum": "min",
        "maximum": "max",
        "median": "median",
        "variance": "var",
        "std": "std",
    }
    return (
        sensor_series(spark, data_dir, "battery_pct")
        .transform(
            windows.rolling, "battery_pct", 7, min_periods=3, n="count", **aggregations
        )
        .select("reading_id", "vehicle_id", col("n").cast("int"), *aggregations)
    )


ROLLING_ROWS_SQL = """
SELECT reading_id, vehicle_id, n,
       CASE WHEN n >= 3 THEN COLUMNS(* EXCLUDE (reading_id, vehicle_id, n)) END
FROM (
    SELECT reading_id, vehicle_id, count(v) OVER w AS n, sum(v) OVER w AS total,
           avg(v) OVER w AS mean, min(v) OVER w AS minimum, max(v) OVER w AS maximum,
           median(v) OVER w AS median, var_samp(v) OVER w AS variance, stddev_samp(v) OVER w AS std
    FROM (SELECT *, CASE WHEN isfinite(battery_pct) THEN battery_pct END AS v FROM telemetry)
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY read_at, reading_id ROWS 6 PRECEDING))
"""


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of voltage and battery level over each vehicle's last 20 readings.

    Requires at least 10 valid pairs. A drop in correlation suggests a failing sensor or cell.
    """
    sensors = ("battery_pct", "voltage")
    return (
        sensor_series(spark, data_dir, *sensors)
        .transform(
            windows.rolling_correlation, *sensors, size=20, name="r", min_periods=10
        )
        .select("reading_id", "vehicle_id", "r")
    )


ROLLING_CORRELATION_SQL = """
SELECT reading_id, vehicle_id,
       CASE WHEN regr_count(a, b) OVER w >= 10 AND isfinite(corr(a, b) OVER w)
            THEN corr(a, b) OVER w END AS r
FROM (SELECT *, if(isfinite(battery_pct), battery_pct, NULL) AS a,
             if(isfinite(voltage), voltage, NULL) AS b FROM telemetry)
WINDOW w AS (PARTITION BY vehicle_id ORDER BY read_at, reading_id ROWS 19 PRECEDING)
"""


def rolling_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rider's trailing seven-day ride count and spend as of each ride."""
    rides = read_table(spark, data_dir, "rides", "rider_id", *RIDE_ORDER, "fare")
    aggregations = {"rides_7d": "size", "fare_sum_7d": "sum", "fare_mean_7d": "mean"}
    return (
        rider_histories(rides.filter(not_null("rider_id")))
        .transform(windows.rolling_span, "fare", 7 * DAY, **aggregations)
        .with_columns({"fare_sum_7d": as_money("fare_sum_7d")})
        .select("ride_id", "rider_id", *aggregations)
    )


ROLLING_TIME_SPAN_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, rider_id, started_at, fare FROM rides
)
SELECT a.ride_id, a.rider_id, count(*) AS rides_7d, sum(b.fare) AS fare_sum_7d,
       avg(b.fare) AS fare_mean_7d
FROM r a JOIN r b ON a.rider_id = b.rider_id
 AND (b.started_at, b.ride_id) <= (a.started_at, a.ride_id)
 AND b.started_at > a.started_at - INTERVAL 168 HOURS
GROUP BY ALL
"""


def expanding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expanding-window voltage statistics per vehicle, including the exact median."""
    aggregations = {
        "n": "count",
        "total": "sum",
        "mean": "mean",
        "minimum": "min",
        "maximum": "max",
        "median": "median",
        "std": "std",
    }
    return (
        sensor_series(spark, data_dir, "voltage")
        .transform(windows.expanding, "voltage", min_periods=3, **aggregations)
        .select("reading_id", "vehicle_id", *aggregations)
    )


EXPANDING_STATS_SQL = """
SELECT reading_id, vehicle_id, n,
       CASE WHEN n >= 3 THEN COLUMNS(* EXCLUDE (reading_id, vehicle_id, n)) END
FROM (
    SELECT reading_id, vehicle_id, count(v) OVER w AS n, sum(v) OVER w AS total,
           avg(v) OVER w AS mean, min(v) OVER w AS minimum, max(v) OVER w AS maximum,
           median(v) OVER w AS median, stddev_samp(v) OVER w AS std
    FROM (SELECT *, CASE WHEN isfinite(voltage) THEN voltage END AS v FROM telemetry)
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY read_at, reading_id))
"""


def global_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global row number, gap, running revenue, moving mean, last rating and fare rank."""
    rides = stage(
        read_unique_rides(spark, data_dir, "started_at", "fare", "duration_s", "rating")
    )
    running = {
        "pos": folds.size(),
        "revenue": folds.total("fare"),
        "last_rating": folds.last_non_null("rating", RIDE_ORDER),
    }

    def window_exprs(window: WindowSpec) -> dict[str, Column]:
        duration = col("duration_s")
        n = windows.exact_moving_sum(duration.isNotNull().cast("int"), window, 100)
        mean = ratio(windows.exact_moving_sum(duration, window, 100), n)
        gap = col("started_at") - lag("started_at").over(window)
        return {"gap": gap, "moving_duration": when(n >= 50, mean)}

    series = (
        order_groups(rides, RIDE_ORDER)
        .windowed(window_exprs, before=99)
        .scan(running=running)
    )
    fare_ranks = ranking.rank_table(rides, "fare", "fare_rank")
    return lookup_join(series.frame, fare_ranks, "fare", sample_from=rides).select(
        "ride_id",
        "pos",
        col("gap").cast("long").alias("gap_s"),
        when(not_null("fare"), as_money("revenue")).alias("running_revenue"),
        "moving_duration",
        "last_rating",
        "fare_rank",
    )


GLOBAL_ORDER_STATS_SQL = """
SELECT ride_id, row_number() OVER w AS pos,
       date_sub('second', lag(started_at) OVER w, started_at) AS gap_s,
       CASE WHEN fare IS NOT NULL THEN sum(fare) OVER w END AS running_revenue,
       CASE WHEN count(duration_s) OVER recent >= 50 THEN avg(duration_s) OVER recent END
           AS moving_duration,
       last_value(rating IGNORE NULLS) OVER w AS last_rating,
       CASE WHEN fare IS NOT NULL THEN (rank() OVER by_fare + count(*) OVER by_fare) / 2 END
           AS fare_rank
FROM (SELECT DISTINCT * FROM rides)
WINDOW w AS (ORDER BY started_at, ride_id), by_fare AS (ORDER BY fare NULLS LAST),
       recent AS (ORDER BY started_at, ride_id ROWS 99 PRECEDING)
"""


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of distance per rider, with decay 0.9."""
    rides = read_table(spark, data_dir, "rides", "rider_id", *RIDE_ORDER, "distance_km")
    return (
        rider_histories(rides.filter(not_null("rider_id") & is_finite("distance_km")))
        .transform(
            windows.smooth_exponentially, "distance_km", decay=0.9, name="smoothed"
        )
        .select("ride_id", "rider_id", "smoothed")
    )


# The weight at lag 400 is less than 1e-18 of the latest ride's, which is below double precision.
EXPONENTIAL_SMOOTHING_SQL = """
SELECT ride_id, rider_id,
       list_reduce(recent, lambda so_far, km: 0.9 * so_far + km) * 0.1 / (1 - pow(0.9, len(recent)))
           AS smoothed
FROM (
    SELECT ride_id, rider_id, list(distance_km) OVER w AS recent
    FROM (SELECT DISTINCT * FROM rides) WHERE rider_id IS NOT NULL AND isfinite(distance_km)
    WINDOW w AS (PARTITION BY rider_id ORDER BY started_at, ride_id ROWS 400 PRECEDING))
"""


def state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each vehicle's readings by lock state."""
    readings = read_table(
        spark, data_dir, "telemetry", "vehicle_id", *READING_ORDER, "lock_state"
    )
    runs = run_length_encode(
        order_groups(readings, READING_ORDER, "vehicle_id"), "lock_state"
    )
    return runs.toDF(
        "vehicle_id", "run_no", "lock_state", "readings", "first_at", "last_at"
    )


STATE_RUNS_SQL = """
SELECT vehicle_id, run_no, lock_state, count(*) AS readings, min(read_at) AS first_at,
       max(read_at) AS last_at
FROM (SELECT *, count(*) FILTER (changes) OVER (PARTITION BY vehicle_id ORDER BY place) AS run_no
      FROM (SELECT *, row_number() OVER w AS place,
                   [lock_state] IS DISTINCT FROM lag([lock_state]) OVER w AS changes
            FROM telemetry WINDOW w AS (PARTITION BY vehicle_id ORDER BY read_at, reading_id)))
GROUP BY ALL
"""


def expanding_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.1, 0.25, 0.75, 0.9),
) -> DataFrame:
    """Compute exact expanding-window percentiles of ride duration per rider."""
    rides = read_table(spark, data_dir, "rides", "rider_id", *RIDE_ORDER, "duration_s")
    aggregations = {
        "n": "count",
        **{f"p{100 * p:g}".replace(".", "_"): p for p in quantiles},
    }
    return (
        rider_histories(rides.filter(not_null("rider_id")))
        .transform(windows.expanding, "duration_s", **aggregations)
        .select("ride_id", "rider_id", *aggregations)
    )


EXPANDING_QUANTILES_SQL = """
SELECT ride_id, rider_id, n, q[1] AS p10, q[2] AS p25, q[3] AS p75, q[4] AS p90
FROM (SELECT ride_id, rider_id, count(duration_s) OVER history AS n,
             quantile_cont(duration_s::DOUBLE, [0.1, 0.25, 0.75, 0.9]) OVER history AS q
      FROM (SELECT DISTINCT * FROM rides WHERE rider_id IS NOT NULL)
      WINDOW history AS (PARTITION BY rider_id ORDER BY started_at, ride_id))
"""
