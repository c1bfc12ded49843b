"""Queries that join, union or compare multiple tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when, year

from tallyframe.columns import not_null
from tallyframe.functions import statistics
from tallyframe.functions.dates import DAY, date_of
from tallyframe.functions.missing import finite, nan_to_null
from tallyframe.operators import combining, quantiles
from tallyframe.operators.asof import Match, asof_join
from tallyframe.operators.comparison import diff_tables
from tallyframe.operators.duplicates import drop_duplicates
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.levels import level_list
from tallyframe.plans.joins import balanced_join, lookup_join
from tallyframe.plans.staging import stage
from tallyframe.queries.inputs import READING_ORDER, RIDE_ORDER, read_unique_rides
from tallyframe.sources.tables import read_table


def nation_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, mean price and exact median price per nation and year."""
    orders = read_table(
        spark, data_dir, "orders", "o_custkey", "o_orderdate", "o_totalprice"
    )
    customers = read_table(spark, data_dir, "customer", "c_custkey", "c_nationkey")
    nations = read_table(spark, data_dir, "nation", "n_nationkey", "n_name")
    joined = (
        orders.filter(not_null("o_orderdate"))
        .transform(balanced_join, customers, {"o_custkey": "c_custkey"}, "inner")
        .transform(balanced_join, nations, {"c_nationkey": "n_nationkey"}, "inner")
        .withColumns(
            {"order_year": year("o_orderdate"), "price": finite("o_totalprice")}
        )
    )
    by = ["n_name", "order_year"]
    prices = quantiles.distribution(
        joined, "price", by, dropna=False, only_for=[0.5]
    ).frame
    # Round to 7 decimals first so floating-point summation error cannot change how ties round.
    mean = F.round(F.round(quantiles.weighted_mean(), 7), 2)
    return prices.groupBy(*by).agg(
        quantiles.group_size().alias("n_orders"),
        mean.alias("mean_price"),
        quantiles.quantile(0.5).alias("median_price"),
    )


NATION_YEAR_SUMMARY_SQL = """
SELECT n_name, year(o_orderdate) AS order_year, count(*) AS n_orders,
       round((avg(o_totalprice) FILTER (isfinite(o_totalprice)))::DECIMAL(38, 7), 2)::DOUBLE
           AS mean_price,
       median(o_totalprice) FILTER (isfinite(o_totalprice)) AS median_price
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""


def merge_outer_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join rides to promotions on promo code; null codes match "no campaign" rows."""
    merged = combining.merge(
        read_unique_rides(spark, data_dir, "promo_code", "city", "fare"),
        read_table(
            spark, data_dir, "promos", "promo_id", "voucher", "campaign", "city"
        ),
        on={"promo_code": "voucher"},
        how="outer",
        suffixes=("_ride", "_promo"),
        indicator="found_in",
    )
    keys = ["ride_id", "promo_id", "promo_code", "voucher"]
    return merged.select(
        *keys, "city_ride", "city_promo", "campaign", "fare", "found_in"
    )


MERGE_OUTER_NULL_KEYS_SQL = """
SELECT ride_id, promo_id, promo_code, voucher, r.city AS city_ride, p.city AS city_promo, campaign,
       fare, CASE WHEN promo_id IS NULL THEN 'left_only' WHEN ride_id IS NULL THEN 'right_only'
                  ELSE 'both' END AS found_in
FROM (SELECT DISTINCT * FROM rides) r FULL JOIN promos p ON promo_code IS NOT DISTINCT FROM voucher
"""


def merge_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality, unmatched rows and size of four common joins without running them."""
    join_keys = {
        ("orders", "lineitem"): {"o_orderkey": "l_orderkey"},
        ("rides", "riders"): "rider_id",
        ("rides", "reviews"): "ride_id",
        ("rides", "app_log"): "rider_id",
    }
    join_stats = {
        f"{left}_{right}": combining.estimate_join_stats(
            read_table(spark, data_dir, left), read_table(spark, data_dir, right), on
        )
        for (left, right), on in join_keys.items()
    }
    all_stats = combining.union_tables(join_stats, label="merge_name")
    return all_stats.withColumn("matched_pairs", col("matched_pairs").cast("long"))


MERGE_CARDINALITY_CHECK_SQL = """
WITH sides(merge_name, key, is_left) AS (
    SELECT 'orders_lineitem', o_orderkey, true FROM orders
    UNION ALL SELECT 'orders_lineitem', l_orderkey, false FROM lineitem
    UNION ALL SELECT 'rides_riders', rider_id, true FROM rides
    UNION ALL SELECT 'rides_riders', rider_id, false FROM riders
    UNION ALL SELECT 'rides_reviews', ride_id, true FROM rides
    UNION ALL SELECT 'rides_reviews', ride_id, false FROM reviews
    UNION ALL SELECT 'rides_app_log', rider_id, true FROM rides
    UNION ALL SELECT 'rides_app_log', rider_id, false FROM app_log
), counts AS (
    SELECT merge_name, key, count(*) FILTER (is_left) AS a, count(*) FILTER (NOT is_left) AS b
    FROM sides GROUP BY ALL
)
SELECT merge_name, sum(if(b = 0, a, 0))::BIGINT AS left_only,
       sum(if(a = 0, b, 0))::BIGINT AS right_only, sum(a * b)::BIGINT AS matched_pairs,
       count(*) FILTER (a > 1) AS left_repeated, count(*) FILTER (b > 1) AS right_repeated,
       if(max(a) > 1, 'm', '1') || ':' || if(max(b) > 1, 'm', '1') AS relation
FROM counts GROUP BY merge_name
"""


def lapsed_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return riders with no rides in the last 90 days of data, as `lapsed` or `never_rode`."""
    rides = read_table(spark, data_dir, "rides", "rider_id", "started_at")
    cutoff = rides.agg(F.max("started_at") - lit(90 * DAY)).scalar()
    last_rides = rides.groupBy("rider_id").agg(F.max("started_at").alias("last_ride"))
    status = when(col("last_ride").isNull(), "never_rode")
    status = status.when(col("last_ride") <= cutoff, "lapsed")
    return (
        read_table(spark, data_dir, "riders", "rider_id", "tariff", "signed_up")
        .join(last_rides, "rider_id", "left")
        .select("rider_id", "tariff", "signed_up", status.alias("standing"))
        .filter(not_null("standing"))
    )


LAPSED_RIDERS_SQL = """
SELECT rider_id, tariff, signed_up,
       if(EXISTS (FROM rides WHERE rider_id = a.rider_id), 'lapsed', 'never_rode') AS standing
FROM riders a
WHERE NOT EXISTS (FROM rides WHERE rider_id = a.rider_id
                  AND started_at > (SELECT max(started_at) FROM rides) - INTERVAL 90 DAYS)
"""


def station_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count and net flow for each observed route between known stations."""
    stations = read_table(spark, data_dir, "stations", "station_id", "city")
    return _join_route_stations(_routes(spark, data_dir), stations)


STATION_ROUTES_SQL = """
WITH routes AS (
    SELECT a.station_id AS from_id, b.station_id AS to_id, a.city = b.city AS same_city,
           count(*) AS rides, avg(duration_s) AS mean_duration_s
    FROM (SELECT DISTINCT * FROM rides) r JOIN stations a ON a.station_id = r.station_id
    JOIN stations b ON b.station_id = r.end_station_id GROUP BY ALL
)
SELECT a.*, a.rides - coalesce(b.rides, 0) AS net_flow
FROM routes a LEFT JOIN routes b ON a.from_id = b.to_id AND a.to_id = b.from_id
"""


def station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full origin-destination matrix, including station pairs with no rides.

    Output size is quadratic in the number of stations; for a large network use `station_routes`.
    """
    stations = read_table(spark, data_dir, "stations", "station_id", "city")
    diagonal = stations.select(
        *(col("station_id").alias(name) for name in ("from_id", "to_id"))
    )
    cells = _routes(spark, data_dir, "full").join(diagonal, diagonal.columns, "full")
    matrix = complete_levels(
        cells, "from_id", "to_id", level_list(stations, "station_id")
    )
    return _join_route_stations(matrix, stations)


def _routes(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    """Aggregate rides per route and add the reverse route's count as `returns` via a `how` join."""
    rides = read_unique_rides(
        spark, data_dir, "station_id", "end_station_id", "duration_s"
    )
    routes = rides.groupBy("station_id", "end_station_id")
    routes = routes.agg(count("*"), statistics.mean("duration_s"))
    outbound = stage(routes.toDF("from_id", "to_id", "rides", "mean_duration_s"))
    inbound = outbound.drop("mean_duration_s").toDF("to_id", "from_id", "returns")
    return outbound.join(inbound, ["from_id", "to_id"], how)


def _join_route_stations(routes: DataFrame, stations: DataFrame) -> DataFrame:
    for end in ("from", "to"):
        routes = lookup_join(
            routes, stations.toDF(f"{end}_id", f"{end}_city"), f"{end}_id", "inner"
        )
    return routes.fillna({"rides": 0, "returns": 0}).select(
        "from_id",
        "to_id",
        (col("from_city") == col("to_city")).alias("same_city"),
        "rides",
        "mean_duration_s",
        (col("rides") - col("returns")).alias("net_flow"),
    )


STATION_PAIRS_SQL = """
WITH grid AS (
    SELECT station_id AS from_id, city, unnest((SELECT list(s) FROM stations s)) AS target
    FROM stations
), cells AS (
    SELECT from_id, target.station_id AS to_id, grid.city = target.city AS same_city,
           count(ride_id) AS rides, avg(duration_s) AS mean_duration_s
    FROM grid LEFT JOIN (SELECT DISTINCT * FROM rides) r
      ON r.station_id = from_id AND r.end_station_id = target.station_id
    GROUP BY ALL
)
SELECT a.*, a.rides - b.rides AS net_flow
FROM cells a JOIN cells b ON a.from_id = b.to_id AND a.to_id = b.from_id
"""


def stack_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customers and suppliers into one party table; only customers have a market segment."""
    customers = read_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("party_id"),
        col("c_name").alias("party_name"),
        col("c_nationkey").alias("nationkey"),
        nan_to_null("c_acctbal").alias("acctbal"),
        col("c_mktsegment").alias("mktsegment"),
    )
    suppliers = read_table(spark, data_dir, "supplier").select(
        col("s_suppkey").alias("party_id"),
        col("s_name").alias("party_name"),
        col("s_nationkey").alias("nationkey"),
        nan_to_null("s_acctbal").alias("acctbal"),
    )
    return combining.union_tables(
        {"customer": customers, "supplier": suppliers}, label="origin"
    )


STACK_TABLES_SQL = """
SELECT 'customer' AS origin, c_custkey AS party_id, c_name AS party_name, c_nationkey AS nationkey,
       if(isnan(c_acctbal), NULL, c_acctbal) AS acctbal, c_mktsegment AS mktsegment
FROM customer
UNION ALL
SELECT 'supplier', s_suppkey, s_name, s_nationkey, if(isnan(s_acctbal), NULL, s_acctbal), NULL
FROM supplier
"""


def row_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all six set operations to (rider, start station) pairs before and since 2024-07-01."""
    rides = read_table(spark, data_dir, "rides")
    is_early = col("started_at") < lit("2024-07-01").cast("timestamp_ntz")
    early, late = (
        rides.filter(c).select("rider_id", "station_id") for c in (is_early, ~is_early)
    )
    return combining.set_operations(early, late)


ROW_SET_OPERATIONS_SQL = """
WITH a AS (SELECT rider_id, station_id FROM rides WHERE started_at < '2024-07-01'),
     b AS (SELECT rider_id, station_id FROM rides WHERE started_at >= '2024-07-01')
SELECT *, count(*) AS copies FROM (
    SELECT 'union_all' AS operation, * FROM (FROM a UNION ALL FROM b)
    UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
    UNION ALL SELECT 'union', * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
) GROUP BY ALL
"""


def asof_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each ride to its vehicle's nearest readings before and after the start time."""
    rides = read_table(spark, data_dir, "rides", "vehicle_id", *RIDE_ORDER)
    match_specs = {
        "backward": Match("backward"),
        "strict": Match("backward", allow_exact=False),
        "within": Match("backward", tolerance=timedelta(minutes=30)),
        "forward": Match("forward"),
    }
    merged = asof_join(
        rides,
        read_table(
            spark, data_dir, "telemetry", "vehicle_id", *READING_ORDER, "battery_pct"
        ),
        left_order=RIDE_ORDER,
        right_order=READING_ORDER,
        by="vehicle_id",
        drop_copies=True,
        **match_specs,
    )
    return merged.select(
        "ride_id",
        *(col(f"{name}.reading_id").alias(f"{name}_id") for name in match_specs),
        nan_to_null("backward.battery_pct").alias("battery_pct"),
    )


ASOF_MERGE_SQL = """
WITH moments AS (
    SELECT vehicle_id, read_at, min(reading_id) AS first_id, max(reading_id) AS last_id
    FROM telemetry GROUP BY ALL
)
SELECT ride_id, b.last_id AS backward_id, s.last_id AS strict_id,
       CASE WHEN b.read_at >= started_at - INTERVAL 30 MINUTES THEN b.last_id END AS within_id,
       f.first_id AS forward_id, if(isnan(t.battery_pct), NULL, t.battery_pct) AS battery_pct
FROM (SELECT DISTINCT * FROM rides) r
ASOF LEFT JOIN moments b ON r.vehicle_id = b.vehicle_id AND started_at >= b.read_at
ASOF LEFT JOIN moments s ON r.vehicle_id = s.vehicle_id AND started_at > s.read_at
ASOF LEFT JOIN moments f ON r.vehicle_id = f.vehicle_id AND started_at <= f.read_at
LEFT JOIN telemetry t ON t.reading_id = b.last_id
"""


def weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, average daily rides on wet and dry days and correlate demand with temperature."""
    keys = ["city", "obs_date"]
    weather = drop_duplicates(
        read_table(spark, data_dir, "weather"), keys, "report_id", keep="last"
    )
    rides = read_unique_rides(spark, data_dir, "city", "started_at")
    daily_counts = rides.groupBy(
        "city", date_of("started_at").alias("obs_date")
    ).count()
    demand = coalesce("count", lit(0))
    is_wet = finite("rain_mm") >= 1
    return (
        weather.join(daily_counts, keys, "left")
        .groupBy("city")
        .agg(
            count("*").alias("n_days"),
            count_if(is_wet).alias("wet_days"),
            count_if(~is_wet).alias("dry_days"),
            avg(when(is_wet, demand)).alias("wet_mean"),
            avg(when(~is_wet, demand)).alias("dry_mean"),
            statistics.correlation(demand, finite("temp_c")).alias("temp_r"),
        )
    )


WEATHER_DEMAND_SQL = """
WITH days AS (
    SELECT city, CASE WHEN isfinite(rain_mm) THEN rain_mm >= 1 END AS wet,
           CASE WHEN isfinite(temp_c) THEN temp_c END AS warmth,
           (SELECT count(DISTINCT ride_id) FROM rides
            WHERE city = w.city AND started_at::DATE = w.obs_date) AS demand
    FROM weather w QUALIFY report_id = max(report_id) OVER (PARTITION BY city, obs_date)
)
SELECT city, count(*) AS n_days, count(*) FILTER (wet) AS wet_days,
       count(*) FILTER (NOT wet) AS dry_days, avg(demand) FILTER (wet) AS wet_mean,
       avg(demand) FILTER (NOT wet) AS dry_mean, nullif(corr(demand, warmth), 'NaN') AS temp_r
FROM days GROUP BY city
"""


def compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff accounts against each rider's latest update, at both row and cell level."""
    updates = read_table(spark, data_dir, "rider_updates")
    latest = drop_duplicates(
        updates, "rider_id", ["changed_at", "update_id"], keep="last"
    )
    riders = read_table(spark, data_dir, "riders")
    return diff_tables(riders, latest, "rider_id", ["home_city", "tariff", "balance"])


COMPARE_TABLES_SQL = """
WITH latest AS (
    FROM rider_updates QUALIFY
    row_number() OVER (PARTITION BY rider_id ORDER BY changed_at DESC, update_id DESC) = 1
), pairs AS (
    SELECT rider_id, l, r, if(isnan(l.balance), NULL, l.balance) AS a,
           if(isnan(r.balance), NULL, r.balance) AS b
    FROM riders l JOIN latest r USING (rider_id)
)
SELECT rider_id, 'balance' AS column_name, 'cell' AS difference, NULL AS left_text,
       NULL AS right_text, a AS left_number, b AS right_number
FROM pairs WHERE a IS DISTINCT FROM b
UNION ALL
SELECT rider_id, 'home_city', 'cell', l.home_city, r.home_city, NULL, NULL
FROM pairs WHERE l.home_city IS DISTINCT FROM r.home_city
UNION ALL
SELECT rider_id, 'tariff', 'cell', l.tariff, r.tariff, NULL, NULL
FROM pairs WHERE l.tariff IS DISTINCT FROM r.tariff
UNION ALL
SELECT rider_id, NULL, if(r.rider_id IS NULL, 'left_only', 'right_only'), NULL, NULL, NULL, NULL
FROM riders l FULL JOIN latest r USING (rider_id) WHERE l.rider_id IS NULL OR r.rider_id IS NULL
"""
