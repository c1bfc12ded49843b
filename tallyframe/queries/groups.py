"""Grouped statistics and correlations. Queries that return one row per ride deduplicate rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, get, when

from tallyframe.columns import not_null
from tallyframe.functions import statistics
from tallyframe.functions.dates import month_start
from tallyframe.functions.missing import finite, is_finite
from tallyframe.operators import correlation, grouping, quantiles
from tallyframe.operators.comparison import compare_groups
from tallyframe.operators.outliers import sigma_clip
from tallyframe.operators.windows import number_rows
from tallyframe.plans import folds
from tallyframe.plans.sizing import required_partitions
from tallyframe.plans.staging import stage
from tallyframe.queries.inputs import (
    RIDE_ORDER,
    as_money,
    rider_histories,
    rider_and_guest_histories,
    read_unique_rides,
)
from tallyframe.sources.tables import read_table

MEASURES = ("distance_km", "duration_s", "fare", "rating", "top_speed")


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count, distance and revenue per station and vehicle kind, duplicates included."""
    return grouping.group_aggregate(
        read_table(spark, data_dir, "rides").withColumn("km", finite("distance_km")),
        ["station_id", "vehicle_kind"],
        n_rows=("km", "size"),
        km_count=("km", "count"),
        km_sum=("km", "sum"),
        km_mean=("km", "mean"),
        km_std=("km", "std"),
        km_min=("km", "min"),
        km_max=("km", "max"),
        revenue=("fare", "sum"),
    )


GROUP_SUMMARY_SQL = """
SELECT station_id, vehicle_kind, count(*) AS n_rows, count(km) AS km_count,
       coalesce(sum(km), 0) AS km_sum, avg(km) AS km_mean, stddev_samp(km) AS km_std,
       min(km) AS km_min, max(km) AS km_max, coalesce(sum(fare), 0) AS revenue
FROM (SELECT *, CASE WHEN isfinite(distance_km) THEN distance_km END AS km FROM rides)
WHERE station_id IS NOT NULL AND vehicle_kind IS NOT NULL GROUP BY ALL
"""


def group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distance percentiles per city and vehicle kind, duplicates included."""
    by = ["city", "vehicle_kind"]
    rides = read_table(spark, data_dir, "rides").filter(
        not_null(*by) & is_finite("distance_km")
    )
    probs = {f"p{percent:02d}": percent / 100 for percent in (5, 25, 50, 75, 95, 99)}
    return quantiles.quantiles(rides, "distance_km", probs, by)


GROUP_QUANTILES_SQL = """
SELECT city, vehicle_kind, count(*) AS n, quantile_cont(distance_km, 0.05) AS p05,
       quantile_cont(distance_km, 0.25) AS p25, quantile_cont(distance_km, 0.5) AS p50,
       quantile_cont(distance_km, 0.75) AS p75, quantile_cont(distance_km, 0.95) AS p95,
       quantile_cont(distance_km, 0.99) AS p99
FROM rides WHERE city IS NOT NULL AND vehicle_kind IS NOT NULL AND isfinite(distance_km)
GROUP BY ALL
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance percentiles per city in one pass, with relative rank error at most 1e-4."""
    rides = read_table(spark, data_dir, "rides").filter(
        not_null("city") & is_finite("distance_km")
    )
    probs = [percent / 100 for percent in (1, 25, 50, 75, 95, 99)]
    result = quantiles.approximate_quantiles(
        rides, "distance_km", probs, "city", rank_error=1e-4
    )
    return result.select(
        "city", F.round(col("p") * 100).cast("int").alias("pct"), "n", "estimate"
    )


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance variance, standard error, skewness and kurtosis per city and vehicle kind."""
    return grouping.group_aggregate(
        read_table(spark, data_dir, "rides").filter(is_finite("distance_km")),
        ["city", "vehicle_kind"],
        n=("distance_km", "count"),
        mean=("distance_km", "mean"),
        variance=("distance_km", "var"),
        std=("distance_km", "std"),
        sem=("distance_km", "sem"),
        skew=("distance_km", "skew"),
        kurt=("distance_km", "kurt"),
    )


GROUP_MOMENTS_SQL = """
SELECT city, vehicle_kind, count(*) AS n, avg(km) AS mean, var_samp(km) AS variance,
       stddev_samp(km) AS std, stddev_samp(km) / sqrt(count(*)) AS sem,
       CASE WHEN min(km) < max(km) THEN skewness(deviation) END AS skew,
       CASE WHEN min(km) < max(km) THEN kurtosis(deviation) END AS kurt
FROM (SELECT city, vehicle_kind, distance_km AS km,
             km - avg(km) OVER (PARTITION BY city, vehicle_kind) AS deviation
      FROM rides WHERE city IS NOT NULL AND vehicle_kind IS NOT NULL AND isfinite(distance_km))
GROUP BY city, vehicle_kind
"""


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fare's share of the rider's total spend and its z-score; null for guests."""
    rides = read_table(spark, data_dir, "rides", "ride_id", "rider_id", "fare")
    stats = {
        "rider_total": "sum",
        "rider_mean": "mean",
        "share": "share",
        "z_score": "z_score",
    }
    masked_stats = (when(not_null("rider_id"), col(name)).alias(name) for name in stats)
    return (
        rider_and_guest_histories(rides, "ride_id")
        .transform(grouping.compare_with_group, "fare", **stats)
        .select("ride_id", "rider_id", *masked_stats)
    )


SHARE_OF_GROUP_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, rider_id, fare FROM rides
), per_rider AS (
    SELECT rider_id, coalesce(sum(fare), 0) AS rider_total, avg(fare) AS rider_mean,
           CASE WHEN min(fare) < max(fare) THEN stddev_samp(fare) END AS std
    FROM r GROUP BY rider_id
)
SELECT ride_id, rider_id, rider_total, rider_mean,
       fare::DOUBLE / nullif(rider_total, 0)::DOUBLE AS share, (fare - rider_mean) / std AS z_score
FROM r LEFT JOIN per_rider USING (rider_id)
"""


def keep_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rides of riders with at least 20 rides across at least three cities."""
    columns = ["ride_id", "rider_id", "city", "started_at", "fare"]
    rides = read_table(spark, data_dir, "rides", *columns)
    meets_thresholds = (count_distinct("ride_id") >= 20) & (count_distinct("city") >= 3)
    return grouping.keep_groups(rides, "rider_id", meets_thresholds).distinct()


KEEP_GROUPS_SQL = """
SELECT DISTINCT ride_id, rider_id, city, started_at, fare FROM rides
WHERE rider_id IN (SELECT rider_id FROM rides GROUP BY rider_id
                   HAVING count(DISTINCT ride_id) >= 20 AND count(DISTINCT city) >= 3)
"""


def group_pick_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rider's first, third, last, longest and cheapest ride, and first and last rating."""
    columns = ["rider_id", *RIDE_ORDER, "distance_km", "fare", "rating"]
    rides = read_table(spark, data_dir, "rides", *columns).filter(not_null("rider_id"))
    rides = number_rows(rider_histories(rides), "place").frame
    rides = rides.withColumn("shortness", -finite("distance_km"))

    def nth_ride_id(position: int) -> folds.Fold:
        return folds.highest(when(col("place") == position, col("ride_id")))

    def ride_id_with_min(measure: str) -> folds.Fold:
        return folds.first_non_null(
            when(not_null(measure), col("ride_id")), [measure, "place"]
        )

    aggs = {
        "first_ride_id": nth_ride_id(1),
        "third_ride_id": nth_ride_id(3),
        "last_ride_id": folds.last_non_null("ride_id", "place"),
        "longest_ride_id": ride_id_with_min("shortness"),
        "longest_km": folds.highest(finite("distance_km")),
        "cheapest_ride_id": ride_id_with_min("fare"),
        "first_rating": folds.first_non_null("rating", "place"),
        "last_rating": folds.last_non_null("rating", "place"),
    }
    return rides.groupBy("rider_id").agg(
        *(f.of_group().alias(name) for name, f in aggs.items())
    )


GROUP_PICK_ROWS_SQL = """
SELECT rider_id, first(ride_id ORDER BY started_at, ride_id) AS first_ride_id,
       list(ride_id ORDER BY started_at, ride_id)[3] AS third_ride_id,
       last(ride_id ORDER BY started_at, ride_id) AS last_ride_id,
       first(ride_id ORDER BY distance_km DESC, started_at, ride_id) FILTER (isfinite(distance_km))
           AS longest_ride_id,
       max(distance_km) FILTER (isfinite(distance_km)) AS longest_km,
       first(ride_id ORDER BY fare, started_at, ride_id) FILTER (fare IS NOT NULL)
           AS cheapest_ride_id,
       first(rating ORDER BY started_at, ride_id) FILTER (rating IS NOT NULL) AS first_rating,
       last(rating ORDER BY started_at, ride_id) FILTER (rating IS NOT NULL) AS last_rating
FROM (SELECT DISTINCT * FROM rides) WHERE rider_id IS NOT NULL GROUP BY rider_id
"""


def subtotals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of ride count, distinct riders and revenue by city, vehicle kind and month."""
    dimensions = ["city", "vehicle_kind", "start_month"]
    rides = read_unique_rides(
        spark, data_dir, "rider_id", "city", "vehicle_kind", "started_at", "fare"
    )
    # Pre-aggregate to one row per rider and cube cell so high-volume riders do not cause skew.
    per_rider = (
        rides.withColumn("start_month", month_start("started_at"))
        .groupBy(*dimensions, "rider_id")
        .agg(count("*").alias("rides"), F.sum("fare").alias("fares"))
    )
    repartitioned = per_rider.repartition(required_partitions(per_rider), "rider_id")
    flagged, flag_columns = grouping.mark_first_occurrences(
        repartitioned, "rider_id", dimensions
    )
    # The cube expands each input row into eight, so aggregate to one row per cell first.
    sums = (F.sum(name).alias(name) for name in ("rides", "fares", *flag_columns))
    cube = grouping.subtotals(
        stage(flagged.groupBy(*dimensions).agg(*sums)),
        dimensions,
        rides=("rides", "sum"),
        revenue=as_money(statistics.total("fares")),
        **{name: (name, "sum") for name in flag_columns},
    ).filter("rides > 0")
    rider_count = get(array(*flag_columns), "totalled").alias("riders")
    return cube.select("totalled", *dimensions, "rides", rider_count, "revenue")


SUBTOTALS_CUBE_SQL = """
SELECT grouping(city, vehicle_kind, start_month) AS totalled, city, vehicle_kind, start_month,
       count(*) AS rides, count(DISTINCT rider_id) AS riders, coalesce(sum(fare), 0) AS revenue
FROM (SELECT DISTINCT *, date_trunc('month', started_at)::DATE AS start_month FROM rides)
GROUP BY CUBE (city, vehicle_kind, start_month) HAVING count(*) > 0
"""


def outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance range per vehicle kind after iterative three-sigma clipping."""
    return sigma_clip(
        read_table(spark, data_dir, "rides"), "distance_km", "vehicle_kind"
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of ride measures, one row per heatmap cell."""
    return correlation.pearson(read_table(spark, data_dir, "rides"), MEASURES)


_MEASURE_PAIRS_SQL = """
WITH cells AS (
    SELECT i, name, CASE WHEN isfinite(cell) THEN cell END AS v
    FROM (SELECT row_number() OVER (ORDER BY ride_id) AS i,
                 COLUMNS('^(duration_s|distance_km|top_speed|fare|rating)$')::DOUBLE FROM rides)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (i))))
), pairs AS (
    SELECT l.name AS x, r.name AS y, CASE WHEN r.v IS NOT NULL THEN l.v END AS a,
           CASE WHEN l.v IS NOT NULL THEN r.v END AS b
    FROM cells l JOIN cells r USING (i)
)"""

PEARSON_MATRIX_SQL = f"""{_MEASURE_PAIRS_SQL}
SELECT x, y, count(a) AS n, covar_samp(a, b) AS covariance,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM pairs GROUP BY x, y
"""


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlation of ride measures, which is robust to outliers."""
    return correlation.spearman(read_table(spark, data_dir, "rides"), MEASURES)


SPEARMAN_MATRIX_SQL = f"""{_MEASURE_PAIRS_SQL}, ranked AS (
    SELECT x, y, CASE WHEN a IS NOT NULL THEN rank() OVER by_a + count(*) OVER by_a END AS a,
           CASE WHEN b IS NOT NULL THEN rank() OVER by_b + count(*) OVER by_b END AS b
    FROM pairs WHERE x < y
    WINDOW by_a AS (PARTITION BY x, y ORDER BY a), by_b AS (PARTITION BY x, y ORDER BY b)
)
SELECT x, y, count(a) AS n, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho
FROM ranked GROUP BY x, y
"""


def rating_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau between the star rating and each of the other ride measures."""
    rated_rides = read_table(spark, data_dir, "rides").filter(
        col("rating").between(1, 5)
    )
    measures = [name for name in MEASURES if name != "rating"]
    return correlation.kendall(rated_rides, "rating", measures).withColumnRenamed(
        "x", "measure"
    )


def two_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare promo and non-promo ride durations per city by mean, rank and distribution."""
    rides = read_unique_rides(spark, data_dir, "city", "promo_code", "duration_s")
    valid_rides = rides.filter(col("duration_s") > 0)
    return compare_groups(valid_rides, "duration_s", col("promo_code") != "", "city")


TWO_GROUP_COMPARISON_SQL = """
WITH r AS (
    SELECT city, duration_s AS d, coalesce(promo_code <> '', false) AS a
    FROM (SELECT DISTINCT * FROM rides) WHERE city IS NOT NULL AND duration_s > 0
), placed AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank,
           sum(a::INT) OVER w / sum(a::INT) OVER (PARTITION BY city)
               - sum(1 - a::INT) OVER w / sum(1 - a::INT) OVER (PARTITION BY city) AS gap
    FROM r WINDOW w AS (PARTITION BY city ORDER BY d)
)
SELECT city, count(*) FILTER (a) AS n_a, count(*) FILTER (NOT a) AS n_b,
       avg(d) FILTER (a) AS mean_a, avg(d) FILTER (NOT a) AS mean_b,
       sqrt(var_samp(d) FILTER (a) / n_a + var_samp(d) FILTER (NOT a) / n_b) AS std_error,
       (mean_a - mean_b) / nullif(std_error, 0) AS welch_t,
       (sum(mean_rank) FILTER (a) - n_a * (n_a + 1) / 2) / nullif(n_a * n_b, 0) AS superiority,
       if(n_a * n_b > 0, max(abs(gap)), NULL) AS ks_distance
FROM placed GROUP BY city
"""
