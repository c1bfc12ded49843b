"""Trend lines for scatter plots of ride and fleet data. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.charts import trends
from tallyframe.charts.local_trend import loess_trend
from tallyframe.sources.tables import read_table


def linear_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fare on distance per vehicle kind, with a 95% confidence band."""
    rides = read_table(spark, data_dir, "rides")
    return trends.linear_trend(rides, "distance_km", "fare", "vehicle_kind")


LINEAR_TREND_BAND_SQL = """
WITH r AS (
    SELECT vehicle_kind, distance_km AS km, fare::DOUBLE AS y,
           regr_slope(y, km) OVER w AS slope, regr_intercept(y, km) OVER w AS intercept
    FROM rides WHERE vehicle_kind IS NOT NULL AND isfinite(distance_km) AND fare IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_kind)
), fits AS (
    SELECT vehicle_kind, slope, intercept, count(*) AS n,
           min(km) AS lo, max(km) AS hi, avg(km) AS m,
           regr_sxx(y, km) AS s, CASE WHEN min(y) < max(y) THEN regr_r2(y, km) END AS r_squared,
           sum(pow(y - intercept - slope * km, 2)) / (n - 2) AS v, unnest(range(20)) AS point
    FROM r GROUP BY vehicle_kind, slope, intercept HAVING n >= 3 AND lo < hi
)
SELECT vehicle_kind, point, n, slope, intercept, r_squared, lo + point * (hi - lo) / 19 AS x,
       intercept + slope * x AS fitted, 1.96 * sqrt(v * (1 / n + pow(x - m, 2) / s)) AS half_width
FROM fits
"""


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle kind's price per minute with a regression robust to fare outliers."""
    rides = read_table(spark, data_dir, "rides").filter(col("duration_s") > 0)
    with_minutes = rides.withColumn("minutes", col("duration_s") / 60)
    return trends.robust_trend(
        with_minutes, "minutes", "fare", threshold=10.0, by="vehicle_kind"
    )


def logistic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of a four- or five-star rating from top speed, per vehicle kind."""
    rated_rides = read_table(spark, data_dir, "rides").filter(
        col("rating").between(1, 5)
    )
    labeled_rides = rated_rides.withColumn("is_good", col("rating") >= 4)
    fits = trends.logistic_trend(labeled_rides, "top_speed", "is_good", "vehicle_kind")
    return fits.withColumnRenamed("n_true", "n_good")


def local_trend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's discharge curve with a LOESS fit of voltage on battery level."""
    return loess_trend(
        read_table(spark, data_dir, "telemetry"), "battery_pct", "voltage"
    )


LOCAL_TREND_CURVE_SQL = """
WITH readings AS (
    SELECT battery_pct, voltage AS y,
           min(battery_pct) OVER () AS lo, max(battery_pct) OVER () AS hi,
           (2 * count(*) OVER () + 2) // 3 AS k
    FROM telemetry WHERE isfinite(battery_pct) AND isfinite(voltage)
), spread AS (
    SELECT point, y, k, lo + point * (hi - lo) / 49 AS x, battery_pct - x AS u
    FROM (SELECT *, unnest(range(50)) AS point FROM readings)
), radii AS (
    SELECT point, abs(u) AS radius FROM spread
    QUALIFY row_number() OVER (PARTITION BY point ORDER BY abs(u)) = k
), weighted AS (
    SELECT *, CASE WHEN abs(u) < radius THEN pow(1 - pow(abs(u) / radius, 3), 3) END AS w,
           sum(w * u) OVER p / sum(w) OVER p AS mean_u, sum(w * y) OVER p / sum(w) OVER p AS mean_y
    FROM spread JOIN radii USING (point) WINDOW p AS (PARTITION BY point)
)
SELECT point, x, radius,
       CASE WHEN count(DISTINCT u) FILTER (w > 0) > 1 THEN mean_y
            - mean_u * sum(w * (u - mean_u) * (y - mean_y)) / sum(w * pow(u - mean_u, 2))
       END AS fitted
FROM weighted GROUP BY point, x, radius, mean_u, mean_y
"""
