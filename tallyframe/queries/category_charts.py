"""Queries for categorical charts: bar charts, pie charts, sunbursts and dendrograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hour

from tallyframe.charts import categories, clustering
from tallyframe.charts.error_bars import bootstrap_means
from tallyframe.queries.inputs import as_money, read_unique_rides
from tallyframe.sources.tables import read_table

STARS = range(1, 6)


def bar_pie_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten promo codes by revenue, with the rest grouped as "other"."""
    rides = read_unique_rides(spark, data_dir, "promo_code", "fare").filter(
        col("fare") > 0
    )
    return categories.top_categories(rides, "promo_code", "fare", top=10).select(
        "place",
        "label",
        col("categories").alias("codes"),
        col("rows").alias("rides"),
        as_money("total").alias("revenue"),
        "share",
    )


BAR_PIE_TOP_SQL = """
WITH codes AS (
    SELECT promo_code, count(*) AS n, sum(fare) AS fares,
           least(row_number() OVER (ORDER BY sum(fare) DESC, promo_code), 11) AS place
    FROM (SELECT DISTINCT * FROM rides) WHERE promo_code IS NOT NULL AND fare > 0
    GROUP BY promo_code
)
SELECT place, if(place = 11, 'other', min(promo_code)) AS label, count(*) AS codes,
       sum(n)::BIGINT AS rides, sum(fares) AS revenue,
       sum(fares)::DOUBLE / (sum(sum(fares)) OVER ())::DOUBLE AS share
FROM codes GROUP BY place
"""


def stacked_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution per city for a grouped, stacked or 100% bar chart."""
    rides = read_unique_rides(spark, data_dir, "city", "rating")
    return categories.stacked_bars(rides, "city", "rating", STARS)


STACKED_BAR_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, rating FROM rides
    WHERE city IS NOT NULL AND rating BETWEEN 1 AND 5
), cells AS (
    SELECT city, rating, count(ride_id) AS n
    FROM (SELECT DISTINCT city, unnest(range(1, 6)) AS rating FROM r)
    LEFT JOIN r USING (city, rating) GROUP BY ALL
)
SELECT *, (sum(n) OVER (PARTITION BY city ORDER BY rating) - n)::BIGINT AS n_below,
       n / sum(n) OVER bar AS share, n_below / sum(n) OVER bar AS share_below
FROM cells WINDOW bar AS (PARTITION BY city)
"""


def bootstrap_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean rating with a 95% CI from 1,000 seeded bootstrap resamples."""
    rides = read_unique_rides(spark, data_dir, "city", "rating").filter(
        col("rating").isin(*STARS)
    )
    return bootstrap_means(rides, "rating", "city", seed=42)


def sunburst_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by city, district and station, with shares of the parent and the total."""
    rides = read_unique_rides(spark, data_dir, "station_id")
    stations = read_table(spark, data_dir, "stations", "city", "district", "station_id")
    ride_counts = rides.groupBy("station_id").agg(count("*").alias("rides"))
    counts_with_location = ride_counts.join(
        stations.fillna({"district": "unknown"}), "station_id"
    )
    return categories.hierarchy(counts_with_location, stations.columns, "rides")


SUNBURST_LEVELS_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, s.city, coalesce(district, 'unknown') AS district, station_id
    FROM rides JOIN stations s USING (station_id)
), nodes AS (
    SELECT 3 - grouping(district) - grouping(station_id) AS depth, city, district, station_id,
           count(*) AS rides
    FROM r GROUP BY city, ROLLUP (district, station_id)
)
SELECT *, rides / sum(rides) OVER siblings AS parent_share,
       rides / sum(rides) OVER (PARTITION BY depth) AS total_share
FROM nodes
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, city, NULL), if(depth > 2, district, NULL))
"""


def clustered_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dendrogram that clusters stations by their ride distribution by hour of day."""
    rides = read_unique_rides(spark, data_dir, "station_id", "started_at")
    rides_with_hour = rides.withColumn("hour", hour("started_at"))
    profiles = clustering.share_profiles(
        rides_with_hour, "station_id", "hour", range(24)
    )
    linkage = clustering.average_linkage(profiles, "station_id")
    return linkage.withColumnRenamed("size", "n_stations")
