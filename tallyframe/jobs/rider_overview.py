"""A per-rider summary of accounts, rides, reviews and app events.

Each source is aggregated to one row per join key before joining, which prevents join fan-out and
keeps the most active rider from becoming a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    first,
    lit,
    when,
)

from tallyframe.functions.dates import date_of
from tallyframe.functions.numbers import ratio
from tallyframe.jobs.publishing import open_output
from tallyframe.sources.tables import read_validated_table


def rider_overview_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per rider with account details, rides, spending, reviews and app usage."""
    overview = rider_overview(
        read_validated_table(
            spark, data_dir, "riders", "rider_id", "tariff", "signed_up"
        ),
        read_validated_table(
            spark, data_dir, "rides", "ride_id", "rider_id", "started_at", "fare"
        ),
        read_validated_table(spark, data_dir, "reviews", "ride_id", "scores"),
        read_validated_table(
            spark, data_dir, "app_log", "log_id", "rider_id", "logged_at", "event_name"
        ),
    )
    target = open_output(spark, output)
    with target.run() as run:
        run.write("riders", overview)
    return target.read("riders")


def rider_overview(
    riders: DataFrame, rides: DataFrame, reviews: DataFrame, app_log: DataFrame
) -> DataFrame:
    """Summarise every rider with an account, a ride or an app event. Duplicate rows count once."""
    joined = (
        riders.withColumn("listed", lit(True))
        .join(_aggregate_ride_activity(rides, reviews), "rider_id", "full")
        .join(_aggregate_app_usage(app_log), "rider_id", "full")
        .fillna(0, ["rides", "reviews", "app_days", "app_errors"])
    )
    return joined.select(
        "rider_id",
        col("listed").isNotNull().alias("listed"),
        "tariff",
        "signed_up",
        "rides",
        coalesce("spend", lit(0)).cast("decimal(20,2)").alias("spend"),
        "first_ride_at",
        "last_ride_at",
        datediff(date_of("first_ride_at"), "signed_up").alias("days_to_first_ride"),
        "reviews",
        "mean_score",
        "app_days",
        "app_errors",
    )


def _aggregate_ride_activity(rides: DataFrame, reviews: DataFrame) -> DataFrame:
    scores = array_compact("scores.score")
    review_stats = reviews.groupBy("ride_id").agg(
        count("*").alias("reviews"),
        F.sum(aggregate(scores, lit(0).cast("long"), lambda acc, x: acc + x)).alias(
            "stars"
        ),
        F.sum(array_size(scores)).alias("scores"),
    )
    # Duplicates match in every column, so deduplicate on the id alone and let the join reuse
    # this shuffle.
    first_values = (
        first(name).alias(name) for name in ("rider_id", "started_at", "fare")
    )
    deduped = (
        rides.filter(col("rider_id").isNotNull()).groupBy("ride_id").agg(*first_values)
    )
    by_rider = deduped.join(review_stats, "ride_id", "left").groupBy("rider_id")
    return by_rider.agg(
        count("*").alias("rides"),
        F.sum("fare").alias("spend"),
        F.min("started_at").alias("first_ride_at"),
        F.max("started_at").alias("last_ride_at"),
        F.sum("reviews").alias("reviews"),
        ratio(F.sum("stars"), F.sum("scores")).alias("mean_score"),
    )


def _aggregate_app_usage(app_log: DataFrame) -> DataFrame:
    error_id = when(col("event_name") == "error", col("log_id")).alias("error_id")
    rider_events = app_log.filter(col("rider_id").isNotNull())
    deduped = rider_events.select(
        "rider_id", date_of("logged_at").alias("day"), error_id
    ).distinct()
    return deduped.groupBy("rider_id").agg(
        count_distinct("day").alias("app_days"), count("error_id").alias("app_errors")
    )


RIDER_OVERVIEW_PUBLISH_SQL = """
WITH r AS (SELECT DISTINCT * FROM rides), riding AS (
    SELECT rider_id, count(*) AS rides, sum(fare) AS spend, min(started_at) AS first_ride_at,
           max(started_at) AS last_ride_at
    FROM r GROUP BY ALL
), reviewing AS (
    SELECT rider_id, count(*) AS reviews,
           list_avg(flatten(list([s.score FOR s IN scores]))) AS mean_score
    FROM reviews JOIN r USING (ride_id) GROUP BY ALL
), app AS (
    SELECT rider_id, count(DISTINCT logged_at::DATE) AS app_days,
           count(DISTINCT log_id) FILTER (event_name = 'error') AS app_errors
    FROM app_log GROUP BY ALL
)
SELECT rider_id, riders.rider_id IS NOT NULL AS listed, tariff, signed_up,
       coalesce(rides, 0) AS rides, coalesce(spend, 0) AS spend, first_ride_at, last_ride_at,
       first_ride_at::DATE - signed_up AS days_to_first_ride, coalesce(reviews, 0) AS reviews,
       mean_score, coalesce(app_days, 0) AS app_days, coalesce(app_errors, 0) AS app_errors
FROM riders FULL JOIN riding USING (rider_id) FULL JOIN app USING (rider_id)
LEFT JOIN reviewing USING (rider_id) WHERE rider_id IS NOT NULL
"""
