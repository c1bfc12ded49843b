"""The analysis-ready rides table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lower, trim, when

from tallyframe.columns import not_null
from tallyframe.functions import statistics
from tallyframe.functions.dates import month_start
from tallyframe.functions.missing import finite
from tallyframe.jobs.publishing import reconcile_row_counts, open_output
from tallyframe.operators.duplicates import count_duplicates
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import staged
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table


def rides_clean_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish deduplicated, cleaned rides and quarantine the invalid ones.

    Returns the cleaned columns of both accepted and quarantined rides.
    """
    target = open_output(spark, output)
    stations = read_validated_table(spark, data_dir, "stations", "station_id", "city")
    publish_clean_rides(
        read_validated_table(spark, data_dir, "rides"), stations, target
    )
    rides = target.read("rides").unionByName(
        target.read("quarantine"), allowMissingColumns=True
    )
    value_columns = [
        "city",
        "pay_method",
        "duration_s",
        "distance_km",
        "fare",
        "rating",
    ]
    accepted = col("reason").isNull().alias("accepted")
    return rides.select(
        "ride_id", "copies", "start_month", *value_columns, accepted, "reason"
    )


def publish_clean_rides(rides: DataFrame, stations: DataFrame, target: Output) -> None:
    """Publish `rides` partitioned by start month, `quarantine`, and the row `counts`.

    The input is scanned once: duplicates are counted first, and both tables reuse that result.
    """
    observation = Observation()
    counted = count_duplicates(rides).observe(
        observation,
        statistics.total("copies").alias("read"),
        count("*").alias("unique"),
    )
    with staged(counted) as deduped, target.run() as run:
        cleaned = repair_rides(deduped, stations)
        valid_rides = cleaned.filter(col("reason").isNull()).drop("reason")
        n_valid = run.write("rides", valid_rides, "start_month")
        n_rejected = run.write("quarantine", cleaned.filter(not_null("reason")))
        n_read = observation.get["read"]
        n_duplicates = observation.get["read"] - observation.get["unique"]
        reconcile_row_counts(
            run, n_read, repeated=n_duplicates, rejected=n_rejected, kept=n_valid
        )


def repair_rides(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Normalise ride values and add `start_month` and a rejection `reason` (null if valid)."""
    station_cities = stations.select("station_id", col("city").alias("station_city"))
    pay_method = lower(trim("pay_method"))
    cleaned_columns = {
        "start_month": month_start("started_at"),
        "city": coalesce("city", "station_city"),
        "pay_method": when(~pay_method.isin("", "n/a"), pay_method).otherwise(
            "unknown"
        ),
        "distance_km": when(col("distance_km") >= 0, finite("distance_km")),
        "rating": when(col("rating").between(1, 5), col("rating")),
    }
    reason = (
        when(col("duration_s").isNull(), "duration_s is missing")
        .when(col("duration_s") <= 0, "duration_s is not above 0")
        .when(col("city").isNull(), "city is unknown")
    )
    joined = lookup_join(rides, station_cities, "station_id")
    return (
        joined.withColumns(cleaned_columns)
        .drop("station_city")
        .withColumn("reason", reason)
    )


RIDES_CLEAN_PUBLISH_SQL = """
WITH repaired AS (
    SELECT ride_id, count(*) AS copies, date_trunc('month', started_at)::DATE AS start_month,
           coalesce(r.city, s.city) AS city,
           coalesce(nullif(nullif(lower(trim(pay_method, ' ')), ''), 'n/a'), 'unknown')
               AS pay_method,
           duration_s,
           CASE WHEN isfinite(distance_km) AND distance_km >= 0 THEN distance_km END AS distance_km,
           fare, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating
    FROM rides r LEFT JOIN stations s USING (station_id) GROUP BY ALL
)
SELECT *, coalesce(duration_s > 0, false) AND city IS NOT NULL AS accepted,
       CASE WHEN duration_s IS NULL THEN 'duration_s is missing'
            WHEN duration_s <= 0 THEN 'duration_s is not above 0'
            WHEN city IS NULL THEN 'city is unknown' END AS reason
FROM repaired
"""
