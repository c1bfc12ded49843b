"""Cross-table and temporal consistency checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from tallyframe.columns import not_null, record
from tallyframe.functions.dates import date_of
from tallyframe.functions.missing import is_finite
from tallyframe.jobs.publishing import open_output
from tallyframe.operators.combining import union_tables
from tallyframe.operators.windows import compare_rows
from tallyframe.plans import folds
from tallyframe.plans.copies import DuplicateSkew
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.ordered import order_groups
from tallyframe.plans.sizing import required_partitions
from tallyframe.queries.inputs import READING_ORDER, RIDE_ORDER, ride_end
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table


def consistency_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish failure counts for five consistency rules, and the failing record ids for review."""
    table_names = ("rides", "riders", "stations", "reviews", "telemetry")
    rides, riders, stations, reviews, telemetry = (
        read_validated_table(spark, data_dir, n) for n in table_names
    )
    skew = DuplicateSkew.in_table(rides, "ride_id")
    rule_results = {
        "ride_before_signup": _check_ride_before_signup(rides, riders, skew),
        "station_city": _check_station_city(rides, stations, skew),
        "review_before_end": _check_review_before_end(reviews, rides, skew),
        "vehicle_overlap": _check_vehicle_overlap(rides),
        "odometer_falls": _check_odometer_decrease(telemetry),
    }
    target = open_output(spark, output)
    publish_audit(rule_results, target)
    return target.read("report")


def publish_audit(rule_results: Mapping[str, DataFrame], target: Output) -> None:
    """Publish the `failures` and a `report` with one row per rule, in one pass over the records.

    Each rule result has `record_id` and `fails`, which is null where the rule cannot be evaluated.
    """

    def build_metrics(rule: str) -> Column:
        fails = when(col("rule") == rule, col("fails"))
        first_failed_id = F.min(when(fails, col("record_id")))
        return array(count(fails), count_if(fails), first_failed_id).alias(rule)

    observation = Observation()
    results = union_tables(rule_results, "rule").observe(
        observation, *map(build_metrics, rule_results)
    )
    with target.run() as run:
        run.write("failures", results.filter("fails").select("rule", "record_id"))
        fields = ("n_checked", "n_failed", "first_failed_id")
        report_rows = [
            record(
                rule=lit(rule),
                **{f: lit(n).cast("long") for f, n in zip(fields, metrics)},
            )
            for rule, metrics in observation.get.items()
        ]
        report = target.spark.range(1, numPartitions=1).select(
            inline(array(*report_rows))
        )
        run.write("report", report)


def _evaluate_rule(df: DataFrame, id_column: str, fails: Column) -> DataFrame:
    return df.select(col(id_column).alias("record_id"), fails.alias("fails"))


def _check_ride_before_signup(
    rides: DataFrame, riders: DataFrame, skew: DuplicateSkew
) -> DataFrame:
    signups = riders.select("rider_id", "signed_up")
    joined = lookup_join(
        rides, signups, "rider_id", "inner", partitions=skew.partitions
    )
    results = _evaluate_rule(
        joined, "ride_id", date_of("started_at") < col("signed_up")
    )
    return skew.drop(results, "record_id")


def _check_station_city(
    rides: DataFrame, stations: DataFrame, skew: DuplicateSkew
) -> DataFrame:
    station_cities = stations.select("station_id", col("city").alias("station_city"))
    joined = lookup_join(
        rides, station_cities, "station_id", "inner", partitions=skew.partitions
    )
    results = _evaluate_rule(joined, "ride_id", col("city") != col("station_city"))
    return skew.drop(results, "record_id")


def _check_review_before_end(
    reviews: DataFrame, rides: DataFrame, skew: DuplicateSkew
) -> DataFrame:
    end_times = skew.drop(
        rides.select("ride_id", ride_end().alias("ended_at")), "ride_id"
    )
    # Drop null ids: they never match, and as a hot key would cause a second shuffle of all rides.
    joined = lookup_join(
        reviews.filter(not_null("ride_id")), end_times, "ride_id", "inner"
    )
    return _evaluate_rule(joined, "review_id", col("written_at") < col("ended_at"))


def _check_vehicle_overlap(rides: DataFrame) -> DataFrame:
    valid_rides = rides.filter(not_null("vehicle_id") & (col("duration_s") > 0))
    valid_rides = valid_rides.select(
        "vehicle_id", *RIDE_ORDER, ride_end().alias("ended_at")
    )
    partitions = required_partitions(rides)
    vehicle_histories = (
        order_groups(
            valid_rides,
            RIDE_ORDER,
            "vehicle_id",
            drop_copies=True,
            partitions=partitions,
        )
        .transform(compare_rows, "ended_at", previous_end=("shift", 1))
        .scan(running={"busy_until": folds.highest("previous_end")})
    )
    overlaps = (col("started_at") < col("busy_until")).eqNullSafe(True)
    return _evaluate_rule(vehicle_histories.frame, "ride_id", overlaps)


def _check_odometer_decrease(telemetry: DataFrame) -> DataFrame:
    readings = telemetry.select("vehicle_id", *READING_ORDER, "odometer_km")
    ordered_readings = order_groups(
        readings.filter(is_finite("odometer_km")),
        READING_ORDER,
        "vehicle_id",
        partitions=required_partitions(telemetry),
    )
    with_previous = compare_rows(
        ordered_readings, "odometer_km", previous=("shift", 1)
    ).frame
    has_decreased = (col("odometer_km") < col("previous")).eqNullSafe(True)
    return _evaluate_rule(with_previous, "reading_id", has_decreased)


CONSISTENCY_AUDIT_SQL = """
WITH r AS (
    SELECT DISTINCT *, started_at + to_seconds(duration_s) AS ended_at FROM rides
), checks(rule, id, fails) AS (
    SELECT 'ride_before_signup', ride_id, started_at::DATE < signed_up
    FROM r LEFT JOIN riders USING (rider_id)
    UNION ALL
    SELECT 'station_city', ride_id, r.city <> s.city FROM r LEFT JOIN stations s USING (station_id)
    UNION ALL
    SELECT 'review_before_end', review_id, written_at < ended_at
    FROM reviews LEFT JOIN r USING (ride_id)
    UNION ALL
    SELECT 'vehicle_overlap', ride_id, coalesce(started_at < max(ended_at) OVER (
               PARTITION BY vehicle_id ORDER BY started_at, ride_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
    FROM r WHERE vehicle_id IS NOT NULL AND duration_s > 0
    UNION ALL
    SELECT 'odometer_falls', reading_id, coalesce(odometer_km < lag(odometer_km) OVER (
               PARTITION BY vehicle_id ORDER BY read_at, reading_id), false)
    FROM telemetry WHERE isfinite(odometer_km)
)
SELECT rule, count(fails) AS n_checked, count(*) FILTER (fails) AS n_failed,
       min(id) FILTER (fails) AS first_failed_id
FROM checks GROUP BY rule
"""
