"""The daily ride summary table, refreshed incrementally as new data is loaded.

Distinct rider counts are not additive, so each refresh finds the start dates of the new rides,
recomputes only those dates, and leaves all others unchanged.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from tallyframe.functions import statistics
from tallyframe.functions.dates import DAY, date_of, month_start, timestamp_ntz_literal
from tallyframe.jobs.publishing import open_store
from tallyframe.operators.inspection import value_ranges
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_validated_table

REQUIRED_COLUMNS = ("ride_id", "rider_id", "city", "started_at", "loaded_at", "fare")


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Refresh the stored summary per day and city, in `runs` batches split by load time."""
    store = open_store(spark, output)
    rides = read_validated_table(spark, data_dir, "rides", *REQUIRED_COLUMNS)
    if load_range := value_ranges(
        _filter_after_watermark(rides, store), "loaded_at"
    ).get("loaded_at"):
        start, end = load_range
        for batch in range(1, runs + 1):
            refresh_summary(
                rides, store, loaded_up_to=start + (end - start) * batch // runs
            )
    summary = store.read("summary") if store.latest().tables else summarise_days(rides)
    return summary.drop("ride_month")


def refresh_summary(rides: DataFrame, store: Store, loaded_up_to: datetime) -> None:
    """Process the rides loaded since the last refresh, up to and including `loaded_up_to`.

    The recomputed days and the new watermark are written in a single commit. Nothing is committed
    if there are no new rides.
    """
    loaded_rides = rides.filter(col("loaded_at") <= timestamp_ntz_literal(loaded_up_to))
    affected_dates = (
        _filter_after_watermark(loaded_rides, store)
        .select(date_of("started_at"))
        .distinct()
    )
    days = sorted(row[0] for row in affected_dates.collect())
    if not days:
        return

    summary = summarise_days(
        loaded_rides.filter(_build_date_filter(days, "started_at"))
    )
    with store.commit(loaded_up_to=loaded_up_to.isoformat()) as txn:
        if "summary" in txn.state.tables:
            in_affected_months = col("ride_month").isin(
                {day.replace(day=1) for day in days}
            )
            unchanged = txn.read("summary").filter(
                in_affected_months & ~_build_date_filter(days, "ride_date")
            )
            summary = summary.unionByName(unchanged)
        txn.replace_partitions("summary", summary, "ride_month")


def summarise_days(rides: DataFrame) -> DataFrame:
    """Aggregate rides, distinct riders, revenue and late-arriving rides by start date and city.

    A ride is late if it was loaded more than a day after it started.
    """
    ride_date = date_of("started_at").alias("ride_date")
    grouped = rides.fillna({"city": "unknown"}).distinct().groupBy(ride_date, "city")
    return grouped.agg(
        count("*").alias("rides"),
        count_distinct("rider_id").alias("riders"),
        statistics.total("fare").alias("revenue"),
        count_if(col("loaded_at") - col("started_at") > lit(DAY)).alias("late_rides"),
    ).withColumn("ride_month", month_start("ride_date"))


DAILY_SUMMARY_REFRESH_SQL = """
SELECT started_at::DATE AS ride_date, coalesce(city, 'unknown') AS city, count(*) AS rides,
       count(DISTINCT rider_id) AS riders, coalesce(sum(fare), 0) AS revenue,
       count(*) FILTER (loaded_at > started_at + INTERVAL 24 HOURS) AS late_rides
FROM (SELECT DISTINCT * FROM rides) GROUP BY ALL
"""


def _filter_after_watermark(rides: DataFrame, store: Store) -> DataFrame:
    watermark = store.latest().progress.get("loaded_up_to")
    if watermark is None:
        return rides
    return rides.filter(
        col("loaded_at") > timestamp_ntz_literal(datetime.fromisoformat(watermark))
    )


def _build_date_filter(days: list[date], column: str) -> Column:
    """Build a predicate matching rows whose `column` falls on one of the sorted `days`.

    The range check is logically redundant, but unlike the IN list it lets Parquet skip row groups.
    """
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    in_range = col(column).between(
        timestamp_ntz_literal(days[0]), timestamp_ntz_literal(days[-1]) + lit(DAY)
    )
    return in_range & expr(f"CAST({column} AS DATE) IN ({date_literals})")
