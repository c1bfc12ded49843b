"""Queries that reshape tables between long and wide formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from tallyframe.operators import reshaping
from tallyframe.operators.levels import get_column_levels, with_indicators
from tallyframe.queries.inputs import VEHICLE_KINDS, read_unique_rides
from tallyframe.sources.tables import read_table


def explode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reviews into one row per topic, keeping one row for each review without topics."""
    reviews = read_table(spark, data_dir, "reviews", "review_id", "ride_id", "topics")
    return reshaping.explode(reviews, "topics", into="topic")


EXPLODE_TOPICS_SQL = """
SELECT review_id, ride_id, generate_subscripts(topics, 1) - 1 AS pos, unnest(topics) AS topic
FROM reviews
UNION ALL
SELECT review_id, ride_id, -1, NULL FROM reviews WHERE coalesce(len(topics), 0) = 0
"""


def pivot_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean fares by station and vehicle kind, with both margins and 0 in empty cells."""
    pivoted = reshaping.pivot_table(
        read_unique_rides(spark, data_dir, "station_id", "vehicle_kind", "fare"),
        index="station_id",
        columns="vehicle_kind",
        values="fare",
        levels=VEHICLE_KINDS,
        fill_value=0.0,
        margins=True,
    )
    return pivoted.withColumnRenamed("n", "rides")


PIVOT_TABLE_TOTALS_SQL = """
SELECT grouping(station_id) = 1 AS is_total, station_id,
       coalesce(avg(fare) FILTER (vehicle_kind = 'bike'), 0) AS fare_bike,
       coalesce(avg(fare) FILTER (vehicle_kind = 'cargo'), 0) AS fare_cargo,
       coalesce(avg(fare) FILTER (vehicle_kind = 'ebike'), 0) AS fare_ebike,
       coalesce(avg(fare) FILTER (vehicle_kind = 'scooter'), 0) AS fare_scooter,
       avg(fare) AS fare_all, count(*) AS rides
FROM (SELECT DISTINCT * FROM rides)
WHERE station_id IS NOT NULL AND fare IS NOT NULL
  AND vehicle_kind IN ('bike', 'cargo', 'ebike', 'scooter')
GROUP BY ROLLUP (station_id) HAVING count(*) > 0
"""


def crosstab_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ride counts by tariff and vehicle kind, with row, column and total shares."""
    rides = read_unique_rides(spark, data_dir, "rider_id", "vehicle_kind")
    # Pre-aggregate to one row per rider and vehicle kind to avoid join skew.
    counts = rides.groupBy("rider_id", "vehicle_kind").count()
    counts = counts.join(
        read_table(spark, data_dir, "riders", "rider_id", "tariff"), "rider_id"
    )
    return reshaping.crosstab(counts, "tariff", "vehicle_kind", weight="count")


CROSSTAB_SHARES_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, tariff, vehicle_kind FROM rides JOIN riders USING (rider_id)
    WHERE tariff IS NOT NULL AND vehicle_kind IS NOT NULL
), grid AS (
    SELECT tariff, unnest((SELECT list(DISTINCT vehicle_kind) FROM r)) AS vehicle_kind
    FROM (SELECT DISTINCT tariff FROM r)
), cells AS (
    SELECT tariff, vehicle_kind, count(ride_id) AS n
    FROM grid LEFT JOIN r USING (tariff, vehicle_kind) GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY tariff) AS row_share,
       n / sum(n) OVER (PARTITION BY vehicle_kind) AS column_share,
       n / sum(n) OVER () AS total_share
FROM cells
"""


def melt_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot telemetry to long format: four rows per reading, one for each sensor."""
    return reshaping.melt(
        read_table(spark, data_dir, "telemetry"),
        ids=["reading_id", "vehicle_id", "read_at"],
        values=["battery_pct", "voltage", "temp_c", "odometer_km"],
        name="sensor",
        value="reading",
    )


MELT_SENSORS_SQL = """
SELECT reading_id, vehicle_id, read_at, sensor, if(isnan(v), NULL, v) AS reading
FROM telemetry UNPIVOT INCLUDE NULLS (v FOR sensor IN (battery_pct, voltage, temp_c, odometer_km))
"""


def pivot_found_levels(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Pivot ride counts per station on the raw payment method values found in the data.

    Returns parallel arrays of levels and counts, or one column per level if `wide` is true.
    """
    rides = read_unique_rides(spark, data_dir, "station_id", "pay_method")
    pivoted = reshaping.pivot_table(
        rides, "station_id", "pay_method", "ride_id", statistic="size", fill_value=0
    ).drop("n")
    return (
        pivoted if wide else _levels_to_arrays(pivoted, "station_id", "cells", "bigint")
    )


PIVOT_FOUND_LEVELS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rides WHERE station_id IS NOT NULL AND pay_method IS NOT NULL)
SELECT station_id, levels, [len([m FOR m IN methods IF m = level]) FOR level IN levels] AS cells
FROM (SELECT station_id, list(pay_method) AS methods,
             (SELECT list_sort(list(DISTINCT pay_method)) FROM r) AS levels
      FROM r GROUP BY station_id)
"""


def topic_indicators(
    spark: SparkSession, data_dir: str, wide: bool = False
) -> DataFrame:
    """Multi-hot encode each review's topics, with a 0/1 indicator per topic found in the data.

    Returns parallel arrays of levels and indicators, or one column per level if `wide` is true.
    """
    reviews = read_table(spark, data_dir, "reviews", "review_id", "topics")
    encoded = with_indicators(reviews, "topics").drop("topics")
    return (
        encoded
        if wide
        else _levels_to_arrays(encoded, "review_id", "indicators", "int")
    )


TOPIC_INDICATORS_SQL = """
SELECT review_id, levels,
       [coalesce(list_contains(topics, level), false)::INTEGER FOR level IN levels] AS indicators
FROM (SELECT *, (SELECT list_sort(list_distinct(flatten(list(topics)))) FROM reviews) AS levels
      FROM reviews)
"""


def _levels_to_arrays(
    df: DataFrame, key: str, name: str, element_type: str
) -> DataFrame:
    """Pack a wide table into level and value arrays so its schema is independent of the levels."""
    levels = get_column_levels(df)
    levels_array = (
        array(*map(lit, levels.values())).cast("array<string>").alias("levels")
    )
    return df.select(
        key, levels_array, array(*levels).cast(f"array<{element_type}>").alias(name)
    )
