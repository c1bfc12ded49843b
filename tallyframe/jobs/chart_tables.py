"""Aggregate tables for a dashboard with four charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, hour, least, lit, weekday

from tallyframe.columns import not_null
from tallyframe.functions import statistics
from tallyframe.functions.dates import date_of
from tallyframe.functions.numbers import ratio
from tallyframe.jobs.publishing import open_output
from tallyframe.operators.combining import union_tables
from tallyframe.operators.quantiles import quantiles
from tallyframe.plans.staging import staged
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table

REQUIRED_COLUMNS = (
    "ride_id",
    "city",
    "vehicle_kind",
    "started_at",
    "duration_s",
    "fare",
)
CHART_COLUMNS = {"series": "string", "x": "string", "rides": "bigint", "y": "double"}
BIN_MINUTES = 5
LAST_BIN_MINUTES = 60


def chart_tables_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ride aggregates for a bar chart, a line chart, a histogram and a heat map.

    Each table has one row per `series` and `x`, with the `rides` count and the plotted value `y`.
    """
    target = open_output(spark, output)
    publish_charts(
        read_validated_table(spark, data_dir, "rides", *REQUIRED_COLUMNS), target
    )
    return union_tables({chart: target.read(chart) for chart in CHARTS}, label="chart")


def publish_charts(rides: DataFrame, target: Output) -> None:
    """Publish all chart tables in one run, using rides with a city and a positive duration."""
    valid_rides = rides.filter(not_null("city") & (col("duration_s") > 0))
    with staged(valid_rides.distinct().drop("ride_id")) as deduped, target.run() as run:
        for chart, build_chart in CHARTS.items():
            typed_columns = [
                col(name).cast(dtype) for name, dtype in CHART_COLUMNS.items()
            ]
            run.write(chart, build_chart(deduped).select(*typed_columns))


def _mean_duration_bars(rides: DataFrame) -> DataFrame:
    cells = _cells(rides, coalesce("vehicle_kind", lit("unknown")), col("city"))
    return _aggregate_cells(cells, statistics.mean("duration_s"))


def _daily_revenue_lines(rides: DataFrame) -> DataFrame:
    return _aggregate_cells(
        _cells(rides, col("city"), date_of("started_at")), statistics.total("fare")
    )


def _duration_histogram(rides: DataFrame) -> DataFrame:
    bin_start = floor(col("duration_s") / (60 * BIN_MINUTES)) * BIN_MINUTES
    cells = _cells(rides, col("city"), least(bin_start, lit(LAST_BIN_MINUTES)))
    share = ratio("rides", F.sum("rides").over(Window.partitionBy("series")))
    return _aggregate_cells(cells, count("*")).withColumn("y", share)


def _median_duration_heat_map(rides: DataFrame) -> DataFrame:
    cells = _cells(rides, weekday(date_of("started_at")), hour("started_at"))
    medians = quantiles(cells, "duration_s", {"y": 0.5}, ["series", "x"])
    return medians.withColumnRenamed("n", "rides")


def _cells(rides: DataFrame, series: Column, x: Column) -> DataFrame:
    return rides.withColumns({"series": series, "x": x})


def _aggregate_cells(cells: DataFrame, y: Column) -> DataFrame:
    return cells.groupBy("series", "x").agg(count("*").alias("rides"), y.alias("y"))


CHARTS = {
    "bar": _mean_duration_bars,
    "line": _daily_revenue_lines,
    "histogram": _duration_histogram,
    "heat_map": _median_duration_heat_map,
}

CHART_TABLES_PUBLISH_SQL = """
WITH r AS (SELECT DISTINCT * FROM rides WHERE city IS NOT NULL AND duration_s > 0)
SELECT 'bar' AS chart, coalesce(vehicle_kind, 'unknown') AS series, city AS x, count(*) AS rides,
       avg(duration_s) AS y
FROM r GROUP BY ALL
UNION ALL
SELECT 'line', city, strftime(started_at, '%Y-%m-%d'), count(*), coalesce(sum(fare), 0)::DOUBLE
FROM r GROUP BY ALL
UNION ALL
SELECT 'histogram', city, least(duration_s // 300 * 5, 60)::VARCHAR AS minutes, count(*),
       count(*) / sum(count(*)) OVER (PARTITION BY city)
FROM r GROUP BY city, minutes
UNION ALL
SELECT 'heat_map', (isodow(started_at) - 1)::VARCHAR, hour(started_at)::VARCHAR, count(*),
       quantile_cont(duration_s, 0.5)
FROM r GROUP BY ALL
"""
