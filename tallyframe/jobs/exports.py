"""File exports for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.missing import finite
from tallyframe.jobs.publishing import open_output
from tallyframe.operators.combining import union_tables
from tallyframe.operators.sorting import descending, number_sorted_files, sort_for_files
from tallyframe.sources.files import FORMATS
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table


def reviews_export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export reviews as CSV, JSON Lines and Parquet, partitioned by language, and read them back."""
    target = open_output(spark, output)
    columns = ["review_id", "ride_id", "written_at", "lang", "body"]
    export_in_all_formats(
        read_validated_table(spark, data_dir, "reviews", *columns), "lang", target
    )
    return union_tables({fmt: target.read(fmt) for fmt in FORMATS}, label="file_format")


def export_in_all_formats(df: DataFrame, partition_by: str, target: Output) -> None:
    """Publish one table per file format, named after the format, overwriting any previous export.

    Rows are not shuffled, so `partition_by` should be a low-cardinality column.
    """
    with target.run() as run:
        for fmt in FORMATS:
            run.write(fmt, df, partition_by, file_format=fmt, rebalance=False)


REVIEWS_EXPORT_ROUND_TRIP_SQL = """
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, review_id, ride_id, written_at,
       nullif(lang, '') AS lang, body
FROM reviews
"""


def sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export rides to Parquet, sorted by city and descending top speed.

    File names follow the sort order. Returns the exported rows with their global row numbers.
    """
    target = open_output(spark, output)
    rides = read_validated_table(
        spark, data_dir, "rides", "ride_id", "city", "top_speed"
    ).distinct()
    with target.run() as run:
        run.write(
            "rides", sort_for_files(rides, ["city", descending("top_speed"), "ride_id"])
        )
    numbered = number_sorted_files(target.read("rides"), "pos")
    return numbered.withColumn("top_speed", finite("top_speed"))


SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY city NULLS LAST, speed DESC NULLS LAST, ride_id) AS pos,
       ride_id, city, CASE WHEN isfinite(speed) THEN speed END AS top_speed
FROM (SELECT DISTINCT ride_id, city, if(isnan(top_speed), NULL, top_speed) AS speed FROM rides)
"""
