"""Flatten the rider app's JSON log into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyframe.functions.dates import month_start
from tallyframe.jobs.publishing import open_output
from tallyframe.operators.reshaping import flatten
from tallyframe.plans.staging import staged
from tallyframe.sources.json_lines import parse_json_lines
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table

PAYLOAD_SCHEMA = """
    device struct<os: string, app: struct<version: string, build: bigint>>,
    geo struct<lat: double, lon: double>,
    latency_ms bigint,
    flags array<string>"""
ENVELOPE = ["log_id", "rider_id", "logged_at", "event_name"]


def app_log_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the app log with one column per payload field, and quarantine invalid payloads.

    Returns the payload fields of every event, whether accepted or rejected.
    """
    target = open_output(spark, output)
    publish_app_events(read_validated_table(spark, data_dir, "app_log"), target)
    events = target.read("events")
    payload_columns = events.drop(*ENVELOPE, "log_month").columns
    all_events = events.unionByName(target.read("quarantine"), allowMissingColumns=True)
    return all_events.select(
        "log_id", col("reason").isNull().alias("accepted"), "reason", *payload_columns
    )


def publish_app_events(log_df: DataFrame, target: Output) -> None:
    """Deduplicate the log and publish `events`, partitioned by month, and `quarantine`."""
    parsed_df = parse_json_lines(log_df.distinct(), "payload", PAYLOAD_SCHEMA)
    parsed_df = parsed_df.withColumn("payload", when(~col("accepted"), col("payload")))
    with staged(parsed_df) as staged_df, target.run() as run:
        month = month_start("logged_at").alias("log_month")
        valid_df = flatten(
            staged_df.filter("accepted").select(*ENVELOPE, "record.*", month)
        )
        run.write("events", valid_df, partition_by="log_month")
        run.write(
            "quarantine",
            staged_df.filter("NOT accepted").select(*log_df.columns, "reason"),
        )
