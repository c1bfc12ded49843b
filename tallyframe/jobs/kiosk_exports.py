"""Ingestion and monthly ticket reporting for CSV exports from staffed kiosks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from tallyframe.functions import statistics
from tallyframe.functions.dates import month_start, parse_time
from tallyframe.functions.numbers import parse_amount, parse_count
from tallyframe.jobs.publishing import reconcile_row_counts, open_output
from tallyframe.operators.grouping import group_aggregate
from tallyframe.plans.joins import balanced_join
from tallyframe.plans.staging import stage, staged
from tallyframe.sources.delimited import (
    Field,
    DelimitedLayout,
    parse_delimited,
    read_lines,
)
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table

KIOSK_LAYOUT = DelimitedLayout(
    [
        Field("ticket", required=True),
        Field(
            "started", lambda text: parse_time(text, "dd.MM.yyyy HH:mm"), required=True
        ),
        Field("station"),
        Field("minutes", lambda text: parse_count(text, max_digits=6)),
        Field("fare", parse_amount),
        Field("remark"),
    ],
    separator=";",
)
FIELDS = [field.name for field in KIOSK_LAYOUT.fields]


def export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load kiosk export lines into a typed table and quarantine invalid lines with a reason.

    Reads the CSV directory `files` if given, otherwise the `export_lines` table. Returns every
    line that is neither empty nor a header.
    """
    target = open_output(spark, output)
    ingest_lines(_read_kiosk_lines(spark, data_dir, files), target)
    lines = target.read("rentals").unionByName(
        target.read("quarantine"), allowMissingColumns=True
    )
    return lines.select(
        "line_id", col("reason").isNull().alias("accepted"), "reason", *FIELDS
    )


def ingest_lines(lines: DataFrame, target: Output) -> None:
    """Publish `rentals` partitioned by start month, `quarantine`, and the row `counts`."""
    is_data_line = KIOSK_LAYOUT.holds_data("raw_line")
    n_read, n_skipped = lines.agg(count("*"), count_if(~is_data_line)).first()
    validated = parse_delimited(lines.filter(is_data_line), "raw_line", KIOSK_LAYOUT)
    validated = validated.withColumn(
        "raw_line", when(~col("accepted"), col("raw_line"))
    )
    with staged(validated) as parsed, target.run() as run:
        month = month_start("started").alias("start_month")
        valid_df = parsed.filter("accepted").select("line_id", *FIELDS, month)
        invalid_df = parsed.filter("NOT accepted").select(
            "line_id", "file_name", "raw_line", "reason"
        )
        n_valid = run.write("rentals", valid_df, partition_by="start_month")
        n_rejected = run.write("quarantine", invalid_df)
        reconcile_row_counts(
            run, n_read, kept=n_valid, rejected=n_rejected, skipped=n_skipped
        )


_PARSED_LINES_SQL = r"""
WITH split AS (
    SELECT line_id, regexp_full_match(raw_line || ';', '(("([^"]|"")*"|[^";]*);)*') AS well_quoted,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS f
    FROM export_lines WHERE raw_line NOT IN ('', 'ticket;started;station;minutes;fare;remark')
), checked AS (
    SELECT *, try_strptime(f[2], '%d.%m.%Y %H:%M') AS started,
           CASE WHEN NOT well_quoted THEN 'stray or unclosed quote'
                WHEN len(f) <> 6 THEN 'expected 6 fields, found ' || len(f)
                WHEN f[1] IS NULL THEN 'ticket is empty'
                WHEN f[2] IS NULL THEN 'started is empty'
                WHEN NOT regexp_full_match(f[2], '\d\d\.\d\d\.\d{4} \d\d:\d\d')
                     OR coalesce(year(started), 0) < 1 THEN 'started is not valid'
                WHEN NOT regexp_full_match(f[4], '\d{1,6}') THEN 'minutes is not valid'
                WHEN NOT regexp_full_match(f[5], '-?\d{1,8},\d\d') THEN 'fare is not valid'
           END AS reason
    FROM split
), typed AS (
    SELECT line_id, f[1] AS ticket, started, f[3] AS station, f[4]::INTEGER AS minutes,
           replace(f[5], ',', '.')::DECIMAL(10, 2) AS fare, f[6] AS remark
    FROM checked WHERE reason IS NULL
)"""

EXPORT_INGEST_SQL = f"""{_PARSED_LINES_SQL}
SELECT line_id, reason IS NULL AS accepted, reason, typed.* EXCLUDE (line_id)
FROM checked LEFT JOIN typed USING (line_id)
"""


def export_city_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Publish a CSV report of kiosk ticket counts, revenue and median fare per city and month.

    Reads the CSV directory `files` if given, otherwise the `export_lines` table.
    """
    target = open_output(spark, output)
    stations = read_validated_table(spark, data_dir, "stations", "station_code", "city")
    publish_city_report(_read_kiosk_lines(spark, data_dir, files), stations, target)
    return target.read("report")


def publish_city_report(lines: DataFrame, stations: DataFrame, target: Output) -> None:
    """Publish `report`, and `counts` of lines that are invalid, superseded or match no station.

    Tickets are deduplicated by keeping the last valid line for each.
    """
    # Invalid lines have a null ticket, so partial aggregation collapses them before the shuffle.
    by_ticket = parse_delimited(lines, "raw_line", KIOSK_LAYOUT).groupBy("ticket")
    latest = by_ticket.agg(
        max_by(struct("started", "station", "minutes", "fare"), "line_id").alias(
            "last"
        ),
        count("*").alias("read"),
        count_if(KIOSK_LAYOUT.holds_data("raw_line")).alias("with_data"),
        count_if("accepted").alias("valid"),
    )
    line_metrics = Observation()
    ticket_metrics = Observation()
    latest = stage(_observe_totals(latest, line_metrics, "read", "with_data", "valid"))
    tickets = latest.filter(col("ticket").isNotNull()).select("last.*")
    tickets = balanced_join(tickets, stations, {"station": "station_code"})
    tickets = tickets.fillna({"city": "unknown"}).withColumn(
        "start_month", month_start("started")
    )
    report = _observe_totals(
        _build_city_report(tickets), ticket_metrics, "tickets", "placed"
    )
    with target.run() as run:
        run.write("report", report.drop("placed"), file_format="csv")
        counts = {**line_metrics.get, **ticket_metrics.get}
        reconcile_row_counts(
            run,
            counts["read"],
            skipped=counts["read"] - counts["with_data"],
            invalid=counts["with_data"] - counts["valid"],
            superseded=counts["valid"] - counts["tickets"],
            without_station=counts["tickets"] - counts["placed"],
            with_station=counts["placed"],
        )


EXPORT_CITY_REPORT_SQL = f"""{_PARSED_LINES_SQL}
SELECT coalesce(city, 'unknown') AS city, date_trunc('month', started)::DATE AS start_month,
       count(*) AS tickets, count(fare) AS priced, coalesce(sum(fare), 0) AS revenue,
       median(fare::DOUBLE) AS median_fare, avg(minutes) AS mean_minutes
FROM (FROM typed QUALIFY line_id = max(line_id) OVER (PARTITION BY ticket))
LEFT JOIN stations ON station = station_code GROUP BY ALL
"""


def _read_kiosk_lines(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    return (
        read_lines(spark, files)
        if files
        else read_validated_table(spark, data_dir, "export_lines")
    )


def _observe_totals(
    df: DataFrame, observation: Observation, *columns: str
) -> DataFrame:
    return df.observe(
        observation, *(statistics.total(name).alias(name) for name in columns)
    )


def _build_city_report(tickets: DataFrame) -> DataFrame:
    group_keys = ["city", "start_month"]
    return group_aggregate(
        tickets,
        group_keys,
        tickets=("fare", "size"),
        priced=("fare", "count"),
        revenue=("fare", "sum"),
        median_fare=("fare", "median"),
        mean_minutes=("minutes", "mean"),
        placed=("station_code", "count"),
    ).orderBy(*group_keys)
