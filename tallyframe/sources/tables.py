"""Schemas and readers for the rental service and order tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "rides": """
        ride_id bigint, rider_id bigint, vehicle_id bigint, station_id bigint,
        end_station_id bigint, city string, vehicle_kind string, pay_method string,
        promo_code string, started_at timestamp_ntz, loaded_at timestamp_ntz, duration_s int,
        distance_km double, top_speed double, fare decimal(10,2), rating int""",
    "telemetry": """
        reading_id bigint, vehicle_id bigint, read_at timestamp_ntz, battery_pct double,
        voltage double, temp_c double, odometer_km double, lock_state string""",
    "riders": """
        rider_id bigint, full_name string, email string, phone string, birth_text string,
        height_text string, pass_no string, home_city string, tariff string, balance double,
        signed_up date""",
    "rider_updates": """
        update_id bigint, rider_id bigint, changed_at timestamp_ntz, home_city string,
        tariff string, balance double""",
    "reviews": """
        review_id bigint, ride_id bigint, written_at timestamp_ntz, lang string, body string,
        topics array<string>, scores array<struct<aspect: string, score: int>>""",
    "poll_answers": "response_id bigint, question string, answer string, answered_at timestamp_ntz",
    "export_lines": "line_id bigint, file_name string, raw_line string",
    "app_log": """
        log_id bigint, rider_id bigint, logged_at timestamp_ntz, event_name string,
        payload string""",
    "stations": """
        station_id bigint, station_code string, station_name string, city string,
        district string, lat double, lon double, docks int""",
    "weather": """
        report_id bigint, city string, obs_date date, temp_c double, rain_mm double,
        wind_ms double""",
    "promos": "promo_id bigint, voucher string, campaign string, city string, discount_pct int",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or does not match its declared type."""


@cache
def schema_of(table: str, *columns: str) -> StructType:
    """Return a table's declared schema, optionally limited to `columns`."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return StructType([schema[name] for name in columns]) if columns else schema


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a table or selected columns with the declared schema, avoiding an inference job."""
    return spark.read.schema(schema_of(table, *columns)).parquet(
        table_path(data_dir, table)
    )


def read_validated_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Like `read_table`, but first validate the file schema against the declared schema."""
    df = spark.read.parquet(table_path(data_dir, table))
    return validate_schema(df, schema_of(table, *columns))


def validate_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Select the expected columns, or raise `SchemaError` listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*expected.names)
