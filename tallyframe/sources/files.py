"""Readers and writers for lossless round trips through CSV, JSON Lines and Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyframe.columns import Names, as_names, resolve_option

# Spark's default formats truncate timestamps to milliseconds.
FULL_PRECISION_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Escape quotes by doubling so backslashes stay literal. A fixed lineSep preserves CRLF in values.
_CSV = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMATS = {
    "csv": {**_CSV, **FULL_PRECISION_TIMES},
    "json": FULL_PRECISION_TIMES,
    "parquet": {},
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Names = (),
    **options: str,
) -> int:
    """Write `df` to a new directory, partitioned by `partition_by`, and return its row count."""
    options = {**resolve_option(FORMATS, file_format, "file_format"), **options}
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.save(
        path, file_format, partitionBy=as_names(partition_by), **options
    )
    return observation.get["rows"]


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files written by `write_files`, failing on records that do not match `schema`.

    Empty strings in partition columns are read back as null.
    """
    defaults = {
        **resolve_option(FORMATS, file_format, "file_format"),
        "mode": "FAILFAST",
    }
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as "". Spark reads an empty field as
        # nullValue, so a random sentinel distinguishes the two without colliding with real data.
        defaults["nullValue"] = uuid.uuid4().hex
    return spark.read.load(
        as_names(paths), file_format, schema, **{**defaults, **options}
    )


def parquet_totals(spark: SparkSession, uris: Sequence[str]) -> tuple[int, int]:
    """Return the total rows and bytes from Parquet file metadata, without running a Spark job."""
    hadoop_path, java_uri, hadoop_input_file, parquet_reader = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "org.apache.hadoop.fs.Path",
            "java.net.URI",
            "org.apache.parquet.hadoop.util.HadoopInputFile",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    row_count = size_bytes = 0
    for uri in uris:
        file = hadoop_input_file.fromPath(
            hadoop_path(java_uri(uri)), spark._jsc.hadoopConfiguration()
        )
        if file.getLength():
            with closing(parquet_reader.open(file)) as reader:
                row_count, size_bytes = (
                    row_count + reader.getRecordCount(),
                    size_bytes + file.getLength(),
                )
    return row_count, size_bytes
