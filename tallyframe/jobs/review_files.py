"""Reader for review CSV files, whose layout varies by sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, format_string

from tallyframe.sources.delimited import DelimitedLayout, read_csv
from tallyframe.sources.tables import schema_of

REVIEW_COLUMNS = ("review_id", "ride_id", "written_at", "lang", "body")


def read_review_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read reviews from a directory of CSV files with headers, failing on any invalid record."""
    layout = DelimitedLayout.of(
        schema_of("reviews", *REVIEW_COLUMNS), keeps_empty_text=True
    )
    error_message = format_string("%s, line %d: %s", "file_name", "line_no", "reason")
    validity_check = assert_true("accepted", error_message).isNull()
    return (
        read_csv(spark, input_dir, layout)
        .filter(validity_check)
        .select(*REVIEW_COLUMNS)
    )
