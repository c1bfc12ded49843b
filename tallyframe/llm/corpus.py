"""Corpus table schemas and readers, with helpers for text columns and row structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

from tallyframe.columns import ColumnOrName, alias_columns, as_column
from tallyframe.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(table_path(data_dir, "pages"))


def coalesce_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Apply `coalesce_empty` and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce_empty(text))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD), 0)


def wrap_rows(docs: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Pack each row into a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), *alias_columns(columns))


def unwrap_rows(wrapped: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo `wrap_rows` and append `extra_cols`, replacing original columns of the same name."""
    original_cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return wrapped.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
