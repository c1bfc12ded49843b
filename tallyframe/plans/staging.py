"""Avoid recomputation by staging tables on shared storage and evaluating expensive columns once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from tallyframe.sources.files import read_files, write_files
from tallyframe.sources.folders import Folder, TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, or else the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir.rstrip('/')}/tallyframe-scratch"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that lasts until the application ends."""
    return TemporaryFolder(spark, shared_folder(spark), purpose).path


def stage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as a temporary Parquet table and return that table.

    The staged table survives executor loss and truncates the lineage. Its actual size is known,
    so a downstream join can decide whether to broadcast it.
    """
    return stage_with_count(frame)[0]


def stage_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage `frame` and return it with the row count collected during the write."""
    return _stage_in(scratch_folder(frame.sparkSession, "stage"), frame)


def stage_by_key(frame: DataFrame, key: str) -> dict[int, DataFrame]:
    """Stage `frame` partitioned by the integer column `key` and return a DataFrame per value."""
    spark = frame.sparkSession
    schema = frame.drop(key).schema
    folder = Folder(spark, scratch_folder(spark, "stage")) / "rows"
    write_files(frame, folder.path, partition_by=key)
    partition_values = (
        name.partition("=")[2] for name in folder.names() if "=" in name
    )
    return {
        int(v): read_files(spark, f"{folder.path}/{key}={v}", schema)
        for v in partition_values
    }


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage `frame` and delete the temporary table when the context exits."""
    folder = TemporaryFolder(
        frame.sparkSession, shared_folder(frame.sparkSession), "stage"
    )
    try:
        yield _stage_in(folder.path, frame)[0]
    finally:
        folder.remove()


def with_column_evaluated_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    When Catalyst pushes a filter below a projection, it inlines a column's expression at every
    reference. Generator output is not inlined, so wrapping the expression in `explode` avoids this.
    """
    return frame.withColumn(name, explode(array(expr)))


def _stage_in(staging_dir: str, frame: DataFrame) -> tuple[DataFrame, int]:
    row_count = write_files(frame, f"{staging_dir}/rows")
    return (
        read_files(frame.sparkSession, f"{staging_dir}/rows", frame.schema),
        row_count,
    )
