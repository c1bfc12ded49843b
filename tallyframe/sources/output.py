"""Batch job output tables, stored as plain directories that any tool can read.

Each run writes to a staging directory and swaps its tables in once all writes are complete::

    <location>/<table>/[<column>=<value>/]part-*      output of the last completed run only
    <location>/_runs/<id>/pending/<table>             staged output left by an interrupted run
    <location>/_runs/<id>/replaced/<table>            previous version replaced by that run

Previous results are retained because the library never deletes data at a user-supplied location.
Concurrent writers to the same location are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.sources.files import read_files, write_files
from tallyframe.sources.folders import Folder

# Readers skip files whose names start with an underscore.
_SCHEMA_METADATA = "_schema"


class Output:
    """The output location for a batch job's tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def read(self, table: str) -> DataFrame:
        """Read a published table with its original data types and column order."""
        folder = self.root / table
        if not folder.has(_SCHEMA_METADATA):
            raise FileNotFoundError(
                f"No table {table!r} has been published in {self.root.path}"
            )
        metadata = json.loads(folder.read_text(_SCHEMA_METADATA))
        schema = StructType.fromJson(metadata["schema"])
        return read_files(self.spark, folder.path, schema, metadata["format"]).select(
            schema.names
        )

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Stage the block's tables and publish them on success, replacing existing versions."""
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        pending, replaced = (
            self.root / f"_runs/{run_id}/{subdir}" for subdir in ("pending", "replaced")
        )
        yield Run(pending)
        for table in pending.names():
            if self.root.has(table):
                self.root.move(table, replaced)
            pending.move(table, self.root)


@dataclass(frozen=True)
class Run:
    """The staged writes of an in-progress run."""

    folder: Folder

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
    ) -> int:
        """Write the full table and return its row count.

        Rows are first rebalanced by `partition_by` to avoid small files, with large partitions
        split across tasks. Disable `rebalance` if the data is already partitioned this way.
        """
        if partition_by and rebalance:
            df = df.hint("rebalance", partition_by)
        folder = self.folder / table
        row_count = write_files(df, folder.path, file_format, partition_by or ())
        metadata = {"format": file_format, "schema": df.schema.jsonValue()}
        folder.create_text(_SCHEMA_METADATA, json.dumps(metadata))
        return row_count
