"""Incrementally updated tables with atomic multi-table commits.

A job writes its data to new directories, then adds a numbered commit file that lists each table's
directories. Readers use the latest commit, so partial writes are never visible, reruns replace
data instead of duplicating it, and interrupted runs leave all tables unchanged::

    <location>/_commits/0000000002.json
    <location>/<table>/written=<id>/[<column>=<value>/]part-*.parquet

The store never deletes data; `Store.unused_folders` lists what a retention policy may expire.
Concurrent writers to the same location are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyframe.columns import Names, alias_columns, as_names
from tallyframe.plans.staging import staged
from tallyframe.sources.files import read_files, write_files
from tallyframe.sources.folders import Folder


@dataclass(frozen=True)
class StoredTable:
    """Table metadata recorded in a commit.

    `folders` are relative to the table directory. For unpartitioned tables, `rows` holds the row
    count of each one.
    """

    schema: dict
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    rows: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class Commit:
    """A snapshot of the store's tables and the job's progress metadata."""

    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Store:
    """The published tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._commits = self.root / "_commits"

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if none exists."""

        def is_missing(version: int) -> bool:
            return not self._commits.has(_commit_name(version))

        # Versions are contiguous, so exponential search avoids listing every commit of a
        # long-running stream.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return Commit()
        manifest = json.loads(self._commits.read_text(_commit_name(latest_version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Commit(manifest["number"], tables, manifest["progress"])

    def paths(self, table: str, commit: Commit | None = None) -> list[str]:
        """Return the table's data directories, for tools that read the files directly."""
        return [
            f"{self.root.path}/{table}/{name}"
            for name in self._stored(table, commit).folders
        ]

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        """Read the table as of `commit`, which defaults to the latest."""
        commit = commit or self.latest()
        metadata = self._stored(table, commit)
        schema = StructType.fromJson(metadata.schema)
        if not metadata.folders:
            return self.spark.createDataFrame([], schema)
        paths = self.paths(table, commit)
        base_path = f"{self.root.path}/{table}"
        df = read_files(self.spark, paths, schema, basePath=base_path)
        return df.select(*schema.names)

    @contextmanager
    def commit(self, **progress: Any) -> Iterator[Transaction]:
        """Open a transaction and commit its writes with `progress` if the block succeeds."""
        parent = self.latest()
        state = Commit(
            parent.number + 1, parent.tables, {**parent.progress, **progress}
        )
        yield Transaction(self, state)
        self._commits.create_text(_commit_name(state.number), json.dumps(asdict(state)))

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from superseded, interrupted or in-progress writes."""
        unused = []
        for name, metadata in self.latest().tables.items():
            table_dir = self.root / name
            write_dirs = {folder.partition("/")[0] for folder in metadata.folders}
            candidates = set(table_dir.names()) - write_dirs
            if metadata.partition_by:
                candidates |= {
                    f"{d}/{part}"
                    for d in write_dirs
                    for part in _partition_names(table_dir / d)
                }
            unused += [
                f"{table_dir.path}/{folder}"
                for folder in sorted(candidates - set(metadata.folders))
            ]
        return unused

    def _stored(self, table: str, commit: Commit | None) -> StoredTable:
        tables = (commit or self.latest()).tables
        if table not in tables:
            raise FileNotFoundError(
                f"No table {table!r} has been published in {self.root.path}"
            )
        return tables[table]


@dataclass(frozen=True)
class Transaction:
    """The pending writes of one commit. Each write method returns the number of rows written."""

    store: Store
    state: Commit

    def read(self, table: str) -> DataFrame:
        """Read the table, including this transaction's uncommitted writes."""
        return self.store.read(table, self.state)

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the table with `df`."""
        self.state.tables.pop(table, None)
        return self._write(table, df, None)

    def upsert(
        self, table: str, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Append changed rows for merge-on-read. Readers apply `merge_fn` to get one row per key.

        The table is compacted once delta rows outnumber base rows, so the amortized cost of a
        batch is proportional to the batch size, regardless of table size.
        """
        row_count = self._write(table, merge_fn(changes), None)
        base_count, *delta_counts = self.state.tables[table].rows
        if sum(delta_counts) > base_count:
            self.replace(table, merge_fn(self.read(table)))
        return row_count

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> int:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        return self._write(table, df.hint("rebalance", partition_by), partition_by)

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Names,
        partition_by: str,
        aggs: Mapping[str, Column],
    ) -> int:
        """Merge `changes` into the table by aggregating existing and new rows by key.

        `partition_by` must be non-null and functionally dependent on the key. Only the affected
        partitions are read and rewritten.
        """
        with staged(changes) as df:
            if table in self.state.tables:
                partition_values = [
                    row[0] for row in df.select(partition_by).distinct().collect()
                ]
                df = df.unionByName(
                    self.read(table).filter(col(partition_by).isin(partition_values))
                )
            grouped = df.groupBy(partition_by, *as_names(keys))
            return self.replace_partitions(
                table, grouped.agg(*alias_columns(aggs)), partition_by
            )

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> int:
        write_dir = f"written=c{self.state.number}-{uuid.uuid4().hex[:12]}"
        folder = self.store.root / f"{table}/{write_dir}"
        row_count = write_files(df, folder.path, partition_by=partition_by or ())

        schema = df.schema.jsonValue()
        previous = self.state.tables.get(table, StoredTable(schema, partition_by))
        partitions = _partition_names(folder) if partition_by else set()
        added = (
            [f"{write_dir}/{part}" for part in sorted(partitions)]
            if partition_by
            else [write_dir]
        )
        retained = [
            name
            for name in previous.folders
            if name.partition("/")[2] not in partitions
        ]
        row_counts = [] if partition_by else [*previous.rows, row_count]
        self.state.tables[table] = StoredTable(
            schema, partition_by, retained + added, row_counts
        )
        return row_count


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _partition_names(folder: Folder) -> set[str]:
    return {name for name in folder.names() if "=" in name}
