"""Size estimates and thresholds for broadcast joins, partitioning and splitting skewed groups."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tallyframe.columns import ColumnOrName
from tallyframe.sources.files import parquet_totals

MAX_GROUP_ROWS_SETTING = "spark.tallyframe.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000
# Below this size, the overhead of splitting a group outweighs the benefit.
MIN_SPLIT_ROWS = 20_000
# Aggregated tables are narrow and cheap to process compared with the upstream scan.
MIN_SPLIT_SUMMARY_ROWS = 200_000
# At this limit, slice size grows instead of slice count, which bounds every per-slice table.
MAX_SLICES = 65_536
# Maximum sketches merged by a single task. Each group has one sketch per scan task.
MAX_SKETCHES = 8192
# Rows expand to at least ten times their Parquet size when a task sorts or hashes them.
STORED_BYTES_PER_TASK = 8 * 2**20
# Using several slices per task reduces the imbalance caused by hash partitioning collisions.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20
SAMPLE_SEED = 7
SAMPLED_FOOTERS = 8


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should hold."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimated_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks that scan `df`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) // sql_conf.filesMaxPartitionBytes() + 1


def required_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if partitions would be too large.

    Pass the result to `repartition`. Otherwise Spark coalesces partitions by compressed size,
    which gives a task millions of narrow rows. `df` should be file-based and contain no joins.
    """
    min_partitions = math.ceil(estimated_bytes(df) / STORED_BYTES_PER_TASK)
    return max(shuffle_partitions(df.sparkSession), min_partitions)


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count for sizing slices, using file footers if `df` is a Parquet scan.

    Falls back to `count()` for other plans, or when the sampled files are not representative.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or str(plan.relation()) != "parquet":
        return df.count()
    files = plan.relation().inputFiles()
    total_bytes = plan.relation().sizeInBytes()
    indices = range(0, len(files), max(len(files) // SAMPLED_FOOTERS, 1))
    sample_rows, sample_bytes = parquet_totals(
        df.sparkSession, [files[i] for i in indices]
    )
    is_representative = sample_bytes and 2 * sample_bytes * len(
        files
    ) >= total_bytes * len(indices)
    return (
        sample_rows * total_bytes // sample_bytes if is_representative else df.count()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `frame` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def group_hash(keys: Iterable[ColumnOrName]) -> Column:
    """Hash the grouping keys so that groups can be identified regardless of key types."""
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class SplitRule:
    """Skew thresholds: groups over `hot_rows` rows are split into slices of about `slice_rows`."""

    total_rows: int
    hot_rows: int
    slice_rows: int

    @classmethod
    def for_table(
        cls, spark: SparkSession, total_rows: int, min_rows: int = MIN_SPLIT_ROWS
    ) -> SplitRule:
        """Build a rule that splits groups above the mean partition size or configured maximum."""
        rows_per_task = max(total_rows // max(shuffle_partitions(spark), 2), min_rows)
        hot_rows = min(rows_per_task, max_group_rows(spark))
        slice_rows = max(
            hot_rows // SLICES_PER_TASK, math.ceil(total_rows / MAX_SLICES), 1
        )
        return cls(total_rows, max(hot_rows, slice_rows), slice_rows)

    @property
    def may_split(self) -> bool:
        """Whether the table is large enough to contain a hot group."""
        return self.total_rows > self.hot_rows

    @property
    def sample_fraction(self) -> float:
        return min(1.0, SAMPLES_PER_SLICE / self.slice_rows)

    @property
    def sampled_slice_rows(self) -> int:
        return min(self.slice_rows, SAMPLES_PER_SLICE)

    @property
    def sampled_hot_rows(self) -> float:
        return self.hot_rows * self.sample_fraction

    def sample(self, df: DataFrame) -> DataFrame:
        """Sample up to roughly `MAX_SLICES * SAMPLES_PER_SLICE` rows.

        The sample affects only load balancing, not query results.
        """
        return df.sample(fraction=self.sample_fraction, seed=SAMPLE_SEED)
