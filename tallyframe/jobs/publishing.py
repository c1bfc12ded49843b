"""Shared job helpers for output locations and row count reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tallyframe.plans.staging import scratch_folder
from tallyframe.sources.output import Output, Run
from tallyframe.sources.store import Store

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a job's written and excluded row counts do not sum to its input row count."""


def open_output(spark: SparkSession, location: str | None) -> Output:
    """Open the output tables at `location`, defaulting to a scratch directory for trial runs."""
    return Output(spark, location or scratch_folder(spark, "output"))


def open_store(spark: SparkSession, location: str | None) -> Store:
    """Like `open_output`, but for incrementally updated tables."""
    return Store(spark, location or scratch_folder(spark, "output"))


def report_counts(run: Run, **counts: int) -> None:
    """Log the counts, and write them as the JSON table `counts`."""
    log.info("Counts: %s", counts)
    columns = (lit(count).cast("long").alias(name) for name, count in counts.items())
    counts_df = run.folder.spark.range(1, numPartitions=1).select(*columns)
    run.write("counts", counts_df, file_format="json")


def reconcile_row_counts(run: Run, n_read: int, **outcome_counts: int) -> None:
    """Report the row counts, or raise `ReconciliationError` if they do not sum to `n_read`."""
    if n_read != sum(outcome_counts.values()):
        raise ReconciliationError(
            f"{n_read} rows were read, but these are accounted for: {outcome_counts}"
        )
    report_counts(run, read=n_read, **outcome_counts)
