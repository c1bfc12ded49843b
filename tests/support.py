"""Test helpers for comparing results, inspecting query execution and injecting failures."""

from __future__ import annotations

import math
import uuid
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.sources.folders import Folder

NAN, INF = math.nan, math.inf


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def interrupt_before_commit(commit_number: int):
    """Interrupt a job after it writes a commit's data files, but before it commits them."""
    return _interrupt_at_commit(commit_number, is_written=False)


def interrupt_after_commit(commit_number: int):
    """Interrupt a job immediately after a commit becomes visible."""
    return _interrupt_at_commit(commit_number, is_written=True)


def _interrupt_at_commit(commit_number: int, is_written: bool):
    original_create_text = Folder.create_text

    def create_text_with_interrupt(folder, name, text):
        is_target_commit = int(Path(name).stem) == commit_number
        if is_written or not is_target_commit:
            original_create_text(folder, name, text)
        if is_target_commit:
            raise InterruptedError

    return mock.patch.object(Folder, "create_text", create_text_with_interrupt)


def table(spark, schema: str, rows) -> DataFrame:
    """Create a small DataFrame from tuples, or from scalars if the schema has one column."""
    struct = StructType.fromDDL(schema)
    rows = [(row,) for row in rows] if len(struct) == 1 else rows
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                # Read with Arrow, because DuckDB can miss NaN when it relies on Parquet statistics.
                conn.from_arrow(pq.read_table(path)).create(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def evaluate_expression(spark, schema: str, rows, expression) -> list:
    """Evaluate a column expression on each input row and return the values."""
    return [
        value
        for (value,) in collect_rows(table(spark, schema, rows).select(expression))
    ]


def assert_rows_equal(actual, expected, rel=1e-9, absolute=1e-9):
    """Assert that the rows match in any order, comparing doubles within a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"\nfound    {actual_row}\nexpected {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. `df` must already have been collected."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        elif name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [children.apply(i) for i in range(children.size())]
    return counts


def capture_executed_dataframes(query) -> list[DataFrame]:
    """Call `query` and return the DataFrames it writes, followed by its result, all collected."""
    original_save = DataFrameWriter.save
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=original_save
    ) as save_spy:
        result = query()
    dfs = [*(call.args[0]._df for call in save_spy.call_args_list), result]
    for df in dfs:
        df.collect()
    return dfs


def count_shuffled_rows(query) -> int:
    """Count the rows written by all shuffles in `query`, including those for its staged tables."""
    return sum(
        sum(get_shuffle_row_counts(df)) for df in capture_executed_dataframes(query)
    )


def count_jobs(spark, action) -> int:
    """Count the Spark jobs triggered by calling `action`."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def simulate_map_output_loss(spark) -> int:
    """Unregister half of all shuffle map outputs to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_statuses = tracker.shuffleStatuses().toList().iterator()
    removed_count = 0
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()._2()
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, block_manager_id)
            removed_count += 1
    return removed_count


def _sort_key(row: tuple):
    """Sort by exact values first, so that rounding errors cannot misalign the compared rows."""
    inexact_types = (float, Decimal, type(None))
    exact_keys = [
        repr(value) if not isinstance(value, inexact_types) else "" for value in row
    ]
    rounded_keys = [
        f"{float(value or 0):.6g}" for value in row if isinstance(value, inexact_types)
    ]
    return exact_keys, [value is None for value in row], rounded_keys


def _is_close(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, rel, absolute) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b
