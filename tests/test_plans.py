"""Test that skewed groups are split without changing query results."""

import random
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    spark_partition_id,
    when,
)

from tallyframe.operators.ranking import rank
from tallyframe.plans import folds, sizing
from tallyframe.plans.copies import DuplicateSkew
from tallyframe.plans.joins import balanced_join
from tallyframe.plans.ordered import SLICE, order_groups
from tallyframe.plans.sizing import (
    MAX_GROUP_ROWS_SETTING,
    MAX_SLICES,
    SplitRule,
    estimated_rows,
)
from tallyframe.plans.staging import shared_folder, stage, stage_with_count, staged
from tests.support import (
    NAN,
    assert_rows_equal,
    count_jobs,
    simulate_map_output_loss,
    get_physical_plan,
    collect_rows,
    settings,
    get_shuffle_row_counts,
    table,
)


@pytest.fixture
def skewed(spark):
    """Return 300,000 rows, a third with key 0 and the rest in groups of about 20."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10_000 + 1)
    return spark.range(0, 300_000, 1, 16).select("id", key.alias("key"))


@pytest.fixture
def odd_keys(spark):
    choose = random.Random(3).choice
    rows = [
        (
            choose(["a", "a", "a", None, "", f"k{i % 9}"]),
            choose([None, NAN, -0.0, 1.5]),
            i,
        )
        for i in range(150)
    ]
    df = table(spark, "key string, time double, id int", rows)
    return df.withColumn("value", when(col("id") % 4 > 0, col("id") * 37 % 23))


def test_only_hot_key_is_sliced_and_slice_size_is_bounded(skewed):
    groups = order_groups(skewed, "id", "key")
    slice_sizes = collect_rows(groups.rows.groupBy("key", SLICE).count())
    assert {key for key, slice_id, _ in slice_sizes if slice_id} == {0}
    assert max(size for _, _, size in slice_sizes) < 25_000


def test_unskewed_table_shuffles_once_even_with_deduplication(skewed):
    groups = order_groups(skewed.filter("key > 0"), "id", "key", drop_copies=True)
    assert not groups.is_sliced
    assert (
        get_physical_plan(groups.scan(running={"n": folds.size()}).frame).count(
            "Exchange"
        )
        == 1
    )


def test_global_row_numbering_uses_slices(skewed):
    numbered = order_groups(skewed, "id").scan(running={"place": folds.size()})
    assert numbered.is_sliced
    assert numbered.frame.filter("place = id + 1").count() == 300_000


def test_heavily_duplicated_rows_are_deduplicated_before_windowing(skewed):
    df = skewed.select(when(col("key") > 0, col("id")).otherwise(0).alias("id"), "key")
    deduplicated_df = order_groups(df, "id", "key", drop_copies=True).frame
    assert "Window" not in get_physical_plan(deduplicated_df)
    assert deduplicated_df.count() == 200_001


def test_row_estimate_uses_parquet_footers_or_falls_back_to_count(
    spark, skewed, tmp_path
):
    skewed.write.parquet(f"{tmp_path}/a table")
    parquet_df = spark.read.parquet(f"{tmp_path}/a table")
    assert (
        count_jobs(
            spark, lambda: estimated_rows(parquet_df.select("key").filter("key > 5"))
        )
        == 0
    )
    assert estimated_rows(parquet_df) == pytest.approx(300_000, rel=0.1)
    assert estimated_rows(parquet_df.select(explode(array("id", "key")))) == 600_000


@pytest.mark.parametrize("stored, partitions", [(0, 8), (2**30, 128), (2**40, 131_072)])
def test_partition_count_scales_with_table_size(skewed, stored, partitions):
    with mock.patch.object(sizing, "estimated_bytes", return_value=stored):
        assert sizing.required_partitions(skewed) == partitions


def test_deduplication_matches_distinct(odd_keys, any_group_size):
    df = odd_keys.select("key", "time")
    assert_rows_equal(DuplicateSkew.in_table(df, "key").drop(df, "key"), df.distinct())


def test_hot_key_duplicates_are_dropped_before_shuffle(skewed):
    df = skewed.select(when(col("key") == 0, 0).otherwise(col("id")).alias("id"), "key")
    count_df = DuplicateSkew.in_table(df, "id").drop(df, "id").agg(count("*"))
    assert_rows_equal(count_df, [(200_001,)])
    assert sum(get_shuffle_row_counts(count_df)) < 201_000


def test_slices_with_explicit_partition_count_shuffle_once(skewed):
    groups = order_groups(skewed, "id", "key", drop_copies=True, partitions=13)
    lagged_df = groups.windowed(
        lambda window: {"back": lag("id").over(window)}, before=1
    ).frame
    with_partition_id = lagged_df.withColumn("task", spark_partition_id())
    actual = with_partition_id.agg(
        F.max("task"), count_if(expr("key = 0 AND back = id - 3"))
    )
    assert_rows_equal(actual, [(12, 99_999)])
    assert sum(get_shuffle_row_counts(actual)) < 301_000


def test_ranking_across_slices_shuffles_rows_once(skewed):
    max_ranks_df = rank(skewed, "key", "id", low="min", own="first").agg(
        F.max("low"), F.max("own")
    )
    assert_rows_equal(max_ranks_df, [(300_000 - 19, 300_000)])
    assert sum(get_shuffle_row_counts(max_ranks_df)) < 301_000


def test_slice_count_is_bounded_for_very_large_tables(spark):
    row_count = 10**13
    rule = SplitRule.for_table(spark, row_count)
    assert row_count / rule.slice_rows <= MAX_SLICES
    assert row_count * rule.sample_fraction < 2_000_000


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("limit", ["2", "12"])
def test_sliced_scans_and_windows_match_native_windows(spark, odd_keys, by, limit):
    order = ["time", "id"]

    def build_window_columns(window):
        return {
            "back": lag("value", 5).over(window),
            "around": F.sum("value").over(window.rowsBetween(-2, 4)),
        }

    with settings(spark, {MAX_GROUP_ROWS_SETTING: limit}):
        groups = order_groups(odd_keys, order, by)
    assert groups.is_sliced
    sliced = groups.windowed(build_window_columns, before=5, after=4).scan(
        running={
            "so_far": folds.total("value"),
            "latest": folds.last_non_null("value", order),
        },
        remaining={"least_ahead": folds.lowest("value")},
        whole={"known": folds.count("value")},
    )

    window = Window.partitionBy(*by).orderBy(*order)
    expected = odd_keys.withColumns(
        {
            **build_window_columns(window),
            "so_far": F.sum("value").over(window),
            "latest": last("value", ignorenulls=True).over(window),
            "least_ahead": F.min("value").over(
                window.rowsBetween(0, Window.unboundedFollowing)
            ),
            "known": count("value").over(Window.partitionBy(*by)),
        }
    )
    assert sliced.frame.dtypes == expected.dtypes
    assert_rows_equal(sliced.frame, expected)


def test_large_lag_replicates_each_row_about_once(skewed):
    groups = order_groups(skewed, "id")
    lagged = groups.windowed(
        lambda window: {"back": lag("id", 5000).over(window)}, before=5000
    )
    correct_count_df = lagged.frame.filter("back = id - 5000").agg(count("*"))
    assert_rows_equal(correct_count_df, [(295_000,)])
    assert sum(get_shuffle_row_counts(correct_count_df)) < 3 * 300_000


def test_map_slices_keeps_slices_intact_across_arrow_batches(spark, odd_keys):
    def get_first_rows(batch, slice_starts):
        return batch.take(slice_starts).select(["key", "id"])

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_rows(
            order_groups(odd_keys, "id", "key").map_slices(
                get_first_rows, "key string, id int"
            )
        )
    assert_rows_equal(actual, odd_keys.groupBy("key").min("id"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_native_join(spark, no_broadcast, how, null_safe):
    left = table(
        spark, "a bigint", [1] * 30 + [None] * 20 + [2] * 15 + [3, 4]
    ).repartition(6)
    right = table(
        spark,
        "b int, tag string",
        [(1, "x"), (1, "y"), (None, "n"), (3, "z"), (9, "u")],
    )
    joined_df = balanced_join(left, right, {"a": "b"}, how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, left.join(right, expr("a <=> b" if null_safe else "a = b"), how)
    )


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        joined_df = balanced_join(
            skewed, spark.range(20_000).toDF("other"), {"key": "other"}
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 75_000


@pytest.mark.parametrize("lowest_key, rows", [(0, 300_000), (1, 200_000)])
def test_balanced_join_uses_requested_partition_count(spark, skewed, lowest_key, rows):
    left = skewed.filter(col("key") >= lowest_key)
    right = spark.range(20_000).toDF("other")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = balanced_join(left, right, {"key": "other"}, partitions=13)
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        partition_sizes = [size for _, size in collect_rows(partition_sizes_df)]
    assert (len(partition_sizes), sum(partition_sizes)) == (13, rows)
    assert max(partition_sizes) < 75_000
    assert sum(get_shuffle_row_counts(partition_sizes_df)) < rows + 21_000


def test_salted_join_and_sliced_scan_recover_from_shuffle_file_loss(spark, skewed):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keys_df = spark.range(20_000).toDF("other")
        joined_df = balanced_join(skewed.distinct(), keys_df, {"key": "other"})
        numbered = order_groups(joined_df, "id", "other").scan(
            running={"place": folds.size()}
        )
        actual = numbered.frame.filter("other = 0").select("id", "place")
        expected = [(3 * i, i + 1) for i in range(100_000)]
        assert sorted(collect_rows(actual)) == expected
        assert simulate_map_output_loss(spark) > 0
        assert sorted(collect_rows(actual)) == expected


def test_small_table_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        balanced_join(skewed, spark.range(9).toDF("other"), {"key": "other"})
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_staged_tables_are_written_to_shared_folder(spark):
    staged_df = stage(spark.range(5))
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert stage_with_count(staged_df.filter("id > 9").distinct())[1] == 0


def test_shared_folder_raises_on_cluster_without_shared_storage():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    assert shared_folder(mock_spark).startswith("hdfs:///warehouse/")


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(5)) as staged_df:
        path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()
