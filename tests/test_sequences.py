"""Test order-dependent operators against pandas and Python loops, with and without slicing."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, xxhash64

from tallyframe.operators import windows
from tallyframe.operators.asof import Match, asof_join
from tallyframe.operators.custom_groups import apply_to_groups
from tallyframe.operators.custom_values import aggregate_with
from tallyframe.operators.filling import FillSpec, fill_ordered
from tallyframe.operators.ranking import rank
from tallyframe.operators.running_quantiles import locate_windows
from tallyframe.operators.sessions import funnel_depth
from tallyframe.plans.ordered import order_groups
from tallyframe.plans.sizing import MAX_GROUP_ROWS_SETTING, SLICES_PER_TASK
from tallyframe.queries import custom
from tests.odd_tables import write_tables
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    count_jobs,
    collect_rows,
    run_sql,
    settings,
    table,
)

START = datetime(2024, 1, 1)
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def series():
    """Return a large trending group, a large group with many ties and NaNs, and a one-row group."""
    rng = random.Random(5)
    trending = [("drift", i + rng.uniform(-30, 30)) for i in range(120)]
    tied = [("tied", rng.choice([NAN, 1.0, 1.0, 1.0, 2.0, 7.0])) for _ in range(90)]
    pdf = pd.DataFrame(
        [("tied", NAN), *trending, *tied, ("one", 3.0)], columns=["k", "v"]
    )
    return pdf.rename_axis("t").reset_index()


def to_spark(spark, pdf):
    return table(spark, "t int, k string, v double", pdf.to_numpy().tolist())


def assert_columns_close(actual, expected):
    actual = actual.toPandas().sort_values("t")
    for name, values in expected.items():
        expected_values = values.to_numpy(float)[
            values.index.get_level_values(-1).argsort()
        ]
        np.testing.assert_allclose(
            actual[name].to_numpy(float), expected_values, 1e-9, 1e-7, err_msg=name
        )


def test_rolling_and_expanding_match_pandas(spark, series, any_group_size):
    actual = (
        order_groups(to_spark(spark, series), "t", "k")
        .transform(
            windows.rolling, "v", 5, min_periods=2, mean="mean", std="std", upper=0.8
        )
        .transform(windows.rolling, "t", 3, whole_sum="sum")
        .transform(
            windows.expanding, "v", min_periods=2, median="median", variance="var"
        )
    )
    values = series.groupby("k")["v"]
    expected = {
        "mean": values.rolling(5, 2).mean(),
        "std": values.rolling(5, 2).std(),
        "upper": values.rolling(5, 2).quantile(0.8),
        "whole_sum": series.groupby("k")["t"].rolling(3).sum(),
        "median": values.expanding(2).median(),
        "variance": values.expanding(2).var(),
    }
    assert_columns_close(actual.frame, expected)


def test_expanding_variance_is_numerically_stable_with_large_offset(spark):
    df = table(spark, "t int, v double", [(i, 1e12 + i) for i in range(3)])
    actual = windows.expanding(order_groups(df, "t"), "v", variance="var")
    assert_rows_equal(actual.select("t", "variance"), [(0, None), (1, 0.5), (2, 1.0)])


@pytest.mark.parametrize("decay", [0.9, 0.01])
def test_exponential_smoothing_matches_pandas(spark, series, any_group_size, decay):
    groups = order_groups(to_spark(spark, series), "t", "k")
    actual = windows.smooth_exponentially(groups, "v", decay, "s")
    expected = series.groupby("k")["v"].ewm(alpha=1 - decay, ignore_na=True).mean()
    actual = fill_ordered(actual, "s", carried=FillSpec("forward"))
    has_value = series["v"].notna().to_numpy()[expected.index.get_level_values(-1)]
    assert_columns_close(
        actual.frame, {"s": expected.where(has_value), "carried": expected}
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rank_matches_pandas(spark, series, any_group_size, descending):
    methods = {method: method for method in ("average", "min", "max", "first", "dense")}
    actual = rank(
        to_spark(spark, series),
        "v",
        "t",
        descending=descending,
        share="share",
        **methods,
    )
    expected = {
        method: series["v"].rank(method=method, ascending=not descending)
        for method in methods
    }
    expected["share"] = series["v"].rank(ascending=not descending, pct=True)
    assert_columns_close(actual, expected)


def test_asof_join_matches_pandas(spark, any_group_size):
    rng = random.Random(8)

    def generate_events(count):
        minutes = sorted(rng.randint(0, 60) for _ in range(count))
        times = [START + timedelta(minutes=minute) for minute in minutes]
        return [
            (event_id, rng.choice("aab"), time) for event_id, time in enumerate(times)
        ]

    left = table(spark, "t int, k string, at timestamp_ntz", generate_events(60))
    right = table(spark, "id int, k string, at timestamp_ntz", generate_events(40))
    variants = {
        "plain": {},
        "strict": {"allow_exact": False},
        "close": {"tolerance": timedelta(minutes=2)},
    }
    matches = {
        f"{direction}_{variant}": Match(direction, **options)
        for direction in ("backward", "forward", "nearest")
        for variant, options in variants.items()
    }
    sort_orders = {"left_order": ["at", "t"], "right_order": ["at", "id"]}
    actual = asof_join(left, right, by="k", **sort_orders, **matches)
    pandas_inputs = left.toPandas(), right.toPandas()
    expected = {
        name: pd.merge_asof(
            *pandas_inputs,
            on="at",
            by="k",
            direction=match.direction,
            allow_exact_matches=match.allow_exact,
            tolerance=match.tolerance,
        )["id"]
        for name, match in matches.items()
    }
    assert_columns_close(
        actual.withColumns({name: actual[name]["id"] for name in matches}), expected
    )


def reference_downsample(data_dir):
    sql = """SELECT reading_id, vehicle_id, temp_c FROM telemetry WHERE isfinite(temp_c)
             ORDER BY read_at, reading_id"""
    retained_rows, baselines, skip_counts = [], {}, {}
    for reading_id, vehicle_id, temperature in collect_rows(run_sql(data_dir, sql)):
        delta = temperature - baselines[vehicle_id] if vehicle_id in baselines else None
        if delta is None or abs(delta) >= 5:
            retained_rows.append(
                (
                    reading_id,
                    vehicle_id,
                    temperature,
                    delta,
                    skip_counts.get(vehicle_id, 0),
                )
            )
            baselines[vehicle_id], skip_counts[vehicle_id] = temperature, 0
        else:
            skip_counts[vehicle_id] += 1
    return retained_rows


def test_downsampling_matches_reference(spark, odd_dir, any_group_size):
    assert_rows_equal(
        custom.custom_group_function(spark, odd_dir), reference_downsample(odd_dir)
    )


def test_downsampling_linear_trend_job_count_is_independent_of_slice_count(
    spark, tmp_path
):
    readings = [(i, 1, START, None, None, i * 0.3, None, None) for i in range(640)]
    data_dir = write_tables(tmp_path, {"telemetry": readings})

    def check_downsampling():
        assert_rows_equal(
            custom.custom_group_function(spark, data_dir),
            reference_downsample(data_dir),
        )

    job_counts = set()
    for slice_count in (16, 64):
        with settings(
            spark, {MAX_GROUP_ROWS_SETTING: str(SLICES_PER_TASK * 640 // slice_count)}
        ):
            job_counts.add(count_jobs(spark, check_downsampling))
    assert len(job_counts) == 1


@pytest.mark.parametrize("limit", ["200", "5000"])
def test_downsampling_random_walks_in_small_batches(spark, tmp_path, limit):
    walks = (
        np.random.default_rng(3)
        .normal(0, [0.2, 1, 4], (700, 3))
        .cumsum(axis=0)
        .round(1)
    )
    readings = [
        (i, i % 3, START, None, None, x, None, None) for i, x in enumerate(walks.flat)
    ]
    data_dir = write_tables(tmp_path, {"telemetry": readings})
    with settings(spark, {MAX_GROUP_ROWS_SETTING: limit, BATCH_ROWS_SETTING: "17"}):
        assert_rows_equal(
            custom.custom_group_function(spark, data_dir),
            reference_downsample(data_dir),
        )


def test_apply_to_groups_passes_full_groups_or_bounded_batches_with_context(
    spark, series
):
    def count_rows(pdf):
        return pd.DataFrame({"k": pdf["k"][:1], "n": len(pdf)})

    with settings(spark, {MAX_GROUP_ROWS_SETTING: "50", BATCH_ROWS_SETTING: "16"}):
        groups = order_groups(to_spark(spark, series), "t", "k")
        assert groups.is_sliced
        group_sizes_df = apply_to_groups(groups, count_rows, "k string, n int")
        assert_rows_equal(group_sizes_df, [("drift", 120), ("tied", 91), ("one", 1)])
        batch_sizes_df = apply_to_groups(
            groups, count_rows, "k string, n int", lambda pdf, _: pdf[:0]
        )
        assert_rows_equal(batch_sizes_df.selectExpr("max(n)", "sum(n)"), [(16, 212)])


def test_custom_aggregates(spark, series, any_group_size):
    actual = aggregate_with(
        to_spark(spark, series),
        "v",
        "k",
        trimmed=custom.trimmed_mean,
        deviation=custom.median_deviation,
        extent=lambda values: values[-1] - values[0],
    )
    expected = []
    for key, values in series.dropna().groupby("k")["v"]:
        n = len(values)
        trimmed = values.sort_values().iloc[n // 10 : n - n // 10].mean()
        deviation = (values - values.median()).abs().median()
        expected.append((key, n, trimmed, deviation, values.max() - values.min()))
    assert_rows_equal(actual, expected)


def test_aggregate_with_supports_numpy_reductions(spark, series):
    reducers = {
        "median": np.median,
        "top": lambda v: v.max(),
        "low": np.min,
        "spread": np.std,
    }
    actual = aggregate_with(to_spark(spark, series), "v", [], **reducers)
    non_missing = series["v"].dropna().to_numpy()
    assert_rows_equal(
        actual,
        [(len(non_missing), *(reducer(non_missing) for reducer in reducers.values()))],
    )
    with pytest.raises(TypeError, match="spread over the cluster"):
        aggregate_with(to_spark(spark, series), "v", "k", gathered=np.asarray)


@pytest.mark.parametrize("cut_first", [True, False])
def test_expanding_quantiles_across_slices_and_blocks(spark, series, cut_first):
    probabilities = {"lowest": 0.0, "p10": 0.1, "p75": 0.75, "highest": 1.0}
    unsliced = order_groups(to_spark(spark, series), "t", "k")
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "20" if cut_first else "5"}):
        groups = (
            order_groups(to_spark(spark, series), "t", "k") if cut_first else unsliced
        )
        actual = windows.expanding(groups, "v", **probabilities)
    expanding = series.groupby("k")["v"].expanding()
    assert_columns_close(
        actual.frame, {name: expanding.quantile(p) for name, p in probabilities.items()}
    )


def test_running_median_request_count_scales_roughly_linearly(spark):
    def count_requests(block_count):
        columns = {"_block": floor(col("id") / 50), "_x": xxhash64("id"), "_n": lit(1)}
        counts_df = spark.range(50 * block_count).withColumns(columns).drop("id")
        return locate_windows(counts_df, [], [0.5])[1].count()

    assert count_requests(256) < 6 * count_requests(64) < 256**2 / 16


def test_rolling_sum_is_unaffected_by_extreme_values_outside_window(
    spark, any_group_size
):
    values = [INF, 1.0, 2.0, 1e17, 1.0, 2.0] * 3
    rows = [(START + timedelta(days=30 * i), value) for i, value in enumerate(values)]
    groups = order_groups(table(spark, "at timestamp_ntz, v double", rows), "at")
    actual = windows.rolling_span(groups, "v", timedelta(days=7), total="sum")
    assert_rows_equal(actual.select("at", "total"), rows)


def test_funnel_depth_respects_stage_order_across_blocks(spark, any_group_size):
    visits = {
        1: "c" * 9 + "b" * 9 + "a" + "x" * 9 + "b" + "a" * 9,
        2: "xxxxaxxxbxxxxxc",
        3: "cbx",
    }
    steps = [(visit, event) for visit, events in visits.items() for event in events]
    events_df = table(
        spark,
        "t int, visit int, event string",
        [(t, *step) for t, step in enumerate(steps)],
    )
    actual = funnel_depth(
        order_groups(events_df, "t"), "visit", "event", "abc", block_rows=2
    )
    assert_rows_equal(actual, [(1, 2), (2, 3), (3, 0)])
