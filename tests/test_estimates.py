"""Test sampling, sketches and iterative fits against error bounds and brute-force references."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyframe.charts import categories, densities, distributions, trends
from tallyframe.charts.dynamics import seasonal_decompose
from tallyframe.charts.error_bars import bootstrap_means
from tallyframe.charts.local_trend import loess_trend
from tallyframe.operators.correlation import kendall
from tallyframe.operators.outliers import sigma_clip
from tallyframe.operators.quantiles import approximate_quantiles
from tallyframe.operators.sampling import sample_fraction, sample_rows
from tallyframe.queries import category_charts, fits, groups, overview, value_charts
from tallyframe.sources.tables import schema_of
from tests.support import (
    NAN,
    assert_rows_equal,
    count_jobs,
    collect_rows,
    run_sql,
    settings,
    table,
)


def query_arrays_by_group(data_dir, sql):
    """Group query results by the first column and return the other columns as float arrays."""
    rows_by_key = defaultdict(list)
    for key, *values in collect_rows(run_sql(data_dir, sql)):
        if key is not None:
            rows_by_key[key].append(values)
    return {key: np.array(values, dtype=float).T for key, values in rows_by_key.items()}


def test_repeatable_sample_selects_about_ten_percent_per_city(spark, sample_dir):
    sql = "SELECT DISTINCT ride_id, city, started_at, fare FROM rides"
    rides = collect_rows(run_sql(sample_dir, sql))
    sample = collect_rows(overview.repeatable_sample(spark, sample_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(rides)
    sample_counts = Counter(row[1] for row in sample)
    for city, n in Counter(row[1] for row in rides).items():
        assert abs(sample_counts[city] - n / 10) <= 1.5 * math.sqrt(n) + 2


def test_scatter_sample_preserves_vehicle_kind_proportions(spark, sample_dir):
    sql = """SELECT DISTINCT ride_id, distance_km, fare, vehicle_kind FROM rides
             WHERE isfinite(distance_km) AND fare IS NOT NULL"""
    points = collect_rows(run_sql(sample_dir, sql))
    sample = collect_rows(value_charts.scatter_sample(spark, sample_dir))
    assert len(set(sample)) == len(sample) == 2000 and set(sample) <= set(points)
    sample_counts = Counter(row[3] for row in sample)
    for kind, n in Counter(row[3] for row in points).items():
        expected_count = 2000 * n / len(points)
        assert (
            abs(sample_counts[kind] - expected_count)
            <= 5 * math.sqrt(expected_count) + 3
        )


def test_sampling_is_independent_of_partitioning_and_duplicates(spark):
    base_df = spark.range(900, numPartitions=1)
    shuffled_df = spark.range(900).union(spark.range(300)).repartition(8)
    assert_rows_equal(
        sample_rows(base_df, "id", 50, seed=1),
        sample_rows(shuffled_df, "id", 50, seed=1),
    )
    samples = [
        sample_fraction(df, "id", 0.2, seed=1).distinct()
        for df in (base_df, shuffled_df)
    ]
    assert_rows_equal(*samples)
    assert collect_rows(sample_rows(base_df, "id", 50, 1)) != collect_rows(
        sample_rows(base_df, "id", 50, 2)
    )
    assert sample_rows(shuffled_df, "id", 5000, seed=1).count() == 900


def test_approximate_quantiles_stay_within_rank_error_across_many_partitions(spark):
    n = 1_000_003
    ranks_df = spark.range(0, n, 1, 40).select(
        (col("id") * 7919 % n + 1).cast("double").alias("v")
    )
    for count, p, estimate in collect_rows(
        approximate_quantiles(ranks_df, "v", [0.01, 0.25, 0.5, 0.99])
    ):
        assert count == n and abs(estimate - p * n) <= n / 10_000 + 1


def test_approx_distance_quantiles_are_observed_values_within_rank_error(
    spark, odd_dir
):
    sql = "SELECT city, distance_km FROM rides WHERE isfinite(distance_km)"
    by_city = query_arrays_by_group(odd_dir, sql)
    actual = collect_rows(groups.approx_quantiles(spark, odd_dir))
    assert len(actual) == 6 * len(by_city)
    for city, percent, n, estimate in actual:
        ranks = np.flatnonzero(np.sort(by_city[city][0]) == estimate) + 1
        assert (
            n == by_city[city].size
            and np.abs(ranks - n * percent / 100).min() <= n / 10_000 + 1
        )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_distinct_counts_are_estimated_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT *, strftime(started_at, '%Y-%m') AS month FROM rides"
    rides = run_sql(data_dir, sql).to_pydict()
    periods = {"all", *rides["month"]}
    non_missing = {
        (column, period): []
        for column in schema_of("rides").names
        for period in periods
    }
    for column in schema_of("rides").names:
        for value, month in zip(rides[column], rides["month"]):
            if value is not None and not (
                isinstance(value, float) and math.isnan(value)
            ):
                non_missing[column, month].append(value)
                non_missing[column, "all"].append(value)
    actual = collect_rows(overview.approx_distinct(spark, data_dir))
    assert len(actual) == len(non_missing)
    for column, period, n, estimate in actual:
        exact = len(set(non_missing[column, period]))
        assert n == len(non_missing[column, period])
        assert estimate <= n and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_bootstrap_intervals_match_normal_approximation(spark, sample_dir):
    sql = "SELECT city, rating FROM (SELECT DISTINCT * FROM rides) WHERE rating BETWEEN 1 AND 5"
    by_city = query_arrays_by_group(sample_dir, sql)
    actual = collect_rows(category_charts.bootstrap_error_bars(spark, sample_dir))
    assert len(actual) == len(by_city)
    for city, n, mean, low, high in actual:
        (ratings,) = by_city[city]
        std_err = ratings.std(ddof=1) / math.sqrt(n)
        assert (n, mean) == (len(ratings), pytest.approx(ratings.mean()))
        assert (mean - low, high - mean) == pytest.approx(
            (1.96 * std_err,) * 2, abs=0.6 * std_err
        )


def test_bootstrap_is_deterministic_and_stays_in_range_for_small_groups(spark):
    df = table(
        spark, "k string, v int", [("lone", 4), ("pair", 1), ("pair", 5), (None, 2)]
    )
    actual = collect_rows(bootstrap_means(df, "v", "k"))
    assert_rows_equal(actual, [("lone", 1, 4.0, 4.0, 4.0), ("pair", 2, 3.0, 1.0, 5.0)])
    large_df = spark.range(400).select((col("id") % 7).alias("v"))
    assert collect_rows(bootstrap_means(large_df.coalesce(1), "v")) == collect_rows(
        bootstrap_means(large_df, "v")
    )


def test_normal_quantile_plot_matches_numpy(spark, odd_dir, any_group_size):
    sql = "SELECT vehicle_kind, top_speed FROM rides WHERE isfinite(top_speed)"
    expected = [
        (kind, p, NormalDist().inv_cdf(p), np.quantile(speeds, p))
        for kind, speeds in query_arrays_by_group(odd_dir, sql).items()
        for p in (percent / 100 for percent in range(1, 100))
    ]
    assert_rows_equal(value_charts.normal_quantile_plot(spark, odd_dir), expected)


def reference_kendall_tau(x, y):
    x_signs = np.sign(x[:, None] - x)
    y_signs = np.sign(y[:, None] - y)
    return (x_signs * y_signs).sum() / math.sqrt(
        (x_signs**2).sum() * (y_signs**2).sum()
    )


def test_rating_concordance_matches_brute_force_kendall_tau(
    spark, odd_dir, any_group_size
):
    sql = """SELECT measure, v, rating
             FROM rides UNPIVOT (v FOR measure IN (distance_km, duration_s, fare, top_speed))
             WHERE isfinite(v) AND rating BETWEEN 1 AND 5"""
    by_measure = query_arrays_by_group(odd_dir, sql)
    expected = [
        (name, len(x), reference_kendall_tau(x, y))
        for name, (x, y) in by_measure.items()
    ]
    assert_rows_equal(groups.rating_concordance(spark, odd_dir), expected)


def test_kendall_handles_high_cardinality_and_constant_columns(spark):
    x, noise = np.random.default_rng(6).integers(0, 70, (2, 300)).astype(float)
    df = table(spark, "a double, b double", list(zip(x, noise - x))).withColumn(
        "c", lit(1)
    )
    expected = [("a", 300, reference_kendall_tau(x, noise - x)), ("c", 300, None)]
    assert_rows_equal(kendall(df, "b", ["a", "c"]), expected)


def test_sigma_clipping_matches_numpy(spark, odd_dir, any_group_size):
    sql = "SELECT vehicle_kind, distance_km FROM rides WHERE isfinite(distance_km)"
    expected = []
    for kind, (values,) in query_arrays_by_group(odd_dir, sql).items():
        inliers, iterations = values, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        summary = (inliers.mean(), inliers.std(ddof=1), inliers.min(), inliers.max())
        expected.append((kind, len(values), len(inliers), iterations, *summary))
    assert any(row[3] for row in expected)
    assert_rows_equal(groups.outlier_clipping(spark, odd_dir), expected)


def huber_loss(x, y, intercept, slope):
    abs_residual = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residual <= 10, abs_residual**2 / 2, 10 * abs_residual - 50
    ).mean()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_robust_trend_minimizes_huber_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT vehicle_kind, duration_s / 60, fare FROM rides
             WHERE duration_s > 0 AND fare IS NOT NULL"""
    by_kind = query_arrays_by_group(data_dir, sql)
    actual = collect_rows(fits.robust_trend(spark, data_dir))
    assert len(actual) == len(by_kind)
    for kind, n, intercept, slope, loss in actual:
        x, y = by_kind[kind]
        coeffs = np.polyfit(x, y, 1)
        for _ in range(300):
            coeffs = np.polyfit(
                x, y, 1, w=np.maximum(np.abs(y - np.polyval(coeffs, x)), 10) ** -0.5
            )
        assert (n, loss) == (len(x), pytest.approx(huber_loss(x, y, intercept, slope)))
        assert loss <= huber_loss(x, y, *coeffs[::-1]) * (1 + 1e-9)


def test_robust_trend_handles_exact_fit_outlier_and_constant_x(spark, any_group_size):
    exact_fit = [("exact", 1e6 + x, 3.0 + 2 * x) for x in range(12)]
    with_outlier = [
        ("pulled", float(x), 5.0 * x + (1e7 if x == 30 else 0)) for x in range(61)
    ]
    constant_x = [("one x", 1.0, 2.0)] * 3
    df = table(
        spark, "k string, x double, y double", exact_fit + with_outlier + constant_x
    )
    actual = trends.robust_trend(df, "x", "y", 1.0, "k").select("k", "slope")
    assert_rows_equal(actual, [("exact", 2.0), ("pulled", 5.0)], rel=1e-6)


def test_robust_trend_converges_in_one_pass_without_outliers(spark, monkeypatch):
    monkeypatch.setattr(trends, "MAX_PASSES", 1)
    rows = [(x, 3 + 40 * x + residual) for x in range(9) for residual in (-1, 1)]
    df = table(spark, "x int, y int", rows)
    assert_rows_equal(trends.robust_trend(df, "x", "y", 2.0), [(18, 3.0, 40.0, 0.5)])


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_logistic_trend_converges_to_zero_gradient(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT vehicle_kind, top_speed, rating >= 4 FROM rides
             WHERE isfinite(top_speed) AND rating BETWEEN 1 AND 5"""
    by_kind = query_arrays_by_group(data_dir, sql)
    actual = collect_rows(fits.logistic_trend(spark, data_dir))
    assert len(actual) == len(by_kind)
    for kind, n, n_positive, intercept, slope, loss in actual:
        x, labels = by_kind[kind]
        probs = 1 / (1 + np.exp(-intercept - slope * x))
        assert (n, n_positive) == (len(x), labels.sum())
        gradient = [np.mean(probs - labels), np.mean((probs - labels) * x)]
        assert gradient == pytest.approx([0, 0], abs=1e-9)
        assert loss == pytest.approx(-np.log(np.where(labels, probs, 1 - probs)).mean())


def test_logistic_trend_returns_null_slope_for_separable_outcomes(spark):
    outcomes = {
        "alike": [(1, True), (2, True)],
        "apart": [(1, False), (2, True)],
        "touching": [(1, True), (2, True), (2, False), (3, False)],
        "barely mixed": [(x, x > 0) for x in range(-500, 500)] + [(-1, True)],
    }
    rows = [(key, *row) for key, group_rows in outcomes.items() for row in group_rows]
    actual = trends.logistic_trend(
        table(spark, "k string, x int, y boolean", rows), "x", "y", "k"
    )
    expected = [
        ("alike", None),
        ("apart", None),
        ("touching", None),
        ("barely mixed", True),
    ]
    assert_rows_equal(actual.select("k", col("slope") > 0), expected)


def test_loess_trend_matches_numpy_on_distinct_values(spark):
    rng = np.random.default_rng(2)
    x = rng.lognormal(0, 1.5, 30_000)
    y = np.sqrt(x) + rng.normal(0, 0.1, len(x))
    expected = []
    for i, x0 in enumerate(np.linspace(x.min(), x.max(), 7).tolist()):
        radius = np.sort(np.abs(x - x0))[20_000 - 1]
        weights = np.clip(1 - (np.abs(x - x0) / radius) ** 3, 0, None) ** 3
        expected.append(
            (i, x0, radius, np.polyfit(x - x0, y, 1, w=np.sqrt(weights))[1])
        )
    df = table(spark, "a double, b double", list(zip(x, y)))
    assert_rows_equal(loess_trend(df, "a", "b", points=7), expected, rel=1e-8)


def test_dendrogram_root_contains_all_stations(spark, odd_dir):
    ((n_stations,),) = collect_rows(
        run_sql(odd_dir, "SELECT count(DISTINCT station_id) FROM rides")
    )
    merges = sorted(collect_rows(category_charts.clustered_heat_map(spark, odd_dir)))
    heights = [height for *_, height in merges]
    assert (len(merges), merges[-1][3]) == (n_stations - 1, n_stations)
    assert heights == sorted(heights)


def test_stacked_bars_support_weights_and_custom_level_order(spark):
    rows = [
        ("a", "low", 1.0),
        ("a", "high", 3.0),
        ("a", "high", NAN),
        ("a", "other", 9.0),
    ]
    df = table(spark, "bar string, part string, v double", rows)
    actual = categories.stacked_bars(
        df, "bar", "part", ["low", "mid", "high"], weight="v"
    )
    expected = [("low", 1.0, 0.0), ("mid", 0.0, 0.25), ("high", 3.0, 0.25)]
    assert_rows_equal(actual.select("part", "n", "share_below"), expected)


def test_box_plot_and_histogram_match_known_values(spark):
    df = table(spark, "v double", [1.0, 2.0, 3.0, 4.0, 5.0, 100.0])
    assert_rows_equal(
        distributions.box_plot(df, "v"), [(6, 2.25, 3.5, 4.75, 1.0, 5.0, 1, [100.0])]
    )
    even_hist = distributions.histogram(df, "v", [0, 2, 4, 6, 8]).select("bin", "n")
    assert_rows_equal(even_hist, [(0, 1), (1, 2), (2, 2), (3, 0)])
    uneven_hist = distributions.histogram(df, "v", [1, 2, 5]).select("n", "density")
    assert_rows_equal(uneven_hist, [(1, 1 / 5), (4, 4 / 15)])
    constant_hist = distributions.histogram(df.filter("v = 3"), "v", 2).select(
        "bin_low", "n"
    )
    assert_rows_equal(constant_hist, [(2.5, 0), (3.0, 1)])


def test_density_surface_with_large_bandwidth_integrates_to_one(spark):
    df = table(spark, "a double, b double", [(0.0, 0.0), (5.0, 9.0)])
    surface = densities.density_surface(df, "a", "b", bandwidths=(1e6, 1e6))
    assert surface.agg(F.sum("density")).first()[0] * (6e6 / 49) ** 2 == pytest.approx(
        1, abs=0.01
    )


def test_sigma_clipping_preserves_precision_with_extreme_outlier(spark):
    df = table(spark, "v double", [1.0, 2.0, 3.0] * 10 + [1e18])
    assert_rows_equal(
        sigma_clip(df, "v"), [(31, 30, 1, 2.0, math.sqrt(20 / 29), 1.0, 3.0)]
    )


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: trends.robust_trend(df, "x", "y", 1.0, "k"),
        lambda df: trends.logistic_trend(df, "x", "is_odd", "k"),
        lambda df: sigma_clip(df, "y", "k", sigmas=1.5),
    ],
)
def test_fit_job_count_is_independent_of_group_count(spark, fit):
    def count_fit_jobs(n_groups):
        rows = [(k, x, x * x, x % 2) for k in range(n_groups) for x in range(8)]
        df = table(spark, "k int, x int, y int, is_odd int", rows)
        return count_jobs(spark, lambda: fit(df).collect())

    assert count_fit_jobs(2) == count_fit_jobs(60)


def test_fit_handles_state_too_large_to_broadcast(spark, no_broadcast):
    rows = [
        (k, x, y)
        for k in range(3)
        for x, y in [(0, 0), (0, 1), (1, 0), *[(1, 1)] * (k + 1)]
    ]
    actual = trends.logistic_trend(
        table(spark, "k int, x int, y int", rows), "x", "y", "k"
    )
    expected = [(k, 0.0, math.log(k + 1)) for k in range(3)]
    assert_rows_equal(actual.select("k", "intercept", "slope"), expected)


def test_two_level_sketch_merge_stays_within_rank_error(spark, monkeypatch):
    monkeypatch.setattr("tallyframe.operators.quantiles.MAX_SKETCHES", 3)
    n = 200_003
    ranks_df = spark.range(1, n + 1, 1, 20).select(col("id").cast("double").alias("v"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_rows(
            approximate_quantiles(ranks_df, "v", [0, 0.01, 0.5, 1], rank_error=1e-3)
        )
    assert len(actual) == 4
    assert all(
        count == n and abs(estimate - p * n) <= n / 1000
        for count, p, estimate in actual
    )


def test_seasonal_decompose_halves_endpoint_weights_for_even_period(spark):
    values = [1, 3, 5, 3, 9, 3, 5, 3]
    rows = [
        (datetime(2020 + i // 4, 1 + i % 4 * 3, 1), v) for i, v in enumerate(values)
    ]
    actual = seasonal_decompose(
        table(spark, "at timestamp_ntz, v int", rows), "at", "v", "quarter", 4
    )
    assert [row.trend for row in sorted(actual.collect())] == [
        None,
        None,
        4,
        5,
        5,
        5,
        None,
        None,
    ]
