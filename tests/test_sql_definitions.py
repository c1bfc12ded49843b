"""Test that each analysis and job matches its reference SQL, where one is defined."""

import pytest

from tallyframe.catalog import discover_runnables, get_reference_sql
from tests.support import assert_rows_equal, get_physical_plan, run_sql, settings

RUNNABLES_WITH_SQL = {
    name: runnable
    for name, runnable in discover_runnables().items()
    if get_reference_sql(runnable)
}

# Analyses whose query plan changes when groups are skewed and lookup tables are too large to broadcast.
SIZE_DEPENDENT = """
    app_funnel asof_merge bin_values box_plot category_codes crosstab_shares cumulative_by_rider
    cumulative_distribution describe_numeric event_flows expanding_stats exponential_smoothing
    fill_forward_backward fill_from_group global_order_stats group_pick_rows group_quantiles
    interpolate_gaps keep_groups merge_outer_null_keys nation_year_summary rank_methods
    recode_values resample_hourly rolling_rows rolling_time_span share_of_group shift_diff_change
    spearman_matrix state_runs consistency_audit duration_percentile_report expanding_quantiles
    group_modes rides_in_progress station_routes two_group_comparison
""".split()

# A representative subset also run on the sample tables, which have realistic sizes and values.
SAMPLE_DATA_RUNNABLES = """
    app_funnel box_plot chart_tables_publish column_profile density_curve export_city_report
    exponential_smoothing global_order_stats group_moments local_trend_curve nation_year_summary
    text_search_features tidy_contact_text expanding_quantiles seasonal_decomposition
""".split()


def assert_matches_sql(spark, name, data_dir):
    actual = RUNNABLES_WITH_SQL[name](spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(RUNNABLES_WITH_SQL[name]))
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)
    plan = get_physical_plan(actual)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", RUNNABLES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_dst_time_zone(spark, odd_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_skewed_groups_and_no_broadcast(
    spark, odd_dir, no_broadcast, name
):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SAMPLE_DATA_RUNNABLES)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)
