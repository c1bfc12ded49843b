"""Test the analyses on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Observation

from tallyframe.catalog import discover_runnables
from tallyframe.sources.tables import schema_of
from tests.odd_tables import write_tables
from tests.support import INF, NAN, assert_rows_equal, count_shuffled_rows

MONDAY = datetime(2024, 1, 1)
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


def minutes(*offsets):
    return [MONDAY + timedelta(minutes=offset) for offset in offsets]


def days(*offsets):
    return [MONDAY + timedelta(days=offset) for offset in offsets]


def build_rows(name, columns):
    """Build rows from a list or constant per column. Ids default to 1..n, timestamps to MONDAY."""
    num_rows = max(
        len(values) for values in columns.values() if isinstance(values, list)
    )
    column_names = schema_of(name).names
    defaults = {column: MONDAY for column in column_names if column.endswith("_at")}
    column_specs = {
        **defaults,
        column_names[0]: list(range(1, num_rows + 1)),
        **columns,
    }
    column_values = {
        c: v if isinstance(v, list) else [v] * num_rows for c, v in column_specs.items()
    }
    column_values["fare"] = [
        fare and Decimal(fare) for fare in column_values.get("fare", [None] * num_rows)
    ]
    return list(
        zip(
            *(column_values.get(column, [None] * num_rows) for column in column_names),
            strict=True
        )
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, options=None, **tables):
        rows = {name: build_rows(name, columns) for name, columns in tables.items()}
        return discover_runnables()[query_name](
            spark, write_tables(tmp_path, rows), **options or {}
        )

    return run_query


def test_rolling_window_excludes_ride_exactly_one_week_earlier(run):
    times = [*days(0), MONDAY + timedelta(days=7, microseconds=-1), *days(7, 7, 30)]
    actual = run(
        "rolling_time_span",
        rides=dict(rider_id=1, started_at=times, fare=[1, 2, 4, 9, None]),
    )
    expected = [
        (1, 1, 1, 1.0),
        (2, 2, 3, 1.5),
        (3, 2, 6, 3.0),
        (4, 3, 15, 5.0),
        (5, 1, None, None),
    ]
    assert_rows_equal(actual.drop("rider_id"), expected)


def test_interpolates_gaps_by_position_and_by_time(run):
    series = dict(
        voltage=[None, 1.0, NAN, INF, 4.0, None], read_at=minutes(0, 1, 2, 3, 7, 8)
    )
    actual = run("interpolate_gaps", telemetry=dict(vehicle_id=1, **series)).drop(
        "vehicle_id"
    )
    interpolated = [
        (None, None),
        (1.0, 1.0),
        (2.0, 1.5),
        (3.0, 2.0),
        (4.0, 4.0),
        (4.0, 4.0),
    ]
    assert_rows_equal(
        actual, [(key, *values) for key, values in enumerate(interpolated, 1)]
    )


def test_shift_diff_and_percent_change(run):
    actual = run(
        "shift_diff_change",
        telemetry=dict(vehicle_id=1, battery_pct=[2.0, 3.0, 0.0, 5.0]),
    )
    expected = [
        (1, None, 3.0, None, None, None),
        (2, 2.0, 0.0, 1.0, None, 0.5),
        (3, 3.0, 5.0, -3.0, None, -1.0),
        (4, 0.0, None, 5.0, 3.0, None),
    ]
    assert_rows_equal(actual.drop("vehicle_id"), expected)


def test_cumulative_aggregates_skip_missing_values(run):
    rides = dict(rider_id=[1, 1, 1, None], fare=[1, None, 3, 7], rating=[4, 0, 1, 5])
    expected = [
        (1, 0, 1, 1, 1, 0.8),
        (2, 1, *[None] * 4),
        (3, 2, 4, 3, 1, 0.16),
        (4, *[None] * 5),
    ]
    assert_rows_equal(
        run("cumulative_by_rider", rides=rides).drop("rider_id"), expected
    )


def test_imputes_missing_values_with_group_mean_and_median(run):
    rides = dict(
        station_id=[1, 1, 1, 1, 2, None], distance_km=[1.0, 2.0, 9.0, INF, NAN, None]
    )
    actual = run("fill_from_group", rides=dict(vehicle_kind="bike", **rides)).filter(
        "ride_id > 2"
    )
    expected = [
        (3, False, 9.0, 9.0),
        (4, True, 4.0, 2.0),
        *((k, True, None, None) for k in (5, 6)),
    ]
    assert_rows_equal(actual, expected)


def test_imputation_statistics_exclude_duplicates_and_null_group_keys(run):
    rides = dict(
        ride_id=[1, 1, 1, 2, 3, 3, 4, 5],
        vehicle_kind=[*[""] * 6, None, None],
        distance_km=[1.0, 1.0, 1.0, 4.0, -INF, -INF, 7.0, None],
    )
    observed_rows = [(1, False, 1.0, 1.0), (2, False, 4.0, 4.0), (4, False, 7.0, 7.0)]
    expected = [*observed_rows, (3, True, 2.5, 2.5), (5, True, None, None)]
    assert_rows_equal(
        run("fill_from_group", rides=dict(station_id=1, **rides)), expected
    )


def test_imputation_returns_no_rows_for_empty_input(run):
    assert_rows_equal(run("fill_from_group"), [])


def test_imputation_shuffles_rides_once(run):
    rides = dict(
        station_id=1, vehicle_kind="bike", distance_km=[1.0, 2.0, 3.0, 4.0, None] * 100
    )
    assert count_shuffled_rows(lambda: run("fill_from_group", rides=rides)) < 550


def test_group_shares_and_z_scores(run):
    actual = run(
        "share_of_group", rides=dict(rider_id=[1, 1, 1, 1, 2], fare=[2, 4, 6, None, 0])
    )
    ride_stats = [(1, 1 / 6, -1.0), (2, 1 / 3, 0.0), (3, 0.5, 1.0), (4, None, None)]
    expected = [(key, 12, 4.0, share, z) for key, share, z in ride_stats] + [
        (5, 0, 0.0, None, None)
    ]
    assert_rows_equal(actual.drop("rider_id"), expected)


def test_group_filter_requires_twenty_rides_and_three_cities(run):
    cities = [*"abc", *[None] * 17, *"abc", *"a" * 17, *"ab" * 10]
    ids = [*range(39), 38, *range(40, 60)]
    rides = dict(ride_id=ids, rider_id=[1] * 20 + [2] * 20 + [3] * 20, city=cities)
    assert_rows_equal(
        run("keep_groups", rides=rides).groupBy("rider_id").count(), [(1, 20)]
    )


def test_group_row_selection_breaks_ties_by_timestamp(run):
    values = dict(
        distance_km=[5.0, INF, 5.0, 1.0],
        fare=[1, 1, 2, None],
        rating=[None, 2, 5, None],
    )
    actual = run(
        "group_pick_rows", rides=dict(rider_id=7, started_at=days(3, 2, 1, 0), **values)
    )
    assert_rows_equal(actual, [(7, 4, 2, 1, 3, 5.0, 2, 5, 2)])


def test_top_three_rides_by_fare_per_rider(run):
    rides = dict(rider_id=[1] * 4 + [2] * 2, fare=[5, 9, 5, 5, -1, None])
    actual = run(
        "top_per_group", rides=dict(started_at=days(1, 2, 1, 0, 0, 0), **rides)
    )
    assert_rows_equal(
        actual.drop("started_at", "fare"), [(1, 1, 2), (1, 2, 4), (1, 3, 1), (2, 1, 5)]
    )


def test_crosstab_includes_empty_cells(run):
    rides = dict(rider_id=[1, 1, 1, 2, 3], vehicle_kind=[*"aabac"])
    expected = [
        ("free", "a", 2, 2 / 3, 2 / 3, 0.5),
        ("free", "b", 1, 1 / 3, 1.0, 0.25),
        ("plus", "a", 1, 1.0, 1 / 3, 0.25),
        ("plus", "b", 0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        run("crosstab_shares", rides=rides, riders=dict(tariff=["free", "plus"])),
        expected,
    )


def test_subtotals_distinguish_null_keys_from_totals(run):
    rides = dict(
        rider_id=[1, 1, None],
        city=["a", None, None],
        vehicle_kind="k",
        fare=[2, 3, None],
    )
    actual = run("subtotals_cube", rides=rides).filter("totalled IN (3, 4, 7)")
    expected = [
        (3, "a", None, None, 1, 1, 2),
        (3, None, None, None, 2, 1, 3),
        (4, None, "k", JAN, 3, 1, 5),
        (7, None, None, None, 3, 1, 5),
    ]
    assert_rows_equal(actual, expected)


def test_subtotals_deduplicate_rides_and_exclude_guests_from_rider_count(run):
    rides = dict(
        ride_id=[1, 1, 2, 3, 4, 5],
        rider_id=[1, 1, 1, 1, 2, None],
        city=[None, None, "", "", "", "a"],
        vehicle_kind=[None, None, "k", None, "k", "g"],
        started_at=days(0, 0, 0, 40, 40, 70),
    )
    actual = run("subtotals_cube", rides=rides).filter("totalled IN (3, 5, 6, 7)")
    by_city = [
        (3, None, None, None, 1, 1),
        (3, "", None, None, 3, 2),
        (3, "a", None, None, 1, 0),
    ]
    by_kind = [
        (5, None, None, None, 2, 1),
        (5, None, "k", None, 2, 2),
        (5, None, "g", None, 1, 0),
    ]
    by_month = [
        (6, None, None, JAN, 2, 1),
        (6, None, None, FEB, 2, 2),
        (6, None, None, MAR, 1, 0),
    ]
    expected = [*by_city, *by_kind, *by_month, (7, None, None, None, 5, 2)]
    assert_rows_equal(actual, [(*row, 0) for row in expected])


def test_riders_are_not_shuffled_once_per_subtotal(run):
    rides = dict(rider_id=list(range(500)), city=["a", "b"] * 250, vehicle_kind="k")
    assert count_shuffled_rows(lambda: run("subtotals_cube", rides=rides)) < 4 * 500


def test_set_operations_with_and_without_duplicates(run):
    rides = dict(station_id=[1, 1, 1, 2, 1], started_at=days(0, 0, 0, 0, 200))
    shared_row_counts = {
        "union_all": 4,
        "intersect_all": 1,
        "except_all": 2,
        "union": 1,
        "intersect": 1,
    }
    expected = [
        (operation, None, 1, count) for operation, count in shared_row_counts.items()
    ]
    expected += [
        (name, None, 2, 1) for name in ("union_all", "except_all", "union", "except")
    ]
    assert_rows_equal(run("row_set_operations", rides=rides), expected)


def test_session_ends_after_more_than_thirty_minutes_of_inactivity(run):
    events = ["map", "open", "help", "map", "scan", "open", "scan"]
    log = dict(
        rider_id=1, event_name=events, logged_at=minutes(0, 1, 31, 61, 92, 200, 201)
    )
    actual = run("app_funnel", app_log=log).select("stage", "visits", "conversion")
    assert_rows_equal(
        actual, [(1, 2, 2 / 3), (2, 1, 0.5), (3, 0, 0.0), (4, 0, None), (5, 0, None)]
    )


def test_rfm_segments_give_ties_the_same_score(run):
    rides = dict(rider_id=[1, 2, 3, 4, 4, None], fare=[9, 5, None, 1, 1, 1])
    actual = run(
        "rider_segments", rides=dict(started_at=days(0, 1, 2, 3, 3, 5), **rides)
    )
    expected = [(1, 5, "124"), (2, 4, "223"), (3, 3, "321"), (4, 2, "442")]
    assert_rows_equal(actual.select("rider_id", "idle_days", "segment"), expected)


def test_cohort_retention_includes_inactive_months(run):
    actual = run(
        "cohort_retention",
        rides=dict(rider_id=[1, 2, 1, 3], started_at=days(0, 30, 60, 31)),
    )
    january = [(JAN, 0, 2, 2, 1.0), (JAN, 1, 2, 0, 0.0), (JAN, 2, 2, 1, 0.5)]
    assert_rows_equal(actual, [*january, (FEB, 0, 1, 1, 1.0), (FEB, 1, 1, 0, 0.0)])


def test_downsampling_keeps_first_last_min_and_max_per_pixel(run):
    a, b, c, d, e, f = times = minutes(0, 1, 2, 9, 10, 4000)
    rides = dict(city="a", started_at=times, top_speed=[5.0, 9.0, 1.0, 9.0, 3.0, 4.0])
    expected = [
        (0, a, 5.0, d, 9.0, c, 1.0, b, 9.0),
        (1, *(e, 3.0) * 4),
        (399, *(f, 4.0) * 4),
    ]
    assert_rows_equal(run("line_downsample", rides=rides).drop("city"), expected)


def test_kernel_density_of_two_distant_values(run):
    actual = run("density_curve", rides=dict(vehicle_kind="k", top_speed=[2.4, 156.8]))
    peak = 1 / (2 * 0.8 * math.sqrt(2 * math.pi))
    expected = [(0, 0.0, peak * math.exp(-4.5)), (3, 2.4, peak), (11, 8.8, 0.0)]
    assert_rows_equal(
        actual.filter("point IN (0, 3, 11)").drop("vehicle_kind"),
        expected,
        absolute=1e-15,
    )


def test_2d_kernel_density_of_single_reading(run):
    actual = run("density_contours", telemetry=dict(temp_c=[10.0], battery_pct=50.0))
    corner_df = actual.filter("x_point = 0 AND y_point = 49").select(
        "x", "y", "density"
    )
    assert_rows_equal(corner_df, [(7.0, 56.0, math.exp(-9) / (4 * math.pi))])


def test_linear_regression_and_confidence_band_for_three_points(run):
    rides = dict(vehicle_kind="k", distance_km=[0.0, 1.0, 2.0], fare=[1, 3, 2])
    actual = (
        run("linear_trend_band", rides=rides)
        .filter("point = 19")
        .drop("vehicle_kind", "point")
    )
    assert_rows_equal(
        actual, [(3, 0.5, 1.5, 0.25, 2.0, 2.5, 1.96 * math.sqrt(1.5 * (1 / 3 + 1 / 2)))]
    )


def test_categories_outside_top_ten_are_grouped_as_other(run):
    actual = run(
        "bar_pie_top", rides=dict(promo_code=[*"lkjihgfedcba"], fare=[9, *[1] * 11])
    )
    expected = [
        (1, "l", 1, 1, 9, 0.45),
        (10, "i", 1, 1, 1, 0.05),
        (11, "other", 2, 2, 2, 0.1),
    ]
    assert_rows_equal(actual.filter("place IN (1, 10, 11)"), expected)


def test_stacked_bars_start_from_lowest_rating(run):
    actual = run("stacked_bar", rides=dict(city="a", rating=[1, 3, 3, 3, 0])).filter(
        "rating < 5"
    )
    expected = [
        (1, 1, 0, 0.25, 0.0),
        (2, 0, 1, 0.0, 0.25),
        (3, 3, 1, 0.75, 0.25),
        (4, 0, 4, 0.0, 1.0),
    ]
    assert_rows_equal(actual.drop("city"), expected)


def test_stacked_area_series_share_a_date_spine(run):
    actual = run(
        "stacked_area",
        rides=dict(vehicle_kind=[*"abb"], started_at=days(0, 0, 2), fare=[1, 2, 4]),
    )
    bands = [
        (1, "a", 0, 1),
        (1, "b", 1, 3),
        (2, "a", 0, 0),
        (2, "b", 0, 0),
        (3, "a", 0, 0),
        (3, "b", 0, 4),
    ]
    assert_rows_equal(
        actual.drop("revenue"), [(JAN.replace(day=day), *rest) for day, *rest in bands]
    )


def test_max_value_falls_in_last_bin(run):
    actual = run(
        "pair_grid_bins",
        telemetry=dict(battery_pct=[0.0, 5.0, 100.0], temp_c=[7.0, 7.0, 7.0]),
    )
    expected = [(0, 10, 0.0, 7.0, 1), (1, 10, 5.0, 7.0, 1), (19, 10, 95.0, 7.0, 1)]
    assert_rows_equal(actual.filter("n > 0").drop("x", "y"), expected)
    assert actual.count() == 400


def test_heat_map_week_starts_on_monday(run):
    actual = run(
        "heat_map_week_hour",
        rides=dict(city="a", started_at=minutes(0, 59, -1), fare=[1, 2, None]),
    )
    assert_rows_equal(
        actual.filter("rides > 0").drop("city"),
        [(0, 0, 2, 1.5, 1.0), (6, 23, 1, None, 0.5)],
    )
    assert actual.count() == 168


def test_cumulative_distribution_of_rider_spend(run):
    actual = run(
        "cumulative_distribution", rides=dict(rider_id=[1, 2, 3, 3], fare=[1, 1, 5, 3])
    )
    assert_rows_equal(actual, [(Decimal(1), 2, 2 / 3, 0.2), (Decimal(8), 1, 1.0, 1.0)])


def test_sunburst_children_sum_to_parent(run):
    stations = dict(city=["a", "a", "b"], district=["d", None, "d"])
    actual = run(
        "sunburst_levels", rides=dict(station_id=[1, 1, 2, 3, 9]), stations=stations
    )
    expected = [
        ("a", "d", 2, 2 / 3, 0.5),
        ("a", "unknown", 1, 1 / 3, 0.25),
        ("b", "d", 1, 1.0, 0.25),
    ]
    assert_rows_equal(actual.filter("depth = 2").drop("depth", "station_id"), expected)


def test_candlestick_open_high_low_close(run):
    readings = dict(
        vehicle_id=1,
        battery_pct=[40.0, 90.0, 10.0, 60.0, NAN],
        read_at=minutes(3, 1, 2, 0, 4),
    )
    assert_rows_equal(
        run("battery_candles", telemetry=readings),
        [(1, MONDAY, 4, 60.0, 90.0, 10.0, 40.0)],
    )


def test_category_codes_follow_code_point_order(run):
    actual = run("category_codes", rides=dict(promo_code=["a", "B", None, "a", ""]))
    assert_rows_equal(
        actual.select("ride_id", "code"), [(1, 2), (2, 1), (3, -1), (4, 2), (5, 0)]
    )


def test_autocorrelation_of_demand_with_two_hour_period(run):
    actual = run(
        "demand_autocorrelation", rides=dict(city="a", started_at=minutes(0, 120, 240))
    )
    expected = [("a", 1, 4, -1.0), ("a", 2, 3, 1.0), ("a", 6, 0, None)]
    assert_rows_equal(actual.filter("lag IN (1, 2, 6)"), expected)


def test_event_flows_do_not_cross_sessions(run):
    log = dict(rider_id=1, event_name=[*"ababa"], logged_at=minutes(0, 1, 2, 32, 63))
    assert_rows_equal(run("event_flows", app_log=log), [("a", "b", 2), ("b", "a", 1)])


def test_hexbin_assigns_points_to_nearest_center(run):
    actual = run(
        "hexagon_density",
        rides=dict(distance_km=[0.1, 0.4, 0.6, 1.1], fare=[2, 18, 25, 39]),
    )
    assert_rows_equal(actual, [(0.0, 0.0, 1), (0.5, 20.0, 2), (1.0, 40.0, 1)])


def test_letter_values_stop_when_tail_has_one_value(run):
    actual = run(
        "letter_value_plot",
        rides=dict(vehicle_kind="k", duration_s=list(range(0, 90, 10))),
    )
    assert_rows_equal(actual, [("k", 1, 0.25, 20.0, 60.0), ("k", 2, 0.125, 10.0, 70.0)])


def test_month_over_month_and_year_over_year_growth(run):
    actual = run(
        "monthly_growth",
        rides=dict(city="a", started_at=days(0, 31, 366), fare=[4, 5, 6]),
    )
    expected = [
        (FEB, 5, 0.25, None),
        (MAR, 0, -1.0, None),
        (date(2025, 1, 1), 6, None, 0.5),
    ]
    assert_rows_equal(
        actual.filter("coalesce(on_month, on_year) IS NOT NULL").drop("city"), expected
    )


def test_rolling_correlation_requires_ten_pairs_in_twenty_row_window(run):
    battery_levels = [float(i) for i in range(30)]
    readings = dict(
        vehicle_id=1,
        battery_pct=battery_levels,
        voltage=[-abs(x - 10) for x in battery_levels],
    )
    actual = run("rolling_correlation", telemetry=readings).filter(
        "reading_id IN (9, 10, 30)"
    )
    assert_rows_equal(actual.drop("vehicle_id"), [(9, None), (10, 1.0), (30, -1.0)])


def test_null_states_form_runs(run):
    a, b, c, d, e = times = minutes(0, 1, 2, 3, 4)
    readings = dict(
        vehicle_id=1, lock_state=["on", "on", None, None, "on"], read_at=times
    )
    expected = [(1, "on", 2, a, b), (2, None, 2, c, d), (3, "on", 1, e, e)]
    assert_rows_equal(
        run("state_runs", telemetry=readings).drop("vehicle_id"), expected
    )


def test_hierarchical_clustering_of_three_stations(run):
    rides = dict(station_id=[1, 2, 2, 3], started_at=minutes(0, 0, 60, 60))
    min_distance = math.sqrt(0.5)
    assert_rows_equal(
        run("clustered_heat_map", rides=rides),
        [(1, 1, 2, 2, min_distance), (2, 1, 3, 3, 1.5 * min_distance)],
    )


def test_station_routes_and_net_flow(run):
    rides = dict(
        station_id=[1, 1, 2, 1],
        end_station_id=[2, 2, 1, 9],
        duration_s=[10, 20, None, 5],
    )
    actual = run("station_routes", rides=rides, stations=dict(city=["a", "b", "b"]))
    assert_rows_equal(actual, [(1, 2, False, 2, 15.0, 1), (2, 1, False, 1, None, -1)])


def test_waterfall_reconciles_to_monthly_revenue(run):
    rides = dict(rider_id=[1, 2, 3, None, 1, 2, 3], fare=[5, 5, 4, 1, 7, 4, 6])
    actual = run(
        "revenue_waterfall",
        rides=dict(started_at=days(0, 0, 0, 0, 31, 31, 91), **rides),
    )
    january = [(JAN, "new", 14, 14), (JAN, "guests", 1, 15)]
    february = [
        ("opening", 15, 15),
        ("grew", 2, 17),
        ("shrank", -1, 16),
        ("lost", -4, 12),
    ]
    remaining = [
        (FEB, "guests", -1, 11),
        (MAR, "opening", 11, 11),
        (MAR, "lost", -11, 0),
    ]
    expected = [
        *january,
        *((FEB, *bar) for bar in february),
        *remaining,
        (APR, "returned", 6, 6),
    ]
    assert_rows_equal(actual.filter("amount <> 0").drop("step"), expected)
    assert actual.count() == 4 * 7


def test_back_to_back_rides_do_not_overlap(run):
    rides = dict(
        city="a", started_at=minutes(0, 30, 45, 180), duration_s=[1800, 3600, 900, 3600]
    )
    loads = [(3, 1.25, 2, *minutes(45)), (1, 0.5, 1, *minutes(60)), (0, 0.0, 0, None)]
    hourly_loads = zip(minutes(0, 60, 120, 180), [*loads, (1, 1.0, 1, *minutes(180))])
    assert_rows_equal(
        run("rides_in_progress", rides=rides),
        [("a", hour, *load) for hour, load in hourly_loads],
    )


def test_compares_two_groups_by_mean_rank_and_distribution(run):
    rides = dict(
        city=[*"aaaab"],
        promo_code=["x", " ", "", None, "x"],
        duration_s=[2, 6, 1, 2, 5],
    )
    std_error = math.sqrt(8 / 2 + 0.5 / 2)
    expected = [
        ("a", 2, 2, 4.0, 1.5, std_error, 2.5 / std_error, 3.5 / 4, 0.5),
        ("b", 1, 0, 5.0, *[None] * 5),
    ]
    assert_rows_equal(run("two_group_comparison", rides=rides), expected)


def test_percentile_totals_use_individual_rides_and_appear_for_empty_input(run):
    rides = dict(city=[*"aaab"], vehicle_kind=[*"kkkm"], duration_s=[10, 20, 30, 100])
    report_df = run("duration_percentile_report", rides=rides).filter(
        "section IN ('pivot', 'subtotal')"
    )
    expected = [
        ("a", "k", 3, 20.0, 28.0),
        ("a", "m", 0, None, None),
        ("a", None, 3, 20.0, 28.0),
    ]
    actual = report_df.filter("city = 'a' OR n = 4").select(
        "city", "vehicle_kind", "n", "median", "p90"
    )
    assert_rows_equal(actual, [*expected, (None, None, 4, 25.0, 79.0)])
    empty_input_counts = (
        run("duration_percentile_report").groupBy("section", "n", "median").count()
    )
    assert_rows_equal(
        empty_input_counts, [("subtotal", 0, None, 1), ("heat_map", 0, None, 168)]
    )


def test_category_levels_are_inferred_and_kept_distinct(run):
    rides = dict(
        station_id=[1, 1, 1, 2, None], pay_method=["card", "Card", "card", "", "cash"]
    )
    levels = ["", "Card", "card"]
    assert_rows_equal(
        run("pivot_found_levels", rides=rides),
        [(1, levels, [0, 1, 2]), (2, levels, [1, 0, 0])],
    )
    actual = run(
        "topic_indicators", reviews=dict(topics=[["b", None, "b"], ["a.`"], None])
    )
    assert_rows_equal(actual.drop("levels"), [(1, [0, 1]), (2, [1, 0]), (3, [0, 0])])
    assert_rows_equal(
        run("topic_indicators", reviews=dict(topics=[None])), [(1, [], [])]
    )


def test_expanding_quantiles_carry_forward_over_null_durations(run):
    actual = run(
        "expanding_quantiles",
        {"ps": [0.9]},
        rides=dict(rider_id=1, duration_s=[None, 10, None, 20]),
    )
    assert_rows_equal(
        actual.select("ride_id", "n", "p90"),
        [(1, 0, None), (2, 1, 10.0), (3, 1, 10.0), (4, 2, 19.0)],
    )


def test_seasonal_decomposition_fully_explains_purely_weekly_demand(run):
    decomposition_df = run(
        "seasonal_decomposition",
        rides=dict(city="a", started_at=days(*range(14), *[0, 7] * 7)),
    )
    actual = decomposition_df.filter("day(ride_date) IN (1, 4, 8)").select(
        "rides", "trend", "seasonal", "remainder"
    )
    assert_rows_equal(
        actual, [(8, None, 4.0, None), (1, 2.0, 0.5, 1.0), (8, 2.0, 4.0, 1.0)]
    )


def test_table_comparison_treats_missing_values_as_equal(run):
    riders = dict(home_city=["a", "", "c"], balance=[NAN, 0.0, 1.0])
    updates = dict(
        rider_id=[1, 1, 2, 4],
        home_city=["x", "a", None, "d"],
        balance=[5.0, None, -0.0, 1.0],
    )
    actual = run("compare_tables", riders=riders, rider_updates=updates)
    actual = actual.drop("left_number", "right_number")
    unmatched_rows = [
        (3, None, "left_only", None, None),
        (4, None, "right_only", None, None),
    ]
    assert_rows_equal(actual, [(2, "home_city", "cell", "", None), *unmatched_rows])


def test_total_rows_appear_for_empty_input(run):
    assert_rows_equal(run("pivot_table_totals"), [(True, None, *[0.0] * 5, 0)])
    assert_rows_equal(
        run("approx_distinct"),
        [(name, "all", 0, 0) for name in schema_of("rides").names],
    )


def test_empty_input_yields_all_audit_rules_and_no_cube_rows(run):
    assert_rows_equal(run("consistency_audit").drop("rule"), [(0, 0, None)] * 5)
    assert_rows_equal(run("subtotals_cube"), [])


def test_audit_deduplicates_and_skips_unverifiable_records(run, any_group_size):
    rides = dict(
        ride_id=[*[1] * 12, 2, 3, 4],
        rider_id=[*[1] * 12, 2, 3, None],
        station_id=[*[1] * 12, 1, 1, None],
        city=[*["b"] * 12, "a", None, "a"],
        vehicle_id=[*[7] * 12, 7, 7, None],
        duration_s=[*[120] * 12, 60, None, 60],
    )
    actual = run(
        "consistency_audit",
        rides=rides,
        riders=dict(signed_up=[FEB, JAN, None]),
        stations=dict(city=["a"]),
        reviews=dict(ride_id=[2, 1, 1, 3, 9, None], written_at=minutes(1)[0]),
        telemetry=dict(vehicle_id=7, odometer_km=[5.0, NAN, 4.0, None]),
    )
    expected = [
        ("ride_before_signup", 2, 1, 1),
        ("station_city", 2, 1, 1),
        ("review_before_end", 3, 2, 2),
        ("vehicle_overlap", 2, 1, 2),
        ("odometer_falls", 2, 1, 3),
    ]
    assert_rows_equal(actual, expected)


def test_observation_metrics_are_collected_in_the_same_scan(run):
    failure_metrics = Observation()
    drop_metrics = Observation()
    run(
        "coerce_text_columns",
        {"report": failure_metrics},
        riders=dict(height_text=["1", "x", ""]),
    ).collect()
    assert failure_metrics.get == {"height_failed": 1, "birth_failed": 0}
    readings = dict(
        voltage=[1.0, 1.0, None], temp_c=[1.0, NAN, None], lock_state=["on", "", None]
    )
    assert (
        len(
            run(
                "drop_and_fill_missing", {"report": drop_metrics}, telemetry=readings
            ).collect()
        )
        == 1
    )
    assert drop_metrics.get == {
        "any_missing": 3,
        "all_missing": 1,
        "fewer_than_three_present": 2,
    }
