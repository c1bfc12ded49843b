"""Test table operators against hand-computed results and pandas."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    exp,
    get,
    greatest,
    lit,
)

from tallyframe.functions.dates import HOUR
from tallyframe.operators import (
    combining,
    filling,
    inspection,
    reshaping,
    selection,
    sorting,
)
from tallyframe.operators.binning import fit_bins
from tallyframe.operators.correlation import pearson, spearman
from tallyframe.operators.duplicates import drop_duplicates, mark_duplicates
from tallyframe.operators.grouping import (
    group_aggregate,
    mark_first_occurrences,
    subtotals,
)
from tallyframe.operators.levels import (
    MAX_LEVELS_SETTING,
    get_column_levels,
    with_indicators,
)
from tallyframe.operators.quantiles import quantiles
from tallyframe.operators.resampling import date_range, resample
from tallyframe.plans.ordered import order_groups
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    evaluate_expression,
    get_physical_plan,
    collect_rows,
    settings,
    table,
)


@pytest.fixture
def gappy(spark):
    keys = ["a", "a", "a", None, "b", "b", "c"]
    values = [1.0, NAN, 3.0, 2.0, None, 4.0, None]
    return table(
        spark, "k string, t int, v double", list(zip(keys, range(1, 8), values))
    )


@pytest.fixture
def sides(spark):
    left = table(spark, "k string, v int", [(None, 1), ("x", 2), ("x", 3), ("y", 4)])
    right = table(spark, "k string, v int", [(None, 10), ("x", 20), ("z", 30)])
    return left, right


def test_group_aggregate_skips_nan_values_and_null_keys(gappy):
    actual = group_aggregate(
        gappy, "k", total=("v", "sum"), mean=("v", "mean"), std=("v", "std")
    )
    assert_rows_equal(
        actual, [("a", 4.0, 2.0, 2**0.5), ("b", 4.0, 4.0, None), ("c", 0.0, None, None)]
    )
    with_null_keys = group_aggregate(gappy, "k", dropna=False, n=("v", "count"))
    assert_rows_equal(with_null_keys, [("a", 2), ("b", 1), ("c", 0), (None, 1)])
    assert_rows_equal(
        group_aggregate(gappy, [], rows=("v", "size"), top=("v", "max")), [(7, 4.0)]
    )


def test_group_aggregate_computes_exact_quantiles(gappy):
    aggregations = {
        "middle": ("v", "median"),
        "n": ("v", "count"),
        "early": ("t", 0.25),
    }
    expected = [
        ("a", 2.0, 2, 1.5),
        ("b", 4.0, 1, 5.25),
        ("c", None, 0, 7.0),
        (None, 2.0, 1, 4.0),
    ]
    assert_rows_equal(
        group_aggregate(gappy, "k", dropna=False, **aggregations), expected
    )
    assert_rows_equal(group_aggregate(gappy, [], **aggregations), [(2.5, 4, 2.5)])


def test_unknown_statistic_error_lists_valid_options(gappy):
    with pytest.raises(ValueError, match="mean.*'average'"):
        group_aggregate(gappy, "k", result=("v", "average"))


def test_value_counts_can_exclude_missing_values(gappy):
    actual = inspection.value_counts(gappy, "k", dropna=True).select(
        "category", "n", "share_known"
    )
    assert_rows_equal(actual, [("a", 3, 3 / 6), ("b", 2, 2 / 6), ("c", 1, 1 / 6)])


def test_modes_keep_all_ties(spark, any_group_size):
    rows = [("p", v) for v in (2, 2, 1, 1, *range(3, 20))] + [
        ("q", 5),
        ("q", None),
        (None, 5),
    ]
    actual = inspection.modes(table(spark, "g string, v int", rows), "v", "g")
    assert_rows_equal(actual, [("p", 1, 2, 2), ("p", 2, 2, 2), ("q", 5, 1, 1)])


def test_summaries_of_empty_table_include_every_column(gappy):
    empty_df = gappy.where("t < 0")
    assert_rows_equal(
        inspection.profile(empty_df).select("column_name", "n_rows"),
        [(c, 0) for c in "ktv"],
    )
    assert_rows_equal(
        inspection.describe(empty_df, ["v"]), [("v", 0, 0.0, *[None] * 7)]
    )
    assert_rows_equal(spearman(empty_df, ["t", "v"]), [("t", "v", 0, None)])


def test_quantiles_match_pandas(spark, any_group_size):
    values = pd.Series([(i * 7919) % 101 / 4 for i in range(300)] + [5.0] * 150)
    probabilities = {f"q{i}": p for i, p in enumerate([0, 0.001, 0.13, 0.5, 0.777, 1])}
    actual = quantiles(
        table(spark, "v double", [*values, NAN, None]), "v", probabilities
    )
    assert_rows_equal(
        actual, [(450, *map(float, values.quantile(list(probabilities.values()))))]
    )


def test_group_key_can_share_name_with_statistic(spark):
    df = table(spark, "size int, value int", [(2, 1), (2, 2), (4, 9)])
    assert_rows_equal(
        quantiles(df, "value", {"median": 0.5}, "size"), [(2, 2, 1.5), (4, 1, 9.0)]
    )


def test_constant_column_uses_single_bin(spark):
    df = table(spark, "v int", [4, 4, None])
    bins = fit_bins(df, "v")
    actual = df.select(bins.by_width(10), bins.by_frequency())
    assert_rows_equal(actual, [(1, 1), (1, 1), (None, None)])


@pytest.mark.parametrize(
    "key, expected",
    [
        ("v", [1, 4, 3, 6, 2, 5, 7]),
        (sorting.descending("v"), [6, 3, 4, 1, 2, 5, 7]),
        (sorting.SortKey("v", missing_first=True), [2, 5, 7, 1, 4, 3, 6]),
    ],
)
def test_null_and_nan_sort_together(gappy, key, expected):
    assert [
        t for _, t, _ in collect_rows(sorting.sort_values(gappy, [key, "t"]))
    ] == expected


def test_top_n_distinct_rows_ignores_duplicates(spark):
    df = spark.range(5000).select(greatest(col("id") - 3000, lit(0)).alias("v"))
    actual = sorting.top_n_distinct_rows(df, {"low": ["v"]}, 4)
    assert_rows_equal(actual, [("low", v + 1, v) for v in range(4)])


@pytest.mark.parametrize(
    "keep, kept", [("first", [1, 4, 5, 7]), ("last", [3, 4, 6, 7]), ("none", [4, 7])]
)
def test_drop_duplicates(gappy, keep, kept):
    assert_rows_equal(
        drop_duplicates(gappy, "k", "t", keep).select("t"), [(t,) for t in kept]
    )


def test_mark_duplicates_in_large_group(spark, any_group_size):
    marked_df = mark_duplicates(
        order_groups(spark.range(41).withColumn("k", col("id") < 40), "id", "k")
    )
    expected = [(i, 40, i == 0, i == 39, False) for i in range(40)]
    expected.append((40, 1, True, True, True))
    assert_rows_equal(
        marked_df.select("id", "group_size", "keep_first", "keep_last", "keep_none"),
        expected,
    )


def test_drop_missing_rules(gappy):
    counts = filling.count_dropped(gappy, ["k", "v"], any="any", all="all", below_one=1)
    assert_rows_equal(gappy.agg(*counts), [(4, 0, 0)])
    assert_rows_equal(
        filling.drop_missing(gappy, ["k", "v"]).select("t"), [(1,), (3,), (6,)]
    )


@pytest.mark.parametrize("inclusive", ["both", "neither", "left", "right"])
def test_between_matches_pandas(spark, inclusive):
    actual = evaluate_expression(
        spark, "v int", range(5), selection.between("v", 1, 3, inclusive)
    )
    assert actual == pd.Series(range(5)).between(1, 3, inclusive).tolist()


def test_rename_swaps_names_and_rejects_unknown_columns(gappy):
    assert selection.rename(gappy, {"k": "v", "v": "k"}).columns == ["v", "t", "k"]
    with pytest.raises(ValueError, match="key"):
        selection.rename(gappy, {"key": "name"})


def test_coercion_failures_are_counted(spark):
    df = table(spark, "s string", ["1", "x", "", " 2 ", None])
    coerced_df = selection.coerce(df, "s", lambda text: text.try_cast("int"), "n")
    assert_rows_equal(coerced_df.agg(*selection.count_coercion_failures("n")), [(1,)])


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_merge_matches_pandas(sides, how):
    left, right = sides
    expected = left.toPandas().merge(
        right.toPandas(), on="k", how=how, indicator="side"
    )
    actual = combining.merge(left, right, "k", how, indicator="side")
    assert actual.columns == list(expected.columns)
    expected = expected.convert_dtypes().astype(object)
    assert_rows_equal(
        actual, expected.where(expected.notna(), None).to_numpy().tolist()
    )


def test_merge_can_leave_null_keys_unmatched(sides):
    merged_df = combining.merge(*sides, "k", "outer", null_keys_match=False)
    assert_rows_equal(merged_df.where("k IS NULL"), [(None, 1, None), (None, None, 10)])


def test_filter_by_key_presence_selects_matched_or_unmatched_rows(sides):
    assert_rows_equal(
        combining.filter_by_key_presence(*sides, "k"), [("x", 2), ("x", 3)]
    )
    assert_rows_equal(
        combining.filter_by_key_presence(*sides, "k", present=False),
        [(None, 1), ("y", 4)],
    )


def test_merge_raises_on_unexpected_cardinality(sides):
    assert combining.merge(*sides, "k", validate="m:1").count() == 3
    with pytest.raises(combining.CardinalityError, match="found m:1.*left"):
        combining.merge(*sides, "k", validate="1:1")


def test_coalesce_tables_can_overwrite_with_non_missing_values(spark):
    base_df = table(spark, "k int, v double", [(1, 1.0), (2, 2.0), (3, NAN)])
    updates_df = table(spark, "k int, v double", [(1, 9.0), (2, NAN), (4, 4.0)])
    expected = [
        (1, 9.0, 1, True),
        (2, 2.0, 0, True),
        (3, None, 0, True),
        (4, 4.0, 1, False),
    ]
    assert_rows_equal(
        combining.coalesce_tables(base_df, updates_df, "k", overwrite=True), expected
    )


def test_inner_union_keeps_common_columns(spark):
    dfs = {
        "a": table(spark, "x int, y int", [(1, 2)]),
        "b": table(spark, "z int, x int", [(3, 4)]),
    }
    assert_rows_equal(
        combining.union_tables(dfs, "origin", join="inner"), [("a", 1), ("b", 4)]
    )


def test_melt_reverses_pivot(spark):
    long_df = table(
        spark, "id int, name string, v int", [(1, "a", 5), (1, "b", 6), (2, "a", 7)]
    )
    wide_df = reshaping.pivot(long_df, "id", "name", "v", ["a", "b"])
    assert_rows_equal(
        reshaping.melt(wide_df, "id", ["a", "b"]),
        [*collect_rows(long_df), (2, "b", None)],
    )


def test_pivot_table_without_margins(gappy):
    actual = reshaping.pivot_table(
        gappy, [], "k", "v", ["a", "c"], "sum", fill_value=-1.0
    )
    assert_rows_equal(actual, [(4.0, -1.0, 2)])


def test_wide_crosstab_contains_each_cell_once(spark):
    pairs_df = spark.range(2500).select(
        (col("id") % 3).alias("row"), col("id").alias("column")
    )
    actual = reshaping.crosstab(pairs_df, "row", "column")
    assert tuple(actual.agg(count("*"), count_distinct("row", "column")).first()) == (
        7500,
        7500,
    )


@pytest.fixture
def sales(spark):
    start = datetime(2024, 1, 1)
    rows = [
        ("xy"[n % 2], "aAb"[n % 5 % 3], start + n * n * HOUR / 40, n * 7 % 11)
        for n in range(30)
    ]
    return table(spark, "shop string, item string, at timestamp_ntz, v int", rows)


@pytest.mark.parametrize("statistic, p", [("median", 0.5), (0.9, 0.9)])
def test_quantile_pivot_with_inferred_levels_matches_pandas(sales, statistic, p):
    actual = reshaping.pivot_table(
        sales, "shop", "item", "v", statistic=statistic, margins=True
    )
    expected = sales.toPandas().pivot_table(
        "v", "shop", "item", lambda v: v.quantile(p), margins=True
    )
    assert [*get_column_levels(actual).values(), "All"] == list(expected.columns)
    assert_rows_equal(actual.fillna("All").drop("is_total", "n"), expected.itertuples())


def test_quantiles_in_subtotals_and_resampling_match_pandas(sales):
    sales_pdf = sales.toPandas()
    by_shop = [(0, *entry) for entry in sales_pdf.groupby("shop")["v"].median().items()]
    assert_rows_equal(
        subtotals(sales, "shop", m=("v", "median")),
        [*by_shop, (1, None, sales_pdf["v"].median())],
    )
    hourly = sales_pdf.resample("h", on="at")["v"].median().fillna(-1)
    assert_rows_equal(
        resample(sales, "at", HOUR, m=("v", "median")).fillna(-1),
        [(timestamp.to_pydatetime(), median) for timestamp, median in hourly.items()],
    )


@pytest.mark.parametrize("dimensions", [["a"], ["a", "b", "c"], ["a", "b", "c", "d"]])
def test_first_occurrence_flags_sum_to_distinct_count_per_subtotal(spark, dimensions):
    choose = random.Random(5).choice
    numbers = [None, NAN, -0.0, 0.0, 1.0]
    choices = [
        [None, "", "x"],
        numbers,
        [None, 1],
        [1, 2],
        [*numbers, *map(float, range(2, 20))],
    ]
    rows = [tuple(map(choose, choices)) for _ in range(300)]
    df = table(spark, "a string, b double, c int, d int, v double", rows)
    marked_df, flag_columns = mark_first_occurrences(df, "v", dimensions)
    sums_df = subtotals(
        marked_df, dimensions, **{flag: (flag, "sum") for flag in flag_columns}
    )
    actual = sums_df.select(
        "totalled", *dimensions, get(array(*flag_columns), "totalled")
    )
    assert_rows_equal(actual, subtotals(df, dimensions, n=("v", "nunique")))
    assert get_physical_plan(marked_df).count("Exchange") == 1


def test_indicators_with_inferred_levels_match_pandas(spark, sales):
    expected = pd.get_dummies(sales.toPandas()[["v", "item"]], dtype=int)
    actual = with_indicators(sales.select("v", "item"), "item").drop("item")
    assert_rows_equal(actual, expected.itertuples(index=False))
    with settings(spark, {MAX_LEVELS_SETTING: "2"}), pytest.raises(
        ValueError, match="3 levels"
    ):
        with_indicators(sales, "item")


def test_infinite_values_do_not_affect_bin_width(spark):
    df = table(spark, "v double", [-INF, 1.0, 50.0, 100.0, INF])
    assert collect_rows(df.select(fit_bins(df, "v").by_width(4))) == [
        (1,),
        (1,),
        (2,),
        (4,),
        (4,),
    ]


def test_modes_avoid_window_when_all_values_tie(spark):
    actual = inspection.modes(spark.range(500), "id")
    assert "Window" not in get_physical_plan(actual)
    assert_rows_equal(actual, [(value, 1, 500) for value in range(500)])


def test_top_per_group_with_large_n_on_hot_key(spark):
    df = spark.range(0, 30_000, 1, 6).withColumn("k", lit(1))
    actual = sorting.top_per_group(df, "k", [sorting.descending("id")], 1500).drop("k")
    assert_rows_equal(actual, [(30_000 - rank, rank) for rank in range(1, 1501)])


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 4.0), (2.0, 4.0, 3.0), (3.0, None, 2.0), (4.0, 8.0, 1.0)]
    df = table(spark, "a double, b double, c double", rows)
    expected = [("a", "b", 3, 1.0), ("a", "c", 4, -1.0), ("b", "c", 3, -1.0)]
    assert_rows_equal(
        pearson(df, df.columns).where("x < y").drop("covariance"), expected
    )
    assert_rows_equal(spearman(df.withColumn("a", exp("a")), df.columns), expected)


def test_resample_fills_empty_intervals(spark):
    start = datetime(2024, 1, 1)
    rows = [(start + timedelta(minutes=10), 1.0), (start + timedelta(minutes=150), 2.0)]
    df = table(spark, "at timestamp_ntz, v double", rows)
    aggregations = {"total": ("v", "sum"), "mean": ("v", "mean")}
    actual = resample(df, "at", HOUR, carry={"last": "mean"}, **aggregations)
    values = [(1.0, 1.0, 1.0), (0.0, None, 1.0), (2.0, 2.0, 2.0)]
    assert_rows_equal(
        actual, [(start + i * HOUR, *row) for i, row in enumerate(values)]
    )
    assert_rows_equal(date_range(spark, start, rows[1][0], HOUR), actual.select("at"))
