"""Test column functions against known values. All text is synthetic, some deliberately malformed."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tallyframe.functions import categories, dates, lists, numbers, statistics, text
from tallyframe.functions.missing import finite, nan_to_null
from tests.support import INF, NAN, assert_rows_equal, evaluate_expression, table

BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_999)

CASES = {
    "finite": ("double", finite, [(1.0, 1.0), (NAN, None), (-INF, None), (None, None)]),
    "nan_to_null": ("double", nan_to_null, [(INF, INF), (NAN, None)]),
    "round_half_even": (
        "double",
        numbers.round_half_even,
        [(0.5, 0.0), (1.5, 2.0), (2.5, 2.0), (-2.5, -2.0), (INF, None)],
    ),
    "clip": (
        "double",
        lambda v: numbers.clip(v, 0.0, 5.0),
        [(-INF, 0.0), (2.0, 2.0), (INF, 5.0), (NAN, None), (None, None)],
    ),
    "parse_number": (
        "string",
        numbers.parse_number,
        [
            ("1", 1.0),
            ("-.5e1", -5.0),
            ("x", None),
            ("", None),
            ("1f", None),
            ("1e400", None),
        ],
    ),
    "parse_amount": (
        "string",
        numbers.parse_amount,
        [("-3,50", Decimal("-3.50")), ("3.50", None), ("3,5", None), ("3,50\n", None)],
    ),
    "parse_date": (
        "string",
        lambda v: dates.parse_date(v, "dd.MM.yyyy"),
        [
            ("31.12.2024", date(2024, 12, 31)),
            ("2024-12-31", None),
            ("31.04.1990", None),
            ("", None),
        ],
    ),
    "parse_time": (
        "string",
        lambda v: dates.parse_time(v, "yyyy-MM-dd HH:mm:ss"),
        [
            ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
            ("2024-02-29 24:00:00", None),
            ("2024-02-29 23:59:60", None),
        ],
    ),
    "floor_time": (
        "timestamp_ntz",
        lambda v: dates.floor_time(v, timedelta(minutes=15)),
        [
            (BEFORE_1970, datetime(1969, 12, 31, 23, 45)),
            (datetime(9999, 1, 1), datetime(9999, 1, 1)),
        ],
    ),
    "ceil_time": (
        "timestamp_ntz",
        lambda v: dates.ceil_time(v, dates.HOUR),
        [
            (BEFORE_1970, datetime(1970, 1, 1)),
            (datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 5)),
        ],
    ),
    "floor_week": (
        "timestamp_ntz",
        lambda v: dates.floor_time(v, "week"),
        [
            (BEFORE_1970, datetime(1969, 12, 29)),
            (datetime(2024, 3, 10, 23), datetime(2024, 3, 4)),
        ],
    ),
    "ceil_quarter": (
        "timestamp_ntz",
        lambda v: dates.ceil_time(v, "quarter"),
        [
            (BEFORE_1970, datetime(1970, 1, 1)),
            (datetime(2024, 4, 1, 0, 1), datetime(2024, 7, 1)),
        ],
    ),
    "title_case": (
        "string",
        text.title_case,
        [("o'NEIL-smith", "O'Neil-Smith"), ("ёЖ 2х", "Ёж 2Х"), ("", ""), (None, None)],
    ),
    "strip": ("string", text.strip, [("\u00a0 a  b\t\r\n", "a  b"), (" \n", "")]),
    "zero_fill": (
        "string",
        lambda v: text.zero_fill(v, 3),
        [("7", "007"), ("1234", "1234")],
    ),
    "word_at": (
        "string",
        lambda v: text.word_at(v, 2),
        [(" a\tb\n c d", "c"), ("abc de", None)],
    ),
    "list_mean": (
        "array<int>",
        lists.list_mean,
        [([1, None, 2], 1.5), ([None], None), (None, None)],
    ),
    "cut": (
        "double",
        lambda v: categories.cut(v, [0, 2, 10]),
        [(0.0, None), (2.0, 1), (2.5, 2), (10.0, 2), (11.0, None), (NAN, None)],
    ),
    "cut_left": (
        "double",
        lambda v: categories.cut(v, [0, 2, 10], ["low", "high"], right=False),
        [(0.0, "low"), (2.0, "high"), (10.0, None)],
    ),
    "bin_index": (
        "double",
        lambda v: categories.EvenBins.spanning(0, 10, 5).index(v),
        [(0.0, 0), (2.0, 1), (2.5, 1), (10.0, 4), (None, None)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_single_column_function_returns_expected_values(spark, name):
    data_type, function, pairs = CASES[name]
    inputs, expected = zip(*pairs)
    assert evaluate_expression(spark, f"v {data_type}", inputs, function("v")) == list(
        expected
    )


def test_floor_division_matches_python(spark):
    pairs = [(-7, 3), (7, -3), (-7, -3), (6, -3), (2**60 + 1, 7)]
    df = table(spark, "a bigint, b bigint", [*pairs, (1, 0)])
    actual = df.select(numbers.floor_divide("a", "b"), numbers.floor_mod("a", "b"))
    assert_rows_equal(actual, [*(divmod(a, b) for a, b in pairs), (None, None)])


def test_cut_rejects_invalid_edges_and_labels(spark):
    with pytest.raises(ValueError, match="rising"):
        categories.cut("v", [1, 1])
    with pytest.raises(ValueError, match="2 labels"):
        categories.cut("v", [1, 2, 3], ["only"])


def test_moments_match_pandas(spark):
    values = pd.Series([1.0, 2.0, 2.0, 9.5, -4.0, 30.0])
    names = ["var", "std", "sem", "skew", "kurt"]
    df = table(spark, "v double", [*values, None])
    actual = df.agg(*(statistics.AGGREGATES_BY_NAME[name]("v") for name in names))
    assert_rows_equal(actual, [tuple(float(values.agg(name)) for name in names)])


def test_constant_column_has_exactly_zero_std_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select("id", lit(0.1).alias("v"))
    aggregates = [
        statistics.std("v"),
        statistics.skewness("v"),
        statistics.correlation("id", "v"),
    ]
    assert tuple(df.agg(*aggregates).first()) == (0.0, None, None)
