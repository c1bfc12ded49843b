"""Numeric functions. Missing input and division by zero return null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    isnan,
    lit,
    nullif,
    sqrt,
    translate,
    try_divide,
    try_mod,
    when,
)

from tallyframe.columns import ColumnOrName, as_column
from tallyframe.functions.missing import finite

_PLAIN_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def clip(number: ColumnOrName, low: float, high: float) -> Column:
    """Clip a number to a range. Infinities are clipped too; NaN becomes null."""
    number = as_column(number)
    return (
        when(number < low, low)
        .when(number <= high, number)
        .when(number.isNotNull() & ~isnan(number), high)
    )


def round_half_even(number: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even (banker's rounding); non-finite input returns null."""
    return bround(finite(number), digits)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, which also avoids Spark's fixed result scale for decimals."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def floor_mod(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the remainder with the sign of the divisor: -7 mod 3 is 2; 7 mod -3 is -2."""
    divisor = as_column(divisor)
    mod = try_mod(dividend, divisor)
    return when((mod != 0) & ((mod < 0) != (divisor < 0)), mod + divisor).otherwise(mod)


def floor_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient of integers or decimals, rounded down: -7 // 3 is -3."""
    multiple = as_column(dividend) - floor_mod(dividend, divisor)
    return call_function("div", multiple, nullif(divisor, lit(0)))


def root(number: ColumnOrName) -> Column:
    """Return the square root, or null for a negative number."""
    return when(as_column(number) >= 0, sqrt(number))


def parse_number(text: ColumnOrName) -> Column:
    """Parse optionally signed decimal or scientific notation as a finite double, or return null."""
    text = as_column(text)
    return finite(when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")))


def parse_count(text: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse a string of at most `max_digits` ASCII digits as an int, or return null."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("int"))


def parse_amount(
    text: ColumnOrName, precision: int = 10, scale: int = 2, mark: str = ","
) -> Column:
    """Parse a decimal with exactly `scale` digits after the separator `mark`, or return null."""
    text = as_column(text)
    pattern = rf"\A-?[0-9]{{1,{precision - scale}}}\Q{mark}\E[0-9]{{{scale}}}\z"
    amount = translate(text, mark, ".").try_cast(f"decimal({precision},{scale})")
    return when(text.rlike(pattern), amount)
