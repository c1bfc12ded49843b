"""Column and argument helpers shared by all layers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, struct
from pyspark.sql.types import DataType, TimestampNTZType

ColumnOrName = Column | str
Names = str | Sequence[str]
T = TypeVar("T")


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_names(names: Names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*alias_columns(fields))


def double_array(values: Iterable[float]) -> Column:
    """Build a constant `array<double>` column."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Convert a value collected from a column of `data_type` to a literal of that type.

    A plain literal would interpret a `timestamp_ntz` value as an instant in the system time zone.
    """
    is_timestamp_ntz = isinstance(data_type, TimestampNTZType) and value is not None
    return lit(value.isoformat() if is_timestamp_ntz else value).cast(data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def not_null(*names: str) -> Column:
    return all_of(col(name).isNotNull() for name in names)


def resolve_option(options: Mapping[str, T], choice: str, arg_name: str) -> T:
    """Look up an option by name, or raise a ValueError that lists the valid choices."""
    if choice not in options:
        raise ValueError(
            f"{arg_name} must be one of {', '.join(options)}; got {choice!r}"
        )
    return options[choice]
