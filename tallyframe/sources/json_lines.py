"""Strict parsing of nested JSON Lines, with a rejection reason for each invalid record.

`from_json` is permissive: it coerces 42 into a string field and ignores trailing text. To detect
the original types without leaving the JVM, every JSON string is first given a one-character
prefix. The record is then parsed level by level with all fields as strings, and the first
character of each value distinguishes strings from objects, arrays, numbers and booleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyframe.columns import record
from tallyframe.plans.staging import with_column_evaluated_once

_STRING_PREFIX = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Spark skips fields with syntax errors and keeps parsing; only this column reveals the error.
_CORRUPT_RECORD_COLUMN = "damage"
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Sentinel key. It lacks the string prefix, so it cannot collide with an input key.
_END = "end"


def parse_json_lines(
    df: DataFrame, column: str, schema: StructType | str, output_col: str = "record"
) -> DataFrame:
    """Add `accepted`, `reason` and the struct `output_col`, which is null for rejected records.

    A record is accepted only if it is a single well-formed JSON object whose declared fields are
    missing, null or of their declared type. Undeclared fields are ignored, and duplicate keys use
    the last value. The schema may contain structs, scalars (strings, booleans and numbers) and
    arrays of scalars.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    prefixed = regexp_replace(column, _JSON_STRING, f'"{_STRING_PREFIX}$1')
    # Wrap the record in an array ending with a sentinel to detect trailing text and extra records.
    wrapped = concat(lit('{"items":['), prefixed, lit(f',{{"{_END}":0}}]}}'))
    items_type = ArrayType(_members_as_text(schema).add(_END, StringType()))
    envelope = (
        StructType().add("items", items_type).add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parser = _JsonSchemaParser(df)
    parsed = parser.hold(from_json(wrapped, envelope, _STANDARD_JSON))
    members = get(parsed["items"], 0)
    sentinel = get(parsed["items"], 1)
    is_object = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & members.isNotNull()
        & sentinel[_END].isNotNull()
    )
    value = parser.read_members(members, schema, prefix="")

    reason = when(col(column).isNull(), "no record")
    reason = reason.when(
        ~coalesce(is_object, lit(False)), "not one well-formed JSON object"
    )
    for is_invalid, message in parser.checks:
        reason = reason.when(is_invalid, message)
    accepted = col("reason").isNull()
    return parser.frame.withColumn("reason", reason).select(
        *df.columns,
        accepted.alias("accepted"),
        "reason",
        when(accepted, value).alias(output_col),
    )


class _JsonSchemaParser:
    """Traverses a schema, adding a parsed column per object or array and a type check per field."""

    def __init__(self, df: DataFrame):
        self.frame = df
        self.checks: list[tuple[Column, str]] = []

    def hold(self, parsed: Column) -> Column:
        name = f"_json_{len(self.frame.columns)}"
        self.frame = with_column_evaluated_once(self.frame, name, parsed)
        return col(name)

    def read_members(self, members: Column, schema: StructType, prefix: str) -> Column:
        values = {}
        for field in schema:
            text = members[_STRING_PREFIX + field.name]
            values[field.name] = self.read(text, field.dataType, prefix + field.name)
        return record(**values)

    def read(self, text: Column, data_type: DataType, path: str) -> Column:
        if isinstance(data_type, StructType):
            self.checks.append((~text.startswith("{"), f"{path} is not an object"))
            parsed = from_json(
                when(text.startswith("{"), text), _members_as_text(data_type)
            )
            return when(
                text.isNotNull(),
                self.read_members(self.hold(parsed), data_type, f"{path}."),
            )
        if isinstance(data_type, ArrayType):
            items = self.hold(
                from_json(when(text.startswith("["), text), "array<string>")
            )
            has_invalid_item = exists(
                items, lambda item: _is_type_mismatch(item, data_type.elementType)
            )
            is_invalid = ~text.startswith("[") | has_invalid_item
            value = transform(
                items, lambda item: _parse_scalar(item, data_type.elementType)
            )
        else:
            is_invalid = _is_type_mismatch(text, data_type)
            value = _parse_scalar(text, data_type)
        self.checks.append((is_invalid, f"{path} is not {data_type.simpleString()}"))
        return value


def _members_as_text(schema: StructType) -> StructType:
    return StructType(
        [StructField(_STRING_PREFIX + field.name, StringType()) for field in schema]
    )


def _is_type_mismatch(text: Column, data_type: DataType) -> Column:
    return text.isNotNull() & _parse_scalar(text, data_type).isNull()


def _parse_scalar(text: Column, data_type: DataType) -> Column:
    """Parse a scalar value, returning null if it is null or does not match `data_type`."""
    if isinstance(data_type, StringType):
        return when(text.startswith(_STRING_PREFIX), substr(text, lit(2)))
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    if isinstance(data_type, IntegralType):
        return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return text.try_cast(data_type)
    raise TypeError(
        f"JSON members of type {data_type.simpleString()} are not supported"
    )
