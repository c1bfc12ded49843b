"""Strict parsing of delimited text, with a rejection reason for each invalid line.

Spark's CSV reader tolerates stray quotes and accepts several number formats, so malformed lines
can go undetected. This parser rejects any line that does not match the declared layout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    format_string,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyframe.columns import ColumnOrName, as_column, record
from tallyframe.functions.dates import parse_time
from tallyframe.functions.text import empty_to_null
from tallyframe.plans import folds
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.numbering import number_stored_rows
from tallyframe.plans.ordered import order_groups
from tallyframe.plans.staging import with_column_evaluated_once, stage


@dataclass(frozen=True)
class Field:
    """A field definition. `parse` converts the raw string to a value, or null if it is invalid."""

    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False


@dataclass(frozen=True)
class DelimitedLayout:
    """The fields and single-character separator of a delimited line.

    Double-quoted fields may contain separators and quotes escaped by doubling.
    Whitespace is preserved, backslashes are literal, and empty fields are null. With
    `keeps_empty_text`, a quoted empty field is read as an empty string instead.
    """

    fields: Sequence[Field]
    separator: str = ","
    keeps_empty_text: bool = False

    @classmethod
    def of(
        cls,
        schema: StructType | str,
        separator: str = ",",
        time_format: str | None = None,
        keeps_empty_text: bool = False,
    ) -> DelimitedLayout:
        """Build a layout from a schema, with every field optional and cast to its declared type.

        `time_format` applies to all dates and timestamps (see `dates.parse_time`); ISO by default.
        """

        def make_parser(data_type: DataType) -> Callable[[Column], Column]:
            if time_format and isinstance(
                data_type, (DateType, TimestampNTZType, TimestampType)
            ):
                return lambda text: parse_time(text, time_format).cast(data_type)
            return lambda text: text.try_cast(data_type)

        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = [Field(field.name, make_parser(field.dataType)) for field in schema]
        return cls(fields, separator, keeps_empty_text)

    @property
    def header(self) -> str:
        return self.separator.join(field.name for field in self.fields)

    def holds_data(self, line: ColumnOrName) -> Column:
        """Return false for empty lines and lines that exactly match `header`."""
        return ~as_column(line).isin("", self.header)


def read_csv(
    spark: SparkSession, path: str, layout: DelimitedLayout, header: bool = True
) -> DataFrame:
    """Read all records in a directory of CSV files, adding the same columns as `parse_delimited`.

    Each record includes its `file_name`, starting `line_no` and `raw_record`. LF and CRLF are
    supported, both as line endings and inside quoted fields. With `header`, columns are matched by
    name against each file's first record: undeclared columns are ignored and missing ones are
    null. Otherwise, columns are matched by position.
    """
    records = _split_cells(stage(_read_records(spark, path)), "raw_record", layout)
    if header:
        names = transform("_cells", lambda cell: _unquote(cell)).alias("_names")
        headers = stage(records.filter("_record = 1").select("_file", names))
        data_rows = lookup_join(records.filter("_record > 1"), headers, "_file")
        positions = {
            field.name: array_position("_names", field.name) - 1
            for field in layout.fields
        }
        parsed = _parse_fields(data_rows, layout, positions, array_size("_names"))
    else:
        parsed = _parse_fields_by_position(records, layout)
    return parsed.drop("_file", "_record", "_names")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files in a directory as `line_id`, `file_name` and `raw_line`.

    `line_id` is ordered by file path, then by position within the file.
    """
    lines = _with_line_positions(spark.read.text(path))
    numbered = number_stored_rows(lines, ["_file", "_block"], "_index", "line_id")
    return numbered.select("line_id", "file_name", "raw_line")


def parse_delimited(df: DataFrame, column: str, layout: DelimitedLayout) -> DataFrame:
    """Add `accepted`, `reason` and one typed column per field. Rejected lines have null fields."""
    return _parse_fields_by_position(_split_cells(df, column, layout), layout)


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add file and position columns to each line.

    Large files are read in parallel splits. Staging keeps the positions stable across retries.
    """
    indexed_lines = lines.select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_index"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("raw_line"),
    )
    return stage(indexed_lines)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Assemble lines into CSV records.

    A non-blank line starts a new record if an even number of quotes precede it in its file.
    """
    line = col("raw_line")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    outside_quotes = (col("_quotes") - quote_count) % 2 == 0
    is_blank = line.isin("", "\r")
    lines = (
        order_groups(
            _with_line_positions(spark.read.text(path, lineSep="\n")),
            ["_block", "_index"],
            "_file",
        )
        .scan(running={"_quotes": folds.total(quote_count), "line_no": folds.size()})
        .scan(
            running={"_record": folds.total((outside_quotes & ~is_blank).cast("int"))}
        )
    )
    record_lines = sort_array(collect_list(struct("line_no", line)))["raw_line"]
    text = regexp_replace(array_join(record_lines, "\n"), r"\r\z", "")
    records = lines.frame.filter(~(outside_quotes & is_blank)).groupBy(
        "_file", "_record", "file_name"
    )
    return records.agg(F.min("line_no").alias("line_no"), text.alias("raw_record"))


def _split_cells(df: DataFrame, column: str, layout: DelimitedLayout) -> DataFrame:
    """Split `column` into the array column `_cells`, which is null if the quoting is malformed."""
    separator = rf"\x{{{ord(layout.separator):x}}}"
    cell_pattern = rf'"(?:[^"]++|"")*+"|[^"{separator}]*+'
    terminated_line = concat(col(column), lit(layout.separator))
    has_valid_quotes = terminated_line.rlike(
        rf"\A(?:(?:{cell_pattern}){separator})*+\z"
    )
    cells = regexp_extract_all(
        terminated_line, lit(rf"\G({cell_pattern}){separator}"), 1
    )
    return with_column_evaluated_once(df, "_cells", when(has_valid_quotes, cells))


def _parse_fields_by_position(df: DataFrame, layout: DelimitedLayout) -> DataFrame:
    positions = {field.name: lit(pos) for pos, field in enumerate(layout.fields)}
    return _parse_fields(df, layout, positions, lit(len(positions)))


def _parse_fields(
    df: DataFrame,
    layout: DelimitedLayout,
    positions: Mapping[str, Column],
    n_expected: Column,
) -> DataFrame:
    raw_values = {
        name: _unquote(get("_cells", pos.cast("int")))
        for name, pos in positions.items()
    }
    if not layout.keeps_empty_text:
        raw_values = {name: empty_to_null(text) for name, text in raw_values.items()}
    df = with_column_evaluated_once(df, "_texts", record(**raw_values))

    n_cells = array_size("_cells")
    reason = when(n_cells.isNull(), "stray or unclosed quote").when(
        n_cells != n_expected,
        format_string("expected %d fields, found %d", n_expected, n_cells),
    )
    values = {}
    for field in layout.fields:
        text = col("_texts")[field.name]
        values[field.name] = field.parse(text) if field.parse else text
        if field.required:
            reason = reason.when(text.isNull(), f"{field.name} is empty")
        if field.parse:
            is_invalid = (text != "") & col("_values")[field.name].isNull()
            reason = reason.when(is_invalid, f"{field.name} is not valid")

    df = with_column_evaluated_once(df, "_values", record(**values)).withColumn(
        "reason", reason
    )
    accepted = col("reason").isNull()
    fields = {name: when(accepted, col("_values")[name]) for name in positions}
    return df.withColumns({"accepted": accepted, **fields}).drop(
        "_cells", "_texts", "_values"
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).when(cell != "", cell)
