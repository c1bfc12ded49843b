"""Functions for array and map columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    get,
    lit,
    map_from_arrays,
    reverse,
    sort_array,
    transform,
    try_divide,
)

from tallyframe.columns import ColumnOrName


def sorted_set(items: ColumnOrName) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return sort_array(array_distinct(array_compact(items)))


def list_mean(numbers: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    non_null = array_compact(numbers)
    total = aggregate(non_null, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, array_size(non_null))


def entries_to_map(entries: ColumnOrName, key: str, value: str) -> Column:
    """Convert an array of structs to a map, keeping the last entry for duplicate keys.

    Null entries and null keys, which `map_from_entries` cannot handle, are ignored.
    """
    reversed_entries = reverse(F.filter(entries, lambda entry: entry[key].isNotNull()))
    all_keys = reversed_entries.getField(key)
    distinct_keys = array_distinct(all_keys)

    def get_last_value(map_key: Column) -> Column:
        return get(reversed_entries, array_position(all_keys, map_key).cast("int") - 1)[
            value
        ]

    return map_from_arrays(distinct_keys, transform(distinct_keys, get_last_value))
