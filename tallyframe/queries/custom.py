"""Example queries that show how to write and apply user-defined Python functions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from tallyframe.columns import not_null
from tallyframe.functions.missing import is_finite
from tallyframe.operators.custom_groups import ContextSummary, apply_to_groups
from tallyframe.operators.custom_values import Values, aggregate_with, apply_to_column
from tallyframe.operators.windows import number_rows
from tallyframe.plans.ordered import order_groups
from tallyframe.queries.inputs import READING_ORDER
from tallyframe.sources.tables import read_table

PASS_DIGITS = 12
# Deadband threshold in degrees. Smaller temperature changes are not worth plotting.
MIN_TEMP_CHANGE = 5.0


def check_pass_numbers(numbers: pd.Series) -> pd.DataFrame:
    """Return each pass number's Luhn `checksum` and `verdict`, ignoring spaces and hyphens."""
    normalized = numbers.fillna("").str.replace("[ -]", "", regex=True)
    well_formed = normalized.str.fullmatch(f"[0-9]{{{PASS_DIGITS}}}").to_numpy(
        dtype=bool
    )
    char_codes = np.frombuffer(
        "".join(normalized[well_formed]).encode(), dtype=np.uint8
    )
    digits = char_codes.reshape(-1, PASS_DIGITS) - ord("0")
    digits[:, ::2] *= 2
    checksum = np.zeros(len(normalized), dtype="int32")
    checksum[well_formed] = (digits // 10 + digits % 10).sum(axis=1) % 10
    verdict = np.select(
        [normalized == "", ~well_formed, checksum == 0],
        ["blank", "malformed", "valid"],
        "invalid",
    )
    checksum = pd.arrays.IntegerArray(checksum, mask=~well_formed)
    return pd.DataFrame({"checksum": checksum, "verdict": verdict})


def custom_column_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digit of each rider's pass number."""
    riders = read_table(spark, data_dir, "riders", "rider_id", "pass_no")
    result_type = "checksum int, verdict string"
    validated = apply_to_column(
        riders, "pass_no", check_pass_numbers, result_type, into="check"
    )
    return validated.select("rider_id", "check.*")


CUSTOM_COLUMN_FUNCTION_SQL = """
WITH summed AS (
    SELECT rider_id, bare, CASE WHEN regexp_full_match(bare, '[0-9]{12}') THEN list_sum(
               [[0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(bare[i]) - 47] + ascii(bare[i + 1]) - 48
                FOR i IN range(1, 12, 2)]) % 10 END AS checksum
    FROM (SELECT rider_id, regexp_replace(pass_no, '[ -]', '', 'g') AS bare FROM riders)
)
SELECT rider_id, checksum,
       CASE WHEN coalesce(bare, '') = '' THEN 'blank' WHEN checksum IS NULL THEN 'malformed'
            WHEN checksum = 0 THEN 'valid' ELSE 'invalid' END AS verdict
FROM summed
"""


def thin_readings(readings: pd.DataFrame) -> pd.DataFrame:
    """Downsample readings with a deadband filter.

    Keeps the first reading and each one at least `MIN_TEMP_CHANGE` away from the last one kept.
    """
    temps = readings["temp_c"].to_numpy()
    kept_indices, last_kept_temp = [], np.inf
    for i, temp in enumerate(temps.tolist()):
        if abs(temp - last_kept_temp) >= MIN_TEMP_CHANGE:
            kept_indices.append(i)
            last_kept_temp = temp
    row_numbers = readings["place"].to_numpy()[kept_indices]
    return pd.DataFrame(
        {
            "reading_id": readings["reading_id"].to_numpy()[kept_indices],
            "vehicle_id": readings["vehicle_id"].to_numpy()[kept_indices],
            "temp_c": temps[kept_indices],
            "moved": np.diff(temps[kept_indices], prepend=np.nan),
            "skipped": np.diff(row_numbers, prepend=row_numbers[0] - 1) - 1,
        }
    )


def last_kept_reading(readings: pd.DataFrame, thinned: pd.DataFrame) -> pd.DataFrame:
    """Return the last kept reading, the only state that `thin_readings` needs to resume."""
    return readings[readings["reading_id"] == thinned["reading_id"].iloc[-1]]


def summarise_thinning(readings: pd.DataFrame) -> pd.DataFrame:
    """Return the last kept reading for each temperature (`entry`) that could be kept first."""
    temps = readings["temp_c"].to_numpy()
    start_indices, last_kept = _first_change_candidates(temps), {}
    for i in start_indices:
        visited = []
        while i not in last_kept:
            visited.append(i)
            is_significant = np.abs(temps[i:] - temps[i]) >= MIN_TEMP_CHANGE
            if not is_significant.any():
                last_kept[i] = i
            i += is_significant.argmax()
        last_kept |= dict.fromkeys(visited, last_kept[i])
    return readings.iloc[[last_kept[i] for i in start_indices]].assign(
        entry=temps[start_indices]
    )


def merge_thinning(earlier: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent slice summaries by propagating each end state of `earlier` through `later`."""
    combined = pd.concat([earlier, later], ignore_index=True)
    entries = combined["entry"].to_numpy()
    end_indices = np.arange(len(combined))
    for i, last_kept_temp in enumerate(earlier["temp_c"]):
        is_significant = (
            np.abs(entries[len(earlier) :] - last_kept_temp) >= MIN_TEMP_CHANGE
        )
        if is_significant.any():
            end_indices[i] = len(earlier) + is_significant.argmax()
    return (
        combined.iloc[end_indices]
        .assign(entry=entries)
        .iloc[_first_change_candidates(entries)]
    )


def _first_change_candidates(temps: np.ndarray) -> np.ndarray:
    """Return the indices of readings that could be the first significant change.

    Only a new running maximum or minimum qualifies, and none do once the range of the preceding
    readings exceeds `2 * MIN_TEMP_CHANGE`.
    """
    high = np.maximum.accumulate(temps)
    low = np.minimum.accumulate(temps)
    is_extreme = (temps[1:] > high[:-1]) | (temps[1:] < low[:-1])
    return np.flatnonzero(
        np.append(True, is_extreme & ((high - low)[:-1] <= 2 * MIN_TEMP_CHANGE))
    )


def context_after(summary: pd.DataFrame) -> pd.DataFrame:
    """Return the first candidate's end state, since a group's first reading is always kept."""
    return summary[:1].drop(columns="entry")


def custom_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each vehicle's temperatures, reporting each delta and the skipped row count."""
    readings = read_table(
        spark, data_dir, "telemetry", "vehicle_id", *READING_ORDER, "temp_c"
    )
    groups = order_groups(
        readings.where(is_finite("temp_c")), READING_ORDER, "vehicle_id"
    )
    schema = "reading_id bigint, vehicle_id bigint, temp_c double, moved double, skipped bigint"
    summary = ContextSummary(summarise_thinning, merge_thinning, context_after)
    numbered = number_rows(groups, "place")
    return apply_to_groups(numbered, thin_readings, schema, last_kept_reading, summary)


def trimmed_mean(values: Values) -> Column:
    """Return the mean excluding the lowest and highest 10% of values."""
    trim_count = floor(values.size / 10)
    return values.mean(trim_count, values.size - trim_count)


def median_deviation(values: Values) -> Column:
    """Return the median absolute deviation (MAD)."""
    median = values.median()
    return values.map(lambda value: F.abs(value - median)).median()


def custom_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean and MAD of ride duration per station, without deduplicating."""
    return aggregate_with(
        read_table(spark, data_dir, "rides").where(not_null("station_id")),
        "duration_s",
        "station_id",
        trimmed_mean=trimmed_mean,
        median_deviation=median_deviation,
    )


CUSTOM_GROUP_AGGREGATE_SQL = """
SELECT station_id, n, list_avg(sorted[n // 10 + 1 : n - n // 10]) AS trimmed_mean, median_deviation
FROM (SELECT station_id, count(*) AS n, list(duration_s ORDER BY duration_s) AS sorted,
             mad(duration_s::DOUBLE) AS median_deviation
      FROM rides WHERE station_id IS NOT NULL AND duration_s IS NOT NULL GROUP BY station_id)
"""
