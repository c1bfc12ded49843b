"""Row-level transforms of numbers, dates, text and arrays. Ride queries return one row per ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    date_format,
    datediff,
    dayofmonth,
    greatest,
    hour,
    length,
    lit,
    ln,
    lower,
    map_keys,
    map_values,
    month,
    quarter,
    regexp_count,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    weekday,
    weekofyear,
    when,
    year,
)

from tallyframe.columns import alias_columns
from tallyframe.functions import categories, dates, lists, numbers, text
from tallyframe.functions.missing import is_finite
from tallyframe.operators.binning import fit_bins
from tallyframe.operators.ranking import factorize
from tallyframe.operators.selection import (
    between,
    coerce,
    count_coercion_failures,
    derive,
    filter_rows,
    map_with_lookup,
    rename,
)
from tallyframe.queries.inputs import VEHICLE_KINDS, read_unique_rides
from tallyframe.sources.tables import read_table

# Maps known payment method spellings to their canonical values.
PAY_METHODS = {
    "card": "card",
    "Card": "card",
    "CARD": "card",
    "карта": "card",
    "cash": "cash",
    "наличные": "cash",
    "wallet": "prepaid",
    "pass": "prepaid",
    "n/a": None,
}


def filter_and_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, non-invoiced scooter and e-bike rides with their speed and amount paid."""
    speed = try_divide(F.col("distance_km") * 3600, "duration_s")
    return (
        read_table(spark, data_dir, "rides")
        .transform(
            filter_rows,
            F.col("vehicle_kind").isin("scooter", "ebike"),
            between("duration_s", 60, 7200, inclusive="left"),
            is_finite("distance_km") & (F.col("distance_km") > 0),
            "pay_method IS DISTINCT FROM 'invoice'",
        )
        .transform(rename, {"vehicle_kind": "kind"})
        .transform(
            derive,
            minutes=F.col("duration_s") / 60,
            speed_kmh=when(speed <= 60, speed),
            paid=greatest("fare", lit(0)).cast("decimal(10,2)"),
            round_trip=(F.col("station_id") == F.col("end_station_id")).eqNullSafe(
                True
            ),
        )
        .select("ride_id", "kind", "minutes", "speed_kmh", "paid", "round_trip")
        .distinct()
    )


FILTER_AND_DERIVE_SQL = """
SELECT DISTINCT ride_id, vehicle_kind AS kind, duration_s / 60 AS minutes,
       CASE WHEN distance_km * 3600 / duration_s <= 60 THEN distance_km * 3600 / duration_s END
           AS speed_kmh,
       CASE WHEN fare > 0 THEN fare ELSE 0 END AS paid,
       coalesce(station_id = end_station_id, false) AS round_trip
FROM rides
WHERE vehicle_kind IN ('scooter', 'ebike') AND duration_s >= 60 AND duration_s < 7200
  AND isfinite(distance_km) AND distance_km > 0 AND pay_method IS DISTINCT FROM 'invoice'
"""


def coerce_text_columns(
    spark: SparkSession,
    data_dir: str,
    observation: Observation | str = "failed_conversions",
) -> DataFrame:
    """Parse riders' free-text heights and birth dates into numbers and dates.

    Parse failures are counted per column in the same scan and reported to `observation`, which is
    either an `Observation` or a Spark metric name.
    """
    riders = (
        read_table(spark, data_dir, "riders")
        .transform(coerce, "height_text", numbers.parse_number, "height")
        .transform(
            coerce,
            "birth_text",
            lambda col: dates.parse_date(col, "dd.MM.yyyy"),
            "birth",
        )
        .observe(observation, *count_coercion_failures("height", "birth"))
    )
    birth_date = F.col("birth").alias("birth_date")
    return riders.select(
        "rider_id", "height", "height_state", birth_date, "birth_state"
    )


COERCE_TEXT_COLUMNS_SQL = r"""
WITH trimmed AS (
    SELECT rider_id, trim(height_text, ' ') AS h, trim(birth_text, ' ') AS b FROM riders
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(h, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(h AS DOUBLE)) THEN try_cast(h AS DOUBLE) END AS height,
           CASE WHEN regexp_full_match(b, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND b NOT LIKE '%0000'
                THEN try_strptime(b, '%d.%m.%Y')::DATE END AS birth_date
    FROM trimmed
)
SELECT rider_id, height,
       CASE WHEN height IS NOT NULL THEN 'ok' WHEN h <> '' THEN 'bad' ELSE 'blank' END
           AS height_state,
       birth_date,
       CASE WHEN birth_date IS NOT NULL THEN 'ok' WHEN b <> '' THEN 'bad' ELSE 'blank' END
           AS birth_state
FROM parsed
"""


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode payment methods with `PAY_METHODS` and look up each end station's district."""
    rides = read_unique_rides(spark, data_dir, "pay_method", "end_station_id")
    districts = read_table(spark, data_dir, "stations", "station_id", "district")
    return map_with_lookup(
        rides, "end_station_id", districts, "end_district", "unlisted"
    ).select(
        "ride_id",
        categories.replace_values("pay_method", PAY_METHODS).alias("replaced"),
        categories.map_values("pay_method", PAY_METHODS, default="other").alias(
            "mapped"
        ),
        "end_district",
    )


RECODE_VALUES_SQL = """
WITH dictionary(spelling, meaning) AS (VALUES
    ('card', 'card'), ('Card', 'card'), ('CARD', 'card'), ('карта', 'card'), ('cash', 'cash'),
    ('наличные', 'cash'), ('wallet', 'prepaid'), ('pass', 'prepaid'), ('n/a', NULL))
SELECT DISTINCT ride_id,
       CASE WHEN spelling IS NULL THEN pay_method ELSE meaning END AS replaced,
       CASE WHEN spelling IS NULL AND pay_method IS NOT NULL THEN 'other' ELSE meaning END
           AS mapped,
       CASE WHEN s.station_id IS NULL AND end_station_id IS NOT NULL THEN 'unlisted'
            ELSE district END AS end_district
FROM rides LEFT JOIN dictionary ON pay_method = spelling
           LEFT JOIN stations s ON end_station_id = s.station_id
"""


def clip_round_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply clipping, half-even rounding and safe division to speeds, fares and durations."""
    cents = (F.col("fare") * 100).cast("long")
    seconds = F.col("duration_s").cast("long")
    derived_cols = {
        "speed_clipped": numbers.clip("top_speed", 5.0, 30.0),
        "speed_whole": numbers.round_half_even("top_speed"),
        "fare_abs": F.abs("fare"),
        "fare_tenths": numbers.round_half_even("fare", 1),
        "ratio": numbers.ratio(cents, seconds),
        "quotient": numbers.floor_divide(cents, seconds),
        "remainder": numbers.floor_mod(cents, seconds),
        "log_duration": ln(seconds),
        "root_duration": numbers.root(seconds),
    }
    rides = read_unique_rides(spark, data_dir, "top_speed", "fare", "duration_s")
    return rides.select("ride_id", *alias_columns(derived_cols))


CLIP_ROUND_DIVIDE_SQL = """
SELECT ride_id,
       CASE WHEN NOT isnan(top_speed) THEN least(greatest(top_speed, 5), 30) END AS speed_clipped,
       CASE WHEN isfinite(top_speed) THEN round_even(top_speed, 0) END AS speed_whole,
       abs(fare) AS fare_abs, (round_even(a / 10, 0) / 10)::DECIMAL(10, 1) AS fare_tenths,
       a / b AS ratio, floor(a / b)::BIGINT AS quotient, a - b * floor(a / b)::BIGINT AS remainder,
       CASE WHEN duration_s > 0 THEN ln(duration_s) END AS log_duration,
       CASE WHEN duration_s >= 0 THEN sqrt(duration_s) END AS root_duration
FROM (SELECT DISTINCT *, (fare * 100)::BIGINT AS a, nullif(duration_s, 0) AS b FROM rides)
"""


def indicator_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the common vehicle kinds, with an extra indicator column for nulls."""
    indicator_cols = categories.indicators(
        "vehicle_kind", [*VEHICLE_KINDS, None], prefix="kind"
    )
    return read_unique_rides(spark, data_dir, "vehicle_kind").select(
        "ride_id", *indicator_cols
    )


INDICATOR_COLUMNS_SQL = """
SELECT DISTINCT ride_id,
       if(vehicle_kind = 'bike', 1, 0) AS kind_bike, if(vehicle_kind = 'cargo', 1, 0) AS kind_cargo,
       if(vehicle_kind = 'ebike', 1, 0) AS kind_ebike,
       if(vehicle_kind = 'scooter', 1, 0) AS kind_scooter,
       if(vehicle_kind IS NULL, 1, 0) AS kind_missing
FROM rides
"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each ride's promo code in code point order, using -1 for nulls."""
    return factorize(
        read_unique_rides(spark, data_dir, "promo_code"), "promo_code", "code"
    )


CATEGORY_CODES_SQL = """
SELECT DISTINCT ride_id, promo_code,
       if(promo_code IS NULL, -1, dense_rank() OVER (ORDER BY promo_code NULLS LAST) - 1) AS code
FROM rides
"""


def bin_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ride durations into labeled bands, 100 equal-width bins and quartiles."""
    edges = [0, 300, 900, 1800, 3600]
    labels = ["short", "medium", "long", "very_long"]
    rides = read_unique_rides(spark, data_dir, "duration_s")
    bins = fit_bins(rides, "duration_s", parts=4)
    return rides.select(
        "ride_id",
        categories.cut("duration_s", edges, labels).alias("band"),
        categories.cut("duration_s", edges, labels, right=False).alias("band_left"),
        bins.by_width(100).alias("width_bin"),
        bins.by_frequency().alias("quartile"),
    )


BIN_VALUES_SQL = """
SELECT ride_id,
       CASE WHEN x <= 0 THEN NULL WHEN x <= 300 THEN 'short' WHEN x <= 900 THEN 'medium'
            WHEN x <= 1800 THEN 'long' WHEN x <= 3600 THEN 'very_long' END AS band,
       CASE WHEN x < 0 THEN NULL WHEN x < 300 THEN 'short' WHEN x < 900 THEN 'medium'
            WHEN x < 1800 THEN 'long' WHEN x < 3600 THEN 'very_long' END AS band_left,
       CASE WHEN x = lo THEN 1 ELSE (100 * (x - lo) + hi - lo - 1) // (hi - lo) END AS width_bin,
       1 + (q[1] < x)::INTEGER + (q[2] < x)::INTEGER + (q[3] < x)::INTEGER AS quartile
FROM (SELECT *, min(x) OVER () AS lo, max(x) OVER () AS hi,
             quantile_cont(x, [0.25, 0.5, 0.75]) OVER () AS q
      FROM (SELECT DISTINCT ride_id, duration_s::BIGINT AS x FROM rides))
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, labels, rounded timestamps and load lag from each ride's start time."""
    started_at = F.col("started_at")
    start_date = dates.date_of("started_at")
    date_cols = {
        "start_year": year(start_date),
        "start_quarter": quarter(start_date),
        "month_no": month(start_date),
        "day_no": dayofmonth(start_date),
        "start_hour": hour(started_at),
        "weekday_no": weekday(start_date),
        "iso_week": weekofyear(start_date),
        "days_in_month": dates.days_in_month(start_date),
        "day_name": dates.day_name(start_date),
        "month_name": dates.month_name(start_date),
        "date_label": date_format(start_date, "dd.MM.yyyy"),
        "hour_floor": dates.floor_time(started_at, dates.HOUR),
        "hour_ceil": dates.ceil_time(started_at, dates.HOUR),
        "week_start": dates.week_start(start_date),
        "next_month": add_months(start_date, 1),
        "load_lag_s": dates.seconds_between(started_at, "loaded_at"),
        "load_lag_days": datediff(dates.date_of("loaded_at"), start_date),
    }
    rides = read_unique_rides(spark, data_dir, "started_at", "loaded_at")
    return rides.select("ride_id", *alias_columns(date_cols))


DATE_PARTS_SQL = """
SELECT ride_id, year(t) AS start_year, quarter(t) AS start_quarter, month(t) AS month_no,
       day(t) AS day_no, hour(t) AS start_hour, isodow(t) - 1 AS weekday_no, week(t) AS iso_week,
       day(last_day(t)) AS days_in_month, dayname(t) AS day_name, monthname(t) AS month_name,
       strftime(t, '%d.%m.%Y') AS date_label, date_trunc('hour', t) AS hour_floor,
       CASE WHEN hour_floor = t THEN t ELSE hour_floor + INTERVAL 1 HOUR END AS hour_ceil,
       date_trunc('week', t)::DATE AS week_start, (t + INTERVAL 1 MONTH)::DATE AS next_month,
       date_sub('second', t, loaded_at) AS load_lag_s, loaded_at::DATE - t::DATE AS load_lag_days
FROM (SELECT DISTINCT ride_id, started_at AS t, loaded_at FROM rides)
"""


def tidy_contact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize riders' names, emails, phone and pass numbers. Empty strings become null."""
    riders = read_table(spark, data_dir, "riders")
    normalized_cols = {
        "tidy_name": text.title_case(
            text.empty_to_null(text.normalize_whitespace("full_name"))
        ),
        "tidy_email": text.empty_to_null(lower(text.strip("email"))),
        "mail_host": text.extract("tidy_email", r"\A[^@]++@([^@]++)\z"),
        "phone_digits": text.empty_to_null(text.digits_only("phone")),
        "pass_padded": text.zero_fill(
            text.empty_to_null(text.digits_only("pass_no")), 12
        ),
        "label": text.concat_non_empty(", ", "tidy_name", upper("home_city")),
    }
    return derive(riders, **normalized_cols).select("rider_id", *normalized_cols)


TIDY_CONTACT_TEXT_SQL = r"""
WITH cleaned AS (
    SELECT *, trim(regexp_replace(full_name, '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS squeezed,
           nullif(regexp_replace(pass_no, '[^0-9]', '', 'g'), '') AS pass_digits
    FROM riders
), named AS (
    SELECT *, nullif(array_to_string(list_transform(
               string_split(squeezed, ''),
               lambda c, i: CASE WHEN NOT regexp_matches(c, '\pL') THEN c
                                 WHEN i > 1 AND regexp_matches(squeezed[i - 1], '\pL') THEN lower(c)
                                 ELSE upper(c) END), ''), '') AS tidy_name,
           nullif(lower(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(160))), '')
               AS tidy_email
    FROM cleaned
)
SELECT rider_id, tidy_name, tidy_email,
       nullif(regexp_extract(tidy_email, '^[^@]+@([^@]+)$', 1), '') AS mail_host,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       repeat('0', 12 - length(pass_digits)) || pass_digits AS pass_padded,
       nullif(concat_ws(', ', tidy_name, nullif(upper(home_city), '')), '') AS label
FROM named
"""


def text_search_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract length, word, keyword, position and regex features from each full review body."""
    body = F.col("body")
    features = {
        "n_chars": length(body),
        "preview": substring(body, 1, 20),
        "n_words": text.word_count(body),
        "second_word": text.word_at(body, 1),
        "mentions_brake": text.contains_any(body, "brake", "тормоз"),
        "is_reply": body.startswith("Re:"),
        "is_question": body.endswith("?"),
        "comma_at": text.find(body, ","),
        "n_numbers": regexp_count(body, lit("[0-9]+")),
        "case_no": text.extract(body, "#([0-9]+)"),
    }
    return read_table(spark, data_dir, "reviews").select(
        "review_id", *alias_columns(features)
    )


TEXT_SEARCH_FEATURES_SQL = r"""
SELECT review_id, length(body) AS n_chars, left(body, 20) AS preview, len(words) AS n_words,
       words[2] AS second_word, regexp_matches(lower(body), 'brake|тормоз') AS mentions_brake,
       starts_with(body, 'Re:') AS is_reply, ends_with(body, '?') AS is_question,
       instr(body, ',') - 1 AS comma_at, len(regexp_extract_all(body, '[0-9]+')) AS n_numbers,
       nullif(regexp_extract(body, '#([0-9]+)', 1), '') AS case_no
FROM (SELECT *, regexp_extract_all(body, '[^ \t\r\n]+') AS words FROM reviews)
"""


def list_and_entry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sizes, membership flags and lookups from each review's topics and aspect scores."""
    reviews = read_table(spark, data_dir, "reviews")
    reviews = reviews.withColumn(
        "stars", lists.entries_to_map("scores", "aspect", "score")
    )
    derived_cols = {
        "n_topics": array_size("topics"),
        "has_price": array_contains(array_compact("topics"), "price"),
        "last_topic": try_element_at("topics", lit(-1)),
        "topic_set": lists.sorted_set(transform("topics", lambda topic: lower(topic))),
        "n_aspects": coalesce(array_size(map_keys("stars")), lit(0)),
        "comfort": try_element_at("stars", lit("comfort")),
        "mean_score": lists.list_mean(map_values("stars")),
    }
    return reviews.select("review_id", *alias_columns(derived_cols))


LIST_AND_ENTRY_FIELDS_SQL = """
WITH entries AS (
    SELECT review_id, unnest(scores) AS entry, generate_subscripts(scores, 1) AS place FROM reviews
), latest AS (
    SELECT review_id, entry.aspect AS aspect, entry.score AS score FROM entries
    WHERE entry.aspect IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY review_id, entry.aspect)
), stars AS (
    SELECT review_id, count(*) AS n_aspects, max(score) FILTER (aspect = 'comfort') AS comfort,
           avg(score) AS mean_score
    FROM latest GROUP BY ALL
)
SELECT review_id, len(topics) AS n_topics, list_contains(topics, 'price') AS has_price,
       topics[-1] AS last_topic,
       list_sort(list_distinct(list_transform(topics, lambda t: lower(t)))) AS topic_set,
       coalesce(n_aspects, 0) AS n_aspects, comfort, mean_score
FROM reviews LEFT JOIN stars USING (review_id)
"""
