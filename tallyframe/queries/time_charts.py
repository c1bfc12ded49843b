"""Queries that prepare ride and fleet data for time series charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.charts import timelines
from tallyframe.charts.dynamics import seasonal_decompose, concurrency_curve
from tallyframe.columns import not_null
from tallyframe.functions.dates import DAY, HOUR, date_of
from tallyframe.functions.missing import finite
from tallyframe.operators.combining import union_tables
from tallyframe.operators.grids import complete_levels
from tallyframe.operators.grouping import subtotals
from tallyframe.operators.levels import level_list
from tallyframe.operators.resampling import resample
from tallyframe.operators.windows import compare_rows
from tallyframe.plans.ordered import order_aggregated_groups
from tallyframe.plans.staging import stage
from tallyframe.queries.inputs import as_money, ride_end, read_unique_rides
from tallyframe.sources.tables import read_table


def line_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's top-speed series for a line chart 400 pixels wide."""
    rides = read_table(spark, data_dir, "rides")
    return timelines.downsample_line(
        rides, "started_at", "top_speed", "ride_id", 400, by="city"
    )


LINE_DOWNSAMPLE_SQL = """
WITH points AS (
    SELECT city, ride_id, started_at AS t, top_speed AS y,
           epoch_us(t) - min(epoch_us(t)) OVER () AS elapsed
    FROM rides WHERE city IS NOT NULL AND isfinite(top_speed)
)
SELECT city, pixel, min(t) AS first_at, first(y ORDER BY t, ride_id) AS first_y,
       max(t) AS last_at, last(y ORDER BY t, ride_id) AS last_y,
       first(t ORDER BY y, t) AS low_at, min(y) AS low_y,
       first(t ORDER BY y DESC, t) AS high_at, max(y) AS high_y
FROM (SELECT *, least(400 * elapsed::HUGEINT // greatest(max(elapsed) OVER (), 1), 399)::INTEGER
             AS pixel FROM points)
GROUP BY city, pixel
"""


def battery_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) battery levels per vehicle."""
    readings = read_table(spark, data_dir, "telemetry")
    daily = timelines.ohlc_candles(
        readings, "read_at", "battery_pct", "reading_id", DAY, "vehicle_id"
    )
    return daily.withColumnRenamed("start", "day_start")


BATTERY_CANDLES_SQL = """
SELECT vehicle_id, read_at::DATE::TIMESTAMP AS day_start, count(*) AS n,
       first(battery_pct ORDER BY read_at, reading_id) AS open, max(battery_pct) AS high,
       min(battery_pct) AS low, last(battery_pct ORDER BY read_at, reading_id) AS close
FROM telemetry WHERE isfinite(battery_pct) GROUP BY ALL
"""


def stacked_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack daily revenue by vehicle kind over a shared date range, filling gaps with zero."""
    rides = read_unique_rides(spark, data_dir, "started_at", "vehicle_kind", "fare")
    bands = timelines.stacked_area(
        rides.filter(col("fare") > 0), "started_at", "vehicle_kind", "fare"
    )
    return bands.select(
        col("date").alias("ride_date"),
        "vehicle_kind",
        as_money("total").alias("revenue"),
        as_money("band_low"),
        as_money("band_high"),
    )


STACKED_AREA_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, started_at::DATE AS ride_date, vehicle_kind, fare FROM rides
    WHERE vehicle_kind IS NOT NULL AND fare > 0
), grid AS (
    SELECT unnest((SELECT generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY) FROM r))
               ::DATE AS ride_date, vehicle_kind
    FROM (SELECT DISTINCT vehicle_kind FROM r)
), days AS (
    SELECT ride_date, vehicle_kind, coalesce(sum(fare), 0) AS revenue
    FROM grid LEFT JOIN r USING (ride_date, vehicle_kind) GROUP BY ALL
)
SELECT *, sum(revenue) OVER w - revenue AS band_low, sum(revenue) OVER w AS band_high
FROM days WINDOW w AS (PARTITION BY ride_date ORDER BY vehicle_kind)
"""


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ride counts and distance statistics per city, including empty hours."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at", "distance_km")
    hourly = resample(
        rides.withColumn("km", finite("distance_km")),
        "started_at",
        HOUR,
        "city",
        rides=("ride_id", "size"),
        km_sum=("km", "sum"),
        km_mean=("km", "mean"),
        km_max=("km", "max"),
        carry={"km_mean_carried": "km_mean"},
    )
    return hourly.withColumnRenamed("started_at", "hour_start")


RESAMPLE_HOURLY_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, date_trunc('hour', started_at) AS hour_start,
           CASE WHEN isfinite(distance_km) THEN distance_km END AS km
    FROM rides WHERE city IS NOT NULL
), grid AS (
    SELECT city, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
               AS hour_start
    FROM r GROUP BY city
), hours AS (
    SELECT city, hour_start, count(ride_id) AS rides, coalesce(sum(km), 0) AS km_sum,
           avg(km) AS km_mean, max(km) AS km_max
    FROM grid LEFT JOIN r USING (city, hour_start) GROUP BY ALL
)
SELECT *, last_value(km_mean IGNORE NULLS) OVER (PARTITION BY city ORDER BY hour_start)
           AS km_mean_carried
FROM hours
"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per city, with month-over-month and year-over-year growth."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at", "fare")
    monthly = resample(rides, "started_at", "month", "city", revenue=("fare", "sum"))
    comparisons = {"on_month": ("pct_change", 1), "on_year": ("pct_change", 12)}
    return (
        order_aggregated_groups(monthly, "started_at", "city")
        .transform(compare_rows, "revenue", **comparisons)
        .select(
            "city", date_of("started_at").alias("start_month"), "revenue", *comparisons
        )
    )


MONTHLY_GROWTH_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, date_trunc('month', started_at) AS month, fare FROM rides
    WHERE city IS NOT NULL
), months AS (
    SELECT city, month::DATE AS start_month, coalesce(sum(fare), 0) AS revenue
    FROM (SELECT city, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
          FROM r GROUP BY city)
    LEFT JOIN r USING (city, month) GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(lag(revenue) OVER w, 0)::DOUBLE - 1 AS on_month,
       revenue::DOUBLE / nullif(lag(revenue, 12) OVER w, 0)::DOUBLE - 1 AS on_year
FROM months WINDOW w AS (PARTITION BY city ORDER BY start_month)
"""


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of hourly demand per city, at lags from one hour to one week."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at")
    hourly = resample(rides, "started_at", HOUR, "city", rides=("ride_id", "size"))
    series = order_aggregated_groups(hourly, "started_at", "city")
    return timelines.autocorrelation(
        series, "rides", lags=[1, 2, 3, 6, 12, 24, 48, 168]
    )


DEMAND_AUTOCORRELATION_SQL = f"""
WITH hours AS ({RESAMPLE_HOURLY_SQL})
SELECT a.city, lag, count(b.rides) AS n,
       if(isfinite(corr(a.rides, b.rides)), corr(a.rides, b.rides), NULL) AS r
FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 168]) AS lag FROM hours) a
LEFT JOIN hours b ON a.city = b.city AND a.hour_start - to_hours(lag) = b.hour_start
GROUP BY a.city, lag
"""


def heat_map_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's ride count and mean fare for every combination of weekday and hour."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at", "fare")
    cells = timelines.week_heat_map(
        rides, "started_at", "city", mean_fare=("fare", "mean")
    )
    return cells.withColumnsRenamed(
        {"weekday": "weekday_no", "hour": "start_hour", "n": "rides"}
    )


HEAT_MAP_WEEK_HOUR_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, fare, (isodow(started_at) - 1) * 24 + hour(started_at) AS cell
    FROM rides WHERE city IS NOT NULL
)
SELECT city, cell // 24 AS weekday_no, cell % 24 AS start_hour, count(ride_id) AS rides,
       avg(fare) AS mean_fare,
       count(ride_id) / max(count(ride_id)) OVER (PARTITION BY city) AS intensity
FROM (SELECT city, unnest(range(168)) AS cell FROM (SELECT DISTINCT city FROM r))
LEFT JOIN r USING (city, cell) GROUP BY city, cell
"""


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak number of concurrent rides per city and hour."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at", "duration_s")
    hourly = concurrency_curve(
        rides.withColumn("end", ride_end()), "started_at", "end", HOUR, "city"
    )
    return hourly.withColumnsRenamed({"step_start": "hour_start", "n": "rides"})


RIDES_IN_PROGRESS_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, started_at AS s, s + to_seconds(duration_s) AS e
    FROM rides WHERE city IS NOT NULL AND duration_s > 0
), parts AS (
    SELECT city, h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
    FROM (SELECT *, unnest(range(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM r)
), peaks AS (
    SELECT i.city, i.h, count(*) AS peak_active, i.s AS peak_at
    FROM (SELECT DISTINCT city, h, s FROM parts) i
    JOIN parts p ON p.city = i.city AND p.h = i.h AND p.s <= i.s AND i.s < p.e
    GROUP BY i.city, i.h, i.s
    QUALIFY row_number() OVER (PARTITION BY i.city, i.h ORDER BY peak_active DESC, peak_at) = 1
), hours AS (
    SELECT city, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h
    FROM parts GROUP BY city
)
SELECT city, h AS hour_start, count(s) AS rides,
       coalesce(sum(epoch_us(e) - epoch_us(s)), 0) / 3.6e9 AS mean_active,
       coalesce(peak_active, 0) AS peak_active, peak_at
FROM hours LEFT JOIN parts USING (city, h) LEFT JOIN peaks USING (city, h) GROUP BY ALL
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily rides per city into multiplicative trend, weekly seasonality and residual."""
    rides = read_unique_rides(spark, data_dir, "city", "started_at")
    daily = resample(rides, "started_at", DAY, "city", rides=("ride_id", "size"))
    components = seasonal_decompose(
        daily, "started_at", "rides", DAY, period=7, by="city"
    )
    ride_date = date_of("started_at").alias("ride_date")
    return components.select(
        "city", ride_date, "rides", "trend", "seasonal", "remainder"
    )


SEASONAL_DECOMPOSITION_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, started_at::DATE AS ride_date FROM rides WHERE city IS NOT NULL
), days AS (
    SELECT city, ride_date, count(ride_id) AS rides
    FROM (SELECT city, unnest(generate_series(min(r.ride_date), max(r.ride_date), INTERVAL 1 DAY))
                           ::DATE AS ride_date FROM r GROUP BY city)
    LEFT JOIN r USING (city, ride_date) GROUP BY ALL
), trends AS (
    SELECT *, isodow(ride_date) AS dow, if(count(*) OVER w = 7, avg(rides) OVER w, NULL) AS trend
    FROM days
    WINDOW w AS (PARTITION BY city ORDER BY ride_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), factors AS (
    SELECT city, dow, if(count(*) OVER c = 7, raw / nullif(avg(raw) OVER c, 0), NULL) AS seasonal
    FROM (SELECT city, dow, avg(rides / trend) AS raw FROM trends WHERE trend > 0 GROUP BY ALL)
    WINDOW c AS (PARTITION BY city)
)
SELECT city, ride_date, rides, trend, seasonal, rides / nullif(trend * seasonal, 0) AS remainder
FROM trends LEFT JOIN factors USING (city, dow)
"""


def duration_percentile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and p90 duration as a pivot with subtotals, a daily series and a heat map."""
    rides = read_unique_rides(
        spark, data_dir, "city", "vehicle_kind", "started_at", "duration_s"
    )
    rides = stage(
        rides.filter(not_null("city", "vehicle_kind", "duration_s")).drop("ride_id")
    )
    percentile_aggs = {"median": ("duration_s", "median"), "p90": ("duration_s", 0.9)}
    aggs = {"n": ("duration_s", "size"), **percentile_aggs}

    cube = stage(subtotals(rides, ["city", "vehicle_kind"], **aggs))
    kinds = level_list(cube, "vehicle_kind")
    daily = resample(rides, "started_at", DAY, "city", **aggs)
    cells = timelines.week_heat_map(rides, "started_at", **percentile_aggs)
    sections = {
        "pivot": complete_levels(
            cube.filter("totalled = 0"), "city", "vehicle_kind", kinds
        ),
        "subtotal": cube.filter("totalled > 0"),
        "daily": daily.withColumn("ride_date", date_of("started_at")),
        "heat_map": cells.withColumnsRenamed(
            {"weekday": "weekday_no", "hour": "start_hour"}
        ),
    }
    dimensions = ["city", "vehicle_kind", "ride_date", "weekday_no", "start_hour"]
    return (
        union_tables(sections, "section")
        .fillna({"n": 0})
        .select("section", *dimensions, *aggs)
    )


DURATION_PERCENTILE_REPORT_SQL = """
WITH r AS (
    SELECT DISTINCT ride_id, city, vehicle_kind, duration_s AS d, started_at::DATE AS ride_date,
           isodow(started_at) - 1 AS weekday_no, hour(started_at) AS start_hour
    FROM rides WHERE city IS NOT NULL AND vehicle_kind IS NOT NULL AND duration_s IS NOT NULL
), members AS (
    SELECT 'pivot' AS section, city, vehicle_kind, d
    FROM (SELECT city, unnest((SELECT list(DISTINCT vehicle_kind) FROM r)) AS vehicle_kind
          FROM r GROUP BY city) LEFT JOIN r USING (city, vehicle_kind)
    UNION ALL BY NAME SELECT 'subtotal' AS section, city, d FROM r
    UNION ALL BY NAME SELECT 'subtotal' AS section, vehicle_kind, d FROM r
    UNION ALL BY NAME SELECT 'subtotal' AS section, d FROM r
    UNION ALL BY NAME SELECT 'subtotal' AS section
    UNION ALL BY NAME SELECT 'daily' AS section, city, ride_date, d
    FROM (SELECT city, unnest(generate_series(min(r.ride_date), max(r.ride_date), INTERVAL 1 DAY))
                           ::DATE AS ride_date FROM r GROUP BY city)
    LEFT JOIN r USING (city, ride_date)
    UNION ALL BY NAME SELECT 'heat_map' AS section, weekday_no, start_hour, d
    FROM (SELECT i // 24 AS weekday_no, i % 24 AS start_hour FROM range(168) t(i))
    LEFT JOIN r USING (weekday_no, start_hour)
)
SELECT section, city, vehicle_kind, ride_date, weekday_no, start_hour, count(d) AS n,
       quantile_cont(d::DOUBLE, 0.5) AS median, quantile_cont(d::DOUBLE, 0.9) AS p90
FROM members GROUP BY ALL
"""
