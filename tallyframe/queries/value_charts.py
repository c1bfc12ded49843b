"""Chart queries for univariate and bivariate distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.charts import densities, distributions, quantile_plots
from tallyframe.columns import not_null
from tallyframe.functions.missing import is_finite
from tallyframe.operators.sampling import sample_rows
from tallyframe.queries.inputs import read_unique_rides
from tallyframe.sources.tables import read_table


def histogram_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top speed counts, density and cumulative share per vehicle kind in 30 shared bins."""
    rides = read_table(spark, data_dir, "rides")
    return distributions.histogram(rides, "top_speed", 30, by="vehicle_kind")


HISTOGRAM_BY_GROUP_SQL = """
WITH speeds AS (
    SELECT vehicle_kind, v, least_v - margin AS lo, most_v + margin AS hi
    FROM (SELECT vehicle_kind, top_speed AS v, min(v) OVER () AS least_v, max(v) OVER () AS most_v,
                 if(least_v = most_v, 0.5, 0) AS margin
          FROM rides WHERE vehicle_kind IS NOT NULL AND isfinite(top_speed))
), cells AS (
    SELECT vehicle_kind, bin, lo, (hi - lo) / 30 AS w,
           count(*) FILTER (least(floor((v - lo) * 30 / (hi - lo)), 29) = bin) AS n
    FROM (SELECT *, unnest(range(30)) AS bin FROM speeds) GROUP BY vehicle_kind, bin, lo, hi
)
SELECT vehicle_kind, bin, lo + bin * w AS bin_low, bin_low + w AS bin_high, n,
       n / (w * sum(n) OVER kind) AS density,
       sum(n) OVER (kind ORDER BY bin) / sum(n) OVER kind AS cumulative_share
FROM cells WINDOW kind AS (PARTITION BY vehicle_kind)
"""


def box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and most extreme outliers of ride duration per city."""
    return distributions.box_plot(
        read_table(spark, data_dir, "rides"), "duration_s", "city"
    )


BOX_PLOT_SQL = """
WITH boxed AS (
    SELECT city, duration_s AS v, quantile_cont(v, 0.25) OVER w AS q1,
           quantile_cont(v, 0.5) OVER w AS median, quantile_cont(v, 0.75) OVER w AS q3
    FROM rides WHERE city IS NOT NULL AND duration_s IS NOT NULL WINDOW w AS (PARTITION BY city)
)
SELECT city, count(*) AS n, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers,
       coalesce(list(v ORDER BY abs(v - median) DESC, v) FILTER (NOT inside), [])[:10] AS fliers
FROM (SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM boxed)
GROUP BY city, q1, median, q3
"""


def letter_value_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return letter values of ride duration per vehicle kind, to show the long tail."""
    rides = read_table(spark, data_dir, "rides")
    return quantile_plots.letter_values(rides, "duration_s", "vehicle_kind")


LETTER_VALUE_PLOT_SQL = """
WITH ends AS (
    SELECT vehicle_kind, count(*) AS n, unnest(range(1, 9)) AS level,
           quantile_cont(duration_s, [pow(0.5, k) FOR k IN range(2, 10)]) AS lows,
           quantile_cont(duration_s, [1 - pow(0.5, k) FOR k IN range(2, 10)]) AS highs
    FROM rides WHERE vehicle_kind IS NOT NULL AND duration_s IS NOT NULL GROUP BY vehicle_kind
)
SELECT vehicle_kind, level, pow(0.5, level + 1) AS tail, lows[level] AS low, highs[level] AS high
FROM ends WHERE n * tail >= 1
"""


def normal_quantile_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for top speed percentiles per vehicle kind."""
    rides = read_table(spark, data_dir, "rides")
    return quantile_plots.normal_qq_points(rides, "top_speed", "vehicle_kind")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of top speed per vehicle kind, for density and violin plots."""
    rides = read_table(spark, data_dir, "rides")
    return densities.density_curve(
        rides, "top_speed", 0.8, by="vehicle_kind", floor=1e-12
    )


DENSITY_CURVE_SQL = """
WITH speeds AS (
    SELECT vehicle_kind, top_speed AS v, min(v) OVER () - 2.4 AS lo, max(v) OVER () + 2.4 AS hi
    FROM rides WHERE vehicle_kind IS NOT NULL AND isfinite(top_speed)
), curve AS (
    SELECT vehicle_kind, point, x,
           avg(exp(-pow((x - v) / 0.8, 2) / 2)) / (0.8 * sqrt(2 * pi())) AS d
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x
          FROM (SELECT *, unnest(range(200)) AS point FROM speeds))
    GROUP BY vehicle_kind, point, x
)
SELECT vehicle_kind, point, x, if(d < 1e-12, 0, d) AS density FROM curve
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, unbiased sample of 2,000 rides for a fare vs. distance scatter plot."""
    rides = read_table(
        spark, data_dir, "rides", "ride_id", "distance_km", "fare", "vehicle_kind"
    )
    points = rides.filter(is_finite("distance_km") & not_null("fare"))
    return sample_rows(points, "ride_id", 2000, seed=42)


def hexagon_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hexbin counts of fare vs. distance over all deduplicated rides."""
    rides = read_unique_rides(spark, data_dir, "distance_km", "fare")
    return distributions.hexagon_bins(
        rides, "distance_km", "fare", width=1.0, height=40.0
    )


HEXAGON_DENSITY_SQL = """
WITH placed AS (
    SELECT DISTINCT ride_id, distance_km AS u, fare::DOUBLE / 40 AS v,
           round_even(u, 0) AS u1, round_even(v, 0) AS v1,
           round_even(u - 0.5, 0) + 0.5 AS u2, round_even(v - 0.5, 0) + 0.5 AS v2,
           pow(u - u1, 2) + 3 * pow(v - v1, 2) <= pow(u - u2, 2) + 3 * pow(v - v2, 2) AS is_first
    FROM rides WHERE isfinite(distance_km) AND fare IS NOT NULL
)
SELECT if(is_first, u1, u2) AS x, if(is_first, v1, v2) * 40 AS y, count(*) AS n
FROM placed GROUP BY ALL
"""


def pair_grid_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20x20 histogram of all readings for each sensor pair, for a scatter matrix."""
    sensors = ["battery_pct", "temp_c", "voltage"]
    return distributions.pair_histograms(
        read_table(spark, data_dir, "telemetry"), sensors, 20
    )


PAIR_GRID_BINS_SQL = """
WITH readings AS (
    SELECT reading_id, name, v FROM telemetry UNPIVOT (v FOR name IN (battery_pct, temp_c, voltage))
    WHERE isfinite(v)
), axes AS (
    SELECT name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
           max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM readings GROUP BY name
), edges AS (
    SELECT name, bin, lo + bin * (hi - lo) / 20 AS low
    FROM (SELECT *, unnest(range(20)) AS bin FROM axes)
), binned AS (
    SELECT reading_id, name, least(floor((v - lo) * 20 / (hi - lo)), 19) AS bin
    FROM readings JOIN axes USING (name)
), counts AS (
    SELECT a.name AS x, b.name AS y, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n
    FROM binned a JOIN binned b USING (reading_id) GROUP BY ALL
), grid AS (
    SELECT a.name AS x, b.name AS y, a.bin AS x_bin, b.bin AS y_bin, a.low AS x_low, b.low AS y_low
    FROM edges a JOIN edges b ON a.name < b.name
)
SELECT grid.*, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (x, y, x_bin, y_bin)
"""


def density_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint density of temperature and battery level on a 50x50 contour plot grid."""
    readings = read_table(spark, data_dir, "telemetry")
    return densities.density_surface(
        readings, "temp_c", "battery_pct", bandwidths=(1.0, 2.0)
    )


DENSITY_CONTOURS_SQL = """
WITH readings AS (
    SELECT temp_c AS a, battery_pct AS b, min(a) OVER () - 3 AS a_lo, max(a) OVER () + 3 AS a_hi,
           min(b) OVER () - 6 AS b_lo, max(b) OVER () + 6 AS b_hi
    FROM telemetry WHERE isfinite(temp_c) AND isfinite(battery_pct)
), spread AS (
    SELECT a, b, cell // 50 AS x_point, cell % 50 AS y_point,
           a_lo + x_point * (a_hi - a_lo) / 49 AS x, b_lo + y_point * (b_hi - b_lo) / 49 AS y
    FROM (SELECT *, unnest(range(2500)) AS cell FROM readings)
)
SELECT x_point, y_point, x, y,
       avg(exp(-(pow(x - a, 2) + pow((y - b) / 2, 2)) / 2)) / (4 * pi()) AS density
FROM spread GROUP BY ALL
"""
