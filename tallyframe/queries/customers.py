"""Rider behavior queries: spending, retention, segmentation and app funnels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, unix_date

from tallyframe.charts import categories, distributions, timelines
from tallyframe.charts.dynamics import waterfall
from tallyframe.columns import not_null
from tallyframe.functions import statistics
from tallyframe.functions.dates import date_of, month_start
from tallyframe.operators.binning import fit_rank_scores
from tallyframe.operators.sessions import funnel_depth, sessionize, transitions
from tallyframe.plans.ordered import OrderedGroups, order_groups
from tallyframe.plans.staging import stage
from tallyframe.queries.inputs import as_money, read_unique_rides
from tallyframe.sources.tables import read_table

# The ordered sequence of app events that leads to a completed ride.
FUNNEL_STAGES = ("open", "map", "scan", "unlock", "finish")
SESSION_GAP = timedelta(minutes=30)


def cumulative_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Lorenz curve: cumulative shares of riders and revenue by ascending spend."""
    rides = read_unique_rides(spark, data_dir, "rider_id", "fare")
    paid_rides = rides.filter(not_null("rider_id") & (col("fare") > 0))
    rider_spend = paid_rides.groupBy("rider_id").agg(F.sum("fare").alias("spend"))
    curve = distributions.concentration_curve(rider_spend, "spend")
    return curve.toDF("spend", "riders", "rider_share", "revenue_share")


CUMULATIVE_DISTRIBUTION_SQL = """
SELECT spend, count(*) AS riders, sum(count(*)) OVER w / sum(count(*)) OVER () AS rider_share,
       (sum(sum(spend)) OVER w)::DOUBLE / (sum(sum(spend)) OVER ())::DOUBLE AS revenue_share
FROM (SELECT sum(fare) AS spend FROM (SELECT DISTINCT * FROM rides)
      WHERE rider_id IS NOT NULL AND fare > 0 GROUP BY rider_id)
GROUP BY spend WINDOW w AS (ORDER BY spend)
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rider retention, with cohorts defined by the month of the first ride."""
    rides = read_table(spark, data_dir, "rides")
    return timelines.cohort_retention(rides, "rider_id", "started_at")


COHORT_RETENTION_SQL = """
WITH months AS (
    SELECT *, min(month) OVER (PARTITION BY rider_id) AS cohort
    FROM (SELECT DISTINCT rider_id, date_trunc('month', started_at)::DATE AS month FROM rides
          WHERE rider_id IS NOT NULL)
), grid AS (
    SELECT cohort, count(DISTINCT rider_id) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM months)) + 1))
               AS months_after
    FROM months GROUP BY cohort
)
SELECT g.cohort, months_after, cohort_size, count(rider_id) AS active,
       count(rider_id) / cohort_size AS retention
FROM grid g LEFT JOIN months m
  ON m.cohort = g.cohort AND date_diff('month', m.cohort, m.month) = months_after
GROUP BY g.cohort, months_after, cohort_size
"""


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rider recency, frequency and monetary (RFM) scores from 1 to 4 (best)."""
    rides = read_unique_rides(spark, data_dir, "rider_id", "started_at", "fare")
    activity = rides.groupBy("rider_id").agg(
        unix_date(date_of(F.max("started_at"))).alias("last_day"),
        count("*").alias("rides"),
        statistics.total("fare").alias("spend"),
    )
    # Guests are not scored, but their rides are included when finding the table's latest date.
    activity = stage(activity)
    idle_days = activity.agg(F.max("last_day")).scalar() - col("last_day")
    members = activity.filter(not_null("rider_id"))

    scores = fit_rank_scores(members, ["last_day", "rides", "spend"], levels=4).values()
    tariffs = read_table(spark, data_dir, "riders", "rider_id", "tariff")
    return members.join(tariffs, "rider_id", "left").select(
        "rider_id",
        "tariff",
        idle_days.alias("idle_days"),
        "rides",
        "spend",
        *(score.alias(f"{prefix}_score") for prefix, score in zip("rfm", scores)),
        format_string("%d%d%d", *scores).alias("segment"),
    )


RIDER_SEGMENTS_SQL = """
WITH activity AS (
    SELECT rider_id, (SELECT max(started_at)::DATE FROM rides) - max(started_at)::DATE AS idle_days,
           count(*) AS rides, coalesce(sum(fare), 0) AS spend, count(*) OVER () AS n
    FROM (SELECT DISTINCT * FROM rides) WHERE rider_id IS NOT NULL GROUP BY rider_id
), scored AS (
    SELECT *, ceil(2 * (rank() OVER r + count(*) OVER r) / n)::INTEGER AS r_score,
           ceil(2 * (rank() OVER f + count(*) OVER f) / n)::INTEGER AS f_score,
           ceil(2 * (rank() OVER m + count(*) OVER m) / n)::INTEGER AS m_score
    FROM activity
    WINDOW r AS (ORDER BY idle_days DESC), f AS (ORDER BY rides), m AS (ORDER BY spend)
)
SELECT rider_id, tariff, idle_days, rides, spend, r_score, f_score, m_score,
       concat(r_score, f_score, m_score) AS segment
FROM scored LEFT JOIN riders USING (rider_id)
"""


def app_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly session conversion funnel from app open to completed ride."""
    events = sessionize(_app_histories(spark, data_dir), SESSION_GAP, "visit_start")
    sessions = funnel_depth(events, "visit_start", "event_name", FUNNEL_STAGES)
    sessions = sessions.withColumn("visit_month", month_start("visit_start"))
    funnel = categories.funnel(sessions, "depth", FUNNEL_STAGES, "visit_month")
    return funnel.withColumnRenamed("sessions", "visits")


APP_FUNNEL_SQL = """
WITH marked AS (
    SELECT *, coalesce(logged_at - lag(logged_at) OVER w > INTERVAL 30 MINUTES, true) AS opens
    FROM (SELECT DISTINCT * FROM app_log) WHERE rider_id IS NOT NULL
    WINDOW w AS (PARTITION BY rider_id ORDER BY logged_at, log_id)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY rider_id ORDER BY logged_at, log_id) AS visit,
           list_position(['open', 'map', 'scan', 'unlock', 'finish'], event_name) AS step
    FROM marked
), trails AS (
    SELECT date_trunc('month', min(logged_at))::DATE AS visit_month,
           concat(string_agg(step, '' ORDER BY logged_at, log_id)) AS trail,
           unnest(range(1, 6)) AS stage
    FROM numbered GROUP BY rider_id, visit
)
SELECT visit_month, stage, ['open', 'map', 'scan', 'unlock', 'finish'][stage] AS stage_name,
       count(*) FILTER (trail LIKE left('%1%2%3%4%5%', 2 * stage + 1)) AS visits,
       visits / nullif(count(*) FILTER (trail LIKE left('%1%2%3%4%', 2 * stage - 1)), 0)
           AS conversion
FROM trails GROUP BY visit_month, stage
"""


def event_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive app events within a session, for a Sankey chart."""
    return transitions(_app_histories(spark, data_dir), "event_name", SESSION_GAP)


EVENT_FLOWS_SQL = """
SELECT source, target, count(*) AS n
FROM (SELECT event_name AS source, lead(event_name) OVER w AS target,
             lead(logged_at) OVER w - logged_at AS pause
      FROM (SELECT DISTINCT * FROM app_log) WHERE rider_id IS NOT NULL
      WINDOW w AS (PARTITION BY rider_id ORDER BY logged_at, log_id))
WHERE source IS NOT NULL AND target IS NOT NULL AND pause <= INTERVAL 30 MINUTES GROUP BY ALL
"""


def _app_histories(spark: SparkSession, data_dir: str) -> OrderedGroups:
    """Return each signed-in rider's deduplicated events, ordered by timestamp."""
    events = read_table(
        spark, data_dir, "app_log", "log_id", "rider_id", "logged_at", "event_name"
    )
    signed_in_events = events.filter(not_null("rider_id"))
    return order_groups(
        signed_in_events, ["logged_at", "log_id"], "rider_id", drop_copies=True
    )


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change into new, reactivated, expansion, contraction and churn."""
    rides = read_unique_rides(spark, data_dir, "rider_id", "started_at", "fare")
    bars = waterfall(rides, "rider_id", "started_at", "fare")
    bars = bars.withColumns({name: as_money(name) for name in ("amount", "level")})
    return bars.withColumnRenamed("month", "start_month")


REVENUE_WATERFALL_SQL = """
WITH paid AS (
    SELECT rider_id, date_trunc('month', started_at)::DATE AS m, sum(fare) AS amount
    FROM (SELECT DISTINCT * FROM rides WHERE fare > 0) GROUP BY ALL
), calendar AS (
    SELECT rider_id, min(m) AS first_month, unnest((
               SELECT generate_series(min(m), max(m), INTERVAL 1 MONTH) FROM paid))::DATE AS month
    FROM paid GROUP BY rider_id
), changes AS (
    SELECT month, coalesce(amount, 0) AS now,
           coalesce(lag(amount) OVER (PARTITION BY c.rider_id ORDER BY month), 0) AS earlier,
           CASE WHEN c.rider_id IS NULL THEN 7 WHEN month = first_month THEN 2 WHEN now = 0 THEN 6
                WHEN earlier = 0 THEN 3 WHEN now > earlier THEN 4 ELSE 5 END AS kind
    FROM calendar c LEFT JOIN paid p ON p.rider_id IS NOT DISTINCT FROM c.rider_id AND m = month
), bars AS (
    SELECT month AS start_month, step,
           ['opening', 'new', 'returned', 'grew', 'shrank', 'lost', 'guests'][step] AS step_name,
           sum(CASE step WHEN 1 THEN earlier WHEN kind THEN now - earlier ELSE 0 END) AS amount
    FROM (SELECT *, unnest(range(1, 8)) AS step FROM changes) GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY start_month ORDER BY step) AS level FROM bars
"""
