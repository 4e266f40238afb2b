"""Queries for purchase attribution, cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import journeys
from aislewise.queries.inputs import TIMED_INTERACTIONS, UTC_DAY, get_event_log_path
from aislewise.sources.scratch import new_scratch_path


def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's views in the prior 7 days and the time to purchase."""
    return journeys.attribute(
        spark, get_event_log_path(data_dir), new_scratch_path(spark, "attribution")
    )


ATTRIBUTE_PURCHASES_SQL = f"""
    SELECT p.row_id, p.user_id, p.item_id, count(v.row_id) AS n_views,
           count(DISTINCT v.item_id) AS n_items,
           count(*) FILTER (v.item_id = p.item_id) AS n_item_views,
           first(v.item_id ORDER BY v.timestamp_ms, v.row_id) AS entry_item_id,
           last(v.row_id ORDER BY v.timestamp_ms, v.row_id) FILTER (v.item_id = p.item_id)
               AS last_view_row_id,
           max(p.timestamp_ms - v.timestamp_ms) FILTER (v.item_id = p.item_id) AS decision_ms
    FROM (FROM {TIMED_INTERACTIONS} WHERE event = 'transaction') p
    LEFT JOIN (FROM {TIMED_INTERACTIONS} WHERE event = 'view') v ON v.user_id = p.user_id
        AND v.timestamp_ms BETWEEN p.timestamp_ms - 168 * 3600000 AND p.timestamp_ms
    GROUP BY p.row_id, p.user_id, p.item_id"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention in later weeks, for all users and for new users."""
    return journeys.retention(
        spark, get_event_log_path(data_dir), new_scratch_path(spark, "retention")
    )


WEEKLY_RETENTION_SQL = f"""
    WITH members AS (
        SELECT *, week = min(week) OVER (PARTITION BY user_id) AS is_new
        FROM (SELECT DISTINCT user_id, date_trunc('week', {UTC_DAY})::DATE AS week
              FROM {TIMED_INTERACTIONS})),
    sizes AS (
        SELECT week, count(*) AS n, count(*) FILTER (is_new) AS n_new FROM members GROUP BY week),
    shared AS (
        SELECT a.week AS week_start, b.week AS later_week, count(*) AS n_retained,
               count(*) FILTER (a.is_new) AS n_new_retained
        FROM members a JOIN members b ON a.user_id = b.user_id AND a.week <= b.week GROUP BY ALL)
    SELECT week_start, later_week, a.n AS n_users, a.n_new, n_retained, n_new_retained,
           a.n + b.n - n_retained AS n_either, n_retained / a.n AS retention,
           n_new_retained / nullif(a.n_new, 0) AS new_retention
    FROM shared JOIN sizes a ON a.week = week_start JOIN sizes b ON b.week = later_week"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered item pairs for which at least two visitors carted or bought both items."""
    return journeys.bought_together(
        spark, get_event_log_path(data_dir), new_scratch_path(spark, "pairs")
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY itemid) AS n FROM (
            SELECT DISTINCT visitorid, itemid FROM visitor_events
            WHERE event IN ('addtocart', 'transaction') AND visitorid NOT NULL AND itemid NOT NULL))
    SELECT a.itemid AS item_id, b.itemid AS other_item_id, count(*) AS n_both, a.n AS n_item,
           b.n AS n_other, count(*) / a.n AS confidence,
           count(*) * (SELECT count(DISTINCT visitorid) FROM baskets) / (a.n * b.n) AS lift
    FROM baskets a JOIN baskets b ON a.visitorid = b.visitorid AND a.itemid <> b.itemid
    GROUP BY a.itemid, b.itemid, a.n, b.n HAVING count(*) >= 2"""
