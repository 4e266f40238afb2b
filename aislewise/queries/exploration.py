"""Exploratory analysis and profiling queries for the raw event log."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.dates import utc_day, utc_time
from aislewise.operators import activity, profiling
from aislewise.operators.interactions import normalize_id_columns
from aislewise.plans.reports import explore
from aislewise.queries.inputs import UTC_DAY, load_event_log, get_event_log_path
from aislewise.sources.scratch import new_scratch_path


def _load_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_id_columns(load_event_log(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five events with human-readable timestamps."""
    return profiling.first_rows(load_event_log(spark, data_dir))


PREVIEW_ROWS_SQL = """
    SELECT *, epoch_ms(timestamp_ms) AS event_time FROM visitor_events ORDER BY row_id LIMIT 5"""


def epoch_ms_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's epoch milliseconds to a UTC timestamp and date."""
    return load_event_log(spark, data_dir).select(
        "row_id",
        utc_time("timestamp_ms").alias("event_time"),
        utc_day("timestamp_ms").alias("day"),
    )


EPOCH_MS_TO_DATE_SQL = f"""
    SELECT row_id, epoch_ms(timestamp_ms) AS event_time, {UTC_DAY} AS day FROM visitor_events"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's row count and each column's data type, non-null count and null count."""
    return profiling.column_profile(load_event_log(spark, data_dir))


TABLE_PROFILE_SQL = """
    SELECT column_name,
           list_position(['row_id', 'timestamp_ms', 'visitorid', 'event', 'itemid'], column_name)
               AS column_no,
           if(column_name = 'event', 'string', 'bigint') AS data_type,
           n_rows, n_filled, n_rows - n_filled AS n_null
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM visitor_events)
    UNPIVOT (n_filled FOR column_name IN (row_id, timestamp_ms, visitorid, event, itemid))"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per column."""
    return table_profile(spark, data_dir).select("column_name", "n_null")


NULL_COUNTS_SQL = f"SELECT column_name, n_null FROM ({TABLE_PROFILE_SQL})"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of the log's numeric columns."""
    return profiling.numeric_summary(load_event_log(spark, data_dir))


_SUMMARY_STATS_SQL = """
    count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x)::DOUBLE AS maximum"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {_SUMMARY_STATS_SQL} FROM (SELECT {column} AS x FROM visitor_events)"
    for column in ("timestamp_ms", "visitorid", "itemid")
)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw event type."""
    return profiling.event_name_counts(load_event_log(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = """
    SELECT event, count(*) AS n FROM visitor_events WHERE event IS NOT NULL GROUP BY event"""


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and rank of each raw event type."""
    return profiling.event_name_shares(load_event_log(spark, data_dir))


EVENT_TYPE_SHARE_SQL = f"""
    SELECT event, n, round_even(10000 * n / sum(n) OVER (), 0) / 100 AS pct,
           row_number() OVER (ORDER BY n DESC, event) AS rank
    FROM ({EVENT_TYPE_COUNTS_SQL})"""


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, add-to-cart and purchase counts and percentages before any pruning."""
    return profiling.count_funnel_stages(load_event_log(spark, data_dir))


EVENT_FUNNEL_SQL = """
    SELECT stage, rating::DOUBLE AS rating, count(event) AS n,
           100 * n / nullif(sum(n) OVER (), 0) AS pct
    FROM (VALUES ('view', 1), ('addtocart', 2), ('transaction', 3)) stages(stage, rating)
    LEFT JOIN visitor_events ON event = stage GROUP BY stage, rating"""


def daily_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per UTC day and rank the days by descending count."""
    return profiling.ranked_daily_counts(load_event_log(spark, data_dir))


DAILY_INTERACTIONS_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY n DESC, day) AS busiest_rank
    FROM (SELECT {UTC_DAY} AS day, count(*) AS n FROM visitor_events GROUP BY day)
    WHERE day IS NOT NULL"""


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days sorted by descending event count."""
    return daily_interactions(spark, data_dir).orderBy("busiest_rank")


BUSIEST_DAYS_SQL = f"{DAILY_INTERACTIONS_SQL} ORDER BY busiest_rank"


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the event count per visitor."""
    return activity.describe_activity(_load_raw_rows(spark, data_dir), "user")


USER_ACTIVITY_STATS_SQL = f"""
    SELECT {_SUMMARY_STATS_SQL}
    FROM (
        SELECT count(*) AS x FROM visitor_events WHERE visitorid IS NOT NULL GROUP BY visitorid)"""


def item_popularity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the event count per item."""
    return activity.describe_activity(_load_raw_rows(spark, data_dir), "item")


ITEM_POPULARITY_STATS_SQL = f"""
    SELECT {_SUMMARY_STATS_SQL}
    FROM (SELECT count(*) AS x FROM visitor_events WHERE itemid IS NOT NULL GROUP BY itemid)"""


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 items by event count."""
    return activity.get_most_active_ids(_load_raw_rows(spark, data_dir), "item")


TOP_ITEMS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, itemid))::INT AS rank,
           itemid AS item_id, count(*) AS n
    FROM visitor_events WHERE itemid IS NOT NULL GROUP BY itemid QUALIFY rank <= 20"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 visitors by event count."""
    return activity.get_most_active_ids(_load_raw_rows(spark, data_dir), "user")


TOP_USERS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, visitorid))::INT AS rank,
           visitorid AS user_id, count(*) AS n
    FROM visitor_events WHERE visitorid IS NOT NULL GROUP BY visitorid QUALIFY rank <= 20"""


def interaction_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, user and item counts, and the embedding table sizes without reindexing."""
    return activity.compute_matrix_shape(_load_raw_rows(spark, data_dir)).drop(
        "density"
    )


INTERACTION_CARDINALITY_SQL = """
    SELECT count(*) AS n_rows, count(DISTINCT visitorid) AS n_users,
           count(DISTINCT itemid) AS n_items,
           max(visitorid) + 1 AS user_slots, max(itemid) + 1 AS item_slots
    FROM visitor_events"""


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density of the user-item matrix, measured as events per cell."""
    return activity.compute_matrix_shape(_load_raw_rows(spark, data_dir)).drop(
        "user_slots", "item_slots"
    )


MATRIX_DENSITY_SQL = f"""
    SELECT n_rows, n_users, n_items, n_rows / nullif(n_users * n_items, 0) AS density
    FROM ({INTERACTION_CARDINALITY_SQL})"""


def explore_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration tables and return the log's size, density and date range."""
    return explore(
        spark, get_event_log_path(data_dir), new_scratch_path(spark, "exploration")
    )


EXPLORE_EVENT_LOG_SQL = f"""
    SELECT count(*) AS n_events, count(DISTINCT visitorid) AS n_users,
           count(DISTINCT itemid) AS n_items, count(DISTINCT event) AS n_event_names,
           n_events / nullif(n_users * n_items, 0) AS density,
           max(visitorid) + 1 AS user_slots, max(itemid) + 1 AS item_slots,
           count(DISTINCT {UTC_DAY}) AS n_days,
           min({UTC_DAY}) AS first_day, max({UTC_DAY}) AS last_day
    FROM visitor_events"""
