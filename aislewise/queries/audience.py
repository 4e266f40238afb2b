"""Queries for long-tail distributions, conversion funnels, drift and report chart data."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import activity, behaviour, sketches
from aislewise.operators.interactions import interactions, normalize_id_columns
from aislewise.operators.kcore import k_core
from aislewise.plans.reports import report
from aislewise.queries.exploration import EVENT_FUNNEL_SQL
from aislewise.queries.inputs import (
    K_CORE,
    INTERACTIONS,
    RAW_ROWS,
    TIMED_INTERACTIONS,
    VALID_PREDICTIONS,
    UTC_DAY,
    load_event_log,
    interactions_sql,
    load_log_interactions,
    get_event_log_path,
    unpivot_ids_sql,
)
from aislewise.queries.pruning import KCORE_IMPACT_SQL
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.tables import table_path


def _load_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return k_core(load_log_interactions(spark, data_dir).drop("rating"))


def _load_timed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions(load_event_log(spark, data_dir), keep=["timestamp_ms", "event"])


def _rows_per_id_sql(relation: str) -> str:
    return f"(SELECT side, original_id, count(*) AS n FROM {unpivot_ids_sql(relation)} GROUP BY ALL)"


def long_tail_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin histograms of interactions per user and per item in the 5-core."""
    return activity.activity_histogram(
        activity.compute_activity_distribution(_load_k_core(spark, data_dir))
    )


LONG_TAIL_HISTOGRAM_SQL = f"""
    WITH ids AS {_rows_per_id_sql(K_CORE)},
    bins AS (
        SELECT side, min(n) - if(min(n) = max(n), 0.5, 0) AS lo,
               max(n) + if(min(n) = max(n), 0.5, 0) AS hi, unnest(range(1, 51))::INT AS bin_no
        FROM ids GROUP BY side)
    SELECT bins.side, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS bin_lo,
           lo + bin_no * (hi - lo) / 50 AS bin_hi, count(n) AS n_ids
    FROM bins LEFT JOIN ids ON ids.side = bins.side AND 50 * (n - lo) >= (bin_no - 1) * (hi - lo)
                           AND (50 * (n - lo) < bin_no * (hi - lo) OR bin_no = 50)
    GROUP BY ALL"""


def median_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median number of interactions per user in the 5-core."""
    distribution_df = activity.compute_activity_distribution(
        _load_k_core(spark, data_dir), "user"
    )
    return distribution_df.agg(activity.activity_quantile(0.5).alias("median"))


MEDIAN_USER_ACTIVITY_SQL = f"""
    SELECT median(n) AS median FROM (SELECT count(*) AS n FROM {K_CORE} GROUP BY user_id)"""


def long_tail_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated interactions are among the most active users and items."""
    return activity.compute_concentration(
        activity.compute_activity_distribution(load_log_interactions(spark, data_dir))
    )


LONG_TAIL_CONCENTRATION_SQL = f"""
    SELECT side, n_ids, count(*) FILTER (n = 1) AS n_single,
           sum(n) FILTER (place > n_ids - ceil(n_ids / 100)) / sum(n) AS top_share,
           count(*) FILTER (5 * (total - through) < 4 * total) AS ids_for_80,
           sum((2 * place - n_ids - 1) * n) / (n_ids * sum(n)) AS gini
    FROM (
        SELECT side, n, row_number() OVER rising AS place, sum(n) OVER rising AS through,
               count(*) OVER whole AS n_ids, sum(n) OVER whole AS total
        FROM {_rows_per_id_sql(INTERACTIONS)}
        WINDOW whole AS (PARTITION BY side), rising AS (PARTITION BY side ORDER BY n, original_id))
    GROUP BY side, n_ids"""


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per item who progressed from view to cart to purchase, in time order."""
    return behaviour.conversion_funnel(_load_timed_interactions(spark, data_dir))


ITEM_CONVERSION_FUNNEL_SQL = f"""
    WITH timed AS {TIMED_INTERACTIONS},
    viewed AS (
        SELECT user_id, item_id, min(timestamp_ms) AS viewed_at
        FROM timed WHERE event = 'view' GROUP BY ALL),
    carted AS (
        SELECT user_id, item_id, min(timestamp_ms) AS carted_at
        FROM timed JOIN viewed USING (user_id, item_id)
        WHERE event = 'addtocart' AND timestamp_ms >= viewed_at GROUP BY ALL),
    bought AS (
        SELECT user_id, item_id, min(timestamp_ms) AS bought_at
        FROM timed JOIN carted USING (user_id, item_id)
        WHERE event = 'transaction' AND timestamp_ms >= carted_at GROUP BY ALL)
    SELECT item_id, count(*) AS n_viewed,
           count(carted_at) AS n_carted, count(bought_at) AS n_bought,
           n_carted / n_viewed AS cart_rate, n_bought / nullif(n_carted, 0) AS buy_rate
    FROM viewed LEFT JOIN carted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
    GROUP BY item_id"""


def weekly_behaviour_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in event mix, item demand and new users as a retraining signal."""
    return behaviour.weekly_drift(_load_timed_interactions(spark, data_dir))


def _distribution_shift_sql(column: str) -> str:
    return f"""(
        WITH shares AS (
            SELECT week_start, {column} AS kind,
                   count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
            FROM weekly GROUP BY week_start, kind)
        SELECT week_start, sum(abs(coalesce(share, 0) - coalesce(earlier, 0))) / 2 AS shift
        FROM shares
        FULL JOIN (SELECT week_start + 7 AS week_start, kind, share AS earlier FROM shares)
        USING (week_start, kind)
        WHERE week_start - 7 IN (SELECT week_start FROM weekly) GROUP BY ALL)"""


WEEKLY_BEHAVIOUR_DRIFT_SQL = f"""
    WITH weekly AS (
        SELECT *, date_trunc('week', {UTC_DAY})::DATE AS week_start,
               week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new
        FROM {TIMED_INTERACTIONS})
    SELECT week_start, count(*) AS n_interactions, avg(rating) AS mean_rating,
           events.shift AS event_shift, items.shift AS item_shift,
           count(DISTINCT user_id) FILTER (is_new) / count(DISTINCT user_id) AS new_user_share
    FROM weekly
    LEFT JOIN {_distribution_shift_sql("event")} events USING (week_start)
    LEFT JOIN {_distribution_shift_sql("item_id")} items USING (week_start)
    GROUP BY ALL"""


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles and tail percentiles of events per user and per item.

    An approximation would suffice, but the activity distribution is smaller than a quantile
    sketch and gives exact values.
    """
    distribution_df = activity.compute_activity_distribution(
        normalize_id_columns(load_event_log(spark, data_dir))
    )
    return activity.activity_percentiles(distribution_df)


APPROX_ACTIVITY_QUANTILES_SQL = f"""
    SELECT side, per_mille, len(counts) AS n_ids,
           counts[(n_ids * per_mille + 999) // 1000] AS n_events
    FROM (
        SELECT side, list(n ORDER BY n) AS counts,
               unnest([250, 500, 750, 900, 990, 999]) AS per_mille
        FROM {_rows_per_id_sql(RAW_ROWS)} GROUP BY side)"""


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and items per day, per trailing week and cumulatively."""
    return sketches.estimate_daily_reach(
        normalize_id_columns(load_event_log(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with at least 0.5% of all events, such as promoted products and crawlers."""
    return sketches.find_heavy_hitters(
        normalize_id_columns(load_event_log(spark, data_dir))
    )


def report_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the funnel, pruning, model comparison and long-tail charts."""
    predictions_path = table_path(data_dir, "logged_predictions")
    return report(
        spark,
        get_event_log_path(data_dir),
        predictions_path,
        new_scratch_path(spark, "report"),
    )


REPORT_CHART_DATA_SQL = f"""
    SELECT 'funnel' AS chart, stage AS label, n::DOUBLE AS amount FROM ({EVENT_FUNNEL_SQL})
    UNION ALL
    SELECT 'kcore', what[3:] || '_' || stage, amount
    FROM ({KCORE_IMPACT_SQL}) UNPIVOT (amount FOR what IN (n_rows, n_users, n_items))
    UNION ALL
    SELECT 'models', model_version::VARCHAR, sqrt(avg((prediction - rating) ** 2))
    FROM {VALID_PREDICTIONS} GROUP BY model_version
    UNION ALL
    SELECT 'models', 'baseline', stddev_pop(rating) FROM {VALID_PREDICTIONS} HAVING count(*) > 0
    UNION ALL
    SELECT 'long_tail', bin_no::VARCHAR, n_ids FROM ({LONG_TAIL_HISTOGRAM_SQL}) WHERE side = 'user'
    UNION ALL
    SELECT 'long_tail', 'median', median
    FROM ({MEDIAN_USER_ACTIVITY_SQL}) WHERE median IS NOT NULL"""


def next_item_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 next items within 30 minutes, ranked by distinct visitors."""
    return behaviour.next_items(
        interactions(load_event_log(spark, data_dir), keep=["timestamp_ms"])
    )


NEXT_ITEM_PATHS_SQL = f"""
    WITH steps AS (
        SELECT *, lead(item_id) OVER own AS next_item_id,
               lead(timestamp_ms) OVER own - timestamp_ms AS gap
        FROM {interactions_sql(keep="timestamp_ms")} WHERE timestamp_ms IS NOT NULL
        WINDOW own AS (PARTITION BY user_id ORDER BY timestamp_ms, row_id)),
    pairs AS (
        SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_moves
        FROM steps WHERE next_item_id <> item_id AND gap <= 1800000 GROUP BY ALL)
    SELECT item_id, (row_number() OVER (
               PARTITION BY item_id ORDER BY n_users DESC, n_moves DESC, next_item_id
           ))::INT AS rank, next_item_id, n_users, n_moves,
           n_moves / sum(n_moves) OVER (PARTITION BY item_id) AS share
    FROM pairs QUALIFY rank <= 10"""
