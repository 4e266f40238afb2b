"""Shared query inputs: DataFrame loaders and SQL fragments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.events import EVENT_WEIGHTS
from aislewise.models.network import RatingNetwork
from aislewise.models.store import ModelStore
from aislewise.operators.interactions import interactions
from aislewise.sources.tables import load_table, table_path


def get_event_log_path(data_dir: str) -> str:
    """Return the path of the event log table."""
    return table_path(data_dir, "visitor_events")


def get_incoming_events_path(data_dir: str) -> str:
    """Return the path of the incoming event batch."""
    return table_path(data_dir, "incoming_events")


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw event log."""
    return load_table(spark, data_dir, "visitor_events")


def load_incoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming event batch, including duplicates."""
    return load_table(spark, data_dir, "incoming_events")


def load_log_interactions(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Load the event log as user-item interactions."""
    return interactions(load_event_log(spark, data_dir), weights)


def load_production_network(spark: SparkSession, data_dir: str) -> RatingNetwork:
    """Load the model version with the production alias."""
    return ModelStore(spark, data_dir).production()


UTC_DAY = "epoch_ms(timestamp_ms)::DATE"
RATING = """(
    CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END)::DOUBLE"""
SCALED_RATING = f"({RATING} - 1) / 2"


def interactions_sql(
    events_table: str = "visitor_events", rating: str = RATING, keep: str = ""
) -> str:
    """Build SQL for an event table's deduplicated interactions; `keep` lists extra columns."""
    return f"""(
        SELECT DISTINCT row_id, visitorid AS user_id, itemid AS item_id, {rating} AS rating, {keep}
        FROM {events_table} WHERE rating IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL)"""


def k_core_sql(relation: str, k: int = 5) -> str:
    """Build SQL for the k-core: drop users and items with fewer than `k` rows until convergence."""
    columns = "row_id, user_id, item_id, rating"
    support = "least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id))"
    return f"""(
        WITH RECURSIVE steps AS (
            SELECT {columns}, {support} >= {k} AS kept, 0 AS step FROM {relation}
            UNION ALL
            SELECT {columns}, {support} >= {k}, step + 1
            FROM (FROM steps QUALIFY NOT bool_and(kept) OVER ()) WHERE kept)
        SELECT {columns} FROM steps QUALIFY bool_and(kept) OVER (PARTITION BY step))"""


def unpivot_ids_sql(relation: str) -> str:
    """Build SQL that unpivots each row into one row for its user and one for its item."""
    return f"""(
        SELECT side, original_id, row_id
        FROM (SELECT row_id, user_id AS user, item_id AS item FROM {relation})
        UNPIVOT (original_id FOR side IN ("user", item)))"""


def split_sql(relation: str) -> str:
    """Build SQL that adds an `is_test` flag, true for 20% of the rows (rounded up)."""
    return f"""(
        SELECT *, 5 * (row_number() OVER (ORDER BY md5('split:42:' || row_id)) - 1)
                  < count(*) OVER () AS is_test
        FROM {relation})"""


def scores_sql(pairs: str) -> str:
    """Build SQL that scores user-item pairs with each stored model version.

    The output columns are `model_version, user_id, item_id, score`. Pairs that a version cannot
    score are omitted for that version.
    """
    return f"""(
        SELECT u.model_version, p.user_id, p.item_id, any_value(o.bias) + sum(o.weights[h.unit + 1]
            * greatest(0, h.bias + list_dot_product(h.weights, (u.vec || i.vec)::DOUBLE[]))
        ) AS score
        FROM (SELECT DISTINCT user_id, item_id FROM {pairs}) p
        JOIN user_vectors u ON u.user_id = p.user_id
        JOIN item_vectors i ON i.item_id = p.item_id AND i.model_version = u.model_version
        JOIN dense_layers h ON h.model_version = u.model_version AND h.layer = 1
        JOIN dense_layers o ON o.model_version = u.model_version AND o.layer = 2
        GROUP BY ALL)"""


def filter_production_sql(table: str) -> str:
    """Build SQL that filters `table` to the production model version."""
    return f"""(
        SELECT * EXCLUDE (model_version) FROM {table}
        WHERE model_version IN (SELECT model_version FROM model_versions WHERE is_production))"""


RAW_ROWS = (
    "(SELECT row_id, visitorid AS user_id, itemid AS item_id FROM visitor_events)"
)
RATED_ROWS = f"""(
    SELECT row_id, visitorid AS user_id, itemid AS item_id, {RATING} AS rating
    FROM visitor_events WHERE rating IS NOT NULL)"""
INTERACTIONS = interactions_sql()
TIMED_INTERACTIONS = f"""(
    FROM {interactions_sql(keep="timestamp_ms, event")} WHERE timestamp_ms IS NOT NULL)"""
SCALED_INTERACTIONS = interactions_sql(rating=SCALED_RATING)
INCOMING_INTERACTIONS = interactions_sql("incoming_events", SCALED_RATING)
K_CORE = k_core_sql(INTERACTIONS)
VALID_PREDICTIONS = (
    "(FROM logged_predictions WHERE isfinite(rating) AND isfinite(prediction))"
)
