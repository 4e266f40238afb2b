"""Serving queries for the production model: scoring, recommendations and coverage reports."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.models import recommending
from aislewise.models.neighbours import find_nearest_items
from aislewise.models.store import ModelStore
from aislewise.operators.changes import each_once
from aislewise.operators.interactions import (
    PAIR_COLUMNS,
    interactions,
    drop_null_ids,
    normalize_id_columns,
)
from aislewise.plans.recommend import bucket_model, hit_rate, recommend
from aislewise.queries.inputs import (
    INCOMING_INTERACTIONS,
    INTERACTIONS,
    load_incoming_events,
    get_incoming_events_path,
    load_log_interactions,
    get_event_log_path,
    filter_production_sql,
    load_production_network,
    scores_sql,
)
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.tables import load_table

_USER_VECTORS = filter_production_sql("user_vectors")
_ITEM_VECTORS = filter_production_sql("item_vectors")


def model_tables_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the production model to a scratch store and return the reloaded embeddings."""
    export_store = ModelStore(spark, new_scratch_path(spark, "models"))
    export_store.save(1, load_production_network(spark, data_dir))
    return export_store.load(1).embeddings.table.withColumnRenamed("id", "original_id")


MODEL_TABLES_IO_SQL = f"""
    SELECT 'user' AS side, user_id AS original_id, vec FROM {_USER_VECTORS}
    UNION ALL SELECT 'item', item_id, vec FROM {_ITEM_VECTORS}"""


def embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's input features for each distinct incoming user-item pair."""
    pairs = (
        drop_null_ids(normalize_id_columns(load_incoming_events(spark, data_dir)))
        .select(PAIR_COLUMNS)
        .distinct()
    )
    return load_production_network(spark, data_dir).inputs(pairs)


EMBEDDING_LOOKUP_SQL = f"""
    SELECT user_id, item_id, u.vec IS NOT NULL AS user_known, i.vec IS NOT NULL AS item_known,
           if(user_known AND item_known, u.vec || i.vec, NULL) AS features
    FROM (SELECT DISTINCT visitorid AS user_id, itemid AS item_id FROM incoming_events)
    LEFT JOIN {_USER_VECTORS} u USING (user_id) LEFT JOIN {_ITEM_VECTORS} i USING (item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""


def neural_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every interaction; the prediction is null if the user or item has no embedding."""
    interactions_df = load_log_interactions(spark, data_dir).drop("rating")
    return load_production_network(spark, data_dir).transform(interactions_df)


NEURAL_SCORE_SQL = f"""
    SELECT row_id, user_id, item_id, score AS prediction FROM {INTERACTIONS}
    LEFT JOIN {filter_production_sql(scores_sql(INTERACTIONS))} USING (user_id, item_id)"""


def score_with_bucketed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the production model and score the event log without shuffling the embeddings."""
    model_dir = new_scratch_path(spark, "models")
    bucket_model(spark, data_dir, model_dir)
    interactions_df = load_log_interactions(spark, data_dir).drop("rating")
    return load_production_network(spark, model_dir).transform(interactions_df)


SCORE_WITH_BUCKETED_VECTORS_SQL = NEURAL_SCORE_SQL


def rank_request_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 candidates by score for each request."""
    candidates = load_table(spark, data_dir, "ranking_candidates")
    return recommending.rank_candidates(
        load_production_network(spark, data_dir), candidates
    )


RANK_REQUEST_CANDIDATES_SQL = f"""
    SELECT request_id, user_id, (row_number() OVER (
               PARTITION BY request_id, user_id ORDER BY round(score, 9) DESC, item_id
           ))::INT AS rank,
           item_id, score
    FROM (SELECT DISTINCT request_id, user_id, item_id FROM ranking_candidates)
    JOIN {filter_production_sql(scores_sql("ranking_candidates"))} USING (user_id, item_id)
    QUALIFY rank <= 10"""


def recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen items from the full catalogue for every user in the model."""
    return recommend(
        spark,
        get_event_log_path(data_dir),
        data_dir,
        new_scratch_path(spark, "recommendations"),
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model and popularity-baseline hit rates on incoming cart and purchase events."""
    summary_path = new_scratch_path(spark, "hit_rates")
    return hit_rate(
        spark,
        get_event_log_path(data_dir),
        get_incoming_events_path(data_dir),
        data_dir,
        summary_path,
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours in the model's embedding space."""
    return find_nearest_items(
        load_production_network(spark, data_dir).embeddings.of("item")
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend popular unseen items to requesting users who have no embedding."""
    request_users = (
        load_table(spark, data_dir, "ranking_candidates").select("user_id").dropna()
    )
    user_embeddings = load_production_network(spark, data_dir).embeddings.of("user")
    cold_start_users = request_users.distinct().join(
        user_embeddings, "user_id", "left_anti"
    )
    return recommending.recommend_popular(
        cold_start_users, load_log_interactions(spark, data_dir)
    )


COLD_START_RECOMMENDATIONS_SQL = f"""
    WITH history AS {INTERACTIONS},
    popular AS (SELECT item_id, count(DISTINCT user_id) AS n_users FROM history GROUP BY item_id),
    cold AS (
        SELECT DISTINCT user_id FROM ranking_candidates ANTI JOIN {_USER_VECTORS} USING (user_id)
        WHERE user_id IS NOT NULL),
    offers AS (
        SELECT user_id, unnest(range(1, 11 + count(DISTINCT item_id))) AS place
        FROM cold LEFT JOIN history USING (user_id) GROUP BY user_id)
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place))::INT AS rank,
           item_id, n_users
    FROM offers
    JOIN (SELECT *, row_number() OVER (ORDER BY n_users DESC, item_id) AS place FROM popular)
    USING (place)
    ANTI JOIN history USING (user_id, item_id) QUALIFY rank <= 10"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the incoming batch is unscorable due to an unknown user, item or both."""
    interactions_df = each_once(interactions(load_incoming_events(spark, data_dir)))
    return recommending.compute_coverage(
        load_production_network(spark, data_dir).embeddings, interactions_df
    )


COLD_START_REPORT_SQL = f"""
    SELECT user_known, item_known, count(row_id) AS n_interactions,
           count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           n_interactions / nullif(sum(n_interactions) OVER (), 0) AS share
    FROM (VALUES (true, true), (true, false), (false, true), (false, false))
        AS cases(user_known, item_known)
    LEFT JOIN (
        SELECT *, user_id IN (SELECT user_id FROM {_USER_VECTORS}) AS user_known,
               item_id IN (SELECT item_id FROM {_ITEM_VECTORS}) AS item_known
        FROM {INCOMING_INTERACTIONS}) USING (user_known, item_known)
    GROUP BY user_known, item_known"""


def popularity_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exposure and catalogue coverage of the ranked lists by item popularity decile."""
    network = load_production_network(spark, data_dir)
    ranked_candidates = recommending.rank_candidates(
        network, load_table(spark, data_dir, "ranking_candidates")
    )
    history = load_log_interactions(spark, data_dir)
    return recommending.exposure_by_popularity(
        network.embeddings.of("item"), history, ranked_candidates
    )


POPULARITY_BIAS_REPORT_SQL = f"""
    WITH items AS (
        SELECT coalesce(met, 0) AS met, coalesce(shown, 0) AS shown,
               row_number() OVER (ORDER BY met DESC NULLS LAST, item_id) AS place
        FROM {_ITEM_VECTORS}
        LEFT JOIN (SELECT item_id, count(*) AS met FROM {INTERACTIONS} GROUP BY ALL) USING (item_id)
        LEFT JOIN (
            SELECT item_id, count(*) AS shown FROM ({RANK_REQUEST_CANDIDATES_SQL}) GROUP BY ALL)
        USING (item_id))
    SELECT decile, count(*) AS n_items, sum(met)::BIGINT AS n_interactions,
           sum(shown)::BIGINT AS n_slots, count(*) FILTER (shown > 0) AS n_items_shown,
           n_interactions / nullif(sum(n_interactions) OVER (), 0) AS interaction_share,
           n_slots / nullif(sum(n_slots) OVER (), 0) AS slot_share
    FROM (SELECT *, (10 * (place - 1) // count(*) OVER () + 1)::INT AS decile FROM items)
    GROUP BY decile"""
