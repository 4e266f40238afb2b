"""Queries that prepare model input from events: ratings, sampling, indexing and splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.events import event_weight
from aislewise.operators import indexing, sampling
from aislewise.operators.interactions import apply_event_weights
from aislewise.operators.kcore import k_core
from aislewise.operators.ratings import binarize, scale_min_max
from aislewise.plans.features import make_features
from aislewise.plans.prepare import prepare
from aislewise.queries.inputs import (
    K_CORE,
    INTERACTIONS,
    RATED_ROWS,
    RATING,
    k_core_sql,
    load_event_log,
    load_log_interactions,
    get_event_log_path,
    unpivot_ids_sql,
    split_sql,
)
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.tables import write_table

# Between the add-to-cart and purchase ratings, so only purchases get a positive label.
PURCHASE_THRESHOLD = 2.5

_MIN_MAX_RATING = """coalesce(
    (rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0), 0)"""
_BINARY_RATING = f"(rating >= {PURCHASE_THRESHOLD})::DOUBLE"


def _sample_sql(relation: str) -> str:
    sort_key = "md5('sample:42:' || user_id)"
    return f"(FROM {relation} QUALIFY dense_rank() OVER (ORDER BY {sort_key}) <= 20000)"


def _reindexed_sql(relation: str, rating: str) -> str:
    return f"""
        SELECT row_id, dense_rank() OVER (ORDER BY first_of_user) - 1 AS user_idx,
               dense_rank() OVER (ORDER BY first_of_item) - 1 AS item_idx, {rating} AS rating
        FROM (
            SELECT *, min(row_id) OVER (PARTITION BY user_id) AS first_of_user,
                   min(row_id) OVER (PARTITION BY item_id) AS first_of_item
            FROM {relation})"""


def event_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event to its implicit rating, or null if the event type is unknown."""
    rating_col = event_weight(F.col("event")).alias("rating")
    return load_event_log(spark, data_dir).select("row_id", "event", rating_col)


EVENT_WEIGHTS_SQL = f"SELECT row_id, event, {RATING} AS rating FROM visitor_events"


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events of known types as user-item ratings."""
    return apply_event_weights(load_event_log(spark, data_dir))


LOAD_INTERACTIONS_SQL = f"SELECT * FROM {RATED_ROWS}"


def parquet_stage_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interactions to an intermediate Parquet table and read them back."""
    return write_table(
        load_log_interactions(spark, data_dir), new_scratch_path(spark, "interactions")
    )


PARQUET_STAGE_IO_SQL = f"SELECT * FROM {INTERACTIONS}"


def minmax_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions with ratings min-max scaled to [0, 1]."""
    return scale_min_max(load_log_interactions(spark, data_dir))


MINMAX_RATING_SQL = (
    f"SELECT * REPLACE ({_MIN_MAX_RATING} AS rating) FROM {INTERACTIONS}"
)


def binarize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions with binary ratings: 1 for a purchase and 0 otherwise."""
    return binarize(load_log_interactions(spark, data_dir), PURCHASE_THRESHOLD)


BINARIZE_RATING_SQL = (
    f"SELECT * REPLACE ({_BINARY_RATING} AS rating) FROM {INTERACTIONS}"
)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interactions for a deterministic uniform sample of 20,000 users."""
    return sampling.sample_users(load_log_interactions(spark, data_dir))


SAMPLE_USERS_SQL = f"SELECT * FROM {_sample_sql(INTERACTIONS)}"


def reindex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interactions with users and items indexed in order of first appearance."""
    return indexing.reindex(load_log_interactions(spark, data_dir))[0]


REINDEX_IDS_SQL = _reindexed_sql(INTERACTIONS, "rating")


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings from the 5-core's user and item indexes to their original ids."""
    return indexing.build_dictionaries(
        k_core(load_log_interactions(spark, data_dir).drop("rating"))
    )


ID_DICTIONARIES_SQL = f"""
    SELECT side, row_number() OVER (PARTITION BY side ORDER BY min(row_id)) - 1 AS idx,
           original_id, min(row_id) AS first_row_id
    FROM {unpivot_ids_sql(K_CORE)} GROUP BY side, original_id"""


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 5-core as model input, with min-max scaled ratings."""
    return indexing.preprocess(load_log_interactions(spark, data_dir))[0]


PREPROCESS_SQL = _reindexed_sql(K_CORE, _MIN_MAX_RATING)


def preprocess_binary_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 5-core as model input, with binary purchase labels as ratings."""
    binarize_purchases = partial(binarize, threshold=PURCHASE_THRESHOLD)
    return indexing.preprocess(
        load_log_interactions(spark, data_dir), binarize_purchases
    )[0]


PREPROCESS_BINARY_RATINGS_SQL = _reindexed_sql(K_CORE, _BINARY_RATING)


def prepare_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table (stage 1): filter to the 5-core, sample users, then filter again."""
    return prepare(
        spark, get_event_log_path(data_dir), new_scratch_path(spark, "clean")
    )


PREPARE_INTERACTIONS_SQL = f"SELECT * FROM {k_core_sql(_sample_sql(K_CORE))}"


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features (stage 2): the clean table with scaled ratings and contiguous indexes."""
    scratch_dir = new_scratch_path(spark, "features")
    return make_features(
        spark, f"{scratch_dir}/clean", scratch_dir, get_event_log_path(data_dir)
    )


BUILD_FEATURES_SQL = _reindexed_sql(f"({PREPARE_INTERACTIONS_SQL})", _MIN_MAX_RATING)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions with exactly 20% flagged as `is_test`."""
    interactions_df = load_log_interactions(spark, data_dir)
    return interactions_df.withColumn("is_test", sampling.is_test_row(interactions_df))


TRAIN_TEST_SPLIT_SQL = f"SELECT * FROM {split_sql(INTERACTIONS)}"


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-test interactions with exactly 10% flagged as `is_validation`."""
    train_df, _ = sampling.split_train_test(load_log_interactions(spark, data_dir))
    return train_df.withColumn("is_validation", sampling.is_validation_row(train_df))


VALIDATION_SPLIT_SQL = f"""
    SELECT * EXCLUDE (is_test), row_number() OVER (ORDER BY md5('val:42:' || row_id))
                                <= greatest(1, count(*) OVER () // 10) AS is_validation
    FROM {split_sql(INTERACTIONS)} WHERE NOT is_test"""


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each interaction to a `subset`: train, validation or test."""
    return sampling.assign_subsets(load_log_interactions(spark, data_dir))


TRAIN_VALIDATION_TEST_SPLIT_SQL = f"""
    SELECT rows.*, CASE WHEN is_validation THEN 'validation' WHEN NOT is_validation THEN 'train'
                        ELSE 'test' END AS subset
    FROM {INTERACTIONS} rows LEFT JOIN ({VALIDATION_SPLIT_SQL}) USING (row_id)"""


def epoch_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each interaction to a mini-batch in each of the first two epochs."""
    return sampling.assign_minibatches(
        load_log_interactions(spark, data_dir), epochs=[1, 2]
    )
