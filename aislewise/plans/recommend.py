"""Batch scoring and recommendation jobs for the production model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.events import CART, PURCHASE
from aislewise.models.recommending import (
    DEFAULT_LIST_LENGTH,
    DEFAULT_RECALL,
    recommend_popular,
    recommend_unseen,
)
from aislewise.models.shortlists import DEFAULT_CLUSTERS
from aislewise.models.store import ModelStore
from aislewise.operators.interactions import PAIR_COLUMNS, interactions
from aislewise.session import run_concurrently, get_shuffle_partitions
from aislewise.sources import files
from aislewise.sources.event_log import read_incoming_events, read_event_log
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import write_table


def bucket_model(
    spark: SparkSession, model_dir: str, output_dir: str, buckets: int | None = None
) -> DataFrame:
    """Copy the production model to a bucketed store, so scoring never shuffles its embeddings.

    Embeddings are bucketed by id, and `buckets` defaults to the number of shuffle partitions.
    Large models saved by this library already use this layout. Returns the new store's registry.
    """
    files.require_no_path_overlap(spark, output_dir, model_dir)
    source = ModelStore(spark, model_dir)
    target = ModelStore(spark, output_dir, model_dir)
    production_entry = source.registry.production()
    version = production_entry["model_version"] if production_entry else None
    if version in source.stored_versions():
        n_buckets = buckets or get_shuffle_partitions(spark)
        target.save(
            version, source.load(version), source.metadata(version), buckets=n_buckets
        )
    target.registry.set_production(version if target.metadata(version) else None)
    return target.registry.versions()


def score(
    spark: SparkSession,
    events_path: str,
    model_dir: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Score every interaction in a log with the production model and write the result.

    A user-item pair with a missing embedding gets a null score, or fails the job if `strict` is set.
    """
    interactions_df = interactions(read_event_log(spark, events_path)).drop("rating")
    model = ModelStore(spark, model_dir).production()
    scored_df = model.transform(
        interactions_df, on_missing="fail" if strict else "null"
    )
    return write_table(scored_df, output_path)


def recommend(
    spark: SparkSession,
    events_path: str,
    model_dir: str,
    output_path: str,
    k: int = DEFAULT_LIST_LENGTH,
    recall: float = DEFAULT_RECALL,
    clusters: int = DEFAULT_CLUSTERS,
) -> DataFrame:
    """Recommend the top `k` unseen items to every user known to the production model.

    The table at `output_path` is partitioned by `model_version`, and only this version's partition
    is overwritten. `recall` is the approximate fraction of rows that are in the exact top `k`,
    within each of the `clusters` user clusters; a `recall` of 1 gives exact results.
    """
    store = ModelStore(spark, model_dir)
    history_df = interactions(read_event_log(spark, events_path))
    recs_df = recommend_unseen(
        store.production(), history_df, k, recall, clusters=clusters
    )
    production_entry = store.registry.production()
    if production_entry is None:
        return recs_df
    return write_table(
        recs_df, f"{output_path}/model_version={production_entry['model_version']}"
    )


def hit_rate(
    spark: SparkSession,
    events_path: str,
    delivery_path: str,
    model_dir: str,
    summary_path: str,
    k: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Evaluate recommendations built from the log against a batch's new cart and purchase events.

    Returns one row per user with such events, with hit counts for the model (known users only) and
    for the popularity baseline. Totals for known and unknown users are written to
    `summary_path`.
    """
    log_df = read_event_log(spark, events_path)
    model = ModelStore(spark, model_dir).production()
    conversions_df = read_incoming_events(spark, delivery_path).where(
        F.col("event").isin(CART, PURCHASE)
    )
    new_conversions_df = interactions(conversions_df).join(
        log_df, "row_id", "left_anti"
    )
    targets_df = materialize(new_conversions_df.select(PAIR_COLUMNS).distinct()).df
    users_df = targets_df.groupBy("user_id").agg(F.count("*").alias("n_targets"))
    users_df = materialize(
        users_df.join(model.embeddings.known("user").df, "user_id", "left")
    ).df

    def count_hits(recs_df: DataFrame, prefix: str) -> DataFrame:
        flagged_df = recs_df.join(
            targets_df.withColumn("hit", F.lit(True)), PAIR_COLUMNS, "left"
        )
        ranked_items = F.sort_array(F.collect_list(F.struct("rank", "item_id")))[
            "item_id"
        ]
        agg_exprs = ranked_items.alias(f"{prefix}_items"), F.count("hit").alias(
            f"{prefix}_hits"
        )
        return flagged_df.groupBy("user_id").agg(*agg_exprs)

    history_df = interactions(log_df)
    user_ids_df = users_df.select("user_id")
    model_hits_df, popular_hits_df = run_concurrently(
        spark,
        lambda: count_hits(
            recommend_unseen(model, history_df, k, only_for=user_ids_df), "model"
        ),
        lambda: count_hits(recommend_popular(user_ids_df, history_df, k), "popular"),
    )
    is_known = F.col("user_known").isNotNull()
    joined_df = users_df.join(model_hits_df, "user_id", "left").join(
        popular_hits_df, "user_id", "left"
    )
    per_user_df = joined_df.select(
        "user_id",
        is_known.alias("user_known"),
        "n_targets",
        F.when(is_known, F.coalesce("model_items", F.array())).alias("model_items"),
        F.when(is_known, F.zeroifnull("model_hits")).alias("model_hits"),
        F.zeroifnull("popular_hits").alias("popular_hits"),
    )
    per_user_df = materialize(per_user_df).df

    totals = [
        F.sum(name).alias(name) for name in ("n_targets", "model_hits", "popular_hits")
    ]
    hit_rates = {
        f"{prefix}_hit_rate": F.col(f"{prefix}_hits") / F.col("n_targets")
        for prefix in ("model", "popular")
    }
    summary_df = per_user_df.groupBy("user_known").agg(
        F.count("*").alias("n_users"), *totals
    )
    summary_df = write_table(summary_df.withColumns(hit_rates), summary_path)
    hit_rates_df = F.broadcast(summary_df.select("user_known", *hit_rates))
    return per_user_df.join(hit_rates_df, "user_known").select(
        *per_user_df.columns, *hit_rates
    )
