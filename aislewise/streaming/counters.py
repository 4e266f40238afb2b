"""Streaming aggregations. No watermark is set, so late rows are always counted.

Rows are pre-aggregated in each task before they reach the state store, which mitigates skew from
hot keys. Only the keys that changed in a micro-batch are written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.events import CART, PURCHASE, VIEW
from aislewise.operators.activity import DEFAULT_TOP
from aislewise.operators.interactions import PAIR_COLUMNS, interactions
from aislewise.operators.metrics import prediction_errors
from aislewise.operators.ordering import top_k
from aislewise.operators.profiling import with_day
from aislewise.sources.commits import UpsertTable
from aislewise.sources.tables import EVENT_SCHEMA, SCHEMAS
from aislewise.streaming.feeds import FileStreamSource


def _upsert_running_totals(
    totals: DataFrame, keys: list[str], feed: FileStreamSource, output_dir: str
) -> DataFrame:
    schema = ", ".join(f"{name} {data_type}" for name, data_type in totals.dtypes)
    table = UpsertTable(totals.sparkSession, f"{output_dir}/table", schema, keys)
    return feed.run_into(totals, table, output_dir)


def daily_funnel(
    spark: SparkSession, feed: FileStreamSource, output_dir: str
) -> DataFrame:
    """Maintain daily counts of events, views, carts and purchases."""
    stages = {"n_views": VIEW, "n_carts": CART, "n_purchases": PURCHASE}
    counts = [
        F.count_if(F.col("event") == event).alias(name)
        for name, event in stages.items()
    ]
    by_day = with_day(feed.read(spark, EVENT_SCHEMA)).groupBy("day")
    totals = by_day.agg(F.count("*").alias("n_events"), *counts)
    totals = totals.withColumn("n_other", F.col("n_events") - sum(map(F.col, stages)))
    return _upsert_running_totals(totals, ["day"], feed, output_dir)


def daily_errors(
    spark: SparkSession, feed: FileStreamSource, output_dir: str
) -> DataFrame:
    """Maintain daily RMSE and MAE per model version from a stream of logged predictions."""
    keys = ["model_version", "day"]
    predictions = feed.read(spark, SCHEMAS["logged_predictions"]).where(
        "scored_at IS NOT NULL"
    )
    errors = prediction_errors(
        predictions.withColumn("day", F.to_date("scored_at")), keys
    )
    return _upsert_running_totals(
        errors.withColumnRenamed("n_skipped", "n_invalid"), keys, feed, output_dir
    )


def pair_ratings(
    spark: SparkSession, feed: FileStreamSource, output_dir: str
) -> DataFrame:
    """Maintain the maximum and latest rating for each user-item pair.

    The latest rating is chosen by event time, with nulls first, and ties are broken by `row_id`.
    """
    ratings = interactions(feed.read(spark, EVENT_SCHEMA), keep=["timestamp_ms"])
    latest = F.max(F.struct("timestamp_ms", "row_id", "rating"))
    pairs = ratings.groupBy(PAIR_COLUMNS).agg(
        F.count("*").alias("n_interactions"),
        F.max("rating").alias("max_rating"),
        latest["timestamp_ms"].alias("last_timestamp_ms"),
        latest["rating"].alias("last_rating"),
    )
    return _upsert_running_totals(pairs, PAIR_COLUMNS, feed, output_dir)


def daily_top_items(
    spark: SparkSession, feed: FileStreamSource, output_dir: str, k: int = DEFAULT_TOP
) -> DataFrame:
    """Maintain the top `k` items by event count for each day.

    Counts only increase, so an item outside both the stored top `k` and the micro-batch cannot
    enter the ranking. Each batch therefore ranks only its updated counts and the stored top `k`.
    """
    schema = "day date, rank int, item_id bigint, n bigint"
    table = UpsertTable(spark, f"{output_dir}/table", schema, ["day", "rank"])

    def compute_rank_updates(counts: DataFrame, _: int) -> DataFrame:
        current_top = table.read()
        candidates = counts.unionByName(current_top.drop("rank")).groupBy(
            "day", "item_id"
        )
        ranked = top_k(
            candidates.agg(F.max("n").alias("n")), [F.desc("n"), "item_id"], k, ["day"]
        )
        return ranked.join(current_top, table.columns, "left_anti")

    events = with_day(feed.read(spark, EVENT_SCHEMA)).where("itemid IS NOT NULL")
    counts = events.groupBy("day", F.col("itemid").alias("item_id")).agg(
        F.count("*").alias("n")
    )
    return feed.run_into(counts, table, output_dir, compute_rank_updates)
