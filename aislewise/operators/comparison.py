"""Comparison of model versions based on their logged predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import is_finite, round_score
from aislewise.functions.seeded import DEFAULT_SEED
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.metrics import (
    RELEVANCE_THRESHOLD,
    residual,
    error_aggregates,
    is_valid_prediction,
)
from aislewise.sources.scratch import materialize

# Minimum event counts for the medium and high user activity bands.
MEDIUM_ACTIVITY, HIGH_ACTIVITY = 5, 20

_BOOTSTRAP_BUCKETS = 4096


def _with_mean_rating(predictions_df: DataFrame) -> DataFrame:
    means_df = predictions_df.groupBy("model_version").agg(
        F.avg("rating").alias("mean_rating")
    )
    return lookup_join(predictions_df, KeyedTable.computed(means_df, "model_version"))


def select_best_version(versions_df: DataFrame) -> DataFrame:
    """Return the version with the lowest finite `rmse`, if any, breaking ties by newest version."""
    valid_df = versions_df.where(is_finite(F.col("rmse")))
    return valid_df.orderBy(round_score("rmse"), F.desc("model_version")).limit(1)


def compare_on_common_rows(predictions_df: DataFrame) -> DataFrame:
    """Compare each version's errors with the mean baseline on the rows scored by every version."""
    valid_df = predictions_df.where(is_valid_prediction()).select(
        "test_row_id", "model_version", "rating", "prediction"
    )
    versions = materialize(valid_df.select("model_version").distinct())
    n_versions = F.count("*").over(Window.partitionBy("test_row_id"))
    common_df = (
        valid_df.withColumn("n", n_versions)
        .where(F.col("n") == versions.count)
        .drop("n")
    )
    errors_df = (
        _with_mean_rating(materialize(common_df).df)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_rows"),
            *error_aggregates(residual()),
            *error_aggregates(residual("mean_rating"), "baseline_"),
        )
    )
    comparison_df = materialize(versions.df.join(errors_df, "model_version", "left")).df
    best_version = select_best_version(comparison_df).select("model_version").scalar()
    return comparison_df.withColumns(
        {
            "n_rows": F.zeroifnull("n_rows"),
            "is_best": F.col("model_version").eqNullSafe(best_version),
        }
    )


def errors_by_segment(predictions_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute each version's bias, MAE and RMSE by relevance and user activity in `events_df`."""
    activity_band = F.when(F.col("count") >= HIGH_ACTIVITY, "high").otherwise("medium")
    active_users_df = (
        events_df.groupBy(F.col("visitorid").alias("user_id"))
        .count()
        .where(F.col("count") >= MEDIUM_ACTIVITY)
        .select("user_id", activity_band.alias("activity_band"))
    )
    segmented_df = lookup_join(
        predictions_df.where(is_valid_prediction()),
        KeyedTable.computed(active_users_df, "user_id"),
        how="left",
    )
    rmse, mae = error_aggregates(residual())
    return segmented_df.groupBy(
        "model_version",
        F.coalesce("activity_band", F.lit("low")).alias("activity_band"),
        (F.col("rating") >= RELEVANCE_THRESHOLD).alias("relevant"),
    ).agg(F.count("*").alias("n_rows"), F.avg(residual()).alias("bias"), mae, rmse)


def bootstrap_gain_intervals(
    predictions_df: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each version's RMSE gain over the mean baseline, with a bootstrap interval by user.

    Users are hashed into a fixed number of buckets and the buckets are resampled. Buckets are as
    independent as users, so the confidence interval is equivalent, but the resampling cost does not
    grow with the user count (Chamandy et al., "Estimating uncertainty for massive data streams",
    2012).
    """
    sum_cols = ["n_rows", "model_loss", "baseline_loss"]
    user_losses_df = (
        _with_mean_rating(predictions_df.where(is_valid_prediction()))
        .groupBy("model_version", "user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(residual() ** 2).alias("model_loss"),
            F.sum(residual("mean_rating") ** 2).alias("baseline_loss"),
        )
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user_id"), _BOOTSTRAP_BUCKETS).alias(
        "bucket"
    )
    buckets_df = user_losses_df.groupBy("model_version", bucket).agg(
        F.count("*").alias("n_users"), *[F.sum(name).alias(name) for name in sum_cols]
    )

    def bootstrap_version(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        sums = np.stack([table[name].to_numpy() for name in sum_cols])
        rng = np.random.default_rng(seed)
        n_buckets = table.num_rows

        def compute_gain(sample: np.ndarray) -> float:
            n_rows, model_loss, baseline_loss = sample.sum(axis=1)
            return np.sqrt(baseline_loss / n_rows) - np.sqrt(model_loss / n_rows)

        gains = [
            compute_gain(sums.take(rng.integers(n_buckets, size=n_buckets), 1))
            for _ in range(n_resamples)
        ]
        low, high = np.quantile(gains, [(1 - confidence) / 2, (1 + confidence) / 2])
        return pa.table(
            {
                "model_version": table["model_version"][:1],
                "n_users": [table["n_users"].to_numpy().sum()],
                "gain": [compute_gain(sums)],
                "gain_low": [low],
                "gain_high": [high],
            }
        )

    schema = "model_version bigint, n_users bigint, gain double, gain_low double, gain_high double"
    intervals_df = buckets_df.groupBy("model_version").applyInArrow(
        bootstrap_version, schema
    )
    return intervals_df.withColumns(
        {bound: round_score(bound) for bound in ("gain_low", "gain_high")}
    )
