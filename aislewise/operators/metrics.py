"""Error and ranking metrics for DataFrames with `rating` and `prediction` columns."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import is_finite, round_score
from aislewise.operators.ordering import SortOrder, top_k

DEFAULT_CUTOFF = 10

# Minimum scaled rating for a held-out row to count as relevant: an add-to-cart or a purchase.
RELEVANCE_THRESHOLD = 0.5

ERROR_METRICS = ("rmse", "mae")
RANKING_METRICS = ("precision_at_k", "recall_at_k")


def is_valid_prediction() -> Column:
    """Return whether a row's rating and prediction are both finite."""
    return is_finite(F.col("rating")) & is_finite(F.col("prediction"))


def residual(prediction: Column | str = "prediction") -> Column:
    """Return the prediction minus the rating."""
    return (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        "rating"
    )


def error_aggregates(errors: Column, prefix: str = "") -> list[Column]:
    """Return `rmse` and `mae` aggregate expressions over the non-null errors."""
    return [
        F.sqrt(F.avg(errors * errors)).alias(f"{prefix}rmse"),
        F.avg(F.abs(errors)).alias(f"{prefix}mae"),
    ]


def prediction_errors(
    predictions: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute RMSE and MAE per group over the `n_rows` valid rows; `n_skipped` counts the rest."""
    return predictions.groupBy(*by).agg(
        F.count_if(is_valid_prediction()).alias("n_rows"),
        F.count_if(~is_valid_prediction()).alias("n_skipped"),
        *error_aggregates(F.when(is_valid_prediction(), residual())),
        *extra_aggs,
    )


def prediction_sort_order(row_key: str) -> list[Column]:
    """Return a sort order by descending prediction, breaking ties by descending `row_key`."""
    return [F.desc("prediction"), F.desc(row_key)]


def top_k_predictions(
    predictions: DataFrame, by: Sequence[str], order: SortOrder, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the top `k` valid rows per group, with a `rank` column."""
    return top_k(predictions.where(is_valid_prediction()), order, k, by)


def prediction_metrics(
    predictions: DataFrame,
    by: Sequence[str] = (),
    order: SortOrder | None = None,
    k: int = DEFAULT_CUTOFF,
    relevance_threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Compute error metrics, precision@k and recall@k per group.

    All of a group's rows are ranked together, not per user. A zero denominator gives 0.
    """
    n_relevant = F.count_if(
        is_valid_prediction() & (F.col("rating") >= relevance_threshold)
    )
    totals = prediction_errors(predictions, by, n_relevant.alias("n_relevant"))
    top_k_df = top_k_predictions(
        predictions, by, order or prediction_sort_order("row_id"), k
    )
    hits = top_k_df.groupBy(*by).agg(n_relevant.alias("hits"))
    totals_with_hits = (
        totals.join(hits, [*by], "left")
        if by
        else totals.withColumn("hits", hits.scalar())
    )
    return totals_with_hits.withColumns(
        {
            "precision_at_k": F.zeroifnull(
                F.try_divide("hits", F.least("n_rows", F.lit(k)))
            ),
            "recall_at_k": F.zeroifnull(F.try_divide("hits", "n_relevant")),
        }
    ).drop("hits", "n_relevant")


def compare_with_baseline(
    predictions: DataFrame, mean_rating: float, k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row with four `neural_` metrics and four `baseline_` ones for a mean predictor."""
    models = {"neural": F.col("prediction"), "baseline": F.lit(mean_rating)}
    stack_expr = F.stack(
        F.lit(2), *[c for name, value in models.items() for c in (F.lit(name), value)]
    )
    stacked = predictions.select(
        "row_id", "rating", stack_expr.alias("model", "prediction")
    )
    order = [round_score("prediction").desc(), F.desc("row_id")]

    columns = []
    for model in models:
        for metric in ERROR_METRICS + RANKING_METRICS:
            value = F.max(F.when(F.col("model") == model, F.col(metric)))
            value = F.zeroifnull(value) if metric in RANKING_METRICS else value
            columns.append(value.alias(f"{model}_{metric}"))
    return prediction_metrics(stacked, ["model"], order, k).agg(*columns)


def user_ranking_metrics(
    predictions: DataFrame, by: Sequence[str], k: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute precision@k, recall@k and NDCG@k per user, averaged per group.

    Only users with a relevant item are included. Duplicate user-item pairs use their maximum rating
    and prediction.
    """
    user_keys = [*by, "user_id"]
    items = (
        predictions.where(is_valid_prediction())
        .groupBy(*user_keys, "item_id")
        .agg(
            (F.max("rating") >= RELEVANCE_THRESHOLD).alias("relevant"),
            F.max("prediction").alias("top"),
        )
    )
    item_counts = items.groupBy(user_keys).agg(
        F.count("top").alias("n_items"), F.count_if("relevant").alias("n_relevant")
    )
    hits = (
        top_k(items, [F.desc("top"), "item_id"], k, user_keys)
        .where("relevant")
        .groupBy(user_keys)
        .agg(
            F.count("*").alias("hits"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
        )
    )
    ideal_dcgs = F.lit(
        [0.0, *accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))]
    )
    has_relevant = F.col("n_relevant") > 0

    def mean_ratio(numerator: str, denominator: Column) -> Column:
        return F.avg(
            F.when(has_relevant, F.try_divide(F.zeroifnull(numerator), denominator))
        )

    ideal_dcg = ideal_dcgs[F.least("n_relevant", F.lit(k)).cast("int")]
    return (
        item_counts.join(hits, user_keys, "left")
        .groupBy(*by)
        .agg(
            F.count_if(has_relevant).alias("n_users"),
            mean_ratio("hits", F.least("n_items", F.lit(k))).alias("precision_at_k"),
            mean_ratio("hits", F.col("n_relevant")).alias("recall_at_k"),
            mean_ratio("gain", ideal_dcg).alias("ndcg_at_k"),
        )
    )
