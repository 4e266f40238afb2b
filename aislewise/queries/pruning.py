"""Queries for k-cores and connected components of the interaction graph."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.components import component_sizes
from aislewise.operators.interactions import apply_event_weights
from aislewise.operators.kcore import k_core, prune_once
from aislewise.plans.reports import pruning_impact, threshold_sweep
from aislewise.queries.inputs import (
    K_CORE,
    INTERACTIONS,
    RATED_ROWS,
    k_core_sql,
    load_event_log,
    load_log_interactions,
)

_SIZE_AGGREGATES = """
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items"""


def min_support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one pass of minimum-support filtering, first to users and then to items."""
    return prune_once(load_log_interactions(spark, data_dir))


MIN_SUPPORT_FILTER_SQL = f"""
    SELECT * FROM (FROM {INTERACTIONS} QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
    QUALIFY count(*) OVER (PARTITION BY item_id) >= 5"""


def kcore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest subset with at least five interactions per user and item."""
    return k_core(load_log_interactions(spark, data_dir))


KCORE_FILTER_SQL = f"SELECT * FROM {K_CORE}"


def kcore_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users and items before and after pruning to the 5-core."""
    rated_df = apply_event_weights(load_event_log(spark, data_dir)).drop("rating")
    return pruning_impact(rated_df, k_core(rated_df))


KCORE_IMPACT_SQL = f"""
    SELECT 'before' AS stage, {_SIZE_AGGREGATES} FROM {RATED_ROWS}
    UNION ALL SELECT 'after', {_SIZE_AGGREGATES} FROM {K_CORE}"""


def kcore_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data k-core pruning retains at several thresholds, to help choose k."""
    return threshold_sweep(load_log_interactions(spark, data_dir).drop("rating"))


KCORE_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {k} AS k, {_SIZE_AGGREGATES},
           count(*) / nullif((SELECT count(*) FROM {INTERACTIONS}), 0) AS kept_share,
           n_rows / nullif(n_users * n_items, 0) AS density
    FROM {k_core_sql(INTERACTIONS, k)}""" for k in (1, 2, 3, 5, 10, 20))


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the user-item graph's connected components.

    Collaborative filtering signal cannot propagate between components.
    """
    return component_sizes(load_log_interactions(spark, data_dir))
