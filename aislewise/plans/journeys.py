"""Customer journey reports. Each job writes one table and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.events import CART, PURCHASE
from aislewise.operators.attribution import DEFAULT_WINDOW_HOURS, attribute_purchases
from aislewise.operators.audiences import weekly_retention
from aislewise.operators.baskets import DEFAULT_MIN_BASKETS, item_associations
from aislewise.operators.interactions import interactions
from aislewise.operators.sessions import SessionConfig, sessionize
from aislewise.sources import files
from aislewise.sources.event_log import read_event_log
from aislewise.sources.tables import write_table

_EVENT_COLUMNS = "timestamp_ms", "event"


def visits(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    rules: SessionConfig = SessionConfig(),
) -> DataFrame:
    """Sessionize a stored event log, producing the same result as the streaming job."""
    interactions_df = _load_interactions(
        spark, events_path, output_path, *_EVENT_COLUMNS
    )
    return write_table(sessionize(interactions_df, rules), output_path)


def attribute(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    window_hours: int = DEFAULT_WINDOW_HOURS,
) -> DataFrame:
    """Attribute each purchase to the buyer's views in the preceding `window_hours`."""
    interactions_df = _load_interactions(
        spark, events_path, output_path, *_EVENT_COLUMNS
    )
    return write_table(attribute_purchases(interactions_df, window_hours), output_path)


def retention(spark: SparkSession, events_path: str, output_path: str) -> DataFrame:
    """Compute weekly cohort retention for all visitors and for new visitors."""
    interactions_df = _load_interactions(
        spark, events_path, output_path, "timestamp_ms"
    )
    return write_table(weekly_retention(interactions_df), output_path)


def bought_together(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    min_baskets: int = DEFAULT_MIN_BASKETS,
) -> DataFrame:
    """Find item pairs that the same visitors add to cart or purchase, with confidence and lift."""
    interactions_df = _load_interactions(spark, events_path, output_path, "event")
    basket_events_df = interactions_df.where(F.col("event").isin(CART, PURCHASE))
    return write_table(item_associations(basket_events_df, min_baskets), output_path)


def _load_interactions(
    spark: SparkSession, events_path: str, output_path: str, *extra_columns: str
) -> DataFrame:
    files.require_no_path_overlap(spark, output_path, events_path)
    return interactions(read_event_log(spark, events_path), keep=extra_columns)
