"""Conversion of raw events to interactions: `row_id, user_id, item_id, rating`."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.events import EVENT_WEIGHTS, event_weight
from aislewise.sources.tables import require_columns

INTERACTION_SCHEMA = "row_id bigint, user_id bigint, item_id bigint, rating double"

# The two sides of the interaction graph and their id columns.
ID_COLUMN_BY_SIDE = {"user": "user_id", "item": "item_id"}
PAIR_COLUMNS = list(ID_COLUMN_BY_SIDE.values())


class EventColumns(NamedTuple):
    """Column names of an event log. `row_id` is unique and defines the row order."""

    row_id: str = "row_id"
    user: str = "visitorid"
    event: str = "event"
    item: str = "itemid"


def apply_event_weights(
    events_df: DataFrame,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    columns: EventColumns = EventColumns(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map events to ratings, dropping types without a weight. Duplicates and null ids are kept."""
    require_columns(events_df, [*columns, *keep], "The event log")
    event_type = F.col(columns.event)
    return events_df.where(event_type.isin(list(weights))).select(
        F.col(columns.row_id).cast("long").alias("row_id"),
        *keep,
        F.col(columns.user).cast("long").alias("user_id"),
        F.col(columns.item).cast("long").alias("item_id"),
        event_weight(event_type, weights).alias("rating"),
    )


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `user_id` or `item_id`."""
    return df.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def interactions(
    events_df: DataFrame,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert events to rated interactions with non-null user and item ids."""
    return drop_null_ids(apply_event_weights(events_df, weights, keep=keep))


def normalize_id_columns(events_df: DataFrame) -> DataFrame:
    """Rename the id columns of raw events to match the interaction schema."""
    return events_df.withColumnsRenamed({"visitorid": "user_id", "itemid": "item_id"})


def unpivot_ids(df: DataFrame, *keep: Column | str) -> DataFrame:
    """Unpivot non-null ids into `side, original_id` rows, so one pass can process both sides."""
    stacked_ids = F.stack(F.lit(2), F.lit("user"), "user_id", F.lit("item"), "item_id")
    return df.select(stacked_ids.alias("side", "original_id"), *keep).where(
        "original_id IS NOT NULL"
    )
