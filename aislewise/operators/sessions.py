"""Gap-based sessionization of user interactions, with late event detection.

The inputs are interactions with `timestamp_ms` and `event`. A session is represented as fragments,
one per item, each carrying the session's time range. Fragments can be merged incrementally, and
even an unbounded crawler session is never collected into a single row or task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.events import CART, PURCHASE
from aislewise.operators.interactions import PAIR_COLUMNS
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.skew import find_hot_keys
from aislewise.sources.scratch import MaterializedTable, materialize

_TIME_RANGE_SCHEMA = "start_ms bigint, end_ms bigint"
TIMED_INTERACTION_SCHEMA = (
    "row_id bigint, timestamp_ms bigint, user_id bigint, item_id bigint, event string"
)
FRAGMENT_SCHEMA = (
    f"user_id bigint, item_id bigint, {_TIME_RANGE_SCHEMA}, first_row_id bigint, "
    "n_events bigint, n_carts bigint, n_purchases bigint"
)
SESSION_SCHEMA = (
    f"first_row_id bigint, user_id bigint, is_late boolean, {_TIME_RANGE_SCHEMA}, "
    "n_events bigint, n_items bigint, n_carts bigint, n_purchases bigint"
)

_MINUTE_MS = 60_000
# Sentinel for the maximum event time before any row has arrived.
MIN_TIMESTAMP_MS = -(1 << 62)


@dataclass(frozen=True)
class SessionConfig:
    """Session gap and allowed lateness. Inactivity longer than `gap_minutes` ends a session.

    An event is late if one that arrived before it is more than `lateness_minutes` newer.
    """

    gap_minutes: int = 30
    lateness_minutes: int = 24 * 60

    def __post_init__(self) -> None:
        if min(self.gap_minutes, self.lateness_minutes) < 0:
            raise ValueError("The gap and the allowed lateness must not be negative")

    def watermark(self, latest_ms: Column | int) -> Column | int:
        """Return the earliest event time that is not late, given the latest one seen."""
        return latest_ms - self.lateness_minutes * _MINUTE_MS

    def is_closed(self, latest_ms: int) -> Column:
        """Return a predicate for sessions that can no longer receive on-time events."""
        return (
            F.col("end_ms") < self.watermark(latest_ms) - self.gap_minutes * _MINUTE_MS
        )


def flag_late_events(
    df: DataFrame, config: SessionConfig, latest_ms: int = MIN_TIMESTAMP_MS
) -> MaterializedTable:
    """Drop rows with a null timestamp and add `is_late`, treating `row_id` as arrival order.

    `latest_ms` is the maximum event time seen before these rows. Each `row_id` range partition
    computes its own running maximum, which is then combined with that of the preceding partitions.
    The returned table's metrics are the updated `latest_ms`, `first_row_id` and `last_row_id`.
    """

    def add_running_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_max = pa.scalar(latest_ms)
        for batch in filter(len, batches):
            running_max = pc.cumulative_max(batch["timestamp_ms"], current_max)
            current_max = running_max[-1]
            yield batch.append_column("latest_ms", running_max)

    events_df = df.where("timestamp_ms IS NOT NULL").select(
        "row_id", F.col("timestamp_ms").cast("long"), *PAIR_COLUMNS, "event"
    )
    sorted_df = events_df.repartitionByRange("row_id").sortWithinPartitions("row_id")
    running_max_df = sorted_df.mapInArrow(
        add_running_max, f"{TIMED_INTERACTION_SCHEMA}, latest_ms bigint"
    )
    materialized = materialize(
        running_max_df.withColumn("part", F.spark_partition_id()),
        latest_ms=F.greatest(F.max("latest_ms"), F.lit(latest_ms)),
        first_row_id=F.min("row_id"),
        last_row_id=F.max("row_id"),
    )
    max_by_partition = dict(materialized.df.groupBy("part").max("latest_ms").collect())
    ordered_maxima = (
        max_by_partition.get(i, MIN_TIMESTAMP_MS)
        for i in range(max(max_by_partition, default=0))
    )
    prefix_max_sql = ", ".join(
        f"{ts}L" for ts in accumulate(ordered_maxima, max, initial=latest_ms)
    )
    watermark = config.watermark(
        F.expr(f"greatest(latest_ms, array({prefix_max_sql})[part])")
    )
    is_late = (F.col("timestamp_ms") < watermark).alias("is_late")
    return replace(materialized, df=materialized.df.select(*events_df.columns, is_late))


def to_session_fragments(df: DataFrame) -> DataFrame:
    """Convert each interaction to a single-event session fragment."""
    return df.select(
        *PAIR_COLUMNS,
        *(F.col("timestamp_ms").alias(name) for name in ("start_ms", "end_ms")),
        F.col("row_id").alias("first_row_id"),
        F.lit(1).cast("long").alias("n_events"),
        (F.col("event") == CART).cast("long").alias("n_carts"),
        (F.col("event") == PURCHASE).cast("long").alias("n_purchases"),
    )


def merge_fragments(fragments: DataFrame, config: SessionConfig) -> DataFrame:
    """Merge each user's sessions that overlap or are within the session gap of each other.

    Fragments of non-hot users are shuffled once and merged within their partition. For hot users,
    time is split into buckets as wide as the gap. Fragments that start in the same bucket belong
    to the same session, so the window that detects gaps processes only one row per bucket.
    """
    gap_ms = config.gap_minutes * _MINUTE_MS
    fragments = fragments.where("user_id IS NOT NULL")

    def aggregate_fragments(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_COLUMNS, "start_ms", "end_ms").agg(
            *_session_aggregates()
        )

    (hot_keys,) = find_hot_keys(fragments, ["user_id"])
    non_hot_df = aggregate_fragments(
        _expand_to_session_bounds(fragments.where(~hot_keys.is_hot()), gap_ms)
    )
    if not hot_keys.hashes:
        return non_hot_df
    time_bucket = F.floor(F.col("start_ms") / (gap_ms + 1))
    hot_df = fragments.where(hot_keys.is_hot()).withColumn("cell", time_bucket)
    buckets_df = hot_df.groupBy("user_id", "cell").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )
    session_bounds = KeyedTable.computed(
        _expand_to_session_bounds(buckets_df, gap_ms), "user_id", "cell"
    )
    return non_hot_df.union(
        aggregate_fragments(
            lookup_join(hot_df.drop("start_ms", "end_ms"), session_bounds)
        )
    )


def _expand_to_session_bounds(df: DataFrame, gap_ms: int) -> DataFrame:
    """Replace each row's `start_ms` and `end_ms` with the bounds of its session."""
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        F.coalesce(F.col("start_ms") - prev_max_end > gap_ms, F.lit(True)),
        F.col("start_ms"),
    )
    return (
        df.withColumn("opening", session_start)
        .withColumn("start_ms", F.max("opening").over(user_window))
        .withColumn(
            "end_ms", F.max("end_ms").over(Window.partitionBy("user_id", "start_ms"))
        )
        .drop("opening")
    )


def fragments_to_sessions(fragments: DataFrame) -> DataFrame:
    """Aggregate merged fragments into one `SESSION_SCHEMA` row per session."""
    grouped = fragments.groupBy("user_id", "start_ms", "end_ms")
    return _to_session_schema(
        grouped.agg(*_session_aggregates(), F.count("*").alias("n_items")),
        is_late=False,
    )


def late_events_to_sessions(late_df: DataFrame) -> DataFrame:
    """Convert each late event to its own `SESSION_SCHEMA` row."""
    return _to_session_schema(
        to_session_fragments(late_df).withColumn("n_items", F.col("n_events")),
        is_late=True,
    )


def sessionize(df: DataFrame, config: SessionConfig = SessionConfig()) -> DataFrame:
    """Return the sessions and late events of a full log, counting each interaction in one row."""
    flagged_df = flag_late_events(df, config).df
    on_time_fragments = merge_fragments(
        to_session_fragments(flagged_df.where("NOT is_late")), config
    )
    return fragments_to_sessions(on_time_fragments).union(
        late_events_to_sessions(flagged_df.where("is_late"))
    )


def _session_aggregates() -> list[Column]:
    counts = [
        F.sum(name).alias(name) for name in ("n_events", "n_carts", "n_purchases")
    ]
    return [F.min("first_row_id").alias("first_row_id"), *counts]


def _to_session_schema(sessions_df: DataFrame, is_late: bool) -> DataFrame:
    column_names = [field.split()[0] for field in SESSION_SCHEMA.split(",")]
    return sessions_df.withColumn("is_late", F.lit(is_late)).select(column_names)
