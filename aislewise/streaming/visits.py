"""Streaming sessionization by event time, with late interactions routed to a separate table.

Spark's built-in watermark advances once per micro-batch and silently drops late rows, and its
session windows send all of a user's rows to one task. Here the watermark advances per row, so
results are independent of batch boundaries, and open sessions are stored as fragments in an
ordinary distributed table.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.interactions import interactions
from aislewise.operators.sessions import (
    FRAGMENT_SCHEMA,
    MIN_TIMESTAMP_MS,
    SESSION_SCHEMA,
    TIMED_INTERACTION_SCHEMA,
    SessionConfig,
    to_session_fragments,
    fragments_to_sessions,
    flag_late_events,
    merge_fragments,
    late_events_to_sessions,
)
from aislewise.session import run_concurrently
from aislewise.sources import files
from aislewise.sources.commits import AppendTable, StateTable
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import EVENT_SCHEMA
from aislewise.streaming.feeds import FileStreamSource


class VisitStore:
    """Tables for `closed` sessions, `open` session fragments and `late` interactions.

    Each micro-batch commits to `closed` last, and its writes become visible only after that commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.closed = AppendTable(spark, f"{root}/closed", SESSION_SCHEMA)
        self.open = StateTable(spark, f"{root}/open", FRAGMENT_SCHEMA)
        self.late = AppendTable(spark, f"{root}/late", TIMED_INTERACTION_SCHEMA)

    def read(self) -> DataFrame:
        """Return all closed and open sessions, plus one row per late interaction."""
        next_batch_id = self.closed.next_commit()
        sessions_df = self.closed.read(next_batch_id).union(
            fragments_to_sessions(self.open.read(next_batch_id))
        )
        return sessions_df.union(late_events_to_sessions(self.late.read(next_batch_id)))

    def advance(
        self, batch_df: DataFrame, batch_id: int, rules: SessionConfig
    ) -> DataFrame:
        """Commit a micro-batch's late rows and open fragments, and return the sessions it closes."""
        watermark_state = files.read_json(
            self.spark, f"{self.root}/clock/{batch_id - 1}.json"
        )
        watermark_state = watermark_state or {
            "latest_ms": MIN_TIMESTAMP_MS,
            "last_row_id": None,
        }
        flagged = flag_late_events(batch_df, rules, watermark_state["latest_ms"])
        if flagged.count:
            first_row_id = flagged.metrics["first_row_id"]
            last_row_id = watermark_state["last_row_id"]
            if last_row_id is not None and first_row_id <= last_row_id:
                raise ValueError(
                    f"The feed is out of order: row_id {first_row_id} came after {last_row_id}"
                )
            watermark_state = flagged.metrics

        new_fragments_df = to_session_fragments(flagged.df.where("NOT is_late"))
        fragments_df = materialize(
            merge_fragments(self.open.read(batch_id).union(new_fragments_df), rules)
        ).df
        is_closed = rules.is_closed(watermark_state["latest_ms"])
        run_concurrently(
            self.spark,
            lambda: self.late.commit(
                batch_id, flagged.df.where("is_late").drop("is_late")
            ),
            lambda: self.open.commit(batch_id, fragments_df.where(~is_closed)),
        )
        files.write_json(
            self.spark, f"{self.root}/clock/{batch_id}.json", watermark_state
        )
        return fragments_to_sessions(fragments_df.where(is_closed))


def visitor_sessions(
    spark: SparkSession,
    feed: FileStreamSource,
    output_dir: str,
    rules: SessionConfig = SessionConfig(),
) -> DataFrame:
    """Sessionize a stream of events, routing late interactions to the `late` table.

    A session is appended to `closed` and evicted from state as soon as no on-time event can change
    it. The cost of a micro-batch therefore depends only on its own rows and the open sessions, not
    on how long the stream has run. `feed` must deliver rows in `row_id` order, or the query fails.
    """
    store = VisitStore(spark, output_dir)
    interactions_df = interactions(
        feed.read(spark, EVENT_SCHEMA), keep=["timestamp_ms", "event"]
    )
    feed.run_into(
        interactions_df,
        store.closed,
        output_dir,
        lambda *batch_args: store.advance(*batch_args, rules),
    )
    return store.read()
