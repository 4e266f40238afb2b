"""Incremental ingestion of event batches into a stored log, and maintenance of its derived tables.

Each batch that changes the log produces one commit. Commit n of a derived table reflects commit n
of the log, so an interrupted run can resume the pending work without applying anything twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.activity import count_rows_per_id
from aislewise.operators.changes import (
    StagedDelivery,
    before_and_after,
    require_same_schema,
)
from aislewise.operators.indexing import new_entries
from aislewise.operators.interactions import INTERACTION_SCHEMA, interactions
from aislewise.operators.kcore import DEFAULT_K, k_core
from aislewise.operators.profiling import daily_counts
from aislewise.sources.commits import AppendTable, OverwriteTable, UpsertTable
from aislewise.sources.event_log import read_incoming_events
from aislewise.sources.scratch import materialize, scratch_scope
from aislewise.sources.tables import EVENT_SCHEMA, require_columns, build_range_filter


class EventStore:
    """The event `log` and its `daily_counts`, id `dictionaries` and k-`core`, in one directory."""

    def __init__(self, spark: SparkSession, root: str, k: int = DEFAULT_K):
        self.k = k
        self.log = UpsertTable(
            spark, f"{root}/log", EVENT_SCHEMA, ["row_id"], clustered=True
        )
        self.daily_counts = UpsertTable(
            spark, f"{root}/daily_counts", "day date, n bigint", ["day"]
        )
        self.dictionaries = AppendTable(
            spark, f"{root}/dictionaries", "side string, idx bigint, original_id bigint"
        )
        self.core = OverwriteTable(spark, f"{root}/core_{k}", INTERACTION_SCHEMA)

    def start_from(self, events_df: DataFrame) -> None:
        """Initialize the log with a copy of `events_df`, unless the log already exists."""
        require_columns(events_df, self.log.columns, "The event log")
        self.log.commit(0, events_df)

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch by `row_id` and return the changed rows with their `outcome`.

        Raises `ValueError` without modifying the log if the batch has conflicting rows per `row_id`.
        """
        log_df = self.log.read()
        require_same_schema(batch_df, log_df)
        staged = StagedDelivery.of(batch_df)
        changes = materialize(staged.changes_to(log_df))
        if changes.count:
            self.log.commit(self.log.next_commit(), changes.df, ranges=staged.ranges)
        return changes.df

    def refresh_daily_counts(self) -> None:
        """Apply pending commits to the daily counts, adding new rows and subtracting replaced ones."""
        for commit_id in range(self.daily_counts.next_commit(), self.log.next_commit()):
            upserted_df = self.log.changes(commit_id)
            candidates_df = self.log.read(before=commit_id).where(
                build_range_filter(self.log.ranges(commit_id), "row_id")
            )
            replaced_df = candidates_df.join(upserted_df, "row_id", "left_semi")
            signed_counts_df = daily_counts(upserted_df).union(
                daily_counts(replaced_df).select("day", -F.col("n"))
            )
            deltas_df = (
                signed_counts_df.groupBy("day")
                .agg(F.sum("n").alias("delta"))
                .where("delta != 0")
            )
            updated_df = deltas_df.join(self.daily_counts.read(), "day", "left")
            updated_df = updated_df.withColumn("n", F.zeroifnull("n") + F.col("delta"))
            self.daily_counts.commit(commit_id, updated_df, deleted=F.col("n") == 0)

    def extend_dictionaries(self, events_df: DataFrame) -> None:
        """Assign the next indexes to ids in `events_df` that are not yet in the dictionaries."""
        new_entries_df = new_entries(self.dictionaries.read(), interactions(events_df))
        if not new_entries_df.isEmpty():
            self.dictionaries.commit(self.dictionaries.next_commit(), new_entries_df)

    def refresh_core(self, commit_id: int | None = None) -> DataFrame:
        """Store and return the k-core of the log as of a commit, by default the latest.

        It is recomputed from the full log, since one new row can restore any number of pruned rows.
        """
        commit_id = self.log.commits()[-1] if commit_id is None else commit_id
        if not self.core.has_commit(commit_id):
            interactions_df = interactions(self.log.read(before=commit_id + 1))
            with scratch_scope(self.core.spark):
                self.core.commit(
                    commit_id, k_core(interactions_df, self.k, read_once=True)
                )
        return self.core.changes(commit_id)


def diff_cores(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the users and items whose row count differs between two k-cores."""
    join_keys = ["side", "original_id"]
    joined_df = before_and_after(
        count_rows_per_id(before_df), count_rows_per_id(after_df), join_keys
    )
    return joined_df.where("n_before != n_after").toDF(
        *join_keys, "rows_before", "rows_after"
    )


def deliver(
    spark: SparkSession, delivery_path: str, store_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Upsert a batch of events into the log and update its daily counts, dictionaries and k-core.

    The first batch initializes the log. Every event needs a unique `row_id`, even in CSV input,
    because an existing `row_id` is treated as an update. Returns inserted and updated row counts.
    """
    store = EventStore(spark, store_dir, k)
    batch_df = read_incoming_events(spark, delivery_path)
    changes_df = store.merge(batch_df)
    if store.log.commits():
        store.refresh_daily_counts()
        store.extend_dictionaries(batch_df)
        store.refresh_core()
    return changes_df.groupBy("outcome").agg(F.count("*").alias("n"))
