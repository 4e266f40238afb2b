"""Table maintenance queries that apply incoming event batches and erasure requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.changes import before_and_after
from aislewise.operators.indexing import dictionary_sizes
from aislewise.plans.deliveries import EventStore, diff_cores
from aislewise.plans.erase import PERSONAL_DATA_TABLES, erase
from aislewise.queries.inputs import (
    K_CORE,
    INCOMING_INTERACTIONS,
    INTERACTIONS,
    UTC_DAY,
    k_core_sql,
    load_incoming_events,
    load_event_log,
    interactions_sql,
    unpivot_ids_sql,
)
from aislewise.session import run_concurrently
from aislewise.sources.scratch import new_scratch_path

_MERGED_LOG = """(
    SELECT * FROM visitor_events ANTI JOIN incoming_events USING (row_id)
    UNION ALL SELECT DISTINCT * FROM incoming_events)"""


def _init_event_store(spark: SparkSession, data_dir: str) -> EventStore:
    store = EventStore(spark, new_scratch_path(spark, "events"))
    store.start_from(load_event_log(spark, data_dir))
    return store


def merge_incoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming batch and return the event log with each row's merge outcome."""
    store = _init_event_store(spark, data_dir)
    outcomes = store.merge(load_incoming_events(spark, data_dir)).select(
        "row_id", "outcome"
    )
    return (
        store.log.read()
        .join(outcomes, "row_id", "left")
        .fillna("unchanged", ["outcome"])
    )


MERGE_INCOMING_EVENTS_SQL = f"""
    SELECT merged.*, CASE WHEN stored.row_id IS NULL THEN 'inserted'
                          WHEN merged IS DISTINCT FROM stored THEN 'updated'
                          ELSE 'unchanged' END AS outcome
    FROM {_MERGED_LOG} merged LEFT JOIN visitor_events stored ON stored.row_id = merged.row_id"""


def extend_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's ID dictionaries extended with the incoming batch's new users and items."""
    store = EventStore(spark, new_scratch_path(spark, "events"))
    store.extend_dictionaries(load_event_log(spark, data_dir))
    initial_sizes = dictionary_sizes(store.dictionaries.read())
    store.extend_dictionaries(load_incoming_events(spark, data_dir))
    n_existing = F.when(F.col("side") == "user", initial_sizes["user"]).otherwise(
        initial_sizes["item"]
    )
    is_new = (F.col("idx") >= n_existing).alias("is_new")
    return store.dictionaries.read().select("side", "original_id", "idx", is_new)


EXTEND_ID_DICTIONARIES_SQL = f"""
    SELECT side, original_id, row_number() OVER (PARTITION BY side ORDER BY first) - 1 AS idx,
           first.is_new
    FROM (
        SELECT side, original_id, min(struct_pack(is_new, row_id)) AS first
        FROM (SELECT *, false AS is_new FROM {unpivot_ids_sql(INTERACTIONS)}
              UNION ALL SELECT *, true FROM {unpivot_ids_sql(INCOMING_INTERACTIONS)})
        GROUP BY ALL)"""


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored daily counts before and after merging the incoming batch."""
    store = _init_event_store(spark, data_dir)
    store.refresh_daily_counts()
    counts_before = store.daily_counts.read()
    store.merge(load_incoming_events(spark, data_dir))
    store.refresh_daily_counts()
    comparison_df = before_and_after(counts_before, store.daily_counts.read(), ["day"])
    return comparison_df.withColumn("changed", F.col("n_before") != F.col("n_after"))


REFRESH_DAILY_COUNTS_SQL = f"""
    SELECT {UTC_DAY} AS day, count(*) FILTER (NOT merged) AS n_before,
           count(*) FILTER (merged) AS n_after, n_before <> n_after AS changed
    FROM (SELECT *, false AS merged FROM visitor_events UNION ALL SELECT *, true FROM {_MERGED_LOG})
    WHERE timestamp_ms IS NOT NULL GROUP BY day"""


def refresh_kcore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and items that the incoming batch adds, removes or changes in the 5-core."""
    store = _init_event_store(spark, data_dir)

    def merge_and_refresh() -> DataFrame | None:
        changes = store.merge(load_incoming_events(spark, data_dir))
        return None if changes.isEmpty() else store.refresh_core()

    core_before, core_after = run_concurrently(
        spark, lambda: store.refresh_core(0), merge_and_refresh
    )
    return diff_cores(core_before, core_before if core_after is None else core_after)


REFRESH_KCORE_SQL = f"""
    SELECT side, original_id, count(*) FILTER (NOT merged) AS rows_before,
           count(*) FILTER (merged) AS rows_after
    FROM (SELECT *, false AS merged FROM {unpivot_ids_sql(K_CORE)}
          UNION ALL SELECT *, true FROM {unpivot_ids_sql(k_core_sql(interactions_sql(_MERGED_LOG)))})
    GROUP BY side, original_id HAVING rows_before <> rows_after"""


def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge visitors with erasure requests and return the deleted row counts per visitor."""
    return erase(spark, data_dir, new_scratch_path(spark, "purged"))


_DELETED_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {table} t WHERE t.{column} = asked.visitorid) AS {audit_column}"
    for table, (column, audit_column) in PERSONAL_DATA_TABLES.items()
)

ERASE_VISITORS_SQL = f"""
    SELECT *, {_DELETED_COUNTS}
    FROM (SELECT visitorid, count(*) AS n_requests FROM erasure_requests GROUP BY ALL) asked
    WHERE visitorid IS NOT NULL"""
