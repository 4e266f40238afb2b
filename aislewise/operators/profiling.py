"""Exploratory profiling of a raw event log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from aislewise.functions.dates import utc_day, utc_time
from aislewise.functions.events import EVENT_WEIGHTS
from aislewise.functions.numeric import percent
from aislewise.operators.interactions import ID_COLUMN_BY_SIDE
from aislewise.operators.ordering import add_row_index
from aislewise.operators.statistics import describe
from aislewise.sources.scratch import materialize


def first_rows(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` rows of the log, with a human-readable `event_time`."""
    return (
        events.orderBy("row_id")
        .limit(n)
        .withColumn("event_time", utc_time("timestamp_ms"))
    )


def _is_populated(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and non-null and null counts. NaN counts as null."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(_is_populated(field)).alias("n_filled"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    profile = df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))
    return profile.withColumn("n_null", F.col("n_rows") - F.col("n_filled"))


def numeric_summary(events: DataFrame) -> DataFrame:
    """Compute summary statistics for all numeric columns except the positional `row_id`."""
    numeric_columns = [
        field.name for field in events.schema if isinstance(field.dataType, NumericType)
    ]
    return describe(events, [name for name in numeric_columns if name != "row_id"])


def _event_count(counted_in: str | None) -> Column:
    """Count events as rows, or as the sum of the `counted_in` column for pre-aggregated input."""
    return (F.sum(counted_in) if counted_in else F.count("*")).alias("n")


def count_by_day_and_event(events: DataFrame) -> DataFrame:
    """Pre-aggregate the log to one row per UTC day and event name, with the event count in `n`."""
    grouped = events.groupBy(utc_day("timestamp_ms").alias("day"), "event")
    return grouped.agg(F.min("timestamp_ms").alias("timestamp_ms"), _event_count(None))


def event_name_counts(events: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Count events per raw event name, including unknown names."""
    return (
        events.where(F.col("event").isNotNull())
        .groupBy("event")
        .agg(_event_count(counted_in))
    )


def event_name_shares(events: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Return each raw event name's count, percentage and rank.

    A broken tracker can send any number of distinct names, so the ranking is distributed.
    """
    counts = materialize(
        event_name_counts(events, counted_in), total=F.zeroifnull(F.sum("n"))
    )
    return add_row_index(counts.df, [F.desc("n"), "event"], "place").select(
        "event",
        "n",
        percent(F.col("n"), counts.metrics["total"]).alias("pct"),
        (F.col("place") + 1).alias("rank"),
    )


def count_funnel_stages(
    events: DataFrame, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Return the count and percentage of each known event type, including those that never occur."""
    counts = {stage: F.count_if(F.col("event") == stage) for stage in weights}
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(float(weights[stage])).alias("rating"),
            n.alias("n"),
            F.try_divide(100.0 * n, sum(counts.values())).alias("pct"),
        )
        for stage, n in counts.items()
    ]
    return events.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def with_day(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp and add the UTC `day`."""
    timestamped_df = events.where(F.col("timestamp_ms").isNotNull())
    return timestamped_df.withColumn("day", utc_day("timestamp_ms"))


def daily_counts(events: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Count events per UTC day, omitting days with no events."""
    return with_day(events).groupBy("day").agg(_event_count(counted_in))


def ranked_daily_counts(events: DataFrame, counted_in: str | None = None) -> DataFrame:
    """Return daily counts with `busiest_rank`. The unpartitioned window has only one row per day."""
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "day"))
    return daily_counts(events, counted_in).withColumn(
        "busiest_rank", rank.cast("long")
    )


def log_summary(per_id: DataFrame, tally: DataFrame) -> DataFrame:
    """Return one row with the log's size, matrix density and date range.

    Takes the outputs of `count_rows_per_id` and `count_by_day_and_event` to avoid rescanning the log.
    """
    ids = {
        side: F.when(F.col("side") == side, F.col("original_id"))
        for side in ID_COLUMN_BY_SIDE
    }
    id_counts = [F.count(ids[side]).alias(f"n_{side}s") for side in ID_COLUMN_BY_SIDE]
    id_space_sizes = [
        F.try_add(F.max(ids[side]), F.lit(1)).alias(f"{side}_slots")
        for side in ID_COLUMN_BY_SIDE
    ]
    totals = tally.agg(
        F.zeroifnull(F.sum("n")).alias("n_events"),
        F.count_distinct("event").alias("n_event_names"),
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    n_cells = F.col("ids.n_users").cast("double") * F.col("ids.n_items")
    return totals.withColumn(
        "ids", per_id.agg(F.struct(*id_counts, *id_space_sizes)).scalar()
    ).select(
        "n_events",
        "ids.n_users",
        "ids.n_items",
        "n_event_names",
        F.try_divide("n_events", n_cells).alias("density"),
        "ids.user_slots",
        "ids.item_slots",
        "n_days",
        "first_day",
        "last_day",
    )
