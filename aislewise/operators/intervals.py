"""Time-range filtering and aggregation without range joins.

A range join between a crawler's million rows and a thousand of its other rows would produce a
billion pairs. Instead, each interval becomes a start and an end event, and a sweep-line pass over
the events computes running aggregates of the intervals active at each timestamp. Input rows must
have their timestamp in the `time` column.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.skew import HotKeys

# Aggregate functions by column name. Each must be able to merge its own partial results, as
# `F.sum` and `F.min` can.
Aggregates = Mapping[str, Callable[[str], Column]]

DEFAULT_SLICE_MS = 3_600_000


def filter_to_lookback_window(
    df: DataFrame, anchors_df: DataFrame, keys: Sequence[str], lookback_ms: int
) -> DataFrame:
    """Keep rows that may be up to `lookback_ms` before a row of `anchors_df` with the same keys.

    Time is bucketed by the lookback length, which turns the range join into an equi-join. The
    filter is approximate: rows up to twice as far back, or later in the anchor's bucket, also pass.
    """
    bucket = F.floor(F.col("time") / (lookback_ms + 1))
    anchor_buckets_df = anchors_df.select(
        *keys, F.explode(F.array(bucket - 1, bucket)).alias("_bucket")
    )
    bucket_lookup = KeyedTable.computed(anchor_buckets_df.distinct(), *keys, "_bucket")
    return lookup_join(
        df.withColumn("_bucket", bucket), bucket_lookup, how="left_semi"
    ).drop("_bucket")


def aggregate_timeline(
    event_dfs: Sequence[DataFrame],
    hot_keys: HotKeys,
    *,
    now: Aggregates,
    so_far: Aggregates,
    ahead: Aggregates,
    slice_length: int = DEFAULT_SLICE_MS,
) -> DataFrame:
    """Aggregate events to one row per `hot_keys.keys` and `time`, treating missing columns as null.

    Each column is aggregated over the key's events at that time (`now`), up to and including it
    (`so_far`), or after it (`ahead`). To mitigate skew, a hot key's timeline is split into slices
    that are processed by separate tasks. Each slice gets an extra event with a null time, which
    carries the aggregates of the other slices.
    """
    keys = hot_keys.keys

    def build_agg_exprs(aggregates: Aggregates) -> list[Column]:
        return [agg_func(name).alias(name) for name, agg_func in aggregates.items()]

    def build_running_exprs(
        base_window: WindowSpec, order_col: str, forward_end: int
    ) -> dict[str, Column]:
        forward = base_window.orderBy(F.asc_nulls_first(order_col))
        backward = base_window.orderBy(F.desc_nulls_first(order_col))
        return {
            name: agg_func(name).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for aggregates, window, frame_end in (
                (so_far, forward, forward_end),
                (ahead, backward, -1),
            )
            for name, agg_func in aggregates.items()
        }

    all_events_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs
    )
    sliced_df = all_events_df.withColumn(
        "_slice", F.when(hot_keys.is_hot(), F.floor(F.col("time") / slice_length))
    )
    per_time_df = sliced_df.groupBy(*keys, "_slice", "time").agg(
        *build_agg_exprs({**now, **so_far, **ahead})
    )
    if hot_keys.hashes:
        by_slice = sliced_df.where(hot_keys.is_hot()).groupBy(*keys, "_slice")
        per_slice_df = by_slice.agg(*build_agg_exprs({**so_far, **ahead}))
        carryover_df = per_slice_df.withColumns(
            build_running_exprs(Window.partitionBy(*keys), "_slice", -1)
        )
        per_time_df = per_time_df.unionByName(carryover_df, allowMissingColumns=True)
    timeline_df = per_time_df.withColumns(
        build_running_exprs(Window.partitionBy(*keys, "_slice"), "time", 0)
    )
    return timeline_df.where("time IS NOT NULL").drop("_slice")
