"""Skew-safe ordering of the turns in conversations of any length.

Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text is
treated as empty, duplicate rows are kept, and rows with a null `conv_id` form one conversation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.ordering import add_row_index
from aislewise.sources.scratch import materialize

TURN_ORDER = ("turn", "role", "text")


def split_by_length(turns: DataFrame, max_turns: int) -> tuple[DataFrame, DataFrame]:
    """Split into conversations of up to `max_turns` turns and longer ones, which get a `position`.

    Positions are zero-based. They come from evenly range-partitioning the turns of all long
    conversations, so neither a single conversation nor duplicate rows can skew a task.
    """
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    filled_df = turns.select("conv_id", "turn", *filled_cols)
    # Unlike `conv_id`, its hash is never null, so it works as a join key for every conversation.
    keyed_df = filled_df.withColumn("key", F.xxhash64("conv_id"))
    long_keys = KeyedTable.computed(
        keyed_df.groupBy("key").count().where(F.col("count") > max_turns), "key"
    )
    if not long_keys.size_bytes:
        long_keys.discard()
        return filled_df, filled_df.limit(0).withColumn(
            "position", F.lit(0).cast("long")
        )

    long_df = lookup_join(keyed_df, long_keys, how="left_semi")
    materialized = materialize(
        long_df.withColumn("copy", F.monotonically_increasing_id())
    )
    indexed_df = add_row_index(materialized.df, ["key", *TURN_ORDER, "copy"], "number")
    materialized.discard()
    offsets = KeyedTable.computed(
        indexed_df.groupBy("key").agg(F.min("number").alias("first")), "key"
    )
    position = (F.col("number") - F.col("first")).alias("position")
    positioned_df = lookup_join(indexed_df, offsets).select(
        *filled_df.columns, position
    )
    return lookup_join(keyed_df, long_keys, how="left_anti").drop("key"), positioned_df


def with_positions(turns: DataFrame, max_turns: int = 4096) -> DataFrame:
    """Return `conv_id, turn, role, text, position`.

    A conversation of up to `max_turns` turns is sorted within a single task.
    """
    short_df, long_df = split_by_length(turns, max_turns)
    position = (
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*TURN_ORDER)) - 1
    )
    return short_df.withColumn("position", position.cast("long")).union(long_df)
