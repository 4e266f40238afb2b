"""Distributed row numbering and top-k that never send a whole table or group to a single task."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, fits_broadcast
from aislewise.session import get_shuffle_partitions
from aislewise.sources.scratch import MaterializedTable, materialize

SortOrder = Sequence[Column | str]

# Up to this rank, Spark applies a per-task window group limit before the shuffle.
_MAX_PARTITION_LIMIT = 1000
# For larger `k`, partial top-k lists are merged this many at a time.
_FAN_IN = 256
# Positions are numbered in blocks of size 2 ** _BLOCK_BITS.
_BLOCK_BITS = 16


def top_k(df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top `k` rows, per group if `by` is given, with a 1-based `rank`.

    Even for a very large group, the final task receives at most `k` rows from each upstream task.
    """

    def with_rank(input_df: DataFrame, *partition_columns: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return input_df.withColumn("rank", rank)

    if not by:
        return with_rank(df.orderBy(*order).limit(k))
    n_salts = get_shuffle_partitions(df.sparkSession) if k > _MAX_PARTITION_LIMIT else 1
    while n_salts > 1:
        salt = F.pmod(F.xxhash64(*df.columns), n_salts)
        df = with_rank(df, *by, salt).where(F.col("rank") <= k).drop("rank")
        n_salts = -(-n_salts // _FAN_IN)
    return with_rank(df, *by).where(F.col("rank") <= k)


def add_row_index(
    df: DataFrame, order: SortOrder, name: str, by: str | None = None
) -> DataFrame:
    """Add a consecutive 0-based row index. `order` must have no ties."""
    return materialize_with_row_index(df, order, name, by).df


def add_row_index_by_position(
    df: DataFrame, group: str, position: str, name: str
) -> DataFrame:
    """Like `add_row_index`, ordered by `group` and an integer `position` that is unique within it.

    Positions split the rows into bounded blocks, whose sizes determine their start offsets. This
    avoids sampling range boundaries and materializing the rows to fix them. Neither column may be
    null.
    """
    blocked_df = df.withColumn("_block", F.shiftright(position, _BLOCK_BITS))
    block_keys = [group, "_block"]
    sizes = blocked_df.groupBy(block_keys).agg(F.count("*").alias("_size"))
    partitioned_sizes = sizes.repartitionByRange(*block_keys).withColumn(
        "_part", F.spark_partition_id()
    )
    sizes = materialize(partitioned_sizes).df
    totals = sizes.groupBy("_part").agg(F.sum("_size").alias("_total"))
    partition_offset = F.sum("_total").over(Window.orderBy("_part")) - F.col("_total")
    sizes = sizes.join(
        F.broadcast(totals.withColumn("_earlier", partition_offset)), "_part"
    )
    local_offset = F.sum("_size").over(
        Window.partitionBy("_part").orderBy(block_keys)
    ) - F.col("_size")
    block_offset = (F.col("_earlier") + local_offset).alias("_first")
    offsets = KeyedTable.computed(sizes.select(*block_keys, block_offset), *block_keys)
    can_broadcast = fits_broadcast(df.sparkSession, offsets.size_bytes)
    joined_df = blocked_df.join(
        F.broadcast(offsets.df) if can_broadcast else offsets.df, block_keys
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy(block_keys).orderBy(position)) - 1
    )
    return joined_df.select(*df.columns, (F.col("_first") + index_in_block).alias(name))


def materialize_with_row_index(
    df: DataFrame, order: SortOrder, name: str, by: str | None = None
) -> MaterializedTable:
    """Return the result of `add_row_index` as a materialized table that can be discarded.

    The rows are range-partitioned, numbered within each partition and written, which fixes the
    range boundaries. One offset per partition then makes the index global. The index restarts for
    each value of the column `by`, which must have low, bounded cardinality.
    """
    order = [by, *order] if by else order
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(position_columns))
    positioned_df = materialized.df
    group = F.col(by) if by else F.lit("all")
    partition_stats = (
        positioned_df.groupBy("_part", group)
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )

    running_counts = Counter()
    offsets = defaultdict(dict)
    for part, value, min_position, size in sorted(
        partition_stats, key=lambda row: row["_part"]
    ):
        offsets[value][part] = running_counts[value] - min_position
        running_counts[value] += size

    row_index = F.lit(None).cast("long")
    for value, part_offsets in offsets.items():
        offsets_sql = ", ".join(
            f"{part_offsets.get(part, 0)}L" for part in range(max(part_offsets) + 1)
        )
        index_in_group = F.expr(f"_place + array({offsets_sql})[_part]")
        row_index = F.when(group.eqNullSafe(value), index_in_group).otherwise(row_index)
    return replace(
        materialized,
        df=positioned_df.withColumn(name, row_index).drop(*position_columns),
    )
