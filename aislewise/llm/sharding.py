"""Sharding as vector bin packing, balancing bytes, tokens and rows together.

Groups of identical texts are assigned largest first, each to the shard whose residual capacity has
the highest dot product with the group's demand (Panigrahy et al., "Heuristics for vector bin
packing", 2011).
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, fixed_width_bytes, lookup_join
from aislewise.operators.ordering import add_row_index
from aislewise.sources.scratch import materialize

DIMENSIONS = ("size", "n_tokens", "n_rows")
# Dot product weights. Rows get the lowest, since the short texts assigned last can rebalance them.
_DIMENSION_WEIGHTS = np.array([64.0, 16.0, 1.0])
# A group is heavy if its demand in any dimension exceeds a shard's capacity divided by this value.
_HEAVY_GROUP_DIVISOR = 256


def assign_shards(
    docs: DataFrame, n_shards: int, n_tokens: Column, *, lane_groups: int = 20_000
) -> DataFrame:
    """Return `doc_id, size, n_tokens, text_crc32, shard, slot` for each `doc_id, text` row.

    `size` is the text's UTF-8 byte length plus one, `n_tokens` is its token count, and `slot` is
    the zero-based row index within the shard, ordered by `doc_id`. Heavy groups (fewer than 768 per
    shard) are assigned first. The rest are hash-partitioned into lanes of about `lane_groups`
    groups, which are packed in parallel, each into its share of the remaining capacity.

    Identical texts always share a shard, even if they exceed its capacity; the other shards are
    then balanced among themselves. Long texts are never split, and null texts are treated as empty.
    Duplicate rows and rows with a null `doc_id` get their own slots, ties go to the lowest shard,
    extra columns are ignored, and empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    text = F.coalesce("text", F.lit(""))
    doc_stats = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.zeroifnull(n_tokens).cast("long").alias("n_tokens"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        size=F.zeroifnull(F.sum("size")),
        n_tokens=F.zeroifnull(F.sum("n_tokens")),
    )
    totals = np.maximum(
        [doc_stats.metrics["size"], doc_stats.metrics["n_tokens"], doc_stats.count], 1
    )
    aggregates = F.sum("size"), F.sum("n_tokens"), F.count("*")
    shares = [
        (n / int(total)).alias(name)
        for name, n, total in zip(DIMENSIONS, aggregates, totals)
    ]
    groups = materialize(doc_stats.df.groupBy("group").agg(*shares))

    assignments = _assign_groups_to_shards(
        groups.df, n_shards, math.ceil(max(groups.count, 1) / lane_groups)
    )
    sharded = lookup_join(doc_stats.df, assignments).drop("group")
    indexed = add_row_index(sharded, ["shard", "doc_id", "text_crc32"], "place")
    for table in (doc_stats, groups, assignments):
        table.discard()
    shard_offsets = indexed.groupBy("shard").agg(F.min("place").alias("first"))
    with_offsets = lookup_join(
        indexed, KeyedTable(shard_offsets, ("shard",), fixed_width_bytes(n_shards, 2))
    )
    return with_offsets.withColumn("slot", F.col("place") - F.col("first")).drop(
        "place", "first"
    )


def place(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each demand vector to a shard, subtracting it from `residual` in place."""
    shards = np.empty(len(demands), np.int32)
    weighted = demands * _DIMENSION_WEIGHTS
    for row in np.argsort(-(weighted * demands).sum(axis=1), kind="stable").tolist():
        shards[row] = shard = residual.dot(weighted[row]).argmax()
        residual[shard] -= demands[row]
    return shards


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, n_lanes: int
) -> KeyedTable:
    is_heavy = F.greatest(*DIMENSIONS) > 1 / (n_shards * _HEAVY_GROUP_DIVISOR)
    initial_capacity = np.full((n_shards, len(DIMENSIONS)), 1 / n_shards)
    heavy_groups = materialize(
        _pack_lanes(groups.where(is_heavy), 1, lambda _: initial_capacity.copy())
    )
    residual = initial_capacity.copy()
    for shard, *load in heavy_groups.df.groupBy("shard").sum(*DIMENSIONS).collect():
        residual[shard] -= np.round(load, 12)
    capacity_shares = np.apply_along_axis(_residual_shares, 0, residual)

    light_groups = _pack_lanes(
        groups.where(~is_heavy), n_lanes, lambda demand: capacity_shares * demand
    )
    assignments = KeyedTable.computed(
        light_groups.union(heavy_groups.df).select("group", "shard"), "group"
    )
    heavy_groups.discard()
    return assignments


def _pack_lanes(
    groups: DataFrame, n_lanes: int, capacity_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add `shard` by packing each lane into the capacity `capacity_fn` gives its total demand."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group").drop_columns("lane")
        demands = np.column_stack([lane[name].to_numpy() for name in DIMENSIONS])
        return lane.append_column(
            "shard", [place(demands, capacity_fn(demands.sum(axis=0)))]
        )

    schema = groups.withColumn("shard", F.lit(None).cast("int")).schema
    lanes = groups.withColumn("lane", F.pmod("group", n_lanes)).groupBy("lane")
    return lanes.applyInArrow(pack_lane, schema)


def _residual_shares(residual: np.ndarray) -> np.ndarray:
    """Return each shard's share of one dimension's remaining demand; overfull shards get none."""
    descending = np.sort(residual)[::-1]
    threshold = (
        (np.cumsum(descending) - residual.sum()) / np.arange(1, len(residual) + 1)
    ).max()
    headroom = np.maximum(residual - threshold, np.finfo(float).tiny)
    return headroom / headroom.sum()
