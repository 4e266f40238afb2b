"""Build a trie of conversation prefixes to measure how much text a shared prefix cache would save.

Conversations are sorted by first turn and split into bounded shards, so a very common prefix spans
many shards. Each shard mines a local trie from bitmaps (`turn_bitmaps`), and the partial nodes are
then aggregated across shards. Very long conversations are split into segments that are mined by
different tasks. Turns and prefixes are identified by 128-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.turn_bitmaps import TurnSegment, mine_shard, subtree_sizes
from aislewise.llm.turns import with_positions
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import arrow_schema

_KEY_HALVES = "high", "low"
_TOTAL_COLUMNS = "n_leaves", "saved_tokens"
# A shard is flushed early if its segments average more than this many turns.
_TURNS_PER_SEGMENT = 32
_DIGESTS_PER_BATCH = 10_000
_PARTIAL_NODE_SCHEMA = (
    "node binary, parent binary, depth bigint, chars bigint, conv_id bigint, n_convs bigint, "
    "ends array<bigint>, shard bigint, place int, n_parts int"
)


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    *,
    shard_strands: int = 2048,
    strand_turns: int = 1024,
) -> DataFrame:
    """Return one row per distinct conversation prefix, given rows of `conv_id, turn, role, text`.

    A node's members are the conversations that start with its `depth` turns. The root has no turns
    and contains every conversation. `conv_ids` may add conversations without turns. Output columns:

    - `conv_id`, the smallest member id, which together with `depth` identifies the node;
    - `parent_conv_id` (null for the root), `n_convs` and `n_children`;
    - `n_leaves`, the number of leaves in the subtree, including the node itself;
    - `saved_tokens`, the number of code points saved by sharing the subtree's texts;
    - `ends_sha256`, the digest of the ascending, comma-joined ids of the members that end here.

    Each bitset covers up to `shard_strands` segments of up to `strand_turns` turns; neither setting
    affects the result. Null turns sort first, and ties are broken by role and text. A null role or
    text is treated as empty, long texts are not truncated, and a duplicate row counts as another
    turn. Rows with a null `conv_id` are dropped. Other columns are ignored, and empty input
    produces no nodes.
    """
    if min(shard_strands, strand_turns) < 1:
        raise ValueError("A shard must hold a strand, and a strand a turn")
    segments = _build_segments(turns, conv_ids, strand_turns)
    partial_nodes = materialize(_mine_partial_nodes(segments, shard_strands)).df
    nodes = materialize(
        partial_nodes.groupBy("node", "parent", "depth", "chars").agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            (F.sum("n_convs") == F.sum(F.size("ends"))).cast("long").alias("n_leaves"),
            ((F.sum("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
            *(F.min_by(name, "conv_id").alias(name) for name in ("shard", "place")),
        )
    ).df

    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    # A single-member parent has the same `conv_id` as its child, so it needs no lookup.
    shared_parents = nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    base_nodes = nodes.select("node", "parent", "conv_id", "depth", "n_convs")
    joined = lookup_join(
        base_nodes, KeyedTable.computed(shared_parents, "parent"), how="left"
    )
    totals = _subtree_totals(
        nodes, partial_nodes, _boundary_descendant_totals(nodes, segments, strand_turns)
    )
    for node_stats in (totals, child_counts, _compute_end_digests(partial_nodes)):
        joined = joined.join(node_stats, "node", "left")
    return joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        "n_convs",
        F.zeroifnull("n_children").alias("n_children"),
        *_TOTAL_COLUMNS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, strand_turns: int
) -> DataFrame:
    """Split each conversation into `TurnSegment` rows of up to `strand_turns` turns."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    valid_turns = turns.select(conv_id, "turn", "role", "text").where(
        "conv_id IS NOT NULL"
    )
    halves = [
        F.xxhash64(F.lit(half), "position", "role", "text").alias(half)
        for half in _KEY_HALVES
    ]
    hashed_turns = with_positions(valid_turns, strand_turns).select(
        "conv_id", "position", F.length("text").alias("chars"), *halves
    )
    depth = (F.col("position") - F.col("position") % strand_turns).alias("depth")
    turn = F.struct("position", _key(*map(F.col, _KEY_HALVES)).alias("key"), "chars")
    segments = hashed_turns.groupBy("conv_id", depth).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        *(F.bit_xor(half).alias(half) for half in _KEY_HALVES),
    )
    if conv_ids is not None:
        listed_convs = (
            conv_ids.select(conv_id, F.lit(0).cast("long").alias("depth"))
            .dropna()
            .distinct()
        )
        segments = segments.join(listed_convs, ["conv_id", "depth"], "full")
    materialized = materialize(segments).df

    # This window is cheap: it only processes a few numbers per segment of a long conversation.
    conv_window = Window.partitionBy("conv_id").orderBy("depth")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_links = materialized.where(
        (F.col("depth") > 0) | (F.size("turns") == strand_turns)
    ).select(
        "conv_id",
        "depth",
        _key(*(F.bit_xor(half).over(preceding_window) for half in _KEY_HALVES)).alias(
            "stem"
        ),
        F.lead("depth").over(conv_window).alias("next_depth"),
    )
    return lookup_join(
        materialized, KeyedTable.computed(segment_links, "conv_id", "depth"), how="left"
    ).select(
        "conv_id",
        "depth",
        F.coalesce("stem", F.lit(_key_to_bytes(0))).alias("stem"),
        F.coalesce("turns.key", F.array()).alias("turns"),
        F.coalesce("turns.chars", F.array()).alias("chars"),
        F.col("next_depth").isNull().alias("is_last"),
    )


def _key(*halves: Column) -> Column:
    return F.concat(*(F.unhex(F.lpad(F.hex(half), 16, "0")) for half in halves))


def _mine_partial_nodes(segments: DataFrame, shard_strands: int) -> DataFrame:
    """Mine each shard's partial nodes. The partials of one node cover disjoint `conv_id` ranges."""
    sort_keys = "stem", F.get("turns", 0), "conv_id"
    mine = partial(
        _mine_partition,
        shard_strands=shard_strands,
        schema=arrow_schema(_PARTIAL_NODE_SCHEMA),
    )
    return (
        segments.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(mine, _PARTIAL_NODE_SCHEMA)
    )


def _mine_partition(
    batches: Iterator[pa.RecordBatch], shard_strands: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    first_shard = TaskContext.get().partitionId() << 32
    for shard, segments in enumerate(_iter_shards(batches, shard_strands), first_shard):
        partial_nodes = mine_shard(segments)
        *columns, _ = zip(*partial_nodes)
        columns[:2] = [map(_key_to_bytes, keys) for keys in columns[:2]]
        columns += [
            [shard] * len(partial_nodes),
            range(len(partial_nodes)),
            subtree_sizes(partial_nodes),
        ]
        yield pa.record_batch([list(column) for column in columns], schema)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_strands: int
) -> Iterator[list[TurnSegment]]:
    segments, n_turns = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        prefix_key, *turn_keys = map(int.from_bytes, [row["stem"], *row["turns"]])
        segments.append(TurnSegment(**{**row, "stem": prefix_key, "turns": turn_keys}))
        n_turns += len(turn_keys)
        if (
            len(segments) == shard_strands
            or n_turns >= shard_strands * _TURNS_PER_SEGMENT
        ):
            yield segments
            segments, n_turns = [], 0
    if segments:
        yield segments


def _key_to_bytes(key: int | None) -> bytes | None:
    return None if key is None else key.to_bytes(16)


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _boundary_descendant_totals(
    nodes: DataFrame, segments: DataFrame, strand_turns: int
) -> DataFrame:
    """Return the totals over all descendants of each node on a segment boundary.

    Each descendant is attributed to its smallest member and counted at every earlier segment
    boundary of that conversation.
    """
    position = F.col("depth") - 1
    depth = (position - position % strand_turns).alias("depth")
    segment_totals = (
        nodes.where(F.col("depth") > strand_turns)
        .groupBy("conv_id", depth)
        .agg(*_sum_totals())
    )
    later_segments = segments.where("depth > 0").join(
        segment_totals, ["conv_id", "depth"], "left"
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    totals = [
        F.zeroifnull(F.sum(name).over(suffix_window)).alias(name)
        for name in _TOTAL_COLUMNS
    ]
    return (
        later_segments.select(F.col("stem").alias("node"), *totals)
        .groupBy("node")
        .agg(*_sum_totals())
    )


def _subtree_totals(
    nodes: DataFrame, partial_nodes: DataFrame, boundary_totals: DataFrame
) -> DataFrame:
    """Return `node, n_leaves, saved_tokens`, summed over each node's subtree.

    A node's own metrics are assigned to the partial node containing its smallest member. Each shard
    sums them over each subtree's contiguous range of partial nodes, so aggregating a node's
    partials counts every descendant exactly once.
    """

    def sum_subtree_ranges(shard_nodes: pa.Table, metrics: pa.Table) -> pa.Table:
        starts = shard_nodes["place"].to_numpy()
        totals = {}
        for name in _TOTAL_COLUMNS:
            by_position = np.zeros(len(starts), np.int64)
            np.add.at(
                by_position, metrics["place"].to_numpy(), metrics[name].to_numpy()
            )
            prefix_sums = lengths_to_offsets(by_position)
            totals[name] = (
                prefix_sums[starts + shard_nodes["n_parts"].to_numpy()]
                - prefix_sums[starts]
            )
        return pa.table({"node": shard_nodes["node"], **totals})

    boundary_metrics = boundary_totals.join(nodes.drop(*_TOTAL_COLUMNS), "node")
    columns = "shard", "place", *_TOTAL_COLUMNS
    node_metrics = nodes.where("n_leaves + saved_tokens > 0").select(*columns)
    metrics_by_shard = node_metrics.union(boundary_metrics.select(*columns)).groupBy(
        "shard"
    )
    cogrouped = (
        partial_nodes.select("shard", "place", "n_parts", "node")
        .groupBy("shard")
        .cogroup(metrics_by_shard)
    )
    partial_totals = cogrouped.applyInArrow(
        sum_subtree_ranges, "node binary, n_leaves bigint, saved_tokens bigint"
    )
    return partial_totals.groupBy("node").agg(*_sum_totals())


def _compute_end_digests(partial_nodes: DataFrame) -> DataFrame:
    """Return `node, ends_sha256`, hashing each node's `ends` incrementally, one shard at a time."""

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_node_digests() -> Iterator[dict]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node, node_rows in groupby(rows, itemgetter(0)):
                hasher = hashlib.sha256()
                for index, (_, ids) in enumerate(node_rows):
                    hasher.update(f"{',' if index else ''}{ids}".encode())
                yield {"node": node, "ends_sha256": hasher.hexdigest()}

        digests = iter_node_digests()
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    end_lists = (
        partial_nodes.where(F.size("ends") > 0)
        .select("node", "ends")
        .repartition("node")
    )
    sorted_ends = end_lists.sortWithinPartitions("node", F.get("ends", 0))
    serialised_ends = sorted_ends.select(
        "node", F.array_join(F.col("ends").cast("array<string>"), ",")
    )
    return serialised_ends.mapInArrow(
        digest_partition, "node binary, ends_sha256 string"
    )
