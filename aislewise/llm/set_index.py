"""Index-level skipping: a prefix index with posting lists blocked by set size, sorted by position.

Shingles are ordered by ascending frequency. Two linked sets must share a shingle in their prefixes,
and the later it appears in one set, the smaller the other set must be. A probe therefore visits
only the blocks within its size bound (`reach` column), and stops scanning a block at the first
entry that fails the positional filter.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    lengths_to_offsets,
    distinct,
    parent_indices,
    ranges,
    run_offsets,
    run_start_mask,
)
from aislewise.llm.set_families import Family
from aislewise.llm.shingles import JaccardConfig
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import MaterializedTable, materialize

_ENTRY_SCHEMA = "shingle bigint, unit bigint, size bigint, reach bigint"
_ENTRIES_PER_GROUP = 4096


def find_candidate_pairs(
    clusters: DataFrame, similarity: JaccardConfig, segment_size: int
) -> MaterializedTable:
    """Return all `left, right` pairs of distinct units that may contain linked sets.

    A cluster's `unit` is either the cluster itself or its supercluster, whose clusters are indexed
    together and need not be compared with each other. Posting lists longer than `segment_size` are
    split into segments and each segment pair is probed separately, so no list has to fit in one
    task.
    """
    exploded = clusters.select("family", F.explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(F.count("*").alias("n_families"))
    shared_shingles = KeyedTable.computed(counts.where("n_families > 1"), "shingle")
    rarest_first = F.sort_array(F.collect_list(F.struct("n_families", "shingle")))[
        "shingle"
    ]
    sorted_shingles = (
        lookup_join(exploded, shared_shingles)
        .groupBy("family")
        .agg(rarest_first.alias("shared"))
    )
    index_input = clusters.select("family", "unit", "content").join(
        sorted_shingles, "family"
    )
    indexed = index_input.mapInArrow(
        partial(_build_prefix_index, similarity=similarity), _ENTRY_SCHEMA
    )
    widest_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    entries = materialize(indexed.groupBy("shingle", "unit").agg(*widest_bounds))

    list_lengths = (
        entries.df.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    )
    n_segments = F.ceil(F.col("n") / segment_size).alias("n_segments")
    list_stats = KeyedTable.computed(
        list_lengths.select("shingle", "n", n_segments), "shingle"
    )
    (n_probes,) = list_stats.df.agg(
        F.zeroifnull(F.sum(F.col("n") * F.col("n_segments")))
    ).first()
    own_segment = F.pmod(F.xxhash64("unit"), "n_segments")
    other_segment = F.col("other")
    tiled = lookup_join(entries.df, list_stats).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_segments") - 1))
    )
    tile_id = F.xxhash64(
        "shingle",
        F.least(own_segment, other_segment),
        F.greatest(own_segment, other_segment),
    )
    group = F.pmod(tile_id, math.ceil((n_probes + 1) / _ENTRIES_PER_GROUP))
    tiled = tiled.select(
        group.alias("group"), tile_id.alias("list"), "unit", "size", "reach"
    )
    candidates = tiled.groupBy("group").applyInArrow(
        _probe_group, "left bigint, right bigint"
    )
    pairs = materialize(candidates.distinct())
    for table in (shared_shingles, entries, list_stats):
        table.discard()
    return pairs


def probe_posting_lists(
    list_ids: np.ndarray, sizes: np.ndarray, size_bounds: np.ndarray
) -> np.ndarray:
    """Return a 2 x n array of entry pairs that share a list and meet each other's size bounds.

    An entry's size bound is the largest partner size that its position allows, so for entries of
    equal size, sorting by position is equivalent to sorting by descending bound.
    """
    order = np.lexsort((-size_bounds, sizes, list_ids))
    list_ids = np.cumsum(run_start_mask(list_ids[order]))
    sizes = sizes[order]
    size_bounds = size_bounds[order]
    block_offsets = run_offsets(list_ids, sizes)
    block_starts = block_offsets[:-1]
    block_ids = parent_indices(np.diff(block_offsets))
    stride = max(sizes.max(), size_bounds.max()) + 1

    # Each entry probes the blocks of its posting list from its own size up to its size bound.
    end_blocks = np.searchsorted(
        (list_ids * stride + sizes)[block_starts],
        list_ids * stride + size_bounds,
        "right",
    )
    n_visits = np.maximum(end_blocks - block_ids, 0)
    probes = parent_indices(n_visits)
    visited = ranges(block_ids, n_visits)
    # A scan stops at the first entry whose bound is below the probe's size, or at the probe itself.
    stops = np.searchsorted(
        block_ids * stride - size_bounds, visited * stride - sizes[probes], "right"
    )
    stops = np.where(visited == block_ids[probes], np.minimum(stops, probes), stops)
    n_scanned = stops - block_starts[visited]
    return order[
        np.stack(
            [np.repeat(probes, n_scanned), ranges(block_starts[visited], n_scanned)]
        )
    ]


def _probe_group(entries: pa.Table) -> pa.Table:
    units, unit_indices = np.unique(entries["unit"].to_numpy(), return_inverse=True)
    pairs = unit_indices[
        probe_posting_lists(
            *(entries[name].to_numpy() for name in ("list", "size", "reach"))
        )
    ]
    pair_keys = distinct(pairs.min(axis=0) * len(units) + pairs.max(axis=0))
    left, right = np.divmod(pair_keys, len(units))
    return pa.table({"left": units[left], "right": units[right]})


def _build_prefix_index(
    batches: Iterator[pa.RecordBatch], similarity: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cluster_entries = [
            _prefix_entries(
                Family.from_bytes(content.as_py()), shared.values.to_numpy(), similarity
            )
            for content, shared in zip(batch["content"], batch["shared"])
        ]
        shingle, size, size_bound = np.hstack(cluster_entries)
        unit = np.repeat(
            batch["unit"].to_numpy(), [entries.shape[1] for entries in cluster_entries]
        )
        yield pa.record_batch(
            {"shingle": shingle, "unit": unit, "size": size, "reach": size_bound}
        )


def _prefix_entries(
    cluster: Family, shared_shingles: np.ndarray, similarity: JaccardConfig
) -> np.ndarray:
    """Return each prefix shingle with its minimum set size and maximum size bound.

    Both are aggregated over the members whose prefix contains the shingle. Shingles unique to this
    cluster sort first in every set and need no index entry.
    """
    indices = np.searchsorted(cluster.shingles, shared_shingles)
    ranks = np.full(len(cluster.shingles), len(shared_shingles))
    ranks[indices] = np.arange(len(shared_shingles))
    pivot_mask = np.append(cluster.in_pivot[indices], False)

    min_sizes = np.full(len(shared_shingles), cluster.sizes.max())
    max_bounds = np.zeros(len(shared_shingles), np.int64)
    flips = np.split(ranks[cluster.flips], lengths_to_offsets(cluster.n_flips)[1:-1])
    for size, member_flips in zip(cluster.sizes, flips):
        member_mask = pivot_mask.copy()
        member_mask[member_flips] ^= True
        member_ranks = np.flatnonzero(member_mask[:-1])
        positions = np.arange(size - len(member_ranks), size)
        positions = positions[similarity.can_link(size, positions)]
        prefix = member_ranks[: len(positions)]
        min_sizes[prefix] = np.minimum(min_sizes[prefix], size)
        max_bounds[prefix] = np.maximum(
            max_bounds[prefix], similarity.largest_partner(size, positions)
        )
    return np.stack([shared_shingles, min_sizes, max_bounds])[:, max_bounds > 0]
