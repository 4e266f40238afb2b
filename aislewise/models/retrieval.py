"""Top-k vector search in which each query is scored only against targets in its assigned cells."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import ceil_div
from aislewise.functions.vectors import to_matrix
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.ordering import top_k

# Computes pairwise scores between the rows of a query matrix and the rows of a target matrix.
GridScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MATCH_SCHEMA = "query_id bigint, target_id bigint, score double"

# Maximum queries and targets per tile. Cells are split into tiles, each processed by one task.
MAX_TILE_QUERIES, MAX_TILE_TARGETS = 16_384, 4096
_MIN_TILE_QUERIES = 1024
_SCORES_AT_ONCE = 1 << 20


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` scores, excluding `-inf`.

    Ties are broken by lowest column index.
    """
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    n_remaining = k - above.sum(axis=1, keepdims=True)
    overflow_rows = np.flatnonzero(tied.sum(axis=1) > n_remaining[:, 0])
    tied[overflow_rows] &= (
        tied[overflow_rows].cumsum(axis=1) <= n_remaining[overflow_rows]
    )
    return np.nonzero(above | (tied & (kth_score > -np.inf)))


def sample_rows(
    vectors: DataFrame, key: str, count: int, size: int, seed: int
) -> pa.Table:
    """Sample up to `size` of the `count` rows, ordered by a seeded hash of `key`."""
    uniform_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    return (
        vectors.where(uniform_hash <= (2 * size + 100) / count)
        .orderBy(uniform_hash)
        .limit(size)
        .toArrow()
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, [F.desc("score"), "target_id"], k, by=["query_id"])


def brute_force_search(
    probes: np.ndarray, targets: DataFrame, score: GridScorer, k: int
) -> DataFrame:
    """Return the exact top `k` `target_id, vec` matches for a small set of queries, in one scan.

    `query_id` is the query's row index in `probes`.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("target_id")
            scores = score(probes, to_matrix(batch["vec"]))
            rows, columns = top_k_indices(scores, k)
            arrays = [rows, batch["target_id"].take(columns), scores[rows, columns]]
            yield pa.record_batch(arrays, ["query_id", "target_id", "score"])

    return _rank_matches(
        targets.select("target_id", "vec").mapInArrow(search_batches, _MATCH_SCHEMA), k
    )


def search_cells(
    queries: DataFrame, targets: DataFrame, score: GridScorer, k: int
) -> DataFrame:
    """Return each query's top `k` targets within its cells, as `query_id, target_id, score, rank`.

    `targets` has columns `cell, target_id, vec`. `queries` has `cell, query_id, vec, skip`, with
    one row per query and cell to search; `skip` lists the target ids to exclude in that cell.
    Skewed cells are split into tiles, which bounds task size without dropping any pairs.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    cell_members = queries.select("cell", F.lit(True).alias("asks")).union(
        targets.select("cell", F.lit(False))
    )
    n_queries = F.count_if("asks")
    n_targets = F.count_if(~F.col("asks"))
    min_query_slices = F.least(
        ceil_div(n_queries, _MIN_TILE_QUERIES), F.lit(4 * parallelism)
    )
    slice_counts = cell_members.groupBy("cell").agg(
        F.greatest(ceil_div(n_queries, MAX_TILE_QUERIES), min_query_slices).alias(
            "query_slices"
        ),
        ceil_div(n_targets, MAX_TILE_TARGETS).alias("target_slices"),
    )
    slice_counts = KeyedTable.computed(
        slice_counts.where("query_slices > 0 AND target_slices > 0"), "cell"
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        hash_slice = F.pmod(F.xxhash64(f"{side}_id"), f"{side}_slices")
        all_slices = F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1))
        replicated = df.withColumn(f"{side}_slice", hash_slice).withColumn(
            f"{other_side}_slice", all_slices
        )
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        aliased_columns = [
            f"{name} AS {name}" for name in (*df.columns, "query_slice", "target_slice")
        ]
        return replicated.selectExpr(aliased_columns).groupBy(
            "cell", "query_slice", "target_slice"
        )

    def search(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_targets, score, k)

    # Targets in a hot cell are replicated many times, so repartition them before the explode.
    repartitioned_targets = lookup_join(targets, slice_counts).repartition(
        parallelism, "target_id"
    )
    grouped_queries = group_by_tile(
        lookup_join(queries, slice_counts), "query", "target"
    )
    tiles = grouped_queries.cogroup(
        group_by_tile(repartitioned_targets, "target", "query")
    )
    return _rank_matches(tiles.applyInArrow(search, _MATCH_SCHEMA), k)


def _search_tile(
    queries: pa.Table, targets: pa.Table, score: GridScorer, k: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "target_id": pa.int64(), "score": pa.float64()}
    )
    if not (queries.num_rows and targets.num_rows):
        return schema.empty_table()
    targets = targets.sort_by("target_id")
    target_ids = targets["target_id"].combine_chunks()
    vectors = to_matrix(targets["vec"])
    matches = []
    for batch in queries.to_batches(_SCORES_AT_ONCE // len(vectors)):
        scores = score(to_matrix(batch["vec"]), vectors)
        skip_columns = pc.index_in(batch["skip"].flatten(), target_ids)
        skip_rows = pc.list_parent_indices(batch["skip"]).filter(
            skip_columns.is_valid()
        )
        scores[skip_rows.to_numpy(), skip_columns.drop_null().to_numpy()] = -np.inf
        rows, columns = top_k_indices(scores, k)
        arrays = [
            batch["query_id"].take(rows),
            target_ids.take(columns),
            scores[rows, columns],
        ]
        matches.append(pa.record_batch(arrays, schema=schema))
    return pa.Table.from_batches(matches)
