"""Approximate nearest neighbour search by cosine similarity, using sorted LSH codes.

See Carey et al., "Stars: tera-scale graph building for clustering and learning" (2022). An item's
code encodes its nearest centroid in each of several sets. Sorting by code puts similar items close
together, and the sorted items are split into equal blocks, within which all pairs are scored. The
per-item cost of a sort order is thus independent of catalogue size and skew. Independent sort
orders are added until a few probe items reach the target recall, measured against an exact search.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import floor_div
from aislewise.functions.seeded import DEFAULT_SEED
from aislewise.functions.vectors import (
    from_matrix,
    update_centroids,
    nearest_centroids,
    run_starts,
    to_matrix,
    normalise_rows,
)
from aislewise.models.retrieval import (
    top_k_indices,
    sample_rows,
    search_cells,
    brute_force_search,
)
from aislewise.operators.joins import KeyedTable, fixed_width_bytes, lookup_join
from aislewise.operators.mapped import write_mapped_vectors
from aislewise.operators.ordering import materialize_with_row_index, top_k
from aislewise.session import run_concurrently
from aislewise.sources.scratch import MaterializedTable, materialize
from aislewise.sources.tables import create_local_df

_ITEMS_PER_BLOCK = 128
_BLOCKS_PER_GROUP = 32
# Sample size for fitting centroids, and the number of sampled items used to measure recall.
_SAMPLE, _PROBES = 4096, 256
_FIRST_ORDERS, _ORDERS_AT_ONCE = 6, 48
# Maximum bits in a code for its first centroid, and bits for each additional centroid.
_FIRST_BITS, _FURTHER_BITS = 10, 6

_NEIGHBOUR_LIST_SCHEMA = (
    "target_id bigint, best array<struct<negated double, neighbour_id bigint>>"
)


def find_nearest_items(
    items: DataFrame, k: int = 10, recall: float = 0.95, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `k` neighbours for each non-zero `item_id, vec`, ranked by exact cosine similarity.

    `recall` is the target fraction of results that are among the item's true `k` nearest
    neighbours. A `recall` of 1 runs an exact all-pairs search.
    """
    items = items.where("array_min(vec) != 0 OR array_max(vec) != 0")

    # Ties are broken by lowest id, so only the first k + 1 duplicates of a vector can be returned.
    # Partition by the hash first because it sorts much faster than the vector.
    hashed = items.selectExpr("item_id AS target_id", "vec", "xxhash64(vec) AS hash")
    targets = KeyedTable.computed(
        top_k(hashed, ["target_id"], k + 1, ["hash", "vec"]), "target_id"
    )
    if targets.stored.count < 2:
        schema = "item_id bigint, rank int, neighbour_id bigint, similarity double"
        return create_local_df(items.sparkSession, [], schema)
    if recall >= 1:
        queries = items.selectExpr(
            "0 AS cell", "item_id AS query_id", "vec", "array(item_id) AS skip"
        )
        all_targets = targets.df.selectExpr("0 AS cell", "target_id", "vec")
        return search_cells(queries, all_targets, _cosine_similarities, k).selectExpr(
            "query_id AS item_id",
            "rank",
            "target_id AS neighbour_id",
            "score AS similarity",
        )

    # The remaining duplicates of a vector reuse the neighbour list of duplicate number k + 1.
    neighbours, _ = search_neighbours(targets, k, recall, seed)
    last_duplicates = targets.df.where(F.col("rank") == k + 1).join(
        neighbours, "target_id"
    )
    shared_lists = last_duplicates.select(
        "hash", F.col("target_id").alias("last_id"), "best"
    )
    duplicates = lookup_join(
        hashed.drop("vec"), KeyedTable(shared_lists, ("hash",), 2 * targets.size_bytes)
    )
    neighbours = neighbours.union(
        duplicates.where("target_id > last_id").select(neighbours.columns)
    )
    return neighbours.select("target_id", F.posexplode("best")).selectExpr(
        "target_id AS item_id",
        "pos + 1 AS rank",
        "col.neighbour_id",
        "-col.negated AS similarity",
    )


def search_neighbours(
    targets: KeyedTable, k: int, recall: float, seed: int
) -> tuple[DataFrame, int]:
    """Return each target's `best` neighbour list and the number of pairs scored per target.

    `targets` must be a materialized table of `target_id, vec`.
    """
    n_items = targets.stored.count
    vectors = targets.narrowed(lambda df: df.select("target_id", "vec"))
    sample = sample_rows(vectors.df, "target_id", n_items, _SAMPLE, seed)
    probes = sample[:_PROBES]
    points = normalise_rows(to_matrix(sample["vec"])).astype(np.float32)
    n_blocks = max(1, n_items // max(_ITEMS_PER_BLOCK, 2 * k))
    rng = np.random.default_rng(seed)

    def search(
        n_orders: int, previous: MaterializedTable | None = None
    ) -> MaterializedTable:
        codebooks = [_build_codebook(points, n_blocks, rng) for _ in range(n_orders)]
        return _refine_neighbours(vectors, n_items, n_blocks, codebooks, k, previous)

    n_orders = _FIRST_ORDERS if n_blocks > 1 else 1
    neighbours, thresholds = run_concurrently(
        vectors.df.sparkSession,
        lambda: search(n_orders),
        lambda: _compute_kth_similarities(probes, vectors.df, k),
    )
    while (
        n_blocks > 1
        and (measured_recall := _recall(neighbours.df, thresholds)) < recall
    ):
        # Sort orders are independent, so the miss rate decays roughly geometrically.
        n_required = (
            n_orders * math.log(1 - recall) / math.log(1 - max(measured_recall, 0.01))
        )
        n_extra = min(math.ceil(1.1 * n_required) - n_orders, _ORDERS_AT_ONCE)
        neighbours, n_orders = search(n_extra, neighbours), n_orders + n_extra
    return neighbours.df, n_orders * n_items // n_blocks


def _cosine_similarities(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return normalise_rows(queries) @ normalise_rows(targets).T


def _compute_kth_similarities(
    probes: pa.Table, vectors: DataFrame, k: int
) -> dict[int, float]:
    """Return each probe's cosine similarity to its true `k`-th nearest neighbour."""
    nearest = brute_force_search(
        to_matrix(probes["vec"]), vectors, _cosine_similarities, k + 1
    )
    min_scores = nearest.groupBy("query_id").min("score").collect()
    return {
        probes["target_id"][probe].as_py(): score - 1e-9 for probe, score in min_scores
    }


def _recall(neighbours: DataFrame, thresholds: dict[int, float]) -> float:
    probe_scores = neighbours.where(F.col("target_id").isin(list(thresholds))).select(
        "target_id", "best.negated"
    )
    return np.mean(
        [
            -score >= thresholds[probe]
            for probe, scores in probe_scores.collect()
            for score in scores
        ]
    )


def _build_codebook(
    points: np.ndarray, n_blocks: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Build the centroid sets for one sort order: the first by k-means, the rest by sampling."""
    centroids = points[
        rng.choice(len(points), min(n_blocks, 1 << _FIRST_BITS), replace=False)
    ]
    for _ in range(3):
        centroids = normalise_rows(update_centroids(points, centroids)).astype(
            np.float32
        )
    # Nearby items map to the same few centroids, so each extra set only splits them about 8 ways.
    n_extra_sets = min(2 + math.ceil(math.log(n_blocks / len(centroids), 8)), 8)
    return [centroids, *rng.choice(points, (n_extra_sets, 1 << _FURTHER_BITS))]


def _refine_neighbours(
    vectors: KeyedTable,
    n_items: int,
    n_blocks: int,
    codebooks: list[list[np.ndarray]],
    k: int,
    previous: MaterializedTable | None,
) -> MaterializedTable:
    """Search each item's block in every sort order and merge the results with `previous`."""

    @F.arrow_udf("array<bigint>")
    def compute_codes(column: pa.Array) -> pa.Array:
        points = to_matrix(column)
        codes = np.zeros((len(points), len(codebooks)), np.int64)
        for code, codebook in zip(codes.T, codebooks):
            for centroids in codebook:
                code[:] = code << _FURTHER_BITS | nearest_centroids(points, centroids)
        return from_matrix(codes)

    codes = F.posexplode(compute_codes("vec")).alias("order", "code")
    encoded = materialize(vectors.df.select("target_id", codes))
    tie_break = F.xxhash64("order", "target_id")
    indexed = materialize_with_row_index(
        encoded.df, ["order", "code", tie_break], "place"
    )
    block_in_order = F.floor(F.col("place") % n_items / n_items * n_blocks)
    block_id = F.col("order").cast("long") * n_blocks + block_in_order
    blocks = indexed.df.select("target_id", block_id.alias("run"))
    if previous:
        kth_negated = F.get("best.negated", k - 1).alias("last_negated")
        size_bytes = fixed_width_bytes(previous.count, 2)
        thresholds = KeyedTable(
            previous.df.select("target_id", kth_negated), ("target_id",), size_bytes
        )
        blocks = lookup_join(blocks, thresholds, how="left")
    if not (mapped := write_mapped_vectors(vectors, codebooks[0][0].shape[1])):
        blocks = lookup_join(blocks, vectors)

    def search_group(group: pa.Table) -> pa.Table:
        if mapped:
            group = group.append_column(
                "vec", mapped.find(group["target_id"].combine_chunks())
            )
        return _search_blocks(group, k)

    grouped = blocks.withColumn("group", floor_div(F.col("run"), _BLOCKS_PER_GROUP))
    matches = grouped.groupBy("group").applyInArrow(
        search_group, _NEIGHBOUR_LIST_SCHEMA
    )

    candidates = F.array_distinct(F.sort_array(F.flatten(F.collect_list("best"))))
    combined = matches.union(previous.df) if previous else matches
    neighbours = materialize(
        combined.groupBy("target_id").agg(F.slice(candidates, 1, k).alias("best"))
    )
    for table in filter(None, (encoded, indexed, previous)):
        table.discard()
    if mapped:
        mapped.discard(blocks.sparkSession)
    return neighbours


def _search_blocks(group: pa.Table, k: int) -> pa.Table:
    """Return each item's top `k` per block, dropping matches worse than its previous `k`-th."""
    group = group.sort_by([("run", "ascending"), ("target_id", "ascending")])
    ids = group["target_id"].to_numpy()
    unit_vectors = normalise_rows(to_matrix(group["vec"]))
    pairs = []
    for start, end in pairwise([*run_starts(group["run"].to_numpy()), len(ids)]):
        scores = unit_vectors[start:end] @ unit_vectors[start:end].T
        np.fill_diagonal(scores, -np.inf)
        pairs.append(start + np.array(top_k_indices(scores, k)))
    rows, columns = np.hstack(pairs)
    # Rescore each pair individually so its score is bit-identical in every block that finds it.
    negated = -np.einsum("ij,ij->i", unit_vectors[rows], unit_vectors[columns])
    if "last_negated" in group.column_names:
        is_candidate = ~(negated > group["last_negated"].to_numpy()[rows])
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        negated = negated[is_candidate]
    entries = pa.StructArray.from_arrays(
        [negated, ids[columns]], ["negated", "neighbour_id"]
    )
    unique_rows, starts = np.unique(rows, return_index=True)
    offsets = np.append(starts, len(rows)).astype(np.int32)
    return pa.table(
        {
            "target_id": ids[unique_rows],
            "best": pa.ListArray.from_arrays(offsets, entries),
        }
    )
