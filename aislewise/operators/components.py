"""Connected components of the user-item graph, computed by randomised contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Every step
shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of steps.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import MaterializedTable, materialize


def component_sizes(interactions_df: DataFrame) -> DataFrame:
    """Return `min_user_id, n_users, n_items, n_rows` for each connected component.

    Each user is first merged into one of their items, which leaves a much smaller item graph.
    Totals are aggregated as nodes merge, so labels never need to be joined back to the input.
    """
    users = KeyedTable.computed(
        interactions_df.groupBy("user_id").agg(
            F.min("item_id").alias("node"), F.count("*").alias("n_rows")
        ),
        "user_id",
    )
    edges_df = lookup_join(
        interactions_df, users.narrowed(lambda df: df.drop("n_rows"))
    )

    user_totals_df = users.df.selectExpr(
        "node", "user_id AS min_user_id", "1L AS n_users", "0L AS n_items", "n_rows"
    )
    item_totals_df = (
        interactions_df.select("item_id")
        .distinct()
        .selectExpr("item_id AS node", "1L AS n_items")
    )
    totals = materialize(
        _aggregate_node_totals(
            user_totals_df.unionByName(item_totals_df, allowMissingColumns=True)
        )
    )

    for representatives in iter_contraction_steps(edges_df, "node", "item_id"):
        merged_totals = _merge_component_totals(totals.df, representatives)
        totals.discard()
        representatives.discard()
        totals = merged_totals
    users.discard()
    return totals.df.drop("node")


def iter_contraction_steps(
    df: DataFrame, src_col: str, dst_col: str
) -> Iterator[KeyedTable]:
    """Contract a graph until no edges remain, yielding each step's `node, leader` mapping.

    Each step's nodes are representatives (`leader`) from the previous step. The caller is
    responsible for discarding the yielded tables.
    """
    edges = _deduplicate_edges(df, src_col, dst_col)
    for step in count():
        if not edges.count:
            break
        representatives = KeyedTable.computed(
            _choose_representatives(edges.df, step), "node"
        )
        contracted_edges = _contract_edges(edges.df, representatives)
        edges.discard()
        edges = contracted_edges
        yield representatives
    edges.discard()


def label_connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the lowest node in its component, given 2 x n `edges`."""
    root = np.arange(n_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def _deduplicate_edges(df: DataFrame, src_col: str, dst_col: str) -> MaterializedTable:
    endpoints = F.least(src_col, dst_col).alias("low"), F.greatest(
        src_col, dst_col
    ).alias("high")
    return materialize(df.select(*endpoints).where("low < high").distinct())


def _choose_representatives(edges_df: DataFrame, step: int) -> DataFrame:
    """Map each node to the candidate representative with the lowest random priority.

    Candidates include the node's neighbours and every node connected to it within one Arrow batch.
    """
    priorities = [
        F.xxhash64(F.lit(step), endpoint).alias(f"{endpoint}_priority")
        for endpoint in edges_df.columns
    ]
    candidates_df = edges_df.select("*", *priorities).mapInArrow(
        _find_batch_representatives, "node bigint, leader bigint, priority bigint"
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("leader", "priority").alias("leader")
    )


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints, priorities = np.array(
            [column.to_numpy() for column in batch]
        ).reshape(2, -1)
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(priorities[first_indices])
        nodes = nodes[order]
        priorities = priorities[first_indices][order]
        root = label_connected_components(
            len(nodes), np.argsort(order)[inverse_indices].reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[root], "priority": priorities[root]}
        )


def _contract_edges(
    edges_df: DataFrame, representatives: KeyedTable
) -> MaterializedTable:
    endpoint_lookups = [
        KeyedTable(
            representatives.df.toDF(endpoint, f"{endpoint}_leader"),
            (endpoint,),
            representatives.size_bytes,
        )
        for endpoint in ("low", "high")
    ]
    return _deduplicate_edges(
        lookup_join(edges_df, *endpoint_lookups), "low_leader", "high_leader"
    )


def _merge_component_totals(
    totals_df: DataFrame, representatives: KeyedTable
) -> MaterializedTable:
    joined_df = totals_df.join(representatives.df, "node", "left")
    return materialize(
        _aggregate_node_totals(
            joined_df.withColumn("node", F.coalesce("leader", "node"))
        )
    )


def _aggregate_node_totals(totals_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_users", "n_items", "n_rows")]
    return totals_df.groupBy("node").agg(
        F.min("min_user_id").alias("min_user_id"), *sums
    )
