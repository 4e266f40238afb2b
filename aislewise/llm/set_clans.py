"""Prune comparisons that cannot change the connected components.

Counting the links in a group of near-duplicates takes quadratic time. When only components are
needed, each cluster (`family` column) in such a group is first compared with a representative
cluster, and the sets connected this way form a supercluster (`clan` column). No further comparisons
are made within a supercluster, and only one of its clusters is compared with a candidate, unless
that leaves some of the candidate's sets unconnected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.set_families import (
    Family,
    cluster_content_table,
    build_clusters,
    find_tile_links,
)
from aislewise.llm.shingles import JaccardConfig
from aislewise.operators.components import label_connected_components
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import materialize

_JOIN_SIDES = "left", "right"


class Superclusters:
    """Regroups the clusters of oversized, split groups by supercluster.

    `families` holds all clusters after regrouping, and `links` the edges that connect each
    supercluster. A cluster's `unit` is the smallest cluster id in its supercluster, or its own id
    if it belongs to none.
    """

    def __init__(
        self, sets: DataFrame, clusters: DataFrame, similarity: JaccardConfig, tile: int
    ):
        self._similarity = similarity
        assignments = materialize(
            _find_superclusters(clusters.where("mark IS NOT NULL"), similarity)
        )
        regrouped = (
            sets.drop("clan")
            .join(assignments.df, "set_id")
            .withColumn("sketch", F.array("mark"))
        )
        rebuilt = build_clusters(regrouped.drop("mark"), tile)
        unit_ids = (
            rebuilt.df.groupBy("clan").agg(F.min("family").alias("unit")).dropna()
        )
        self._units = KeyedTable.computed(unit_ids, "clan")
        self._tables = [assignments, rebuilt, self._units]

        split_clusters = lookup_join(rebuilt.df, self._units, how="left")
        self._members = split_clusters.select("unit", "family").dropna()
        all_clusters = clusters.where("mark IS NULL").unionByName(
            split_clusters, allowMissingColumns=True
        )
        self.families = all_clusters.withColumn("unit", F.coalesce("unit", "family"))
        self.links = assignments.df.where("clan IS NOT NULL").select(
            "set_id", F.lit(1), "clan"
        )

    def family_pairs(self, unit_pairs: DataFrame) -> DataFrame:
        """Expand `left, right` pairs of units into the cluster pairs that must be compared."""
        similarity = self._similarity

        def is_fully_connected(pair: dict) -> bool:
            left, right = (
                Family.from_bytes(pair[f"{side}_content"]) for side in _JOIN_SIDES
            )
            linked_ids = find_tile_links(left, right, similarity)[0]
            return linked_ids.size > 0 and all(
                pair[f"{side}_clan"] is not None
                or np.isin(cluster.set_ids, linked_ids).all()
                for side, cluster in zip(_JOIN_SIDES, (left, right))
            )

        def drop_connected_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(_JOIN_SIDES).filter(
                    [not is_fully_connected(p) for p in batch.to_pylist()]
                )

        pairs = unit_pairs
        for side in _JOIN_SIDES:
            pairs = pairs.join(self._units.df.toDF(f"{side}_clan", side), side, "left")
        supercluster_pairs = pairs.where("coalesce(left_clan, right_clan) IS NOT NULL")
        tiles = lookup_join(
            supercluster_pairs,
            *(cluster_content_table(self.families, side) for side in _JOIN_SIDES),
        )
        pairs = tiles.mapInArrow(drop_connected_pairs, "left bigint, right bigint")
        for side in _JOIN_SIDES:
            joined = pairs.join(self._members.toDF(side, "family"), side, "left")
            pairs = joined.withColumn(side, F.coalesce("family", side)).drop("family")
        self._tables.append(materialize(pairs.unionByName(unit_pairs).distinct()))
        return self._tables[-1].df

    def discard(self) -> None:
        """Release the intermediate tables. Call this only once nothing will read them again."""
        for table in self._tables:
            table.discard()


def _find_superclusters(clusters: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return `set_id, mark, clan`, assigning each set to a supercluster where possible.

    `clan` is the id of an anchor set in the group's first (head) cluster, or null if the set is not
    connected to that anchor.
    """

    def assign_superclusters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            head, cluster = (
                Family.from_bytes(row[name]) for name in ("head_content", "content")
            )
            tiles = (head, head), (cluster, cluster), (cluster, head)
            head_edges, *other_edges = (
                find_tile_links(*pair, similarity)[::2] for pair in tiles
            )
            head_roots, sizes = np.unique(head_edges[1], return_counts=True)
            anchor = (
                head_roots[sizes.argmax()] if head_roots.size else head.set_ids.min()
            )

            set_ids, endpoints = np.unique(
                np.hstack([head_edges, *other_edges]), return_inverse=True
            )
            roots = label_connected_components(len(set_ids), endpoints.reshape(2, -1))
            is_unconnected = ~np.isin(
                cluster.set_ids, set_ids[np.isin(roots, roots[set_ids == anchor])]
            )
            group_keys, anchor_ids = (
                np.full(len(is_unconnected), value) for value in (row["mark"], anchor)
            )
            columns = {
                "set_id": cluster.set_ids,
                "mark": group_keys,
                "clan": pa.array(anchor_ids, mask=is_unconnected),
            }
            yield pa.record_batch(columns)

    heads = KeyedTable.computed(
        clusters.groupBy("mark").agg(F.min("family").alias("head")), "mark"
    )
    with_head_id = lookup_join(clusters.select("family", "mark", "content"), heads)
    with_head_content = lookup_join(
        with_head_id, cluster_content_table(clusters, "head")
    )
    return with_head_content.mapInArrow(
        assign_superclusters, "set_id bigint, mark bigint, clan bigint"
    )
