"""Answer-level skipping: delta-encode clusters of highly similar sets against a pivot set.

The pivot of a cluster (`Family`) holds the shingles found in a majority of its members. Its
overlaps with other sets are computed once, and each member's overlaps are derived from them using
the few shingles that the member adds or removes. Cluster size is bounded, so a very large group of
near-duplicates is split into many clusters. Clustering affects only performance, never which sets
are linked.
"""

import sys
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import lengths_to_offsets, parent_indices, segment_sums
from aislewise.llm.shingles import JaccardConfig
from aislewise.llm.tasks import flatten_binary_lists
from aislewise.operators.components import label_connected_components
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import MaterializedTable, materialize

SKETCH_SIZE = 9
# When sizing clusters, a set counts as one extra member per this many shingles.
_SHINGLES_PER_MEMBER = 2000
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Family:
    """A cluster of sets encoded as a pivot plus per-member deltas.

    Each field is serialized to a binary column of the same name. `shingles` is the sorted union of
    all members' shingles. `flips` concatenates, member by member, the indices into `shingles` where
    the member differs from the pivot. `copies` is the number of documents that have each set.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    in_pivot: np.ndarray
    flips: np.ndarray
    n_flips: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "Family":
        """Build a cluster from rows of `set_id, copies, n_shingles, shingles`."""
        sizes = members["n_shingles"].to_numpy()
        all_shingles = flatten_binary_lists(members["shingles"], np.int64)
        shingles, indices, counts = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        in_pivot = 2 * counts > len(sizes)
        pivot = np.flatnonzero(in_pivot)
        member_indices = np.split(indices, lengths_to_offsets(sizes)[1:-1])
        flips = [
            np.setxor1d(member, pivot, assume_unique=True) for member in member_indices
        ]
        ids = members["set_id"].to_numpy()
        copies = members["copies"].to_numpy()
        n_flips = np.array([len(member_flips) for member_flips in flips])
        return cls(ids, copies, shingles, in_pivot, np.concatenate(flips), n_flips)

    @classmethod
    def from_bytes(cls, serialized: dict[str, bytes]) -> "Family":
        """Deserialize a cluster from the output of `to_bytes`."""
        dtypes = {name: bool if name == "in_pivot" else np.int64 for name in serialized}
        return cls(
            **{
                name: np.frombuffer(serialized[name], dtypes[name])
                for name in serialized
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field to bytes, keyed by field name."""
        return {
            field.name: getattr(self, field.name).tobytes() for field in fields(self)
        }

    @cached_property
    def signs(self) -> np.ndarray:
        """The sign of each flip: 1 if the member adds the shingle, -1 if it removes it."""
        return np.where(self.in_pivot[self.flips], -1, 1)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each member."""
        return self.count_among(np.ones(len(self.shingles), bool))

    def count_among(self, mask: np.ndarray) -> np.ndarray:
        """Count how many of the shingles selected by `mask` each member contains."""
        deltas = segment_sums(
            self.signs * mask[self.flips], lengths_to_offsets(self.n_flips)
        )
        return np.count_nonzero(self.in_pivot & mask) + deltas

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the intersection size of each member with each member of `other`."""
        other_idx = np.searchsorted(other.shingles[:-1], self.shingles)
        self_idx = np.flatnonzero(other.shingles[other_idx] == self.shingles)
        other_idx = other_idx[self_idx]
        self_pivot = np.zeros_like(other.in_pivot)
        other_pivot = np.zeros_like(self.in_pivot)
        self_pivot[other_idx], other_pivot[self_idx] = (
            self.in_pivot[self_idx],
            other.in_pivot[other_idx],
        )

        pivot_overlaps = other.count_among(self_pivot)
        # Correct for each member's deltas: against the other pivot, then the other members' deltas.
        corrections = self.count_among(other_pivot) - np.count_nonzero(
            self.in_pivot & other_pivot
        )
        overlaps = pivot_overlaps + corrections[:, None]
        shared_flips = np.flatnonzero(
            self._is_flipped()[self_idx] & other._is_flipped()[other_idx]
        )
        for start in range(0, len(shared_flips), _COLUMNS_PER_BATCH):
            batch = shared_flips[start : start + _COLUMNS_PER_BATCH]
            product = (
                self._differences(self_idx[batch])
                @ other._differences(other_idx[batch]).T
            )
            overlaps += product.astype(np.int64)
        return overlaps

    def _is_flipped(self) -> np.ndarray:
        return np.bincount(self.flips, minlength=len(self.shingles)) > 0

    def _differences(self, indices: np.ndarray) -> np.ndarray:
        """Return the member-by-shingle matrix of flip signs for the shingles at `indices`."""
        columns = np.full(len(self.shingles), len(indices))
        columns[indices] = np.arange(len(indices))
        matrix = np.zeros((len(self.set_ids), len(indices) + 1), np.float32)
        matrix[parent_indices(self.n_flips), columns[self.flips]] = self.signs
        return matrix[:, :-1]


def find_tile_links(
    left: Family, right: Family, similarity: JaccardConfig
) -> np.ndarray:
    """Compare two clusters, returning a column per linked set: id, link count, component root."""
    is_linked = similarity.links(left.overlaps(right), left.sizes[:, None], right.sizes)
    if right is left:
        np.fill_diagonal(is_linked, False)
    set_ids = left.set_ids
    n_links = is_linked @ right.copies
    edges = np.array(np.nonzero(is_linked))
    if right is not left:
        edges[1] += len(set_ids)
        set_ids = np.append(set_ids, right.set_ids)
        n_links = np.append(n_links, left.copies @ is_linked)
    roots = set_ids[label_connected_components(len(set_ids), edges)]
    return np.stack([set_ids, n_links, roots])[:, n_links > 0]


_CONTENT_SCHEMA = ", ".join(f"{field.name} binary" for field in fields(Family))
_CLUSTER_SCHEMA = (
    "family bigint, mark bigint, clan bigint, n_members bigint, shingles array<bigint>, "
    f"content struct<{_CONTENT_SCHEMA}>"
)


def build_clusters(sets: DataFrame, cluster_size: int) -> MaterializedTable:
    """Group rows of `set_id, clan, copies, n_shingles, shingles, sketch` into clusters.

    Most of a set's sketch is shared only with its near-duplicates. The grouping key is therefore
    the first sketch shingle with a near-median frequency, which excludes both rare edits and common
    boilerplate. Sets from different superclusters (`clan`) are never grouped together. When an
    oversized group is split, its clusters share the grouping key in `mark`.
    """
    load = (1 + F.col("n_shingles") / _SHINGLES_PER_MEMBER).alias("load")
    scoped_sketch = F.transform(
        "sketch", lambda shingle: shingle.bitwiseXOR(F.zeroifnull("clan"))
    )
    exploded = sets.select("set_id", load, F.explode(scoped_sketch).alias("mark"))
    key_loads = KeyedTable.computed(
        exploded.groupBy("mark").agg(F.sum("load").alias("load")), "mark"
    )
    by_set = lookup_join(exploded.drop("load"), key_loads).groupBy("set_id")
    candidate_keys = by_set.agg(
        F.sort_array(F.collect_list(F.struct("mark", "load"))).alias("marks")
    )

    median_load = F.get(F.sort_array("marks.load"), (F.size("marks") / 2).cast("int"))
    group_key = F.filter(
        "marks", lambda key: key["load"].between(median_load / 1.5, median_load * 1.5)
    )[0]
    n_splits = F.ceil(group_key["load"] / cluster_size)
    group = F.xxhash64(group_key["mark"], F.pmod("set_id", n_splits)).alias("group")
    assignments = candidate_keys.select(
        "set_id", group, F.when(n_splits > 1, group_key["mark"]).alias("mark")
    )
    grouped = sets.drop("sketch").join(assignments, "set_id").groupBy("group", "clan")
    clusters = materialize(
        grouped.applyInArrow(_to_cluster_row, _CLUSTER_SCHEMA), n_cut=F.count("mark")
    )
    key_loads.discard()
    return clusters


def cluster_content_table(clusters: DataFrame, key: str) -> KeyedTable:
    """Return a lookup table that adds `<key>_content`.

    It is never broadcast, but the join is salted for clusters that appear in many pairs.
    """
    contents = clusters.select("family", "content").toDF(key, f"{key}_content")
    return KeyedTable(contents, (key,), sys.maxsize)


def _to_cluster_row(members: pa.Table) -> pa.Table:
    cluster = Family.of(members)
    content = pa.RecordBatch.from_pylist([cluster.to_bytes()]).to_struct_array()
    return pa.table(
        {
            "family": [cluster.set_ids.min()],
            "mark": members["mark"][:1],
            "clan": members["clan"][:1],
            "n_members": [members.num_rows],
            "shingles": [cluster.shingles],
            "content": content,
        }
    )
