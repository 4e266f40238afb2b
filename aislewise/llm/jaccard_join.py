"""Exact Jaccard similarity self-join on word shingles, using set relations to skip comparisons.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (VLDB
2017). Two sets are linked if their similarity meets the threshold. No step truncates or samples:

1. Collapse documents with identical shingle sets into one set with a duplicate count.
2. Prune sets that have too many exclusive shingles to meet the threshold (`shingles`).
3. Group the remaining sets into clusters of highly similar sets (`set_families`).
4. Generate candidate cluster pairs from a prefix index with positional skipping (`set_index`).
5. Derive each pair's overlaps from those of its pivots. Tasks emit only link counts and a spanning
   forest, so a group of near-duplicates is never materialized as a table of all its pairs.

Deduplication needs no link counts, so it skips most comparisons within such a group (`set_clans`).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.set_clans import Superclusters
from aislewise.llm.set_families import (
    SKETCH_SIZE,
    Family,
    cluster_content_table,
    build_clusters,
    find_tile_links,
)
from aislewise.llm.set_index import find_candidate_pairs
from aislewise.llm.shingles import (
    JaccardConfig,
    count_exclusive_shingles,
    set_content,
    set_summary,
)
from aislewise.operators.components import iter_contraction_steps
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import MaterializedTable, materialize

_LINKS_SCHEMA = "set_id bigint, n_links bigint, leader bigint"


def cluster_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig(), *, tile: int = 512
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, n_links` for each `doc_id, text` row.

    Text is split on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest `doc_id`
    in the row's connected component, and `n_links` is the number of other rows it links to,
    including exact duplicates. A task compares at most about `tile` sets against `tile` others.

    Null or wordless texts have an empty shingle set and no links. Long texts are not truncated.
    The threshold is inclusive, and duplicate rows link to each other. A row with a null `doc_id`
    links normally but never supplies the component ID. Other columns are ignored, and empty input
    produces empty output.
    """
    doc_sets, components = _similarity_join(docs, similarity, tile, every_link=True)
    return lookup_join(doc_sets.df, components, how="left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig(), *, tile: int = 512
) -> DataFrame:
    """Keep all unlinked rows and the row with the smallest ID in each component, unchanged.

    Duplicate rows are reduced to one. Texts without words have no links, so all of them are kept.
    """
    doc_sets, components = _similarity_join(docs, similarity, tile, every_link=False)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    membership_df = (
        lookup_join(doc_sets.df, components)
        .select("row", "root", is_canonical)
        .distinct()
    )
    membership = KeyedTable.computed(membership_df, "row")
    doc_sets.discard()
    components.discard()

    keyed_docs = docs.select(_row_key(), F.struct("*").alias("doc"))
    canonical_df = lookup_join(
        keyed_docs, membership.narrowed(lambda df: df.where("leads"))
    ).dropDuplicates(["root"])
    return (
        lookup_join(keyed_docs, membership, how="left_anti")
        .select("doc.*")
        .union(canonical_df.select("doc.*"))
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def _similarity_join(
    docs: DataFrame, similarity: JaccardConfig, tile: int, every_link: bool
) -> tuple[MaterializedTable, KeyedTable]:
    """Return each row's set, and `root, component_id, n_links` for duplicated or linked sets."""
    summaries_df = docs.select(
        "doc_id", _row_key(), set_summary(similarity).alias("set")
    )
    doc_sets = materialize(
        summaries_df.select("doc_id", "row", "set.*"),
        n_shingles=F.zeroifnull(F.sum("n_shingles")),
    )
    duplicate_aggs = F.count("*").alias("copies"), *(
        F.min(c).alias(c) for c in ("doc_id", "row")
    )
    sets = (
        doc_sets.df.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(*duplicate_aggs)
    )

    exclusive_counts = count_exclusive_shingles(
        docs, similarity, doc_sets.metrics["n_shingles"]
    )
    is_candidate = similarity.can_link(F.col("n_shingles"), F.zeroifnull("n_own"))
    candidate_sets = (
        sets.join(exclusive_counts, "set_id", "left")
        .where(is_candidate)
        .drop("doc_id", "n_own")
    )
    links = _find_links(
        docs, KeyedTable.computed(candidate_sets, "row"), similarity, tile, every_link
    )

    link_counts = links.df.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    roots = _find_component_roots(links.df)
    linked_sets = materialize(
        sets.join(link_counts.join(roots.df, "set_id"), "set_id", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("copies") - 1)
        .where("n_links > 0")
        .select(
            "set_id", "doc_id", "n_links", F.coalesce("root", "set_id").alias("root")
        )
    )
    min_doc_ids = linked_sets.df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    component_ids = KeyedTable.computed(min_doc_ids, "root")
    components = KeyedTable.computed(
        lookup_join(linked_sets.df.drop("doc_id"), component_ids), "set_id"
    )
    for table in (links, roots, linked_sets, component_ids):
        table.discard()
    return doc_sets, components


def _find_links(
    docs: DataFrame,
    candidate_sets: KeyedTable,
    similarity: JaccardConfig,
    tile: int,
    every_link: bool,
) -> MaterializedTable:
    """Return a link count and leader for each candidate set and cluster pair in which it links."""
    texts = lookup_join(docs.select(_row_key(), "text"), candidate_sets).dropDuplicates(
        ["row"]
    )
    content_df = texts.withColumn("set", set_content(similarity, SKETCH_SIZE))
    null_supercluster = F.lit(None).cast("long").alias("clan")
    sets = materialize(
        content_df.select("set_id", null_supercluster, "copies", "n_shingles", "set.*")
    )
    base_clusters = build_clusters(sets.df, tile)
    use_superclusters = base_clusters.metrics["n_cut"] and not every_link
    superclusters = (
        Superclusters(sets.df, base_clusters.df, similarity, tile)
        if use_superclusters
        else None
    )
    clusters = (
        superclusters.families
        if superclusters
        else base_clusters.df.withColumn("unit", F.col("family"))
    )
    candidate_sets.discard()
    sets.discard()

    candidate_pairs = find_candidate_pairs(clusters, similarity, tile)
    pairs = (
        superclusters.family_pairs(candidate_pairs.df)
        if superclusters
        else candidate_pairs.df
    )
    inter_cluster = lookup_join(
        pairs, *(cluster_content_table(clusters, side) for side in pairs.columns)
    )
    intra_cluster = clusters.where("n_members > 1 AND clan IS NULL").selectExpr(
        "content AS left_content"
    )
    tiles = inter_cluster.drop(*pairs.columns).unionByName(
        intra_cluster, allowMissingColumns=True
    )
    verified_links = tiles.mapInArrow(
        partial(_verify, similarity=similarity), _LINKS_SCHEMA
    )
    links = materialize(
        verified_links.union(superclusters.links) if superclusters else verified_links
    )
    for table in filter(None, (base_clusters, candidate_pairs, superclusters)):
        table.discard()
    return links


def _verify(
    batches: Iterator[pa.RecordBatch], similarity: JaccardConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_links = []
        for left, right in zip(batch["left_content"], batch["right_content"]):
            left_cluster = Family.from_bytes(left.as_py())
            right_cluster = (
                Family.from_bytes(right.as_py()) if right.is_valid else left_cluster
            )
            tile_links.append(find_tile_links(left_cluster, right_cluster, similarity))
        yield pa.record_batch(
            list(np.hstack(tile_links)), ["set_id", "n_links", "leader"]
        )


def _find_component_roots(links: DataFrame) -> KeyedTable:
    """Return `set_id, root` for each linked set, where `root` is its component's representative."""
    steps = list(iter_contraction_steps(links, "set_id", "leader"))
    if not steps:
        return KeyedTable(
            links.limit(0).selectExpr("set_id", "leader AS root"), ("set_id",), 0
        )
    roots = steps.pop()
    for step in reversed(steps):
        root_lookup = KeyedTable(
            roots.df.toDF("leader", "root"), ("leader",), roots.size_bytes
        )
        joined_df = lookup_join(step.df, root_lookup, how="left")
        leader = F.coalesce("root", "leader").alias("leader")
        merged = KeyedTable.computed(joined_df.select("node", leader), "node")
        step.discard()
        roots.discard()
        roots = merged
    return roots.narrowed(lambda df: df.toDF("set_id", "root"))
