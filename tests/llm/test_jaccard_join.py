import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislewise.llm import corpus, shingles
from aislewise.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from aislewise.llm.queries import near_duplicate_classes
from aislewise.llm.set_clans import Superclusters
from aislewise.llm.set_families import Family
from aislewise.llm.set_index import probe_posting_lists
from aislewise.llm.shingles import JaccardConfig, count_exclusive_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    reference_duplicate_clusters,
    generate_text,
)
from tests.support import collect_sorted_tuples, values

SETS_STRATEGY = st.lists(
    st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=5
)


def make_family(sets):
    rows = [
        {
            "set_id": set_id,
            "copies": 1,
            "n_shingles": len(shingle_set),
            "shingles": np.sort([*shingle_set]).tobytes(),
        }
        for set_id, shingle_set in enumerate(sets)
    ]
    return Family.from_bytes(Family.of(pa.Table.from_pylist(rows)).to_bytes())


def make_near_duplicate_texts():
    """Generate exact duplicates, edit chains, a large near-duplicate cluster and templated texts."""
    rng, texts = random.Random(5), []

    def apply_random_edit(words):
        position = rng.randrange(len(words))
        return (
            words[:position]
            + [f"e{rng.randrange(50)}"] * rng.randrange(3)
            + words[position + 1 :]
        )

    for seed in range(12):
        words = generate_text(seed, rng.choice([6, 30, 60, 150])).split()
        for _ in range(12):
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
            words = apply_random_edit(words) or ["gone"]
    base_words = generate_text("crowd", 110).split()
    template = generate_text("template", 70)
    texts += [
        " ".join(apply_random_edit(apply_random_edit(base_words))) for _ in range(120)
    ]
    texts += [
        f"{template} {generate_text(n + 100, rng.randrange(20))}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@given(SETS_STRATEGY, SETS_STRATEGY)
def test_overlaps_derived_from_pivots_are_exact(left, right):
    overlaps = make_family(left).overlaps(make_family(right))
    assert overlaps.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(1, 9)), min_size=1
    )
)
def test_block_skipping_returns_each_candidate_pair_exactly_once(entries):
    actual = sorted(map(sorted, probe_posting_lists(*np.array(entries).T).T.tolist()))
    assert actual == [
        [i, j]
        for i, (list_i, size_i, max_size_i) in enumerate(entries)
        for j, (list_j, size_j, max_size_j) in enumerate(entries)
        if i < j and list_i == list_j and size_j <= max_size_i and size_i <= max_size_j
    ]


@pytest.mark.parametrize("words, percent, tile", [(4, 85, 512), (5, 80, 3), (2, 50, 1)])
def test_join_matches_brute_force(spark, words, percent, tile):
    texts = make_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), JaccardConfig(words, percent), tile=tile
    )
    assert collect_sorted_tuples(clusters_df) == reference_duplicate_clusters(
        texts, words, percent
    )


def test_two_stage_shuffle_gives_same_shingle_counts_as_single_stage(
    spark, monkeypatch
):
    docs = documents(spark, make_near_duplicate_texts())
    single_stage_counts = collect_sorted_tuples(
        count_exclusive_shingles(docs, JaccardConfig(), 30_000)
    )
    monkeypatch.setattr(shingles, "_FAN_OUT", 3)
    monkeypatch.setattr(shingles, "_ENTRIES_PER_BUCKET", 1000)
    assert (
        collect_sorted_tuples(count_exclusive_shingles(docs, JaccardConfig(), 30_000))
        == single_stage_counts
        != []
    )


def test_join_handles_edge_cases_and_skew_without_broadcast(spark, as_if_large):
    at_threshold = [" ".join(map(str, range(n))) for n in (20, 23, 19)]
    normalization_cases = [
        "Two Words",
        "two\twords ",
        "two words more",
        "É a b c",
        "é a b c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " end",
        *at_threshold,
        *normalization_cases,
    ]
    texts += [generate_text(1, 60)] * 100 + [generate_text(1, 61)]
    clusters_df = cluster_near_duplicates(documents(spark, texts), JaccardConfig(4, 85))
    assert collect_sorted_tuples(clusters_df) == reference_duplicate_clusters(
        texts, 4, 85
    )


def test_query_matches_brute_force(spark, small_shop):
    texts = [
        text
        for _, text in collect_sorted_tuples(
            corpus.load(spark, small_shop, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_tuples(
        near_duplicate_classes(spark, small_shop)
    ) == reference_duplicate_clusters(texts, 4, 85)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    extra_docs = documents(
        spark, [generate_text(1, 80), generate_text(1, 81), "no id"], [31, 30, 32]
    )
    docs = make_edge_case_documents(spark).union(extra_docs)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        *range(len(EDGE_CASE_TEXTS)),
        20,
        20,
        30,
        32,
    ]


def near_copies(n_copies):
    """Generate variants of one synthetic text with one word edited (up to five in every 50th)."""
    texts = []
    for copy_index in range(n_copies):
        words = generate_text("copied", 160).split()
        for edit_index in range(1 if copy_index % 50 else copy_index // 50 % 5 + 1):
            words[(copy_index + 31 * edit_index) % len(words)] = f"edit{copy_index}"
        texts.append(" ".join(words))
    return texts


def test_tile_count_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    original_family_pairs = Superclusters.family_pairs
    tile_counts = []

    def family_pairs_spy(superclusters, unit_pairs):
        pairs = original_family_pairs(superclusters, unit_pairs)
        tile_counts.append(
            superclusters.families.count() + unit_pairs.count() + pairs.count()
        )
        return pairs

    monkeypatch.setattr(Superclusters, "family_pairs", family_pairs_spy)
    for texts in map(near_copies, (160, 640)):
        deduplicated_df = drop_near_duplicates(documents(spark, texts), tile=16)
        assert values(deduplicated_df, "doc_id") == sorted(
            {row[2] for row in reference_duplicate_clusters(texts, 5, 80)}
        )
    assert tile_counts[1] <= 5 * tile_counts[0]


@pytest.mark.parametrize("words, percent, tile", [(5, 80, 3), (2, 50, 1)])
def test_skipping_edges_within_superclusters_keeps_same_rows(
    spark, words, percent, tile
):
    texts = make_near_duplicate_texts()
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), JaccardConfig(words, percent), tile=tile
    )
    components = {row[2] for row in reference_duplicate_clusters(texts, words, percent)}
    assert values(deduplicated_df, "doc_id") == sorted(components)


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []
