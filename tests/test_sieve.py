"""Tests that rows with no possible join match, and already sorted rows, are not shuffled."""

import pytest

from aislewise.models.embeddings import Embeddings
from aislewise.models.recommending import rank_candidates
from aislewise.operators.joins import BROADCAST_BYTES_KEY, split_by_bloom_filter
from aislewise.plans.deliveries import EventStore
from aislewise.sources import commits
from tests.support import (
    events,
    get_query_plan,
    make_random_network,
    settings,
    collect_sorted_tuples,
    values,
)


@pytest.mark.parametrize(
    "limit, most_passing", [(10**6, 1600), (2000, 5000), (-1, 10_000)]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, limit, most_passing
):
    df = spark.range(-5000, 5000).selectExpr("id", "nullif(id, 3) AS key")
    keys_df = spark.range(-5000, 5000, 10).selectExpr("int(id) AS key")
    with settings(spark, {BROADCAST_BYTES_KEY: limit}):
        candidate_ids, unmatched_ids = (
            values(split_df, "id")
            for split_df in split_by_bloom_filter(df, keys_df.union(keys_df), 1000)
        )
    assert (
        set(range(-5000, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-5000, 5000))


def test_large_model_upsert_replaces_only_matching_embeddings(spark):
    embeddings = make_random_network(spark, 300, 200)[0].embeddings
    updates_df = make_random_network(spark, 280, 210, seed=1)[0].embeddings.table
    expected = collect_sorted_tuples(
        embeddings.table.where("side = 'user' AND id >= 280").union(updates_df)
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 4000}):
        assert (
            collect_sorted_tuples(embeddings.overlaid_with(updates_df).table)
            == expected
        )


def test_merge_upserts_delivery_too_large_to_broadcast(spark, tmp_path):
    existing_events = {n: (n, 0, n % 7, "view", 1) for n in range(900)}
    incoming_events = {n: (n, n % 2, n % 7, "view", 1) for n in range(0, 1000, 5)}
    store = EventStore(spark, str(tmp_path))
    store.start_from(events(spark, list(existing_events.values())))
    with settings(spark, {BROADCAST_BYTES_KEY: 1000}):
        changes_df = store.merge(events(spark, list(incoming_events.values())))
        merged_df = store.log.read()
    assert values(changes_df, "row_id") == [
        n for n, row in incoming_events.items() if row != existing_events.get(n)
    ]
    assert "bit_or" in get_query_plan(merged_df) and collect_sorted_tuples(
        merged_df
    ) == sorted((existing_events | incoming_events).values())


@pytest.mark.parametrize(
    "key, is_shuffled", [("id * 3", False), ("xxhash64(id)", True)]
)
def test_clustered_commit_shuffles_only_unsorted_input(
    spark, tmp_path, monkeypatch, key, is_shuffled
):
    original_write_table = commits.write_table
    plans = []

    def write_table_spy(df, path):
        plans.append(get_query_plan(df))
        return original_write_table(df, path)

    monkeypatch.setattr(commits, "write_table", write_table_spy)
    table = commits.UpsertTable(
        spark, str(tmp_path), "key bigint", ["key"], clustered=True
    )
    table.commit(0, spark.range(0, 500_000, 1, 4).selectExpr(f"{key} AS key"))
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]
    assert table.read().count() == 500_000


def test_ranking_filters_out_embeddings_of_users_without_requests(spark, monkeypatch):
    (network, _, _), original_attach, user_counts = (
        make_random_network(spark, 500, 30),
        Embeddings.attach,
        [],
    )
    columns = (
        "id % 9 AS request_id",
        "nullif(id % 9 * 70, 0) AS user_id",
        "id % 32 AS item_id",
    )
    candidates_df = spark.range(400).selectExpr(*columns)
    expected = collect_sorted_tuples(rank_candidates(network, candidates_df))

    def attach_spy(embeddings, *args):
        user_counts.append(embeddings.counts["user"])
        return original_attach(embeddings, *args)

    monkeypatch.setattr(Embeddings, "attach", attach_spy)
    with settings(spark, {BROADCAST_BYTES_KEY: 200}):
        assert (
            collect_sorted_tuples(rank_candidates(network, candidates_df)) == expected
            and len(expected) == 70
        )
    assert max(user_counts) < 50
