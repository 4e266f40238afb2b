import numpy as np
import pytest

from aislewise.models import retrieval
from aislewise.models.embeddings import Embeddings
from aislewise.models.neighbours import find_nearest_items, search_neighbours
from aislewise.models.network import RatingNetwork
from aislewise.models.recommending import recommend_popular, recommend_unseen
from aislewise.models.retrieval import top_k_indices, search_cells
from aislewise.operators.joins import KeyedTable
from aislewise.plans.recommend import hit_rate, recommend
from aislewise.queries.inputs import (
    INTERACTIONS,
    get_incoming_events_path,
    get_event_log_path,
    filter_production_sql,
    load_production_network,
)
from aislewise.queries.serving import similar_items
from aislewise.sources.tables import create_local_df
from tests.odd_shop import make_additive_model, write_tables
from tests.support import (
    make_random_network,
    make_interactions,
    sql,
    collect_sorted_tuples,
    values,
)


def load_production_vectors(data_dir, side):
    vectors_pdf = sql(
        data_dir, f"FROM {filter_production_sql(f'{side}_vectors')} ORDER BY 1"
    ).to_pandas()
    return vectors_pdf[f"{side}_id"].to_numpy(), np.stack(vectors_pdf["vec"])


def top_k_precision(top_k_df, query_ids, target_ids, scores, k=10):
    """Validate top-k results against the exact score matrix and return precision@k.

    Excluded pairs must be set to -inf in `scores`.
    """
    queries, ranks, targets, actual_scores = map(
        np.array, zip(*collect_sorted_tuples(top_k_df))
    )
    rows = np.searchsorted(query_ids, queries)
    columns = np.searchsorted(target_ids, targets)
    assert actual_scores == pytest.approx(scores[rows, columns], abs=1e-9)
    assert len(set(zip(rows, columns))) == len(rows)
    lengths = np.minimum(k, np.isfinite(scores).sum(axis=1))
    assert list(ranks) == [rank for length in lengths for rank in range(1, length + 1)]
    assert list(np.lexsort([targets, -actual_scores, rows])) == list(range(len(rows)))
    return np.mean(
        actual_scores >= np.sort(scores, axis=1)[rows, -lengths[rows]] - 1e-9
    )


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return np.where(
        np.eye(len(unit_vectors), dtype=bool), -np.inf, unit_vectors @ unit_vectors.T
    )


def make_item_vectors_df(spark, vectors):
    return create_local_df(
        spark, enumerate(vectors.tolist()), "item_id bigint, vec array<float>"
    )


def test_top_k_indices_break_ties_by_lowest_index_and_skip_masked_scores():
    scores = np.array([[1, 2, 1, 1], [-np.inf, 0, -np.inf, -np.inf]])
    assert list(zip(*top_k_indices(scores, 2))) == [(0, 0), (0, 1), (1, 1)]


def test_oversized_cell_is_searched_exhaustively_in_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(retrieval, "MAX_TILE_QUERIES", 16)
    monkeypatch.setattr(retrieval, "MAX_TILE_TARGETS", 8)
    vectors = np.random.default_rng(0).normal(size=(50, 3)).astype(np.float32)
    items_df = make_item_vectors_df(spark, vectors)
    queries_df = items_df.selectExpr(
        "0L AS cell", "item_id AS query_id", "vec", "array(7L) AS skip"
    )
    targets_df = items_df.selectExpr("0L AS cell", "item_id AS target_id", "vec")
    result_df = search_cells(
        queries_df, targets_df, lambda q, t: q.astype(float) @ t.T, 10
    )
    scores = vectors.astype(float) @ vectors.T
    scores[:, 7] = -np.inf
    top_k_df = result_df.select("query_id", "rank", "target_id", "score")
    assert top_k_precision(top_k_df, range(50), range(50), scores) == 1


def test_recommendations_approximate_exact_top_k(spark, medium_shop, tmp_path):
    schema = "user_id bigint, rank int, item_id bigint, score double"
    previous_version_df = create_local_df(spark, [(1, 1, 1, 0.5)], schema)
    previous_version_df.write.parquet(f"{tmp_path}/model_version=0")
    recs_df = recommend(
        spark, get_event_log_path(medium_shop), medium_shop, str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).count() == recs_df.count() + 1

    user_ids, user_vectors = load_production_vectors(medium_shop, "user")
    item_ids, item_vectors = load_production_vectors(medium_shop, "item")
    scores = load_production_network(spark, medium_shop).layers.score_grid(
        user_vectors, item_vectors
    )
    seen_pdf = sql(medium_shop, f"FROM {INTERACTIONS}").to_pandas()
    seen_pdf = seen_pdf[
        seen_pdf["user_id"].isin(user_ids) & seen_pdf["item_id"].isin(item_ids)
    ]
    scores[
        user_ids.searchsorted(seen_pdf["user_id"]),
        item_ids.searchsorted(seen_pdf["item_id"]),
    ] = -np.inf
    assert top_k_precision(recs_df, user_ids, item_ids, scores) > 0.95


def test_small_user_cluster_with_distinct_preferences_gets_accurate_top_k(spark):
    network, user_vectors, item_vectors = make_random_network(spark, 4000, 2000, dim=16)
    user_vectors = (
        0.1 * user_vectors
        + 3 * np.where(np.arange(4000) < 20, -1, 1)[:, None] * user_vectors[-1]
    )
    user_vectors = user_vectors.astype(np.float32)
    vector_dfs = make_item_vectors_df(spark, user_vectors).toDF(
        "user_id", "vec"
    ), make_item_vectors_df(spark, item_vectors)
    recs_df = recommend_unseen(
        RatingNetwork(Embeddings.from_sides(*vector_dfs, 16), network.layers),
        make_interactions(spark, []),
    )
    scores = network.layers.score_grid(user_vectors[:40], item_vectors)
    assert (
        len(set(np.argsort(-scores[0])[:10]) - set(np.argsort(-scores[39])[:128])) >= 5
    )
    assert (
        top_k_precision(
            recs_df.where("user_id < 20"), range(20), range(2000), scores[:20]
        )
        > 0.98
    )


def test_hit_rate_for_model_and_popularity_baseline(spark, tmp_path):
    views = [(1, 10), (2, 10), (2, 20), (9, 10)]
    purchases = [
        (1, 30),
        (1, 30),
        (1, 20),
        (1, 77),
        (2, 10),
        (8, 10),
        (9, 20),
        (9, None),
    ]
    purchase_events = [
        (100 + n, 0, user, "transaction", item)
        for n, (user, item) in enumerate(purchases)
    ]
    data_dir = write_tables(
        tmp_path,
        visitor_events=[
            (n, 0, user, "view", item) for n, (user, item) in enumerate(views)
        ],
        incoming_events=[
            *purchase_events,
            (0, 0, 1, "addtocart", 10),
            (200, 0, 3, "view", 30),
        ],
        **make_additive_model(users={1: 0, 2: 0, 3: 0}, items={10: 3, 20: 1, 30: 2}),
    )
    hit_rates_df = hit_rate(
        spark,
        get_event_log_path(data_dir),
        get_incoming_events_path(data_dir),
        data_dir,
        f"{tmp_path}/summary",
        k=1,
    )
    assert collect_sorted_tuples(hit_rates_df) == [
        (1, True, 3, [30], 1, 1, 0.25, 0.25),
        (2, True, 1, [30], 0, 0, 0.25, 0.25),
        (8, False, 1, None, None, 1, None, 1.0),
        (9, False, 1, None, None, 1, None, 1.0),
    ]
    expected_summary = [
        (False, 2, 2, None, 2, None, 1.0),
        (True, 2, 4, 1, 1, 0.25, 0.25),
    ]
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/summary"))
        == expected_summary
    )


def test_recommend_unseen_is_exact_when_few_unseen_items_remain(spark, as_if_large):
    network, user_vectors, item_vectors = make_random_network(spark, 5, 600)
    scores = network.layers.score_grid(user_vectors, item_vectors)
    history = [
        (user, int(item))
        for user, n_seen in enumerate([0, 40, 300, 597, 600])
        for item in np.argsort(-scores[user])[:n_seen]
    ]
    scores[tuple(zip(*history))] = -np.inf
    recs_df = recommend_unseen(
        network, make_interactions(spark, [*history, *history[:50], (0, 9999), (99, 1)])
    )
    assert top_k_precision(recs_df, range(5), range(600), scores) == 1


def test_recommend_popular_finds_unseen_items_for_user_with_long_history(
    spark, as_if_large
):
    history = [(1, item) for item in range(300) if item != 140] + [(2, 0), (2, 0)]
    history += [(user, item) for user in (2, 3) for item in (140, 400, 401)]
    recs_df = recommend_popular(
        create_local_df(spark, [[1], [9]], "user_id long"),
        make_interactions(spark, history),
    )
    assert collect_sorted_tuples(recs_df.where("user_id = 1")) == [
        (1, 1, 140, 2),
        (1, 2, 400, 2),
        (1, 3, 401, 2),
    ]
    cold_start_recs = [
        item
        for _, item in collect_sorted_tuples(
            recs_df.where("user_id = 9"), "rank", "item_id"
        )
    ]
    assert cold_start_recs == [0, 140, 400, 401, 1, 2, 3, 4, 5, 6]


def test_similar_items_approximate_exact_nearest_neighbours(spark, medium_shop):
    ids, vectors = load_production_vectors(medium_shop, "item")
    assert (
        top_k_precision(
            similar_items(spark, medium_shop),
            ids,
            ids,
            cosine_similarity_matrix(vectors),
        )
        > 0.9
    )


@pytest.mark.parametrize("kind", ["saved", "as training starts them"])
def test_candidate_pairs_per_item_grow_at_most_3x_for_10x_items(
    spark, medium_shop, large_shop, kind
):
    def count_pairs_per_item(data_dir):
        embeddings = load_production_network(spark, data_dir).embeddings
        if kind != "saved":
            embeddings = Embeddings.seeded(embeddings.table, 32, seed=42)
        items = KeyedTable.computed(
            embeddings.of("item").toDF("target_id", "vec"), "target_id"
        )
        return search_neighbours(items, 10, 0.95, seed=0)[1]

    assert count_pairs_per_item(large_shop) <= 3 * count_pairs_per_item(medium_shop)


def test_neighbour_search_handles_unclustered_vectors_with_many_duplicates(
    spark, as_if_large
):
    vectors = np.random.default_rng(0).normal(size=(900, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    neighbours_df = find_nearest_items(make_item_vectors_df(spark, vectors))
    assert (
        top_k_precision(
            neighbours_df, range(900), range(900), cosine_similarity_matrix(vectors)
        )
        > 0.9
    )
    assert values(neighbours_df.where("item_id = 897"), "neighbour_id") == list(
        range(0, 30, 3)
    )


def test_neighbour_search_is_exact_on_small_input_and_skips_zero_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(12, 4)).astype(np.float32)
    vectors[11] = 0
    neighbours_df = find_nearest_items(make_item_vectors_df(spark, vectors))
    assert (
        top_k_precision(
            neighbours_df, range(11), range(11), cosine_similarity_matrix(vectors[:11])
        )
        == 1
    )


def test_full_recall_is_exact(spark):
    network, user_vectors, item_vectors = make_random_network(spark, 300, 400, dim=16)
    recs_df = recommend_unseen(network, make_interactions(spark, []), recall=1)
    scores = network.layers.score_grid(user_vectors, item_vectors)
    assert top_k_precision(recs_df, range(300), range(400), scores) == 1
    neighbours_df = find_nearest_items(
        make_item_vectors_df(spark, item_vectors), recall=1
    )
    assert (
        top_k_precision(
            neighbours_df,
            range(400),
            range(400),
            cosine_similarity_matrix(item_vectors),
        )
        == 1
    )
