import random
from collections import defaultdict

from aislewise.operators import kcore
from aislewise.operators.components import component_sizes
from aislewise.operators.joins import BROADCAST_BYTES_KEY
from aislewise.operators.kcore import k_core, prune_once
from aislewise.operators.skew import MIN_HOT_ROWS_KEY
from aislewise.queries.inputs import INTERACTIONS
from aislewise.queries.pruning import interaction_components
from tests.support import (
    reference_k_core,
    make_interactions,
    settings,
    sql,
    collect_sorted_tuples,
    values,
)

SQUARE_EDGES = [(1, 10), (1, 20), (2, 10), (2, 20)]


def path(length, start=100):
    """Return (user, item) edges that form a path graph of the given length."""
    return [(start + step // 2, start + (step + 1) // 2) for step in range(length)]


def get_k_core_row_ids(spark, edges, k):
    return values(k_core(make_interactions(spark, edges), k), "row_id")


def test_k_core_drops_isolated_edge_and_preserves_other_rows(spark):
    dense_edges = [(user, 10 * n, float(n)) for user in (1, 2, 3) for n in (1, 2, 3)]
    assert collect_sorted_tuples(
        k_core(make_interactions(spark, [*dense_edges, (4, 99)]), 3)
    ) == collect_sorted_tuples(make_interactions(spark, dense_edges))


def test_k_core_counts_duplicate_rows_and_ignores_null_ids(spark):
    edges = [(1, 1)] * 5 + [(2, 2)] * 4 + [(None, 2)] * 5 + [(2, None)]
    assert get_k_core_row_ids(spark, edges, 5) == [0, 1, 2, 3, 4]


def test_k_core_converges_on_long_removal_cascade(spark):
    assert get_k_core_row_ids(spark, [*SQUARE_EDGES, (100, 20), *path(22)], 2) == [
        0,
        1,
        2,
        3,
    ]


def test_k_core_fully_prunes_400_edge_path(spark):
    assert get_k_core_row_ids(spark, [*SQUARE_EDGES, *path(400)], 2) == [0, 1, 2, 3]


def test_cascade_removes_node_with_high_initial_degree(spark):
    branch_edges = [
        edge
        for start in range(100, 900, 100)
        for edge in [(start, 30), *path(9, start)]
    ]
    assert get_k_core_row_ids(
        spark, [*SQUARE_EDGES, (3, 10), (3, 30), *branch_edges], 2
    ) == [0, 1, 2, 3]


def test_k_core_matches_reference_on_random_skewed_graph(spark):
    rng = random.Random(3)
    edges = [
        (rng.choice([0, *rng.sample(range(150), 2)]), rng.randrange(200))
        for _ in range(900)
    ]
    with settings(spark, {MIN_HOT_ROWS_KEY: "20"}):
        assert get_k_core_row_ids(spark, edges, 4) == reference_k_core(edges, 4) != []


def test_hot_user_is_dropped_when_degree_falls_below_k(spark, as_if_large):
    hot_user_edges = [(9, 1000 + item) for item in range(200)] + [(9, 30)]
    assert get_k_core_row_ids(
        spark, [*SQUARE_EDGES, (3, 30), (3, 10), *hot_user_edges], 2
    ) == [0, 1, 2, 3]


def test_k_core_converges_when_cascade_exceeds_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: "70"}):
        assert get_k_core_row_ids(spark, [*SQUARE_EDGES, (100, 20), *path(12)], 2) == [
            0,
            1,
            2,
            3,
        ]


def test_prune_once_can_leave_user_degree_below_k(spark):
    edges = [*SQUARE_EDGES, (3, 20), (3, 30), (4, 30), (4, 40)]
    assert values(prune_once(make_interactions(spark, edges), 2), "row_id") == list(
        range(7)
    )


def reference_components(edges):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for user, item in edges:
        parents[find_root(("user", user))] = find_root(("item", item))
    edges_by_root = defaultdict(list)
    for user, item in edges:
        edges_by_root[find_root(("user", user))].append((user, item))
    components = [(*map(set, zip(*rows)), len(rows)) for rows in edges_by_root.values()]
    return sorted(
        (min(users), len(users), len(items), n) for users, items, n in components
    )


def test_components_handle_path_hub_and_overlapping_user_item_ids(spark, as_if_large):
    hub_edges = [(user, -1) for user in range(-90, -10)] + [
        (-11, item) for item in range(-90, -10)
    ]
    edges = [*path(400), *hub_edges, (1, 2), (1, 2), (2, 1)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        assert collect_sorted_tuples(
            component_sizes(make_interactions(spark, edges))
        ) == reference_components(edges)


def test_interaction_components_match_reference(spark, small_shop):
    rows = sql(small_shop, f"SELECT user_id, item_id FROM {INTERACTIONS}").to_pylist()
    expected = reference_components([tuple(row.values()) for row in rows])
    assert collect_sorted_tuples(interaction_components(spark, small_shop)) == expected


def test_short_cascade_converges_in_one_sweep(spark, monkeypatch):
    original_sweep, calls = kcore._sweep, []
    monkeypatch.setattr(
        kcore, "_sweep", lambda *args: calls.append(args) or original_sweep(*args)
    )
    assert get_k_core_row_ids(spark, [*SQUARE_EDGES, (100, 20), *path(8)], 2) == [
        0,
        1,
        2,
        3,
    ]
    assert len(calls) == 1
