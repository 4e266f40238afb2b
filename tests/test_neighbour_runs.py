"""Test the data exchanged between tasks during nearest-neighbour search."""

import numpy as np
import pyarrow as pa

from aislewise.models import neighbours
from aislewise.operators.joins import BROADCAST_BYTES_KEY
from tests.support import settings, collect_sorted_tuples
from tests.test_retrieval import make_item_vectors_df


def test_block_search_emits_only_candidates_that_can_enter_existing_top_k():
    vectors = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]]
    block = {
        "target_id": [1, 2, 3],
        "run": [0] * 3,
        "vec": vectors,
        "last_negated": [0, -0.5, None],
    }
    rows = neighbours._search_blocks(pa.table(block), 2).to_pylist()
    candidates_by_target = {
        row["target_id"]: [entry["neighbour_id"] for entry in row["best"]]
        for row in rows
    }
    assert candidates_by_target == {1: [2], 3: [1, 2]}


def test_mapped_and_joined_vectors_give_same_neighbours(spark):
    items_df = make_item_vectors_df(
        spark, np.random.default_rng(0).normal(size=(400, 16)).astype(np.float32)
    )
    expected = collect_sorted_tuples(neighbours.find_nearest_items(items_df))
    with settings(spark, {BROADCAST_BYTES_KEY: 2000}):
        assert (
            collect_sorted_tuples(neighbours.find_nearest_items(items_df)) == expected
        )
