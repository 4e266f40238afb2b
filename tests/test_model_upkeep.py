import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from aislewise.models.store import ModelStore
from aislewise.plans.recommend import score
from aislewise.queries import serving
from aislewise.queries.inputs import get_event_log_path
from tests.odd_shop import NOON, write_tables
from tests.support import (
    assert_same_rows,
    make_random_network,
    sql,
    collect_sorted_tuples,
    values,
    collect_embeddings,
)


def get_production_versions(registry):
    return values(registry.versions().where("is_production"), "model_version")


def test_network_save_load_round_trip(spark, tmp_path):
    network, _, _ = make_random_network(spark, 3, 2)
    store = ModelStore(spark, str(tmp_path))
    store.save(4, network, {"best_epoch": 2})
    loaded = store.load(4)
    assert collect_embeddings(loaded) == collect_embeddings(network)
    assert all(np.array_equal(*pair) for pair in zip(loaded.layers, network.layers))
    assert store.metadata(4) == {
        "n_users": 3,
        "n_items": 2,
        "embedding_dim": 4,
        "best_epoch": 2,
    }
    with pytest.raises(ValueError, match="no weights of model version 5"):
        store.load(5)


def test_save_rejects_unpartitioned_tables(spark, tmp_path):
    with pytest.raises(FileExistsError, match="not partitioned"):
        ModelStore(spark, write_tables(tmp_path)).save(
            1, make_random_network(spark, 1, 1)[0]
        )


def test_scores_are_stored_and_strict_scoring_fails_on_a_missing_vector(
    spark, odd_shop, tmp_path
):
    paths = get_event_log_path(odd_shop), odd_shop, f"{tmp_path}/scores"
    assert_same_rows(
        score(spark, *paths).toArrow(), sql(odd_shop, serving.NEURAL_SCORE_SQL)
    )
    with pytest.raises(PySparkException, match="No vector"):
        score(spark, *paths, strict=True)


def write_drift_dataset(folder, incoming_event_name, n_incoming_users=5):
    """Write a view log, a model that always predicts 0, and an incoming batch of one event type."""
    folder.mkdir()
    zero_output_layers = [(1, 1, unit, [0.1] * 4, 0.1) for unit in range(64)] + [
        (1, 2, 0, [0.0] * 64, 0.0)
    ]
    return write_tables(
        folder,
        visitor_events=[(n, n, n % 5, "view", n % 4) for n in range(100)],
        incoming_events=[
            (n, n, n % n_incoming_users, incoming_event_name, n % 4)
            for n in range(100, 200)
        ],
        model_versions=[(1, "a", 2, 1, True, NOON)],
        dense_layers=zero_output_layers,
        user_vectors=[(n, 1, [1.0, n]) for n in range(5)],
        item_vectors=[(n, 1, [n, 1.0]) for n in range(4)],
    )
