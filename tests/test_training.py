import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aislewise.functions.events import SCALED_WEIGHTS
from aislewise.models.layers import DenseLayers
from aislewise.models.settings import TrainingSettings
from aislewise.operators.kcore import k_core
from aislewise.operators.sampling import (
    assign_minibatches,
    is_validation_row,
    split_train_test,
)
from aislewise.queries.inputs import load_log_interactions
from tests.support import (
    reference_score,
    make_random_network,
    make_interactions,
    sql,
    collect_sorted_tuples,
    collect_embeddings,
)

FAST_TRAINING_SETTINGS = TrainingSettings(
    embedding_dim=4, learning_rate=0.02, epochs=3, batch_size=32, shards=3
)


def make_parity_ratings(spark, n_rows=3000):
    """Generate ratings from user and item ID parity. User 0 has a third of the rows."""
    ids_df = spark.range(n_rows).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 0, id % 41) AS user_id",
        "pmod(xxhash64(id), 23) AS item_id",
    )
    return ids_df.withColumn("rating", F.expr("(user_id % 2 + item_id % 2) / 2"))


def assert_same_network(actual, expected, tolerance=0.0):
    actual_embeddings = collect_embeddings(actual)
    expected_embeddings = collect_embeddings(expected)
    assert actual_embeddings.keys() == expected_embeddings.keys()
    weight_pairs = [
        *zip(actual.layers, expected.layers),
        (
            list(actual_embeddings.values()),
            [expected_embeddings[k] for k in actual_embeddings],
        ),
    ]
    for actual_weights, expected_weights in weight_pairs:
        np.testing.assert_allclose(
            actual_weights, expected_weights, rtol=0, atol=tolerance
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = DenseLayers.seeded(2, 0)
    inputs = rng.normal(size=(5, 4))
    ratings = np.ones(5)
    layer_gradients, input_gradients = layers.gradients(inputs, ratings)

    def compute_loss():
        return np.mean(
            [(reference_score(layers, row[:2], row[2:]) - 1) ** 2 for row in inputs]
        )

    for params, gradient in zip([*layers, inputs], [*layer_gradients, input_gradients]):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            params[index] -= 1e-7


def test_scores_are_bitwise_identical_across_batch_sizes():
    layers = DenseLayers.seeded(32, 0)
    users, items = np.random.default_rng(0).normal(size=(2, 100, 32))
    full_batch_scores = layers.score(users, items)
    assert full_batch_scores[7] == pytest.approx(
        reference_score(layers, users[7], items[7]), abs=1e-12
    )
    assert np.diag(layers.score_grid(users, items)) == pytest.approx(
        full_batch_scores, abs=1e-12
    )
    for batch_size in (1, 2, 3, 17, 90):
        assert list(
            layers.score(users[7:][:batch_size], items[7:][:batch_size])
        ) == list(full_batch_scores[7:][:batch_size])


def test_transform_returns_null_drops_or_raises_on_missing_embedding(spark):
    network, _, _ = make_random_network(spark, 2, 2)
    pairs_df = make_interactions(spark, [(0, 1), (5, 1), (1, None)])
    assert [
        row[-1] is None for row in collect_sorted_tuples(network.transform(pairs_df))
    ] == [False, True, True]
    assert network.transform(pairs_df, on_missing="drop").count() == 1
    with pytest.raises(PySparkException, match="No vector for user"):
        network.transform(pairs_df, on_missing="fail").count()


@pytest.fixture(scope="module")
def small_core(spark, medium_shop):
    """Return the train/test split of a 5-core with just over 20,000 rows."""
    interactions_df = load_log_interactions(spark, medium_shop, SCALED_WEIGHTS)
    for quantile in np.arange(0.75, 1, 0.03):
        (max_row_id,) = interactions_df.approxQuantile("row_id", [float(quantile)], 0)
        core_df = k_core(interactions_df.where(F.col("row_id") <= max_row_id))
        if core_df.count() >= 20_000:
            return split_train_test(core_df)


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="batch_size"):
        TrainingSettings(batch_size=0)
