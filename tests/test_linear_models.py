import random

import numpy as np
import pytest
from aislewise.models.choices import fit_model
from tests.support import (
    make_interactions,
    rmse,
    settings,
    sql,
    collect_sorted_tuples,
    values,
)

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def exact_offset_predictions(train_rows, pairs):
    users, items, ratings = zip(*train_rows)
    feature_keys = [("user", user) for user in set(users)] + [
        ("item", item) for item in set(items)
    ]

    def build_design_matrix(rows):
        key_pairs = [(("user", row[0]), ("item", row[1])) for row in rows]
        return np.array(
            [[key in pair for key in feature_keys] for pair in key_pairs], float
        )

    matrix = build_design_matrix(train_rows)
    mean = np.mean(ratings)
    penalty = 10 * np.eye(len(feature_keys))
    offsets = np.linalg.solve(matrix.T @ matrix + penalty, matrix.T @ (ratings - mean))
    return mean + build_design_matrix(pairs) @ offsets


def make_skewed_triples(n=400):
    rng = random.Random(5)
    return [
        (rng.randrange(60), rng.choice([0, rng.randrange(15)]), rng.choice([0, 0.5, 1]))
        for _ in range(n)
    ]


def test_factor_model_trains_until_convergence(spark):
    ratings = [
        (user, item, (user % 3 - 1) * (item % 4) / 3)
        for user in range(12)
        for item in range(9)
    ]
    train_df = make_interactions(
        spark, [triple for n, triple in enumerate(ratings) if n % 5]
    )
    model = fit_model("factors", train_df, factors=2, factor_penalty=0.01)
    assert rmse(model.transform(make_interactions(spark, ratings)).toPandas()) < 0.1


def test_unknown_model_name_raises(spark):
    with pytest.raises(ValueError, match="no model forest"):
        fit_model("forest", make_interactions(spark, []))
