"""Test data builders and single-machine reference implementations of the library's algorithms."""

import hashlib
from collections import Counter
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from aislewise.models.embeddings import VECTOR_SCHEMA, Embeddings
from aislewise.models.layers import DenseLayers
from aislewise.models.network import RatingNetwork
from aislewise.operators.interactions import INTERACTION_SCHEMA
from aislewise.sources.tables import EVENT_SCHEMA, SCHEMAS, create_local_df, table_path


class Stopped(Exception):
    """Raised to simulate a mid-job crash."""


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_interactions(spark, interactions):
    """Build interactions with sequential row IDs from `(user, item)` or `(user, item, rating)`."""
    rows = [
        (row_id, *[*interaction, 1.0][:3])
        for row_id, interaction in enumerate(interactions)
    ]
    return create_local_df(spark, rows, INTERACTION_SCHEMA)


def events(spark, rows):
    return create_local_df(spark, rows, EVENT_SCHEMA)


def collect_sorted_tuples(df, *columns):
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def get_query_plan(df):
    """Return the output of `explain("formatted")` without writing to the shared stdout."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert "Physical Plan" in plan
    return plan


def sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(query).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    def to_sorted_pandas(table):
        sort_keys = [
            (field.name, "ascending")
            for field in table.schema
            if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
        ]
        return (table.sort_by(sort_keys) if sort_keys else table).to_pandas()

    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-9, atol=1e-12
    )


def sort_by_digest(salt, keys, seed=42):
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{salt}:{seed}:{key}".encode()).hexdigest()
    )


def reference_k_core(pairs, k):
    """Return the indices of the pairs that form the k-core."""
    indices = [index for index, pair in enumerate(pairs) if None not in pair]
    while True:
        user_degrees, item_degrees = (
            Counter(pairs[index][side] for index in indices) for side in (0, 1)
        )
        remaining_indices = [
            i
            for i in indices
            if min(user_degrees[pairs[i][0]], item_degrees[pairs[i][1]]) >= k
        ]
        if remaining_indices == indices:
            return indices
        indices = remaining_indices


def reference_score(layers, user_vector, item_vector):
    hidden = layers.hidden @ np.concatenate([user_vector, item_vector, [1]])
    return float(layers.output[0] @ np.append(np.maximum(hidden, 0), 1))


def make_random_network(spark, n_users, n_items, dim=4, seed=0):
    """Return a random network with zero-based IDs, plus its user and item embedding matrices."""
    rng = np.random.default_rng(seed)
    user_vectors, item_vectors = (
        rng.normal(size=(n, dim)).astype(np.float32) for n in (n_users, n_items)
    )
    rows = [
        (side, entity_id, vec.tolist())
        for side, matrix in (("user", user_vectors), ("item", item_vectors))
        for entity_id, vec in enumerate(matrix)
    ]
    embeddings = Embeddings(create_local_df(spark, rows, VECTOR_SCHEMA), dim)
    return (
        RatingNetwork(embeddings, DenseLayers.seeded(dim, seed)),
        user_vectors,
        item_vectors,
    )


def collect_embeddings(network):
    return {
        (side, entity_id): vec
        for side, entity_id, vec in network.embeddings.table.collect()
    }


def rmse(pdf, prediction_column="prediction"):
    return float(np.sqrt(np.mean((pdf[prediction_column] - pdf["rating"]) ** 2)))
