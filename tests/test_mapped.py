"""Test that memory-mapped lookups of vectors too large to broadcast match join results."""

import pytest
from pyspark.errors import PySparkException

from aislewise.models.store import ModelStore
from aislewise.operators import mapped
from aislewise.operators.joins import BROADCAST_BYTES_KEY, KeyedTable
from tests.support import (
    get_query_plan,
    make_random_network,
    make_interactions,
    settings,
    collect_sorted_tuples,
)


def test_mapped_vector_lookup_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(mapped, "_IDS_PER_INDEX", 20)
    vectors_df = spark.range(-50, 50, 2, 3).selectExpr("id", "array(id / 3, 1d) AS vec")
    table = KeyedTable(vectors_df, ("id",), 2000)
    ids_df = spark.range(-60, 60)
    ids_df = ids_df.selectExpr("nullif(id, 7) AS id")
    for threshold in (31, 2000):
        with settings(spark, {BROADCAST_BYTES_KEY: threshold}):
            assert mapped.write_mapped_vectors(table, 2) is None
    with settings(
        spark,
        {BROADCAST_BYTES_KEY: 32, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    ):
        actual_df = ids_df.withColumn(
            "vec", mapped.write_mapped_vectors(table, 2).column("id")
        )
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
            ids_df.join(vectors_df, "id", "left")
        )


def test_scoring_joins_only_the_larger_side(spark):
    network, _, _ = make_random_network(spark, 30, 20)
    pairs_df = make_interactions(
        spark, [*((n % 33, n % 23) for n in range(200)), (1, None), (None, 1)]
    )
    expected = {
        mode: collect_sorted_tuples(network.transform(pairs_df, on_missing=mode))
        for mode in ("null", "drop")
    }
    with settings(
        spark, {BROADCAST_BYTES_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        for mode, expected_rows in expected.items():
            scored_df = network.transform(pairs_df, on_missing=mode)
            assert (
                "hashpartitioning(item_id" not in get_query_plan(scored_df)
                and collect_sorted_tuples(scored_df) == expected_rows
            )
        with pytest.raises(PySparkException, match="No vector for user"):
            network.transform(
                make_interactions(spark, [(1, 22)]), on_missing="fail"
            ).count()


def test_bucketed_scoring_avoids_shuffle_for_pairs_with_vectors(spark, tmp_path):
    (network, _, _), store = make_random_network(spark, 30, 20), ModelStore(
        spark, str(tmp_path)
    )
    pairs_df = make_interactions(spark, [(n % 33, n % 23) for n in range(200)])
    store.save(1, network, buckets=4)
    expected = collect_sorted_tuples(network.transform(pairs_df))
    with settings(
        spark, {BROADCAST_BYTES_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        scored_df = store.load(1).transform(pairs_df)
        assert (
            "hashpartitioning(item_id" not in get_query_plan(scored_df)
            and collect_sorted_tuples(scored_df) == expected
        )
