import pytest
from pyspark.sql import functions as F

from aislewise.operators.joins import BROADCAST_BYTES_KEY, KeyedTable, lookup_join
from aislewise.operators.ordering import add_row_index, top_k
from aislewise.operators.skew import find_hot_keys
from tests.support import get_query_plan, settings, collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    even_keys_df = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS value")
    return KeyedTable.computed(even_keys_df, "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(rows, table, as_if_large, how):
    joined_df = lookup_join(rows, table, how=how)
    assert "_salt" in get_query_plan(joined_df) and "Broadcast" not in get_query_plan(
        joined_df
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        rows.join(table.df, "key", how), *joined_df.columns
    )


def test_salting_reduces_partition_skew(spark, rows, table, as_if_large):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(rows, table, how="left").withColumn(
            "task", F.spark_partition_id()
        )
        assert joined_df.toPandas()["task"].value_counts().max() < 6000 / 4


def test_table_is_broadcast_only_within_threshold(spark, rows, table):
    for threshold, expect_broadcast in (
        (table.size_bytes, True),
        (table.size_bytes - 1, False),
    ):
        with settings(
            spark,
            {BROADCAST_BYTES_KEY: threshold, "spark.sql.autoBroadcastJoinThreshold": 1},
        ):
            assert (
                "Broadcast" in get_query_plan(lookup_join(rows, table))
            ) == expect_broadcast


def test_size_estimate_includes_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS a", "array_repeat(1d, 500) AS b"
    )
    assert KeyedTable.computed(wide_df, "id").size_bytes >= 10 * (1000 + 8 * 500)


@pytest.mark.parametrize(
    "value",
    [
        "binary(text)",
        "array(text, NULL)",
        "struct(id, text)",
        "map(id, text)",
        "struct(array(struct(binary(text))))",
    ],
)
def test_size_estimate_includes_binary_and_nested_types(spark, value):
    text_df = spark.range(20).selectExpr("id", "repeat('é', 5000) AS text")
    half_null_df = text_df.selectExpr("id", f"IF(id < 10, {value}, NULL) AS value")
    assert 100_000 < KeyedTable.computed(half_null_df, "id").size_bytes < 105_000


def test_uniformly_distributed_keys_are_not_hot(rows, as_if_large):
    hot_keys, hot_ids = find_hot_keys(rows, ["key"], ["id"])
    assert len(hot_keys.hashes) == 2 and not hot_ids.hashes


def test_row_index_is_contiguous_across_partitions(spark, rows):
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = add_row_index(rows, [F.desc_nulls_last("key"), "id"], "place")
    sorted_rows = sorted(
        collect_sorted_tuples(rows),
        key=lambda row: (row[1] is None, -(row[1] or 0), row[0]),
    )
    assert collect_sorted_tuples(indexed_df, "place", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows)
    ]


def test_row_index_restarts_in_each_group(spark):
    with settings(spark, NO_COALESCE_CONF):
        indexed_df = add_row_index(
            spark.range(999).withColumn("g", F.expr("id % 3")), ["id"], "n", "g"
        )
    assert collect_sorted_tuples(indexed_df, "id", "n") == [
        (row_id, row_id // 3) for row_id in range(999)
    ]


def test_top_k_limits_each_group_before_shuffle(rows):
    top_df = top_k(rows, [F.desc("id")], 2, by=["key"])
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert collect_sorted_tuples(top_df.where("key = 0"), "rank", "id") == [
        (1, 5997),
        (2, 5994),
    ]
