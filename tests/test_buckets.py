import re

import pytest

from aislewise.models.store import ModelStore
from aislewise.operators.interactions import PAIR_COLUMNS
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.ordering import top_k
from aislewise.sources.buckets import write_bucketed
from tests.support import make_random_network, make_interactions, collect_sorted_tuples


def find_shuffled_scans(df):
    """Return the columns of each file scan that feeds an exchange before reaching a join."""
    plan_nodes = df._jdf.queryExecution().executedPlan().toString().splitlines()
    plan_nodes = [node for node in plan_nodes if re.search("Scan|Exchange|Join", node)]
    return [
        re.sub(r"#\d+L?", "", re.search(r"\[(.*?)\]", node)[1])
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if "FileScan" in node and re.search(r"\bExchange", parent)
    ]


def test_large_model_is_bucketed_and_scored_without_shuffling_vectors(
    spark, tmp_path, request
):
    network, *_ = make_random_network(spark, 300, 200)
    # Item 0 is a hot key with a third of the rows, and some IDs have no vector.
    pairs_df = make_interactions(
        spark, [(n % 320, n % 3 and n % 211) for n in range(900)]
    )
    store = ModelStore(spark, f"{tmp_path}/it's")
    expected = collect_sorted_tuples(network.transform(pairs_df))
    store.save(1, network)
    request.getfixturevalue("as_if_large")
    for _ in range(2):
        store.save(2, network)

    assert "buckets" not in store.metadata(1)
    assert store.metadata(2)["buckets"] == {"user": 8, "item": 8}
    unbucketed_df, bucketed_df = (
        store.load(version).transform(pairs_df) for version in (1, 2)
    )
    assert sorted(find_shuffled_scans(unbucketed_df)) == [
        f"{key},vec,model_version" for key in sorted(PAIR_COLUMNS)
    ]
    assert find_shuffled_scans(bucketed_df) == []
    assert (
        collect_sorted_tuples(bucketed_df)
        == collect_sorted_tuples(unbucketed_df)
        == expected
    )
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_distributed_across_buckets(spark, tmp_path, as_if_large, how):
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "string(id) AS value")
    bucketed_table = KeyedTable(
        write_bucketed(lookup_df, str(tmp_path), "key", 8), ("key",), 1, bucketed=True
    )
    # Only one of the two hot keys exists in the lookup table.
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN 7 ELSE nullif(id % 401, 3) END AS key"
    )
    skewed_df = spark.range(4000).selectExpr("id", key_expr)
    joined_df = lookup_join(skewed_df, bucketed_table, how=how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how), *joined_df.columns
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(n for _, n in collect_sorted_tuples(partition_counts_df))
        < joined_df.count() / 4
    )


def test_bucketed_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(3), str(tmp_path), "id", 2)


def test_top_k_is_exact_for_large_k(spark):
    df = spark.range(30_000).selectExpr("id", "id % 100 = 0 AS is_rare")
    rare_ids = range(0, 30_000, 100)
    common_ids = [n for n in range(30_000) if n % 100][:1200]
    expected = [
        (n, n in rare_ids, rank)
        for ids in (rare_ids, common_ids)
        for rank, n in enumerate(ids, 1)
    ]
    assert collect_sorted_tuples(top_k(df, ["id"], 1200, ["is_rare"])) == sorted(
        expected
    )
