"""Test each query against its reference SQL on typical, edge-case and empty datasets."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import aislewise.queries
from aislewise.queries import exploration, preparation
from tests.support import assert_same_rows, get_query_plan, sql

QUERY_MODULES = [
    importlib.import_module(f"aislewise.queries.{module.name}")
    for module in pkgutil.iter_modules(aislewise.queries.__path__)
    if module.name != "inputs"
]
QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL", None))
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
WITH_SQL = [name for name, (_, statement) in QUERIES.items() if statement]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Map each selected test case to a future of its result rows and query plan.

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name][0](spark, data_dir)
        return result_df.toArrow(), get_query_plan(result_df)

    cases = [
        (test.callspec.params["name"], test.callspec.params["shop"])
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(outcomes, request, name, shop):
    rows, plan = outcomes[name, shop].result()
    assert_same_rows(rows, sql(request.getfixturevalue(shop), QUERIES[name][1]))
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_sample_users_caps_user_count_at_sample_size(spark, medium_shop):
    sample = preparation.sample_users(spark, medium_shop).toArrow()
    assert len(sample["user_id"].unique()) == 20_000
    assert_same_rows(sample, sql(medium_shop, preparation.SAMPLE_USERS_SQL))


def test_predicate_pushdown_and_column_pruning(spark, small_shop):
    load_plan = get_query_plan(preparation.load_interactions(spark, small_shop))
    assert "PushedFilters: [In(event" in load_plan
    assert "timestamp_ms" not in load_plan and "Exchange" not in load_plan
    top_items_plan = get_query_plan(exploration.top_items(spark, small_shop))
    assert (
        "ReadSchema: struct<itemid:bigint>" in top_items_plan
        and "TakeOrderedAndProject" in top_items_plan
    )
