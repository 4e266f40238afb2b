import math
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from aislewise.functions.seeded import digest
from aislewise.operators import sampling
from aislewise.operators.interactions import EventColumns, apply_event_weights
from aislewise.operators.sampling import (
    assign_minibatches,
    assign_subsets,
    is_in_first_n,
    is_test_row,
    sample_users,
)
from aislewise.queries.inputs import load_log_interactions
from aislewise.queries.preparation import epoch_minibatches
from aislewise.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    sort_by_digest,
    events,
    make_interactions,
    collect_sorted_tuples,
    values,
)


def make_ratings_df(spark, ratings):
    return make_interactions(spark, [(1, 1, rating) for rating in ratings])


def collect_ratings(df):
    return [rating for _, rating in collect_sorted_tuples(df, "row_id", "rating")]


def test_event_weights_require_exact_name_match(spark):
    event_names = ["view", "View", " view", "other", "", None, "transaction"]
    events_df = events(
        spark, [(n, None, None, name, 5) for n, name in enumerate(event_names)]
    )
    assert collect_sorted_tuples(apply_event_weights(events_df)) == [
        (0, None, 5, 1.0),
        (6, None, 5, 3.0),
    ]


def test_weights_and_column_names_are_configurable(spark):
    schema = "n int, who int, what string, product int"
    events_df = create_local_df(spark, [(1, 2, "wish", 3), (2, 2, "view", 3)], schema)
    columns = EventColumns("n", "who", "what", "product")
    assert collect_sorted_tuples(
        apply_event_weights(events_df, {"wish": 7}, columns)
    ) == [(1, 2, 3, 7.0)]
    with pytest.raises(ValueError, match="product"):
        apply_event_weights(events_df.drop("product"), columns=columns)


@pytest.mark.parametrize("size", [None, 0, 1, 17, 50, 51])
def test_sample_has_exact_user_count_and_full_histories(spark, size):
    users = range(-10, 40)
    df = make_interactions(spark, [(user, item) for user in users for item in (1, 2)])
    sample_df = sample_users(df, size, seed=7)
    assert values(sample_df, "user_id") == sorted(
        2 * sort_by_digest("sample", users, 7)[:size]
    )


@pytest.mark.parametrize("size", [1, 2, 3])
def test_sample_excludes_null_user_ids(spark, size):
    assert None not in values(
        sample_users(make_interactions(spark, [(1, 1), (2, 1), (None, 1)]), size),
        "user_id",
    )


@pytest.mark.parametrize(
    "n, n_test, n_validation",
    [(1, 1, 0), (2, 1, 1), (11, 3, 1), (15, 3, 1), (20_001, 4001, 1600)],
)
def test_subsets_have_exact_sizes(spark, n, n_test, n_validation):
    grouped_ids = (
        assign_subsets(spark.range(n).toDF("row_id"))
        .toPandas()
        .groupby("subset")["row_id"]
    )
    ids_by_subset = grouped_ids.apply(set).to_dict()
    test_ids = set(sort_by_digest("split", range(n))[:n_test])
    validation_ids = set(sort_by_digest("val", set(range(n)) - test_ids)[:n_validation])
    assert (
        ids_by_subset["test"] == test_ids
        and ids_by_subset.get("validation", set()) == validation_ids
    )
    assert (
        ids_by_subset.get("train", set()) == set(range(n)) - test_ids - validation_ids
    )


def test_fraction_hint_saves_a_pass_when_accurate_and_never_changes_results(spark):
    df = spark.range(50_000).toDF("row_id")
    sort_key = digest("split", 42, "row_id")
    expected = sorted(sort_by_digest("split", range(50_000))[:10_000])
    pass_counts = {}
    for fraction_hint in (0.0, 0.2, 0.9):
        with patch.object(
            sampling, "_count_prefixes", wraps=sampling._count_prefixes
        ) as count_prefixes_spy:
            is_selected = is_in_first_n(df, sort_key, lambda n: n // 5, fraction_hint)
        assert values(df.where(is_selected), "row_id") == expected
        pass_counts[fraction_hint] = count_prefixes_spy.call_count
    assert pass_counts == {0.0: 2, 0.2: 1, 0.9: 2}


def test_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        is_test_row(spark.range(10).select(F.lit(1).alias("row_id")))


def test_minibatches_are_full_shuffled_and_deterministic(spark, medium_shop):
    df = load_log_interactions(spark, medium_shop)
    batches = epoch_minibatches(spark, medium_shop).toArrow()
    assignments_pdf = batches.to_pandas().pivot(
        index="row_id", columns="epoch", values="batch_no"
    )
    n_full, remainder = divmod(df.count(), 256)
    for epoch in (1, 2):
        sizes = assignments_pdf[epoch].value_counts().sort_index()
        assert sizes.to_dict() == dict(
            enumerate([256] * n_full + [remainder] * (remainder > 0))
        )
    assert (assignments_pdf.reset_index().corr().abs() > 0.05).sum().sum() == 3
    assert_same_rows(assign_minibatches(df.repartition(5), [1, 2]).toArrow(), batches)
