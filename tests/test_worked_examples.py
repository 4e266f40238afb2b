"""Tests for report queries on small synthetic datasets with hand-calculated expected results."""

import math

import pytest
from aislewise.queries import audience, pruning, serving, upkeep
from tests.odd_shop import make_additive_model, write_tables
from tests.support import collect_sorted_tuples

MINUTE_MS = 60_000
# A 5-core of two users and one item, and three rows outside it.
CORE_AND_PERIPHERY_PAIRS = (
    [(1, 10)] * 5 + [(2, 10)] * 10 + [(1, 11), (3, 10), (None, 12)]
)


def make_view_events(pairs, first_row_id=0):
    return [
        (row_id, 0, user, "view", item)
        for row_id, (user, item) in enumerate(pairs, first_row_id)
    ]


def make_predictions(*rows):
    """Build prediction rows from `(test_row_id, model_version, user_id, rating, prediction)`."""
    return [
        (row_id, version, user, 1, *scores, None)
        for row_id, version, user, *scores in rows
    ]


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_query(query, **tables):
        rows = collect_sorted_tuples(
            query(spark, write_tables(tmp_path_factory.mktemp("shop"), **tables))
        )
        return [pytest.approx(row) for row in rows]

    return run_query


def test_ranking_deduplicates_candidates_and_breaks_ties_by_lowest_item_id(result_of):
    candidates = [(1, item) for item in (30, 20, 20, 10, 99, None)] + [
        (9, 10),
        (None, 10),
    ]
    assert result_of(
        serving.rank_request_candidates,
        ranking_candidates=[(5, user, item, None) for user, item in candidates],
        **make_additive_model({1: 0.25}, {10: -1, 20: 0.5, 30: 0.5}),
    ) == [(5, 1, 1, 20, 0.75), (5, 1, 2, 30, 0.75), (5, 1, 3, 10, 0)]


def test_cold_start_report_includes_all_cases(result_of):
    incoming_events = make_view_events([(1, 10), (1, 11), (1, 12), (2, 12)])
    assert result_of(
        serving.cold_start_report,
        incoming_events=incoming_events * 2,
        **make_additive_model({1: 0}, {10: 0}),
    ) == [
        (False, False, 1, 1, 1, 0.25),
        (False, True, 0, 0, 0, 0),
        (True, False, 2, 1, 2, 0.5),
        (True, True, 1, 1, 1, 0.25),
    ]
    assert result_of(serving.cold_start_report)[0] == (False, False, 0, 0, 0, None)


def test_popularity_deciles_break_ties_by_item(result_of):
    model_tables = make_additive_model({1: 0}, {10: 0, 20: 0, 30: 0})
    candidates = [(1, 1, 20, None), (2, 1, 20, None), (2, 1, 30, None)]
    events = make_view_events([(1, 30), (2, 30), (1, 20), (1, 10), (1, 99)])
    assert result_of(
        serving.popularity_bias_report,
        visitor_events=events,
        ranking_candidates=candidates,
        **model_tables,
    ) == [
        (1, 1, 2, 1, 1, 0.5, 1 / 3),
        (4, 1, 1, 0, 0, 0.25, 0),
        (7, 1, 1, 2, 1, 0.25, 2 / 3),
    ]
    assert result_of(serving.popularity_bias_report, **model_tables)[0] == (
        1,
        1,
        0,
        0,
        0,
        None,
        None,
    )


def test_long_tail_concentration_with_skewed_user_counts(result_of):
    events = make_view_events(
        [(user, n % 2) for n, user in enumerate([1, 2] + [3] * 8)]
    )
    assert result_of(audience.long_tail_concentration, visitor_events=events) == [
        ("item", 2, 0, 0.5, 2, 0),
        ("user", 3, 2, 0.8, 1, 14 / 30),
    ]


def test_activity_quantiles_are_not_interpolated(result_of):
    events = make_view_events(
        [(user, None) for user, n in enumerate([1, 1, 3, 9]) for _ in range(n)]
    )
    quantiles = {250: 1, 500: 1, 750: 3, 900: 9, 990: 9, 999: 9}
    expected = [("user", per_mille, 4, count) for per_mille, count in quantiles.items()]
    assert (
        result_of(audience.approx_activity_quantiles, visitor_events=events) == expected
    )


def test_median_user_activity_and_kcore_impact(result_of):
    events = make_view_events(CORE_AND_PERIPHERY_PAIRS)
    assert result_of(audience.median_user_activity, visitor_events=events) == [(7.5,)]
    impact = result_of(pruning.kcore_impact, visitor_events=events)
    assert impact == [("after", 15, 2, 1), ("before", 18, 3, 3)]


def test_kcore_threshold_sweep_ends_with_empty_core(result_of):
    assert result_of(
        pruning.kcore_threshold_sweep,
        visitor_events=make_view_events(CORE_AND_PERIPHERY_PAIRS),
    ) == [
        (1, 17, 3, 2, 1, 17 / 6),
        *[(k, 15, 2, 1, 15 / 17, 7.5) for k in (2, 3, 5)],
        (10, 10, 1, 1, 10 / 17, 10),
        (20, 0, 0, 0, 0, None),
    ]


def test_chart_data(spark, tmp_path):
    predictions = make_predictions(
        (1, 7, 0, 0.0, 0.25), (2, 7, 0, 1.0, 0.75), (1, 8, 0, 0.0, None)
    )
    data_dir = write_tables(
        tmp_path,
        visitor_events=make_view_events(CORE_AND_PERIPHERY_PAIRS),
        logged_predictions=predictions,
    )
    chart_values = {
        (chart, label): value
        for chart, label, value in collect_sorted_tuples(
            audience.report_chart_data(spark, data_dir)
        )
    }
    kcore_counts = {"rows": (18, 15), "users": (3, 2), "items": (3, 1)}
    assert len(chart_values) == 3 + 6 + 2 + 51
    assert {key: value for key, value in chart_values.items() if value} == {
        ("funnel", "view"): 18,
        **{
            ("kcore", f"{metric}_before"): before
            for metric, (before, _) in kcore_counts.items()
        },
        **{
            ("kcore", f"{metric}_after"): after
            for metric, (_, after) in kcore_counts.items()
        },
        ("models", "7"): 0.25,
        ("models", "baseline"): 0.5,
        ("long_tail", "1"): 1,
        ("long_tail", "50"): 1,
        ("long_tail", "median"): 7.5,
    }


def test_refresh_kcore_restores_pruned_rows_on_insert_and_prunes_user_on_update(
    result_of,
):
    existing_events = make_view_events([(1, 10)] * 5 + [(2, 20)] * 4 + [(3, 30)] * 5)
    incoming_events = [(0, 0, 1, "unknown", 10), *make_view_events([(2, 20)], 100) * 2]
    assert result_of(
        upkeep.refresh_kcore,
        visitor_events=existing_events,
        incoming_events=incoming_events,
    ) == [
        ("item", 10, 5, 0),
        ("item", 20, 0, 5),
        ("user", 1, 5, 0),
        ("user", 2, 0, 5),
    ]
