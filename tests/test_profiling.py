import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.operators import activity, profiling, sketches
from aislewise.operators.interactions import interactions
from aislewise.operators.statistics import describe
from aislewise.queries.audience import approx_daily_reach, approx_heavy_hitters
from aislewise.queries.inputs import RAW_ROWS, UTC_DAY, unpivot_ids_sql
from aislewise.sources.tables import create_local_df
from tests.odd_shop import DAY_MS
from tests.support import events, make_interactions, sql, collect_sorted_tuples

NUMBERS_STRATEGY = st.one_of(
    st.integers(-3, 3), st.integers(-(2**63), 2**63 - 1), st.none()
)


def describe_numbers(spark, numbers, data_type="bigint"):
    return describe(
        create_local_df(spark, [[n] for n in numbers], f"x {data_type}"), ["x"]
    ).first()


def make_user_interactions(spark, counts):
    return make_interactions(
        spark, [(user, 0) for user, n in enumerate(counts) for _ in range(n)]
    )


def make_timed_interactions(spark, rows):
    events_df = events(spark, [(row_id, *row) for row_id, row in enumerate(rows)])
    return interactions(events_df, keep=["timestamp_ms", "event"])


def test_quartiles_are_interpolated(spark):
    expected = (4, 4, 4.082483, 1, 1.75, 2.5, 4.75, 10)
    assert describe_numbers(spark, [1, 2, math.nan, 3, None, 10], "double")[
        1:
    ] == pytest.approx(expected)
    activity_stats = activity.describe_activity(
        make_user_interactions(spark, [1, 2, 3, 10]), "user"
    ).first()
    assert tuple(activity_stats) == pytest.approx(expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(NUMBERS_STRATEGY, min_size=1, max_size=60).filter(
        lambda numbers: set(numbers) != {None}
    )
)
def test_quartiles_match_numpy(spark, numbers):
    expected = np.quantile(
        [float(n) for n in numbers if n is not None], [0, 0.25, 0.5, 0.75, 1]
    )
    assert describe_numbers(spark, numbers)[4:] == pytest.approx(expected, rel=1e-12)


def test_quartiles_are_exact_for_clustered_values_with_extreme_outliers(spark):
    numbers = [-(2**62), 2**62, *range(10**12, 10**12 + 5000, 3)]
    assert describe_numbers(spark, numbers)[5:8] == tuple(
        np.quantile(numbers, [0.25, 0.5, 0.75])
    )


def test_percentages_round_half_to_even(spark):
    event_expr = "CASE WHEN id < 625 THEN 'a' WHEN id < 828 THEN 'b' WHEN id < 1031 THEN 'B' ELSE '' END"
    shares_df = profiling.event_name_shares(
        spark.range(20_000).selectExpr(f"{event_expr} AS event")
    )
    expected = [(1, "", 94.84), (2, "a", 3.12), (3, "B", 1.02), (4, "b", 1.02)]
    assert collect_sorted_tuples(shares_df, "rank", "event", "pct") == expected


def test_daily_counts_use_utc_day_boundaries(spark):
    timestamps = [-1, 0, DAY_MS - 1, DAY_MS, None]
    events_df = events(
        spark,
        [(n, timestamp_ms, 1, "x", 1) for n, timestamp_ms in enumerate(timestamps)],
    )
    expected = [(date(1969, 12, 31), 1), (date(1970, 1, 1), 2), (date(1970, 1, 2), 1)]
    assert collect_sorted_tuples(profiling.daily_counts(events_df)) == expected


def test_nan_is_missing_but_a_blank_string_is_not(spark):
    df = create_local_df(
        spark, [(math.nan, ""), (1.0, None), (None, " ")], "a double, b string"
    )
    assert collect_sorted_tuples(
        profiling.column_profile(df), "column_name", "n_null"
    ) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("counts", [[7, 7], [1, 2, 26, 50, 51, 51]])
def test_histogram_matches_numpy(spark, counts):
    bins_df = activity.activity_histogram(
        activity.compute_activity_distribution(
            make_user_interactions(spark, counts), "user"
        )
    )
    _, lower_bounds, bin_counts = zip(
        *collect_sorted_tuples(bins_df, "bin_no", "bin_lo", "n_ids")
    )
    expected, edges = np.histogram(counts, 50)
    assert list(bin_counts) == list(expected) and lower_bounds == pytest.approx(
        edges[:-1]
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_approx_reach_is_close_to_exact_distinct_counts(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    event_log = sql(
        data_dir,
        f"SELECT {UTC_DAY} AS day, * FROM visitor_events WHERE day IS NOT NULL",
    )
    event_log = event_log.to_pandas()
    reach = approx_daily_reach(spark, data_dir).collect()
    assert {row.day: row.n_events for row in reach} == event_log[
        "day"
    ].value_counts().to_dict()
    event_dates = pd.to_datetime(event_log["day"])
    for row in reach:
        age_days = (pd.Timestamp(row.day) - event_dates).dt.days
        for period, max_age_days in (("day", 0), ("7d", 6), ("to_date", math.inf)):
            for side, column in (("users", "visitorid"), ("items", "itemid")):
                exact_count = event_log.loc[
                    age_days.between(0, max_age_days), column
                ].nunique()
                assert row[f"{side}_{period}"] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_heavy_hitter_estimates_are_within_error_bounds(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    estimates = {
        (side, key): n
        for side, key, n in approx_heavy_hitters(spark, data_dir).collect()
    }
    counts_sql = f"""
        SELECT side, original_id, count(*) AS n, (sum(n) OVER (PARTITION BY side))::BIGINT
        FROM {unpivot_ids_sql(RAW_ROWS)} GROUP BY side, original_id"""
    for side, key, n, total in zip(*sql(data_dir, counts_sql).to_pydict().values()):
        estimate = estimates.pop((side, key), None)
        if estimate is None:
            assert n < 0.005 * total
        else:
            assert n >= 0.004 * total and abs(estimate - n) <= 0.001 * total
    assert not estimates


def test_detects_heavy_hitter_at_threshold_among_many_unique_ids(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END"
    df = spark.range(400_000).selectExpr(
        f"{key_expr} AS user_id", "bigint(NULL) AS item_id"
    )
    assert collect_sorted_tuples(
        sketches.find_heavy_hitters(df), "side", "original_id"
    ) == [("user", -1)]
