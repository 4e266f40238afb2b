"""Test sessions, attribution, audiences and baskets against Python references on synthetic data."""

import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aislewise.operators import baskets
from aislewise.operators.attribution import attribute_purchases
from aislewise.operators.audiences import Audiences
from aislewise.operators.baskets import item_associations
from aislewise.operators.interactions import interactions
from aislewise.operators.intervals import aggregate_timeline
from aislewise.operators.sessions import (
    SessionConfig,
    to_session_fragments,
    merge_fragments,
    sessionize,
)
from aislewise.operators.skew import MIN_HOT_ROWS_KEY, find_hot_keys
from aislewise.sources.tables import create_local_df
from aislewise.streaming.feeds import FileStreamSource
from aislewise.streaming.visits import VisitStore, visitor_sessions
from tests.odd_shop import make_arrow_table
from tests.support import (
    events,
    get_query_plan,
    make_interactions,
    settings,
    collect_sorted_tuples,
    values,
)

MINUTE, HOUR = 60_000, 3_600_000
SESSION_RULES = SessionConfig(gap_minutes=30, lateness_minutes=120)


def make_synthetic_log(n_rows):
    """Generate a skewed event log in which one hot user has about a third of the rows.

    Timestamps fall on a 10-minute boundary or 1 ms after it.
    """
    rng, rows = random.Random(0), []
    for n in range(n_rows):
        delay = rng.choice([0] * 6 + [rng.randrange(20)])
        timestamp_ms = (n // 6 - delay - 20) * 10 * MINUTE + rng.choice([0, 0, 0, 1])
        user = rng.choice([-1, rng.randrange(15), rng.randrange(15)])
        event = rng.choice(["view", "view", "view", "addtocart", "transaction"])
        rows.append(
            (
                3 * n,
                None if n % 50 == 49 else timestamp_ms,
                user,
                event,
                rng.randrange(6),
            )
        )
    return rows


def make_timed_interactions(spark, rows):
    return interactions(events(spark, rows), keep=["timestamp_ms", "event"])


def reference_sessions(rows):
    max_event_time = float("-inf")
    sessions = []
    on_time_by_user = defaultdict(list)
    for row in (row for row in rows if row[1] is not None):
        max_event_time = max(max_event_time, row[1])
        if max_event_time - row[1] > SESSION_RULES.lateness_minutes * MINUTE:
            sessions.append((True, [row]))
        else:
            on_time_by_user[row[2]].append(row)
    for user_rows in on_time_by_user.values():
        user_rows.sort(key=lambda row: row[1])
        for prev_row, row in zip([None, *user_rows], user_rows):
            if (
                not prev_row
                or row[1] - prev_row[1] > SESSION_RULES.gap_minutes * MINUTE
            ):
                sessions.append((False, []))
            sessions[-1][1].append(row)

    def summarize_session(is_late, session_rows):
        row_ids, timestamps, users, event_names, items = zip(*session_rows)
        counts = (
            len(session_rows),
            len(set(items)),
            event_names.count("addtocart"),
            event_names.count("transaction"),
        )
        return (
            min(row_ids),
            users[0],
            is_late,
            min(timestamps),
            max(timestamps),
            *counts,
        )

    return sorted(summarize_session(*session) for session in sessions)


@pytest.fixture
def many_tasks(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_sessionize_matches_reference(spark, many_tasks):
    rows = make_synthetic_log(900)
    expected = reference_sessions(rows)
    assert 20 < sum(is_late for _, _, is_late, *_ in expected) < 200
    assert (
        collect_sorted_tuples(
            sessionize(make_timed_interactions(spark, rows), SESSION_RULES)
        )
        == expected
    )


def test_stream_closes_expired_sessions_and_keeps_only_open_sessions_in_state(
    spark, tmp_path
):
    rows = make_synthetic_log(600)
    source = FileStreamSource(f"{tmp_path}/feed", files_per_batch=1)
    store = VisitStore(spark, f"{tmp_path}/out")
    n_written = 0
    (tmp_path / "feed").mkdir()
    for end_offsets in ([149], [150, 420, 600]):
        for end_offset in end_offsets:
            path = f"{source.path}/{end_offset}.parquet"
            pq.write_table(
                make_arrow_table("visitor_events", rows[n_written:end_offset]), path
            )
            os.utime(path, (end_offset, end_offset))
            n_written = end_offset
        expected = reference_sessions(rows[:n_written])
        assert (
            collect_sorted_tuples(
                visitor_sessions(spark, source, store.root, SESSION_RULES)
            )
            == expected
        )

        expiry_cutoff = max(end for *_, end, _, _, _, _ in expected) - 150 * MINUTE
        on_time = [session for session in expected if not session[2]]
        assert collect_sorted_tuples(store.closed.read()) == [
            session for session in on_time if session[4] < expiry_cutoff
        ]
        assert store.open.read().count() == sum(
            session[6] for session in on_time if session[4] >= expiry_cutoff
        )
        assert values(store.late.read(), "row_id") == [
            session[0] for session in expected if session[2]
        ]
    assert store.open.commits() == [0, 2, 3]

    pq.write_table(
        make_arrow_table("visitor_events", rows[:1]), f"{source.path}/again.parquet"
    )
    with pytest.raises(StreamingQueryException, match="out of order: row_id 0"):
        visitor_sessions(spark, source, store.root, SESSION_RULES)


@pytest.mark.parametrize("hours", [0, 2])
def test_attribution_matches_nested_loop_reference(spark, many_tasks, hours):
    rows, expected = make_synthetic_log(1200), []
    timestamped_rows = [row for row in rows if row[1] is not None]
    for row_id, purchase_ts, user, _, item in (
        row for row in timestamped_rows if row[3] == "transaction"
    ):
        views = sorted(
            (event_ts, event_row_id, event_item)
            for event_row_id, event_ts, event_user, event, event_item in timestamped_rows
            if (event_user, event) == (user, "view")
            and 0 <= purchase_ts - event_ts <= hours * HOUR
        )
        item_views = [view for view in views if view[2] == item]
        counts = (
            len(views),
            len({event_item for *_, event_item in views}),
            len(item_views),
        )
        item_attribution = (
            (item_views[-1][1], purchase_ts - item_views[0][0])
            if item_views
            else (None, None)
        )
        expected.append(
            (
                row_id,
                user,
                item,
                *counts,
                views[0][2] if views else None,
                *item_attribution,
            )
        )
    assert (
        collect_sorted_tuples(
            attribute_purchases(make_timed_interactions(spark, rows), hours)
        )
        == expected
    )


def test_aggregate_timeline_splits_hot_key_across_partitions(spark, many_tasks):
    events_df = spark.range(8000).selectExpr(
        "1 AS user_id", "id AS time", "1 AS n", "id AS next"
    )
    (hot_keys,) = find_hot_keys(events_df, ["user_id"])
    timeline_df = aggregate_timeline(
        [events_df],
        hot_keys,
        now={},
        so_far={"n": F.sum},
        ahead={"next": F.min},
        slice_length=50,
    )
    actual = collect_sorted_tuples(
        timeline_df, "time", "n", "next", F.spark_partition_id()
    )
    expected = [(n, n + 1, n + 1 if n < 7999 else None) for n in range(8000)]
    assert [row[:3] for row in actual] == expected
    assert max(Counter(row[3] for row in actual).values()) < 2000


def test_audience_operations_match_python_sets(spark, many_tasks):
    rng = random.Random(0)
    ids = [rng.randrange(-(2**63), 2**63) for _ in range(3000)]
    users_by_day = {day: set(rng.sample(ids, 40 * 2**day)) for day in range(6)}
    user_days = [(user, day) for day, users in users_by_day.items() for user in users]
    df = create_local_df(
        spark,
        [*user_days, *user_days[:99], (None, 1), (7, None)],
        "user_id bigint, day int",
    )
    cohorts = Audiences.of(df, "day")
    daily = cohorts.union_by("day")
    other_daily = cohorts.union_by(F.col("day").alias("other"))

    overlaps = [
        (day, other, len(users_by_day[day] & users_by_day[other]))
        for day in users_by_day
        for other in users_by_day
    ]
    assert collect_sorted_tuples(daily.intersect(other_daily).sizes()) == [
        row for row in overlaps if row[2]
    ]
    assert collect_sorted_tuples(daily.union_by().sizes()) == [
        (len(set().union(*users_by_day.values())),)
    ]
    lapsed_counts = [
        (day, len(users_by_day[day] - users_by_day[4] - users_by_day[5]))
        for day in range(4)
    ]
    assert (
        collect_sorted_tuples(daily.minus(daily.where("day >= 4")).sizes())
        == lapsed_counts
    )
    new_user_counts = [
        (
            day,
            True,
            len(users_by_day[day].difference(*map(users_by_day.get, range(day)))),
        )
        for day in users_by_day
    ]
    assert collect_sorted_tuples(cohorts.where("is_first").sizes()) == new_user_counts


@pytest.mark.parametrize("min_baskets, tile", [(2, 256), (2, 1), (3, 4)])
def test_associations_match_brute_force_pair_counts(
    spark, many_tasks, min_baskets, tile
):
    rng = random.Random(0)
    sizes = [50, 20, 20, *(rng.randint(1, 7) for _ in range(60))]
    user_baskets = [
        {0, *rng.sample(range(60), n)} if n % 2 else {n, *range(9, n)} for n in sizes
    ]
    item_counts = Counter(item for basket in user_baskets for item in basket)
    pair_counts = Counter(
        pair for basket in user_baskets for pair in permutations(basket, 2)
    )
    expected = [
        (
            item_a,
            item_b,
            n_both,
            item_counts[item_a],
            item_counts[item_b],
            n_both / item_counts[item_a],
            n_both * len(user_baskets) / (item_counts[item_a] * item_counts[item_b]),
        )
        for (item_a, item_b), n_both in sorted(pair_counts.items())
        if n_both >= min_baskets
    ]
    edges = [
        (user, item) for user, basket in enumerate(user_baskets) for item in basket
    ]
    df = make_interactions(spark, [*edges, *edges[::3], (None, 0), (99, None)])
    assert (
        collect_sorted_tuples(item_associations(df, min_baskets, tile=tile)) == expected
    )


def test_full_catalogue_basket_is_counted_without_pair_expansion(spark, monkeypatch):
    count_pairs = baskets._count_pairs
    edge_counts = []

    def count_pairs_spy(edges, tile):
        edge_counts.append(edges.count())
        return count_pairs(edges, tile)

    monkeypatch.setattr(baskets, "_count_pairs", count_pairs_spy)
    hot_user_df = spark.range(200_000).selectExpr("0L AS user_id", "id AS item_id")
    df = hot_user_df.union(
        make_interactions(spark, [(1, 5), (1, 6), (2, 6)]).select(hot_user_df.columns)
    )
    assert collect_sorted_tuples(item_associations(df)) == [
        (5, 6, 2, 2, 3, 1, 1),
        (6, 5, 2, 3, 2, 2 / 3, 1),
    ]
    assert edge_counts == [2]


def test_merge_fragments_uses_one_shuffle_without_hot_keys(spark):
    df = spark.range(300).selectExpr(
        "id AS row_id",
        f"pmod(xxhash64(id), 200) * {10 * MINUTE} AS timestamp_ms",
        "if(id % 3 = 0, 0, id % 20) AS user_id",
        "id % 4 AS item_id",
        "'view' AS event",
    )
    merged_df = merge_fragments(to_session_fragments(df), SESSION_RULES)
    assert get_query_plan(merged_df).count(
        ") Exchange"
    ) == 1 and "Join" not in get_query_plan(merged_df)
    with settings(spark, {MIN_HOT_ROWS_KEY: "20"}):
        skew_merged_df = merge_fragments(to_session_fragments(df), SESSION_RULES)
    assert "Join" in get_query_plan(skew_merged_df) and collect_sorted_tuples(
        skew_merged_df
    ) == collect_sorted_tuples(merged_df)
