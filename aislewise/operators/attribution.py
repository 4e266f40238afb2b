"""Attribution of purchases to the buyer's views within a lookback window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.events import PURCHASE, VIEW
from aislewise.operators.interactions import PAIR_COLUMNS
from aislewise.operators.intervals import filter_to_lookback_window, aggregate_timeline
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.operators.skew import HotKeys, find_hot_keys
from aislewise.sources.scratch import materialize

DEFAULT_WINDOW_HOURS = 168


def attribute_purchases(
    rows: DataFrame, window_hours: int = DEFAULT_WINDOW_HOURS
) -> DataFrame:
    """Return view metrics for each purchase, given interactions with `timestamp_ms` and `event`.

    A purchase is attributed to the same user's views in the preceding `window_hours`, inclusive at
    both ends. `n_views` counts those views, `n_items` their distinct items and `n_item_views` the
    views of the purchased item.

    With views ordered by time and then `row_id`, `entry_item_id` is the first item viewed,
    `last_view_row_id` is the last view of the purchased item and `decision_ms` is the time since
    that item's first view. Each is null if there is no such view.

    Rows without a timestamp are dropped. The cost scales with the number of rows, not the number
    of purchase-view pairs.
    """
    if window_hours < 0:
        raise ValueError("The window must not be negative")
    lookback_ms = window_hours * 3_600_000
    time = F.col("timestamp_ms").cast("long").alias("time")
    views, purchases = (
        rows.where(F.col("event") == event)
        .select("row_id", *PAIR_COLUMNS, time)
        .dropna()
        for event in (VIEW, PURCHASE)
    )
    purchases = materialize(purchases).df
    views = materialize(
        filter_to_lookback_window(views, purchases, ["user_id"], lookback_ms)
    )
    hot_users, hot_pairs = find_hot_keys(
        views.df.union(purchases), ["user_id"], PAIR_COLUMNS
    )

    pair_stats = _aggregate_pair_views(views.df, purchases, hot_pairs, lookback_ms)
    views.discard()
    user_stats = _aggregate_user_views(
        pair_stats.df.where("n_now > 0"), purchases, hot_users, lookback_ms
    )
    has_item_views = F.col("n_item_views") > 0
    purchase_pair_stats = pair_stats.narrowed(lambda df: df.where("is_purchase"))
    return lookup_join(purchases, purchase_pair_stats, user_stats).select(
        "row_id",
        *PAIR_COLUMNS,
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_views", "n_items", "n_item_views")
        ),
        F.when(F.col("n_views") > 0, F.col("entry.item_id")).alias("entry_item_id"),
        F.when(has_item_views, F.col("last_view.row_id")).alias("last_view_row_id"),
        F.when(has_item_views, F.col("time") - F.col("first_time")).alias(
            "decision_ms"
        ),
    )


def _to_timeline_events(
    rows: DataFrame, hot: HotKeys, time: Column, **values: Column
) -> DataFrame:
    value_cols = [value.alias(name) for name, value in values.items()]
    return rows.select(*hot.keys, *value_cols, time.alias("time"))


def _aggregate_pair_views(
    views_df: DataFrame, purchases_df: DataFrame, hot: HotKeys, lookback_ms: int
) -> KeyedTable:
    """Aggregate each user-item pair's views in the lookback window, at each view or purchase."""
    time, one = F.col("time"), F.lit(1)
    view_cols = {
        "n_now": one,
        "first_row_id": F.col("row_id"),
        "last_view": F.struct("time", "row_id"),
    }
    event_dfs = [
        _to_timeline_events(
            views_df, hot, time, n_item_views=one, next_time=time, **view_cols
        ),
        # The oldest view in the window is the next to expire.
        _to_timeline_events(
            views_df, hot, time + lookback_ms + 1, n_item_views=-one, first_time=time
        ),
        _to_timeline_events(purchases_df, hot, time, is_purchase=F.lit(True)),
    ]
    timeline_df = aggregate_timeline(
        event_dfs,
        hot,
        now={"n_now": F.sum, "first_row_id": F.min, "is_purchase": F.max},
        so_far={"n_item_views": F.sum, "last_view": F.max},
        ahead={"first_time": F.min, "next_time": F.min},
    )
    return KeyedTable.computed(
        timeline_df.where("is_purchase OR n_now > 0"), *PAIR_COLUMNS, "time"
    )


def _aggregate_user_views(
    pair_views_df: DataFrame, purchases_df: DataFrame, hot: HotKeys, lookback_ms: int
) -> KeyedTable:
    """Aggregate each user's views of all items in the lookback window, at each purchase."""
    time = F.col("time")
    n_now = F.col("n_now")
    one = F.lit(1)
    expiry = time + lookback_ms + 1
    entry = F.struct("time", "first_row_id", "item_id")
    event_dfs = [
        _to_timeline_events(pair_views_df, hot, time, n_views=n_now, n_items=one),
        _to_timeline_events(pair_views_df, hot, expiry, n_views=-n_now, entry=entry),
        # Count only the latest view of each item, so that `n_items` is a distinct count.
        _to_timeline_events(
            pair_views_df, hot, F.least(expiry, "next_time"), n_items=-one
        ),
        _to_timeline_events(purchases_df, hot, time, is_purchase=F.lit(True)),
    ]
    timeline_df = aggregate_timeline(
        event_dfs,
        hot,
        now={"is_purchase": F.max},
        so_far={"n_views": F.sum, "n_items": F.sum},
        ahead={"entry": F.min},
    )
    return KeyedTable.computed(
        timeline_df.where("is_purchase").drop("is_purchase"), "user_id", "time"
    )
