"""K-core filtering of low-support users and items. Support counts rows, not distinct neighbors."""

from collections import defaultdict
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.interactions import PAIR_COLUMNS, drop_null_ids
from aislewise.operators.joins import (
    KeyedTable,
    fits_broadcast,
    fixed_width_bytes,
    lookup_join,
)
from aislewise.operators.skew import HotKeys, find_hot_keys
from aislewise.sources.scratch import MaterializedTable, materialize
from aislewise.sources.tables import require_columns

DEFAULT_K = 5

# Number of pruning passes (users, then items) before the result is materialized: in the first sweep
# of the table, in later sweeps, and while propagating a cascade of removals.
_FIRST_PASSES = 2
_LATER_PASSES = 1
_CASCADE_PASSES = 3

# An id with fewer than `_BRINK * k` rows is on the frontier: a cascade may prune it.
_BRINK = 3

# Number of initial sweeps whose cascade is propagated by scans, and the maximum scans per sweep.
_SCANNED_SWEEPS, _MOST_SCANS = 2, 16


def filter_min_support(rows: DataFrame, key: str, k: int = DEFAULT_K) -> DataFrame:
    """Keep the rows whose `key` value occurs at least `k` times."""
    frequent_keys = rows.groupBy(key).count().where(F.col("count") >= k).select(key)
    return lookup_join(rows, KeyedTable.computed(frequent_keys, key), how="left_semi")


def prune_once(rows: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Drop low-support users, then low-support items among the rest. Returns a k-core superset."""
    return filter_min_support(
        filter_min_support(drop_null_ids(rows), "user_id", k), "item_id", k
    )


def k_core(
    rows: DataFrame, k: int = DEFAULT_K, *, read_once: bool = False
) -> DataFrame:
    """Return the largest subset of rows in which every user and item has at least `k` rows.

    Nearly all pruning happens in the first sweep of the table. The resulting cascade of removals is
    propagated by scans that shuffle only the affected rows. A very long cascade is iterated to
    convergence on a small table of rows between frontier ids; another sweep then confirms the
    result or starts the next round. Set `read_once` to skip materializing the final result.
    """
    require_columns(rows, ["row_id", *PAIR_COLUMNS], "The interaction table")
    rows = drop_null_ids(rows)
    if k <= 1:
        return rows
    hot = dict(zip(PAIR_COLUMNS, find_hot_keys(rows, *[[key] for key in PAIR_COLUMNS])))
    columns = rows.columns
    passes = _FIRST_PASSES
    temp_tables = []
    for n_sweeps in count(1):
        metrics = {"lost": F.count_if("_lost"), "thin": F.count_if("_thin")}
        swept = materialize(_sweep(rows, k, hot, passes), **metrics)
        for table in temp_tables:
            table.discard()
        rows = swept.df.where("NOT _lost").select(columns)
        passes = _LATER_PASSES
        temp_tables = [swept]
        if swept.metrics["lost"] and n_sweeps <= _SCANNED_SWEEPS:
            pruned_ids, converged = _cascade_by_scans(swept.df, k)
            pruned_tables = [
                _get_pruned_ids_for_side(pruned_ids, key) for key in PAIR_COLUMNS
            ]
            rows = lookup_join(
                rows, *pruned_tables, how="left_anti", known=hot.values()
            )
            temp_tables.append(pruned_ids)
            if converged and not _find_pruned_hot_ids(rows, k, hot):
                if read_once:
                    return rows
                core = materialize(rows)
                for table in temp_tables:
                    table.discard()
                return core.df
        elif swept.metrics["lost"]:
            frontier = _cascade_on_frontier(swept.df, k)
            pruned_tables = [
                _get_pruned_frontier_ids(frontier, key) for key in PAIR_COLUMNS
            ]
            rows = lookup_join(
                rows, *pruned_tables, how="left_anti", known=hot.values()
            )
            temp_tables.append(frontier)
        elif swept.metrics["thin"] and (
            low_support_hashes := _find_pruned_hot_ids(rows, k, hot)
        ):
            hot = {
                key: hot[key].without(low_support_hashes.get(key, ()))
                for key in PAIR_COLUMNS
            }
        else:
            return rows


def _sweep(rows: DataFrame, k: int, hot: dict[str, HotKeys], passes: int) -> DataFrame:
    """Prune users and items alternately. The last step flags rows `_lost` without dropping them.

    `_n_user_id` and `_n_item_id` count each id's rows in the result. Hot ids are salted across many
    window partitions, so their counts are null and they are not pruned. They need an exact count
    only if one of those partitions has fewer than `k` rows, which is flagged as `_thin`.
    """
    rows = rows.withColumns({"_lost": F.lit(False), "_thin": F.lit(False)})
    for key in PAIR_COLUMNS * passes:
        support = F.count("*").over(Window.partitionBy(key, hot[key].salt("row_id")))
        count_column = f"_n_{key}"
        is_hot = hot[key].is_hot()
        updates = {
            count_column: F.when(~is_hot, F.col(count_column)),
            "_lost": ~is_hot & (F.col(count_column) < k),
            "_thin": F.col("_thin") | (is_hot & (F.col(count_column) < k)),
        }
        rows = (
            rows.where("NOT _lost")
            .withColumn(count_column, support)
            .withColumns(updates)
        )
    return rows


def _find_pruned_hot_ids(
    rows: DataFrame, k: int, hot: dict[str, HotKeys]
) -> dict[str, list[int]]:
    """Return, per id column, the hashes of hot ids that now have fewer than `k` rows."""
    hot_id_dfs = [
        rows.where(hot[key].is_hot())
        .select(F.lit(key), F.xxhash64(key))
        .toDF("key", "hash")
        for key in PAIR_COLUMNS
        if hot[key].hashes
    ]
    low_support_hashes = defaultdict(list)
    if hot_id_dfs:
        for key, id_hash, n in (
            reduce(DataFrame.union, hot_id_dfs).groupBy("key", "hash").count().collect()
        ):
            if n < k:
                low_support_hashes[key].append(id_hash)
    return low_support_hashes


def _cascade_by_scans(swept_df: DataFrame, k: int) -> tuple[MaterializedTable, bool]:
    """Return the ids pruned after a sweep, one column per side, and whether the cascade converged.

    Each scan subtracts the rows removed so far from their ids' counts. Hot ids have no count and
    are never pruned here. Items whose rows are already flagged `_lost` are not listed.
    """
    grouping_sets = [[key, f"_n_{key}"] for key in PAIR_COLUMNS]
    support = F.coalesce(*(name for _, name in grouping_sets))
    removed_df, pruned = swept_df.where("_lost"), None
    for _ in range(_MOST_SCANS):
        removed_counts = removed_df.groupingSets(
            grouping_sets, *grouping_sets[0], *grouping_sets[1]
        ).count()
        pruned_df = removed_counts.where(
            (support >= k) & (support - F.col("count") < k)
        ).select(PAIR_COLUMNS)
        previous, pruned = pruned, materialize(
            pruned_df, **{key: F.count(key) for key in PAIR_COLUMNS}
        )
        if previous:
            previous.discard()
        if pruned.count == (previous.count if previous else 0):
            return pruned, True
        tables = [_get_pruned_ids_for_side(pruned, key) for key in PAIR_COLUMNS]
        if not all(
            fits_broadcast(swept_df.sparkSession, table.size_bytes) for table in tables
        ):
            break
        removed_df = lookup_join(swept_df, *tables, how="left").where(
            "_lost OR _fell_user_id OR _fell_item_id"
        )
    return pruned, False


def _get_pruned_ids_for_side(pruned: MaterializedTable, key: str) -> KeyedTable:
    """Return one side's ids from `_cascade_by_scans`, flagged `_fell_user_id` or `_fell_item_id`."""
    ids = pruned.df.where(F.col(key).isNotNull()).select(
        key, F.lit(True).alias(f"_fell_{key}")
    )
    return KeyedTable(ids, (key,), fixed_width_bytes(pruned.metrics[key], 2))


def _cascade_on_frontier(swept_df: DataFrame, k: int) -> MaterializedTable:
    """Return the rows between frontier ids, with pruning flags `_fell_user_id` and `_fell_item_id`.

    An id is pruned when fewer than `k` of its rows have an unpruned neighbor. Ids outside the
    frontier are assumed to remain, so every id pruned here is guaranteed to be outside the k-core.
    """
    count_columns = [f"_n_{key}" for key in PAIR_COLUMNS]
    on_frontier = [F.col(name) < _BRINK * k for name in count_columns]
    flags = F.lit(False).alias("_fell_user_id"), F.col("_lost").alias("_fell_item_id")
    rows = swept_df.where(on_frontier[0] & on_frontier[1]).select(
        *PAIR_COLUMNS, *count_columns, *flags
    )
    frontier = None
    is_removed = F.col("_fell_user_id") | F.col("_fell_item_id")
    while not frontier or frontier.metrics["lost"] > frontier.metrics["lost_before"]:
        for key in PAIR_COLUMNS * _CASCADE_PASSES:
            remaining = F.col(f"_n_{key}") - F.count_if(is_removed).over(
                Window.partitionBy(key)
            )
            rows = rows.withColumns(
                {"_was_lost": is_removed, f"_fell_{key}": remaining < k}
            )
        previous = frontier
        frontier = materialize(
            rows, lost=F.count_if(is_removed), lost_before=F.count_if("_was_lost")
        )
        if previous:
            previous.discard()
        rows = frontier.df
    return frontier


def _get_pruned_frontier_ids(frontier: MaterializedTable, key: str) -> KeyedTable:
    """Return one side's pruned ids for an anti-join, where duplicates are harmless."""
    size_bytes = fixed_width_bytes(frontier.metrics["lost"], 1)
    return KeyedTable(frontier.df.where(f"_fell_{key}").select(key), (key,), size_bytes)
