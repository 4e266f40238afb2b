"""Summary statistics with exact quartiles, computed in bounded memory.

Spark's `percentile` collects every distinct value in one task, and `summary` is approximate. This
module narrows down each quantile over a few histogram passes, which shuffle only bucket counts.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import is_finite
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_SUMMARY_SCHEMA = (
    "column_name string, n bigint, mean double, std double, minimum double, "
    "q25 double, q50 double, q75 double, maximum double"
)
_HISTOGRAM_BUCKETS = 1024


class _QuantileSearch(NamedTuple):
    """Search state for the value at zero-based rank `place` among a column's values in [low, high]."""

    column: str
    low: float
    high: float
    place: int


def _finite_or_null(column: str) -> Column:
    value = F.col(f"`{column}`").cast("double")
    return F.when(is_finite(value), value)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and interpolated quartiles of finite values."""
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    column_stats = df.agg(
        *[F.struct(*[func(_finite_or_null(c)) for func in agg_funcs]) for c in columns]
    ).first()

    searches = {
        (column, rank): _QuantileSearch(column, low, high, rank)
        for column, (n, _, _, low, high) in zip(columns, column_stats)
        if n
        for q in QUARTILES.values()
        for rank in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))
    }
    while any(search.low < search.high for search in searches.values()):
        histograms = _compute_histograms(df, searches.values())
        searches = {
            key: _narrow_search(search, histograms) for key, search in searches.items()
        }

    def interpolate_quantile(column: str, position: float) -> float:
        lower = searches[column, math.floor(position)].low
        return lower + (searches[column, math.ceil(position)].low - lower) * (
            position % 1
        )

    summary_rows = []
    for column, (n, mean, std, low, high) in zip(columns, column_stats):
        quartiles = [
            interpolate_quantile(column, q * (n - 1)) if n else None
            for q in QUARTILES.values()
        ]
        summary_rows.append((column, n, mean, std, low, *quartiles, high))
    return create_local_df(df.sparkSession, summary_rows, _SUMMARY_SCHEMA)


def describe_groups(counts_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the `describe` statistics per group from a frequency table of `value` and count `n`.

    Values are range partitioned, so a large group spans many tasks. A value's rank in its group is
    its rank within its partition plus the group's total count in the preceding partitions.
    """
    non_null_df = counts_df.select(*group_columns, "value", "n").dropna(subset="value")
    partitioned_df = non_null_df.repartitionByRange(*group_columns, "value")
    materialized_df = materialize(
        partitioned_df.withColumn("part", F.spark_partition_id())
    ).df
    n = F.col("n")
    value = F.col("value")
    group_window = Window.partitionBy(*group_columns)
    partition_stats = materialized_df.groupBy(*group_columns, "part").agg(
        F.sum(n).alias("n"), F.min(value).alias("least")
    )
    partition_stats = partition_stats.select(
        *group_columns,
        "part",
        (F.sum(n).over(group_window.orderBy("part")) - n).alias("before"),
        F.sum(n).over(group_window).alias("total"),
        F.min("least").over(group_window).alias("minimum"),
    )
    running_count = F.sum(n).over(
        Window.partitionBy(*group_columns, "part").orderBy(value)
    )
    ranked_df = lookup_join(
        materialized_df, KeyedTable.computed(partition_stats, *group_columns, "part")
    )
    ranked_df = ranked_df.withColumn("through", F.col("before") + running_count)

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("total") - 1)
        lower, upper = (
            F.min(F.when(F.col("through") > rank, value))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    # Compute moments about the minimum to avoid precision loss when values are large and close.
    weight = n / F.col("total")
    shifted = value - F.col("minimum")
    total = F.max("total")
    variance = F.greatest(
        F.sum(weight * shifted**2) - F.sum(weight * shifted) ** 2, F.lit(0)
    )
    return ranked_df.groupBy(*group_columns).agg(
        (F.min(value) + F.sum(weight * shifted)).alias("mean"),
        F.sqrt(variance * F.try_divide(total, total - 1)).alias("std"),
        F.min(value).alias("minimum"),
        *[interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()],
        F.max(value).alias("maximum"),
    )


def _compute_histograms(
    df: DataFrame, searches: Iterable[_QuantileSearch]
) -> dict[tuple, list]:
    """Compute each unresolved range's non-empty buckets as `(min, max, count)` in one scan."""
    ranges = sorted({search[:3] for search in searches if search.low < search.high})
    columns = sorted({column for column, _, _ in ranges})
    bounds_df = create_local_df(
        df.sparkSession,
        [
            (range_idx, columns.index(column), *bounds)
            for range_idx, (column, *bounds) in enumerate(ranges)
        ],
        "range_no int, column_no int, low double, high double",
    )
    buckets_df = (
        df.select(
            F.posexplode(F.array(*map(_finite_or_null, columns))).alias(
                "column_no", "value"
            )
        )
        .join(F.broadcast(bounds_df), "column_no")
        .where("value BETWEEN low AND high")
        .groupBy("range_no", F.width_bucket("value", "low", "high", _HISTOGRAM_BUCKETS))
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms = defaultdict(list)
    for range_idx, _, *bucket in sorted(buckets_df.collect()):
        histograms[ranges[range_idx]].append(bucket)
    return histograms


def _narrow_search(
    search: _QuantileSearch, histograms: dict[tuple, list]
) -> _QuantileSearch:
    rank = search.place
    for bucket_min, bucket_max, count in histograms.get(search[:3], []):
        if rank < count:
            low = bucket_max if rank == count - 1 else bucket_min
            return _QuantileSearch(
                search.column, low, bucket_min if rank == 0 else bucket_max, rank
            )
        rank -= count
    if search.low < search.high:
        raise RuntimeError(
            f"The values of {search.column} changed while they were being read"
        )
    return search
