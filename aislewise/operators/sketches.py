"""Approximate aggregates from mergeable sketches: one scan, shuffle size independent of id count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.interactions import ID_COLUMN_BY_SIDE, unpivot_ids
from aislewise.operators.profiling import with_day

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch that tracks m keys has an error of at most 3.5 / m of the row count.
_COUNTERS_PER_HEAVY_HITTER = 40

_MERGE_GROUPS = 512


def _merge_group() -> Column:
    """Group input partitions so that sketches are merged in two stages, not in a single task."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_daily_reach(df: DataFrame) -> DataFrame:
    """Estimate distinct users and items per day, over the trailing 7 days and to date.

    Longer periods are unions of the daily sketches, whose count is bounded by the number of days.
    """
    sketches = [
        F.hll_sketch_agg(id_col, _HLL_PRECISION).alias(side)
        for side, id_col in ID_COLUMN_BY_SIDE.items()
    ]
    daily_df = (
        with_day(df)
        .groupBy("day", _merge_group())
        .agg(F.count("*").alias("n"), *sketches)
        .groupBy("day")
        .agg(
            F.sum("n").alias("n_events"),
            *[F.hll_union_agg(side).alias(side) for side in ID_COLUMN_BY_SIDE],
        )
    )
    day_window = Window.orderBy(F.unix_date("day"))
    estimates = []
    for side in ID_COLUMN_BY_SIDE:
        sketch_by_period = {
            "day": F.col(side),
            "7d": F.hll_union_agg(side).over(day_window.rangeBetween(-6, 0)),
            "to_date": F.hll_union_agg(side).over(day_window),
        }
        estimates += [
            F.hll_sketch_estimate(sketch).alias(f"{side}s_{period}")
            for period, sketch in sketch_by_period.items()
        ]
    return daily_df.select("day", "n_events", *estimates)


def find_heavy_hitters(df: DataFrame, share: float = 0.005) -> DataFrame:
    """Return users and items with at least `share` of their side's rows, with estimated counts.

    The estimation error is below 0.1 * `share`. The threshold is lowered by the same amount, so
    there are no false negatives and no id below 0.8 * `share` is returned.
    """
    max_tracked = int(_COUNTERS_PER_HEAVY_HITTER / share)
    top_k = int(2 / share)
    return (
        unpivot_ids(df)
        .groupBy("side", _merge_group())
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(original_id, {max_tracked}) s"),
        )
        .groupBy("side")
        .agg(
            F.sum("n").alias("total"),
            F.expr(f"approx_top_k_combine(s, {max_tracked}) s"),
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(s, {top_k})) AS (original_id, n_events)"
        )
        .where(F.col("n_events") >= 0.9 * share * F.col("total"))
        .select("side", "original_id", "n_events")
    )
