"""Long-tail statistics on the distribution of rows over users and items.

The statistics are based on the activity distribution, a frequency table of how many ids have 1 row,
2 rows and so on. N rows yield at most sqrt(2 N) distinct counts, a few million for trillions of
rows, so exact quantiles and cumulative sums over it are cheap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import ceil_div, floor_div
from aislewise.operators.interactions import ID_COLUMN_BY_SIDE, unpivot_ids
from aislewise.operators.ordering import top_k
from aislewise.operators.statistics import QUARTILES

DEFAULT_BINS = 50
DEFAULT_TOP = 20
TAIL_QUANTILES_PER_MILLE = (250, 500, 750, 900, 990, 999)


def count_rows_per_id(df: DataFrame, side: str | None = None) -> DataFrame:
    """Count rows per non-null id for one or both sides, returning `side, original_id, n`."""
    row_count = F.count("*").alias("n")
    if side is None:
        return unpivot_ids(df).groupBy("side", "original_id").agg(row_count)
    ids_df = df.select(F.col(ID_COLUMN_BY_SIDE[side]).alias("original_id")).where(
        "original_id IS NOT NULL"
    )
    return (
        ids_df.groupBy("original_id")
        .agg(row_count)
        .select(F.lit(side).alias("side"), "*")
    )


def get_most_active_ids(df: DataFrame, side: str, k: int = DEFAULT_TOP) -> DataFrame:
    """Return the `k` ids with the most rows, breaking ties by lowest id."""
    return largest_counts(count_rows_per_id(df, side), side, k)


def largest_counts(counts: DataFrame, side: str, k: int = DEFAULT_TOP) -> DataFrame:
    """Like `get_most_active_ids`, but takes the output of `count_rows_per_id`."""
    ranked_df = top_k(
        counts.where(F.col("side") == side), [F.desc("n"), "original_id"], k
    )
    return ranked_df.select(
        "rank", F.col("original_id").alias(ID_COLUMN_BY_SIDE[side]), "n"
    )


def compute_activity_distribution(df: DataFrame, side: str | None = None) -> DataFrame:
    """Return one row per side and row count `n`, with the number of such ids in `ids`.

    `ids_through` and `rows_through` are cumulative totals up to and including `n`; `n_ids` and
    `n_rows` are totals for the whole side.
    """
    return distribution_from_counts(count_rows_per_id(df, side))


def distribution_from_counts(counts: DataFrame) -> DataFrame:
    """Like `compute_activity_distribution`, but takes the output of `count_rows_per_id`."""
    frequencies_df = counts.groupBy("side", "n").agg(F.count("*").alias("ids"))
    side_window = Window.partitionBy("side")
    id_total = F.sum("ids")
    row_total = F.sum(F.col("ids") * F.col("n"))
    return frequencies_df.withColumns(
        {
            "ids_through": id_total.over(side_window.orderBy("n")),
            "rows_through": row_total.over(side_window.orderBy("n")),
            "n_ids": id_total.over(side_window),
            "n_rows": row_total.over(side_window),
        }
    )


def _count_at_position(position: Column) -> Column:
    """Aggregate a distribution to the row count at a zero-based `position` in ascending order."""
    return F.min(F.when(F.col("ids_through") > position, F.col("n")))


def activity_quantile(share: float) -> Column:
    """Aggregate one side's distribution to a linearly interpolated quantile of rows per id."""
    position = share * (F.col("n_ids") - 1)
    lower = _count_at_position(F.floor(position))
    upper = _count_at_position(F.ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def describe_activity(df: DataFrame, side: str) -> DataFrame:
    """Summarize rows per id in one row: count, mean, sample stddev, min, quartiles and max."""
    return describe_counts(count_rows_per_id(df, side), side)


def describe_counts(counts: DataFrame, side: str) -> DataFrame:
    """Like `describe_activity`, but takes the output of `count_rows_per_id`."""
    n_ids = F.sum("ids")
    mean = F.col("n_rows") / F.col("n_ids")
    sum_of_squares = F.sum(F.col("ids") * (F.col("n") - mean) ** 2)
    return distribution_from_counts(counts.where(F.col("side") == side)).agg(
        F.zeroifnull(n_ids).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, n_ids - 1)).alias("std"),
        F.min("n").cast("double").alias("minimum"),
        *[
            activity_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        F.max("n").cast("double").alias("maximum"),
    )


def activity_percentiles(
    distribution_df: DataFrame, per_milles: Sequence[int] = TAIL_QUANTILES_PER_MILLE
) -> DataFrame:
    """Compute nearest-rank quantiles of rows per id for each side."""
    position = ceil_div(F.col("n_ids") * F.col("per_mille"), 1000) - 1
    return (
        distribution_df.withColumn("per_mille", F.explode(F.lit(list(per_milles))))
        .groupBy("side", "per_mille", "n_ids")
        .agg(_count_at_position(position).alias("n_events"))
    )


def activity_histogram(
    distribution_df: DataFrame, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Build an equal-width histogram of rows per id for each side, including empty bins.

    Bins are assigned with integer arithmetic to avoid rounding errors at the edges. The last bin
    includes its upper edge. If all counts are equal, the range is widened by 0.5 in each direction.
    """
    side_window = Window.partitionBy("side")
    bounds_df = distribution_df.withColumns(
        {"lo": F.min("n").over(side_window), "hi": F.max("n").over(side_window)}
    )
    span = F.col("hi") - F.col("lo")
    bin_index = F.when(span > 0, floor_div((F.col("n") - F.col("lo")) * bins, span))
    bin_no = F.least(F.coalesce(bin_index, F.lit(bins // 2)) + 1, F.lit(bins)).cast(
        "int"
    )
    bin_counts_df = (
        bounds_df.groupBy("side", "lo", "hi", bin_no.alias("bin_no"))
        .agg(F.sum("ids").alias("ids"))
        .groupBy("side", "lo", "hi")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin_no", "ids"))).alias("ids"))
    )

    margin = F.when(span == 0, 0.5).otherwise(0.0)

    def bin_edge(edge_index: Column) -> Column:
        return F.col("lo") - margin + edge_index * (span + 2 * margin) / bins

    return bin_counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "side",
        "bin_no",
        bin_edge(F.col("bin_no") - 1).alias("bin_lo"),
        bin_edge(F.col("bin_no")).alias("bin_hi"),
        F.zeroifnull(F.try_element_at("ids", "bin_no")).alias("n_ids"),
    )


def compute_concentration(distribution_df: DataFrame) -> DataFrame:
    """Compute concentration metrics for each side.

    These are the number of single-row ids, the share of rows from the top 1% of ids, the fewest
    ids that account for 80% of rows, and the Gini coefficient.
    """
    n, ids, n_ids, n_rows = (F.col(name) for name in ("n", "ids", "n_ids", "n_rows"))
    ids_above = n_ids - F.col("ids_through")
    rows_above = n_rows - F.col("rows_through")

    def clamp_to_id_count(ids_needed: Column) -> Column:
        return F.least(F.greatest(ids_needed, F.lit(0)), ids)

    ids_in_top_1_pct = clamp_to_id_count(ceil_div(n_ids, 100) - ids_above)
    ids_for_80_pct = clamp_to_id_count(
        ceil_div(ceil_div(4 * n_rows, 5) - rows_above, n)
    )
    ids_below_minus_above = F.col("ids_through") - ids - ids_above
    return distribution_df.groupBy("side", "n_ids").agg(
        F.sum(F.when(n == 1, ids).otherwise(0)).alias("n_single"),
        (F.sum(ids_in_top_1_pct * n) / F.max(n_rows)).alias("top_share"),
        F.sum(ids_for_80_pct).alias("ids_for_80"),
        F.sum((ids * n / n_rows) * (ids_below_minus_above / n_ids)).alias("gini"),
    )


def compute_matrix_shape(df: DataFrame) -> DataFrame:
    """Compute the row count, distinct id counts and density of the user-item matrix.

    `user_slots` and `item_slots` are the embedding table sizes needed without reindexing.
    Duplicate pairs are counted, so the density can exceed 1.
    """
    shape_df = df.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.try_add(F.max("user_id"), F.lit(1)).alias("user_slots"),
        F.try_add(F.max("item_id"), F.lit(1)).alias("item_slots"),
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_items")
    return shape_df.withColumn("density", F.try_divide("n_rows", n_cells))
