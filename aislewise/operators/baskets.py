"""Market basket analysis: association rules between pairs of items.

Enumerating all pairs in every basket would make a single crawler's cost quadratic in the catalogue
size. A pair qualifies only if it occurs in at least two baskets, so it never has to be generated
from the largest of them. Each item is therefore excluded from its largest basket, if that basket is
oversized, and candidate pairs from the other baskets are checked against it afterwards. The
remaining items of an oversized basket are paired in tiles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import ceil_div
from aislewise.operators.interactions import PAIR_COLUMNS, drop_null_ids
from aislewise.operators.joins import KeyedTable, lookup_join
from aislewise.session import get_shuffle_partitions
from aislewise.sources.scratch import materialize

DEFAULT_MIN_BASKETS = 2

_ITEMS = ["item_id", "other_item_id"]


def item_associations(
    rows: DataFrame, min_baskets: int = DEFAULT_MIN_BASKETS, *, tile: int = 256
) -> DataFrame:
    """Compute confidence and lift for ordered item pairs found in at least `min_baskets` baskets.

    A basket is the set of distinct items in a user's rows. `n_both` counts the baskets containing
    both items; `n_item` and `n_other` count those containing each one. `tile` is the target chunk
    size for splitting large baskets across tasks. Results are exact regardless of its value.
    """
    if min_baskets < 2:
        raise ValueError("A pair must share at least two baskets")
    edges = materialize(drop_null_ids(rows).select(PAIR_COLUMNS).distinct()).df
    basket_sizes = KeyedTable.computed(
        edges.groupBy("user_id").agg(F.count("*").alias("size")), "user_id"
    )
    sized_edges_df = lookup_join(edges, basket_sizes)
    largest_basket = F.max(
        F.when(F.col("size") > tile, F.struct("size", "user_id"))
    ).alias("largest")
    item_stats_df = sized_edges_df.groupBy("item_id").agg(
        F.count("*").alias("n_item"), largest_basket
    )
    frequent_items = KeyedTable.computed(
        item_stats_df.where(F.col("n_item") >= min_baskets), "item_id"
    )
    other_items_df = frequent_items.df.toDF("other_item_id", "n_other", "other_largest")

    pruned_edges_df = lookup_join(
        sized_edges_df.where("size > 1"), frequent_items
    ).where("NOT largest.user_id <=> user_id")
    pairs_df = _count_pairs(materialize(pruned_edges_df.select(PAIR_COLUMNS)).df, tile)
    pairs_df = materialize(pairs_df.where(F.col("n_both") >= min_baskets - 1)).df
    enriched_df = lookup_join(
        pairs_df,
        frequent_items,
        KeyedTable(other_items_df, ("other_item_id",), frequent_items.size_bytes),
    )
    frequent_pairs_df = _add_excluded_baskets(enriched_df, edges).where(
        F.col("n_both") >= min_baskets
    )

    forward_cols = [*_ITEMS, "n_item", "n_other"]
    reverse_cols = [*reversed(_ITEMS), "n_other", "n_item"]
    n_both = F.col("n_both").cast("double")
    n_baskets = basket_sizes.stored.count
    return frequent_pairs_df.select(
        F.stack(F.lit(2), *forward_cols, *reverse_cols).alias(*forward_cols), "n_both"
    ).select(
        *_ITEMS,
        "n_both",
        "n_item",
        "n_other",
        (n_both / F.col("n_item")).alias("confidence"),
        (
            n_both * n_baskets / (F.col("n_item").cast("double") * F.col("n_other"))
        ).alias("lift"),
    )


def _count_pairs(edges: DataFrame, tile: int) -> DataFrame:
    """Count co-occurrences as `item_id, other_item_id, n_both`, once per pair, lower id first."""
    chunk_counts_df = edges.groupBy("user_id").agg(
        ceil_div(F.count("*"), tile).alias("n_chunks")
    )
    joined_df = lookup_join(
        edges,
        KeyedTable.computed(chunk_counts_df.where("n_chunks > 1"), "user_id"),
        how="left",
    )
    chunk = F.pmod(F.xxhash64("item_id"), "n_chunks").alias("chunk")
    chunks_df = joined_df.groupBy("user_id", "n_chunks", chunk).agg(
        F.collect_list("item_id").alias("items")
    )

    partner_chunk = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias(
        "partner"
    )
    replicated_df = chunks_df.select("user_id", "chunk", partner_chunk, "items")
    join_keys = ["user_id", "low", "high"]
    n_partitions = get_shuffle_partitions(edges.sparkSession)
    # Tiles are small but expensive to process, so Spark must not coalesce these partitions.
    low_df = (
        replicated_df.where("chunk < partner")
        .toDF(*join_keys, "items")
        .repartition(n_partitions, *join_keys)
    )
    high_df = replicated_df.where("chunk > partner").toDF(
        "user_id", "high", "low", "others"
    )
    cross_chunk_df = low_df.join(high_df, join_keys).select(
        F.explode("items").alias("one"), "others"
    )

    subsequent_items = F.slice("items", F.col("pos") + 2, F.size("items"))
    within_chunk_df = chunks_df.select("items", F.posexplode("items")).select(
        "col", subsequent_items
    )
    pairs_df = cross_chunk_df.union(within_chunk_df).select(
        "one", F.explode("others").alias("other")
    )
    ordered_df = pairs_df.select(
        F.least("one", "other"), F.greatest("one", "other")
    ).toDF(*_ITEMS)
    return ordered_df.groupBy(_ITEMS).agg(F.count("*").alias("n_both"))


def _add_excluded_baskets(pairs_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Correct `n_both` for baskets that were excluded from pair generation.

    At most one basket can be missed per pair: the smaller of the two items' largest baskets.
    """
    needs_check = F.expr("largest IS NOT NULL AND other_largest IS NOT NULL")
    item_basket_is_smaller = F.col("largest") < F.col("other_largest")
    lookup_keys = {
        "user_id": F.least("largest", "other_largest")["user_id"],
        "wanted": F.when(item_basket_is_smaller, F.col("other_item_id")).otherwise(
            F.col("item_id")
        ),
    }
    membership_df = edges.toDF(*lookup_keys).withColumn("held", F.lit(1))
    checked_df = (
        pairs_df.where(needs_check)
        .withColumns(lookup_keys)
        .join(membership_df, list(lookup_keys), "left")
    )
    corrected_df = checked_df.withColumn(
        "n_both", F.col("n_both") + F.zeroifnull("held")
    )
    return pairs_df.where(~needs_check).union(corrected_df.select(pairs_df.columns))
