"""Top-k item recommendations, with coverage and exposure reports."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.numeric import ceil_div, floor_div, round_score
from aislewise.functions.seeded import DEFAULT_SEED
from aislewise.models.embeddings import Embeddings
from aislewise.models.network import RatingNetwork
from aislewise.models.retrieval import search_cells
from aislewise.models.shortlists import DEFAULT_CLUSTERS, plan_search
from aislewise.operators.interactions import PAIR_COLUMNS
from aislewise.operators.joins import KeyedTable, fixed_width_bytes, lookup_join
from aislewise.operators.ordering import add_row_index, top_k
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import create_local_df

DEFAULT_LIST_LENGTH = 10
DEFAULT_RECALL = 0.98

# The ranked catalogue is searched in blocks of this many consecutive positions.
_BLOCK_SIZE = 128


def rank_candidates(
    network: RatingNetwork, candidates: DataFrame, k: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the top `k` distinct candidates per request and user, dropping unscorable pairs."""
    request_keys = ["request_id", "user_id"]
    deduplicated = candidates.select(*request_keys, "item_id").distinct()
    network = replace(
        network, embeddings=network.embeddings.likely_needed(candidates, "user")
    )
    scored = network.transform(deduplicated, "score", on_missing="drop")
    ranked = top_k(scored, [round_score("score").desc(), "item_id"], k, by=request_keys)
    return ranked.select(*request_keys, "rank", "item_id", "score")


def recommend_unseen(
    network: RatingNetwork,
    history: DataFrame,
    k: int = DEFAULT_LIST_LENGTH,
    recall: float = DEFAULT_RECALL,
    seed: int = DEFAULT_SEED,
    clusters: int = DEFAULT_CLUSTERS,
    only_for: DataFrame | None = None,
) -> DataFrame:
    """Recommend `k` items not in `history` to every user with an embedding, with exact scores.

    The search covers the shortlist of the user's cluster and the top of the ranked catalogue, to
    the depth needed to reach approximately the target `recall` (see `shortlists`). The depth grows
    with each item the user has seen, up to the whole catalogue, so lists are always full. A
    `recall` of 1 runs an exact search over the whole catalogue. `only_for`, a DataFrame of
    `user_id`, restricts the output to those users without changing their recommendations.
    """
    n_items = network.embeddings.counts["item"]
    if not all(network.embeddings.counts.values()):
        schema = "user_id bigint, rank int, item_id bigint, score double"
        return create_local_df(history.sparkSession, [], schema)
    plan = plan_search(network, k, recall, clusters, seed)
    users = (
        plan.users
        if only_for is None
        else plan.users.join(only_for, "user_id", "left_semi")
    )
    seen = _get_seen_positions(history, plan.catalogue, n_items)
    depth = F.col("depth") if recall < 1 else F.lit(n_items)

    # Drop shortlist items in the blocks that every user in the cluster already searches.
    pruned_shortlist = F.filter(
        "shortlist",
        lambda item: item["place"] >= ceil_div(depth, _BLOCK_SIZE) * _BLOCK_SIZE,
    )
    cluster_plans = plan.clusters.withColumn("shortlist", pruned_shortlist)
    shortlist_cell = (-1 - F.col("cluster")).cast("long").alias("cell")
    shortlist_items = cluster_plans.select(
        shortlist_cell, F.explode("shortlist.item_id").alias("item_id")
    )

    # A seen item in the top `spread` positions adds spread / k to the depth; lower ones add less.
    extra_depth = (
        plan.spread / k * F.least(plan.spread / (F.col("place") + 1), F.lit(1))
    )
    users = users.join(F.broadcast(cluster_plans.drop("shortlist")), "cluster")
    users = materialize(_with_search_depth(users, seen, n_items, depth, extra_depth)).df

    block_queries = _explode_search_blocks(users, seen).select(
        "block", "user_id", "vec", "seen.item_id"
    )
    seen_shortlisted = seen.join(
        F.broadcast(shortlist_items), "item_id", "left_semi"
    ).groupBy("user_id")
    seen_shortlisted = seen_shortlisted.agg(F.collect_list("item_id").alias("seen"))
    already_searched = F.filter(
        "shortlist", lambda item: item["place"] < F.col("n_blocks") * _BLOCK_SIZE
    )
    skip_ids = F.concat(already_searched["item_id"], F.coalesce("seen", F.array()))
    shortlist_queries = users.join(seen_shortlisted, "user_id", "left").join(
        F.broadcast(cluster_plans.where(F.size("shortlist") > 0)), "cluster"
    )
    all_queries = block_queries.union(
        shortlist_queries.select(shortlist_cell, "user_id", "vec", skip_ids)
    )
    queries = materialize(all_queries.toDF("cell", "query_id", "vec", "skip")).df

    block_targets = plan.catalogue.withColumn(
        "cell", floor_div(F.col("place"), _BLOCK_SIZE)
    )
    all_targets = block_targets.unionByName(
        plan.catalogue.join(F.broadcast(shortlist_items), "item_id")
    )
    targets = all_targets.selectExpr("cell", "item_id AS target_id", "vec")
    matches = search_cells(queries, targets, network.layers.score_grid, k)
    return matches.selectExpr(
        "query_id AS user_id", "rank", "target_id AS item_id", "score"
    )


def _get_seen_positions(
    history: DataFrame, catalogue: DataFrame, n_items: int
) -> DataFrame:
    positions = catalogue.select("item_id", "place")
    positions = KeyedTable(positions, ("item_id",), fixed_width_bytes(n_items, 2))
    return materialize(
        lookup_join(history, positions).select(*PAIR_COLUMNS, "place").distinct()
    ).df


def _with_search_depth(
    users: DataFrame,
    seen: DataFrame,
    n_items: int,
    depth: Column | int,
    extra_depth: Column | int,
) -> DataFrame:
    """Add `n_blocks`, enough to cover `depth` positions plus at least one more per seen item."""
    extra_by_user = seen.groupBy("user_id").agg(
        F.sum(F.greatest(F.lit(extra_depth), F.lit(1))).alias("n")
    )
    total_depth = F.least(depth + F.ceil(F.zeroifnull("n")), F.lit(n_items))
    joined = users.join(extra_by_user, "user_id", "left")
    n_blocks = F.greatest(ceil_div(total_depth, _BLOCK_SIZE), F.lit(1))
    return joined.select(*users.columns, n_blocks.alias("n_blocks"))


def _explode_search_blocks(users: DataFrame, seen: DataFrame) -> DataFrame:
    """Return one row per user and `block` to search, with the user's `seen` items in that block."""
    seen_with_block = seen.withColumn("block", floor_div(F.col("place"), _BLOCK_SIZE))
    seen_in_range = seen_with_block.join(
        users.select("user_id", "n_blocks"), "user_id"
    ).where("block < n_blocks")
    seen_by_block = seen_in_range.groupBy("user_id", "block").agg(
        F.collect_list(F.struct("item_id", "place")).alias("seen")
    )
    user_blocks = users.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return user_blocks.join(seen_by_block, ["user_id", "block"], "left")


def recommend_popular(
    users: DataFrame, history: DataFrame, k: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Recommend the `k` unseen items with the most users to each distinct `user_id`."""
    users = KeyedTable.computed(users, "user_id")
    pairs = materialize(history.select(PAIR_COLUMNS).distinct()).df
    popularity = materialize(
        pairs.groupBy("item_id").agg(F.count("*").alias("n_users"))
    )
    catalogue = add_row_index(popularity.df, [F.desc("n_users"), "item_id"], "place")

    seen = _get_seen_positions(
        lookup_join(pairs, users, how="left_semi"), catalogue, popularity.count
    )
    user_blocks = _explode_search_blocks(
        _with_search_depth(users.df, seen, popularity.count, k, 1), seen
    )
    seen_positions = F.coalesce("seen.place", F.array())
    first = F.col("block") * _BLOCK_SIZE
    last = first + F.least(F.size(seen_positions) + k, F.lit(_BLOCK_SIZE)) - 1
    unseen = user_blocks.select(
        "user_id", F.explode(F.array_except(F.sequence(first, last), seen_positions))
    )
    top_positions = materialize(
        top_k(unseen.toDF("user_id", "place"), ["place"], k, by=["user_id"])
    ).df
    items_by_position = KeyedTable(
        catalogue, ("place",), fixed_width_bytes(popularity.count, 3)
    )
    return lookup_join(top_positions, items_by_position).select(
        "user_id", "rank", "item_id", "n_users"
    )


def _share_of_total(column: str) -> Column:
    """Return each row's share of the column total. Unpartitioned, so only for small reports."""
    return F.try_divide(column, F.sum(column).over(Window.partitionBy()))


def compute_coverage(embeddings: Embeddings, interactions: DataFrame) -> DataFrame:
    """Count interactions, users and items for each combination of `user_known` and `item_known`."""
    combinations = [(user, item) for user in (True, False) for item in (True, False)]
    grid = create_local_df(
        interactions.sparkSession,
        combinations,
        "user_known boolean, item_known boolean",
    )
    flagged = embeddings.flag_known(interactions).unionByName(
        grid, allowMissingColumns=True
    )
    counts = flagged.groupBy(grid.columns).agg(
        F.count("user_id").alias("n_interactions"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    return counts.withColumn("share", _share_of_total("n_interactions"))


def exposure_by_popularity(
    items: DataFrame, history: DataFrame, slots: DataFrame
) -> DataFrame:
    """Count interactions and recommendation `slots` per item popularity decile (1 is the top)."""
    interaction_counts = history.groupBy("item_id").agg(
        F.count("*").alias("n_interactions")
    )
    slot_counts = slots.groupBy("item_id").agg(F.count("*").alias("n_slots"))
    item_counts = materialize(
        items.select("item_id")
        .join(interaction_counts, "item_id", "left")
        .join(slot_counts, "item_id", "left")
        .fillna(0)
    )
    ranked = add_row_index(
        item_counts.df, [F.desc("n_interactions"), "item_id"], "place"
    )
    decile = floor_div(10 * F.col("place"), max(1, item_counts.count)) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n_items"),
        F.sum("n_interactions").alias("n_interactions"),
        F.sum("n_slots").alias("n_slots"),
        F.count_if(F.col("n_slots") > 0).alias("n_items_shown"),
    )
    return deciles.withColumns(
        {
            "interaction_share": _share_of_total("n_interactions"),
            "slot_share": _share_of_total("n_slots"),
        }
    )
