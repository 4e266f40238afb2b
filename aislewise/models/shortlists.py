"""Candidate generation, which avoids scoring the full cross join of users and items.

Users are clustered by their contribution to the hidden layer. An exact search is run for a few
guide users per cluster, including its outliers. Their top items form the cluster's shortlist, and
the guides of all clusters together determine a global catalogue ranking. Held-out users from each
cluster then calibrate how deep that ranking must be searched in addition to the shortlist.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numeric import round_score
from aislewise.functions.vectors import update_centroids, nearest_centroids, to_matrix
from aislewise.models.network import RatingNetwork
from aislewise.models.retrieval import sample_rows, brute_force_search
from aislewise.operators.ordering import add_row_index, top_k
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import create_local_df

DEFAULT_CLUSTERS = 24

_SAMPLES_PER_CLUSTER = 256
# Random and outlier guide users per cluster. Another `_GUIDES` random users form the holdout set.
_GUIDES, _OUTLIERS = 5, 2


class SearchPlan(NamedTuple):
    """The candidates to search for each user's top items.

    `catalogue` has every `item_id, vec` with its position in the ranking (`place`). `clusters` has,
    for each `cluster`, the search `depth` in that ranking and a `shortlist` of its top items with
    their positions. `users` has every `user_id, vec` with its `cluster`. The first `spread`
    positions contain nearly all users' top items.
    """

    users: DataFrame
    clusters: DataFrame
    catalogue: DataFrame
    spread: int


def plan_search(
    network: RatingNetwork, k: int, recall: float, n_clusters: int, seed: int
) -> SearchPlan:
    """Build a search plan that reaches roughly the target `recall` at `k` in every cluster."""
    users = _cluster_users(network, n_clusters, seed)
    sampled = top_k(
        users, [F.xxhash64("user_id", F.lit(seed))], 2 * _GUIDES, ["cluster"]
    )
    outliers = top_k(users, [F.desc("distance"), "user_id"], _OUTLIERS, ["cluster"])
    probes = sampled.withColumn("guides", F.col("rank") <= _GUIDES)
    probes = probes.union(outliers.withColumn("guides", F.lit(True))).toArrow()

    spark = users.sparkSession
    vectors = to_matrix(probes["vec"])
    parallelism = spark.sparkContext.defaultParallelism
    score = network.layers.score_grid
    items = network.embeddings.of("item").repartition(parallelism, "item_id")
    exact_matches = brute_force_search(
        vectors, items.toDF("target_id", "vec"), score, 2 * k
    )
    probe_metadata = probes.select(["cluster", "guides"]).to_pandas()
    matches = exact_matches.toArrow().to_pandas().join(probe_metadata, on="query_id")
    kth_scores = (
        matches[matches["guides"] & (matches["rank"] <= k)]
        .groupby("query_id")["score"]
        .min()
    )
    guide_vectors = vectors[kth_scores.index]
    catalogue = _rank_catalogue(network, items, guide_vectors, kth_scores.to_numpy())

    matched_ids = create_local_df(
        spark, matches[["target_id"]].drop_duplicates().to_numpy(), "item_id bigint"
    )
    positions = (
        catalogue.join(F.broadcast(matched_ids), "item_id")
        .select("item_id", "place")
        .collect()
    )
    matches["place"] = matches["target_id"].map(dict(positions))
    by_cluster = matches.groupby("cluster")
    clusters = create_local_df(
        spark,
        [
            (cluster, *_choose_depth_and_shortlist(group, k, recall))
            for cluster, group in by_cluster
        ],
        "cluster int, depth bigint, shortlist array<struct<item_id bigint, place bigint>>",
    )
    spread = 1 + matches["place"][matches["rank"] <= k].quantile(
        recall, interpolation="higher"
    )
    return SearchPlan(users.drop("distance"), clusters, catalogue, int(spread))


def _cluster_users(network: RatingNetwork, n_clusters: int, seed: int) -> DataFrame:
    """Return every user with their k-means `cluster` and `distance` from its centroid.

    Farthest-first initialisation on a sample gives small, distinct groups their own centroid.
    """
    embeddings = network.embeddings
    users = embeddings.of("user")
    layers = network.layers
    # Scale each hidden unit by the magnitude of its output weight.
    projection = layers.hidden[:, : embeddings.dim].T * np.abs(layers.output[0, :-1])
    sample_size = _SAMPLES_PER_CLUSTER * n_clusters
    sample = sample_rows(users, "user_id", embeddings.counts["user"], sample_size, seed)
    points = to_matrix(sample["vec"]) @ projection

    initial_indices = []
    distances = np.full(len(points), np.inf)
    for _ in range(n_clusters):
        initial_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(points - points[initial_indices[-1]], axis=1)
        )
    centroids = points[initial_indices]
    for _ in range(5):
        centroids = update_centroids(points, centroids)

    @F.arrow_udf("cluster int, distance double")
    def assign_cluster(column: pa.Array) -> pa.Array:
        projected = to_matrix(column) @ projection
        cluster = nearest_centroids(projected, centroids).astype(np.int32)
        distance = np.linalg.norm(projected - centroids[cluster], axis=1)
        return pa.StructArray.from_arrays([cluster, distance], ["cluster", "distance"])

    assigned = users.withColumn("found", assign_cluster("vec"))
    return materialize(assigned.select("user_id", "vec", "found.*")).df


def _rank_catalogue(
    network: RatingNetwork,
    items: DataFrame,
    guide_vectors: np.ndarray,
    kth_scores: np.ndarray,
) -> DataFrame:
    """Add `place`, ranking items by their largest margin over any guide user's k-th best score."""
    score = network.layers.score_grid

    @F.arrow_udf("double")
    def max_margin(item_vectors: pa.Array) -> pa.Array:
        return pa.array(
            (score(guide_vectors, to_matrix(item_vectors)) - kth_scores[:, None]).max(
                axis=0
            )
        )

    scored = materialize(items.withColumn("promise", round_score(max_margin("vec"))))
    catalogue = add_row_index(scored.df, [F.desc("promise"), "item_id"], "place").drop(
        "promise"
    )
    scored.discard()
    return catalogue


def _choose_depth_and_shortlist(
    matches: pd.DataFrame, k: int, recall: float
) -> tuple[int, list[tuple]]:
    shortlist = matches.loc[matches["guides"], ["target_id", "place"]].drop_duplicates()
    holdout = matches[~matches["guides"] & (matches["rank"] <= k)]
    required_positions = holdout["place"].where(
        ~holdout["target_id"].isin(shortlist["target_id"]), 0
    )
    depth = max(
        k, 1 + int(np.quantile([0, *required_positions], recall, method="higher"))
    )
    return depth, list(shortlist.itertuples(index=False, name=None))
