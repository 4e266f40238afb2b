"""Model storage backed by the `user_vectors`, `item_vectors` and `dense_layers` tables.

Each version is a partition of those tables, plus a JSON metadata file with its sizes and settings.
Embeddings that are too large to broadcast are bucketed by id, so that scoring never shuffles them.
"""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.models.embeddings import VECTOR_SCHEMA, Embeddings
from aislewise.models.layers import DenseLayers
from aislewise.models.network import RatingNetwork
from aislewise.models.registry import ModelRegistry
from aislewise.models.settings import PRODUCTION_SETTINGS
from aislewise.operators.interactions import ID_COLUMN_BY_SIDE
from aislewise.operators.joins import fits_broadcast
from aislewise.session import run_concurrently, get_shuffle_partitions
from aislewise.sources import files
from aislewise.sources.buckets import read_bucketed, write_bucketed
from aislewise.sources.tables import (
    SCHEMAS,
    load_table,
    read_table,
    create_local_df,
    table_path,
    write_table,
)

_BUCKET_BYTES = 128 << 20


class ModelStore:
    """Saves and loads networks under `root`, with a `registry`. See `ModelRegistry` for `base`."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.registry = ModelRegistry(spark, root, base)

    def stored_versions(self) -> list[int]:
        """Return the versions that have saved weights, in ascending order."""
        versions_df = load_table(self.spark, self.root, "dense_layers").select(
            "model_version"
        )
        return sorted(version for (version,) in versions_df.distinct().collect())

    def paths(self, version: int) -> dict[str, str]:
        """Return the paths of a version's three table partitions and its `metadata` file."""
        tables = ("user_vectors", "item_vectors", "dense_layers")
        paths = {
            name: f"{table_path(self.root, name)}/model_version={version}"
            for name in tables
        }
        return paths | {"metadata": f"{self.root}/metadata/{version}.json"}

    def metadata(self, version: int) -> dict | None:
        """Read the metadata that `save` wrote for a version."""
        return files.read_json(self.spark, self.paths(version)["metadata"])

    def save(
        self,
        version: int,
        network: RatingNetwork,
        extra_metadata: Mapping[str, Any] | None = None,
        id_mapping_df: DataFrame | None = None,
        buckets: int | None = None,
    ) -> None:
        """Write a network's tables, followed by its metadata, which includes `extra_metadata`.

        Pass `id_mapping_df` for a network trained on indexed ids. Its vectors are stored under the
        original ids, so that every saved model can be served, and keep their index in `idx`.
        `buckets` forces that bucket count for both sides, regardless of their size.
        """
        paths = self.paths(version)
        tables = {}
        bucket_counts = {}
        for side, id_col in ID_COLUMN_BY_SIDE.items():
            if n_buckets := buckets or self._bucket_count(network.embeddings, side):
                bucket_counts[side] = n_buckets
            vectors_df = network.embeddings.of(side).select(
                id_col, F.col("vec").cast("array<float>")
            )
            if id_mapping_df is not None:
                side_mapping_df = id_mapping_df.where(F.col("side") == side)
                mapped_df = vectors_df.withColumnRenamed(id_col, "idx").join(
                    side_mapping_df, "idx"
                )
                vectors_df = mapped_df.select(
                    F.col("original_id").alias(id_col), "vec", "idx"
                )
            tables[f"{side}_vectors"] = vectors_df
        layer_schema = "layer int, unit int, weights array<double>, bias double"
        units_df = create_local_df(self.spark, network.layers.units(), layer_schema)
        tables["dense_layers"] = units_df.coalesce(1)

        for name in tables:
            entry = next(
                files.list_names(self.spark, table_path(self.root, name)), None
            )
            if entry and not entry.startswith("model_version="):
                raise FileExistsError(
                    f"Cannot add to {name} in {self.root}: it is not partitioned"
                )

        def write_partition(name: str) -> None:
            if (side := name.removesuffix("_vectors")) in bucket_counts:
                write_bucketed(
                    tables[name],
                    paths[name],
                    ID_COLUMN_BY_SIDE[side],
                    bucket_counts[side],
                )
            else:
                write_table(tables[name], paths[name])

        run_concurrently(
            self.spark, *[partial(write_partition, name) for name in tables]
        )
        n_users, n_items = map(network.embeddings.counts.get, ID_COLUMN_BY_SIDE)
        sizes = {
            "n_users": n_users,
            "n_items": n_items,
            "embedding_dim": network.embeddings.dim,
        }
        metadata = {
            **(extra_metadata or {}),
            **sizes,
            **({"buckets": bucket_counts} if bucket_counts else {}),
        }
        files.write_json(self.spark, paths["metadata"], metadata)

    def load(self, version: int, by_index: bool = False) -> RatingNetwork:
        """Load a saved network, keyed by original ids or by the indexes it was trained on.

        Raises `ValueError` if the version is unknown or its layers do not match `embedding_dim`.
        """
        metadata = self.metadata(version) or self.registry.entry(version)
        network = metadata and self._read(version, metadata["embedding_dim"], by_index)
        if not network:
            raise ValueError(f"{self.root} holds no weights of model version {version}")
        return network

    def production(self) -> RatingNetwork:
        """Load the production network, falling back to an untrained one with empty embeddings."""
        files.require_path(self.spark, self.root)
        entry = self.registry.production()
        dim = entry["embedding_dim"] if entry else PRODUCTION_SETTINGS.embedding_dim
        return (entry and self._read(entry["model_version"], dim)) or RatingNetwork(
            Embeddings(create_local_df(self.spark, [], VECTOR_SCHEMA), dim),
            DenseLayers.seeded(dim, PRODUCTION_SETTINGS.seed),
        )

    def _read(
        self, version: int, dim: int, by_index: bool = False
    ) -> RatingNetwork | None:
        version_filter = F.col("model_version") == version
        layers_df = load_table(self.spark, self.root, "dense_layers").where(
            version_filter
        )
        units = layers_df.select("layer", "unit", "weights", "bias").collect()
        if not units:
            return None
        bucket_counts = (
            {} if by_index else (self.metadata(version) or {}).get("buckets", {})
        )
        side_dfs = []
        for side, id_col in ID_COLUMN_BY_SIDE.items():
            name = f"{side}_vectors"
            if side in bucket_counts:
                schema = f"{id_col} bigint, vec array<float>"
                path = self.paths(version)[name]
                vectors_df = read_bucketed(
                    self.spark, path, schema, id_col, bucket_counts[side]
                )
            else:
                schema = f"{SCHEMAS[name]}, idx bigint"
                path = table_path(self.root, name)
                vectors_df = read_table(self.spark, path, schema).where(version_filter)
            side_dfs.append(
                vectors_df.withColumn(id_col, F.col("idx")) if by_index else vectors_df
            )
        embeddings = replace(
            Embeddings.from_sides(*side_dfs, dim), bucketed=tuple(bucket_counts)
        )
        return RatingNetwork(embeddings, DenseLayers.from_units(units, dim))

    def _bucket_count(self, embeddings: Embeddings, side: str) -> int | None:
        """Return the bucket count for one side's vectors, or None if they can be broadcast.

        A join runs one task per bucket, so the count is at least the shuffle partition count.
        """
        size_bytes = embeddings.vectors(side).size_bytes
        if fits_broadcast(self.spark, size_bytes):
            return None
        return max(
            get_shuffle_partitions(self.spark), math.ceil(size_bytes / _BUCKET_BYTES)
        )
