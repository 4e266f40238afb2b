"""User and item embeddings as a table of `side, id, vec`, never collected to the driver."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.seeded import normal_vector
from aislewise.operators.interactions import ID_COLUMN_BY_SIDE, unpivot_ids
from aislewise.operators.joins import (
    KeyedTable,
    fits_broadcast,
    fixed_width_bytes,
    lookup_join,
    split_by_bloom_filter,
)
from aislewise.operators.mapped import write_mapped_vectors

KEY = ["side", "id"]
VECTOR_SCHEMA = "side string, id bigint, vec array<float>"


def get_distinct_ids(interactions: DataFrame) -> DataFrame:
    """Return the distinct `side, id` keys in the interactions."""
    return unpivot_ids(interactions).toDF(*KEY).distinct()


@dataclass(frozen=True)
class Embeddings:
    """At most one vector of `dim` floats per user and per item.

    `bucketed` lists the sides that are hash-bucketed by id, and so are never shuffled.
    """

    table: DataFrame
    dim: int
    bucketed: Collection[str] = ()

    @classmethod
    def seeded(
        cls, ids: DataFrame, dim: int, seed: int, scale: float = 1.0
    ) -> "Embeddings":
        """Initialise normally distributed vectors, deterministic in the seed and the id."""
        vec = normal_vector("embedding", seed, F.struct(*KEY), dim, scale)
        return cls(ids.select(*KEY, vec.alias("vec")), dim)

    @classmethod
    def from_sides(cls, users: DataFrame, items: DataFrame, dim: int) -> "Embeddings":
        """Build embeddings from a `user_id, vec` table and an `item_id, vec` table."""
        users_df, items_df = (
            df.select(
                F.lit(side).alias("side"),
                F.col(ID_COLUMN_BY_SIDE[side]).alias("id"),
                "vec",
            )
            for side, df in zip(ID_COLUMN_BY_SIDE, (users, items))
        )
        return cls(users_df.union(items_df), dim)

    def of(self, side: str) -> DataFrame:
        """Return one side's vectors as `user_id, vec` or `item_id, vec`."""
        return self.table.where(F.col("side") == side).select(
            F.col("id").alias(ID_COLUMN_BY_SIDE[side]), "vec"
        )

    @cached_property
    def counts(self) -> dict[str, int]:
        """The number of vectors on each side."""
        counts = [
            F.count_if(F.col("side") == side).alias(side) for side in ID_COLUMN_BY_SIDE
        ]
        return self.table.agg(*counts).first().asDict()

    def check_shapes(self) -> None:
        """Raise `ValueError` if any vector's length differs from `dim`."""
        if self.table.where(F.size("vec") != self.dim).count():
            raise ValueError(f"Some vectors do not fit embedding_dim {self.dim}")

    def vectors(self, side: str) -> KeyedTable:
        """Return a lookup table that adds `user_vec` or `item_vec`."""
        size_bytes = fixed_width_bytes(self.counts[side], 4 + self.dim // 2)
        vectors_df = self.of(side).withColumnRenamed("vec", f"{side}_vec")
        return KeyedTable(
            vectors_df,
            (ID_COLUMN_BY_SIDE[side],),
            size_bytes,
            bucketed=side in self.bucketed,
        )

    def known(self, side: str) -> KeyedTable:
        """Return a lookup table that adds `user_known` or `item_known` without reading vectors."""
        ids = self.of(side).select(
            ID_COLUMN_BY_SIDE[side], F.lit(True).alias(f"{side}_known")
        )
        size_bytes = fixed_width_bytes(self.counts[side], 2)
        return KeyedTable(
            ids, (ID_COLUMN_BY_SIDE[side],), size_bytes, bucketed=side in self.bucketed
        )

    def attach(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Add each pair's `user_vec` and `item_vec`.

        The smaller side is joined last: if it can be broadcast or memory-mapped, the pairs are
        never shuffled with a vector attached. `how` is `left` or `inner`.
        """
        larger, smaller = sorted(ID_COLUMN_BY_SIDE, key=self.counts.get, reverse=True)
        # A bucketed join on the smaller side would shuffle every pair with its other vector.
        if not (
            mapped := write_mapped_vectors(
                replace(self.vectors(smaller), bucketed=False), self.dim
            )
        ):
            return lookup_join(
                pairs, self.vectors(larger), self.vectors(smaller), how=how
            )
        joined_df = lookup_join(pairs, self.vectors(larger), how=how)
        result_df = joined_df.withColumn(
            f"{smaller}_vec", mapped.column(ID_COLUMN_BY_SIDE[smaller])
        )
        return (
            result_df
            if how == "left"
            else result_df.where(f"{smaller}_vec IS NOT NULL")
        )

    def keep_known(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose user and item both have a vector."""
        return lookup_join(
            pairs, *[self.known(side) for side in ID_COLUMN_BY_SIDE], how="left_semi"
        )

    def likely_known(self, pairs: DataFrame, side: str) -> DataFrame:
        """Drop most pairs with no vector on `side` by Bloom filter, if that reduces a shuffle."""
        if fits_broadcast(pairs.sparkSession, self.vectors(side).size_bytes):
            return pairs
        return split_by_bloom_filter(
            pairs, self.of(side).drop("vec"), self.counts[side]
        )[0]

    def likely_needed(self, pairs: DataFrame, side: str) -> "Embeddings":
        """Drop most unused vectors on `side` by Bloom filter, if that reduces a shuffle."""
        vectors = self.vectors(side)
        if vectors.bucketed or fits_broadcast(pairs.sparkSession, vectors.size_bytes):
            return self
        ids = pairs.select(ID_COLUMN_BY_SIDE[side])
        (n_ids,) = ids.agg(F.approx_count_distinct(ID_COLUMN_BY_SIDE[side])).first()
        dfs_by_side = {name: self.of(name) for name in ID_COLUMN_BY_SIDE}
        dfs_by_side[side], _ = split_by_bloom_filter(dfs_by_side[side], ids, n_ids)
        return replace(
            self, table=self.from_sides(*dfs_by_side.values(), self.dim).table
        )

    def flag_known(self, pairs: DataFrame) -> DataFrame:
        """Add `user_known` and `item_known`."""
        flagged_df = lookup_join(
            pairs, *[self.known(side) for side in ID_COLUMN_BY_SIDE], how="left"
        )
        return flagged_df.fillna(False, ["user_known", "item_known"])

    def overlaid_with(self, updates_df: DataFrame) -> "Embeddings":
        """Return these embeddings with the vectors in `updates_df` upserted."""
        existing_df = self.table
        size_bytes = sum(self.vectors(side).size_bytes for side in ID_COLUMN_BY_SIDE)
        if not fits_broadcast(existing_df.sparkSession, size_bytes):
            unchanged_keys = existing_df.select(KEY).join(updates_df, KEY, "left_anti")
            existing_df, _ = split_by_bloom_filter(
                existing_df, unchanged_keys, sum(self.counts.values())
            )
        return Embeddings(
            existing_df.join(updates_df, KEY, "left_anti").unionByName(updates_df),
            self.dim,
        )

    def for_ids(self, ids: DataFrame, seed: int, scale: float = 1.0) -> "Embeddings":
        """Return embeddings for exactly the given ids, initialising missing ones from the seed."""
        initial_vec = normal_vector("embedding", seed, F.struct(*KEY), self.dim, scale)
        candidates_df, _ = split_by_bloom_filter(self.table, ids, ids.count())
        joined_df = ids.join(candidates_df, KEY, "left")
        return Embeddings(
            joined_df.withColumn("vec", F.coalesce("vec", initial_vec)), self.dim
        )
