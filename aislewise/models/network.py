"""The rating network: user and item embeddings, 64 hidden ReLU units and one linear output."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.vectors import to_matrix
from aislewise.models.embeddings import Embeddings
from aislewise.models.layers import DenseLayers
from aislewise.sources.tables import create_local_df


def _has_both_vectors() -> Column:
    return F.expr("user_vec IS NOT NULL AND item_vec IS NOT NULL")


@dataclass(frozen=True)
class RatingNetwork:
    """Predicts the rating of a user-item pair on a 0 to 1 scale, without clipping."""

    embeddings: Embeddings
    layers: DenseLayers

    @classmethod
    def seeded(
        cls, ids: DataFrame, dim: int, seed: int, scale: float = 1.0
    ) -> "RatingNetwork":
        """Create a randomly initialised network for the given `side, id` rows."""
        return cls(
            Embeddings.seeded(ids, dim, seed, scale), DenseLayers.seeded(dim, seed)
        )

    def overlaid_with(self, newer: "RatingNetwork") -> "RatingNetwork":
        """Return a network with the layers of `newer` and its embeddings upserted into these."""
        return RatingNetwork(
            self.embeddings.overlaid_with(newer.embeddings.table), newer.layers
        )

    def inputs(self, pairs: DataFrame) -> DataFrame:
        """Add `user_known`, `item_known` and `features` columns.

        `features` concatenates the user and item vectors, and is null if either is missing.
        """
        return self.embeddings.attach(pairs).select(
            *pairs.columns,
            F.col("user_vec").isNotNull().alias("user_known"),
            F.col("item_vec").isNotNull().alias("item_known"),
            F.concat("user_vec", "item_vec").alias("features"),
        )

    def transform(
        self, pairs: DataFrame, output_col: str = "prediction", on_missing: str = "null"
    ) -> DataFrame:
        """Add the predicted score of each user-item pair as `output_col`.

        `on_missing` controls how pairs with a missing vector are handled: return a null score
        (`null`), drop the row (`drop`), or fail the job (`fail`).
        """
        if on_missing not in ("null", "drop", "fail"):
            raise ValueError(f"on_missing must be null, drop or fail, not {on_missing}")
        joined = self.embeddings.attach(
            pairs, "inner" if on_missing == "drop" else "left"
        )
        if on_missing == "fail":
            message = F.format_string(
                "No vector for user %s or item %s", "user_id", "item_id"
            )
            joined = joined.where(
                F.when(_has_both_vectors(), True).otherwise(F.raise_error(message))
            )
        return joined.withColumn(output_col, self._score()).drop("user_vec", "item_vec")

    def parameters(self) -> DataFrame:
        """Return all embeddings and layer units as `kind, param_id, weights, bias` rows.

        Layer weights use the same floating-point type as the embeddings.
        """
        vectors = self.embeddings.table.toDF("kind", "param_id", "weights")
        element_type = vectors.schema["weights"].dataType.elementType.simpleString()
        layer_names = dict(enumerate(DenseLayers._fields, start=1))
        units = create_local_df(
            vectors.sparkSession,
            [(layer_names[layer], *unit) for layer, *unit in self.layers.units()],
            f"kind string, param_id bigint, weights array<{element_type}>, bias {element_type}",
        )
        return vectors.unionByName(units, allowMissingColumns=True)

    def _score(self) -> Column:
        layers, dim = self.layers, self.embeddings.dim

        @F.arrow_udf("double")
        def score(users: pa.Array, items: pa.Array) -> pa.Array:
            is_valid = users.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros(len(is_valid))
            vectors = [to_matrix(side.drop_null(), dim) for side in (users, items)]
            scores[is_valid] = layers.score(*vectors)
            return pa.array(scores, mask=~is_valid)

        # Null out both vectors if either is missing, to avoid serializing unused data to Python.
        return score(
            *[
                F.when(_has_both_vectors(), F.col(vec))
                for vec in ("user_vec", "item_vec")
            ]
        )
