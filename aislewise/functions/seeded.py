"""Deterministic pseudo-random values derived from a seed and a key.

`rand()` depends on how rows are partitioned and can change when a task is retried. These
expressions give a row the same value in every run, on every cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.vectors import from_matrix

DEFAULT_SEED = 42


def digest(namespace: str, seed: int, key: str) -> Column:
    """Return the MD5 hex of `<namespace>:<seed>:<key>`, a random sort key any tool can reproduce."""
    return F.md5(F.concat(F.lit(f"{namespace}:{seed}:"), F.col(key).cast("string")))


def epoch_shuffle_key(
    seed: int, epoch: Column | int, row_id: Column | str = "row_id"
) -> Column:
    """Return a sort key that reshuffles rows for each training epoch."""
    return F.xxhash64(F.lit(f"epoch:{seed}"), F.lit(epoch).cast("int"), row_id)


def _splitmix64_uniforms(states: np.ndarray, size: int) -> np.ndarray:
    """Generate the next `size` SplitMix64 outputs per 64-bit state, in the open interval (0, 1).

    The constants are the standard SplitMix64 ones (Steele, Lea and Flood, 2014).
    """
    bits = (
        states[:, None] + np.arange(1, size + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52


def normal_vector(
    namespace: str, seed: int, key: Column, size: int, scale: float = 1.0
) -> Column:
    """Sample `size` independent normal floats per key, using the Box-Muller transform."""

    @F.arrow_udf("array<float>")
    def draw(hashes: pa.Array) -> pa.Array:
        u1, u2 = np.hsplit(
            _splitmix64_uniforms(hashes.to_numpy().view(np.uint64), 2 * size), 2
        )
        normals = np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
        return from_matrix((scale * normals).astype(np.float32))

    return draw(F.xxhash64(F.lit(f"{namespace}:{seed}"), key))
