"""Conversions between Arrow array columns and NumPy matrices, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows. All must have length `width` (default: that of the first)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if width is None:
        width = int(lengths[0]) if len(lengths) else 0
    if (lengths != width).any():
        raise ValueError(f"Every vector must hold {width} numbers")
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(rows: np.ndarray) -> pa.Array:
    """Serialize each row as one binary value, which Spark transfers much faster than an array."""
    rows = np.ascontiguousarray(rows)
    binary_type = pa.binary(rows.itemsize * int(np.prod(rows.shape[1:])))
    buffers = [None, pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(binary_type, len(rows), buffers).cast(pa.binary())


def from_binary(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize the output of `to_binary` into a matrix with one row per value."""
    values = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)
    return values.reshape(len(packed), -1 if values.size else 0)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the rows for each key."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    sums = rows[order[starts]]
    counts = np.diff(starts, append=len(keys))
    # `reduceat` is slow on short runs, and most keys in a batch occur only once.
    if (is_repeated := counts > 1).any():
        offsets = np.cumsum(counts[is_repeated]) - counts[is_repeated]
        sums[is_repeated] = np.add.reduceat(
            rows[order[is_repeated.repeat(counts)]], offsets
        )
    return keys[order[starts]], sums


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, dropping empty clusters."""
    assignments = nearest_centroids(points, centroids)
    cluster_ids, sums = sum_by_key(assignments, points)
    return sums / np.bincount(assignments)[cluster_ids, None]
