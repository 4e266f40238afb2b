"""Pack vectors into one binary row per key for efficient shuffling.

With one row per vector, Spark's per-row overhead is several times the cost of moving the data.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.functions.vectors import run_starts


def hash_bucket(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash ids uniformly into zero-based buckets, regardless of any pattern in the ids."""
    bits = ids.astype(np.uint64) * 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    return ((bits >> 32) * n_buckets >> 32).astype(np.int32)


def pack_by_key(
    keys: Mapping[str, np.ndarray], payloads: Mapping[str, np.ndarray]
) -> pa.Table:
    """Return one row per distinct key, with its rows of each payload concatenated as binary.

    Rows with the same key keep their input order.
    """
    order = np.lexsort([*keys.values()])
    starts = run_starts(*(values[order] for values in keys.values()))[: len(order)]
    columns = {name: pa.array(values[order[starts]]) for name, values in keys.items()}
    run_lengths = np.diff(starts, append=len(order))
    columns |= {
        name: runs_to_binary(values[order], run_lengths)
        for name, values in payloads.items()
    }
    return pa.table(columns)


def runs_to_binary(rows: np.ndarray, run_lengths: np.ndarray) -> pa.Array:
    """Serialize each run of consecutive rows as one binary value."""
    offsets = pa.array(
        np.append(0, np.cumsum(run_lengths)) * rows[:1].nbytes, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(run_lengths), buffers)


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column produced by `pack_by_key` into a flat array."""
    return np.frombuffer(b"".join([value.as_buffer() for value in packed]), dtype)


def packed_lengths(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the number of `dtype` elements in each row of a packed column."""
    return pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
