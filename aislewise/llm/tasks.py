"""Helpers for running NumPy code over a text column inside Spark tasks."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.arrays import lengths_to_offsets, run_offsets
from aislewise.sources.tables import arrow_schema

# Process texts in chunks of about this many bytes to keep temporary arrays in the CPU cache.
_CHUNK_BYTES = 1 << 19
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Raised limits for the glibc malloc options M_TRIM_THRESHOLD (-1) and M_MMAP_THRESHOLD (-3).
_ALLOCATOR_LIMITS = {-1: 256 << 20, -3: 32 << 20}


class CachedBroadcast:
    """A bounded-size broadcast that each Python worker unpickles once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """The process-local copy of the object, unpickled on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    By default a batch of texts can grow to tens of megabytes, and Spark holds several copies of it
    in the executor's untracked off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(2 << 20))


def reuse_freed_memory() -> None:
    """Configure malloc to retain freed memory, for tasks that allocate many large arrays.

    Otherwise glibc returns the memory to the OS on every free, and remapping and zeroing it can
    cost as much as the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        for option, limit in _ALLOCATOR_LIMITS.items():
            ctypes.CDLL(None).mallopt(option, limit)


def release_freed_memory() -> None:
    """Return memory retained from earlier tasks to the OS, before starting a different workload."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def release_executor_memory(spark: SparkSession) -> None:
    """Release the memory that executors and their Python workers retain from earlier jobs.

    A JVM heap that grew during a join-heavy job stays that large, leaving little room for a job
    that needs its memory in Python. This runs one task per core to trigger garbage collection,
    which shrinks the heap.
    """

    def release_worker_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gc.collect()
        release_freed_memory()
        yield from batches

    n_cores = spark.sparkContext.defaultParallelism
    jvm_gc = F.java_method(F.lit("java.lang.System"), F.lit("gc")).alias("nothing")
    gc_df = spark.range(n_cores, numPartitions=n_cores).select(jvm_gc)
    gc_df.mapInArrow(release_worker_memory, gc_df.schema).write.format("noop").mode(
        "append"
    ).save()


def release_driver_memory(spark: SparkSession) -> None:
    """Release the driver's Python and JVM memory retained from earlier jobs and model fits.

    The two processes share one memory limit, and each would otherwise stay at its peak usage.
    """
    gc.collect()
    release_freed_memory()
    jvm = spark.sparkContext._jvm
    jvm.System.gc()
    diagnostics = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # Memory freed by the JIT compiler is off-heap. Not every JVM supports the command to trim it.
    with suppress(Py4JError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        mbean_server.invoke(diagnostics, "systemTrimNativeHeap", None, None)


def arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def to_binary_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each numeric list into a binary value, which Spark transfers far faster than arrays."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_binary_lists(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    """Unpack the lists produced by `to_binary_lists` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def sanitise_text(text: Column | str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def chunk_slices(strings: pa.Array) -> Iterator[slice]:
    """Return slices that split the array into chunks of about `_CHUNK_BYTES`, on text boundaries."""
    lengths = pc.binary_length(strings).fill_null(0).to_numpy()
    chunk_ids = lengths_to_offsets(lengths + 1)[:-1] // _CHUNK_BYTES
    return (
        slice(start, end) for start, end in pairwise(run_offsets(chunk_ids).tolist())
    )


def map_texts(
    compute: Callable[[pa.Array], Mapping[str, Any]],
    fields: str,
    text: Column | str = "text",
) -> Column:
    """Apply `compute` to chunks of a text column, returning a struct of `fields` for each text."""
    schema = arrow_schema(fields)

    def process_batch(strings: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(compute(strings[chunk]), schema)
            for chunk in chunk_slices(strings)
        ]
        return pa.Table.from_batches(results, schema).to_struct_array().combine_chunks()

    return F.arrow_udf(process_batch, fields)(sanitise_text(text))
