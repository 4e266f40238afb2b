"""Shuffle-free, memory-mapped lookups for vector tables that are too large to broadcast.

After a shuffle join, a row carries its vector through every later shuffle. Instead, tasks write the
vectors once to files on a shared mount, indexed by id. Other tasks memory-map those files and read
only the vectors they need. The vectors bypass the driver and stay off-heap, and workers on the same
machine share one copy in the page cache.
"""

import math
import secrets
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.parcels import hash_bucket, packed_lengths, pack_by_key, unpack
from aislewise.functions.vectors import from_matrix, run_starts, to_matrix
from aislewise.operators.joins import KeyedTable, fits_broadcast
from aislewise.sources import files
from aislewise.sources.scratch import new_scratch_path

# Maximum size of a memory-mapped table, as a multiple of the broadcast threshold.
_BROADCASTS_MAPPED = 64
_IDS_PER_INDEX = 1 << 19
_NUMBERS = {"array<float>": np.float32, "array<double>": np.float64}
_PLACES = "bucket int, ids binary, rows binary, file bigint"


@dataclass(frozen=True)
class MemoryMappedVectors:
    """A vector store of numbered files that `write_mapped_vectors` wrote to a new `folder`.

    `indexes` maps each id bucket to its index file, which holds the sorted ids and the file id and
    row offset of each id's vector.
    """

    folder: str
    kind: str
    width: int
    n_buckets: int
    indexes: dict[int, int]
    _mapped: dict[int, pa.Buffer] = field(default_factory=dict)

    def find(self, ids: pa.Array) -> pa.Array:
        """Return each id's vector, or null if it is missing. Runs inside a task."""
        query_ids = ids.fill_null(0).to_numpy()
        file_ids, offsets = np.zeros((2, len(ids)), np.int64)
        for bucket, indices in _group_indices(hash_bucket(query_ids, self.n_buckets)):
            if bucket in self.indexes:
                index_ids, index_files, index_offsets = self._read(
                    self.indexes[bucket], np.int64
                ).reshape(3, -1)
                pos = np.searchsorted(index_ids[:-1], query_ids[indices])
                file_ids[indices], offsets[indices] = (
                    index_files[pos] * (index_ids[pos] == query_ids[indices]),
                    index_offsets[pos],
                )
        vectors = np.zeros((len(ids), self.width), _NUMBERS[self.kind])
        for file_id, indices in _group_indices(file_ids):
            if file_id:
                vectors[indices] = self._read(file_id, vectors.dtype).reshape(
                    -1, self.width
                )[offsets[indices]]
        result = from_matrix(vectors)
        is_missing = (file_ids == 0) | np.asarray(ids.is_null())
        return pa.ListArray.from_arrays(
            result.offsets, result.values, mask=pa.array(is_missing)
        )

    def column(self, key: str) -> Column:
        """Return a column with the vector for each row's `key`, or null if it is missing."""

        @F.arrow_udf(self.kind)
        def find(ids: pa.Array) -> pa.Array:
            return self.find(ids)

        # Nondeterministic, so the optimizer does not repeat the lookup in every filter on its result.
        return find.asNondeterministic()(F.col(key).cast("long"))

    def discard(self, spark: SparkSession) -> None:
        """Delete the files. Call only after the last read."""
        file_system, folder = files.resolve_hadoop_path(spark, f"file:{self.folder}")
        file_system.delete(folder, True)

    def _read(self, file_id: int, dtype: type) -> np.ndarray:
        if file_id not in self._mapped:
            with pa.memory_map(f"{self.folder}/{file_id}") as source:
                self._mapped[file_id] = source.read_buffer()
        return np.frombuffer(self._mapped[file_id], dtype)


def write_mapped_vectors(table: KeyedTable, width: int) -> MemoryMappedVectors | None:
    """Write a table of `bigint` keys and vectors of length `width` for tasks to memory-map.

    Returns `None` if a join is preferable: the table can be broadcast, is bucketed or is too large
    for a machine's page cache, or scratch space is on remote storage.
    """
    spark, ((_, key_type), (_, vector_type)) = table.df.sparkSession, table.df.dtypes
    chunk_bytes = math.ceil(table.size_bytes / _BROADCASTS_MAPPED)
    is_mappable_size = fits_broadcast(spark, chunk_bytes) and not fits_broadcast(
        spark, table.size_bytes
    )
    if (
        not is_mappable_size
        or table.bucketed
        or key_type != "bigint"
        or vector_type not in _NUMBERS
    ):
        return None
    if not (folder := files.to_local_path(spark, new_scratch_path(spark, "vectors"))):
        return None
    n_buckets = math.ceil(table.size_bytes / (4 * width + 24) / _IDS_PER_INDEX)

    def write_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_id, path), n_written = _allocate_file(folder), 0
        with path.open("xb") as sink:
            for batch in filter(len, batches):
                sink.write(to_matrix(batch["vec"], width))
                ids, offsets = batch["id"].to_numpy(), n_written + np.arange(len(batch))
                locations = pack_by_key(
                    {"bucket": hash_bucket(ids, n_buckets)},
                    {"ids": ids, "rows": offsets},
                )
                yield from locations.append_column(
                    "file", pa.repeat(file_id, len(locations))
                ).to_batches()
                n_written += len(batch)

    def write_index(locations: pa.Table) -> pa.Table:
        ids, offsets = (unpack(locations[name], np.int64) for name in ("ids", "rows"))
        vector_file_ids = (
            locations["file"]
            .to_numpy()
            .repeat(packed_lengths(locations["ids"], np.int64))
        )
        file_id, path = _allocate_file(folder)
        path.write_bytes(
            np.array([ids, vector_file_ids, offsets])[:, np.argsort(ids)].tobytes()
        )
        return pa.table({"bucket": locations["bucket"][:1], "file": [file_id]})

    vectors_df = table.df.toDF("id", "vec").dropna().coalesce(_BROADCASTS_MAPPED)
    locations_df = vectors_df.mapInArrow(write_vectors, _PLACES).repartitionById(
        n_buckets, "bucket"
    )
    indexes_df = locations_df.groupBy("bucket").applyInArrow(
        write_index, "bucket int, file bigint"
    )
    return MemoryMappedVectors(
        folder, vector_type, width, n_buckets, dict(indexes_df.collect())
    )


def _allocate_file(folder: str) -> tuple[int, Path]:
    """Return a random positive file id, unique across task attempts, and its path."""
    file_id = secrets.randbits(62) + 1
    Path(folder).mkdir(parents=True, exist_ok=True)
    return file_id, Path(folder, str(file_id))


def _group_indices(keys: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])[: len(keys)]
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))
