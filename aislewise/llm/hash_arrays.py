"""Memory-mapped lookup files that map 64-bit hashes to rows of counts.

Hashes are sorted and split into a prefix, shared by about six hashes, and a suffix of the next 32
bits. This keeps the false positive rate at about two per billion lookups for any file size. Files
are little-endian and contain these sections, in order:

    header    magic, then as int64: hash count, prefix bits, distinct row count, row width
    rows      int64; the first row is all zeros
    starts    uint32 offset of each prefix's first hash, plus the end offset
    suffixes  uint32 per hash, plus eight padding values
    codes     row index per hash, plus padding, in the smallest integer type that fits
"""

import struct
import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from aislewise.llm.arrays import lengths_to_offsets, group_indices, mix64, sort_hashes
from aislewise.llm.tasks import arrow_path, release_freed_memory

MAGIC = b"HASHES01"
_HEADER = "<8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER)

# Number of suffixes compared at a time, so that the match flags fill one 64-bit word.
_WINDOW = 8

# Hashes, and the columns of their rows.
Entries = tuple[np.ndarray, Sequence[np.ndarray]]


class HashArray:
    """A zero-copy view of one lookup file. `rows` holds its distinct rows."""

    def __init__(self, data: pa.Buffer | bytes):
        if len(data) < _HEADER_BYTES or struct.unpack_from(_HEADER, data)[0] != MAGIC:
            raise ValueError("Not a file of sorted hashes")
        _, n_hashes, self._head_bits, n_rows, width = struct.unpack_from(_HEADER, data)
        dtypes = "<i8", "<u4", "<u4", np.min_scalar_type(n_rows)
        sizes = n_rows * width, (1 << self._head_bits) + 1, *[n_hashes + _WINDOW] * 2
        sections, offset = [], _HEADER_BYTES
        for dtype, size in zip(dtypes, sizes):
            sections.append(np.frombuffer(data, dtype, size, offset))
            offset += sections[-1].nbytes
        rows, self._starts, suffixes, self._codes = sections
        self.rows = rows.reshape(n_rows, width)
        self._windows = np.ndarray(
            n_hashes + 1, (np.void, 4 * _WINDOW), suffixes, strides=(4,)
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's row index, or 0 if the hash is not found."""
        prefixes = _hash_prefixes(hashes, self._head_bits)
        suffixes = _hash_suffixes(hashes, self._head_bits)
        starts = self._starts.take(prefixes).astype(np.intp)
        codes = self._match(starts, suffixes)
        misses = np.flatnonzero(codes == 0)
        while (
            misses := misses[
                starts[misses] + _WINDOW < self._starts[prefixes[misses] + 1]
            ]
        ).size:
            starts[misses] += _WINDOW
            codes[misses] = self._match(starts[misses], suffixes[misses])
            misses = misses[codes[misses] == 0]
        return codes

    def _match(self, starts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        match_masks = (
            self._windows[starts].view("<u4") == suffixes.repeat(_WINDOW)
        ).view("<u8")
        first_match = np.bitwise_count(~match_masks & match_masks - 1) >> 3
        return self._codes.take(starts + first_match, mode="clip") * (match_masks > 0)


def to_bytes(entries: Iterable[Entries], width: int) -> bytes:
    """Serialise entries with distinct hashes, zero-padding their rows to `width` counts."""
    hashes, codes, rows = [], [], np.zeros((1, width), "<i8")
    multipliers = mix64(np.arange(1, width + 1, dtype=np.uint64)).view(np.int64)
    for batch_hashes, columns in entries:
        encoded = pa.array(
            sum(map(np.multiply, columns, multipliers))
        ).dictionary_encode()
        batch_codes, distinct_indices = encoded.indices.to_numpy(), np.empty(
            len(encoded.dictionary), np.intp
        )
        distinct_indices[batch_codes] = np.arange(len(batch_hashes))
        hashes.append(batch_hashes)
        codes.append(batch_codes + len(rows))
        new_rows = np.column_stack([column[distinct_indices] for column in columns])
        rows = np.vstack([rows, np.pad(new_rows, [(0, 0), (0, width - len(columns))])])

    rows, code_mapping = np.unique(rows, axis=0, return_inverse=True)
    codes = code_mapping.astype(np.min_scalar_type(len(rows)))[np.concatenate(codes)]
    hashes = np.concatenate(hashes)
    order, hashes = sort_hashes(hashes)
    prefix_bits = max(len(hashes) // _WINDOW, 1).bit_length()
    starts = lengths_to_offsets(
        np.bincount(_hash_prefixes(hashes, prefix_bits), minlength=1 << prefix_bits)
    )
    padded = (
        np.pad(values, (0, _WINDOW))
        for values in (_hash_suffixes(hashes, prefix_bits), codes[order])
    )
    header = struct.pack(_HEADER, MAGIC, len(hashes), prefix_bits, *rows.shape)
    return b"".join([header, rows.tobytes(), starts.astype("<u4"), *padded])


def write_array(folder: str, entries: Iterable[Entries], width: int) -> tuple[str, int]:
    """Write a lookup file under a name unique to this task attempt, and return its name and size."""
    file_system, path = arrow_path(folder)
    name = f"{uuid.uuid4().hex}.hashes"
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as sink:
        return name, sink.write(to_bytes(entries, width))


def open_array(folder: str, name: str, *, keep_copy: bool) -> HashArray:
    """Open a lookup file, memory-mapping it in place if it is on a local or shared mount.

    Files in a remote store cannot be mapped directly. They are read into memory or, with
    `keep_copy`, cached in the executor's `SparkFiles` directory and mapped by all of its workers.
    """
    file_system, path = arrow_path(f"{folder}/{name}")
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_path = Path(SparkFiles.getRootDirectory(), name)
        if not cache_path.exists():
            with file_system.open_input_stream(path) as source:
                data = source.read_buffer()
            if not keep_copy:
                return HashArray(data)
            temp_path = cache_path.with_suffix(f".{uuid.uuid4().hex}")
            temp_path.write_bytes(data)
            temp_path.replace(cache_path)
        path = str(cache_path)
    with pa.memory_map(path) as mapped:
        return HashArray(mapped.read_buffer())


class MappedArrays:
    """Lazily memory-mapped lookup files, keyed by shard number. Missing shards count as empty."""

    def __init__(self, folder: str, file_names: Mapping[int, str]):
        self._folder, self._names = folder, file_names
        self._arrays = self._first_rows = self._rows = None

    def find(
        self, numbers: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each hash in its shard from `numbers`; return all shards' rows and row indices."""
        if self._arrays is None:
            self._map()
        row_indices = np.zeros(len(hashes), np.int32)
        for shard, positions in group_indices(numbers):
            if shard in self._arrays:
                row_indices[positions] = (
                    self._arrays[shard].find(hashes[positions])
                    + self._first_rows[shard]
                )
        return self._rows, row_indices

    def _map(self) -> None:
        release_freed_memory()
        arrays = [
            open_array(self._folder, name, keep_copy=True)
            for name in self._names.values()
        ]
        row_offsets = lengths_to_offsets(
            np.array([len(array.rows) for array in arrays])
        ).astype(np.int32)
        self._rows = np.asfortranarray(np.vstack([array.rows for array in arrays]))
        self._first_rows = dict(zip(self._names, row_offsets))
        self._arrays = dict(zip(self._names, arrays))


def _hash_prefixes(hashes: np.ndarray, prefix_bits: int) -> np.ndarray:
    return (hashes >> 64 - prefix_bits).view(np.int64)


def _hash_suffixes(hashes: np.ndarray, prefix_bits: int) -> np.ndarray:
    return (hashes >> 32 - prefix_bits).astype("<u4")
