"""NumPy helpers for ragged arrays, stored as a flat values array plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Empty lists sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=np.int64
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows in sorted columns."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort unsigned 64-bit hashes and return the sort indices and sorted hashes.

    Sorting with each index packed into the low bits is several times faster than `argsort`, which
    is then only needed for the rare out-of-order runs whose high bits collide.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes.take(order)
    for prefix in distinct(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    ):
        run = slice(
            sorted_hashes.searchsorted(prefix),
            sorted_hashes.searchsorted(prefix | index_mask, "right"),
        )
        run_order = np.argsort(sorted_hashes[run], kind="stable")
        order[run], sorted_hashes[run] = (
            order[run][run_order],
            sorted_hashes[run][run_order],
        )
    return order, sorted_hashes


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(key, indices)` in ascending key order. Keys are small non-negative integers."""
    downcast_keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    for start, end in pairwise(run_offsets(downcast_keys[order]).tolist()):
        yield int(downcast_keys[order[start]]), order[start:end]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class OpenAddressingTable:
    """A vectorized hash table that maps 64-bit hashes to slots using linear probing."""

    def __init__(self, capacity: int):
        self._bits = (2 * max(capacity, 1) - 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, hashes: np.ndarray, *, insert: bool = False) -> np.ndarray:
        """Return each hash's slot. A missing hash gets an empty slot and is stored if `insert`."""
        keys = np.maximum(hashes, 1)
        slots = (keys >> (64 - self._bits)).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while pending.size:
            is_empty = self._keys[slots[pending]] == 0
            if insert:
                self._keys[slots[pending[is_empty]]] = keys[pending[is_empty]]
            else:
                pending = pending[~is_empty]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self)
        return slots
