"""Word shingle sets, and an exclusive-shingle count that prunes most sets from similarity matching.

Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.llm.arrays import distinct, mix64, run_offsets
from aislewise.llm.tasks import (
    to_binary_lists,
    chunk_slices,
    flatten_binary_lists,
    map_texts,
    sanitise_text,
)
from aislewise.llm.text import Texts, window_hashes
from aislewise.session import get_shuffle_partitions

# Number of entries a task buffers before flushing, and target number of entries per bucket.
_ENTRIES_SENT_AT_ONCE = 1 << 19
_ENTRIES_PER_BUCKET = 1 << 19
# Cap the buckets per task to keep packets large. More buckets require a two-stage shuffle.
_FAN_OUT = 2048
_PACKETS = "bucket bigint, keys binary, values binary"
# Sentinel owner id for a shingle that occurs in multiple sets.
_SEVERAL = 0


@dataclass(frozen=True)
class JaccardConfig:
    """Two sets of `words`-word shingles match if their Jaccard similarity is `percent`% or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and a percentage from 1 to 100"
            )

    def sets(self, strings: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A non-empty text with fewer words than the shingle size produces a single shingle.
        """
        words = Texts.of(pc.ascii_lower(strings)).words()
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        windows = window_hashes(hashes, self.words).view(np.int64)
        return [
            (
                distinct(windows[start : end - self.words + 1])
                if end - start >= self.words
                else window_hashes(hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            )
            for start, end in zip(bounds, bounds[1:])
        ]

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the threshold, using integer arithmetic."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match that lacks this set's first `position` shingles."""
        return (size - position) * (100 + self.percent) // self.percent - size

    def can_link(self, size: Column | np.ndarray, n_unshared: Column | np.ndarray):
        """Return whether a set can match another that lacks `n_unshared` of its shingles."""
        return 100 * (size - n_unshared) >= self.percent * size


def set_summary(similarity: JaccardConfig) -> Column:
    """Return a `set_id, n_shingles` struct for each text. Identical sets have the same id."""

    def summarise(strings: pa.Array) -> dict:
        sets = similarity.sets(strings)
        return {
            "set_id": _set_ids(sets),
            "n_shingles": [len(shingles) for shingles in sets],
        }

    return map_texts(summarise, "set_id bigint, n_shingles bigint")


def set_content(similarity: JaccardConfig, sketch_size: int) -> Column:
    """Return a `shingles, sketch` struct per text: all hashes as bytes, and a bottom-k sketch."""

    def compute_content(strings: pa.Array) -> dict:
        sets = similarity.sets(strings)
        return {
            "shingles": [shingles.tobytes() for shingles in sets],
            "sketch": [shingles[:sketch_size] for shingles in sets],
        }

    return map_texts(compute_content, "shingles binary, sketch array<bigint>")


def count_exclusive_shingles(
    docs: DataFrame, similarity: JaccardConfig, n_shingles: int
) -> DataFrame:
    """Return `set_id, n_own`, a lower bound on the number of shingles exclusive to each set.

    Every document is scanned, but shingles are sampled by hash, at about twice the fraction that
    can be exclusive to a matching set. That is enough to prune a typical text, at a fraction of the
    shuffle cost. Entries are packed into binary values and deduplicated before the shuffle, so even
    a very common shingle is emitted only once per output batch.
    """
    share = min(1, (100 - similarity.percent + 1) / 50)
    required_buckets = math.ceil(n_shingles * share / _ENTRIES_PER_BUCKET)
    n_buckets = min(
        max(required_buckets, get_shuffle_partitions(docs.sparkSession)), _FAN_OUT
    )
    n_splits = math.ceil(required_buckets / n_buckets)

    def split_bucket(packets: pa.Table) -> pa.Table:
        return pa.table(
            _pack_by_bucket(*_unpack_key_values(packets), n_buckets * n_splits)
        )

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        if n_splits > 1:
            salted = packets.withColumn(
                "share", F.pmod(F.xxhash64("keys", "values"), n_splits)
            )
            packets = salted.groupBy("bucket", "share").applyInArrow(
                split_bucket, _PACKETS
            )
        return packets.groupBy("bucket")

    def count_by_owner(packets: pa.Table) -> pa.Table:
        _, owners = _find_exclusive_owners(*_unpack_key_values(packets))
        set_ids, counts = np.unique(owners[owners != _SEVERAL], return_counts=True)
        return pa.table(_pack_by_bucket(set_ids, counts, n_buckets))

    def sum_counts(packets: pa.Table) -> pa.Table:
        counts = pa.table(list(_unpack_key_values(packets)), ["set_id", "n"])
        return counts.group_by("set_id", use_threads=False).aggregate([("n", "sum")])

    emit_shingles = partial(
        _send_shingles, similarity=similarity, share=share, n_buckets=n_buckets
    )
    shingle_packets = docs.select(sanitise_text().alias("text")).mapInArrow(
        emit_shingles, _PACKETS
    )
    count_packets = group_by_bucket(shingle_packets).applyInArrow(
        count_by_owner, _PACKETS
    )
    totals = group_by_bucket(count_packets).applyInArrow(
        sum_counts, "set_id bigint, n_sum bigint"
    )
    return totals.select("set_id", F.col("n_sum").alias("n_own"))


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64, len(sets)).view(
        np.int64
    )


def _send_shingles(
    batches: Iterator[pa.RecordBatch],
    similarity: JaccardConfig,
    share: float,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    def flush_buffer() -> pa.RecordBatch:
        shingles, owners = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return _pack_by_bucket(*_find_exclusive_owners(shingles, owners), n_buckets)

    buffer, n_buffered = [], 0
    for strings in (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"])
    ):
        sets = similarity.sets(strings)
        shingles = np.concatenate(sets)
        owners = np.repeat(_set_ids(sets), [len(shingle_set) for shingle_set in sets])
        sampled = np.flatnonzero(shingles & 0xFFFF < share * 0x10000)
        buffer.append((shingles[sampled], owners[sampled]))
        n_buffered += len(sampled)
        if n_buffered >= _ENTRIES_SENT_AT_ONCE:
            yield flush_buffer()
            n_buffered = 0
    if n_buffered:
        yield flush_buffer()


def _find_exclusive_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_starts = run_offsets(shingles)[:-1]
    conflicts = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (owners[1:] != owners[:-1])
    )
    exclusive_owners = owners[run_starts]
    exclusive_owners[np.searchsorted(run_starts, conflicts, side="right") - 1] = (
        _SEVERAL
    )
    return shingles[run_starts], exclusive_owners


def _pack_by_bucket(
    keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (mix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bounds = run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
            "keys": to_binary_lists(keys[order], bounds),
            "values": to_binary_lists(values[order], bounds),
        }
    )


def _unpack_key_values(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return flatten_binary_lists(packets["keys"], np.int64), flatten_binary_lists(
        packets["values"], np.int64
    )
