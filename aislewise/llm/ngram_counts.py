"""Count all n-grams in a corpus for Kneser-Ney smoothing and write them to sorted hash arrays.

Highest-order n-grams use their raw frequency as their count. Lower-order n-grams use their
continuation count, the number of distinct preceding tokens. Two entry types are stored, unpruned:

    n-gram    count, raw frequency, 0, 0
    context   total count of the n-grams extending it, and the number with count 1, 2 and 3+

Only highest-order n-grams are fully shuffled. Each shard derives the lower orders locally, except
for n-grams with a hot context, whose partial counts go through one smaller shuffle per lower order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm import packets
from aislewise.llm.arrays import run_offsets, sort_hashes
from aislewise.llm.hash_arrays import Entries, write_array
from aislewise.llm.ngrams import (
    Routing,
    iter_partition_ngrams,
    context_hashes,
    ngram_hashes,
    hash_to_range,
)
from aislewise.llm.packets import PACKETS, Exchange, Records
from aislewise.llm.tasks import reuse_freed_memory
from aislewise.session import eager_shuffle_cleanup
from aislewise.sources.scratch import MaterializedTable, materialize
from aislewise.sources.tables import arrow_schema, create_local_df

ENTRY_WIDTH = 4
MANIFEST_SCHEMA = "shard int, name string, n_bytes bigint"

# Bins in each order's count histogram, starting at 1. The last bin includes all higher counts.
_N_COUNT_BINS = 5
_SHUFFLE_BATCH_NGRAMS = 1 << 19
# Each shard is counted in this many independent subpartitions to keep temporary arrays small.
_N_SUBPARTITIONS = 8
_CONTEXT_STATS = "total", "ones", "twos", "more"
_HOT_CONTEXT_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("context", *_CONTEXT_STATS)
)
_SHARD_RESULT_SCHEMA = (
    f"{MANIFEST_SCHEMA}, tallies array<bigint>, hot array<struct<{_HOT_CONTEXT_SCHEMA}>>, "
    "handed_on array<binary>, n_handed_on array<bigint>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Mapping from entries to the shards that store them.

    The `routing` shards come first, then `later_shards[k]` shards for the hot-context n-grams of
    each lower order, in descending order. The final shard stores the hot contexts themselves.
    """

    routing: Routing
    later_shards: tuple[int, ...]

    def addresses(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return shards and hashes per order from 1: contexts (the empty one once), then n-grams."""
        (base_shards, n_hot), addresses = self.routing.place(grams), []
        hot_context_shard = first_shard = self.routing.n_shards + sum(self.later_shards)
        by_order = zip(context_hashes(grams), (*reversed(self.later_shards), 0))
        for length, (contexts, n_shards) in enumerate(by_order):
            first_shard -= n_shards
            is_hot = n_hot > length
            hashes = ngram_hashes(contexts, grams[0])
            shards = (
                np.where(
                    is_hot,
                    first_shard + _shard_by_low_bits(hashes, n_shards),
                    base_shards,
                )
                if n_shards
                else base_shards
            )
            context_slice = slice(None if length else 1)
            addresses.append(
                (
                    np.where(is_hot, hot_context_shard, base_shards)[context_slice],
                    contexts[context_slice],
                )
            )
            addresses.append((shards, hashes))
        return tuple(map(np.concatenate, zip(*addresses)))


class _Counts(NamedTuple):
    """N-grams of a single order with their partial counts and partial raw frequencies."""

    grams: np.ndarray
    counts: np.ndarray
    occurrences: np.ndarray

    @staticmethod
    def fields(order: int) -> dict[str, type]:
        token_fields = {f"token{offset}": np.uint64 for offset in range(order)}
        return {"count": np.int64, "surplus": np.int64, **token_fields}

    @classmethod
    def of(cls, records: Records) -> "_Counts":
        grams = np.array(
            [values for name, values in records.items() if name.startswith("token")]
        )
        return cls(grams, records["count"], records["count"] + records["surplus"])

    @classmethod
    def added_up(cls, partials: Sequence["_Counts"]) -> "_Counts":
        return cls(
            *(np.concatenate(columns, axis=-1) for columns in zip(*partials))
        ).merged()

    def records(self) -> Records:
        columns = self.counts, self.occurrences - self.counts, *self.grams
        return dict(zip(self.fields(len(self.grams)), columns))

    def where(self, mask: np.ndarray) -> "_Counts":
        indices = np.flatnonzero(mask)
        return _Counts(*(values.take(indices, axis=-1) for values in self))

    def hashes(self) -> np.ndarray:
        return ngram_hashes(context_hashes(self.grams)[-1], self.grams[0])

    def merged(self) -> "_Counts":
        sort_indices, offsets = _group_by_hash(self.hashes())
        totals = (
            _sum_runs(values[sort_indices], offsets)
            for values in (self.counts, self.occurrences)
        )
        return _Counts(self.grams.take(sort_indices[offsets[:-1]], axis=1), *totals)


def count_ngrams(
    texts: DataFrame,
    folder: str,
    order: int,
    routing: Routing,
    shard_size: int,
    n_passes: int,
) -> tuple[ShardLayout, np.ndarray]:
    """Count n-grams and write `arrays` and `manifest` under `folder`, which must have a URI scheme.

    Each of the `n_passes` passes scans all texts but shuffles only the n-grams for its own shards.
    Returns the shard layout and, per order from 1, a histogram of counts capped at `_N_COUNT_BINS`.
    """
    spark = texts.sparkSession
    arrays_path = f"{folder}/arrays"
    run_stage = partial(_run_count_stage, routing=routing, folder=arrays_path)
    stages = []
    for pass_index in range(n_passes):
        shards = range(pass_index, routing.n_shards, n_passes)
        send = partial(_send_highest_order, order=order, routing=routing, shards=shards)
        stages.append(run_stage(texts, send, order, shards))

    lower_order_shard_counts = []
    next_shard = routing.n_shards
    for lower_order in range(order - 1, 0, -1):
        prior_results = reduce(DataFrame.union, [stage.df for stage in stages])
        (n_grams,) = prior_results.agg(
            F.sum(F.col("n_handed_on")[lower_order - 1])
        ).first()
        shards = range(next_shard, next_shard + math.ceil((n_grams or 1) / shard_size))
        payloads = prior_results.select(
            F.col("handed_on")[lower_order - 1].alias("payload")
        )
        stages.append(
            run_stage(
                payloads,
                partial(_send_lower_order, order=lower_order),
                lower_order,
                shards,
            )
        )
        lower_order_shard_counts.append(len(shards))
        next_shard = shards.stop

    shard_results = reduce(DataFrame.union, [stage.df for stage in stages])
    hot_stats = (
        shard_results.select(F.inline("hot"))
        .groupBy("context")
        .sum(*_CONTEXT_STATS)
        .toArrow()
    )
    contexts, *statistics = (column.to_numpy() for column in hot_stats.columns)
    hot_array_info = write_array(
        arrays_path, [(contexts.view(np.uint64), statistics)], ENTRY_WIDTH
    )
    hot_manifest = create_local_df(
        spark, [(next_shard, *hot_array_info)], MANIFEST_SCHEMA
    )
    shard_results.select(hot_manifest.columns).union(hot_manifest).hint(
        "rebalance"
    ).write.parquet(f"{folder}/manifest")

    histogram = np.zeros(order * _N_COUNT_BINS, np.int64)
    for bin_index, n in (
        shard_results.select(F.posexplode("tallies"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        histogram[bin_index] = n
    for stage in stages:
        stage.discard()
    return ShardLayout(routing, tuple(lower_order_shard_counts)), histogram.reshape(
        order, _N_COUNT_BINS
    )


def _run_count_stage(
    source: DataFrame,
    send: Callable,
    order: int,
    shards: range,
    routing: Routing,
    folder: str,
) -> MaterializedTable:
    """Shuffle the n-grams of one order emitted by `send`, and write the given shards."""
    exchange = Exchange.of(_Counts.fields(order), len(shards))
    schema = arrow_schema(_SHARD_RESULT_SCHEMA)

    def count_shard(key: tuple, received: pa.Table) -> pa.Table:
        reuse_freed_memory()
        row = _write_shard(_Counts.of(exchange.receive(received)), routing, folder)
        return pa.Table.from_pylist([{"shard": shards[key[0].as_py()], **row}], schema)

    packets_df = source.mapInArrow(partial(send, exchange=exchange), PACKETS)
    with eager_shuffle_cleanup(source.sparkSession):
        return materialize(
            exchange.deliver(packets_df).applyInArrow(count_shard, _SHARD_RESULT_SCHEMA)
        )


def _send_highest_order(
    batches: Iterator[pa.RecordBatch],
    exchange: Exchange,
    order: int,
    routing: Routing,
    shards: range,
) -> Iterator[pa.RecordBatch]:
    shard_in_pass = np.isin(np.arange(routing.n_shards), shards)

    def iter_pass_counts() -> Iterator[_Counts]:
        for grams in iter_partition_ngrams(batches, order):
            pass_grams = grams.compress(shard_in_pass[routing.place(grams)[0]], axis=1)
            yield _Counts(pass_grams, *np.ones((2, pass_grams.shape[1]), np.int64))

    for aggregated in _pre_aggregate(iter_pass_counts()):
        yield exchange.send(
            routing.place(aggregated.grams)[0] // shards.step, aggregated.records()
        )


def _send_lower_order(
    batches: Iterator[pa.RecordBatch], exchange: Exchange, order: int
) -> Iterator[pa.RecordBatch]:
    fields = _Counts.fields(order)
    for aggregated in _pre_aggregate(
        _Counts.of(packets.decode(batch["payload"], fields)) for batch in batches
    ):
        yield exchange.send(
            _shard_by_low_bits(aggregated.hashes(), exchange.n_buckets),
            aggregated.records(),
        )


def _shard_by_low_bits(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign shards by the low hash bits, since the high bits sort the entries within a shard."""
    return hash_to_range(hashes << 32, n_shards)


def _pre_aggregate(partials: Iterable[_Counts]) -> Iterator[_Counts]:
    """Combine counts map-side into large batches, so even a frequent n-gram appears once in each."""
    buffered, n_buffered = [], 0
    for chunk in partials:
        buffered.append(chunk)
        n_buffered += len(chunk.counts)
        if n_buffered >= _SHUFFLE_BATCH_NGRAMS:
            yield _Counts.added_up(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield _Counts.added_up(buffered)


def _write_shard(received: _Counts, routing: Routing, folder: str) -> dict:
    """Write the n-grams a shard received, plus the lower-order n-grams local to that shard."""
    order = len(received.grams)
    subpartitions = _assign_subpartitions(received, routing)
    hot_entries = []
    partial_counts = [[] for _ in range(order - 1)]
    histogram = np.zeros((order, _N_COUNT_BINS), np.int64)

    def iter_entries(local_counts: _Counts) -> Iterator[Entries]:
        for length in reversed(range(order)):
            grams, counts, occurrences = local_counts.merged()
            contexts = context_hashes(grams)[-1]
            n_hot = routing.place(grams)[1]
            histogram[length] += np.bincount(
                np.minimum(counts, _N_COUNT_BINS) - 1, minlength=_N_COUNT_BINS
            )
            yield ngram_hashes(contexts, grams[0]), (counts, occurrences)
            yield _context_entries(contexts, counts, n_hot <= length)
            hot_entries.append(_context_entries(contexts, counts, n_hot > length))
            if length:
                backoff_counts = _Counts(grams[:-1], np.ones_like(counts), occurrences)
                partial_counts[length - 1].append(
                    backoff_counts.where(n_hot >= length).merged()
                )
                local_counts = backoff_counts.where(n_hot < length)

    subpartition_entries = (
        iter_entries(received.where(subpartitions == i))
        for i in range(_N_SUBPARTITIONS)
    )
    name, n_bytes = write_array(
        folder, chain.from_iterable(subpartition_entries), ENTRY_WIDTH
    )
    hot_columns = np.hstack(
        [[hashes.view(np.int64), *statistics] for hashes, statistics in hot_entries]
    )
    forwarded = [_Counts.added_up(partials) for partials in partial_counts]
    return {
        "name": name,
        "n_bytes": n_bytes,
        "tallies": histogram.ravel(),
        "hot": list(zip(*hot_columns.tolist())),
        "handed_on": [
            packets.encode(order_counts.records()) for order_counts in forwarded
        ],
        "n_handed_on": [len(order_counts.counts) for order_counts in forwarded],
    }


def _assign_subpartitions(received: _Counts, routing: Routing) -> np.ndarray:
    """Assign each n-gram to a subpartition using the same token that determined its shard."""
    token_index = routing.place(received.grams)[1] % len(received.grams)
    return (
        np.take_along_axis(received.grams, token_index[None], 0)[0].astype(np.uint8)
        % _N_SUBPARTITIONS
    )


def _context_entries(
    contexts: np.ndarray, counts: np.ndarray, mask: np.ndarray
) -> Entries:
    contexts = contexts.compress(mask)
    sort_indices, offsets = _group_by_hash(contexts)
    counts = counts.compress(mask)[sort_indices]
    total, ones, twos = (
        _sum_runs(values, offsets) for values in (counts, counts == 1, counts == 2)
    )
    return contexts[sort_indices[offsets[:-1]]], (
        total,
        ones,
        twos,
        np.diff(offsets) - ones - twos,
    )


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that make equal hashes adjacent, and the offsets of the resulting runs."""
    sort_indices, sorted_hashes = sort_hashes(hashes)
    return sort_indices, run_offsets(sorted_hashes)


def _sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, offsets[:-1], dtype=np.int64)
