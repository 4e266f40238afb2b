"""Hash word n-grams and route each to the shard that counts and stores it.

A batch of n-grams is a matrix with one column per n-gram. Row 0 holds the hash of the last token
and row `k` the hash of the token `k` positions earlier, so the leading rows form the backoff n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import lengths_to_offsets, mix64, parent_indices, ranges
from aislewise.llm.tasks import chunk_slices, reuse_freed_memory
from aislewise.llm.text import Texts
from aislewise.sources.scratch import materialize

# Sentinel hashes for start-of-text padding, the end-of-text token and the empty context.
_START, _END, _EMPTY = 1, 2, 0x243F6A8885A308D3
_TOKENS_PER_BATCH = 1 << 18
# A context is hot if its frequency exceeds the tokens per shard divided by this value.
_HOT_CONTEXT_SHARD_DIVISOR = 4
# Maximum number of hot contexts per context length. Bounds the table sent to every task.
_MAX_HOT_CONTEXTS = 1 << 21
# Expected number of samples for a context at the hot threshold. Determines the sampling rate.
_SAMPLES_PER_HOT_CONTEXT = 64


def extract_ngrams(
    strings: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each token and the index of its text, in bounded batches.

    A text is tokenised into its ASCII-lowercased words followed by an end-of-text token.
    """
    reuse_freed_memory()
    words = Texts.of(pc.ascii_lower(strings)).words()
    padded_offsets = lengths_to_offsets(words.counts + order)
    positions = ranges(padded_offsets[:-1] + order - 1, words.counts + 1)
    text_indices = parent_indices(words.counts + 1)
    tokens = np.full(padded_offsets[-1], _START, np.uint64)
    tokens[positions] = np.insert(words.hashes(), words.bounds[1:], _END)
    for start in range(0, len(positions), _TOKENS_PER_BATCH):
        chunk = slice(start, start + _TOKENS_PER_BATCH)
        yield tokens[positions[chunk] - np.arange(order)[:, None]], text_indices[chunk]


def iter_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    """Yield the n-grams of every `text` value in a partition."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield from (
                grams for grams, _ in extract_ngrams(batch["text"][chunk], order)
            )


def context_hashes(grams: np.ndarray) -> list[np.ndarray]:
    """Return hashes of the `k` tokens before each n-gram's last token, for every `k` from 0."""
    contexts = [np.full(grams.shape[1], _EMPTY, np.uint64)]
    for preceding_tokens in grams[1:]:
        contexts.append(mix64(contexts[-1] + preceding_tokens))
    return contexts


def ngram_hashes(contexts: np.ndarray, last_tokens: np.ndarray) -> np.ndarray:
    """Return a hash of each n-gram that is independent of all context hashes."""
    return mix64(contexts - last_tokens)


def hash_to_range(hashes: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Map hashes to `[0, n)` using their high bits, which is much faster than modulo."""
    return ((hashes >> 32) * n >> 32).view(np.int64)


@dataclass(frozen=True)
class Routing:
    """Skew-aware partitioner that shards n-grams by their shortest non-hot context.

    All continuations of such a context are co-located, at every order. Continuations of a `hot`
    context are spread over `fan_outs` shards using one more token. The empty context is always hot.
    """

    n_shards: int
    hot: np.ndarray
    fan_outs: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Routing":
        """Build a routing from the table returned by `find_hot_contexts`."""
        hot_contexts, fan_outs = (
            table[name].to_numpy().view(np.uint64) for name in ("context", "fan_out")
        )
        n_shards = -(-int(fan_outs.max()) // _HOT_CONTEXT_SHARD_DIVISOR)
        sort_indices = np.argsort(hot_contexts)
        return cls(
            n_shards,
            hot_contexts[sort_indices],
            np.minimum(fan_outs[sort_indices], n_shards),
        )

    def place(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's shard and its number of hot contexts, starting from the empty one."""
        tokens, *remaining_tokens = *grams[1:], grams[0]
        shards = hash_to_range(tokens, self.n_shards)
        n_hot = np.ones(len(tokens), np.int8)
        rows = np.arange(len(tokens))
        contexts = np.uint64(_EMPTY)
        for length, next_tokens in enumerate(remaining_tokens, start=1):
            contexts = mix64(contexts + tokens)
            positions = self._firsts.take(hash_to_range(contexts, len(self._firsts)))
            unresolved = np.flatnonzero(self.hot.take(positions) < contexts)
            positions[unresolved] = np.searchsorted(self.hot[:-1], contexts[unresolved])
            matches = np.flatnonzero(self.hot.take(positions) == contexts)
            rows = rows[matches]
            contexts = contexts[matches]
            positions = positions[matches]
            tokens = next_tokens[rows]
            salted_shards = hash_to_range(contexts, self.n_shards) + hash_to_range(
                tokens, self.fan_outs[positions]
            )
            shards[rows], n_hot[rows] = salted_shards % self.n_shards, length + 1
        return shards, n_hot

    @cached_property
    def _firsts(self) -> np.ndarray:
        """Index giving the search start position in `hot` for each equal-width hash range."""
        bits = min(len(self.hot).bit_length() + 6, 24)
        return np.searchsorted(
            self.hot[:-1], np.arange(1 << bits, dtype=np.uint64) << 64 - bits
        )


def find_hot_contexts(
    texts: DataFrame, order: int, shard_tokens: int
) -> tuple[pa.Table, int]:
    """Return `context, fan_out` for contexts that would skew a shard, and the total token count.

    Hot contexts are estimated from a token sample. They affect only partitioning, never the counts.
    """
    hot_threshold = max(1, shard_tokens // _HOT_CONTEXT_SHARD_DIVISOR)
    sample = partial(
        _sample_contexts,
        order=order,
        stride=max(1, hot_threshold // _SAMPLES_PER_HOT_CONTEXT),
    )
    by_context = texts.mapInArrow(sample, "context bigint, n bigint").groupBy("context")
    empty_context_count = F.sum(F.when(F.col("context") == _EMPTY, F.col("n")))
    counts = materialize(
        by_context.agg(F.sum("n").alias("n")),
        n_tokens=F.zeroifnull(empty_context_count),
    )
    n_tokens = counts.metrics["n_tokens"]
    hot_df = counts.df.where(
        F.col("n") > max(hot_threshold, n_tokens // _MAX_HOT_CONTEXTS)
    )
    hot_table = hot_df.select(
        "context", F.ceil(F.col("n") / hot_threshold).alias("fan_out")
    ).toArrow()
    counts.discard()
    return hot_table or pa.table({"context": [_EMPTY], "fan_out": [1]}), n_tokens


def _sample_contexts(
    batches: Iterator[pa.RecordBatch], order: int, stride: int
) -> Iterator[pa.RecordBatch]:
    for grams in iter_partition_ngrams(batches, order):
        n_tokens = grams.shape[1]
        rng = np.random.default_rng(grams[0].sum())
        sampled = grams[
            :, rng.choice(n_tokens, rng.binomial(n_tokens, 1 / stride), False)
        ]
        contexts = np.concatenate([np.uint64([_EMPTY]), *context_hashes(sampled)[1:]])
        weights = np.append(n_tokens, np.full(len(contexts) - 1, stride))
        yield pa.record_batch({"context": contexts.view(np.int64), "n": weights})
