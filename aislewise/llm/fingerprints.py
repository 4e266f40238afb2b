"""Exact counting of a corpus's frequent phrases using Rabin-Karp fingerprints.

1. Texts are stored as blocks of words, so a block id and a word offset identify an occurrence.
2. Polynomial prefix hashes give each n-gram in a block its fingerprint. Occurrences with equal
   fingerprints are compared word by word and merged into one entry: fingerprint, count and pointer.
3. Entries are shuffled and summed by fingerprint. Collisions can only inflate a total, so no
   frequent phrase is missed. Once a fingerprint is known to be frequent, its entries are emitted
   instead of being retained.
4. Pointers of frequent fingerprints are shuffled back to their blocks, and only those phrases are
   decoded. Aggregating them by text resolves any collisions.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    lengths_to_offsets,
    group_indices,
    mix64,
    ranges,
    run_offsets,
)
from aislewise.llm.packets import PACKETS, Exchange, Records
from aislewise.llm.tasks import to_binary_lists, chunk_slices
from aislewise.llm.text import Texts, hash_ranges
from aislewise.operators.joins import KeyedTable
from aislewise.session import eager_shuffle_cleanup
from aislewise.sources.scratch import materialize

# Segment delimiters, which phrases never cross, and word separators.
_PIECE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_IS_DELIMITER_BYTE = np.array([byte in _PIECE_ENDS for byte in range(256)])
_IS_WORD_BYTE = np.array([byte not in _PIECE_ENDS + _BLANKS for byte in range(256)])
_SPACE, _LINE_FEED = b" \n"

# Polynomial hashes are computed modulo 2 ** 64, where an odd base is invertible.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Per-task buffer limit for words or fingerprints, as a multiple of the block size.
_MAX_BUFFERED_BLOCKS = 4

_BLOCK_SCHEMA = "lang string, n_words bigint, text binary"
_POINTER_DTYPES = {"block": np.int64, "pointer": np.int64, "count": np.int64}
_ENTRY_DTYPES = {"fingerprint": np.uint32, **_POINTER_DTYPES}
_PHRASE_SCHEMA = "lang string, phrase string, count bigint"


@dataclass(frozen=True)
class Block:
    """A buffer of words, each terminated by a space, or by a line feed at the end of a segment."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, text: bytes | pa.Buffer) -> "Block":
        """Build a block from normalised text by locating its word boundaries."""
        data = np.frombuffer(text, np.uint8)
        return cls(
            data,
            np.append(0, np.flatnonzero((data == _SPACE) | (data == _LINE_FEED)) + 1),
        )

    def entries(
        self, n_owned_words: int, max_length: int, salt: int, fingerprint_bits: int
    ) -> Iterator[tuple]:
        """Yield the fingerprints, counts and first offsets of the distinct phrases of each length.

        Only phrases that start within the first `n_owned_words` words are counted.
        """
        words = to_binary_lists(
            np.where(self.data == _LINE_FEED, _SPACE, self.data), self.bounds
        )
        word_ids = words.dictionary_encode().indices.to_numpy()
        word_hashes = hash_ranges(
            self.data, self.bounds[:-1], self.bounds[1:] - 1
        ) + np.uint64(salt)
        prefix_hashes = np.append(
            np.uint64(0), np.cumsum(word_hashes * _powers(_HASH_BASE, len(word_hashes)))
        )
        inverse_powers = _powers(_HASH_BASE_INVERSE, n_owned_words)
        has_next_word = self.data[self.bounds[1:] - 1] == _SPACE

        starts = np.arange(n_owned_words)
        for length in range(1, max_length + 1):
            ngram_hashes = (
                prefix_hashes[starts + length] - prefix_hashes[starts]
            ) * inverse_powers[starts]
            fingerprints = mix64(mix64(ngram_hashes) >> 64 - fingerprint_bits)
            order = _argsort_by_high_bits(fingerprints)
            runs = run_offsets(
                *(word_ids[starts[order] + offset] for offset in range(length))
            )
            counts = np.zeros(len(starts), np.int64)
            counts[order[runs[:-1]]] = np.diff(runs)
            first_indices = np.flatnonzero(counts)
            yield fingerprints[first_indices], counts[first_indices], starts[
                first_indices
            ]
            starts = starts[has_next_word[starts + length - 1]]

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of the phrases with the given word offsets and lengths in words."""
        n_bytes = self.bounds[starts + lengths] - self.bounds[starts] - 1
        phrase_bytes = self.data[ranges(self.bounds[starts], n_bytes)]
        return to_binary_lists(phrase_bytes, lengths_to_offsets(n_bytes)).view(
            pa.string()
        )


def count_phrases(
    texts: DataFrame,
    min_count: int,
    max_length: int,
    block_words: int,
    fingerprint_bits: int,
) -> tuple[KeyedTable, KeyedTable]:
    """Return frequent `lang, phrase, count` and word totals `lang, n` for non-null `lang, text`."""
    blocks_df = texts.mapInArrow(
        partial(_split_into_blocks, size=block_words, overlap=max_length - 1),
        _BLOCK_SCHEMA,
    )
    blocks_with_ids = blocks_df.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks_with_ids, n_words=F.zeroifnull(F.sum("n_words")))
    n_buckets = math.ceil(
        max_length * blocks.metrics["n_words"] / block_words / _MAX_BUFFERED_BLOCKS
    )
    entry_exchange = Exchange.of(_ENTRY_DTYPES, max(n_buckets, 1))
    pointer_exchange = Exchange.of(_POINTER_DTYPES, blocks.count | 1)

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows(batch)):
            salt = xxhash.xxh3_64_intdigest(row["lang"].encode())
            entries = Block.of(row["text"]).entries(
                row["n_words"], max_length, salt, fingerprint_bits
            )
            for extra_words, (fingerprints, counts, starts) in enumerate(entries):
                records = {
                    "fingerprint": fingerprints.astype(np.uint32),
                    "block": np.full(len(starts), row["block"]),
                    "pointer": extra_words * block_words + starts,
                    "count": counts,
                }
                yield entry_exchange.send(
                    (fingerprints >> 32) % entry_exchange.n_buckets, records
                )

    def emit_frequent_pointers(
        packets: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entry_chunks = map(entry_exchange.receive, packets)
        for frequent in filter_frequent_entries(
            entry_chunks, min_count, _MAX_BUFFERED_BLOCKS * block_words
        ):
            yield pointer_exchange.send(
                frequent["block"] % pointer_exchange.n_buckets, frequent
            )

    def decode_phrases(packets: pa.Table, block_table: pa.Table) -> pa.Table:
        entries = pointer_exchange.receive(packets)
        tables = []
        for row in _rows(block_table):
            entry_indices = np.flatnonzero(entries["block"] == row["block"])
            extra_words, starts = np.divmod(
                entries["pointer"][entry_indices], block_words
            )
            phrases = Block.of(row["text"]).spell(starts, extra_words + 1)
            columns = [
                pa.repeat(row["lang"], len(entry_indices)),
                phrases,
                entries["count"][entry_indices],
            ]
            tables.append(pa.table(columns, ["lang", "phrase", "count"]))
        return pa.concat_tables(tables)

    bucketed_blocks = blocks.df.withColumn(
        "bucket", F.pmod("block", pointer_exchange.n_buckets).cast("int")
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        by_fingerprint = entry_exchange.deliver(
            blocks.df.mapInArrow(emit_entries, PACKETS)
        )
        pointers = materialize(
            by_fingerprint.applyInArrow(emit_frequent_pointers, PACKETS)
        )
        by_block = pointer_exchange.deliver(pointers.df).cogroup(
            pointer_exchange.grouped(bucketed_blocks)
        )
        by_phrase = by_block.applyInArrow(decode_phrases, _PHRASE_SCHEMA).groupBy(
            "lang", "phrase"
        )
        exact_counts = by_phrase.agg(F.sum("count").alias("count")).where(
            F.col("count") >= min_count
        )
        phrases = KeyedTable.computed(exact_counts, "lang", "phrase")
    word_counts = KeyedTable.computed(
        blocks.df.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang"
    )
    blocks.discard()
    pointers.discard()
    return phrases, word_counts


def filter_frequent_entries(
    entry_chunks: Iterable[Records], min_count: int, batch_size: int
) -> Iterator[Records]:
    """Yield the pointers and counts of entries whose fingerprint totals at least `min_count`.

    Entries are aggregated in batches of about `batch_size`. Only those whose fingerprint is still
    below the threshold carry over to the next batch, so a phrase that occurs in every block uses no
    more memory than a rare one.
    """
    entries = {name: np.empty(0, dtype) for name, dtype in _ENTRY_DTYPES.items()}
    frequent_fingerprints, is_frequent = entries["fingerprint"], np.empty(0, bool)
    for batch in _batch_entries(entry_chunks, batch_size):
        frequent_fingerprints = np.union1d(
            frequent_fingerprints, entries["fingerprint"][is_frequent]
        )
        entries = {
            name: np.concatenate(
                [previous[~is_frequent], *(chunk[name] for chunk in batch)]
            )
            for name, previous in entries.items()
        }
        is_frequent = (
            _fingerprint_totals(entries["fingerprint"], entries["count"]) >= min_count
        )
        is_frequent |= np.isin(entries["fingerprint"], frequent_fingerprints)
        frequent_indices = np.flatnonzero(is_frequent)
        yield {name: entries[name][frequent_indices] for name in _POINTER_DTYPES}


def _batch_entries(
    entry_chunks: Iterable[Records], size: int
) -> Iterator[list[Records]]:
    batch, n_entries = [], 0
    for entries in entry_chunks:
        batch.append(entries)
        n_entries += len(entries["count"])
        if n_entries >= size:
            yield batch
            batch, n_entries = [], 0
    if n_entries:
        yield batch


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    return (table.slice(i, 1).to_pylist()[0] for i in range(table.num_rows))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def _argsort_by_high_bits(hashes: np.ndarray) -> np.ndarray:
    """Sort hashes with their indices packed in the low bits; several times faster than `argsort`."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    return (np.sort(packed) & index_mask).view(np.int64)


def _fingerprint_totals(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each entry, the total count of all entries with the same 32-bit fingerprint."""
    order = _argsort_by_high_bits(fingerprints.astype(np.uint64) << 32)
    runs = run_offsets(fingerprints[order])
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.diff(lengths_to_offsets(counts[order])[runs]), np.diff(runs)
    )
    return totals


def _normalise_texts(strings: pa.Array) -> tuple[bytes, int]:
    """Return the ASCII-lowercased texts in `Block` format, and their total word count."""
    texts = Texts.of(pc.ascii_lower(strings))
    keep_mask = _IS_WORD_BYTE[texts.data]
    word_ends = texts.runs(keep_mask).ends
    data = texts.data.copy()
    data[word_ends] = np.where(
        np.logical_or.reduceat(_IS_DELIMITER_BYTE[data], word_ends), _LINE_FEED, _SPACE
    )
    keep_mask[word_ends] = True
    return data[keep_mask].tobytes(), len(word_ends)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield single-language blocks of up to `size` owned words, plus the next `overlap` words."""
    buffers = defaultdict(list)
    buffered_word_counts = Counter()

    def flush(lang: str) -> Iterator[pa.RecordBatch]:
        words = Block.of(b"".join(buffers.pop(lang, ())))
        n_words = buffered_word_counts.pop(lang, 0)
        for first_word in range(0, n_words, size):
            start, end = words.bounds[
                [first_word, min(first_word + size + overlap, n_words)]
            ]
            n_owned_words = min(size, n_words - first_word)
            text = words.data[start:end].tobytes()
            yield pa.record_batch(
                {"lang": [lang], "n_words": [n_owned_words], "text": [text]}
            )

    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        langs = chunk["lang"].dictionary_encode()
        for lang_id, row_indices in group_indices(langs.indices.to_numpy()):
            lang = langs.dictionary[lang_id].as_py()
            text, n_words = _normalise_texts(chunk["text"].take(row_indices))
            if buffered_word_counts[lang] + n_words > size:
                yield from flush(lang)
            buffers[lang].append(text)
            buffered_word_counts[lang] += n_words
        while buffered_word_counts.total() > _MAX_BUFFERED_BLOCKS * size:
            yield from flush(max(buffered_word_counts, key=buffered_word_counts.get))
    for lang in list(buffers):
        yield from flush(lang)
