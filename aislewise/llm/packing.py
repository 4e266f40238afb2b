"""Pack tokenised documents into training sequences, splitting only those too long to fit."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aislewise.llm import bin_completion
from aislewise.llm.arrays import lengths_to_offsets, parent_indices, ranges
from aislewise.llm.tasks import (
    CachedBroadcast,
    to_binary_lists,
    chunk_slices,
    flatten_binary_lists,
    sanitise_text,
)
from aislewise.llm.tokenizing import broadcast_encoder

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"
_SEQUENCE_SCHEMA = f"sequence_id bigint, pieces array<struct<{_PIECE_SCHEMA}, offset bigint>>, ids binary"
_SEQUENCES_PER_BATCH = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    length: int = 1024,
    group_bytes: int = 32 << 20,
    group_docs: int = 16_384,
    steps_per_piece: int | None = 2,
) -> DataFrame:
    """Return one `sequence_id, pieces, ids` row per packed sequence of at most `length` token ids.

    `ids` holds little-endian uint32 bytes. `pieces` lists `doc_id, piece, start, length, offset` in
    order. Only documents longer than `length` ids are split, and all their pieces but the first are
    full length. Pieces are hash-partitioned into groups of about `group_bytes` of text or
    `group_docs` documents. Each group is packed by bin completion, with a search budget of
    `steps_per_piece` steps per piece; `None` searches for the group's optimum without a limit. The
    token ids are shuffled once.

    Every input row is a document terminated by `end_id`, including duplicates and rows with a null
    `doc_id`. Null or empty text yields only `end_id`. Pieces of equal length are placed in `doc_id`
    order. Other columns are ignored, and empty input produces no sequences.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one id")
    n_docs, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    n_groups = max(1, math.ceil(n_bytes / group_bytes), math.ceil(n_docs / group_docs))
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    id_type = np.min_scalar_type(max_id)

    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    split_docs = partial(
        _split_into_pieces,
        encoder=encoder,
        end_id=end_id,
        length=length,
        id_type=id_type,
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    pieces = texts.mapInArrow(split_docs, f"{_PIECE_SCHEMA}, copy bigint, ids binary")

    def pack_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _build_sequences(
            key[0].as_py() << 32, batches, length, steps_per_piece, id_type
        )
        # The Python worker is reused, so release this group's memory for later tasks.
        pa.default_memory_pool().release_unused()

    group_id = F.pmod(F.xxhash64("doc_id", "piece", "copy"), n_groups).cast("int")
    partitioned = pieces.withColumn("group", group_id).repartitionById(
        n_groups, "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 of its slice of the sequence's ids."""
    checksummed_pieces = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids_crc32",
            F.crc32(F.substring("ids", piece["offset"] * 4 + 1, piece["length"] * 4)),
        ),
    )
    return sequences.select("sequence_id", F.inline(checksummed_pieces)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: CachedBroadcast,
    end_id: int,
    length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        salts = _occurrence_index(batch["doc_id"].fill_null(0).to_numpy())
        for chunk in chunk_slices(batch["text"]):
            ids, doc_offsets = encoder.value.encode(batch["text"][chunk], end_id)
            n_ids = np.diff(doc_offsets)
            n_pieces = -(-n_ids // length)
            doc_index = parent_indices(n_pieces)
            piece_index = ranges(0, n_pieces)
            start = np.maximum(
                n_ids[doc_index] - (n_pieces[doc_index] - piece_index) * length, 0
            )
            piece_offsets = np.append(doc_offsets[doc_index] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": np.diff(piece_offsets),
                    "copy": salts[chunk][doc_index],
                    "ids": to_binary_lists(ids.astype(id_type), piece_offsets),
                }
            )


def _occurrence_index(doc_ids: np.ndarray) -> np.ndarray:
    """Count each id's earlier occurrences, used as a salt so duplicate ids do not skew a group."""
    sort_indices = np.argsort(doc_ids, kind="stable")
    occurrences = np.empty(len(doc_ids), np.int64)
    occurrences[sort_indices] = np.arange(len(sort_indices)) - np.searchsorted(
        doc_ids[sort_indices], doc_ids[sort_indices]
    )
    return occurrences


def _build_sequences(
    first_sequence_id: int,
    batches: Iterator[pa.RecordBatch],
    length: int,
    steps_per_piece: int | None,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    sort_keys = [(name, "ascending") for name in ("length", "doc_id", "piece", "ids")]
    group = pa.Table.from_batches(batches).combine_chunks().sort_by(sort_keys)
    sizes = group["length"].to_numpy()
    short_sizes = sizes[sizes < length]
    bins = bin_completion.pack_bins(
        short_sizes, length, steps_per_piece and steps_per_piece * len(short_sizes)
    )
    bins += [(length,)] * (len(sizes) - len(short_sizes))

    # Assign the n-th shortest piece to the n-th smallest slot across all bins.
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    row_indices = np.argsort(np.argsort(slot_sizes, kind="stable"))
    bin_offsets = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    for first_bin in range(0, len(bins), _SEQUENCES_PER_BATCH):
        batch_offsets = bin_offsets[first_bin : first_bin + _SEQUENCES_PER_BATCH + 1]
        pieces = group.take(row_indices[batch_offsets[0] : batch_offsets[-1]])
        batch_offsets = batch_offsets - batch_offsets[0]
        id_offsets = lengths_to_offsets(pieces["length"].to_numpy())
        offsets_in_sequence = id_offsets[:-1] - np.repeat(
            id_offsets[batch_offsets[:-1]], np.diff(batch_offsets)
        )
        piece_metadata = pieces.select(["doc_id", "piece", "start", "length"])
        piece_metadata = (
            piece_metadata.append_column("offset", [offsets_in_sequence])
            .to_struct_array()
            .combine_chunks()
        )
        ids = flatten_binary_lists(pieces["ids"], id_type).astype("<u4")
        yield pa.record_batch(
            {
                "sequence_id": first_sequence_id
                + first_bin
                + np.arange(len(batch_offsets) - 1),
                "pieces": pa.ListArray.from_arrays(
                    batch_offsets.astype(np.int32), piece_metadata
                ),
                "ids": to_binary_lists(ids, id_offsets[batch_offsets]),
            }
        )
