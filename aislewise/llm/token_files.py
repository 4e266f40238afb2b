"""Read and write a tokenised corpus as Simple-8b files, in ascending `doc_id` order.

Files are little-endian, with the following layout:

    header      magic, then as int64: document count, block count, bytes per escape
    documents   per document as int64: doc_id, 1 if doc_id is not null, token count
    offsets     per block plus a final end entry, as int64: word offset, escape offset
    words       uint64
    escapes     uint16 or uint32

Every task attempt writes unique file names, and a file is committed only once it is listed in the
`manifest` Parquet table in the same folder. A lost executor leaves at worst an orphaned file.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.llm import simple8b
from aislewise.llm.arrays import lengths_to_offsets, run_offsets
from aislewise.llm.simple8b import IDS_PER_BLOCK
from aislewise.llm.tasks import (
    CachedBroadcast,
    arrow_path,
    to_binary_lists,
    chunk_slices,
    sanitise_text,
)
from aislewise.llm.tokenizing import broadcast_encoder
from aislewise.session import get_shuffle_partitions
from aislewise.sources import files
from aislewise.sources.tables import read_table

MAGIC = b"S8BIDS01"
_HEADER_FORMAT = "<8s3q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MANIFEST_SCHEMA = (
    "part bigint, name string, ids_before_in_part bigint, n_docs bigint, n_ids bigint"
)
_IDS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    file_ids: int = 1 << 25,
) -> DataFrame:
    """Tokenise `doc_id, text` into a new folder and return its manifest, one row per file.

    Each row is one document, terminated by `end_id`; a null or empty text produces only that id.
    Rows with the same `doc_id` are ordered by text hash, and null `doc_id` values sort first.
    Files roll over between documents after reaching `file_ids` ids, so a document is never split.
    Other columns are ignored, and empty input produces an empty manifest. Raises `FileExistsError`
    if the folder already contains a committed corpus.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(
        _write_partition,
        folder=files.qualify_path(spark, folder),
        encoder=broadcast_encoder(spark, tokenizer_path),
        end_id=end_id,
        file_ids=file_ids,
    )
    manifest = sorted_texts.withColumn("text", sanitise_text()).mapInArrow(
        write, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return `name, start, n_docs, n_ids` per file, where `start` is its global token offset."""
    manifest = read_table(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)
    # This unpartitioned window processes only one row per write task.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select(
        "part", F.zeroifnull(F.sum("n").over(preceding_parts)).alias("ids_before_part")
    )
    start = F.col("ids_before_part") + F.col("ids_before_in_part")
    return manifest.join(parts, "part").select(
        "name", start.alias("start"), "n_docs", "n_ids"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `doc_id, start, n_tokens, ids` per document, with `ids` as little-endian uint32 bytes.

    `start` is the document's global token offset.
    """
    manifest = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    read = partial(_read_partition, folder=files.qualify_path(spark, folder))
    return manifest.mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """A random-access reader that decodes only the blocks covering a requested range of ids."""

    def __init__(self, source: pa.NativeFile):
        header = source.read(_HEADER_BYTES)
        if len(header) < _HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError("Not a Simple-8b token file")
        _, n_docs, n_blocks, escape_bytes = struct.unpack(_HEADER_FORMAT, header)
        doc_ids, has_id, lengths = (
            np.frombuffer(source.read(24 * n_docs), "<i8").reshape(-1, 3).T
        )
        self.doc_ids = pa.array(doc_ids.copy(), mask=has_id == 0)
        self.bounds = lengths_to_offsets(lengths)
        self._offsets = np.frombuffer(source.read(16 * (n_blocks + 1)), "<i8").reshape(
            -1, 2
        )
        self._source = source
        self._escape_type = np.dtype(f"<u{escape_bytes}")
        self._words_at = source.tell()
        self._escapes_at = self._words_at + 8 * self._offsets[-1, 0]
        if source.size() != self._escapes_at + escape_bytes * self._offsets[-1, 1]:
            raise ValueError("The token file is cut short or damaged")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids at positions `[start, stop)`."""
        start_block = start // IDS_PER_BLOCK
        stop_block = -(-stop // IDS_PER_BLOCK)
        word_range, escape_range = self._offsets[[start_block, stop_block]].T
        words = self._read(self._words_at, np.dtype("<u8"), *word_range)
        escapes = self._read(self._escapes_at, self._escape_type, *escape_range)
        base_offset = start_block * IDS_PER_BLOCK
        return simple8b.decode(words, escapes)[start - base_offset : stop - base_offset]

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, stop: int
    ) -> np.ndarray:
        n_bytes = (stop - start) * dtype.itemsize
        offset = section_offset + start * dtype.itemsize
        return np.frombuffer(self._source.read_at(n_bytes, offset), dtype)


class _TokenFileBuffer:
    """Buffers the encoded contents of one token file until it is written."""

    def __init__(self):
        self.n_docs = self.n_ids = 0
        self._documents = []
        self._blocks = []
        self._uncoded = np.empty(0, np.uint32)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(np.column_stack([doc_ids.fill_null(0), has_id, lengths]))
        self.n_docs, self.n_ids = self.n_docs + len(lengths), self.n_ids + len(ids)
        self._uncoded = np.append(self._uncoded, ids)
        if len(self._uncoded) >= _IDS_PER_BATCH:
            self._code(len(self._uncoded) // IDS_PER_BLOCK * IDS_PER_BLOCK)

    def write(self, sink: pa.NativeFile) -> None:
        self._code(len(self._uncoded))
        n_words = np.concatenate([blocks.n_words for blocks in self._blocks])
        n_escapes = np.concatenate([blocks.n_escapes for blocks in self._blocks])
        escapes = np.concatenate([blocks.escapes for blocks in self._blocks])
        escapes = escapes.astype("<u2" if escapes.max(initial=0) < 1 << 16 else "<u4")
        sink.write(
            struct.pack(
                _HEADER_FORMAT, MAGIC, self.n_docs, len(n_words), escapes.itemsize
            )
        )
        offsets = np.column_stack(
            [lengths_to_offsets(n_words), lengths_to_offsets(n_escapes)]
        )
        for section in (
            *self._documents,
            offsets,
            *(blocks.words for blocks in self._blocks),
        ):
            sink.write(section.astype("<u8").tobytes())
        sink.write(escapes.tobytes())

    def _code(self, n_ids: int) -> None:
        self._blocks.append(simple8b.encode(self._uncoded[:n_ids]))
        self._uncoded = self._uncoded[n_ids:]


def _iter_file_buffers(
    batches: Iterator[pa.RecordBatch],
    encoder: CachedBroadcast,
    end_id: int,
    file_ids: int,
) -> Iterator[_TokenFileBuffer]:
    buffer = _TokenFileBuffer()
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            ids, bounds = encoder.value.encode(batch["text"][chunk], end_id)
            buffer.add(batch["doc_id"][chunk], ids, np.diff(bounds))
            if buffer.n_ids >= file_ids:
                yield buffer
                buffer = _TokenFileBuffer()
    if buffer.n_docs:
        yield buffer


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: CachedBroadcast,
    end_id: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    file_system, path = arrow_path(folder)
    partition_id = TaskContext.get().partitionId()
    n_ids_written = 0
    for file_index, buffer in enumerate(
        _iter_file_buffers(batches, encoder, end_id, file_ids)
    ):
        name = f"ids-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.s8b"
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as sink:
            buffer.write(sink)
        entry = {
            "part": partition_id,
            "name": name,
            "ids_before_in_part": n_ids_written,
        }
        yield pa.RecordBatch.from_pylist(
            [{**entry, "n_docs": buffer.n_docs, "n_ids": buffer.n_ids}]
        )
        n_ids_written += buffer.n_ids


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = arrow_path(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{path}/{entry['name']}") as source:
            token_file = TokenFile(source)
            for start_doc, stop_doc in pairwise(
                run_offsets(token_file.bounds[:-1] // _IDS_PER_BATCH)
            ):
                bounds = token_file.bounds[start_doc : stop_doc + 1]
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[start_doc:stop_doc],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_lists(
                            token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                )
