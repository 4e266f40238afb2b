"""Token ids from a `tokenizers` vocabulary file, many times faster than encoding text by text.

A tokenizer with a GPT-2 style split pattern never merges across the start of a word or across the
punctuation after it. Texts are split into pieces at those boundaries, and only the pieces missing
from the worker's cache go through the tokenizer. The cache key is a 64-bit hash of the piece.
"""

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from aislewise.llm.arrays import OpenAddressingTable, lengths_to_offsets, ranges
from aislewise.llm.tasks import CachedBroadcast, map_texts
from aislewise.llm.text import Texts, hash_ranges, byte_range_mask

# A worker resets its cache when it reaches this many pieces or this many token ids.
_REMEMBERED_PIECES = 1 << 21
_REMEMBERED_IDS = 1 << 24
_PIECES_AT_ONCE = 1 << 18
# The tokenizer's output takes about a kilobyte per piece.
_ENCODED_AT_ONCE = 1 << 12

# In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
_SURELY_VISIBLE = np.array(
    [b > 0x20 and b not in b"\xc2\xe1\xe2\xe3" for b in range(256)]
)
_CLOSING_MARK = np.array([b in b'.,;:!?)"#$%&*' for b in range(256)])
_PROBE = "It's  a test, isn't it?\n\nYes: 12 345.6 (über café)   done!!\tOK \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> CachedBroadcast:
    """Broadcast a `PieceEncoder` to the workers. Only the submitting process reads the file."""
    return CachedBroadcast(
        spark, PieceEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


def token_count(
    spark: SparkSession, tokenizer_path: str, text: Column | str = "text"
) -> Column:
    """Return the number of tokens in each text, or 0 for null."""
    encoder = broadcast_encoder(spark, tokenizer_path)

    def count_tokens(strings: pa.Array) -> dict:
        return {"n": np.diff(encoder.value.encode(strings)[1])}

    return map_texts(count_tokens, "n bigint", text)["n"]


class PieceEncoder:
    """Equivalent of `Tokenizer.encode(text, add_special_tokens=False)` that caches ids per piece.

    If a probe text shows that the tokenizer merges across split points, each text is one piece.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(
        self, strings: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and text offsets. `end_id`, if given, follows each text."""
        if self._tokenizer is None:
            self._load()
        texts = Texts.of(strings)
        starts, ends = self._pieces(texts)
        chunks = [
            slice(i, i + _PIECES_AT_ONCE)
            for i in range(0, len(starts), _PIECES_AT_ONCE)
        ]
        encoded = [
            self._recall(texts.data, starts[chunk], ends[chunk]) for chunk in chunks
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        offsets = lengths_to_offsets(counts)[np.searchsorted(starts, texts.bounds)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self) -> None:
        # A task has one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Release memory the worker may still hold from earlier tasks before allocating more.
        pa.default_memory_pool().release_unused()
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Added tokens are split off first, so the whitespace before one must not be split.
        self._opens_word = _SURELY_VISIBLE.copy()
        self._opens_word[[token.encode()[0] for token in added_tokens]] = False
        probe = " x \n\n".join([_PROBE, *added_tokens, _PROBE])
        self._may_cut = True
        self._may_cut = (
            self.encode(pa.array([probe]))[0].tolist() == self._tokenize([probe])[0]
        )

    def _forget(self) -> None:
        self._slots = self._places = self._ids = None
        self._slots = OpenAddressingTable(_REMEMBERED_PIECES)
        # Per slot, the offset (high 32 bits) and count (low 32 bits) of its ids; -1 if not cached.
        self._places = np.full(len(self._slots), -1, np.int64)
        # Only the pages that are written to use physical memory.
        self._ids = np.empty(2 * _REMEMBERED_IDS, self._id_type)
        self._n_pieces = self._n_ids = 0

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
            prev_byte = data[candidates - 1]
            byte = data[candidates]
            next_byte = data[candidates + 1]
            starts_word = ((byte == 0x20) | (byte == 0x0A)) & self._opens_word[
                next_byte
            ]
            is_boundary[candidates] = starts_word | (
                _CLOSING_MARK[byte] & byte_range_mask(prev_byte | 0x20, "a", "z")
            )
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = boundaries[1:].copy()
        ends[np.searchsorted(ends, texts.bounds[1:])] -= 1
        return starts, ends

    def _recall(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
        if (
            self._n_pieces + len(starts) > _REMEMBERED_PIECES
            or self._n_ids > _REMEMBERED_IDS
        ):
            self._forget()
        slots = self._slots.find(hash_ranges(data, starts, ends), insert=True)
        entries = self._places[slots]
        misses = np.flatnonzero(entries < 0)
        if misses.size:
            unique_misses = misses[np.unique(slots[misses], return_index=True)[1]]
            view = memoryview(data)
            spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
            self._learn(
                slots[unique_misses],
                [str(view[start:end], "utf-8") for start, end in spans],
            )
            entries[misses] = self._places[slots[misses]]
        counts = entries & 0xFFFFFFFF
        return self._ids[ranges(entries >> 32, counts)].astype(np.uint32), counts

    def _learn(self, slots: np.ndarray, pieces: list[str]) -> None:
        encoded = self._tokenize(pieces)
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = self._n_ids + lengths_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._places[slots] = offsets[:-1] << 32 | counts
        self._n_pieces, self._n_ids = self._n_pieces + len(pieces), int(offsets[-1])

    def _tokenize(self, pieces: list[str]) -> list[list[int]]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batch_starts = range(0, len(pieces), _ENCODED_AT_ONCE)
        return [
            encoding.ids
            for i in batch_starts
            for encoding in encode(pieces[i : i + _ENCODED_AT_ONCE])
        ]
