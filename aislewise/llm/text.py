"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.llm.arrays import mix64, ranges

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Spans of up to this many bytes use the vectorised hash, which reads eight bytes at a time.
_SHORT_SPAN_BYTES = 32
# Non-ASCII punctuation as (UTF-8 prefix, byte length): Latin-1 signs, General and CJK Punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Texts:
    """The concatenated bytes of a batch of texts, with offsets. Each text ends in a terminator."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, terminator: str = "\n") -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        filled = strings.cast(pa.string()).fill_null("")
        _, offsets, data = pc.binary_join_element_wise(filled, "", terminator).buffers()
        bounds = np.frombuffer(offsets, np.int32, len(strings) + 1).astype(np.int64)
        return cls(np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds)

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by `mask`, which must exclude terminators."""
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> "Spans":
        """Split the texts on ASCII whitespace."""
        return self.runs((self.data != 0x20) & ~byte_range_mask(self.data, "\t", "\r"))

    def lines(self) -> "Spans":
        """Split the texts on line feeds. Every text has at least one line."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.append(0, ends + 1)[:-1]
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges. The spans of text `t` are at indices `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return hash_ranges(self.data, self.starts, self.ends)


def byte_range_mask(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the characters `first` and `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and non-ASCII characters, except common punctuation."""
    is_letter = byte_range_mask(data | 0x20, "a", "z") | (data >= 0x80)
    for prefix, length in _MULTIBYTE_PUNCTUATION:
        matches = np.flatnonzero(data == prefix[0])
        matches = matches[data[matches + len(prefix) - 1] == prefix[-1]]
        is_letter[ranges(matches, np.full(len(matches), length))] = False
    return is_letter


def terms(strings: pa.Array) -> Spans:
    """Extract lowercased alphanumeric terms, so that matching ignores case and punctuation."""
    texts = Texts.of(pc.utf8_lower(strings))
    return texts.runs(letter_mask(texts.data) | byte_range_mask(texts.data, "0", "9"))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte range."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * _HASH_MULTIPLIER)

    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_bytes)
        pending = pending[remaining > 8]
    view = memoryview(padded)
    long_ranges = zip(starts[pending].tolist(), ends[pending].tolist())
    digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_ranges)
    hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + n_windows]
    return mix64(windows)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of the windows that fit within a single list, and the count per list."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return ranges(bounds[:-1], counts), counts
