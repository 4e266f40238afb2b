"""Feature extraction for non-blank lines of text. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import mix64, parent_indices, run_start_mask, segment_sums
from aislewise.llm.text import (
    Texts,
    hash_ranges,
    byte_range_mask,
    window_hashes,
    window_starts,
)

N_LEVELS = 8

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = b".?!\"')"
# Lower edges of bins 1 to 7 for a line's word count, mean word length and ratio features.
_WORD_COUNT_BIN_EDGES = (2, 3, 5, 8, 14, 25, 50)
_LENGTH_BIN_EDGES = (2, 3, 4, 6, 7.5, 10, 15)
_RATIO_BIN_EDGES = (0.001, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. Text `t` has lines `bounds[t]` to `bounds[t + 1]`.

    `numbers` holds each line's index within its text, counting blank lines too. `counts` maps each
    feature name to one integer per line.
    """

    bounds: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, strings: pa.Array) -> "Lines":
        """Compute line features for a batch of complete texts."""
        texts = Texts.of(strings)
        data = texts.data
        words = texts.words()
        all_lines = texts.lines()
        first_word_idx = np.append(
            np.searchsorted(words.starts, all_lines.starts), len(words.starts)
        )
        non_blank_idx = np.flatnonzero(np.diff(first_word_idx))
        word_bounds = np.append(first_word_idx[non_blank_idx], len(words.starts))
        starts = all_lines.starts[non_blank_idx]
        ends = all_lines.ends[non_blank_idx]
        bounds = np.searchsorted(non_blank_idx, all_lines.bounds)
        text_idx = parent_indices(np.diff(bounds))

        def count_per_line(mask: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(mask), np.append(starts, len(data)))
            )

        hashes = words.hashes()
        repeats_previous = ~run_start_mask(hashes)
        repeats_previous[word_bounds[:-1]] = False
        word_bytes = segment_sums(words.ends - words.starts, word_bounds)
        counts = {
            "n_words": np.diff(word_bounds),
            "word_chars": word_bytes - count_per_line(data & 0xC0 == 0x80),
            "n_symbols": count_per_line(_byte_mask(data, _SYMBOLS)),
            "n_dup_lines": _duplicate_mask(hash_ranges(data, starts, ends), text_idx),
            "n_repeat_words": segment_sums(
                _repeated_window_mask(hashes, words.bounds), word_bounds
            ),
            "n_echoes": segment_sums(repeats_previous, word_bounds),
            "n_capitals": count_per_line(byte_range_mask(data, "A", "Z")),
            "n_digits": count_per_line(byte_range_mask(data, "0", "9")),
            "n_shouts": count_per_line(data == ord("!")),
            # Latin-1 symbols, such as the copyright sign and middle dot, have UTF-8 lead byte 0xC2.
            "n_signs": count_per_line(data == 0xC2),
            "ends_sentence": _byte_mask(
                data[words.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
            ),
        }
        return cls(bounds, non_blank_idx - all_lines.bounds[text_idx], counts)

    def levels(self) -> np.ndarray:
        """Return the bin index of each feature for each line."""
        counts = self.counts
        n_words = counts["n_words"]
        n_chars = counts["word_chars"]
        ratios = [
            counts[name] / n_words
            for name in ("n_repeat_words", "n_echoes", "n_symbols")
        ]
        ratios += [
            counts[name] / n_chars for name in ("n_capitals", "n_digits", "n_shouts")
        ]
        return np.array(
            [
                np.digitize(n_words, _WORD_COUNT_BIN_EDGES),
                np.digitize(n_chars / n_words, _LENGTH_BIN_EDGES),
                *(np.digitize(ratio, _RATIO_BIN_EDGES) for ratio in ratios),
                *(
                    counts[name] > 0
                    for name in ("n_dup_lines", "n_signs", "ends_sentence")
                ),
            ]
        )


def _byte_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in characters])


def _duplicate_mask(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(hashes + mix64(text_idx.view(np.uint64)), return_index=True)[1]
    ] = False
    return is_duplicate


def _repeated_window_mask(
    hashes: np.ndarray, bounds: np.ndarray, width: int = 3
) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text."""
    starts, n_windows = window_starts(bounds, width)
    salts = np.repeat(mix64(np.arange(len(n_windows), dtype=np.uint64)), n_windows)
    keys = window_hashes(hashes, width)[starts] + salts
    sort_order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_start_mask(keys[sort_order]))
    covered = np.zeros(len(hashes), bool)
    covered[
        starts[sort_order[np.append(duplicate_idx, duplicate_idx - 1)], None]
        + np.arange(width)
    ] = True
    return covered
