"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word are a selector that specifies how many equal-width codes are
packed into the other 60 bits. An id is encoded as the id plus one. Code 0 is an escape: the id is
read from a separate list, so that a large id does not widen the adjacent codes. No word spans two
blocks of `IDS_PER_BLOCK` ids, so any range of blocks can be decoded from the block offsets alone.
"""

from dataclasses import dataclass

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets, segment_sums

IDS_PER_BLOCK = 512

# Codes per word and bits per code for each of the 16 Simple-8b selectors.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


@dataclass(frozen=True)
class EncodedBlocks:
    """Encoded ids, with word and escape counts per block."""

    words: np.ndarray
    escapes: np.ndarray
    n_words: np.ndarray
    n_escapes: np.ndarray


def encode(ids: np.ndarray, inline_bits: int = 15) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, escaping any whose code needs more than `inline_bits` bits."""
    is_escaped = ids >= (1 << min(inline_bits, 32)) - 1
    codes = (ids + 1) * ~is_escaped
    block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))

    best_selectors = _densest_selectors(codes, block_bounds)
    starts = _word_starts(best_selectors, block_bounds)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=16) * SELECTOR_WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        code_offsets = starts[word_indices]
        packed = words[word_indices]
        for lane in range(SELECTOR_COUNTS[selector]):
            packed |= codes[lane:][code_offsets].astype(np.uint64) << int(
                lane * SELECTOR_WIDTHS[selector]
            )
        words[word_indices] = packed
    n_words = np.diff(np.searchsorted(starts, block_bounds))
    return EncodedBlocks(
        words, ids[is_escaped], n_words, segment_sums(is_escaped, block_bounds)
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks into ids, unpacking all words with the same selector together."""
    selectors = (words >> 60).view(np.int64)
    bounds = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    codes = np.zeros(bounds[-1], np.uint32)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=16) * SELECTOR_WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(SELECTOR_WIDTHS[selector])
        code_offsets = bounds[word_indices]
        packed = words[word_indices]
        for lane in range(SELECTOR_COUNTS[selector]):
            codes[lane:][code_offsets] = (
                packed >> lane * width & (1 << width) - 1
            ).astype(np.uint32)
    ids = codes - 1
    ids[codes == 0] = escapes
    return ids


def _densest_selectors(codes: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most codes from each position, within its block."""
    widths = np.frexp(codes)[1].astype(np.uint8)
    # A sentinel width of 255 stops words from crossing a block boundary or the end of the input.
    lookahead_widths = np.append(widths, np.full(SELECTOR_COUNTS[0], 255, np.uint8))
    lookahead_widths[block_bounds] = 255

    selectors = np.full(len(codes), 15, np.uint8)
    max_widths = widths
    for selector in range(14, -1, -1):
        for lane in range(SELECTOR_COUNTS[selector + 1], SELECTOR_COUNTS[selector]):
            max_widths = np.maximum(
                max_widths, lookahead_widths[lane : lane + len(codes)]
            )
        fits = max_widths <= int(SELECTOR_WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the start position of each word under greedy packing, vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while positions.size:
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
