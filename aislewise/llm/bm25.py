"""A BM25 inverted index with block-max WAND search, vectorized across queries.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), and for
blocks aligned by item ID, Dimopoulos, Nepomnyachiy and Suel (WSDM 2013). Weights are normalised by
each item's self-score, so one threshold works for both long and short items: a score of 1 means
that the query contains all of the item's terms. A query is a set of terms. The search is exact:
upper bounds only prune items that cannot reach the threshold.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from aislewise.llm.arrays import (
    OpenAddressingTable,
    distinct,
    parent_indices,
    ranges,
    run_offsets,
)

K1, B = 1.2, 0.75
# Terms contributing at most this much are bounded by their posting list's maximum, not per block.
_WEAK_TERM = 0.01
# Number of block upper bounds summed per batch; limits memory use during a search.
_BOUNDS_AT_ONCE = 1 << 19
# Floating-point tolerance, so that rounding never puts an upper bound below the true score.
_SLACK = 1e-7


@dataclass(frozen=True)
class CollectionStats:
    """BM25 collection statistics: item count, mean length and document frequencies of `terms`."""

    n_items: int
    mean_length: float
    terms: np.ndarray
    n_holders: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term."""
        order = np.argsort(self.terms)
        doc_freqs = self.n_holders[
            order[np.searchsorted(self.terms, terms, sorter=order)]
        ]
        return np.log(1 + (self.n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))


@dataclass(frozen=True)
class Bm25Index:
    """Per-term posting lists, split into blocks that each cover `block_items` item IDs.

    The blocks of term `t` start at `term_bounds[t]`, and the postings of block `b` start at
    `block_bounds[b]`. `block_keys` is the term ID times `n_ranges`, plus the item range index.
    """

    slots: OpenAddressingTable
    term_of_slot: np.ndarray
    term_max: np.ndarray
    term_bounds: np.ndarray
    n_ranges: int
    block_keys: np.ndarray
    block_max: np.ndarray
    block_bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        lengths: np.ndarray,
        block_items: int = 4,
        collection: CollectionStats | None = None,
    ) -> "Bm25Index":
        """Build an index from the items' concatenated term hashes, which must not be empty.

        When indexing a shard, pass the global `collection` statistics to match full-index scores.
        """
        vocabulary, token_term_ids = np.unique(hashes, return_inverse=True)
        n_items = len(lengths)
        occurrences = token_term_ids * n_items + parent_indices(lengths)
        postings, term_freqs = np.unique(occurrences, return_counts=True)
        term_ids, item_ids = np.divmod(postings, n_items)
        stats = collection or CollectionStats(
            n_items, lengths.mean(), vocabulary, np.bincount(term_ids)
        )
        length_norm = K1 * (1 - B + B * lengths[item_ids] / stats.mean_length)
        weights = (
            stats.idf(vocabulary)[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm)
        )
        weights /= np.bincount(item_ids, weights)[item_ids]

        n_ranges = -(-n_items // block_items)
        keys = term_ids * n_ranges + item_ids // block_items
        block_bounds = run_offsets(keys)
        block_starts = block_bounds[:-1]
        block_max = np.maximum.reduceat(weights, block_starts)
        term_bounds = run_offsets(term_ids[block_starts])
        term_max = np.maximum.reduceat(block_max, term_bounds[:-1])

        slots = OpenAddressingTable(4 * len(vocabulary))
        term_of_slot = np.full(len(slots), -1, np.int32)
        term_of_slot[slots.find(vocabulary, insert=True)] = np.arange(len(vocabulary))
        block_fields = n_ranges, keys[block_starts], block_max, block_bounds
        return cls(
            slots, term_of_slot, term_max, term_bounds, *block_fields, item_ids, weights
        )

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each token hash, or -1 if it is out of vocabulary."""
        return self.term_of_slot[self.slots.find(hashes)]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple]:
        """Return every `(query, item, score)` reaching the threshold, given (query, term) pairs."""
        pairs = distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        offsets = run_offsets(queries)
        n_blocks = self.term_bounds[terms + 1] - self.term_bounds[terms]
        cumulative_cost = (
            np.cumsum(n_blocks)[offsets[:-1]]
            + np.arange(len(offsets) - 1) * self.n_ranges
        )

        hits = []
        for start, end in pairwise(run_offsets(cumulative_cost // _BOUNDS_AT_ONCE)):
            batch_offsets = offsets[start : end + 1]
            batch_slice = slice(offsets[start], offsets[end])
            query_idx, range_idx = self._live_ranges(
                terms[batch_slice], np.diff(batch_offsets), threshold
            )
            n_terms = np.diff(batch_offsets)[query_idx]
            lanes = parent_indices(n_terms)
            keys = (
                terms[ranges(batch_offsets[query_idx], n_terms)] * self.n_ranges
                + range_idx[lanes]
            )
            blocks = np.searchsorted(self.block_keys[:-1], keys)
            block_exists = self.block_keys[blocks] == keys
            for lane, item, score in self._wand(
                lanes[block_exists], blocks[block_exists], threshold
            ):
                hits.append((int(queries[batch_offsets[query_idx[lane]]]), item, score))
        return hits

    def _live_ranges(
        self, terms: np.ndarray, n_terms: np.ndarray, threshold: float
    ) -> tuple:
        """Return the (query, item range) pairs whose summed block maxima reach the threshold."""
        query_idx = parent_indices(n_terms)
        list_max = self.term_max[terms]
        is_weak = list_max <= _WEAK_TERM
        required_scores = (
            threshold - _SLACK - np.bincount(query_idx, list_max * is_weak)
        )
        needs_lookup = (
            ~is_weak
            & (np.bincount(query_idx, list_max) >= threshold - _SLACK)[query_idx]
        )

        query_idx = query_idx[needs_lookup]
        terms = terms[needs_lookup]
        n_blocks = self.term_bounds[terms + 1] - self.term_bounds[terms]
        blocks = ranges(self.term_bounds[terms], n_blocks)
        flat_idx = self.block_keys[blocks] + np.repeat(
            (query_idx - terms) * self.n_ranges, n_blocks
        )
        upper_bounds = np.bincount(
            flat_idx, self.block_max[blocks], len(required_scores) * self.n_ranges
        )
        return np.nonzero(
            upper_bounds.reshape(-1, self.n_ranges) >= required_scores[:, None]
        )

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> list[tuple]:
        """Run vectorized WAND. A lane is one (query, item range) pair with a cursor per block."""
        hits, cursors = [], self.block_bounds[blocks]
        while lanes.size:
            order = np.argsort(lanes << 32 | self.items[cursors], kind="stable")
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            item_ids = self.items[cursors]
            offsets = run_offsets(lanes)
            lane_starts = offsets[:-1]
            lane_idx = parent_indices(np.diff(offsets))

            # The pivot is the first item at which the cumulative block maxima reach the threshold.
            cumulative_bounds = np.cumsum(self.block_max[blocks])
            targets = (
                cumulative_bounds[lane_starts]
                - self.block_max[blocks[lane_starts]]
                + threshold
                - _SLACK
            )
            pivot_cursor = np.searchsorted(cumulative_bounds, targets)
            has_pivot = (pivot_cursor < offsets[1:])[lane_idx]
            pivot = item_ids[np.minimum(pivot_cursor, len(item_ids) - 1)][lane_idx]

            # Score the pivot once no cursor is behind it; otherwise advance the lagging cursors.
            is_scored = (
                has_pivot
                & (item_ids == pivot)
                & (item_ids[lane_starts][lane_idx] == pivot)
            )
            scores = np.bincount(lane_idx, self.weights[cursors] * is_scored)
            for hit_idx in np.flatnonzero(scores >= threshold - _SLACK / 2):
                hits.append(
                    (
                        lanes[lane_starts[hit_idx]],
                        int(item_ids[lane_starts[hit_idx]]),
                        float(scores[hit_idx]),
                    )
                )
            cursors = cursors + (is_scored | (item_ids < pivot))
            is_active = has_pivot & (cursors < self.block_bounds[blocks + 1])
            lanes = lanes[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
        return hits
