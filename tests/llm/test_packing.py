import math
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import corpus
from aislewise.llm.bin_completion import (
    best_fit_decreasing,
    is_dominated,
    pack_bins,
    waste_lower_bound,
)
from aislewise.llm.packing import pack_documents, piece_digests
from aislewise.llm.queries import BYTE_TOKENIZER, packed_pieces
from aislewise.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    crc_of,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    reference_token_ids,
)
from tests.support import collect_sorted_tuples


def brute_force_min_bins(sizes, capacity):
    """Return the minimum number of bins by enumerating every placement of each item."""
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted([*loads[:bin_index], *loads[bin_index + 1 :], load + size]))
            for loads in states
            for bin_index, load in enumerate([*loads, 0])
            if load + size <= capacity
        }
    return min(map(len, states))


def assert_packs_every_id_once(rows, doc_ids, texts, length):
    """Assert that every token is packed exactly once and return the number of sequences."""
    expected = Counter()
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(BYTE_TOKENIZER, texts)):
        ends = range(len(token_ids) + 1, 0, -length)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, end - start, crc_of([*token_ids, 2][start:end])
            ] += 1
    assert Counter(row[:5] for row in rows) == expected

    sequence_lengths = defaultdict(int)
    for *_, size, _, sequence_id, offset in sorted(rows, key=lambda row: row[5:]):
        assert offset == sequence_lengths[sequence_id] <= length - size
        sequence_lengths[sequence_id] += size
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=11),
    st.sampled_from([20, 21]),
)
def test_search_finds_optimal_packing(sizes, capacity):
    items = np.array(sizes, int)
    bins = pack_bins(items, capacity, max_steps=None)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert len(bins) == brute_force_min_bins(sizes, capacity)
    assert waste_lower_bound(np.bincount(items, minlength=capacity + 1)) <= len(
        bins
    ) * capacity - sum(sizes)


def test_search_beats_best_fit_and_falls_back_to_it_at_step_limit():
    sizes = np.array([51, 27, 26, 23, 23] * 6)
    assert (
        len(best_fit_decreasing(sizes, 100))
        == len(pack_bins(sizes, 100, max_steps=3))
        == 11
    )
    assert len(pack_bins(sizes, 100, max_steps=60)) == 9


def test_repacking_least_full_bins_beats_best_fit_on_large_input():
    sizes = np.random.default_rng(0).integers(256, 512, 3000)
    bins = pack_bins(sizes, 1024, max_steps=2 * len(sizes))
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(
        sizes.tolist()
    )
    assert (
        max(map(sum, bins)) <= 1024
        and len(bins) < len(best_fit_decreasing(sizes, 1024)) - 30
    )


def test_bin_completion_is_dominated_if_one_item_can_replace_two():
    assert is_dominated((5, 3, 1), 1, np.bincount([4], minlength=11))
    assert not is_dominated((5, 3, 2), 0, np.bincount([3, 4], minlength=11))


def test_packs_edge_case_rows_across_multiple_groups(spark):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    sequences_df = pack_documents(
        make_edge_case_documents(spark),
        tokenizer_path,
        end_id=2,
        length=5000,
        group_docs=3,
    )
    assert_packs_every_id_once(
        collect_sorted_tuples(piece_digests(sequences_df)), *make_edge_case_rows(), 5000
    )
    assert (
        collect_sorted_tuples(
            pack_documents(documents(spark, []), tokenizer_path, end_id=2)
        )
        == []
    )


def test_splits_only_documents_exceeding_sequence_length(spark):
    docs = documents(spark, [" a" * n for n in (7, 8, 15)])
    pieces_df = piece_digests(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2, length=8)
    )
    assert collect_sorted_tuples(pieces_df, "doc_id", "length") == [
        (0, 8),
        (1, 1),
        (1, 8),
        (2, 8),
        (2, 8),
    ]


def test_newlines_before_added_token_encode_as_single_token(spark):
    docs = documents(spark, ["The end.\n\n<|endoftext|>"])
    pieces_df = piece_digests(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2)
    )
    assert collect_sorted_tuples(pieces_df, "length", "ids_crc32") == [
        (6, crc_of([464, 886, 13, 628, 50256, 2]))
    ]


def test_query_packing_overhead_is_within_one_percent(spark, medium_shop):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            corpus.load(spark, medium_shop, "documents"), "doc_id", "text"
        )
    )
    rows = collect_sorted_tuples(packed_pieces(spark, medium_shop))
    n_sequences = assert_packs_every_id_once(rows, doc_ids, texts, 1024)
    assert n_sequences <= 1.01 * math.ceil(sum(row[3] for row in rows) / 1024)
