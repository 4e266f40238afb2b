import hashlib
import random

import pytest

from aislewise.llm import corpus
from aislewise.llm.prefix_trie import build_prefix_trie
from aislewise.llm.turn_bitmaps import TurnSegment, mine_shard, subtree_sizes
from aislewise.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conversations,
    reference_dialogues,
    reference_trie,
)
from tests.support import collect_sorted_tuples


def make_synthetic_turns():
    """Generate low-cardinality turns so prefixes are shared; a third of the dialogues are identical."""
    rng, rows = random.Random(0), []
    for conv_id in rng.sample(range(-50, 1500), 240):
        if conv_id % 3 == 0:
            rows += [(conv_id, turn, "user", "é😀") for turn in range(4)]
            continue
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user"] * 6 + ["us", None])
            text = rng.choice(["é😀"] * 4 + ["er", None])
            rows.append((conv_id, rng.choice([turn] * 5 + [None, 0]), role, text))
    return rows


def test_mine_shard_returns_child_nodes_counts_and_end_lists():
    turns_by_conv = {7: [1, 2], 3: [1, 2], 5: [1], 9: [4, 2]}
    nodes = mine_shard(
        [
            TurnSegment(conv_id, 0, 0, turns, turns, True)
            for conv_id, turns in turns_by_conv.items()
        ]
    )
    nodes_with_sizes = zip(nodes, subtree_sizes(nodes))
    actual = {
        (node.depth, node.conv_id): (node.n_convs, node.ends, size)
        for node, size in nodes_with_sizes
    }
    assert actual == {
        (0, 3): (4, [], 5),
        (1, 3): (3, [5], 2),
        (2, 3): (2, [3, 7], 1),
        (1, 9): (1, [], 2),
        (2, 9): (1, [9], 1),
    }


def test_trie_includes_conversation_without_turns(spark):
    # Synthetic turns.
    rows = [(n, 0, "user", "hello") for n in (2, 10, 11)] + [(11, 1, "assistant", "hi")]
    conv_ids_df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "conv_id bigint")
    digests = [hashlib.sha256(ends).hexdigest() for ends in (b"1", b"2,10", b"11")]
    assert collect_sorted_tuples(
        build_prefix_trie(conversations(spark, rows), conv_ids_df)
    ) == [
        (1, 0, None, 4, 1, 1, 10, digests[0]),
        (2, 1, 1, 3, 1, 1, 10, digests[1]),
        (11, 2, 2, 1, 0, 1, 0, digests[2]),
    ]


@pytest.mark.parametrize("shard_strands, strand_turns", [(2048, 1024), (7, 3), (1, 1)])
def test_trie_matches_brute_force_prefix_enumeration(
    spark, as_if_large, shard_strands, strand_turns
):
    rows = make_synthetic_turns()
    options = {"shard_strands": shard_strands, "strand_turns": strand_turns}
    trie_df = build_prefix_trie(conversations(spark, rows).repartition(3), **options)
    assert collect_sorted_tuples(trie_df) == reference_trie(reference_dialogues(rows))


def test_handles_edge_case_and_very_long_conversations(spark):
    rows = [
        (n, turn, None, text)
        for n in (1, 2**62)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(n, None, "user", "again") for n in (3, 4) for _ in range(150 + n)]
    turns_df = conversations(spark, [*rows, (None, 0, "user", "no conversation")])
    assert collect_sorted_tuples(
        build_prefix_trie(turns_df, strand_turns=40)
    ) == reference_trie(reference_dialogues(rows))


def test_empty_input_returns_no_nodes(spark):
    assert collect_sorted_tuples(build_prefix_trie(conversations(spark, []))) == []


def test_trie_matches_reference_on_corpus_conversations(spark, medium_shop):
    turns_df = corpus.load(spark, medium_shop, "conversations")
    assert collect_sorted_tuples(build_prefix_trie(turns_df)) == reference_trie(
        reference_dialogues(collect_sorted_tuples(turns_df))
    )
