"""The prefix trie of one shard of conversations, mined from vertical bitmaps.

Each (position, turn) pair has a posting list: a bitset of the shard's conversations with that turn
at that position. A node's members are also a bitset, and its children are its intersections with
the postings of the next position (as in Ayres et al., "Sequential pattern mining using a bitmap
representation", KDD 2002). A node's key is the XOR of its turns' 128-bit hashes, so it is
consistent across shards.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class TurnSegment(NamedTuple):
    """Consecutive turns of a conversation, following a prefix of `depth` turns with key `stem`."""

    conv_id: int
    depth: int
    stem: int
    turns: list[int]
    chars: list[int]
    is_last: bool


class PartialNode(NamedTuple):
    """One shard's partial aggregate for a node. `above` is its parent's list index, if any."""

    node: int
    parent: int | None
    depth: int
    chars: int
    conv_id: int
    n_convs: int
    ends: list[int]
    above: int | None


def mine_shard(segments: Sequence[TurnSegment]) -> list[PartialNode]:
    """Return the nodes the segments visit in depth-first order, so each subtree is contiguous."""
    segments = sorted(segments)
    prefix_masks = defaultdict(int)
    postings = defaultdict(int)
    length_masks = defaultdict(int)
    is_last_mask = sum(
        segment.is_last << index for index, segment in enumerate(segments)
    )
    for index, segment in enumerate(segments):
        bit = 1 << index
        prefix_masks[segment.stem] |= bit
        length_masks[len(segment.turns)] |= bit
        for position_and_turn in enumerate(segment.turns):
            postings[position_and_turn] |= bit

    nodes = []
    stack = [(prefix, members, 0, None) for prefix, members in prefix_masks.items()]
    while stack:
        node, members, position, parent_index = stack.pop()
        conv_id, depth, _, turns, chars, _ = segments[_lowest_set_bit(members)]
        ended = members & length_masks[position]
        # Except for the root, a segment's prefix node is emitted by the preceding segment.
        if position or not depth:
            parent = node ^ turns[position - 1] if position else None
            node_fields = (
                node,
                parent,
                depth + position,
                position and chars[position - 1],
            )
            ended_ids = [
                segments[index].conv_id
                for index in _iter_set_bits(ended & is_last_mask)
            ]
            nodes.append(
                PartialNode(
                    *node_fields, conv_id, members.bit_count(), ended_ids, parent_index
                )
            )
            parent_index = len(nodes) - 1
        remaining = members ^ ended
        while remaining:
            turn = segments[_lowest_set_bit(remaining)].turns[position]
            child_members = remaining & postings[position, turn]
            stack.append((node ^ turn, child_members, position + 1, parent_index))
            remaining ^= child_members
    return nodes


def subtree_sizes(nodes: Sequence[PartialNode]) -> list[int]:
    """Return the size of each node's subtree, including the node itself."""
    sizes = [1] * len(nodes)
    for index in reversed(range(len(nodes))):
        if nodes[index].above is not None:
            sizes[nodes[index].above] += sizes[index]
    return sizes


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_set_bit(bits)
        bits &= bits - 1
