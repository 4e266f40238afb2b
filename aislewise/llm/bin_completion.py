"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", AAAI 2002).

The branch-and-bound search fills one bin at a time. It takes the largest remaining item and
branches on the undominated completions of its bin, fullest first. Best-fit decreasing provides the
initial incumbent, and a branch is pruned when its waste so far plus a lower bound on the remaining
waste shows that it cannot use fewer bins than the incumbent. Items of equal size are
interchangeable, so the state is a count per size and a bin is a tuple of sizes.

With thousands of items, the search rarely backtracks to its early choices. The incumbent is
therefore first improved by local searches over small subsets of its least-filled bins.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np

Bin = tuple[int, ...]

# A local-search subset grows until it reaches this waste (in bin capacities) or this many bins.
_SET_WASTE, _SET_BINS = 6, 128
_SET_STEPS_PER_BIN = 2


def pack_bins(sizes: np.ndarray, capacity: int, max_steps: int | None) -> list[Bin]:
    """Pack items of size 1 to `capacity` into the fewest bins found within `max_steps`.

    Each step tries one completion. The result is optimal if the search finishes within the step
    budget, as it always does without a limit, and is never worse than best-fit decreasing.
    """
    step_budget = islice(repeat(None), max_steps)
    bins = best_fit_decreasing(sizes, capacity)
    prev_n_bins = None
    while len(bins) != prev_n_bins:
        prev_n_bins = len(bins)
        subsets = _least_filled_subsets(bins, capacity)
        bins = []
        for subset in subsets:
            bins += search(
                subset, capacity, islice(step_budget, _SET_STEPS_PER_BIN * len(subset))
            )
    return search(bins, capacity, step_budget)


def search(incumbent: list[Bin], capacity: int, step_budget: Iterator) -> list[Bin]:
    """Repack the items of `incumbent` into the fewest bins found within `step_budget`."""
    sizes = np.fromiter(chain.from_iterable(incumbent), int)
    counts = np.bincount(sizes, minlength=capacity + 1)
    total_size = int(sizes.sum())
    min_waste = waste_lower_bound(counts)
    # Total waste of a packing that uses one bin fewer than the incumbent.
    max_waste = (len(incumbent) - 1) * capacity - total_size
    if max_waste < min_waste:
        return incumbent

    bins = []
    waste = 0
    stack = [generate_completions(counts)]
    for _ in step_budget:
        if not stack or max_waste < min_waste:
            break
        completion = next(stack[-1], None)
        if completion is None or waste + capacity - sum(completion) > max_waste:
            stack.pop()
            if bins:
                waste -= capacity - sum(bins[-1])
                _update_counts(counts, bins.pop(), 1)
            continue
        residual = capacity - sum(completion)
        _update_counts(counts, completion, -1)
        if (
            is_dominated(completion, residual, counts)
            or waste + residual + waste_lower_bound(counts) > max_waste
        ):
            _update_counts(counts, completion, 1)
            continue
        bins.append(completion)
        waste += residual
        stack.append(generate_completions(counts))
        if len(bins) * capacity - waste == total_size:
            incumbent = list(bins)
            max_waste = waste - capacity
    return incumbent


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can fit it."""
    bins, open_bins = [], []
    for size in sorted(sizes.tolist(), reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            residual, bin_index = open_bins.pop(position)
        else:
            residual, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if residual > size:
            insort(open_bins, (residual - size, bin_index))
    return [tuple(items) for items in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the waste of any packing of these items (Martello and Toth's L2).

    Gaps of at most `g` left by items larger than half a bin can only hold items of at most `g`.
    """
    gaps = np.arange(len(counts) // 2)
    return int(
        np.cumsum(gaps * (counts[::-1][: len(gaps)] - counts[: len(gaps)])).max()
    )


def is_dominated(completion: Bin, residual: int, remaining_counts: np.ndarray) -> bool:
    """Check whether a remaining item fits alongside the added items or can replace some of them."""
    added_sizes = completion[1:]
    single_sizes, subset_sums = set(), set()
    for size in added_sizes:
        subset_sums |= {total + size for total in single_sizes | subset_sums}
        single_sizes.add(size)
    # A single item is dominated only by a larger one; a subset also by one equal to its sum.
    size_ranges = [(size + 1, size + residual) for size in (0, *single_sizes)]
    size_ranges += [(total, total + residual) for total in subset_sums]
    return any(
        low <= high and remaining_counts[low : high + 1].any()
        for low, high in size_ranges
    )


def generate_completions(counts: np.ndarray) -> Iterator[Bin]:
    """Yield completions of the largest item's bin, fullest first, breaking ties by larger items.

    The caller must restore `counts` to its initial state before resuming the generator.
    """
    available_sizes = np.flatnonzero(counts)
    if not available_sizes.size:
        return
    largest = int(available_sizes[-1])
    residual = len(counts) - 1 - largest
    if residual == 0 or counts[residual] > (residual == largest):
        # A single item that fills the bin exactly dominates every other completion.
        yield (largest, residual) if residual else (largest,)
        return

    sizes = available_sizes[available_sizes <= residual][::-1]
    size_counts = list(
        zip(sizes.tolist(), (counts[sizes] - (sizes == largest)).tolist())
    )
    # Subset-sum bitsets: bit `t` of `reachable[n]` is set if the `n` largest sizes can sum to `t`.
    reachable = [1]
    residual_mask = (2 << residual) - 1
    for size, count in size_counts:
        sums = reachable[-1]
        for _ in range(min(count, residual // size)):
            sums |= sums << size
        reachable.append(sums & residual_mask)

    def generate_subsets(target_sum: int, n_sizes: int) -> Iterator[Bin]:
        if not target_sum:
            yield ()
            return
        for index in range(n_sizes):
            size, count = size_counts[index]
            for copies in range(1, min(count, target_sum // size) + 1):
                remainder = target_sum - copies * size
                if reachable[index] >> remainder & 1:
                    yield from (
                        prefix + (size,) * copies
                        for prefix in generate_subsets(remainder, index)
                    )

    for target_sum in range(residual, -1, -1):
        if reachable[-1] >> target_sum & 1:
            yield from (
                (largest, *subset)
                for subset in generate_subsets(target_sum, len(size_counts))
            )


def _least_filled_subsets(bins: list[Bin], capacity: int) -> Iterator[list[Bin]]:
    subset, waste = [], 0
    for bin_items in sorted(bins, key=sum):
        subset.append(bin_items)
        waste += capacity - sum(bin_items)
        if waste >= _SET_WASTE * capacity or len(subset) == _SET_BINS:
            yield subset
            subset, waste = [], 0
    yield subset


def _update_counts(counts: np.ndarray, bin_items: Bin, delta: int) -> None:
    for size in bin_items:
        counts[size] += delta
