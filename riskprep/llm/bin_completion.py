"""Bin packing by bin completion (Korf, 2002 and 2003) for the items within a single task.

Best fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time, starting
from the largest remaining item and trying only undominated completions. A branch is pruned once it has wasted too
much capacity to use fewer bins than the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from riskprep.llm.ragged import offsets_of

Bin = tuple[int, ...]

# Limit each bin to this fraction of the step budget so that a single hard bin cannot exhaust it.
_STEP_BUDGET_FRACTION_PER_BIN = 0.01


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin. Sizes must be between 1 and ``capacity``.

    The result never uses more bins than best fit decreasing, and is optimal unless the step budget limits the search.
    """
    indices_by_size = defaultdict(list)
    for index in reversed(range(len(sizes))):
        indices_by_size[sizes[index]].append(index)
    bins = _BinCompletionSearch(sizes, capacity, max_steps).improve(
        best_fit_decreasing(sizes, capacity)
    )
    return [[indices_by_size[size].pop() for size in contents] for contents in bins]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        if (position := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(contents) for contents in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on the total size plus unavoidable waste.

    Waste is the free space in bins with large items that the small items cannot fill.
    """
    sorted_sizes = np.sort(np.asarray(sizes, np.int64))
    prefix_sums = offsets_of(sorted_sizes)
    gaps = capacity - sorted_sizes[2 * sorted_sizes > capacity][::-1]
    waste = np.max(
        np.cumsum(gaps) - prefix_sums[np.searchsorted(sorted_sizes, gaps, "right")],
        initial=0,
    )
    return -(-int(prefix_sums[-1] + waste) // capacity)


class _BinCompletionSearch:
    """A depth-first search over bins. Items of equal size are interchangeable, so only their count is tracked."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._bound = bin_count_lower_bound(sizes, capacity)
        self._left = Counter(sizes)
        self._sizes = sorted(self._left)
        self._steps = max_steps
        self._steps_per_bin = max(1, int(max_steps * _STEP_BUDGET_FRACTION_PER_BIN))

    def improve(self, incumbent: list[Bin]) -> list[Bin]:
        packed_bins: list[Bin] = []
        stack: list[Iterator[Bin]] = [self._fillings()]
        waste = 0
        while stack and self._steps > 0 and len(incumbent) > self._bound:
            waste_budget = (len(incumbent) - 1) * self._capacity - self._total - waste
            contents = next(stack[-1], None) if waste_budget >= 0 else None
            # Completions are ordered fullest first, so once one exceeds the waste budget, all later ones do too.
            if contents and self._capacity - sum(contents) <= waste_budget:
                self._remove(contents)
                packed_bins.append(contents)
                stack.append(self._fillings())
                waste += self._capacity - sum(contents)
                if not self._sizes:
                    incumbent = list(packed_bins)
            else:
                stack.pop()
                if packed_bins:
                    waste -= self._capacity - sum(packed_bins[-1])
                    self._restore(packed_bins.pop())
        if packed_bins:
            return min(
                incumbent,
                packed_bins
                + best_fit_decreasing(self._left.elements(), self._capacity),
                key=len,
            )
        return incumbent

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated completions of the bin containing the largest remaining item, fullest first.

        Exact fits are yielded as soon as they are found.
        """
        contents = [self._sizes[-1]]
        free_space = self._capacity - self._sizes[-1]
        max_size, underfilled_bins = free_space, []
        for _ in range(self._steps_per_bin):
            while size := self._largest_free(min(free_space, max_size), contents):
                contents.append(size)
                free_space, max_size = free_space - size, size
            self._steps -= len(contents)
            if not self._is_dominated(contents, free_space):
                if free_space:
                    underfilled_bins.append(tuple(contents))
                else:
                    yield tuple(contents)
            # A single item that completes the bin exactly dominates every other completion.
            if len(contents) == 1 or (len(contents) == 2 and not free_space):
                break
            size = contents.pop()
            free_space, max_size = free_space + size, size - 1
        yield from sorted(underfilled_bins, key=sum, reverse=True)

    def _is_dominated(self, contents: list[int], free_space: int) -> bool:
        """Check whether an unpacked item could be added, or replace a smaller item or a subset of no greater size."""
        if self._largest_free(free_space, contents):
            return True
        single_item_sums = multi_item_sums = 0
        for size in contents[1:]:
            if self._largest_free(size + free_space, contents) > size:
                return True
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        while multi_item_sums:
            subset_sum = multi_item_sums.bit_length() - 1
            if self._largest_free(subset_sum + free_space, contents) >= subset_sum:
                return True
            multi_item_sums ^= 1 << subset_sum
        return False

    def _largest_free(self, max_size: int, contents: list[int]) -> int:
        """Return the largest size up to ``max_size`` among unpacked items outside this bin, or 0 if there is none."""
        for index in reversed(range(bisect_right(self._sizes, max_size))):
            if self._left[size := self._sizes[index]] > contents.count(size):
                return size
        return 0

    def _remove(self, contents: Bin) -> None:
        for size in contents:
            self._left[size] -= 1
            if not self._left[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _restore(self, contents: Bin) -> None:
        for size in contents:
            if not self._left[size]:
                insort(self._sizes, size)
            self._left[size] += 1
