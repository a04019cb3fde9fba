"""Bin completion (Korf, 2002): branch-and-bound bin packing for one block of lengths.

Sets of lengths and subset sums are stored as bitsets backed by Python integers.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = list[int]


def pack_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack positive lengths into bins, minimising the bin count within a search budget.

    Best-fit decreasing provides the initial solution. The search then completes one bin at a time,
    starting from the longest remaining length, and prunes branches with too much waste to improve
    on the best solution. The result is optimal if the search finishes within ``max_steps``
    candidate completions, and is never worse than best-fit decreasing.
    """
    best_bins = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    total_length = sum(lengths)
    remaining = _RemainingLengths(lengths, max_steps)
    stack: list[tuple[Bin, int]] = []
    waste = branch_idx = 0
    while len(best_bins) > min_bins and remaining.steps_left > 0:
        slack = (len(best_bins) - 1) * capacity - total_length - waste
        next_bin = None
        if remaining.present:
            # Regenerate completions after backtracking to keep memory usage low in deep searches.
            next_bin = next(
                islice(remaining.completions(capacity, slack), branch_idx, None), None
            )
        else:
            best_bins = [packed_bin for packed_bin, _ in stack]
        if next_bin:
            remaining.change(next_bin, -1)
            stack.append((next_bin, branch_idx))
            waste = waste + capacity - sum(next_bin)
            branch_idx = 0
        elif stack:
            last_bin, branch_idx = stack.pop()
            remaining.change(last_bin, 1)
            waste = waste - capacity + sum(last_bin)
            branch_idx = branch_idx + 1
        else:
            break
    return best_bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_bits = 0
    for length in sorted(lengths, reverse=True):
        if candidate_bits := free_space_bits >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bits ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_bits |= 1 << free_space - length
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space next to large items."""
    gaps = [(capacity - length, True) for length in lengths if 2 * length > capacity]
    small_items = [(length, False) for length in lengths if 2 * length <= capacity]
    waste = carry = 0
    for size, is_gap in sorted(gaps + small_items):
        carry += -size if is_gap else size
        if carry < 0:
            waste, carry = waste - carry, 0
    return -(-(sum(lengths) + waste) // capacity)


class _RemainingLengths:
    """Multiset of lengths not yet assigned to a bin."""

    def __init__(self, lengths: Sequence[int], max_steps: int):
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)
        self.steps_left = max_steps

    def change(self, lengths: Iterable[int], delta: int) -> None:
        """Restore lengths when ``delta`` is 1, or remove them when it is -1."""
        for length in lengths:
            self.counts[length] += delta
            if self.counts[length] == (delta > 0):
                self.present ^= 1 << length

    def completions(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the longest remaining length, fullest first."""
        longest = self.present.bit_length() - 1
        free_space = capacity - longest
        if max_waste >= 0 and self.counts[free_space] > (free_space == longest):
            yield [longest, free_space]
            return
        enumerator = _SubsetSumEnumerator(self, longest, free_space)
        for waste in range(min(max_waste, free_space) + 1):
            for subset in enumerator.adding_up_to(free_space - waste, free_space):
                self.steps_left -= 1
                if self.steps_left < 0:
                    return
                if not self._is_dominated(longest, subset, waste):
                    yield [longest, *subset]

    def _is_dominated(self, longest: int, subset: Bin, waste: int) -> bool:
        """Return whether adding or swapping in one remaining length would improve the subset."""
        single_item_sums = multi_item_sums = 0
        for length in subset:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        self.change([longest, *subset], -1)
        remaining_bits = self.present
        self.change([longest, *subset], 1)
        return bool(
            remaining_bits
            & (
                _dilate_bits(multi_item_sums | 1, waste + 1)
                | _dilate_bits(single_item_sums << 1, waste)
            )
        )


class _SubsetSumEnumerator:
    """Enumerates subsets with a target sum, pruning branches that cannot reach it."""

    def __init__(self, remaining: _RemainingLengths, taken: int, free_space: int):
        self._stock, self._taken = remaining, taken
        # _sums[i] is the bitset of sums reachable using lengths up to _limits[i].
        self._limits, self._sums = [0], [1]
        mask = (2 << free_space) - 1
        sums, pending = 1, remaining.present & mask
        while pending:
            length = _lowest_set_bit(pending)
            if sums >> length == mask >> length:
                break
            for _ in range(self._copies(length, free_space)):
                sums |= sums << length & mask
            self._limits.append(length)
            self._sums.append(sums)
            pending ^= 1 << length

    def adding_up_to(self, total: int, limit: int) -> Iterator[Bin]:
        """Yield subsets of lengths up to ``limit`` that sum to ``total``, longer lengths first."""
        if total == 0:
            yield []
            return
        while self._sums[bisect_right(self._limits, limit) - 1] >> total & 1:
            length = (
                self._stock.present & (2 << min(limit, total)) - 1
            ).bit_length() - 1
            limit = length - 1
            for copies in range(self._copies(length, total), 0, -1):
                for rest in self.adding_up_to(total - copies * length, limit):
                    yield [length] * copies + rest

    def _copies(self, length: int, free_space: int) -> int:
        return min(
            self._stock.counts[length] - (length == self._taken), free_space // length
        )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits towards the most significant end."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        bits = bits | bits << step
        current_width = current_width + step
    return bits if width else 0
