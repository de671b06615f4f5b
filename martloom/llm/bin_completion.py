"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time, starting
with the longest remaining item and branching over its undominated completions. Improving on the incumbent limits the
total wasted space, so a branch is pruned once its current waste plus a lower bound on future waste exceeds that limit.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that can hold it."""
    bins: list[list[int]] = []
    # Bit r of ``free_space_mask`` is set while some bin has a remaining capacity of exactly r.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return [tuple(contents) for contents in bins]


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items with lengths from 1 to ``capacity`` into bins.

    The number of bins is optimal if the search finishes within ``max_steps``. Otherwise the result is the best
    packing found so far, which is never worse than best-fit decreasing.
    """
    return _BinCompletionSearch(lengths, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(lengths)
        self.best = best_fit_decreasing(lengths, capacity)
        # Items not yet packed: the count per length, and the distinct lengths in ascending order.
        self.stock = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
        self.lengths = sorted(set(lengths))
        self.bins: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        stack, deepest_packing = [self.fillings()], []
        min_waste = self.forced_waste()
        while stack and self.steps_left > 0 and min_waste <= self.affordable_waste():
            completion = next(stack[-1], None)
            if completion is not None:
                self.close(completion)
                stack.append(self.fillings())
                continue
            if not self.lengths and len(self.bins) < len(self.best):
                self.best = list(self.bins)
            elif len(self.bins) > len(deepest_packing):
                deepest_packing = list(self.bins)
            stack.pop()
            if self.bins:
                self.reopen()
        return min(self.best, self.finished_by_best_fit(deepest_packing), key=len)

    def finished_by_best_fit(self, bins: list[Bin]) -> list[Bin]:
        remaining = Counter(length for contents in self.best for length in contents)
        remaining.subtract(length for contents in bins for length in contents)
        return bins + best_fit_decreasing(remaining.elements(), self.capacity)

    def affordable_waste(self) -> int:
        """Return the unused capacity of a packing with one bin fewer than the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total

    def forced_waste(self) -> int:
        """Return a lower bound on future waste: space beside items over half a bin that shorter items cannot fill."""
        sizes = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                sizes * (self.stock[::-1][: len(sizes)] - self.stock[: len(sizes)])
            ).max()
        )

    def close(self, completion: Bin) -> None:
        self.bins.append(completion)
        self.waste += self.capacity - sum(completion)
        for length in completion:
            self.stock[length] -= 1
            if not self.stock[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def reopen(self) -> None:
        completion = self.bins.pop()
        self.waste -= self.capacity - sum(completion)
        for length in completion:
            if not self.stock[length]:
                insort(self.lengths, length)
            self.stock[length] += 1

    def spare(self, length: int) -> int:
        """Count the available items of this length, excluding the longest item, which starts the bin."""
        return int(self.stock[length]) - (length == self.lengths[-1])

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated completions of the longest item's bin that stay within the waste limit.

        Fuller bins come first, then those with fewer and more evenly sized items, which saves short items for last.
        """
        if (
            not self.lengths
            or self.waste + self.forced_waste() > self.affordable_waste()
        ):
            return
        shortest = self.lengths[0]
        longest = self.lengths[-1]
        free_space = self.capacity - longest
        total = free_space + 1
        while total and self.steps_left > 0:
            total = self.largest_sum(total - 1)
            for size in range(-(-total // longest), total // shortest + 1):
                if self.waste + free_space - total > self.affordable_waste():
                    return
                for items in self.subsets(total, size, longest):
                    if not self.is_dominated(items, free_space - total):
                        yield longest, *items

    def largest_sum(self, limit: int) -> int:
        """Return the largest subset sum of available items up to ``limit``, tracking reachable sums in a bitmask."""
        if not limit or self.spare(limit):
            return limit
        sums, limit_mask = 1, (2 << limit) - 1
        for length in self.lengths:
            if length > limit or sums >> limit:
                break
            self.steps_left -= 1
            for _ in range(min(self.spare(length), limit // length)):
                sums |= (sums << length) & limit_mask
        return sums.bit_length() - 1

    def subsets(self, total: int, size: int, max_length: int) -> Iterator[Bin]:
        """Yield every subset of ``size`` available items that sums to ``total``, with none over ``max_length``."""
        if not size:
            if not total:
                yield ()
            return
        start = bisect_left(self.lengths, -(-total // size))
        end = bisect_right(
            self.lengths, min(max_length, total - (size - 1) * self.lengths[0])
        )
        for index in range(start, end):
            length = self.lengths[index]
            for count in range(min(self.spare(length), size, total // length), 0, -1):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                for rest in self.subsets(
                    total - count * length, size - count, length - 1
                ):
                    yield (length,) * count + rest

    def is_dominated(self, items: Bin, slack: int) -> bool:
        """Check whether an excluded item could be added, or could replace several items or one shorter item."""
        single_sums, multi_sums = 0, 0
        for length in items:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        dominating_lengths = multi_sums
        for increase in range(1, slack + 1):
            dominating_lengths |= (1 | single_sums | multi_sums) << increase
        dominating_lengths &= (2 << self.lengths[-1]) - (1 << self.lengths[0])
        while dominating_lengths:
            self.steps_left -= 1
            length = dominating_lengths.bit_length() - 1
            if self.spare(length) > items.count(length):
                return True
            dominating_lengths ^= 1 << length
        return False
