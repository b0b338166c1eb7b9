"""Pack one shard of lengths using bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The search fills one bin at a time. It takes the largest remaining item and branches over the undominated
completions of its bin, fullest first. Best-fit decreasing provides the upper bounds, and a branch is pruned
as soon as its wasted space rules out an improvement on the best packing so far.

Items are represented by their lengths. Sets of subset sums are stored as bitsets in Python integers.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = list[int]

# Approximate cost of selecting and checking an item, where one step is the cost of examining one length.
_STEPS_PER_ITEM = 8


def pack_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all ``lengths`` into bins of size ``capacity``, never using more bins than best-fit decreasing.

    The packing is optimal if the search finishes within ``max_steps``; otherwise it is the best found so far.
    """
    return _BranchAndBoundSearch(lengths, capacity, max_steps).run()


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the bin where it leaves the least free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total length plus unavoidable waste for items over half a bin."""
    small_items = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while small_items and small_items[-1] <= free_space:
            carry += small_items.pop()
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(lengths) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. To limit memory use, each level tracks only how many completions it has tried."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps_left = max_steps
        self.total = sum(lengths)
        self.bound = bin_count_lower_bound(lengths, capacity)
        self.best = best_fit_decreasing(lengths, capacity)
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self.in_stock = _to_bitset(self.lengths)

    def run(self) -> list[Bin]:
        path: list[Bin] = []
        branch_indices, waste, max_depth = [0], 0, 0
        while branch_indices and len(self.best) > self.bound and self.steps_left > 0:
            max_waste = (len(self.best) - 1) * self.capacity - self.total - waste
            completion = next(
                islice(self._fillings(max_waste), branch_indices[-1], None), None
            )
            if completion:
                self._take(completion)
                path.append(completion)
                waste += self.capacity - sum(completion)
                branch_indices[-1] += 1
                branch_indices.append(0)
                continue
            if len(path) > max_depth or not self.lengths:
                max_depth = max(max_depth, len(path))
                self.best = min(
                    self.best,
                    path + best_fit_decreasing(self.counts.elements(), self.capacity),
                    key=len,
                )
            branch_indices.pop()
            if path:
                waste -= self.capacity - sum(path[-1])
                self._put_back(path.pop())
        return self.best

    def _fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions of the largest item's bin that waste at most ``max_waste``, fullest first."""
        if not self.lengths or max_waste < 0:
            return
        largest = self.lengths[-1]
        free_space = self.capacity - largest
        if self.counts[free_space] > (free_space == largest):
            # An exact fit dominates every other completion.
            yield [largest, free_space]
            return
        lengths = self.lengths[: bisect_right(self.lengths, free_space)]
        counts = [self.counts[length] - (length == largest) for length in lengths]
        sums = _prefix_subset_sums(lengths, counts, free_space)
        self.steps_left -= 1 + len(lengths)

        candidate_sums = sums[-1]
        while (
            candidate_sums
            and (waste := free_space - candidate_sums.bit_length() + 1) <= max_waste
        ):
            for subset in _iter_subsets_with_sum(
                lengths, counts, sums, len(lengths), free_space - waste
            ):
                if not self._is_dominated(largest, subset, waste):
                    yield [largest, *subset]
                self.steps_left -= _STEPS_PER_ITEM * len(subset)
                if self.steps_left <= 0:
                    return
            candidate_sums ^= 1 << (free_space - waste)

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Return whether an unused item can replace one shorter item, or several whose total is at most its length."""
        single_sums = multi_sums = 0
        for length in subset:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        dominating_lengths = _dilate_bitset(multi_sums | 1, waste + 1) | _dilate_bitset(
            single_sums << 1, waste
        )
        exhausted = (
            length
            for length, used in Counter([largest, *subset]).items()
            if used == self.counts[length]
        )
        return bool(dominating_lengths & self.in_stock & ~_to_bitset(exhausted))

    def _take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
                self.in_stock ^= 1 << length

    def _put_back(self, items: Bin) -> None:
        for length in items:
            if not self.counts[length]:
                insort(self.lengths, length)
                self.in_stock ^= 1 << length
            self.counts[length] += 1


def _prefix_subset_sums(lengths: list[int], counts: list[int], limit: int) -> list[int]:
    """Return a bitset of the reachable subset sums up to ``limit`` for each prefix of ``lengths``."""
    limit_mask = (2 << limit) - 1
    sums = [reachable := 1]
    for length, count in zip(lengths, counts):
        if reachable == limit_mask:
            break
        for _ in range(min(count, limit // length)):
            reachable |= reachable << length & limit_mask
        sums.append(reachable)
    return sums + [reachable] * (len(lengths) + 1 - len(sums))


def _iter_subsets_with_sum(
    lengths: list[int], counts: list[int], sums: list[int], end: int, total: int
) -> Iterator[Bin]:
    """Yield the multisets of the first ``end`` lengths that sum to ``total``, those with the longest items first."""
    if total == 0:
        yield []
    for index in reversed(range(bisect_right(lengths, total, hi=end))):
        if not sums[index + 1] >> total & 1:
            return
        length = lengths[index]
        for count in range(min(counts[index], total // length), 0, -1):
            if sums[index] >> (remainder := total - count * length) & 1:
                for subset in _iter_subsets_with_sum(
                    lengths, counts, sums, index, remainder
                ):
                    yield [length] * count + subset


def _to_bitset(distinct_values: Iterable[int]) -> int:
    return sum(1 << value for value in distinct_values)


def _dilate_bitset(bitset: int, width: int) -> int:
    """Return a bitset with bits ``n`` through ``n + width - 1`` set for each set bit ``n`` in ``bitset``."""
    if width <= 1:
        return bitset * width
    half = _dilate_bitset(bitset, (width + 1) // 2)
    return half | half << width // 2
