"""Bin packing by bin completion (Korf, 2003), a branch and bound that fills one bin at a time.

Each level of the search takes the largest remaining item and branches on the undominated
completions of its bin, fullest first. Best-fit decreasing provides the initial incumbent. Using one
bin fewer than the incumbent puts an upper bound on wasted space, and a branch is pruned as soon as
it must exceed that bound.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return a packing with the fewest bins, or the best found within `max_steps` search steps."""
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, items = capacity, []
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_mask |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual for items in bins]


class _BinCompletionSearch:
    """Search state that counts unpacked items by size, to avoid branching on identical items.

    Sets of sizes and sums are stored as integer bitsets.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._steps_left = max_steps
        self._counts = [0] * (capacity + 1)
        self._present = 0
        self._total = sum(sizes)
        self._best = best_fit_decreasing(sizes, capacity)
        self._put_back(sizes)

    def run(self) -> list[Bin]:
        min_waste = self._least_waste()
        path: list[tuple[Bin, int]] = []
        waste, branch = 0, 0
        while self._steps_left > 0 and self._allowed_waste() >= min_waste:
            next_bin = self._next_bin(self._allowed_waste() - waste, branch)
            if next_bin:
                self._take(next_bin)
                path.append((next_bin, branch))
                waste = waste + self._capacity - sum(next_bin)
                branch = 0
                if not self._present:
                    self._best = [items for items, _ in path]
            elif path:
                last_bin, last_branch = path.pop()
                self._put_back(last_bin)
                waste = waste - self._capacity + sum(last_bin)
                branch = last_branch + 1
            else:
                break
        return self._best

    def _allowed_waste(self) -> int:
        return (len(self._best) - 1) * self._capacity - self._total

    def _least_waste(self) -> int:
        """Return a lower bound on wasted space.

        This is the residual capacity next to items larger than half a bin that the other items
        could not fill even if they were divisible.
        """
        waste = surplus = 0
        for residual in range((self._capacity + 1) // 2):
            surplus += residual * (
                self._counts[residual] - self._counts[self._capacity - residual]
            )
            if surplus < 0:
                waste, surplus = waste - surplus, 0
        return waste

    def _next_bin(self, max_waste: int, branch: int) -> Bin | None:
        """Return the largest item with its `branch`-th completion within `max_waste`, or None."""
        if (
            max_waste < 0
            or not self._present
            or branch
            and self._least_waste() > max_waste
        ):
            return None
        largest = self._present.bit_length() - 1
        self._take([largest])
        completions = self._fillings(self._capacity - largest, max_waste)
        completion = next(islice(completions, branch, None), None)
        self._put_back([largest])
        return None if completion is None else (largest, *completion)

    def _fillings(self, residual: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated completions that fit the residual capacity, least waste first."""
        self._steps_left -= 1
        if self._counts[residual]:
            yield (residual,)
            return
        sizes = [size for size in range(1, residual) if self._counts[size]]
        reachable_sums = [1]
        capacity_mask = (2 << residual) - 1
        for size in sizes:
            sums = reachable_sums[-1]
            for _ in range(min(self._counts[size], residual // size)):
                sums |= sums << size
            reachable_sums.append(sums & capacity_mask)
        for waste in range(min(max_waste, residual) + 1):
            for completion in self._subsets(
                residual - waste, sizes, reachable_sums, len(sizes)
            ):
                self._steps_left -= 1
                if self._steps_left < 0:
                    return
                if not self._dominated(completion, waste):
                    yield completion

    def _subsets(
        self,
        total: int,
        sizes: Sequence[int],
        reachable_sums: Sequence[int],
        num_sizes: int,
    ) -> Iterator[Bin]:
        """Yield the item subsets that sum to `total`, using only the `num_sizes` smallest sizes.

        `reachable_sums[n]` is the bitset of sums reachable with the n smallest sizes.
        """
        if total == 0:
            yield ()
        for index in reversed(range(bisect_right(sizes, total, hi=num_sizes))):
            if not reachable_sums[index + 1] >> total & 1:
                return
            size = sizes[index]
            for count in range(min(self._counts[size], total // size), 0, -1):
                if reachable_sums[index] >> total - count * size & 1:
                    tails = self._subsets(
                        total - count * size, sizes, reachable_sums, index
                    )
                    yield from ((size,) * count + tail for tail in tails)

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether another item could be added, or replace a subset no larger than itself.

        The subset would fit wherever that item would have gone, so the swap is never worse.
        """
        self._take(completion)
        remaining_sizes = self._present
        self._put_back(completion)
        single_sums = multi_sums = 0
        for size in completion:
            multi_sums |= (multi_sums | single_sums) << size
            single_sums |= 1 << size
        larger_sizes = (1 | single_sums | multi_sums) << 1 if waste else 0
        covered_waste = 1
        while covered_waste < waste:
            step = min(covered_waste, waste - covered_waste)
            larger_sizes = larger_sizes | larger_sizes << step
            covered_waste = covered_waste + step
        return bool(remaining_sizes & (multi_sums | larger_sizes))

    def _take(self, items: Iterable[int]) -> None:
        for size in items:
            self._counts[size] -= 1
            if not self._counts[size]:
                self._present ^= 1 << size

    def _put_back(self, items: Iterable[int]) -> None:
        for size in items:
            self._counts[size] += 1
            self._present |= 1 << size
