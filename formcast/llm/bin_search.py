"""Bin packing for a bounded pool of items: best-fit decreasing, followed by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

import numpy as np

# Maps the number of items swapped out of the receiving bin to the allowed numbers of items swapped in.
_SWAP_SIZES = {0: (1,), 1: (1, 2), 2: (1,)}


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            residual, best_bin = capacity, []
            bins.append(best_bin)
        else:
            residual = residuals[index]
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        best_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(best_bin)
    return bins


def improve_packing(bins: Sequence[Sequence[int]], capacity: int) -> list[list[int]]:
    """Move and swap items between underfull bins while doing so increases the sum of squared bin loads.

    This objective favours shifting load from emptier bins to fuller ones, and bins that become empty are removed.
    It is bounded and strictly increases with every swap, so the search terminates.
    """
    bins = [list(sizes) for sizes in bins]
    while _run_swap_pass(
        [sizes for sizes in bins if 0 < sum(sizes) < capacity], capacity
    ):
        pass
    return [sizes for sizes in bins if sizes]


def _run_swap_pass(bins: list[list[int]], capacity: int) -> bool:
    """Greedily apply the best swaps for each bin, fullest first. Return whether any swap was made."""
    bins.sort(key=sum, reverse=True)
    swap_index = _SwapIndex(bins, capacity)
    changed = False
    for bin_id, receiver in enumerate(bins):
        swap_index.withdraw(bin_id)
        while receiver and (swap := swap_index.best_exchange(receiver)):
            outgoing, donor_id, incoming = swap
            swap_index.withdraw(donor_id)
            for sizes, source, target in (
                (outgoing, receiver, bins[donor_id]),
                (incoming, bins[donor_id], receiver),
            ):
                for size in sizes:
                    source.remove(size)
                    target.append(size)
            swap_index.post(donor_id)
            changed = True
        if sum(receiver) < capacity:
            swap_index.post(bin_id)
    return changed


def _item_combinations(sizes: list[int]) -> dict[tuple[int, int], tuple[int, ...]]:
    """Map each ``(item count, total size)`` achievable with one or two items to one such combination."""
    sorted_sizes = sorted(sizes)
    candidates = [
        size
        for i, size in enumerate(sorted_sizes)
        if i < 2 or sorted_sizes[i - 2] != size
    ]
    return {
        (count, sum(combo)): combo
        for count in (1, 2)
        for combo in combinations(candidates, count)
    }


class _SwapIndex:
    """Index for finding the least-loaded bin with one or two items of a given total size, without a full scan."""

    def __init__(self, bins: list[list[int]], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._least_fill = np.full((3, capacity + 1), np.inf)
        self._queues = defaultdict(list)
        self._posted = {}
        for bin_id in range(len(bins)):
            self.post(bin_id)

    def post(self, bin_id: int) -> None:
        load, combos = self._posted[bin_id] = sum(
            self._bins[bin_id]
        ), _item_combinations(self._bins[bin_id])
        for key in combos:
            heappush(self._queues[key], (load, bin_id))
            self._least_fill[key] = self._queues[key][0][0]

    def withdraw(self, bin_id: int) -> None:
        for key in self._posted.pop(bin_id)[1]:
            queue = self._queues[key]
            while queue and not self._stands(key, *queue[0]):
                heappop(queue)
            self._least_fill[key] = queue[0][0] if queue else np.inf

    def best_exchange(
        self, receiver: list[int]
    ) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
        """Return the highest-gain swap as ``(outgoing, donor_id, incoming)``, or None if no swap has positive gain."""
        load = sum(receiver)
        if load == self._capacity:
            return None
        deltas = np.arange(1, self._capacity - load + 1)
        best_gain, best_swap = 0, None
        for (n_outgoing, total), outgoing in [
            ((0, 0), ()),
            *_item_combinations(receiver).items(),
        ]:
            for n_incoming in _SWAP_SIZES[n_outgoing]:
                gains = deltas * (
                    load
                    + deltas
                    - self._least_fill[n_incoming, total + 1 : total + 1 + len(deltas)]
                )
                best_index = int(gains.argmax())
                if gains[best_index] > best_gain:
                    key = n_incoming, total + 1 + best_index
                    donor_id = self._queues[key][0][1]
                    best_gain = gains[best_index]
                    best_swap = (outgoing, donor_id, self._posted[donor_id][1][key])
        return best_swap

    def _stands(self, key: tuple[int, int], load: int, bin_id: int) -> bool:
        indexed_load, combos = self._posted.get(bin_id, (None, ()))
        return load == indexed_load and key in combos
