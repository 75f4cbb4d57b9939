"""Bin packing for a bounded group of items: best-fit decreasing, then swap-based local search.

The search increases the sum of squared bin loads. This favours moving load from lighter bins to
heavier ones, so the lightest bins are emptied and removed. It stops when no swap improves the
objective or the bin count reaches the lower bound.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Pack items largest first into the tightest bin. Return bins of indices into ``sizes``."""
    bins: Bins = []
    bins_by_free_space: defaultdict[int, Bins] = defaultdict(list)
    free_space_mask = 0
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        # Bit r of ``free_space_mask`` is set when some bin has remaining capacity r.
        if fit_mask := free_space_mask >> sizes[item]:
            free_space = sizes[item] + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - sizes[item]].append(target_bin)
        free_space_mask |= 1 << (free_space - sizes[item])
    return bins


class SwapSearch:
    """Local search that swaps one or two items for up to two others between underfull bins."""

    def __init__(self, bins: Bins, sizes: Sequence[int], capacity: int) -> None:
        self._bins = [list(items) for items in bins]
        self._sizes, self._capacity = sizes, capacity
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        self._versions = [0] * len(bins)
        # Indexed by subset size: a heap of candidate source bins, and a lower bound on their loads.
        self._offers: list[list[tuple[int, int, int]]] = [
            [] for _ in range(capacity + 1)
        ]
        self._lightest = np.full(capacity + 1, capacity)

    def run(self) -> Bins:
        """Improve the packing and return the non-empty bins."""
        min_bins = -(-sum(self._fills) // self._capacity)
        for bin_id in self._underfull():
            self._offer(bin_id)
        improved = True
        while improved and sum(map(bool, self._fills)) > min_bins:
            improved = False
            for bin_id in self._underfull():
                while 0 < self._fills[bin_id] < self._capacity and self._top_up(bin_id):
                    improved = True
        return [items for items in self._bins if items]

    def _underfull(self) -> list[int]:
        bin_ids = (i for i, load in enumerate(self._fills) if 0 < load < self._capacity)
        return sorted(bin_ids, key=lambda bin_id: -self._fills[bin_id])

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each achievable total size to a subset of at most two items from the bin."""
        by_size = defaultdict(list)
        for item in self._bins[bin_id]:
            by_size[self._sizes[item]].append(item)
        items = [item for group in by_size.values() for item in group[:2]]
        subsets = (
            subset for count in (2, 1, 0) for subset in combinations(items, count)
        )
        return {sum(self._sizes[item] for item in subset): subset for subset in subsets}

    def _offer(self, bin_id: int) -> None:
        load = self._fills[bin_id]
        self._versions[bin_id] += 1
        if load < self._capacity:
            for size in self._bundles(bin_id).keys() - {0}:
                heapq.heappush(
                    self._offers[size], (load, bin_id, self._versions[bin_id])
                )
                self._lightest[size] = min(self._lightest[size], load)

    def _top_up(self, target: int) -> bool:
        """Apply the best improving swap that adds load to ``target``. Return whether one exists."""
        # Bump the version to invalidate this bin's heap entries, so it cannot swap with itself.
        self._versions[target] += 1
        subsets = self._bundles(target)
        swap = self._best_exchange(self._fills[target], list(subsets))
        if swap:
            source, incoming_size, outgoing_size = swap
            self._move(self._bundles(source)[incoming_size], source, target)
            self._move(subsets[outgoing_size], target, source)
            self._offer(source)
        self._offer(target)
        return swap is not None

    def _best_exchange(
        self, load: int, outgoing_sizes: list[int]
    ) -> tuple[int, int, int] | None:
        """Return the best improving swap as (source bin, incoming size, outgoing size), or None."""
        deltas = np.arange(1, self._capacity - load + 1)
        incoming_sizes = np.add.outer(outgoing_sizes, deltas)
        while True:
            gains = deltas * (load + deltas - self._lightest[incoming_sizes])
            best_idx = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best_idx] <= 0:
                return None
            incoming_size = int(incoming_sizes[best_idx])
            candidates = self._offers[incoming_size]
            while candidates and candidates[0][2] != self._versions[candidates[0][1]]:
                heapq.heappop(candidates)
            if candidates and candidates[0][0] == self._lightest[incoming_size]:
                return candidates[0][1], incoming_size, outgoing_sizes[best_idx[0]]
            self._lightest[incoming_size] = (
                candidates[0][0] if candidates else self._capacity
            )

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self._bins[source].remove(item)
            self._bins[target].append(item)
            self._fills[source] -= self._sizes[item]
            self._fills[target] += self._sizes[item]
