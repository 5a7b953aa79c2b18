"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996). It runs inside a Spark task.

A packing is an array holding the bin index of each item. Each bin is a gene.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

_UNPLACED = -1

# Maximum number of bins that crossover injects from the donor, and of least-filled bins that mutation empties.
_MAX_INJECTED_BINS = 24
_MAX_OPENED_BINS = 6

# Maximum relative noise added to item lengths when sorting for the initial population. The first packing has none.
_INITIAL_POPULATION_NOISE = 0.3


class Island:
    """Evolves packings of items with the given ``lengths``. Results are deterministic for a given ``seed``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-self._lengths.sum() // capacity),
            np.count_nonzero(2 * self._lengths > capacity),
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Seed the population with best-fit decreasing (BFD) and noisy variants, so no result is worse than BFD."""
        empty_packing = np.full(len(self._lengths), _UNPLACED, np.int32)
        return [
            self._best_fit(
                empty_packing, blur=_INITIAL_POPULATION_NOISE * i / population_size
            )
            for i in range(population_size)
        ]

    def evolve(
        self, packings: Iterable[np.ndarray], population_size: int, max_offspring: int
    ) -> list[np.ndarray]:
        """Evolve until ``max_offspring`` or the bin count lower bound is reached; return the fittest, best first."""
        population = {self._cost(packing): packing for packing in packings}
        for _ in range(max_offspring):
            ranked_costs = sorted(population)[:population_size]
            if ranked_costs[0][0] <= self._fewest_bins:
                break
            population = {cost: population[cost] for cost in ranked_costs}
            rank_a, rank_b, donor_rank = self._random.integers(
                len(ranked_costs), size=3
            )
            child = self.cross(
                population[ranked_costs[min(rank_a, rank_b)]],
                population[ranked_costs[donor_rank]],
            )
            population[self._cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop overlapping and mutated ``receiver`` bins, and best-fit the rest."""
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        well_filled_bins = np.flatnonzero(donor_loads >= donor_loads.mean())
        is_injected = np.isin(
            donor,
            self._random.choice(
                well_filled_bins, self._random.integers(_MAX_INJECTED_BINS) + 1
            ),
        )

        emptiest_bins = np.argsort(receiver_loads, kind="stable")[
            : 4 * _MAX_OPENED_BINS
        ]
        mutated_bins = self._random.choice(
            emptiest_bins, self._random.integers(_MAX_OPENED_BINS + 1)
        )
        is_displaced = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated_bins])
        )
        return self._best_fit(
            np.select(
                [is_injected, is_displaced],
                [donor + len(receiver_loads), _UNPLACED],
                receiver,
            )
        )

    def _cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Rank by bin count, breaking ties in favour of uneven loads: a nearly empty bin is easier to eliminate."""
        bin_loads = self._fills(packing)
        return len(bin_loads), -float(np.square(bin_loads).sum())

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths)

    def _best_fit(self, partial_packing: np.ndarray, blur: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that fits it. Bins are renumbered."""
        packing = partial_packing.copy()
        is_placed = partial_packing != _UNPLACED
        n_items = len(partial_packing)
        bin_loads = np.bincount(
            partial_packing[is_placed], self._lengths[is_placed]
        ).astype(np.int64)
        packing[is_placed] = (np.cumsum(bin_loads > 0) - 1)[partial_packing[is_placed]]
        free_space = self._capacity - bin_loads[bin_loads > 0]
        # Encode each bin's free space and index in a single integer sort key.
        n_bins = len(free_space)
        bin_keys = np.sort(
            (free_space * n_items + np.arange(len(free_space)))[free_space > 0]
        ).tolist()

        unplaced = np.flatnonzero(~is_placed)
        noisy_lengths = self._lengths[unplaced] * (
            1 + blur * self._random.random(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-noisy_lengths, kind="stable")]
        assigned_bins = []
        for scaled_length in (self._lengths[unplaced] * n_items).tolist():
            index = bisect_left(bin_keys, scaled_length)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index)
            else:
                bin_key = self._capacity * n_items + n_bins
                n_bins = n_bins + 1
            assigned_bins.append(bin_key % n_items)
            if bin_key - scaled_length >= n_items:
                insort(bin_keys, bin_key - scaled_length)
        packing[unplaced] = assigned_bins
        return packing
