"""A single island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin id, with ids numbered consecutively from 0. Genes are
whole bins rather than items, so a child inherits item groupings from its parents.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

from cardsieve.functions.shipping import register_module_by_value

register_module_by_value(__name__)

_UNASSIGNED = -1
_MUTATED_BINS = 8


@dataclass(frozen=True)
class Island:
    """Evolves packings for items with lengths from 1 to ``capacity``, using the given random generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing plus randomized tight packings.

        Stops early if a packing reaches the lower bound. Seeding with best-fit decreasing guarantees that the
        final result is no worse than that baseline.
        """
        population = [self.refilled(np.full(len(self.lengths), _UNASSIGNED))]
        while len(population) < size and not self.is_perfect(population[-1]):
            population.append(self.tightened(np.full(len(self.lengths), _UNASSIGNED)))
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Generate one child per generation and return the ``size`` fittest packings, best first."""
        population = sorted(population, key=self.cost)[:size]
        for _ in range(generations):
            if self.is_perfect(population[0]):
                break
            # Binary tournament selection: each parent is the better of two random candidates.
            receiver_idx, donor_idx = self.random.integers(
                len(population), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(population[receiver_idx], population[donor_idx])
            population = sorted(
                [*population, min(child, self.mutated(child), key=self.cost)],
                key=self.cost,
            )[:size]
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then by highest sum of squared fills, which favors packings close to freeing a bin."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def is_perfect(self, packing: np.ndarray) -> bool:
        """Check whether the bin count equals the lower bound from total length and items over half capacity."""
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            np.count_nonzero(2 * self.lengths > self.capacity),
        )
        return packing.max() + 1 == min_bins

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        is_assigned = packing != _UNASSIGNED
        return np.bincount(packing[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a random subset of the donor's well-filled bins into the receiver, keeping them intact.

        Receiver bins that contain a duplicated item are removed, and their other items are reinserted by best fit.
        """
        fills = self.fills(donor)
        well_filled = np.flatnonzero(fills >= np.median(fills))
        n_injected = int(len(well_filled) ** self.random.random())
        is_injected = np.isin(
            donor, self.random.choice(well_filled, n_injected, replace=False)
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + len(receiver)
        return self.refilled(child)

    def mutated(self, packing: np.ndarray) -> np.ndarray:
        """Empty the most underfilled bins and a few random ones, then repack their items tightly."""
        fills = self.fills(packing)
        underfilled = np.argsort(fills, kind="stable")[
            : min(np.count_nonzero(fills < self.capacity), 4 * _MUTATED_BINS)
        ]
        bins_to_empty = np.concatenate(
            [underfilled, self.random.integers(len(fills), size=_MUTATED_BINS)]
        )
        return self.tightened(
            np.where(np.isin(packing, bins_to_empty), _UNASSIGNED, packing)
        )

    def refilled(self, packing: np.ndarray) -> np.ndarray:
        """Place unassigned items by best-fit decreasing: longest first, each into the tightest bin that fits."""
        packing = _renumber_bins(packing)
        free_space = self.capacity - self.fills(packing)
        n_bins = len(free_space)
        underfilled = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[underfilled].tolist(), underfilled.tolist(), strict=True)
        )
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        unassigned = unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        for item, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist(), strict=True
        ):
            idx = bisect_left(open_bins, (length, 0))
            available, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self.capacity, n_bins)
            )
            n_bins = max(n_bins, bin_id + 1)
            packing[item] = bin_id
            if available > length:
                insort(open_bins, (available - length, bin_id))
        return packing

    def tightened(self, packing: np.ndarray) -> np.ndarray:
        """Pack unassigned items into new bins, starting each with the longest and filling it exactly if possible."""
        packing = _renumber_bins(packing)
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        new_bin = packing.max() + 1
        length_counts = np.bincount(
            self.lengths[unassigned], minlength=self.capacity + 1
        )
        items_by_length = {}
        for item, length in zip(
            unassigned.tolist(), self.lengths[unassigned].tolist(), strict=True
        ):
            items_by_length.setdefault(length, []).append(item)
        for longest in sorted(items_by_length, reverse=True):
            while length_counts[longest]:
                selected_lengths = [longest]
                free_space = self.capacity
                while selected_lengths:
                    for length in selected_lengths:
                        packing[items_by_length[length].pop()] = new_bin
                        length_counts[length] -= 1
                        free_space -= length
                    selected_lengths = (
                        self._next_lengths(length_counts, free_space)
                        if free_space
                        else []
                    )
                new_bin += 1
        return packing

    def _next_lengths(self, length_counts: np.ndarray, free_space: int) -> list[int]:
        """Select the next item lengths to add to a bin.

        Prefers one or two that fill it exactly, then one that leaves space for two more, then the longest that fits.
        """
        if length_counts[free_space]:
            return [free_space]
        feasible = np.flatnonzero(length_counts[:free_space])
        pairable = feasible[
            (2 * feasible <= free_space)
            & (length_counts[free_space - feasible] > (2 * feasible == free_space))
        ]
        if len(pairable):
            # Prefer pairs of similar length, because only short items can fill small gaps later.
            length = int(pairable[int(len(pairable) * self.random.random() ** 0.25)])
            return [length, free_space - length]
        preferred = (
            feasible[feasible <= free_space - 2 * feasible[0]]
            if len(feasible)
            else feasible
        )
        return (preferred if len(preferred) else feasible)[-1:].tolist()


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Return a copy of the packing with consecutive bin ids."""
    is_used = np.bincount(packing[packing != _UNASSIGNED], minlength=1) > 0
    return np.where(
        packing == _UNASSIGNED, _UNASSIGNED, np.cumsum(is_used)[packing] - 1
    )
