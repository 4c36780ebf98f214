"""An inverted index in blocks, each with the largest weight that a term has in it.

The sum of a query's largest weights in a block bounds what any entry there can
score, so blocks that can't reach the wanted score are never read and the
results are still exact.
"""

from __future__ import annotations

import numpy as np


def _spread(starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, with the weight of each."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), np.repeat(weights, sizes)


class BlockMaxIndex:
    def __init__(self, entry: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, entries: int, block: int = 64):
        """``entry[i]`` holds ``term[i]`` with ``weight[i]``; terms and entries are numbered from 0."""
        self.block, self.entries = block, entries
        self.blocks = -(-entries // block)
        order = np.lexsort((entry, term))
        self.entry, self.weight = entry[order], weight[order]
        cell = term[order] * self.blocks + self.entry // block
        first = np.flatnonzero(np.diff(cell, prepend=-1))  # only blocks that hold a term have a cell for it
        self.starts, self.most = np.append(first, len(cell)), np.zeros(len(first))
        np.maximum.at(self.most, np.repeat(np.arange(len(first)), np.diff(self.starts)), self.weight)
        self.cell_block = cell[first] % max(self.blocks, 1)
        self.cells = np.searchsorted(cell[first], np.arange(terms + 1) * self.blocks)
        self.peak = np.zeros(terms)
        np.maximum.at(self.peak, term[order], self.weight)

    def _bounds(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each block can score at most, and the cells and weights behind it."""
        cells, weights = _spread(self.cells[terms], self.cells[terms + 1], weights)
        return np.bincount(self.cell_block[cells], weights * self.most[cells], self.blocks), cells, weights

    def _scores(self, blocks: np.ndarray, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of all entries, 0 outside the chosen blocks."""
        own = blocks[self.cell_block[cells]]
        cells = cells[own]
        at, weights = _spread(self.starts[cells], self.starts[cells + 1], weights[own])
        return np.bincount(self.entry[at], weights * self.weight[at], self.entries)

    def at_least(self, terms: np.ndarray, weights: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Entries that score ``least`` or more, in order."""
        bounds, cells, weights = self._bounds(terms, weights)
        blocks = bounds >= least - 1e-9
        if not blocks.any():
            return []
        scores = self._scores(blocks, cells, weights)
        return [(int(i), float(scores[i])) for i in np.flatnonzero((scores >= least - 1e-9) & np.repeat(blocks, self.block)[: self.entries])]


class NearestIndex:
    """Finds the entries that score most, or enough, by the scores of all."""

    def __init__(self, entry: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, entries: int, block: int = 2048):
        """``entry[i]`` holds ``term[i]`` with ``weight[i]``; terms and entries are numbered from 0.

        Frequent terms are added up for ``block`` entries at once, which then stay in the processor's cache.
        """
        self.entries, self.block = entries, block
        sizes = np.bincount(term, minlength=terms)
        # Terms in over an eighth of the entries have a row with their weight in each, the others a list.
        often = np.flatnonzero(sizes * 8 > entries)
        self.row = np.full(terms, -1, np.int32)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), entries))
        row = self.row[term]
        self.rows[row[row >= 0], entry[row >= 0]] = weight[row >= 0]
        order = np.flatnonzero(row < 0)
        order = order[np.lexsort((entry[order], term[order]))]
        self.entry, self.weight = entry[order].astype(np.int32), weight[order]
        sizes[often] = 0
        self.starts = np.append(0, np.cumsum(sizes))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, float]]:
        """The ``k`` entries that score most, above 0, best first, and all that tie with the last of them."""
        return self.nearest_of_each([(terms, weights)], k)[0]

    def nearest_of_each(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[int, float]]]:
        """``nearest`` for several queries at once."""
        return [self._best(own, k) for own in self._scores(queries)]

    def at_least(self, terms: np.ndarray, weights: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Entries that score ``least`` or more, in order."""
        scores = self._scores([(terms, weights)])[0]
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= least - 1e-9)]

    def _scores(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Scores of all entries: one product for the frequent terms of all queries, and the lists of the rare ones."""
        frequent = np.zeros((len(queries), len(self.rows)))
        for own, (terms, weights) in zip(frequent, queries):
            row = self.row[terms]
            own[row[row >= 0]] = weights[row >= 0]
        scores = np.empty((len(queries), self.entries))
        for at in range(0, self.entries, self.block):
            scores[:, at : at + self.block] = frequent @ self.rows[:, at : at + self.block]
        for own, (terms, weights) in zip(scores, queries):
            at, spread = _spread(self.starts[terms], self.starts[terms + 1], weights)
            own += np.bincount(self.entry[at], spread * self.weight[at], self.entries)
        return scores

    @staticmethod
    def _best(scores: np.ndarray, k: int) -> list[tuple[int, float]]:
        least = np.partition(scores, -k)[-k] - 1e-12 if len(scores) > k else 0.0
        best = np.flatnonzero((scores > 0) & (scores >= least))
        return [(int(i), float(scores[i])) for i in best[np.argsort(-scores[best], kind="stable")]]
