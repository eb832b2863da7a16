"""Exact nearest-neighbour search by cosine similarity over a block-max inverted index.

Rows are split into blocks, and each term's posting list records its maximum weight per block
(Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These maxima give
an upper bound on every score in a block, so a search scans blocks in descending order of that
bound and stops at the first block that cannot improve the current top k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Round scores to this many decimals so equal similarities tie regardless of summation order.
_DECIMALS = 12


class SparseVector(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index of unit `vectors` with positive weights and term ids below `term_count`.

    A *cell* is a (term, block) pair. Only non-empty cells are stored, to allow large vocabularies.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_rows: int = 256
    ):
        self._block_rows = block_rows
        self._blocks = len(vectors) // block_rows + 1
        rows = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, int), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])

        cells = terms * self._blocks + rows // block_rows
        order = np.argsort(cells, kind="stable")
        self._rows = rows[order] % block_rows
        self._weights = weights[order]
        self._cells, starts = np.unique(cells[order], return_index=True)
        self._starts = np.append(starts, len(cells))
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._first_cells = np.searchsorted(
            self._cells, np.arange(term_count + 1) * self._blocks
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` nearest rows and their positive cosine similarities.

        Results are sorted by descending similarity, with ties broken by lowest row index.
        """
        rows, scores = np.empty(0, int), np.empty(0)
        cells, lengths = _expand_ranges(
            self._first_cells[query.terms], self._first_cells[query.terms + 1]
        )
        products = self._maxima[cells] * np.repeat(query.weights, lengths)
        upper_bounds = np.bincount(self._cells[cells] % self._blocks, products)
        for block in np.argsort(-upper_bounds)[
            : np.count_nonzero(upper_bounds)
        ].tolist():
            if len(rows) == k and upper_bounds[block] < scores[-1] - 10.0**-_DECIMALS:
                break
            block_scores = self._score_block(query, block)
            matches = np.flatnonzero(block_scores)
            rows = np.concatenate([rows, matches + block * self._block_rows])
            scores = np.concatenate([scores, block_scores[matches]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores

    def _score_block(self, query: SparseVector, block: int) -> np.ndarray:
        cells = query.terms * self._blocks + block
        postings, lengths = _expand_ranges(
            *self._starts[self._cells.searchsorted([cells, cells + 1])]
        )
        products = self._weights[postings] * np.repeat(query.weights, lengths)
        return np.bincount(self._rows[postings], products).round(_DECIMALS)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all [start, end) ranges, and each range's length."""
    lengths = ends - starts
    return (
        np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum()),
        lengths,
    )
