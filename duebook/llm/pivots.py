"""A pivot-permutation index for cosine similarity.

A vector's signature is the ordered list of its nearest reference points, or pivots. Similar vectors
rank the pivots similarly (Chávez, Figueroa and Navarro, "Effective Proximity Retrieval by
Ordering Permutations", 2008), so each vector is added to the posting lists of its first few pivots,
and two members of a list are compared if their signatures share enough pivots.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_CELLS = 1 << 21
_MEMBER_BATCH_SIZE = 256
_TRIAL_PAIRS = 2000
_POSTING_COUNT_CHOICES = (4, 6, 8, 12, 16, 24, 32, 48, 64)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert non-zero vectors to rows of a float64 matrix, padded or truncated to `width`.

    Each row is scaled by a power of two, which keeps squares in range without changing cosines.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)[:, :width]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def iter_row_slices(row_count: int, column_count: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into batches small enough to fit in memory."""
    batch_size = max(1, _MAX_BATCH_CELLS // max(column_count, 1))
    return (
        slice(start, start + batch_size) for start in range(0, row_count, batch_size)
    )


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """Inverted index over unit-length `pivots`.

    A vector is indexed under its `posted` nearest pivots, and its signature has twice as many.
    """

    pivots: np.ndarray
    posted: int
    min_shared: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_pivots: int, threshold: float, recall: float
    ) -> "PivotIndex":
        """Select up to `max_pivots` pivots and the fewest postings per vector that reach `recall`.

        Recall is estimated on worst-case pairs: each sample vector and a copy rotated towards
        another sample vector until their cosine similarity equals the threshold.
        """
        unit_vectors = _normalize_rows(sample)
        pivots = _select_diverse_pivots(unit_vectors, max_pivots, 2 * threshold**2 - 1)
        anchors = unit_vectors[-_TRIAL_PAIRS:]
        noise = np.random.default_rng(0).normal(0, 1e-6, anchors.shape)
        targets = np.roll(anchors, 1, axis=0) + noise
        orthogonal = _normalize_rows(
            targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
        )
        rotated = threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal

        for posting_count in _POSTING_COUNT_CHOICES:
            index = cls(pivots, min(posting_count, len(pivots)), min(3, len(pivots)))
            matches = (
                index.describe(anchors)[:, :, None]
                == index.describe(rotated)[:, None, :]
            )
            shares_list = matches[:, :posting_count, :posting_count].any(axis=(1, 2))
            if (
                np.mean(shares_list & (matches.sum(axis=(1, 2)) >= index.min_shared))
                >= recall
            ):
                break
        return index

    def describe(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's signature: the indices of its nearest pivots, nearest first."""
        signature_length = min(2 * self.posted, len(self.pivots))
        signatures = np.empty((len(matrix), signature_length), np.int32)
        for row_slice in iter_row_slices(len(matrix), len(self.pivots)):
            distances = -(matrix[row_slice] @ self.pivots.T)
            nearest = np.argpartition(distances, signature_length - 1, axis=1)[
                :, :signature_length
            ]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            signatures[row_slice] = np.take_along_axis(nearest, order, axis=1)
        return signatures

    def cores(
        self, matrix: np.ndarray, nearest: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each row's `nearest` pivot if it is within half the threshold angle, else -1.

        By the triangle inequality, any two vectors in the same *core* meet the threshold.
        """
        similarities = (_normalize_rows(matrix) * self.pivots[nearest]).sum(axis=1)
        return np.where(similarities > np.sqrt((1 + threshold) / 2) + 1e-9, nearest, -1)

    def candidates(self, pivot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signature pairs to verify in the posting list of `pivot`.

        A pair that shares several lists is verified only in the one with the lowest pivot index.
        """
        batches = np.split(
            right, range(_MEMBER_BATCH_SIZE, len(right), _MEMBER_BATCH_SIZE)
        )
        return np.hstack(
            [self._candidates_among(pivot, left, batch) for batch in batches]
        )

    def _candidates_among(
        self, pivot: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Index `right` as an indicator matrix and select pairs by pivots shared with `left`."""
        right_pivots = np.unique(right)
        member_idx = np.arange(len(right))[:, None]
        pivot_to_row = np.full(len(self.pivots), len(right_pivots))
        pivot_to_row[right_pivots] = np.arange(len(right_pivots))
        in_signature = np.zeros((len(right_pivots) + 1, len(right)), np.uint8)
        in_signature[pivot_to_row[right], member_idx] = 1
        in_lower_list = np.zeros(in_signature.shape, bool)
        postings = right[:, : self.posted]
        in_lower_list[pivot_to_row[postings], member_idx] = postings < pivot

        shared_counts = in_signature[pivot_to_row[left]].sum(axis=1, dtype=np.uint8)
        shares_lower_list = in_lower_list[pivot_to_row[left[:, : self.posted]]].any(
            axis=1
        )
        return (shared_counts >= self.min_shared) & ~shares_lower_list


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _select_diverse_pivots(
    unit_vectors: np.ndarray, max_pivots: int, max_cosine: float
) -> np.ndarray:
    """Greedily select up to `max_pivots` rows with pairwise similarity below `max_cosine`.

    Many pivots in one near-duplicate cluster would spread its members over unrelated posting lists.
    """
    pivots = np.empty((max_pivots, unit_vectors.shape[1]))
    pivot_count = 0
    for vector in unit_vectors:
        if pivot_count == 0 or (pivots[:pivot_count] @ vector).max() < max_cosine:
            pivots[pivot_count] = vector
            pivot_count += 1
            if pivot_count == max_pivots:
                break
    return pivots[:pivot_count]
