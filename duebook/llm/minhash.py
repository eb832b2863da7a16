"""MinHash signatures over word shingles, and the similarity search a task runs on each tile."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose `width`-word shingle sets have Jaccard similarity >= `percent` / 100.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `width` words has one shingle, and a text with no words has none. Shingles are stored as
    64-bit hashes.

    `miss_rate` bounds the false negative probability for a pair exactly at the threshold. That
    probability drops sharply for more similar pairs.
    """

    width: int = 5
    percent: int = 75
    coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 < self.coordinates <= 256 and self.width > 0
        ):
            raise ValueError(
                "need 0 < percent <= 100, 0 < coordinates <= 256 and a width"
            )

    @cached_property
    def min_matches(self) -> int:
        """The number of matching coordinates a candidate needs, as high as `miss_rate` allows."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(1, sum(prob <= self.miss_rate for prob in binomial_cdf))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = (
            xxh3_64_intdigest(b"coordinate", seed) for seed in range(self.coordinates)
        )
        return np.array([[seed | 1] for seed in seeds], np.uint64)

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of `text`."""
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes.view(np.int64)
        width = min(self.width, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes *= _GOLDEN_RATIO_64
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))].view(
            np.int64
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per coordinate: its minimum hash, with its index in the low byte."""
        min_hashes = np.full(self.coordinates, ~np.uint64(0))
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].view(np.uint64)
            np.minimum(
                min_hashes, (self._multipliers * batch).min(axis=1), out=min_hashes
            )
        return min_hashes.view(np.int64) & ~0xFF | np.arange(self.coordinates)

    def sketch(self, text: str) -> tuple[int, bytes, np.ndarray | None]:
        """Return the size, digest and signature (None if empty) of the text's shingle set."""
        shingles = self.shingles(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            self.signature(shingles) if len(shingles) else None,
        )

    def suffices(self, overlap, summed_sizes):
        """Check whether two sets with `overlap` shingles in common meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (summed_sizes - overlap)

    def connect(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of similar sets under the lowest label, skipping same-label pairs."""
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # Only shingles that occur at least twice in the tile can be part of an overlap.
        shared_ids = [
            ids[doc_freqs[ids] > 1]
            for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ]
        max_overlaps = np.array([len(ids) for ids in shared_ids])
        index = InvertedIndex(
            np.stack([self.signature(shingles) for shingles in shingle_sets])
        )
        in_current_set = np.zeros(len(doc_freqs), bool)

        for row in range(len(shingle_sets) - 1):
            could_match = self.suffices(
                np.minimum(max_overlaps, max_overlaps[row]), sizes + sizes[row]
            )
            candidate_mask = could_match & (labels != labels[row])
            candidate_mask[:row] = False
            if not candidate_mask.any():
                continue
            in_current_set[shared_ids[row]] = True
            for candidate in index.colliding(row, candidate_mask, self.min_matches):
                min_label, max_label = sorted((labels[row], labels[candidate]))
                if min_label == max_label:
                    continue
                overlap = np.count_nonzero(in_current_set[shared_ids[candidate]])
                if self.suffices(overlap, sizes[row] + sizes[candidate]):
                    labels[labels == max_label] = min_label
            in_current_set[shared_ids[row]] = False
        return labels


class InvertedIndex:
    """Maps each coordinate-value key in a signature matrix to a posting list of rows."""

    def __init__(self, signatures: np.ndarray):
        _, list_ids, self._lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self._lists_of = list_ids.reshape(signatures.shape)
        self._rows = np.argsort(list_ids, axis=None) // signatures.shape[1]
        self._ends = np.cumsum(self._lengths)

    def colliding(
        self, row: int, candidate_mask: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the rows in `candidate_mask` that share at least `min_matches` keys with `row`.

        A match must appear outside the `min_matches` - 1 longest posting lists, so only the shorter
        lists (the prefix) are merged. The long lists are checked only for the resulting candidates
        (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
        Searches", 2008).
        """
        list_ids = self._lists_of[row]
        prefix, suffix = np.split(
            np.argsort(self._lengths[list_ids]), [len(list_ids) - min_matches + 1]
        )
        bounds = zip(
            self._ends[list_ids[prefix]].tolist(),
            self._lengths[list_ids[prefix]].tolist(),
        )
        postings = np.concatenate(
            [self._rows[end - length : end] for end, length in bounds]
        )
        prefix_counts = np.bincount(postings, minlength=len(candidate_mask))
        candidates = np.flatnonzero(candidate_mask & (prefix_counts > 0))
        suffix_counts = (self._lists_of[candidates][:, suffix] == list_ids[suffix]).sum(
            axis=1
        )
        return candidates[prefix_counts[candidates] + suffix_counts >= min_matches]
