"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples."""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import compress, count
from string import punctuation
from typing import NamedTuple

import numpy as np

from duebook.llm.block_max import BlockMaxIndex, SparseVector
from duebook.llm.logistic import fit_logistic, sigmoid

_PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# The Latin-1, general and East Asian punctuation blocks.
_UNICODE_PUNCTUATION = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")

# Sliding window size in words, roughly one paragraph.
_WINDOW_WORDS = 200

_MAX_EVIDENCE = 3
# Vote weight is cosine / (distance + floor). The floor keeps it finite for identical texts.
_DISTANCE_FLOOR = 0.25


def split_words(text: str) -> list[bytes]:
    """Split text into lowercase tokens on whitespace and punctuation."""
    normalized = text if text.isascii() else _UNICODE_PUNCTUATION.sub(" ", text)
    return normalized.lower().encode().translate(_PUNCTUATION_TO_SPACES).split()


class BagOfWords(NamedTuple):
    """The sorted IDs of a text's lexicon terms, and their frequencies."""

    terms: tuple[int, ...]
    counts: tuple[int, ...]


class Lexicon:
    """Converts a text to a bag of words and a *coverage* score.

    Coverage is the highest fraction of lexicon terms in any sliding window of `_WINDOW_WORDS`
    words, so surrounding clean text cannot dilute a toxic passage. A shorter text is one window.
    """

    def __init__(self, terms: Sequence[bytes]):
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}

    def __call__(self, text: str) -> tuple[BagOfWords, float]:
        tokens = split_words(text)
        positions = list(compress(count(), map(self._numbers.__contains__, tokens)))
        term_counts = Counter(self._numbers[tokens[pos]] for pos in positions)
        window_counts = (
            bisect_left(positions, pos + _WINDOW_WORDS) - i
            for i, pos in enumerate(positions)
        )
        coverage = (
            max(window_counts) / min(len(tokens), _WINDOW_WORDS) if positions else 0.0
        )
        terms = tuple(sorted(term_counts))
        return BagOfWords(terms, tuple(map(term_counts.get, terms))), coverage


class Example(NamedTuple):
    """A labelled text. Each `group` of duplicates gets one vote; `weight` is this text's share."""

    doc_id: int
    label: int
    group: int
    weight: float
    coverage: float
    bag: BagOfWords


class KnnClassifier:
    """Distance-weighted k-NN classifier over TF-IDF cosine similarity that outputs probabilities.

    Examples with identical bags are merged into one neighbour with their combined votes. Scores
    are calibrated with Platt scaling (Platt, 1999), fitted on leave-one-group-out votes for one
    example per group. Coverage is also a calibration feature, since a vote based on a single
    isolated term is less reliable.
    """

    def __init__(
        self, examples: Iterable[Example], idf: np.ndarray, num_neighbours: int
    ):
        self._idf, self._neighbours = idf, num_neighbours
        by_bag, first_by_group = defaultdict(list), {}
        for example in sorted(examples):
            by_bag[example.bag].append(example)
            if example.bag.terms:
                first_by_group.setdefault(example.group, example)
        toxic, total = _votes(by_bag.pop(BagOfWords((), ()), []))
        self._blank_score = (toxic + 0.5) / (total + 2)

        # Sort rows by their highest-weighted term to tighten the block-max bounds.
        vectors = {bag: self._vector(bag) for bag in by_bag}
        bags = sorted(
            by_bag, key=lambda bag: vectors[bag].terms[vectors[bag].weights.argmax()]
        )
        self._index = BlockMaxIndex([vectors[bag] for bag in bags], len(idf))
        self._first = [by_bag[bag][0][:2] for bag in bags]
        self._votes = np.reshape([_votes(by_bag[bag]) for bag in bags], (-1, 2))

        members = defaultdict(list)
        for row, bag in enumerate(bags):
            for example in by_bag[bag]:
                members[example.group, row].append(example)
        features, labels = [], []
        for bag in bags:
            rows, cosines = self._index.nearest(vectors[bag], num_neighbours + 1)
            for example in by_bag[bag]:
                if example is first_by_group[example.group]:
                    in_group_votes = [
                        _votes(members.get((example.group, row), ()))
                        for row in rows.tolist()
                    ]
                    out_of_group_votes = _distance_weight(cosines) @ (
                        self._votes[rows] - in_group_votes
                    )
                    features.append(
                        _calibration_features(*out_of_group_votes, example.coverage)
                    )
                    labels.append(example.label)
        self._calibration = _fit_platt_scaling(
            np.reshape(features, (-1, 3)), np.array(labels)
        )

    def __call__(self, bag: BagOfWords, coverage: float) -> tuple[float, list[tuple]]:
        """Return the probability of label 1 and the nearest examples as (doc_id, label, cosine)."""
        if not bag.terms:
            return self._blank_score, []
        rows, cosines = self._index.nearest(self._vector(bag), self._neighbours)
        margin = self._calibration @ _calibration_features(
            *(_distance_weight(cosines) @ self._votes[rows]), coverage
        )
        evidence = [
            (*self._first[row], cosine)
            for row, cosine in zip(rows[:_MAX_EVIDENCE], cosines)
        ]
        return float(sigmoid(margin)), evidence

    def _vector(self, bag: BagOfWords) -> SparseVector:
        terms, counts = np.array(bag)
        weights = (1 + np.log(counts)) * self._idf[terms]
        return SparseVector(terms, weights / math.sqrt(weights @ weights))


def _votes(examples: Sequence[Example]) -> tuple[float, float]:
    """Return the total weight of the toxic examples and of all examples."""
    return sum(e.weight * e.label for e in examples), sum(e.weight for e in examples)


def _distance_weight(cosine):
    return cosine / (1 - cosine + _DISTANCE_FLOOR)


def _calibration_features(
    toxic: float, total: float, coverage: float
) -> tuple[float, float, float]:
    odds = (max(toxic, 0) + 0.5) / (max(total - toxic, 0) + 0.5)
    return math.log(odds), math.log(100 * coverage), 1.0


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
    )
    return fit_logistic(features, smoothed_labels, ridge=0.1)
