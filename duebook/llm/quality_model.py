"""Text feature extraction and a Bradley-Terry model for ranking texts by quality."""

import math
import zlib
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np

from duebook.llm.logistic import fit_logistic

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            ascii_lowercase,
            ascii_uppercase,
            digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
        )
    ],
    float,
)
_KNOT_QUANTILES = (0.002, 0.02, 0.06, 0.5, 0.94, 0.98, 0.998)


def text_statistics(text: str) -> dict[str, float]:
    """Compute vocabulary-independent statistics over the full text."""
    data = text.encode()
    words = data.split()
    lines = [line.strip() for line in data.splitlines() if line.strip()]
    word_freqs = Counter(words)
    size_bytes = max(len(data), 1)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n_lower, n_upper, n_digits, n_punctuation, n_symbols = (
        _BYTE_CLASSES @ byte_counts
    ).tolist()
    word_lengths = np.fromiter(map(len, words), int, len(words))
    return {
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(word_lengths.sum() / word_count),
        "short_words": np.count_nonzero(word_lengths <= 3) / word_count,
        "word_variety": math.log1p(len(word_freqs)) / math.log1p(word_count),
        "commonest_word": (max(word_freqs.values(), default=1) - 1) / word_count,
        "upper_case": n_upper / max(n_lower + n_upper, 1),
        "numerals": n_digits / size_bytes,
        "prose_marks": n_punctuation / size_bytes,
        "symbols": n_symbols / size_bytes,
        "log_line_length": math.log1p(len(words) / line_count),
        "repeated_lines": (len(lines) - len(set(lines))) / line_count,
        "finished_lines": sum(line.endswith((b".", b"?", b'"')) for line in lines)
        / line_count,
        "compressed": len(zlib.compress(data, 1)) / (size_bytes + 64),
    }


def text_features(text: str) -> list[float]:
    return list(text_statistics(text).values())


FEATURE_COUNT = len(text_features(""))


@dataclass(frozen=True, eq=False)
class BradleyTerry:
    """Pairwise ranking model where P(A is preferred to B) = sigmoid(strength(A) - strength(B)).

    Strength is a sum of piecewise linear functions, one per feature, so both high and low feature
    values can be penalized. The functions are constant beyond their outer `knots`.
    """

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, pairs: np.ndarray, ridge: float = 1.0
    ) -> "BradleyTerry":
        """Fit on (winner, loser) row indices into `features`. With no `pairs`, all texts tie."""
        if not len(pairs):
            features = np.zeros((1, FEATURE_COUNT))
        knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
        encoded = _encode_piecewise_linear(features, knots)
        differences = encoded[pairs[:, 0]] - encoded[pairs[:, 1]]
        # Pairs that reuse the same texts are not independent, so scale up the regularization.
        reuse_factor = len(pairs) / max(
            min(len(set(indices)) for indices in pairs.T.tolist()), 1
        )
        return cls(
            knots,
            fit_logistic(
                differences, np.ones(len(pairs)), ridge * max(reuse_factor, 1)
            ),
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return _encode_piecewise_linear(features, self.knots) @ self.weights

    def __call__(self, text: str) -> float:
        return float(self.strengths(np.array([text_features(text)]))[0])


def pairs_from_labels(labels: np.ndarray, pairs_per_row: int = 2) -> np.ndarray:
    """Pair rows labelled 1 with rows labelled 0, using each at least `pairs_per_row` times."""
    class_indices = [np.flatnonzero(labels == label) for label in (1, 0)]
    pair_count = (
        pairs_per_row * max(map(len, class_indices))
        if all(map(len, class_indices))
        else 0
    )
    rng = np.random.default_rng(0)
    return np.stack(
        [rng.permutation(np.resize(idx, pair_count)) for idx in class_indices], axis=1
    )


def _encode_piecewise_linear(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as the fraction of each knot interval that lies below its value."""
    widths = np.diff(knots, axis=0)
    fractions = np.clip(features[:, None, :] - knots[:-1], 0, widths) / np.maximum(
        widths, 1e-9
    )
    return fractions.reshape(len(features), -1)
