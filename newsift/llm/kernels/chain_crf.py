"""A linear-chain conditional random field (CRF) that tags each word as clean (0) or toxic (1).

With binary tags, a sequence's score is the sum of a unary weight for each toxic word and a pairwise
coupling for each adjacent pair of toxic words. The unary weight is a sum over hashed features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from newsift.llm.kernels.arrays import GOLDEN_RATIO_64, mix64
from newsift.llm.kernels.texts import Texts, Words

FEATURE_BITS = 21
# Prefix lengths used as stems, since inflected forms of a word share their leading bytes.
STEM_BYTES = (4, 5, 6, 7)

_MAX_LOG_ODDS = 30.0
_STEPS = 240
_LEARNING_RATE = 0.4
_SHRINKAGE = 0.02


@dataclass(frozen=True)
class Tokens:
    """A tokenised batch. ``forms`` has one row of full-word hashes and one row per stem length."""

    words: Words
    forms: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        folded = texts.folded()
        words = folded.words()
        prefixes = folded.chunks(words.starts, words.ends - words.starts)
        stems = [(prefixes << 64 - 8 * size) + np.uint64(size) for size in STEM_BYTES]
        is_first = np.zeros(len(prefixes) + 1, bool)
        is_first[words.offsets] = True
        return cls(words, np.stack([words.hashes, *stems]), is_first[:-1])

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the previous and next words, or 0 at text boundaries."""
        hashes = self.words.hashes
        is_last = np.roll(self.is_first, -1)
        return np.roll(hashes, 1) * ~self.is_first, np.roll(hashes, -1) * ~is_last

    def features(self) -> np.ndarray:
        """Return one row of weight indices per feature template: each word form, the shortest stem
        combined with the word length, and the left and right bigrams.
        """
        words, (prev_hashes, next_hashes) = self.words, self.neighbours()
        stem_with_length = (
            self.forms[1] + (words.ends - words.starts).astype(np.uint64) * 256
        )
        bigrams = [
            3 * prev_hashes + words.hashes + 1,
            5 * next_hashes + words.hashes + 2,
        ]
        return np.stack(
            [_feature_indices(row) for row in (*self.forms, stem_with_length, *bigrams)]
        )


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 32) * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS).astype(
        np.int32
    )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the forward messages in odds space.

    The recursion is ``m[t] = (1 + transitions[t] x) / (1 + x)``, where ``x = odds[t-1] m[t-1]``.
    """
    prev_odds = np.roll(odds, 1)
    return _prefix_scan(
        np.stack(
            [transitions * prev_odds, np.ones_like(odds), prev_odds, np.ones_like(odds)]
        )
    )


def _prefix_scan(coeffs: np.ndarray) -> np.ndarray:
    """Apply the maps ``(a x + b) / (c x + d)`` cumulatively, starting from ``x = 1``.

    Adjacent maps are composed pairwise, so a text of any length n takes O(log n) array operations.
    """
    a, b, c, d = coeffs
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        (a0, b0, c0, d0), (a1, b1, c1, d1) = coeffs[:, :-1:2], coeffs[:, 1::2]
        composed = np.stack(
            [a1 * a0 + b1 * c0, a1 * b0 + b1 * d0, c1 * a0 + d1 * c0, c1 * b0 + d1 * d0]
        )
        values[2::2] = _prefix_scan(composed / composed.sum(axis=0))
    x = values[:-1:2]
    values[1::2] = (a[::2] * x + b[::2]) / (c[::2] * x + d[::2])
    return values[1:]


def forward_backward(
    log_odds: np.ndarray, coupling: float, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals P(word is toxic) and P(word and previous word are both toxic)."""
    odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS), dtype=np.float64)
    transitions = np.where(is_first, 1.0, np.exp(coupling))
    forward = odds * _forward_messages(odds, transitions)
    posterior = (
        forward * _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    )
    marginals = posterior / (1 + posterior)
    prev_odds = np.roll(forward, 1) * transitions * ~is_first
    return marginals, marginals * prev_odds / (1 + prev_odds)


@dataclass
class ChainCrf:
    """A CRF with feature weights, a toxic-tag bias and a coupling between adjacent toxic tags."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the unary and pairwise marginals. See :func:`forward_backward`."""
        log_odds = self.bias + sum(self.weights.take(row) for row in features)
        return forward_backward(log_odds, self.coupling, is_first)

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> ChainCrf:
        """Maximise the conditional likelihood of ``(features, is_first, tags)`` using AdaGrad.

        Each step applies L2 regularisation only to the weights it updates.
        """
        n_toxic = sum(int(tags.sum()) for _, _, tags in batches)
        n_words = sum(len(tags) for _, _, tags in batches)
        model = cls(np.zeros(1 << FEATURE_BITS, np.float32), -_MAX_LOG_ODDS, 0.0)
        if not n_toxic:
            return model
        model.bias = float(np.log(n_toxic / (n_words - n_toxic + 1)))
        sum_squares = np.ones_like(model.weights)
        shared_sum_squares = np.ones(2)
        for step in range(max(_STEPS, 3 * len(batches))):
            features, is_first, tags = batches[step % len(batches)]
            marginals, pair_marginals = model.marginals(features, is_first)
            errors = tags - marginals
            error_indices = np.flatnonzero(np.abs(errors) > 1e-4)
            active, inverse = np.unique(features[:, error_indices], return_inverse=True)
            gradient = np.bincount(
                inverse.ravel(), np.tile(errors[error_indices], len(features))
            )
            gradient = gradient - _SHRINKAGE / len(batches) * model.weights[active]
            sum_squares[active] += gradient**2
            model.weights[active] += (
                _LEARNING_RATE * gradient / np.sqrt(sum_squares[active])
            )

            observed_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)
            shared_gradient = np.array(
                [errors.sum(), observed_pairs - pair_marginals.sum()]
            )
            shared_sum_squares += shared_gradient**2
            updates = _LEARNING_RATE * shared_gradient / np.sqrt(shared_sum_squares)
            model.bias, model.coupling = (
                model.bias + updates[0],
                model.coupling + updates[1],
            )
        return model


def context_bits(tokens: Tokens) -> np.ndarray:
    """Hash each word's neighbours to a one-hot 64-bit mask. Duplicate texts set the same bits."""
    prev_hashes, next_hashes = tokens.neighbours()
    return (np.uint64(1) << (mix64(3 * prev_hashes + next_hashes) >> 58)).view(np.int64)
