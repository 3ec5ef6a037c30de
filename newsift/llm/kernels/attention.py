"""Gated attention pooling over the passages of a text (Ilse, Tomczak and Welling, 2018).

A passage's features ``x`` are encoded as ``h = tanh(x E + e)``. Its attention weight is the softmax
of ``(tanh(h V) * sigmoid(h U)) w`` over the text's passages. A logistic output layer scores the
attention-weighted sum of ``h``. All weights are learned from text-level labels alone
(multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsift.llm.kernels.arrays import (
    change_mask,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from newsift.llm.kernels.texts import Texts

PASSAGE_WORDS = 48
WORD_BUCKETS = 64
HIDDEN = 32
GATES = 16

_STEPS = 600
_TEXTS_PER_STEP = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def _byte_classes() -> np.ndarray:
    """Build the lookup table from byte value to character class.

    Space, tab, newline and each ASCII punctuation mark have their own class; the rest are grouped.
    """
    groups = [b"aeiou", b"bcdfghjklmnpqrstvwxyz", bytes(range(65, 91)), b"0123456789"]
    groups += [
        bytes(range(0x80, 0xC0)),
        bytes(range(0xC0, 0xE0)),
        bytes(range(0xE0, 0x100)),
    ]
    groups += [
        bytes([code]) for code in (9, 10, *range(32, 127)) if not chr(code).isalnum()
    ]
    classes = np.zeros(256, np.int32)
    for class_id, members in enumerate(groups, 1):
        classes[list(members)] = class_id
    return classes


_BYTE_CLASSES = _byte_classes()
_CLASSES = int(_BYTE_CLASSES.max()) + 1
FEATURES = _CLASSES + WORD_BUCKETS + 5


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Texts are split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words is
    one passage. Features cover byte class and hashed word frequencies, repetition and length.
    """
    words = texts.words()
    sizes = np.diff(words.offsets)
    counts = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(counts)
    text_ids = sizes_to_run_ids(counts)
    positions = concat_ranges(0, counts)
    first_words = (
        words.offsets[text_ids] + positions * sizes[text_ids] // counts[text_ids]
    )
    first_bytes = texts.offsets[text_ids]
    first_bytes[positions > 0] = words.starts[first_words[positions > 0]]
    n_words = np.diff(first_words, append=len(words.starts))
    n_bytes = np.diff(first_bytes, append=len(texts.data))
    passage_ids = sizes_to_run_ids(n_words)

    def sqrt_frequencies(
        codes: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(totals)) * n_bins, totals) + codes
        histograms = np.bincount(flat_indices, minlength=len(totals) * n_bins).reshape(
            -1, n_bins
        )
        return np.sqrt(histograms / np.maximum(totals, 1)[:, None])

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, mask, len(text_ids)) / np.maximum(n_words, 1)

    def duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        return word_ratio(
            ~change_mask(np.sort(passage_ids.astype(np.uint64) << 32 | hashes >> 32))
        )

    columns = [
        sqrt_frequencies(_BYTE_CLASSES.take(texts.data), _CLASSES, n_bytes),
        0.3
        * sqrt_frequencies(
            (words.hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS, n_words
        ),
        duplicate_ratio(words.hashes),
        duplicate_ratio(
            words.hashes + 3 * np.roll(words.hashes, 1) * ~change_mask(passage_ids)
        ),
        word_ratio(~change_mask(words.hashes, passage_ids)),
        0.3 * np.log1p(n_bytes / np.maximum(n_words, 1)),
        0.3 * np.log1p(n_words),
    ]
    return np.column_stack(columns).astype(np.float32), offsets


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class AttentionModel:
    """A gated attention classifier, stored as the training feature means and named weights."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute per-text ``scores``, per-passage ``attention`` and intermediate activations."""
        w, sizes = self.weights, np.diff(offsets)
        inputs = (features - self.centre).astype(np.float64)
        hidden = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(hidden @ w["content"])
        gate = _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attention"]
        energy = np.exp(
            energy - np.repeat(reduce_runs(np.maximum, energy, offsets), sizes)
        )
        attention = energy / np.repeat(reduce_runs(np.add, energy, offsets), sizes)
        pooled = reduce_runs(np.add, attention[:, None] * hidden, offsets)
        return {
            "inputs": inputs,
            "hidden": hidden,
            "content": content,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "scores": _sigmoid(pooled @ w["output"] + w["output_bias"]),
        }

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        w = self.weights
        text_ids = sizes_to_run_ids(np.diff(offsets))
        inputs, hidden, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        ).values()
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[text_ids] * attention
        grad_energy = weighted_errors * ((hidden - pooled[text_ids]) @ w["output"])
        grad_product = np.outer(grad_energy, w["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = grad_content @ w["content"].T + grad_gate @ w["gate"].T
        grad_encoder = (grad_hidden + np.outer(weighted_errors, w["output"])) * (
            1 - hidden**2
        )
        return {
            "encoder": inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": hidden.T @ grad_content,
            "gate": hidden.T @ grad_gate,
            "attention": grad_energy @ (content * gate),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> AttentionModel:
        """Minimise the log loss using Adam with weight decay and a fixed random seed."""
        rng = np.random.default_rng(0)
        weights = {
            "encoder": rng.normal(0, 0.3, (FEATURES, HIDDEN)),
            "encoder_bias": np.zeros(HIDDEN),
            "content": rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
            "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
            "attention": np.zeros(GATES),
            "output": np.zeros(HIDDEN),
            "output_bias": np.zeros(1),
        }
        model = cls(features.sum(axis=0) / max(len(features), 1), weights)
        first_moments, second_moments = (
            {name: 0.0 for name in weights} for _ in range(2)
        )
        for step in range(1, _STEPS + 1 if len(labels) else 0):
            batch_ids = rng.integers(len(labels), size=_TEXTS_PER_STEP)
            sizes = offsets[batch_ids + 1] - offsets[batch_ids]
            batch = features[concat_ranges(offsets[batch_ids], sizes)]
            learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / _STEPS))
            for name, gradient in model.gradients(
                batch, sizes_to_offsets(sizes), labels[batch_ids]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-4
                update = first_moments[name] / (1 - 0.9**step) / scale
                weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * weights[name]
                )
        return model
