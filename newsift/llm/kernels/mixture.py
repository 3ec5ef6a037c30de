"""Mixture model for language identification: n-gram likelihoods, EM fitting and model selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from newsift.llm.kernels.arrays import sizes_to_offsets, concat_ranges, reduce_runs
from newsift.llm.kernels.texts import Texts

ORDERS = (2, 4)
BUCKET_BITS = 17
BUCKETS = len(ORDERS) << BUCKET_BITS

# Each segment of this size (a few words) is assumed to be monolingual.
SEGMENT_BYTES = 32
# Correction factor: overlapping n-grams would otherwise count each byte this many times.
_OVERLAP = sum(ORDERS)
_EM_STEPS = 30
_EM_TOLERANCE = 1e-3
_MULTIPLIER = np.uint32(0x9E3779B1)


def normalize_letters(texts: Texts) -> Texts:
    """Lowercase the texts and collapse each run of non-letters into a single space."""
    data = texts.folded().data
    is_letter = data > ord("9")
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    text_starts = texts.offsets[texts.offsets < len(data)]
    keep_mask[text_starts] = is_letter[text_starts]
    keep_indices = np.flatnonzero(keep_mask)
    letters = np.where(is_letter, data, np.uint8(ord(" ")))[keep_indices]
    return Texts(letters, np.searchsorted(keep_indices, texts.offsets))


def ngram_buckets(texts: Texts) -> Iterator[np.ndarray]:
    """Yield, for each order, the hash bucket of the n-gram ending at each byte.

    Texts are left-padded with spaces.
    """
    windows = texts.data.astype(np.uint32)
    for lag in range(1, max(ORDERS)):
        lagged = np.roll(texts.data, lag)
        lagged[
            concat_ranges(texts.offsets[:-1], np.minimum(np.diff(texts.offsets), lag))
        ] = ord(" ")
        windows |= lagged.astype(np.uint32) << 8 * lag
    for order_idx, order in enumerate(ORDERS):
        ngrams = windows & np.uint32((1 << 8 * order) - 1)
        yield (ngrams * _MULTIPLIER >> 32 - BUCKET_BITS) + (order_idx << BUCKET_BITS)


def log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Convert counts by bucket and language to smoothed log probabilities.

    A uniform column is appended to represent unknown languages.
    """
    by_order = counts.reshape(len(ORDERS), 1 << BUCKET_BITS, counts.shape[1])
    frequencies = by_order / np.maximum(by_order.sum(axis=1, keepdims=True), 1)
    uniform = 2.0**-BUCKET_BITS
    smoothed = (1 - smoothing) * frequencies.reshape(counts.shape) + smoothing * uniform
    return np.log(
        np.column_stack([smoothed, np.full(BUCKETS, uniform)]), dtype=np.float32
    )


def segment_likelihoods(
    texts: Texts, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood of each segment per language, and each text's segment offsets."""
    counts = -(-np.diff(texts.offsets) // SEGMENT_BYTES)
    sizes = np.repeat(np.diff(texts.offsets), counts)
    starts = concat_ranges(0, counts) * sizes // np.repeat(counts, counts)
    bounds = np.append(starts + np.repeat(texts.offsets[:-1], counts), len(texts.data))

    likelihoods = np.zeros((len(starts), log_probs.shape[1]), np.float32)
    for buckets in ngram_buckets(texts):
        for step in range(SEGMENT_BYTES):
            positions = bounds[:-1] + step
            terms = log_probs.take(buckets.take(positions, mode="clip"), axis=0)
            terms[positions >= bounds[1:]] = 0
            likelihoods += terms
    return likelihoods / _OVERLAP, sizes_to_offsets(counts)


def fit_proportions(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture of allowed languages by EM. Return proportions and log likelihoods.

    Texts with no allowed language are skipped and get a log likelihood of ``-inf``.
    """
    proportions = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
    totals = np.full(len(allowed), -np.inf)
    sizes = np.diff(offsets)
    active = np.flatnonzero(allowed.any(axis=1) & (sizes > 0))
    rows = likelihoods[concat_ranges(offsets[active], sizes[active])].astype(np.float64)
    row_max = rows.max(axis=1)
    rows = np.exp(rows - row_max[:, None])
    log_scale = reduce_runs(np.add, row_max, sizes_to_offsets(sizes[active]))

    for _ in range(_EM_STEPS):
        if not len(active):
            break
        counts = sizes[active]
        bounds = sizes_to_offsets(sizes[active])
        joint = rows * np.repeat(proportions[active], counts, axis=0)
        evidence = joint @ np.ones(joint.shape[1])
        totals[active] = log_scale + reduce_runs(np.add, np.log(evidence), bounds)
        updated = (
            reduce_runs(np.add, joint / evidence[:, None], bounds) / counts[:, None]
        )
        unconverged = np.abs(updated - proportions[active]).max(axis=1) > _EM_TOLERANCE
        proportions[active] = updated
        active = active[unconverged]
        log_scale = log_scale[unconverged]
        rows = rows[np.repeat(unconverged, counts)]
    return proportions, totals


def select_languages(
    likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Choose each text's languages by greedy forward selection and return their proportions.

    Start with the most likely single language, then try the one with the largest potential gain.
    Accept it if the log likelihood improves by more than ``penalty`` plus half the log of the
    segment count, the Bayesian information criterion (BIC) penalty for one extra parameter.
    """
    sizes = np.diff(offsets)
    text_ids = np.arange(len(offsets) - 1)
    monolingual_scores = reduce_runs(np.add, likelihoods.astype(np.float64), offsets)
    proportions = np.zeros(monolingual_scores.shape)
    best_scores = monolingual_scores.max(axis=1)
    proportions[text_ids, monolingual_scores.argmax(axis=1)] = 1.0
    selected = proportions > 0
    min_gain = penalty + 0.5 * np.log(np.maximum(sizes, 1))

    active = sizes > 1
    while active.any():
        # A segment's likelihood under any mixture is at most that of its most likely language.
        segment_max = np.where(
            np.repeat(selected, sizes, axis=0), likelihoods, -np.inf
        ).max(axis=1)
        upper_bounds = reduce_runs(
            np.add, np.maximum(likelihoods, segment_max[:, None], dtype=float), offsets
        )
        upper_bounds[selected] = -np.inf
        active &= upper_bounds.max(axis=1) > best_scores + min_gain
        candidate = selected.copy()
        candidate[text_ids, upper_bounds.argmax(axis=1)] = True
        fitted, scores = fit_proportions(
            likelihoods, offsets, candidate & active[:, None]
        )
        active &= scores > best_scores + min_gain
        selected[active], proportions[active], best_scores[active] = (
            candidate[active],
            fitted[active],
            scores[active],
        )
    return proportions


def most_likely_known_language(
    likelihoods: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's most likely single language, excluding the unknown class."""
    totals = reduce_runs(np.add, likelihoods, offsets)
    totals[:, -1] = -np.inf
    return totals.argmax(axis=1)
