"""Minimizer (anchor) selection, which samples the text positions used for suffix sorting.

A window is a substring of the minimum duplicate length. Its anchor, or minimizer, is the shorter
fixed-length substring with the lowest hash. This depends only on the window's content, so equal
windows have equal anchors at equal offsets. Adjacent windows usually share an anchor; a run of
such windows is called a stretch (a super-k-mer).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsift.llm.kernels.arrays import change_mask, mix64, concat_ranges, run_offsets
from newsift.llm.kernels.texts import Texts

STRETCH = np.dtype(
    [("anchor", "<i4"), ("first", "<i4"), ("windows", "u1"), ("print", "<u8")]
)
FINGERPRINT_BITS = 48

_WINDOWS_PER_CHUNK = 1 << 17
_MULTIPLIER = np.uint32(0x9E3779B1)


def fingerprints(keys: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` bytes of each row."""
    prefixes = np.zeros((len(keys), _align_to_word_size(length)), np.uint8)
    prefixes[:, :length] = keys[:, :length]
    hashes = np.zeros(len(keys), np.uint64)
    for word in prefixes.view("<u8").T:
        hashes = mix64(hashes ^ word)
    return hashes >> 64 - FINGERPRINT_BITS


@dataclass(frozen=True)
class AnchorLayout:
    """Window and anchor lengths, and the sort key layout derived from them.

    A stretch's key starts with the suffix at its anchor, truncated at the end of the stretch. This
    is followed by the bytes preceding the anchor, their length, and the window count.
    """

    window: int
    anchor: int

    @classmethod
    def for_windows(cls, window: int) -> AnchorLayout:
        """Create a layout whose anchors are normally half the window length.

        Longer anchors are sampled more densely, while shorter ones match by chance.
        """
        return cls(window, max(1, window // 2, window - 254))

    @property
    def slack(self) -> int:
        return self.window - self.anchor

    @property
    def stretch_width(self) -> int:
        return _align_to_word_size(self.window + self.slack + 2)

    @property
    def window_width(self) -> int:
        return _align_to_word_size(self.window)

    def stretches(self, texts: Texts) -> np.ndarray:
        """Return stretches and anchor fingerprints, skipping windows that cross a text boundary."""
        ends = texts.offsets[1:]
        tail_lengths = np.minimum(np.diff(texts.offsets), self.window - 1)
        crosses_boundary = np.zeros(len(texts.data), bool)
        crosses_boundary[concat_ranges(ends - tail_lengths, tail_lengths)] = True

        chunks = [np.zeros(0, STRETCH)]
        for start in range(0, len(texts.data) - self.window + 1, _WINDOWS_PER_CHUNK):
            # Overlap the chunks so that each stretch is fully contained in the one it starts in.
            base = max(start - 1, 0)
            data = texts.data[
                base : start + _WINDOWS_PER_CHUNK + self.slack + self.window - 1
            ]
            anchors = self._anchor_of_each_window(data)
            anchors[crosses_boundary[base : base + len(anchors)]] = -1
            offsets = run_offsets(change_mask(anchors))
            starts = base + offsets[:-1]
            anchors = anchors[offsets[:-1]]
            in_chunk = (
                (anchors >= 0)
                & (starts >= start)
                & (starts < start + _WINDOWS_PER_CHUNK)
            )
            chunk = np.empty(np.count_nonzero(in_chunk), STRETCH)
            chunk["anchor"], chunk["first"] = base + anchors[in_chunk], starts[in_chunk]
            chunk["windows"] = np.diff(offsets)[in_chunk]
            anchor_bytes = sliding_window_view(data, self.anchor)[anchors[in_chunk]]
            chunk["print"] = fingerprints(anchor_bytes, self.anchor)
            chunks.append(chunk)
        return np.concatenate(chunks)

    def stretch_keys(self, texts: Texts, stretches: np.ndarray) -> np.ndarray:
        """Build the sort key for each stretch."""
        span = self.window + self.slack
        prefix_lengths = (stretches["anchor"] - stretches["first"]).astype(np.int16)
        starts = self.slack - prefix_lengths
        ends = starts + stretches["windows"] + self.window - 1
        padded = np.pad(texts.data, (self.slack, self.window))
        context = sliding_window_view(padded, span)[stretches["anchor"]]
        columns = np.arange(span, dtype=np.int16)
        context *= (columns >= starts[:, None]) & (columns < ends[:, None])

        keys = np.zeros((len(stretches), self.stretch_width), np.uint8)
        keys[:, : self.window] = context[:, self.slack :]
        keys[:, self.window : span] = context[:, : self.slack]
        keys[:, span], keys[:, span + 1] = prefix_lengths, stretches["windows"]
        return keys

    def window_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the window count stored in each stretch key."""
        return keys[:, self.window + self.slack + 1].astype(np.int64)

    def window_keys(
        self, keys: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand stretches into the windows that end within ``max_distances`` of the anchor.

        Return each window's key, source row and offset within its stretch.
        """
        span = self.window + self.slack
        counts = self.window_counts(keys)
        rows = np.repeat(np.arange(len(keys)), counts)
        offsets = concat_ranges(0, counts)
        in_range = self.window + offsets - keys[rows, span] <= max_distances[rows]
        rows, offsets = rows[in_range], offsets[in_range]
        context = np.hstack([keys[:, self.window : span], keys[:, : self.window]])
        starts = self.slack + offsets - keys[rows, span]
        windows = np.zeros((len(rows), self.window_width), np.uint8)
        windows[:, : self.window] = sliding_window_view(context, self.window, axis=1)[
            rows, starts
        ]
        return windows, rows, offsets

    def _anchor_of_each_window(self, data: np.ndarray) -> np.ndarray:
        """Locate anchors with a rolling hash and a sliding minimum, doubling the span each step."""
        hashes, length = data.astype(np.uint32), 1
        while length < self.anchor:
            step = min(length, self.anchor - length)
            hashes = hashes[:-step] * _MULTIPLIER + hashes[step:]
            hashes ^= hashes >> 15
            length += step
        minima = (hashes * _MULTIPLIER).astype(np.uint64) << 32
        minima |= np.arange(len(minima), dtype=np.uint64)
        length = 1
        while length <= self.slack:
            step = min(length, self.slack + 1 - length)
            minima = np.minimum(minima[:-step], minima[step:])
            length += step
        return minima.astype(np.int32)


def _align_to_word_size(length: int) -> int:
    return -(-length // 8) * 8
