"""Text batches stored as a contiguous UTF-8 buffer, with 64-bit word and shingle hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsift.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    change_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_runs,
)

# Target batch size, chosen so that a kernel's temporary arrays roughly fit in the CPU cache.
BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 256

_SPACE = ord(" ")
_WORD_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_case_fold_table() -> np.ndarray:
    """Map two-byte code points to lowercase if that is also two bytes, and separators to 0."""
    table = np.zeros(0x800, np.uint16)
    for code in range(0x80, 0x800):
        lower = chr(code).lower()
        if chr(code).isalnum() or f"a{chr(code)}".isidentifier():
            table[code] = ord(lower) if len(lower.encode()) == 2 else code
    return table


_CASE_FOLD_TABLE = _build_case_fold_table()


def batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``limit`` bytes each."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, limit
    )


def as_strings(texts: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    try:
        return texts.cast(pa.string()).fill_null("")
    except pa.ArrowInvalid:
        return pa.array(
            [(text or b"").decode(errors="replace") for text in texts.to_pylist()]
        )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def ascii_lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def folded(self) -> Texts:
        """Lowercase the texts and replace punctuation with spaces, preserving byte offsets.

        Case folding covers scripts with up to two bytes per letter, such as Latin, Greek and
        Cyrillic. The general and CJK punctuation blocks are also replaced with spaces.
        """
        data = self.ascii_lower().data
        keep_mask = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data > 127)
        )
        data = np.where(keep_mask, data, np.uint8(_SPACE))

        lead_idx = np.flatnonzero(data[:-1] >= 0xC2)
        first = data[lead_idx].astype(np.uint16)
        second = data[lead_idx + 1]
        is_two_byte = first < 0xE0
        two_byte_idx = lead_idx[is_two_byte]
        lower = _CASE_FOLD_TABLE[((first & 0x1F) << 6 | second & 0x3F)[is_two_byte]]
        data[two_byte_idx] = np.where(lower, 0xC0 | lower >> 6, _SPACE)
        data[two_byte_idx + 1] = np.where(lower, 0x80 | lower & 0x3F, _SPACE)

        punctuation_idx = lead_idx[
            np.isin(first << 8 | second, (0xE280, 0xE281, 0xE380))
        ]
        data.put(punctuation_idx[:, None] + np.arange(3), _SPACE, mode="clip")
        return Texts(data, self.offsets)

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        in_word = (self.data != _SPACE) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
            self.hashes(starts, ends),
        )

    def chunks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``min(size, 8)`` bytes at each start offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[starts] & _WORD_MASKS.take(sizes, mode="clip")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        sizes = ends - starts
        hashes = mix64(
            self.chunks(starts, sizes) ^ sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(sizes > 8)
        counts = (sizes[long_idx] - 1) // 8
        chunk_idx = concat_ranges(1, counts)
        chunk_starts = np.repeat(starts[long_idx], counts) + 8 * chunk_idx
        tail_chunks = self.chunks(
            chunk_starts, np.repeat(ends[long_idx], counts) - chunk_starts
        )
        tail_hashes = reduce_runs(
            np.add, mix64(tail_chunks ^ mix64(chunk_idx)), sizes_to_offsets(counts)
        )
        hashes[long_idx] = mix64(hashes[long_idx] ^ tail_hashes)
        return hashes


@dataclass(frozen=True)
class Words:
    """Word spans and hashes of a batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and per-text offsets.

        A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
        """
        sizes = np.diff(self.offsets)
        counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        starts = self.offsets[:-1] + width * np.arange(len(sizes))
        padded = np.zeros(len(self.hashes) + width * (len(sizes) + 1), np.uint64)
        padded[concat_ranges(starts, sizes)] = self.hashes
        combined = padded[:-width].copy()
        for shift in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined += padded[shift : shift - width]
        return mix64(combined[concat_ranges(starts, counts)]), sizes_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingles`, but sorted and deduplicated within each text."""
        shingles, offsets = self.shingles(width)
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            shingles[start:stop].sort()
        is_first = change_mask(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        unique_idx = np.flatnonzero(is_first)
        return shingles[unique_idx], np.searchsorted(unique_idx, offsets)
