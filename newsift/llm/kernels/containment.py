"""A MinHash LSH index, partitioned by item size, for finding short items contained in long texts.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long text. Each
partition therefore scans the text in windows sized to its items. This converts the containment
threshold into a Jaccard threshold, which is used to tune the partition's bands (based on Zhu
et al., "LSH Ensemble", 2016).

An item with fewer words than the shingle width is looked up as a single, shorter shingle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from newsift.llm.kernels.arrays import (
    bounded_slices,
    is_member,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from newsift.llm.kernels.texts import Texts, Words

# Target false negative rate for a contiguous match at the containment threshold.
MISS_RATE = 1e-6
# More rows per band give fewer false positives. Rows are added while this hash budget allows.
MAX_HASHES = 128

_FILTER_BITS = 24
_SHINGLES_PER_CHECK = 1 << 20
_BAND_MULTIPLIER = np.uint32(0x9E3779B1)


def choose_lsh_params(jaccard: float) -> tuple[int, int]:
    """Return the number of bands and rows per band for the given Jaccard threshold."""

    def required_bands(rows: int) -> int:
        return math.ceil(math.log(MISS_RATE) / math.log1p(-(jaccard**rows)))

    rows = 1
    while required_bands(rows + 1) * (rows + 1) <= MAX_HASHES:
        rows += 1
    return required_bands(rows), rows


def compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values for each run of shingles delimited by ``starts``."""
    values = shingles.astype(np.uint32)
    multipliers = mix64(np.arange(n_hashes)).astype(np.uint32) | 1
    return np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
    )


def _band_keys(minhashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint32)[:, None]
    for row in range(rows):
        keys = (keys ^ minhashes[row : bands * rows : rows]) * _BAND_MULTIPLIER
    return keys


@dataclass(frozen=True)
class _Partition:
    """An LSH index of the items whose shingle count is in ``(tile / 2, tile]``."""

    tile: int
    bands: int
    rows: int
    keys: np.ndarray
    items: np.ndarray

    @classmethod
    def of(
        cls,
        items: np.ndarray,
        tile: int,
        sets: np.ndarray,
        offsets: np.ndarray,
        percent: int,
    ) -> _Partition:
        sizes = np.diff(offsets)[items]
        min_overlap = math.ceil(sizes.min() * percent / 100)
        bands, rows = choose_lsh_params(
            min_overlap / (sizes.min() + 2 * tile - min_overlap)
        )
        shingles = sets[concat_ranges(offsets[items], sizes)]
        keys = _band_keys(
            compute_minhashes(shingles, sizes_to_offsets(sizes)[:-1], bands * rows),
            bands,
            rows,
        )
        order = np.argsort(keys, axis=None)
        return cls(tile, bands, rows, keys.ravel()[order], items[order % len(items)])


@dataclass(frozen=True)
class _PhraseIndex:
    """An exact-match index of ``width``-word items shorter than a shingle, sorted by hash."""

    width: int
    keys: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> _PhraseIndex:
        items = np.flatnonzero(np.diff(words.offsets) == width)
        shingles, offsets = words.shingles(width)
        keys = shingles[offsets[items]]
        order = np.argsort(keys)
        return cls(width, keys[order], items[order])

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets, offsets = words.shingle_sets(self.width)
        low, high = (
            np.searchsorted(self.keys, sets, side) for side in ("left", "right")
        )
        rows = np.repeat(sizes_to_run_ids(np.diff(offsets)), high - low)
        return rows, self.items[concat_ranges(low, high - low)], np.ones(len(rows))


@dataclass(frozen=True)
class ContainmentIndex:
    """An index of item shingle sets, with size partitions and a prefilter over all band keys."""

    width: int
    percent: int
    sets: np.ndarray
    offsets: np.ndarray
    partitions: list[_Partition]
    key_filter: np.ndarray
    phrases: list[_PhraseIndex]

    @classmethod
    def of(cls, items: Texts, width: int, percent: int) -> ContainmentIndex:
        """Index items using ``width``-word shingles and a containment threshold of ``percent``."""
        words = items.folded().words()
        sets, offsets = words.shingle_sets(width)
        n_shingles = np.diff(words.shingles(width)[1])
        n_words = np.diff(words.offsets)
        phrases = [
            _PhraseIndex.of(words, int(n)) for n in np.unique(n_words) if 0 < n < width
        ]
        tiles = np.where(n_words >= width, 1 << np.frexp(n_shingles - 1)[1], 0)
        partitions = [
            _Partition.of(
                np.flatnonzero(tiles == tile), int(tile), sets, offsets, percent
            )
            for tile in np.unique(tiles[tiles > 0])
        ]
        keys = np.concatenate(
            [np.zeros(0, np.uint32), *(part.keys for part in partitions)]
        )
        bits = min(_FILTER_BITS, (64 * len(keys) + 1).bit_length())
        key_filter = np.zeros(1 << bits, bool)
        key_filter[keys >> 32 - bits] = True
        return cls(width, percent, sets, offsets, partitions, key_filter, phrases)

    def search(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, item and exact containment of each match, sorted by text and item."""
        words = texts.folded().words()
        matches = [
            self._search_partitions(words),
            *(index.search(words) for index in self.phrases),
        ]
        rows, items, containment = map(np.concatenate, zip(*matches, strict=True))
        order = np.lexsort((items, rows))
        return rows[order], items[order], containment[order]

    def _search_partitions(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, offsets = words.shingles(self.width)
        rows, items = np.divmod(
            self._candidates(shingles, offsets), max(len(self.offsets), 1)
        )

        # Salt each shingle with its text index so one sorted array covers all candidate texts.
        candidates = np.unique(rows)
        sizes = np.diff(self.offsets)[items]
        counts = np.diff(offsets)[candidates]
        text_keys = shingles[concat_ranges(offsets[candidates], counts)] ^ np.repeat(
            mix64(candidates), counts
        )
        text_keys.sort()
        overlap = np.zeros(len(rows), np.int64)
        for batch in bounded_slices(sizes, _SHINGLES_PER_CHECK):
            item_shingles = self.sets[
                concat_ranges(self.offsets[items[batch]], sizes[batch])
            ]
            in_text = is_member(
                item_shingles ^ np.repeat(mix64(rows[batch]), sizes[batch]), text_keys
            )
            overlap[batch] = reduce_runs(
                np.add, in_text.astype(np.int64), sizes_to_offsets(sizes[batch])
            )
        is_match = 100 * overlap >= self.percent * sizes
        return rows[is_match], items[is_match], (overlap / sizes)[is_match]

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the integer-encoded (text, item) pairs that share a band key in any window.

        A window spans two adjacent tiles, so an item fits in some window wherever it starts.
        Signatures of larger tiles are merged from smaller ones, so the text is hashed only once.
        """
        pairs = [np.zeros(0, np.int64)]
        if not self.partitions or not len(shingles):
            return pairs[0]
        tile = self.partitions[0].tile
        counts = -(-np.diff(offsets) // tile)
        starts = np.repeat(offsets[:-1], counts) + tile * concat_ranges(0, counts)
        n_hashes = max(part.bands * part.rows for part in self.partitions)
        minhashes = compute_minhashes(shingles, starts, n_hashes)
        shift = 33 - len(self.key_filter).bit_length()

        partitions_by_tile = {part.tile: part for part in self.partitions}
        while tile <= self.partitions[-1].tile:
            text_ids = sizes_to_run_ids(counts)
            next_tiles = np.minimum(
                np.arange(len(text_ids)) + 1, sizes_to_offsets(counts)[text_ids + 1] - 1
            )
            windows = np.minimum(minhashes, minhashes.take(next_tiles, axis=1))
            if part := partitions_by_tile.get(tile):
                keys = _band_keys(windows, part.bands, part.rows).ravel()
                hits = np.flatnonzero(self.key_filter.take(keys >> shift))
                low, high = (
                    np.searchsorted(part.keys, keys[hits], side)
                    for side in ("left", "right")
                )
                rows = np.repeat(text_ids[hits % len(text_ids)], high - low)
                items = part.items[concat_ranges(low, high - low)]
                pairs.append(np.unique(rows * len(self.offsets) + items))
            minhashes = windows.compress(concat_ranges(0, counts) % 2 == 0, axis=1)
            tile, counts = 2 * tile, -(-counts // 2)
        return np.unique(np.concatenate(pairs))
