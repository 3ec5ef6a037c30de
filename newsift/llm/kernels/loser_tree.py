"""Sorting, front coding and k-way merging of byte strings with longest common prefix (LCP) arrays.

Each sorted run is stored as a byte matrix with one string per row. The matrix width must be a
multiple of eight.
"""

from __future__ import annotations

import numpy as np

from newsift.llm.kernels.arrays import sizes_to_offsets

# Target strings per loser tree. Each tree merges one key range (a lane), and all trees advance
# together in one vectorized step.
LANE_LENGTH = 96
_EXHAUSTED = -1


def as_sortable(keys: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts lexicographically."""
    return keys.view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each row with the previous row."""
    differs = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1).astype(np.int16)


def front_encode(keys: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strip each row's common prefix and return the remaining bytes and their offsets."""
    width = keys.shape[1]
    return keys[np.arange(width, dtype=np.int16) >= lcp[:, None]], sizes_to_offsets(
        width - lcp
    )


def front_decode(tails: np.ndarray, lcp: np.ndarray, width: int) -> np.ndarray:
    """Reconstruct the rows encoded by :func:`front_encode`. Accepts concatenated runs."""
    keys = np.zeros((len(lcp), width), np.uint8)
    keys[np.arange(width, dtype=np.int16) >= lcp[:, None]] = tails
    target_rows = np.flatnonzero(lcp)
    for column in range(int(lcp.max(initial=0))):
        target_rows = target_rows[lcp[target_rows] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(target_rows, prepend=-1) > 1, target_rows - 1, 0)
        )
        keys[target_rows, column] = keys[source_rows, column]
    return keys


def merge_runs(
    keys: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the row indices and LCP lengths in merged order.

    Each tree node stores the loser of its match and its LCP with the last string emitted. The next
    candidate's LCP is relative to the same string, so different LCPs decide a match without reading
    the keys. When the LCPs are equal, the comparison skips the common prefix.
    """
    if len(offsets) <= 2 or not len(keys):
        return np.arange(len(keys)), lcp
    bounds = _lane_bounds(keys, offsets)
    sizes = np.diff(bounds, axis=0).sum(axis=1)
    lanes = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    starts = sizes_to_offsets(sizes)[lanes]
    sizes = sizes[lanes]
    trees = _LoserTrees(keys, lcp, bounds[lanes], bounds[lanes + 1], offsets)

    order = np.empty(len(keys), np.int64)
    merged_lcp = np.empty(len(keys), np.int16)
    for step in range(sizes[0]):
        trees.keep_first(np.count_nonzero(sizes > step))
        positions = starts[: len(trees.winners)] + step
        order[positions], merged_lcp[positions] = trees.winners, trees.known
        trees.advance()

    boundaries = starts[starts > 0]
    merged_lcp[boundaries] = trees.mismatch(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )
    return order, merged_lcp


def _lane_bounds(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Range-partition runs on evenly sampled splitters. Return offsets shaped (bounds, runs)."""
    sortable = as_sortable(keys)
    oversampling = 16
    splitters = np.sort(sortable[:: LANE_LENGTH // oversampling])[
        oversampling::oversampling
    ]
    split_points = [
        start + np.searchsorted(sortable[start:stop], splitters)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    return np.vstack([offsets[:-1], np.column_stack(split_points), offsets[1:]])


class _LoserTrees:
    """Same-shaped loser trees stored in one array. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(
        self,
        keys: np.ndarray,
        lcp: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        num_trees, num_runs = starts.shape
        self.keys, self.words = keys, keys.view("<u8")
        self.height = (num_runs - 1).bit_length()
        num_leaves = 1 << self.height
        self.leaf_of = np.repeat(
            np.arange(num_leaves, num_leaves + num_runs), np.diff(offsets)
        )
        self.next_known = np.append(lcp[1:], np.int16(_EXHAUSTED))
        self.next_known[stops[stops > starts] - 1] = _EXHAUSTED

        winners = np.zeros((num_trees, num_leaves), np.int32)
        winner_lcp = np.full((num_trees, num_leaves), _EXHAUSTED, np.int16)
        winners[:, :num_runs] = starts
        winner_lcp[:, :num_runs][stops > starts] = 0
        losers = np.empty_like(winners)
        loser_lcp = np.empty_like(winner_lcp)
        winners = winners.ravel()
        winner_lcp = winner_lcp.ravel()
        for level in reversed(range(self.height)):
            nodes = slice(1 << level, 2 << level)
            winners, winner_lcp, level_losers, level_loser_lcp = self._play(
                winners[0::2], winner_lcp[0::2], winners[1::2], winner_lcp[1::2]
            )
            losers[:, nodes] = level_losers.reshape(num_trees, -1)
            loser_lcp[:, nodes] = level_loser_lcp.reshape(num_trees, -1)
        self.winners, self.known = winners, winner_lcp
        self.losers = losers.ravel()
        self.losers_known = loser_lcp.ravel()
        self.roots = np.arange(num_trees) * num_leaves

    def keep_first(self, num_trees: int) -> None:
        """Keep only the first ``num_trees`` trees active."""
        self.winners, self.known = self.winners[:num_trees], self.known[:num_trees]
        self.roots = self.roots[:num_trees]

    def advance(self) -> None:
        """Replace each winner with the next string in its run and replay the path to the root."""
        leaves = self.leaf_of[self.winners]
        winners = self.winners + 1
        winner_lcp = self.next_known[self.winners]
        for level in range(1, self.height + 1):
            nodes = self.roots + (leaves >> level)
            winners, winner_lcp, self.losers[nodes], self.losers_known[nodes] = (
                self._play(
                    winners, winner_lcp, self.losers[nodes], self.losers_known[nodes]
                )
            )
        self.winners, self.known = winners, winner_lcp

    def mismatch(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of rows, scanning from the word containing byte ``min_lcp``."""
        width = self.keys.shape[1]
        lcp = np.full(len(left), width, np.int16)
        pairs = np.arange(len(left))
        word_idx = min_lcp >> 3
        while len(pairs):
            bits = (
                self.words[left[pairs], word_idx] ^ self.words[right[pairs], word_idx]
            )
            lcp[pairs] = 8 * word_idx + (np.bitwise_count((bits - 1) & ~bits) >> 3)
            is_active = (bits == 0) & (word_idx < width // 8 - 1)
            pairs = pairs[is_active]
            word_idx = word_idx[is_active] + 1
        return lcp

    def _play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compare pairs. Return winners, their LCPs, losers, and each loser's LCP with its winner."""
        width = self.keys.shape[1]
        right_wins = right_lcp > left_lcp
        loser_lcp = np.minimum(left_lcp, right_lcp)
        ties = np.flatnonzero(
            (left_lcp == right_lcp) & (left_lcp.view(np.uint16) < width)
        )
        if len(ties):
            tied_left, tied_right = left[ties], right[ties]
            loser_lcp[ties] = positions = self.mismatch(
                tied_left, tied_right, left_lcp[ties]
            )
            positions = np.minimum(positions, width - 1)
            right_wins[ties] = (
                self.keys[tied_right, positions] < self.keys[tied_left, positions]
            )
        winners = np.where(right_wins, right, left)
        losers = np.where(right_wins, left, right)
        return winners, np.maximum(left_lcp, right_lcp), losers, loser_lcp
