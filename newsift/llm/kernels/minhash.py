"""One-permutation MinHash with optimal densification, and exact Jaccard checks of candidate sets."""

from __future__ import annotations

import numpy as np

from newsift.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)

_EMPTY = np.iinfo(np.uint64).max


def signatures(shingles: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``num_bins`` values for each shingle set.

    The fraction of matching values in two signatures estimates their sets' Jaccard similarity.

    Each shingle hash maps to one bin, which keeps its minimum. An empty bin follows its own probe
    sequence, identical for all sets, and copies the first non-empty bin it finds (Shrivastava,
    "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    sizes = np.diff(offsets)
    min_hashes = np.full(len(sizes) * num_bins, _EMPTY)
    np.minimum.at(
        min_hashes,
        sizes_to_run_ids(sizes) * num_bins + _hash_to_bin(shingles, num_bins),
        shingles,
    )

    dense = min_hashes.copy()
    empty_cells = np.flatnonzero(
        (min_hashes == _EMPTY) & np.repeat(sizes > 0, num_bins)
    )
    bin_ids = empty_cells % num_bins
    probes = np.arange(num_bins)
    while len(empty_cells):
        probes = mix64(probes)
        dense[empty_cells] = probed = min_hashes[
            empty_cells - bin_ids + _hash_to_bin(probes, num_bins)[bin_ids]
        ]
        is_empty = probed == _EMPTY
        empty_cells = empty_cells[is_empty]
        bin_ids = bin_ids[is_empty]
    return dense.reshape(len(sizes), num_bins)


def band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of ``rows_per_band`` consecutive values, seeded by the band index."""
    keys = mix64(np.arange(signature.shape[1] // rows_per_band))
    for row in range(rows_per_band):
        keys = (keys ^ signature[:, row::rows_per_band]) * GOLDEN_RATIO_64
    return keys


def spanning_links(
    shingles: np.ndarray,
    offsets: np.ndarray,
    clusters: np.ndarray,
    centres: np.ndarray,
    threshold_pct: int,
) -> list[tuple[int, int]]:
    """Return edges connecting clusters where a centre and another set meet the Jaccard threshold.

    Each centre is compared with all sets, using an inverted index for exact intersection sizes. It
    gets an edge to one similar set in each cluster that it is not already connected to.
    """
    sizes = np.diff(offsets)
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    postings = sizes_to_run_ids(sizes)[np.argsort(shingle_ids)]
    posting_offsets = sizes_to_offsets(doc_freqs)
    clusters, edges = clusters.copy(), []
    for centre in centres:
        if (clusters == clusters[centre]).all():
            break
        query = shingle_ids[offsets[centre] : offsets[centre + 1]]
        overlap = np.bincount(
            postings[concat_ranges(posting_offsets[query], doc_freqs[query])],
            minlength=len(sizes),
        )
        is_similar = 100 * overlap >= threshold_pct * (sizes + len(query) - overlap)
        matches = np.flatnonzero(is_similar & (clusters != clusters[centre]))
        matched_clusters, first_indices = np.unique(
            clusters[matches], return_index=True
        )
        edges += [(centre, other) for other in matches[first_indices]]
        clusters[np.isin(clusters, matched_clusters)] = clusters[centre]
    return edges


def connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the smallest node in each node's connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def _hash_to_bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).astype(np.int64)
