"""Per-host template (boilerplate) detection using a suffix array over page token streams."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsift.llm.kernels.arrays import (
    change_mask,
    is_member,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from newsift.llm.kernels.html_blocks import IN_ARTICLE, IN_MAIN, OUTSIDE, Block
from newsift.llm.kernels.texts import Texts

MAX_LINK_SHARE = 0.6
# Minimum size, as a fraction of the competing text, for an element to be selected as the article.
_MIN_BODY_SHARE = 0.25


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling. Return the order and a
    mask of interval starts, where the prefix shared with the previous suffix is under ``depth``.
    """
    order, length = np.argsort(tokens), 1
    is_new = change_mask(tokens[order])
    while length < depth:
        step = min(length, depth - length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[order] = np.cumsum(is_new)
        pairs = ranks[:-step] << 32 | ranks[step:]
        order = np.argsort(pairs)
        is_new = change_mask(pairs[order])
        length = length + step
    return order, is_new


def pages_per_substring(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Count the pages containing the ``length``-token substring at each position.

    The count is 0 where the substring extends past the end of its page.
    """
    page_ids = sizes_to_run_ids(np.diff(offsets))
    order, is_new = suffix_array(tokens, length)
    in_bounds = order + length <= offsets[1:][page_ids[order]]
    order = order[in_bounds]
    intervals = np.cumsum(is_new)[in_bounds]
    occurrences = np.sort(intervals << 32 | page_ids[order])
    counts = np.zeros(len(tokens), np.int64)
    counts[order] = np.bincount(occurrences[change_mask(occurrences)] >> 32)[intervals]
    return counts


def _token_streams(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated word and block tag hashes, with their block and page offsets."""
    streams = [f"<{b.tag}> {b.text} </{b.tag}>" for page in pages for b in page]
    words = Texts.of(pa.array(streams, pa.large_string())).words()
    return (
        words.hashes,
        words.offsets,
        words.offsets[sizes_to_offsets([len(page) for page in pages])],
    )


def _substring_hashes(
    tokens: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for step in range(length):
        hashes = mix64(hashes ^ tokens[positions + step])
    return hashes.view(np.int64)


@dataclass(frozen=True)
class PageCounts:
    """Sorted hashes of ``substrings`` and the number of ``pages``, out of ``total``, containing each."""

    substrings: np.ndarray
    pages: np.ndarray
    total: int

    @classmethod
    def of(
        cls, pages: Sequence[Sequence[Block]], length: int, threshold: float
    ) -> PageCounts:
        """Build counts for ``length``-token substrings found on more than ``threshold`` pages."""
        tokens, _, offsets = _token_streams(pages)
        counts = pages_per_substring(tokens, offsets, length)
        positions = np.flatnonzero(counts > max(threshold, 0))
        substrings, first_indices = np.unique(
            _substring_hashes(tokens, positions, length), return_index=True
        )
        return cls(substrings, counts[positions[first_indices]], len(pages))

    def held_by(
        self, pages: Sequence[Sequence[Block]], length: int
    ) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of the tracked substrings on each page."""
        tokens, _, offsets = _token_streams(pages)
        positions = np.flatnonzero(self.at_places(tokens, offsets, length))
        hashes = _substring_hashes(tokens, positions, length)
        return [
            np.unique(page_hashes)
            for page_hashes in np.split(
                hashes, np.searchsorted(positions, offsets[1:-1])
            )
        ]

    def at_places(
        self, tokens: np.ndarray, offsets: np.ndarray, length: int
    ) -> np.ndarray:
        """Look up the page count of the ``length``-token substring at each position.

        The count is 0 where the substring is not tracked or extends past the end of its page.
        """
        positions = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
        )
        hashes = _substring_hashes(tokens, positions, length)
        is_tracked = is_member(hashes, self.substrings)
        counts = np.zeros(len(tokens), np.int64)
        counts[positions[is_tracked]] = self.pages[
            np.searchsorted(self.substrings, hashes[is_tracked])
        ]
        return counts


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as part of a host's template.

    A substring must span at least ``min_tokens`` words and block tags, and occur on at least
    ``min_pages`` distinct pages and ``min_share`` of all pages. The stricter ``article_`` thresholds
    apply inside article elements, where quotations and reprints also repeat. A block is removed if
    such substrings cover at least ``min_cover`` of its tokens.
    """

    min_tokens: int = 6
    min_pages: int = 3
    min_share: float = 0.2
    article_pages: int = 6
    article_share: float = 0.6
    min_cover: float = 0.7

    def needed_pages(self, total_pages: int) -> tuple[int, int]:
        """Return the minimum page counts for a template substring outside and inside an article."""
        return (
            max(self.min_pages, math.ceil(self.min_share * total_pages)),
            max(self.article_pages, math.ceil(self.article_share * total_pages)),
        )

    def unique_blocks(
        self, pages: Sequence[Sequence[Block]], host_counts: PageCounts | None = None
    ) -> list[list[Block]]:
        """Return the non-template blocks for each of a host's distinct pages.

        ``host_counts`` is required when ``pages`` is only a subset of the host's pages.
        """
        blocks = [block for page in pages for block in page]
        tokens, block_offsets, page_offsets = _token_streams(pages)
        count_fn, total_pages = (
            (host_counts.at_places, host_counts.total)
            if host_counts
            else (pages_per_substring, len(pages))
        )
        counts = count_fn(tokens, page_offsets, self.min_tokens)
        sizes = np.diff(block_offsets)

        is_outside = [block.landmark < IN_ARTICLE for block in blocks]
        thresholds = np.where(is_outside, *self.needed_pages(total_pages))
        positions = np.arange(len(counts))
        match_starts = np.where(
            counts >= np.repeat(thresholds, sizes), positions, -self.min_tokens
        )
        is_covered = positions - np.maximum.accumulate(match_starts) < self.min_tokens
        covered_tokens = reduce_runs(np.add, is_covered.astype(np.int64), block_offsets)
        is_unique = iter((covered_tokens < self.min_cover * sizes).tolist())
        return [[block for block in page if next(is_unique)] for page in pages]


def select_candidate_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Select the primary article element's blocks, falling back to the main element, then the page.

    Teasers and comments also use article elements. The primary one contains the headline or,
    failing that, has the most text, in which case the preceding headline is prepended.
    """
    sizes = Counter()
    h1_landmarks = {block.landmark for block in blocks if block.tag == "h1"}
    for block in blocks:
        sizes[block.landmark] += len(block.text) * (block.link_share <= MAX_LINK_SHARE)
    articles = [landmark for landmark in sizes if landmark >= IN_ARTICLE]
    primary = max(
        articles,
        key=lambda landmark: (landmark in h1_landmarks, sizes[landmark]),
        default=None,
    )
    if primary in h1_landmarks or sizes[primary] > _MIN_BODY_SHARE * sizes.total():
        preceding = itertools.takewhile(lambda block: block.landmark != primary, blocks)
        headline = [
            block
            for block in preceding
            if block.tag == "h1" and primary not in h1_landmarks
        ][-1:]
        selected = headline + [block for block in blocks if block.landmark == primary]
        return [block._replace(ancestors=(), landmark=IN_ARTICLE) for block in selected]
    landmark = IN_MAIN if sizes[IN_MAIN] else OUTSIDE
    selected = [block for block in blocks if block.landmark == landmark] or blocks
    return [block._replace(landmark=OUTSIDE) for block in selected]


def select_article_blocks(
    blocks: Sequence[Block], unique: Sequence[Block]
) -> Sequence[Block]:
    """Extract the article from a page's candidate ``blocks`` and their non-template subset.

    An article element made up entirely of repeated text is treated as a reprint and kept in full.
    Without an article element, return the ``unique`` blocks, excluding link lists, from the element
    enclosing the headline or, failing that, the element with the most text.
    """
    if blocks and blocks[-1].landmark == IN_ARTICLE:
        return unique or blocks
    content_blocks = [
        block
        for block in unique
        if block.link_share <= MAX_LINK_SHARE or block.tag == "h1"
    ]
    scores, subtree_sizes = Counter(), Counter()
    for block in content_blocks:
        if block.tag != "h1":
            scores[block.ancestors[:-1]] += len(block.text)
            scores[block.ancestors[:-2]] += 0.6 * len(block.text)
            for depth in range(len(block.ancestors) + 1):
                subtree_sizes[block.ancestors[:depth]] += len(block.text)
    if not scores:
        return content_blocks
    container, best_score = scores.most_common(1)[0]
    if headline := next((block for block in content_blocks if block.tag == "h1"), None):
        container = headline.ancestors[:-1]
        while container and subtree_sizes[container] < _MIN_BODY_SHARE * best_score:
            container = container[:-1]
    return [
        block
        for block in content_blocks
        if block.ancestors[: len(container)] == container
    ]
