"""Per-shard steps of the distributed suffix sort. See ``repeated_spans``."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsift.llm.kernels import loser_tree, parcels
from newsift.llm.kernels.anchors import AnchorLayout, fingerprints
from newsift.llm.kernels.arrays import (
    bounded_slices,
    change_mask,
    is_member,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    reduce_runs,
    run_offsets,
)
from newsift.llm.kernels.parcels import RoutingGrid, Message, build_records
from newsift.llm.kernels.texts import Texts

SIGHTINGS = "seen"
REPEATED = "repeated"
STRETCHES = "stretches"
WINDOWS = "windows"
CUTS = "cuts"

_OCCURRENCE = np.dtype([("print", "<u8"), ("shard", "<i4")])
_SUFFIX = np.dtype(
    [("doc_id", "<i8"), ("shard", "<i4"), ("start", "<i4"), ("shared", "<i2")]
)
_CUT = np.dtype([("shard", "<i4"), ("start", "<i4"), ("length", "<i4")])

# Sentinel shard ID for occurrences already reported as duplicates. They are still forwarded so
# that later occurrences can match them.
_ANSWERED = -1
_WINDOWS_PER_RUN = 1 << 18

# An anchor with at least this many distinct stretches in one run is treated as a hot key.
CROWD = 32


@dataclass(frozen=True)
class SuffixSort:
    """Suffix sort steps for the shard ``here``. Each step consumes and emits messages.

    ``hop`` is the number of hops the incoming records have taken. After the last hop they are on
    their destination shard.
    """

    anchoring: AnchorLayout
    grid: RoutingGrid
    here: int

    def announce(self, texts: Texts) -> Iterator[Message]:
        """Emit each anchor's fingerprint once per text that contains it."""
        stretches = self.anchoring.stretches(texts)
        order = np.argsort(stretches["print"])
        rows = np.searchsorted(texts.offsets, stretches["first"], "right")[order]
        hashes = stretches["print"][order]
        return self._answer(
            build_records(_OCCURRENCE, hashes[change_mask(hashes, rows)], self.here), 0
        )

    def meet(self, messages: pa.Table, hop: int) -> Iterator[Message]:
        """Detect duplicate fingerprints in incoming occurrences and notify their source shards."""
        yield from self._answer(
            parcels.read_records(messages, SIGHTINGS, _OCCURRENCE), hop
        )
        yield from self.relay(messages, hop)

    def sort_stretches(
        self, texts: Texts, doc_ids: np.ndarray, replies: pa.Table
    ) -> Iterator[Message]:
        """Sort this shard's suffixes at repeated anchors and emit them as sorted runs."""
        repeated = np.unique(
            parcels.read_records(replies, REPEATED, _OCCURRENCE)["print"]
        )
        stretches = self.anchoring.stretches(texts)
        stretches = stretches[is_member(stretches["print"], repeated)]
        keys = self.anchoring.stretch_keys(texts, stretches)
        rows = np.searchsorted(texts.offsets, stretches["first"], "right") - 1
        suffixes = build_records(
            _SUFFIX, doc_ids[rows], self.here, stretches["first"], 0
        )
        return self._judge_stretches(*_sort_run(keys, suffixes), 0)

    def merge_stretches(self, messages: pa.Table, hop: int) -> Iterator[Message]:
        """Merge incoming runs of stretches, then process and forward the remaining messages."""
        stretches = _merge_received_runs(
            messages, STRETCHES, self.anchoring.stretch_width
        )
        yield from self._judge_stretches(*stretches, hop)
        yield from self.merge_windows(messages, hop % self.grid.hops)

    def merge_windows(self, messages: pa.Table, hop: int) -> Iterator[Message]:
        """Merge incoming runs of individual windows and forward the removal spans."""
        windows = _merge_received_runs(messages, WINDOWS, self.anchoring.window_width)
        yield from self._judge_windows(*windows, hop)
        yield from self.relay(messages, hop)

    def relay(self, messages: pa.Table, hop: int) -> Iterator[Message]:
        """Forward repeated-anchor replies and removal spans one hop towards their destinations."""
        yield from self._send_back(
            REPEATED, parcels.read_records(messages, REPEATED, _OCCURRENCE), hop
        )
        removal_spans = parcels.read_records(messages, CUTS, _CUT)
        yield from self._cut(removal_spans, removal_spans["length"], hop)

    def _answer(self, occurrences: np.ndarray, hop: int) -> Iterator[Message]:
        occurrences = occurrences.take(np.argsort(occurrences["print"]))
        is_first = change_mask(occurrences["print"])
        is_repeated = ~(is_first & np.append(is_first[1:], True))
        replies = occurrences[is_repeated & (occurrences["shard"] != _ANSWERED)]
        yield from self._send_back(REPEATED, replies, hop)
        if hop < self.grid.hops:
            occurrences["shard"][is_repeated] = _ANSWERED
            occurrences = occurrences[is_first]
            next_shards = self.grid.next_stop(self.here, occurrences["print"], hop)
            yield from parcels.build_messages(SIGHTINGS, occurrences, next_shards)

    def _judge_stretches(
        self, keys: np.ndarray, suffixes: np.ndarray, hop: int
    ) -> Iterator[Message]:
        """Mark later duplicates of each stretch for removal and forward the earliest occurrence.

        Distinct stretches with the same anchor may still share windows, which the anchor's
        destination shard sorts individually. A hot anchor would overload that shard, so its windows
        are repartitioned across all shards instead. An anchor-only key is forwarded as a marker so
        that the anchor's remaining stretches are handled the same way.
        """
        layout, hops = self.anchoring, self.grid.hops
        counts = layout.window_counts(keys)
        is_new_key = suffixes["shared"] < keys.shape[1]
        is_duplicate = _is_later_duplicate(suffixes, is_new_key) & (counts > 0)
        yield from self._cut(
            suffixes[is_duplicate], counts[is_duplicate] + layout.window - 1, hop
        )

        is_new_anchor = suffixes["shared"] < layout.anchor
        anchor_offsets = run_offsets(is_new_anchor)
        num_distinct = reduce_runs(
            np.add,
            np.where(counts > 0, is_new_key & (hop < hops), CROWD),
            anchor_offsets,
        )
        is_hot = np.repeat(num_distinct >= CROWD, np.diff(anchor_offsets))
        hot_extent = np.where(is_hot & ~is_duplicate, layout.window, 0)
        yield from self._sort_windows(keys, suffixes, hot_extent, hop % hops)

        if hop == hops:
            max_extent = np.where(
                is_hot | is_duplicate, 0, _max_lcp_with_other_keys(suffixes, is_new_key)
            )
            yield from self._sort_windows(keys, suffixes, max_extent, hops)
        else:
            keys[is_hot, layout.anchor :] = 0
            forward_mask = np.where(is_hot, is_new_anchor, ~is_duplicate)
            yield from self._send_run(
                STRETCHES,
                keys[forward_mask],
                suffixes[forward_mask],
                layout.anchor,
                hop,
            )

    def _sort_windows(
        self, keys: np.ndarray, suffixes: np.ndarray, max_extent: np.ndarray, hop: int
    ) -> Iterator[Message]:
        """Sort and deduplicate each stretch's windows ending within ``max_extent`` of its anchor."""
        is_selected = max_extent >= self.anchoring.anchor
        anchor_offsets = run_offsets(suffixes["shared"] < self.anchoring.anchor)
        sizes = reduce_runs(
            np.add, self.anchoring.window_counts(keys) * is_selected, anchor_offsets
        )
        for batch in bounded_slices(sizes, _WINDOWS_PER_RUN):
            start = anchor_offsets[batch.start]
            stop = anchor_offsets[batch.stop]
            stretch_indices = start + np.flatnonzero(is_selected[start:stop])
            windows, rows, shifts = self.anchoring.window_keys(
                keys[stretch_indices], max_extent[stretch_indices]
            )
            locations = suffixes.take(stretch_indices[rows])
            locations["start"] += shifts
            yield from self._judge_windows(*_sort_run(windows, locations), hop)

    def _judge_windows(
        self, keys: np.ndarray, suffixes: np.ndarray, hop: int
    ) -> Iterator[Message]:
        """Mark later duplicates of each window for removal and forward the earliest occurrence."""
        window_size = self.anchoring.window
        is_duplicate = _is_later_duplicate(suffixes, suffixes["shared"] < window_size)
        yield from self._cut(suffixes[is_duplicate], window_size, hop)
        if hop < self.grid.hops:
            yield from self._send_run(
                WINDOWS, keys[~is_duplicate], suffixes[~is_duplicate], window_size, hop
            )

    def _send_run(
        self,
        kind: str,
        keys: np.ndarray,
        suffixes: np.ndarray,
        prefix_len: int,
        hop: int,
    ) -> Iterator[Message]:
        """Hash-partition a run by its first ``prefix_len`` key bytes into sorted, front-coded runs."""
        next_shards = self.grid.next_stop(
            self.here, fingerprints(keys, prefix_len), hop
        )
        order, partitions = parcels.group_by_next_hop(next_shards)
        keys, suffixes = keys[order], suffixes.take(order)
        suffixes["shared"] = loser_tree.common_prefix_lengths(keys)
        suffixes["shared"][[partition.start for _, partition in partitions]] = 0
        tails, offsets = loser_tree.front_encode(keys, suffixes["shared"])
        for shard, partition in partitions:
            tail = tails[offsets[partition.start] : offsets[partition.stop]].tobytes()
            yield shard, kind, parcels.serialize_records(suffixes[partition], tail)

    def _cut(
        self, locations: np.ndarray, lengths: np.ndarray | int, hop: int
    ) -> Iterator[Message]:
        starts = locations["shard"].astype(np.int64) << 32 | locations["start"]
        starts, ends = merge_spans(starts, starts + lengths)
        removal_spans = build_records(
            _CUT, starts >> 32, starts & 0xFFFFFFFF, ends - starts
        )
        return self._send_back(CUTS, removal_spans, hop)

    def _send_back(self, kind: str, records: np.ndarray, hop: int) -> Iterator[Message]:
        next_shards = self.grid.next_stop(
            self.here, records["shard"], hop % self.grid.hops
        )
        return parcels.build_messages(kind, records, next_shards)


def removed_byte_mask(texts: Texts, messages: pa.Table) -> np.ndarray:
    """Return a mask of the shard's bytes covered by the received removal spans."""
    removal_spans = parcels.read_records(messages, CUTS, _CUT)
    starts, ends = merge_spans(
        removal_spans["start"], removal_spans["start"] + removal_spans["length"]
    )
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def _sort_run(keys: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(loser_tree.as_sortable(keys))
    keys, suffixes = keys[order], suffixes.take(order)
    suffixes["shared"] = loser_tree.common_prefix_lengths(keys)
    return keys, suffixes


def _merge_received_runs(
    messages: pa.Table, kind: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    runs = [
        parcels.deserialize_records(payload, _SUFFIX)
        for payload in parcels.get_payloads(messages, kind)
    ]
    if not runs:
        return np.zeros((0, width), np.uint8), np.zeros(0, _SUFFIX)
    offsets = sizes_to_offsets([len(suffixes) for suffixes, _ in runs])
    suffixes, tails = map(np.concatenate, zip(*runs, strict=True))
    # Merge only the distinct keys of each run, then expand the duplicates afterwards.
    group_offsets = run_offsets(suffixes["shared"] < width)
    lcp = suffixes["shared"][group_offsets[:-1]]
    keys = loser_tree.front_decode(tails, lcp, width)
    order, lcp = loser_tree.merge_runs(
        keys, lcp, np.searchsorted(group_offsets, offsets)
    )
    suffixes["shared"][group_offsets[order]] = lcp
    sizes = np.diff(group_offsets)[order]
    return keys[np.repeat(order, sizes)], suffixes.take(
        concat_ranges(group_offsets[order], sizes)
    )


def _max_lcp_with_other_keys(
    suffixes: np.ndarray, is_new_key: np.ndarray
) -> np.ndarray:
    """Return each key's longest common prefix length with any different key in the sorted run."""
    group_offsets = run_offsets(is_new_key)
    lcp = np.append(suffixes["shared"][group_offsets[:-1]], 0)
    return np.repeat(np.maximum(lcp[:-1], lcp[1:]), np.diff(group_offsets))


def _is_later_duplicate(suffixes: np.ndarray, is_new_key: np.ndarray) -> np.ndarray:
    """Flag suffixes in a sorted run whose key also occurs in a document with a smaller ID."""
    group_offsets = run_offsets(is_new_key)
    min_doc_ids = reduce_runs(np.minimum, suffixes["doc_id"], group_offsets)
    return suffixes["doc_id"] > np.repeat(min_doc_ids, np.diff(group_offsets))
