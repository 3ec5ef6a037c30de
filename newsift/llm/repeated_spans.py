"""Exact substring deduplication across documents, using a distributed suffix merge sort.

Documents are hash-partitioned into shards. Each shard sorts its suffixes and emits front-coded
runs; the receiving shards merge the runs with loser trees that skip known common prefixes. Equal
adjacent entries in the merged order are duplicates.

Shuffling every suffix would cost 40x the text size, so three exact reductions are applied first:

1. Suffixes are taken only at anchors (see ``kernels.anchors``), each representing about a dozen
   surrounding windows. Individual windows are sorted only where different suffixes share an
   anchor, which happens at the boundaries of repeated spans.
2. A suffix is shuffled only if its anchor's fingerprint occurs at least twice. Fingerprint
   collisions cost time but do not affect the result: removals depend only on byte comparisons.
3. Every sort and merge forwards only the first occurrence of a string, so even a passage found in
   a third of the corpus reaches a shard once per sender.

All steps are pure functions of their shuffled input, so Spark can safely retry any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.types import StructType

from newsift.llm.copies import compute_with_dedup
from newsift.llm.frames import (
    arrow_schema,
    require,
    shard_count,
    materialize,
    to_utf8_bytes,
)
from newsift.llm.kernels.anchors import AnchorLayout
from newsift.llm.kernels.arrays import sizes_to_offsets, reduce_runs, true_runs
from newsift.llm.kernels.memory import reuse_freed_memory
from newsift.llm.kernels.parcels import (
    MESSAGE_COLUMNS,
    RoutingGrid,
    Message,
    messages_to_table,
)
from newsift.llm.kernels.suffix_sort import SuffixSort, removed_byte_mask
from newsift.llm.kernels.texts import ROW_BYTES, Texts, as_binaries, as_lists

MIN_BYTES = 50
SHARD_BYTES = 8 << 20
FAN_OUT = 512

_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)
_MAX_ID = np.iinfo(np.int64).max
_MAX_CONTINUATION_BYTES = 3

_Step = Callable[[SuffixSort, pa.Table, int], Iterator[Message]]


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs under a smaller ``doc_id``.

    Returns one row per input row, replacing ``text`` with ``n_bytes``, the maximal ``removed``
    spans as UTF-8 offsets, and the remaining bytes as ``kept``. Matches are computed on the
    original input and never cross document boundaries. With ``whole_characters``, spans are
    extended to character boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Heavily duplicated rows are sorted only once. Each task processes about
    ``shard_bytes`` of text, or one longer text, and exchanges runs with at most ``fan_out`` other
    tasks; neither setting affects the result. Empty input produces empty output.
    """
    require(1 <= min_bytes <= 10_000, "min_bytes must lie between 1 and 10,000")
    require(
        shard_bytes > 0 and fan_out > 1,
        "shard_bytes must be positive, and fan_out above 1",
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        total_bytes = rows.agg(
            F.sum(coalesce(length("text"), lit(0)) + ROW_BYTES)
        ).first()[0]
        grid = RoutingGrid.holding(
            shard_count(docs.sparkSession, total_bytes or 0, shard_bytes), fan_out
        )
        return _deduplicate_spans(
            rows, AnchorLayout.for_windows(min_bytes), grid, whole_characters
        )

    added_columns = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA).names
    rows = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        to_utf8_bytes(),
        struct("*").dropFields("text", *added_columns).alias("row"),
    )
    return compute_with_dedup(rows, col("id"), deduplicate).select(
        "row.*", *added_columns
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Replace ``text`` with the deduplicated text from :func:`find_repeated_spans`.

    Spans are extended to character boundaries. Documents emptied by the removal are dropped.
    """
    nested = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("other")
    )
    flagged = nested.withColumn("has_text", isnotnull("text"))
    deduplicated = find_repeated_spans(flagged, min_bytes, whole_characters=True)
    text = when(col("has_text"), col("kept").cast("string"))
    escaped_names = [name.replace("`", "``") for name in docs.columns]
    return deduplicated.filter((length("kept") > 0) | (col("n_bytes") == 0)).select(
        *[
            text.alias(name) if name == "text" else col(f"other.`{name}`")
            for name in escaped_names
        ]
    )


def _deduplicate_spans(
    rows: DataFrame, layout: AnchorLayout, grid: RoutingGrid, whole_characters: bool
) -> DataFrame:
    """Run the merge sort on ``id``, ``text`` and ``row``; return ``row`` and the added columns."""

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartitionById(grid.shards, "shard").groupBy("shard")

    def run_shuffle_steps(messages: DataFrame, *steps: _Step) -> DataFrame:
        for step in steps:
            # A relay's final hop is performed by the stage that consumes its messages.
            for hop in range(1, grid.hops + (step is not SuffixSort.relay)):
                step_udf = _make_step_udf(step, layout, grid, hop)
                messages = group_by_shard(messages).applyInArrow(
                    step_udf, MESSAGE_COLUMNS
                )
        return messages

    def emit_fingerprints(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sorter = _suffix_sort_for_key(key, layout, grid)
        return messages_to_table(sorter.announce(Texts.of(shard["text"])))

    def sort_suffixes(
        key: tuple[pa.Scalar], shard: pa.Table, repeated_anchors: pa.Table
    ) -> pa.Table:
        sorter = _suffix_sort_for_key(key, layout, grid)
        shard = _sort_shard(shard)
        ids = shard["id"].to_numpy()
        return messages_to_table(
            sorter.sort_stretches(Texts.of(shard["text"]), ids, repeated_anchors)
        )

    fingerprints = group_by_shard(_assign_shards(rows, grid)).applyInArrow(
        emit_fingerprints, MESSAGE_COLUMNS
    )
    repeated_anchors = materialize(
        run_shuffle_steps(fingerprints, SuffixSort.meet, SuffixSort.relay),
        "repeated-anchors",
    )
    sorted_runs = (
        group_by_shard(_assign_shards(rows, grid))
        .cogroup(group_by_shard(repeated_anchors))
        .applyInArrow(sort_suffixes, MESSAGE_COLUMNS)
    )
    removals = run_shuffle_steps(
        sorted_runs,
        SuffixSort.merge_stretches,
        SuffixSort.merge_windows,
        SuffixSort.relay,
    )

    sharded_rows = _assign_shards(rows, grid)
    added_schema = arrow_schema(_ADDED_COLUMNS_SCHEMA)
    return (
        group_by_shard(sharded_rows)
        .cogroup(group_by_shard(removals))
        .applyInArrow(
            lambda shard, messages: _apply_removals(
                _sort_shard(shard), messages, added_schema, whole_characters
            ),
            StructType(
                [sharded_rows.schema["row"], *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
            ),
        )
    )


def _assign_shards(rows: DataFrame, grid: RoutingGrid) -> DataFrame:
    """Add a ``shard`` column. Hashing both id and text avoids skew when either one repeats."""
    shard = pmod(xxhash64("id", "text"), lit(grid.shards))
    return rows.select(shard.cast("int").alias("shard"), "*")


def _suffix_sort_for_key(
    key: tuple[pa.Scalar], layout: AnchorLayout, grid: RoutingGrid
) -> SuffixSort:
    reuse_freed_memory()
    return SuffixSort(layout, grid, key[0].as_py())


def _make_step_udf(
    step: _Step, layout: AnchorLayout, grid: RoutingGrid, hop: int
) -> Callable:
    return lambda key, messages: messages_to_table(
        step(_suffix_sort_for_key(key, layout, grid), messages, hop)
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard deterministically so that byte offsets are consistent across steps."""
    return shard.sort_by([("id", "ascending"), ("text", "ascending")])


def _apply_removals(
    shard: pa.Table, messages: pa.Table, added_schema: pa.Schema, whole_characters: bool
) -> pa.Table:
    texts = Texts.of(shard["text"])
    is_removed = removed_byte_mask(texts, messages)
    if whole_characters:
        continuations = np.flatnonzero(texts.data[1:] & 0xC0 == 0x80) + 1
        for _ in range(_MAX_CONTINUATION_BYTES):
            split_positions = continuations[
                is_removed[continuations] != is_removed[continuations - 1]
            ]
            is_removed[split_positions] = is_removed[split_positions - 1] = True
    # Insert a separator after each text so that spans in adjacent texts do not merge.
    starts, ends = true_runs(np.insert(is_removed, texts.offsets[1:], False))
    text_starts = texts.offsets + np.arange(len(texts.offsets))
    span_offsets = np.searchsorted(starts, text_starts)
    text_starts = np.repeat(text_starts[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    sizes = np.diff(texts.offsets)
    kept_sizes = sizes - reduce_runs(np.add, ends - starts, span_offsets)
    kept_texts = as_binaries(texts.data[~is_removed], sizes_to_offsets(kept_sizes))
    result = pa.table([sizes, as_lists(spans, span_offsets), kept_texts], added_schema)
    return result.add_column(0, shard.field("row"), shard["row"])
