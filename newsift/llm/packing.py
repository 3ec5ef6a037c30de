"""Pack tokenized documents into training sequences by solving a cutting-stock problem.

Each document is split into full-length pieces and a remainder. The solver receives only the length
histogram and returns a few hundred patterns with a repeat count for each. Pieces are then ranked
within their length class, and the rank alone determines which bin a piece is assigned to.

Token ids are stored as ``binary``, four little-endian bytes each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from newsift.llm.frames import (
    arrow_schema,
    require,
    broadcast_model,
    materialize,
    to_utf8_bytes,
)
from newsift.llm.kernels.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges
from newsift.llm.kernels.cutting_stock import cutting_plan
from newsift.llm.kernels.memory import reuse_freed_memory
from newsift.llm.kernels.texts import as_binaries, batches
from newsift.llm.kernels.token_ids import ID_TYPE, Encoder
from newsift.operators.lookup import LookupTable
from newsift.session import create_small_dataframe
from newsift.sources import files

SEQUENCE_LENGTH = 2048
# Lengths are rounded up into this many classes, one per row of the linear program.
LENGTH_CLASSES = 256
# Bins whose pattern is below this fill ratio are concatenated into strips and split again.
MIN_FILL = 0.98
BINS_PER_STRIP = 512

_ID_BYTES = ID_TYPE.itemsize
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary,"
    " class int, block int, place long"
)
_SLOTS_SCHEMA = (
    "class int, low long, high long, per_bin long, first_bin long, is_loose boolean"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Pieces in a sequence are
    contiguous, but sequence ids may have gaps. For any length distribution, padding stays near 2%
    or below, excluding the last sequence.

    A null or empty text is encoded as just ``eos_id``. Every input row is packed, even if its id is
    null or duplicated. Empty input produces empty output.
    """
    require(sequence_length > 0, "sequence_length must be positive")
    spark = docs.sparkSession
    num_classes = min(LENGTH_CLASSES, sequence_length)
    tokenizer_json = files.read_bytes(spark, tokenizer_file).decode()
    pieces = materialize(
        _tokenize_into_pieces(
            docs, tokenizer_json, eos_id, sequence_length, num_classes
        ),
        "token-pieces",
    )

    by_partition = pieces.groupBy("class", "block")
    counts = materialize(
        by_partition.agg(count("*").alias("n"), F.sum("length").alias("ids")), "counts"
    )
    demand, token_counts = np.zeros((2, num_classes), np.int64)
    for class_id, num_pieces, num_tokens in (
        counts.groupBy("class").sum("n", "ids").collect()
    ):
        demand[class_id], token_counts[class_id] = num_pieces, num_tokens
    slots, first_underfilled_bin = _slots(demand, token_counts, sequence_length)

    # Safe to broadcast: at most one slot per class and pattern, and two patterns per class.
    slot_table = broadcast(create_small_dataframe(spark, slots, _SLOTS_SCHEMA))
    binned = (
        _rank_within_class(pieces, counts)
        .join(slot_table, "class")
        .filter((col("rank") >= col("low")) & (col("rank") < col("high")))
        .withColumn("bin", expr("first_bin + (rank - low) div per_bin"))
    )
    index_in_strip = (col("bin") - first_underfilled_bin) % BINS_PER_STRIP
    strip_id = col("bin") - when(col("is_loose"), index_in_strip).otherwise(0)
    return _pack_pieces(binned.withColumn("strip", strip_id), sequence_length)


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and its pieces' ``lengths`` and ``doc_ids``.

    A sequence whose length is a power of two is not padded.
    """
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(
        sequence_length
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias("ids"),
            col("parts.length").alias("lengths"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, eos_id: int, max_length: int, num_classes: int
) -> DataFrame:
    """Tokenize documents into pieces, numbered per length class and partition (``block``)."""
    schema = arrow_schema(_PIECES_SCHEMA)
    broadcast_encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_json))

    def tokenize_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        reuse_freed_memory()
        encoder = broadcast_encoder.value
        running_counts = np.zeros(num_classes, np.int64)
        for batch in partition:
            for row_slice in batches(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // max_length)
                doc_idx = sizes_to_run_ids(piece_counts)
                starts = concat_ranges(0, piece_counts) * max_length
                lengths = np.minimum(doc_lengths[doc_idx] - starts, max_length)

                class_ids = ((lengths * num_classes - 1) // max_length).astype(np.int32)
                class_counts = np.bincount(class_ids, minlength=num_classes)
                local_ranks = np.empty_like(lengths)
                local_ranks[np.argsort(class_ids, kind="stable")] = concat_ranges(
                    running_counts, class_counts
                )
                running_counts += class_counts
                partition_ids = np.full_like(class_ids, TaskContext.get().partitionId())

                piece_bytes = as_binaries(ids, sizes_to_offsets(lengths) * _ID_BYTES)
                columns = [
                    batch["doc_id"][row_slice].take(doc_idx),
                    starts,
                    lengths,
                    doc_lengths[doc_idx],
                ]
                yield pa.record_batch(
                    [*columns, piece_bytes, class_ids, partition_ids, local_ranks],
                    schema,
                )

    return docs.select(col("doc_id").cast("long"), to_utf8_bytes()).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def _slots(
    demand: np.ndarray, token_counts: np.ndarray, max_length: int
) -> tuple[list[tuple], int]:
    """Return the mapping from each class's rank ranges to bins, and the first underfilled bin."""
    mean_lengths = token_counts / np.maximum(demand, 1)
    plan = [
        (bool(pattern @ mean_lengths < MIN_FILL * max_length), pattern, num_bins)
        for pattern, num_bins in cutting_plan(demand)
    ]
    slots = []
    next_rank = [0] * len(demand)
    next_bin = 0
    for is_underfilled, pattern, num_bins in sorted(plan, key=lambda entry: entry[0]):
        for class_id in np.flatnonzero(pattern).tolist():
            start_rank = next_rank[class_id]
            per_bin = int(pattern[class_id])
            next_rank[class_id] += num_bins * per_bin
            slots.append(
                (
                    class_id,
                    start_rank,
                    next_rank[class_id],
                    per_bin,
                    next_bin,
                    is_underfilled,
                )
            )
        next_bin += num_bins
    return slots, sum(
        num_bins for is_underfilled, _, num_bins in plan if not is_underfilled
    )


def _rank_within_class(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank pieces within their class using cumulative partition counts, without sorting them."""
    rank_offset = F.sum("n").over(Window.partitionBy("class").orderBy("block")) - col(
        "n"
    )
    join_key = (col("block").cast("long") * LENGTH_CLASSES + col("class")).alias("cell")
    offset_lookup = LookupTable.measured(
        counts.select(join_key, rank_offset.alias("earlier")), "cell"
    )
    with_offsets = offset_lookup.attach(pieces.select("*", join_key), "inner")
    return with_offsets.withColumn("rank", col("earlier") + col("place"))


def _pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Pack each strip's pieces contiguously, splitting any that cross a sequence boundary."""
    is_full_sequence = (col("length") == max_length) & ~col("is_loose")
    strip_window = Window.partitionBy("strip").orderBy(desc("class"), "rank")
    offset_in_strip = F.sum("length").over(strip_window) - col("length")
    with_offsets = (
        pieces.filter(is_full_sequence)
        .withColumn("at", lit(0))
        .union(pieces.filter(~is_full_sequence).withColumn("at", offset_in_strip))
    )
    head_length = least("length", max_length - col("at") % max_length)
    parts = array(
        struct(lit(0).cast("long").alias("skip"), head_length.alias("size")),
        struct(head_length.alias("skip"), (col("length") - head_length).alias("size")),
    )
    skip, size = col("skip"), col("size")
    return (
        with_offsets.select("*", inline(parts))
        .filter(size > 0)
        .select(
            "doc_id",
            (col("start") + skip).alias("start"),
            size.alias("length"),
            substring("ids", skip * _ID_BYTES + 1, size * _ID_BYTES).alias("ids"),
            "doc_tokens",
            expr(f"strip + (at + skip) div {max_length}").alias("sequence_id"),
            ((col("at") + skip) % max_length).alias("offset"),
        )
    )
