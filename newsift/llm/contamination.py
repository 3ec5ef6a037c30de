"""Detect benchmark contamination using size-partitioned MinHash containment search.

Benchmark items are indexed (see ``kernels.containment``) and the index is broadcast, so the corpus
is never shuffled. Candidates are verified by counting matching shingles in the full text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from newsift.llm.frames import (
    require,
    broadcast_model,
    materialize,
    to_utf8_bytes,
    with_text_columns,
)
from newsift.llm.kernels.containment import ContainmentIndex
from newsift.llm.kernels.texts import Texts, as_lists

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_BYTES = 128 << 20

# Index overhead of an item's band keys, independent of the item's length.
_ITEM_BYTES = 1024
_MATCHES = "array<struct<item_id: long, containment: double>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches``: each ``item_id`` with at least ``min_percent`` of its shingles in the text.

    Matches are sorted by id and report that fraction as ``containment``. Case and punctuation are
    ignored. The search is tuned for items that appear as a contiguous span, possibly with edits.

    The index is broadcast in blocks of about ``block_bytes``, with one pass per block. An item
    shorter than a shingle matches wherever all its words appear consecutively. Documents and items
    that are null or contain no words never match, and items are deduplicated. Each document is
    matched on its text alone and produces exactly one output row.
    """
    require(shingle_words > 0, "a shingle needs at least one word")
    require(0 < min_percent <= 100, "min_percent must lie between 1 and 100")
    items = (
        benchmark.select(col("item_id").cast("long"), to_utf8_bytes())
        .dropna(subset="text")
        .distinct()
    )
    index_bytes = items.agg(
        F.sum(2 * length("text").cast("long") + _ITEM_BYTES)
    ).first()[0]
    num_blocks = max(1, math.ceil((index_bytes or 0) / block_bytes))

    passthrough = struct("*").dropFields("matches").alias("row")
    result_df = docs.select(passthrough, array().cast(_MATCHES).alias("matches"))
    for block in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        index = ContainmentIndex.of(
            Texts.of(block_items["text"]), shingle_words, min_percent
        )
        result_df = materialize(result_df, "contamination") if block else result_df
        result_df = _append_matches(
            result_df, index, block_items["item_id"].combine_chunks()
        )
    return result_df.select("row.*", sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no matches."""
    nested_df = docs.select("text", struct("*").alias("row"))
    annotated_df = find_contamination(nested_df, benchmark, shingle_words, min_percent)
    return annotated_df.filter(size("matches") == 0).select("row.*")


def _append_matches(
    df: DataFrame, index: ContainmentIndex, item_ids: pa.Array
) -> DataFrame:
    broadcast_index = broadcast_model(df.sparkSession, (index, item_ids))

    def search(batch: pa.Array) -> list:
        index, item_ids = broadcast_index.value
        doc_indices, item_indices, containment = index.search(Texts.of(batch))
        columns = [item_ids.take(item_indices), containment]
        matches = pa.StructArray.from_arrays(columns, ["item_id", "containment"])
        return [
            as_lists(matches, np.searchsorted(doc_indices, np.arange(len(batch) + 1)))
        ]

    annotated_df = with_text_columns(
        df.select("*", "row.text"), f"more {_MATCHES}", search
    )
    return annotated_df.select("row", concat("matches", "more").alias("matches"))
