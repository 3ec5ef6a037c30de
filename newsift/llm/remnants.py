"""Detect benchmark contamination that remains after spans are removed from a document.

Removing a single span can push a short item below any useful containment threshold and leave no
long run of its words. Items are therefore matched against the original texts first, and those
matches are then checked against the remaining text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    xxhash64,
)

from newsift.llm.contamination import MIN_PERCENT, SHINGLE_WORDS, find_contamination
from newsift.llm.frames import materialize, to_utf8_bytes, temp_materializer
from newsift.llm.kernels.arrays import is_member, mix64, sizes_to_run_ids, reduce_runs
from newsift.llm.kernels.texts import Texts, batches
from newsift.operators.lookup import LookupTable


def drop_residual_contamination(
    docs: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop documents that still contain a shingle of a benchmark item found in their original.

    Rows are joined to their originals on ``doc_id``, with all nulls treated as one id. A document
    is kept if the item was fully removed, or if it never contained ``min_percent`` of the item.
    """
    origin_key = coalesce(col("doc_id").cast("string"), lit("")).alias("origin")
    rows = docs.select(origin_key, to_utf8_bytes(), struct("*").alias("row"))
    row_key = concat_ws(" ", "origin", sha2("text", 256)).alias("key")
    # Key items by a hash of their text, since the source ids may be null or duplicated.
    items = (
        benchmark.select(to_utf8_bytes())
        .distinct()
        .withColumn("item_id", xxhash64("text"))
    )

    def has_shingle_overlap(texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        has_overlap = np.zeros(len(texts), bool)
        for chunk in batches(texts):
            doc_shingles = np.sort(_row_scoped_shingles(texts[chunk], shingle_words)[0])
            item_shingles, offsets = _row_scoped_shingles(
                item_texts[chunk], shingle_words
            )
            has_overlap[chunk] = reduce_runs(
                np.logical_or, is_member(item_shingles, doc_shingles), offsets
            )
        return pa.array(has_overlap)

    with temp_materializer(docs.sparkSession, "held-items") as materialize_temp:
        contamination = find_contamination(
            originals.select(origin_key, "text"), items, shingle_words, min_percent
        )
        matches = materialize_temp(
            contamination.selectExpr(
                "origin", "explode(matches.item_id) AS item_id"
            ).distinct()
        )
        contaminated_origins = LookupTable.measured(
            matches.select("origin").distinct(), "origin"
        )
        pairs = (
            contaminated_origins.attach(rows.drop("row"), "semi")
            .join(matches, "origin")
            .join(items.withColumnRenamed("text", "item"), "item_id")
        )
        has_residual = arrow_udf(has_shingle_overlap, "boolean")("text", "item")
        flagged_pairs = materialize_temp(
            pairs.select(row_key, has_residual.alias("is_left"))
        )
        contaminated_keys = materialize(
            flagged_pairs.filter("is_left").select("key").distinct(), "remnants"
        )
    clean_rows = LookupTable.measured(contaminated_keys, "key").attach(
        rows.select(row_key, "row"), "anti"
    )
    return clean_rows.select("row.*")


def _row_scoped_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, salted so they match only within a row, and their per-row offsets."""
    shingles, offsets = Texts.of(texts).folded().words().shingles(shingle_words)
    return shingles ^ mix64(sizes_to_run_ids(np.diff(offsets))), offsets
