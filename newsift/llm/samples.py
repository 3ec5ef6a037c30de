"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, length, xxhash64

from newsift.errors import TrainingDataError
from newsift.llm.frames import require, to_utf8_bytes
from newsift.session import create_small_dataframe

# Hard limits on the training data collected to the driver, regardless of the sample passed in.
MAX_FIT_ROWS = 200_000
MAX_FIT_BYTES = 256 << 20


@dataclass(frozen=True)
class SampleBounds:
    """Maximum number of rows and bytes of text to sample from each of the two classes."""

    rows_per_class: int = 4_000
    bytes_per_class: int = 10 << 20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    bounds: SampleBounds = SampleBounds(),
) -> DataFrame:
    """Sample distinct, untruncated texts and their ``label`` by hash, independent of partitioning.

    ``labels`` must contain ``doc_id`` and ``label_column``. Labels other than 0 and 1, ids with
    conflicting labels, null ids and null texts are excluded.
    """
    require(
        min(bounds.rows_per_class, bounds.bytes_per_class) > 0,
        "bounds must be positive",
    )
    label = col(label_column).try_cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )

    def sample_per_class(rows: DataFrame, key: str) -> DataFrame:
        negatives, positives = (
            rows.filter(col("label") == class_id).orderBy(xxhash64(key))
            for class_id in (0, 1)
        )
        return negatives.limit(bounds.rows_per_class).union(
            positives.limit(bounds.rows_per_class)
        )

    texts = (
        docs.select("doc_id", to_utf8_bytes())
        .join(broadcast(sample_per_class(consistent_labels, "doc_id")), "doc_id")
        .filter(isnotnull("text"))
        .select("text", "label", xxhash64("text", "label").alias("key"))
    )
    sizes = texts.select("key", "label", length("text")).distinct()
    remaining_bytes = np.full(2, bounds.bytes_per_class)
    selected_keys = []
    for key, class_id, size in sorted(sample_per_class(sizes, "key").collect()):
        if size <= remaining_bytes[class_id]:
            remaining_bytes[class_id] -= size
            selected_keys.append((key,))
    keys = broadcast(
        create_small_dataframe(docs.sparkSession, selected_keys, "key long")
    )
    return texts.join(keys, "key", "left_semi").select("text", "label").distinct()


def collected(sample: DataFrame) -> pa.RecordBatch:
    """Collect a sample as one batch ordered by row hash. Raise if it exceeds the size limits."""
    row_count, total_bytes = sample.agg(
        count("*"), F.sum(length(to_utf8_bytes()))
    ).first()
    if row_count > MAX_FIT_ROWS or (total_bytes or 0) > MAX_FIT_BYTES:
        raise TrainingDataError(
            "too many texts to fit on; draw a bounded sample of them first"
        )
    table = sample.select("*", xxhash64("*").alias("order")).toArrow().sort_by("order")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in sample.columns}
    )
