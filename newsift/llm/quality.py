"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. The model
(``kernels.attention``) learns which passages determine the label, so a single low-quality passage
need not be averaged out by a long, otherwise clean text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsift.llm.frames import broadcast_model, to_utf8_bytes, with_text_columns
from newsift.llm.kernels.arrays import sizes_to_offsets
from newsift.llm.kernels.attention import FEATURES, AttentionModel, passage_features
from newsift.llm.kernels.texts import Texts, as_lists, batches
from newsift.llm.samples import collected


def fit_quality_model(sample: DataFrame) -> AttentionModel:
    """Fit on a bounded sample of ``text`` and 0/1 ``label``. If it is empty, all scores are 0.5."""
    rows = collected(sample.select(to_utf8_bytes(), "label").dropna(subset="label"))
    feature_batches = [
        passage_features(Texts.of(rows["text"][chunk]))
        for chunk in batches(rows["text"])
    ]
    features = np.vstack(
        [
            np.zeros((0, FEATURES), np.float32),
            *(matrix for matrix, _ in feature_batches),
        ]
    )
    bag_sizes = np.concatenate(
        [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in feature_batches)]
    )
    return AttentionModel.fit(
        features, sizes_to_offsets(bag_sizes), rows["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a document-level ``score`` in [0, 1] and per-passage ``attention`` weights.

    Text that is null or has no words is scored as a single empty passage. Returns one row per
    input row, and each score depends only on that row's text.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(batch: pa.Array) -> list:
        features, offsets = passage_features(Texts.of(batch))
        layers = model_broadcast.value.forward(features, offsets)
        return [
            layers["scores"],
            as_lists(layers["attention"].astype(np.float32), offsets),
        ]

    return with_text_columns(docs, "score double, attention array<float>", score_batch)
