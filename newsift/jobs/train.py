"""Training jobs: fit on train, save the model, then reload and evaluate it on val and test."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from newsift.functions.scores import probability_real
from newsift.models import (
    BERT,
    GLOVE,
    TFIDF,
    Classifier,
    ModelStore,
    SequenceClassifier,
    TfidfClassifier,
    WordVectorClassifier,
)
from newsift.operators.corpus import filter_split
from newsift.operators.metrics import confusion_counts
from newsift.operators.network import Encoder
from newsift.operators.word_vectors import WordVectors
from newsift.settings import EncoderSettings, FitSettings, TfidfSettings
from newsift.sources.fit_log import FitLog
from newsift.sources.metrics_json import write_report
from newsift.sources.parquet import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The reloaded model, its persisted val and test predictions, and its metrics."""

    model: Classifier
    predictions: DataFrame
    metrics: dict[str, Any]


def with_probability(scored_df: DataFrame) -> DataFrame:
    """Add ``p_real`` and ``prediction`` columns derived from ``margin``."""
    probability_df = scored_df.withColumn("p_real", probability_real(col("margin")))
    return probability_df.withColumn("prediction", expr("int(p_real > 0.5)"))


def publish(
    model: Classifier, name: str, splits: DataFrame, store: ModelStore
) -> TrainingResult:
    """Save a model, and write its ``predictions`` and ``metrics.json`` for val and test beside it.

    The rows are scored by the saved copy, so the metrics describe what others will load.
    """
    store.save(name, model)
    saved_model = store.load(name)
    holdout_df = splits.filter(col("split").isin("val", "test"))
    scored_df = with_probability(saved_model.for_bulk().margins(holdout_df))
    predictions_df = write_table(scored_df, f"{store.path(name)}/predictions")
    counts = confusion_counts(predictions_df, ["split"])
    metrics = write_report(counts, "split", f"{store.path(name)}/metrics.json")
    log.info(
        "%s: accuracy %s", name, {split: m["accuracy"] for split, m in metrics.items()}
    )
    return TrainingResult(saved_model, predictions_df, metrics)


def train_tfidf(
    splits: DataFrame,
    models_folder: str,
    settings: TfidfSettings = TfidfSettings(),
    name: str = TFIDF,
) -> TrainingResult:
    """Train and publish the TF-IDF classifier."""
    model = TfidfClassifier.train(filter_split(splits, "train"), settings)
    return publish(model, name, splits, ModelStore(splits.sparkSession, models_folder))


def train_word_vectors(
    splits: DataFrame,
    vectors: WordVectors,
    models_folder: str,
    settings: FitSettings = FitSettings(),
) -> TrainingResult:
    """Train and publish a classifier on mean-pooled word vectors."""
    model = WordVectorClassifier.train(filter_split(splits, "train"), vectors, settings)
    return publish(
        model, GLOVE, splits, ModelStore(splits.sparkSession, models_folder, vectors)
    )


def fit_head_with_checkpoints(
    splits: DataFrame,
    encoder: Encoder,
    checkpoints: FitLog,
    settings: EncoderSettings = EncoderSettings(),
    stop_after: int | None = None,
) -> SequenceClassifier:
    """Fit the head from the last valid checkpoint, up to iteration ``stop_after`` at most."""
    run_settings = replace(
        settings, max_iterations=stop_after or settings.max_iterations
    )
    initial_state, save_checkpoint = checkpoints.resume()
    return SequenceClassifier.train_head(
        filter_split(splits, "train"),
        encoder,
        run_settings,
        initial_state,
        save_checkpoint,
    )


def train_encoder_head(
    splits: DataFrame,
    encoder: Encoder,
    models_folder: str,
    settings: EncoderSettings = EncoderSettings(),
    checkpoints: FitLog | None = None,
) -> TrainingResult:
    """Train and publish a head on a frozen encoder, resuming from ``checkpoints`` if given."""
    if checkpoints is None:
        model = SequenceClassifier.train_head(
            filter_split(splits, "train"), encoder, settings
        )
    else:
        model = fit_head_with_checkpoints(splits, encoder, checkpoints, settings)
    return publish(model, BERT, splits, ModelStore(splits.sparkSession, models_folder))
