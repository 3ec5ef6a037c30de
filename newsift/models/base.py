"""The common interface for all classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsift.functions.scores import answer_columns
from newsift.operators.logistic import LogisticFit
from newsift.operators.word_vectors import WordVectors
from newsift.settings import FitSettings, ScoringSettings


def build_training_metadata(settings: FitSettings, fit: LogisticFit) -> dict[str, Any]:
    """Return the training settings and fit summary to save with a model."""
    return {"settings": asdict(settings), **fit.summary()}


class Classifier(ABC):
    """Base class for models that score each row's ``text`` and preserve the other columns."""

    kind: ClassVar[str]
    training: dict[str, Any] | None

    @abstractmethod
    def margins(self, rows: DataFrame) -> DataFrame:
        """Replace ``text`` with ``margin``, the log odds of REAL. Null text is scored as empty."""

    @abstractmethod
    def write_parts(self, spark: SparkSession, model_dir: str) -> dict[str, Any]:
        """Write the model's tables and files, and return the metadata needed to load them."""

    @classmethod
    @abstractmethod
    def read_parts(
        cls,
        spark: SparkSession,
        model_dir: str,
        metadata: dict[str, Any],
        vectors: WordVectors | None,
    ) -> Classifier:
        """Load a model saved by ``write_parts``. Word vectors are shared and stored separately."""

    def for_scoring(self, settings: ScoringSettings = ScoringSettings()) -> Classifier:
        """Return the model configured with the evaluation and prediction jobs' text settings."""
        return self

    def for_bulk(self) -> Classifier:
        """Return the model configured to score full splits: slower startup, higher throughput."""
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace ``text`` with ``prediction``, ``label_name`` and the confidence ``score``."""
        return (
            self.margins(rows).withColumns(answer_columns(col("margin"))).drop("margin")
        )


def with_model_margins(rows: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Replace ``text`` with one margin column named after each model, in a single pass."""
    rows = rows.withColumnRenamed("text", "_text")
    for name, model in models.items():
        scored = model.margins(rows.withColumn("text", col("_text")))
        rows = scored.withColumnRenamed("margin", name)
    return rows.drop("_text")
