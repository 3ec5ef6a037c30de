"""Logistic regression over the mean of a text's pretrained word vectors."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from newsift.errors import InputError
from newsift.functions.labels import is_labelled
from newsift.models.base import Classifier, build_training_metadata
from newsift.operators.logistic import fit_dense
from newsift.operators.word_vectors import (
    WordVectors,
    mean_vector_margins,
    mean_word_vectors,
)
from newsift.settings import FitSettings
from newsift.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WordVectorClassifier(Classifier):
    """A classifier defined by word vectors, one weight per dimension and an intercept."""

    kind: ClassVar[str] = "word_vectors"

    vectors: WordVectors
    weights: Sequence[float]
    intercept: float
    training: dict[str, Any] | None = None

    def __post_init__(self) -> None:
        if len(self.weights) != self.vectors.dim:
            raise InputError(
                f"the model needs word vectors of dimension {len(self.weights)}, "
                f"but {self.vectors.name!r} have {self.vectors.dim}"
            )

    @classmethod
    def train(
        cls, df: DataFrame, vectors: WordVectors, settings: FitSettings = FitSettings()
    ) -> WordVectorClassifier:
        """Train on rows labelled 0 or 1. Rows with no in-vocabulary words use a zero vector."""
        fit = fit_dense(mean_word_vectors(df.filter(is_labelled()), vectors), settings)
        return cls(
            vectors,
            fit.weights.tolist(),
            fit.intercept,
            build_training_metadata(settings, fit),
        )

    def margins(self, df: DataFrame) -> DataFrame:
        return mean_vector_margins(df, self.vectors, self.weights, self.intercept)

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        vector_info = {"vector_name": self.vectors.name, "dim": self.vectors.dim}
        files.write_json(spark, f"{folder}/vector_info.json", vector_info)
        return {
            **vector_info,
            "intercept": self.intercept,
            "weights": list(self.weights),
        }

    @classmethod
    def read_parts(
        cls,
        spark: SparkSession,
        folder: str,
        metadata: dict[str, Any],
        vectors: WordVectors | None,
    ) -> WordVectorClassifier:
        if vectors is None:
            raise InputError(
                f"the model in {folder} needs the vectors {metadata['vector_name']!r}"
            )
        if vectors.name != metadata["vector_name"]:
            log.warning(
                "fitted on %r, but scoring with %r",
                metadata["vector_name"],
                vectors.name,
            )
        return cls(
            vectors, metadata["weights"], metadata["intercept"], metadata["training"]
        )
