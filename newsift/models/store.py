"""File-based model storage, with one subfolder per model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from newsift.errors import ModelNotFoundError
from newsift.models.base import Classifier
from newsift.models.sequence import SequenceClassifier
from newsift.models.tfidf import TfidfClassifier
from newsift.models.word_vector import WordVectorClassifier
from newsift.operators.word_vectors import WordVectors
from newsift.sources import files

log = logging.getLogger(__name__)

# The folder names of the three standard models.
TFIDF, GLOVE, BERT = MODEL_NAMES = ("tfidf_logreg", "glove_logreg", "bert")

_METADATA_FILE = "model.json"
_MODEL_CLASSES_BY_KIND = {
    cls.kind: cls for cls in (TfidfClassifier, WordVectorClassifier, SequenceClassifier)
}


@dataclass(frozen=True)
class ModelStore:
    """Saves and loads any classifier. ``vectors`` are needed to load a word-vector model."""

    spark: SparkSession
    folder: str
    vectors: WordVectors | None = None

    def path(self, name: str) -> str:
        """Return the path to a model's folder."""
        return f"{self.folder}/{name}"

    def save(self, name: str, model: Classifier) -> None:
        """Save a model, overwriting any previous model and all other files in its folder.

        The whole folder is staged first, so a failed save leaves the previous model intact.
        """
        with files.staged_overwrite(self.spark, self.path(name)) as staging_folder:
            model_params = model.write_parts(self.spark, staging_folder)
            metadata = {"kind": model.kind, "training": model.training, **model_params}
            files.write_json(self.spark, f"{staging_folder}/{_METADATA_FILE}", metadata)

    def has(self, name: str) -> bool:
        """Return whether the model has been fully saved."""
        return bool(self._metadata(name))

    def load(self, name: str) -> Classifier:
        """Load a saved model with the text preprocessing used in training."""
        metadata = self._metadata(name)
        if not metadata:
            raise ModelNotFoundError(f"no saved model {name!r} in {self.folder}")
        model_class = _MODEL_CLASSES_BY_KIND[metadata["kind"]]
        return model_class.read_parts(
            self.spark, self.path(name), metadata, self.vectors
        )

    def load_present(self, names: Sequence[str] = MODEL_NAMES) -> dict[str, Classifier]:
        """Load the named models, logging and skipping any that are missing."""
        models = {}
        for name in names:
            if self.has(name):
                models[name] = self.load(name)
            else:
                log.warning("no saved model %r in %s: skipped", name, self.folder)
        return models

    def _metadata(self, name: str) -> dict[str, Any] | None:
        return files.read_json(self.spark, f"{self.path(name)}/{_METADATA_FILE}")
