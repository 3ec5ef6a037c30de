"""Load externally trained models from tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from newsift.errors import ModelNotFoundError
from newsift.models.base import Classifier
from newsift.models.sequence import SequenceClassifier
from newsift.models.store import BERT, GLOVE, MODEL_NAMES, TFIDF, ModelStore
from newsift.models.tfidf import TfidfClassifier
from newsift.models.word_vector import WordVectorClassifier
from newsift.operators.lookup import LookupTable
from newsift.operators.network import Encoder
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.word_vectors import WordVectors
from newsift.session import run_concurrently
from newsift.settings import ScoringSettings


@dataclass(frozen=True)
class ModelRegistry:
    """A registry backed by a table with one row per model, plus the models' lookup tables.

    ``table`` loads a table by name, like ``spark.table``. Tables are loaded only when needed:

    - ``saved_models``: ``model_name, intercept, coefficients, vector_name, dim, network``
    - ``saved_terms``: ``term, idf, weight``
    - ``word_vectors``: ``word, vector``
    - ``subword_vocab``: ``piece, piece_index``
    """

    table: Callable[[str], DataFrame]

    @cached_property
    def _models(self) -> DataFrame:
        return self.table("saved_models")

    def _row(self, name: str) -> Row:
        row = self._models.filter(col("model_name") == name).first()
        if row is None:
            raise ModelNotFoundError(f"the model table has no model {name!r}")
        return row

    def tfidf(self) -> TfidfClassifier:
        """Load the TF-IDF model, with text cleaning enabled as in training."""
        intercept = self._row(TFIDF).intercept
        return TfidfClassifier(
            LookupTable.measured(self.table("saved_terms"), "term"), intercept
        )

    def word_vector_model(self) -> WordVectorClassifier:
        """Load the word-vector model and validate its dimension against the vectors."""
        row = self._row(GLOVE)
        vectors = WordVectors.checked(
            self.table("word_vectors"), row.vector_name, row.dim
        )
        return WordVectorClassifier(vectors, row.coefficients, row.intercept)

    def encoder(self) -> Encoder:
        """Load the sequence model's network and vocabulary."""
        network = bytes(self._row(BERT).network)
        vocabulary = SubwordVocabulary.from_table(self.table("subword_vocab"))
        return Encoder(self._models.sparkSession, network, vocabulary)

    def sequence_model(self) -> SequenceClassifier:
        """Load the sequence model, which predicts from the network's own logits."""
        return SequenceClassifier(self.encoder(), ScoringSettings.max_length)

    def present(self, names: tuple[str, ...] = MODEL_NAMES) -> dict[str, Classifier]:
        """Load the named models, skipping any that are missing from the table."""
        loaders = {
            TFIDF: self.tfidf,
            GLOVE: self.word_vector_model,
            BERT: self.sequence_model,
        }

        def try_load(name: str) -> Classifier | None:
            try:
                return loaders[name]()
            except ModelNotFoundError:
                return None

        loaded = run_concurrently(
            self._models.sparkSession, [partial(try_load, name) for name in names]
        )
        return {name: model for name, model in zip(names, loaded) if model}

    def export(self, folder: str, names: tuple[str, ...] = MODEL_NAMES) -> ModelStore:
        """Save each available model to its own folder."""
        models = self.present(names)
        vectors = models[GLOVE].vectors if GLOVE in models else None
        store = ModelStore(self._models.sparkSession, folder, vectors)
        run_concurrently(
            store.spark, [partial(store.save, *entry) for entry in models.items()]
        )
        return store
