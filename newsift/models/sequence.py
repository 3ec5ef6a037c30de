"""A neural sequence classifier that uses the network's logits or a head fitted on its encoder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from newsift.errors import ModelNotFoundError
from newsift.functions.labels import is_labelled
from newsift.functions.scores import answer_columns, dot, logit_margin
from newsift.models.base import Classifier, build_training_metadata
from newsift.operators.logistic import LogisticFit, fit_dense
from newsift.operators.network import Encoder, encoder_vectors
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.word_vectors import WordVectors
from newsift.settings import EncoderSettings, ScoringSettings
from newsift.sources import files


def write_encoder(spark: SparkSession, encoder: Encoder, folder: str) -> None:
    """Write ``model.onnx``, ``vocab.json`` and ``tokenizer_config.json``."""
    files.write_bytes(spark, f"{folder}/model.onnx", encoder.network)
    files.write_json(spark, f"{folder}/vocab.json", encoder.vocabulary.ids)
    tokenizer_config = {
        "do_lower_case": encoder.vocabulary.lower_case,
        "strip_accents": encoder.vocabulary.strip_accents,
    }
    files.write_json(spark, f"{folder}/tokenizer_config.json", tokenizer_config)


def read_encoder(spark: SparkSession, folder: str | None) -> Encoder:
    """Read ``model.onnx`` and either ``vocab.json`` or ``vocab.txt`` (one token per line).

    Text is lowercased unless the folder's ``tokenizer_config.json`` disables it.
    """
    filenames = files.children(spark, folder) if folder else []
    if "model.onnx" not in filenames or not {"vocab.json", "vocab.txt"} & set(
        filenames
    ):
        raise ModelNotFoundError(
            f"no encoder (model.onnx and its vocabulary) in {folder}"
        )
    token_ids = files.read_json(spark, f"{folder}/vocab.json")
    if token_ids is None:
        lines = files.read_bytes(spark, f"{folder}/vocab.txt").splitlines()
        token_ids = {line.decode(): index for index, line in enumerate(lines)}
    network = files.read_bytes(spark, f"{folder}/model.onnx")
    config = files.read_json(spark, f"{folder}/tokenizer_config.json") or {}
    tokenizer_options = config.get("do_lower_case", True), config.get("strip_accents")
    return Encoder(
        spark, network, SubwordVocabulary(spark, token_ids, *tokenizer_options)
    )


@dataclass(frozen=True)
class SequenceClassifier(Classifier):
    """An encoder with a maximum sequence length and an optional head (weights, then intercept)."""

    kind: ClassVar[str] = "sequence"

    encoder: Encoder
    max_length: int
    head: Sequence[float] | None = None
    training: dict[str, Any] | None = None

    @classmethod
    def train_head(
        cls,
        df: DataFrame,
        encoder: Encoder,
        settings: EncoderSettings = EncoderSettings(),
        start: LogisticFit | None = None,
        on_iteration: Callable[[LogisticFit], None] = lambda fit: None,
    ) -> SequenceClassifier:
        """Fit a classification head on the rows labelled 0 or 1, keeping the encoder frozen."""
        examples = encoder_vectors(
            df.filter(is_labelled()), encoder, settings.max_length
        )
        fit = fit_dense(examples, settings, start, on_iteration)
        metadata = build_training_metadata(settings, fit)
        return cls(encoder, settings.max_length, fit.coefficients.tolist(), metadata)

    def _logits(self, input_ids: Column | str) -> Column:
        """Return the FAKE and REAL logits. With a fitted head, these are ``[0, margin]``."""
        if self.head is None:
            return self.encoder.logits(input_ids)
        margin = (
            dot(self.encoder.first_token(input_ids), self.head[:-1]) + self.head[-1]
        )
        return array(lit(0.0), margin)

    def _input_ids(self) -> Column:
        return self.encoder.vocabulary.input_ids("text", self.max_length)

    def _with_logits(self, df: DataFrame) -> DataFrame:
        return df.withColumn("logits", self._logits(self._input_ids())).drop("text")

    def margins(self, df: DataFrame) -> DataFrame:
        return (
            self._with_logits(df)
            .withColumn("margin", logit_margin("logits"))
            .drop("logits")
        )

    def predict_with_logits(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but also return the ``logits`` for both classes."""
        return self._with_logits(df).withColumns(answer_columns(logit_margin("logits")))

    def predict_with_ids(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but also return the ``input_ids`` passed to the network."""
        encoded_df = df.withColumn("input_ids", self._input_ids()).drop("text")
        scored_df = encoded_df.withColumn("logits", self._logits("input_ids"))
        return scored_df.withColumns(answer_columns(logit_margin("logits"))).drop(
            "logits"
        )

    def for_scoring(
        self, settings: ScoringSettings = ScoringSettings()
    ) -> SequenceClassifier:
        return replace(self, max_length=settings.max_length)

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        write_encoder(spark, self.encoder, folder)
        return {"max_length": self.max_length, "head": self.head and list(self.head)}

    @classmethod
    def read_parts(
        cls,
        spark: SparkSession,
        folder: str,
        metadata: dict[str, Any],
        vectors: WordVectors | None,
    ) -> SequenceClassifier:
        encoder = read_encoder(spark, folder)
        return cls(
            encoder, metadata["max_length"], metadata["head"], metadata["training"]
        )
