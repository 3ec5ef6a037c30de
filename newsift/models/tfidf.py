"""Logistic regression over TF-IDF features, using a vocabulary or feature hashing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from newsift.functions.labels import is_labelled
from newsift.models.base import Classifier, build_training_metadata
from newsift.operators.logistic import LogisticFit, SparseProblem
from newsift.operators.lookup import LookupTable
from newsift.operators.terms import Analyzer
from newsift.operators.tfidf import (
    build_analyzer,
    feature_count,
    learn_vocabulary,
    tfidf_margins,
    tfidf_vectors,
)
from newsift.operators.word_vectors import WordVectors
from newsift.session import run_concurrently
from newsift.settings import ScoringSettings, TfidfSettings
from newsift.sources.parquet import read_table, write_table
from newsift.sources.scratch import temporary_folder


def _with_weights(vocabulary: LookupTable, fit: LogisticFit) -> LookupTable:
    array_df = vocabulary.entries.sparkSession.createDataFrame(
        pa.table({"weights": [fit.weights]})
    )
    weights_df = array_df.select(posexplode("weights").alias("term_id", "weight"))
    entries = LookupTable.measured(weights_df, "term_id").attach(
        vocabulary.entries, "inner"
    )
    return replace(vocabulary, entries=entries.select("term", "idf", "weight"))


def _key_name_and_type(analyzer: Analyzer) -> tuple[str, str]:
    return ("bucket", "int") if analyzer.hash_buckets else ("term", "string")


@dataclass(frozen=True)
class TfidfClassifier(Classifier):
    """A classifier defined by a ``term, idf, weight`` table, an intercept and a text analyzer."""

    kind: ClassVar[str] = "tfidf"

    terms: LookupTable
    intercept: float
    analyzer: Analyzer = Analyzer()
    training: dict[str, Any] | None = None
    batched: bool = False

    @classmethod
    def train(
        cls, df: DataFrame, settings: TfidfSettings = TfidfSettings()
    ) -> TfidfClassifier:
        """Learn the vocabulary from all rows, and the weights from those labelled 0 or 1."""
        return cls.fit_each(df, learn_vocabulary(df, settings), settings, [settings.c])[
            0
        ]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        vocabulary: LookupTable,
        settings: TfidfSettings,
        c_values: Sequence[float],
    ) -> list[TfidfClassifier]:
        """Fit one model per ``c`` value on a learned vocabulary, computing the features once."""
        spark = df.sparkSession
        analyzer = build_analyzer(settings)
        param_grid = [replace(settings, c=c) for c in c_values]
        examples = tfidf_vectors(
            df.filter(is_labelled()), vocabulary, analyzer, batched=True
        )
        with temporary_folder(spark, "tfidf-features") as folder:
            problem = SparseProblem(
                examples, feature_count(vocabulary, analyzer), folder
            )
            fits = run_concurrently(
                spark, [partial(problem.fit, params) for params in param_grid]
            )
        return [
            cls(
                _with_weights(vocabulary, fit),
                fit.intercept,
                analyzer,
                build_training_metadata(params, fit),
            )
            for params, fit in zip(param_grid, fits)
        ]

    def margins(self, df: DataFrame) -> DataFrame:
        return tfidf_margins(
            df, self.terms, self.intercept, self.analyzer, self.batched
        )

    def for_bulk(self) -> TfidfClassifier:
        return replace(self, batched=True)

    def for_scoring(
        self, settings: ScoringSettings = ScoringSettings()
    ) -> TfidfClassifier:
        return replace(self, analyzer=replace(self.analyzer, clean=settings.clean_text))

    def weight_table(self) -> DataFrame:
        """Return ``term, idf, weight`` rows plus an intercept row. Positive weights favour REAL."""
        entries = self.terms.entries.select(col("term").cast("string"), "idf", "weight")
        intercept_df = entries.sparkSession.range(1, numPartitions=1).select(
            lit("(intercept)"), lit(None).cast("double"), lit(self.intercept)
        )
        return entries.union(intercept_df)

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        key, _ = _key_name_and_type(self.analyzer)
        write_table(
            self.terms.entries.withColumnRenamed("term", key), f"{folder}/weights"
        )
        return {
            "intercept": self.intercept,
            "analyzer": asdict(self.analyzer),
            "features": self.terms.count,
            "size_bytes": self.terms.size_bytes,
        }

    @classmethod
    def read_parts(
        cls,
        spark: SparkSession,
        folder: str,
        metadata: dict[str, Any],
        vectors: WordVectors | None,
    ) -> TfidfClassifier:
        analyzer = Analyzer(**metadata["analyzer"])
        key, key_type = _key_name_and_type(analyzer)
        schema = f"{key} {key_type}, idf double, weight double"
        weights_df = read_table(spark, f"{folder}/weights", schema)
        entries = weights_df.withColumnRenamed(key, "term")
        terms = LookupTable(
            entries, "term", metadata["features"], metadata["size_bytes"]
        )
        return cls(terms, metadata["intercept"], analyzer, metadata["training"])
