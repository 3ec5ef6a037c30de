"""Batch scoring of prediction requests and incremental upserts into a predictions table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from newsift.errors import ModelNotFoundError
from newsift.functions.scores import confidence, predicted_class
from newsift.models import BERT, TFIDF, Classifier, ModelStore, TfidfClassifier
from newsift.models.base import with_model_margins
from newsift.session import run_concurrently
from newsift.settings import ScoringSettings
from newsift.sources.incremental import MergeStrategy, KeyedTable
from newsift.sources.parquet import write_table

REQUEST_SCHEMA = "request_id bigint, model string, text string"

# Maps each model alias accepted in requests to the name of the saved model.
OFFERED_MODELS = {"tfidf": TFIDF, "bert": BERT}
DEFAULT_MODEL = "tfidf"

SCORED = "scored"
NO_ID = "no_id"
UNKNOWN_MODEL = "unknown_model"
NO_TEXT = "no_text"


class RequestRouter:
    """Validates requests and routes each one to the requested model for scoring."""

    def __init__(
        self,
        store: ModelStore,
        settings: ScoringSettings = ScoringSettings(),
        offered: Mapping[str, str] = OFFERED_MODELS,
    ) -> None:
        saved_models = store.load_present(list(offered.values()))
        if not saved_models:
            raise ModelNotFoundError(
                f"none of {list(offered.values())} is saved in {store.folder}"
            )
        self._offered = list(offered)
        self._models = {
            alias: saved_models[name].for_scoring(settings)
            for alias, name in offered.items()
            if name in saved_models
        }

    def checked(self, requests_df: DataFrame) -> DataFrame:
        """Return ``request_id, model, text`` and a validation ``status`` for each request."""
        model = coalesce("model", lit(DEFAULT_MODEL))
        status = (
            when(col("request_id").isNull(), NO_ID)
            .when(~model.isin(self._offered), UNKNOWN_MODEL)
            .when(col("text").isNull(), NO_TEXT)
            .otherwise(SCORED)
        )
        return requests_df.select(
            "request_id", model.alias("model"), status.alias("status"), "text"
        )

    def refused(self, validated_df: DataFrame) -> DataFrame:
        """Return the requests that failed validation."""
        return validated_df.filter(col("status") != SCORED)

    def answers(self, validated_df: DataFrame) -> DataFrame:
        """Score the valid requests. Raise if a requested model has not been saved."""
        valid_df = validated_df.filter(col("status") == SCORED)
        absent = [alias for alias in self._offered if alias not in self._models]
        if absent and not valid_df.filter(col("model").isin(absent)).isEmpty():
            raise ModelNotFoundError(
                f"requests ask for {absent}, but no such model is saved"
            )
        prediction_dfs = (
            model.predict(valid_df.filter(col("model") == alias))
            for alias, model in self._models.items()
        )
        return reduce(DataFrame.unionByName, prediction_dfs)


def union_outcomes(predictions_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union scored and rejected requests. Rejected requests get null prediction columns."""
    return predictions_df.unionByName(
        rejected_df.drop("text"), allowMissingColumns=True
    )


def run_batch_predictions(
    requests_df: DataFrame,
    store: ModelStore,
    folder: str,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Write the ``predictions`` and ``quarantine`` tables and return their union.

    Requests are deduplicated by ``request_id``. Every request without an id is quarantined.
    """
    router = RequestRouter(store, settings)
    validated_df = router.checked(requests_df)
    deduped_df = validated_df.filter(col("status") != NO_ID).dropDuplicates(
        ["request_id"]
    )
    predictions_df = router.answers(deduped_df)
    rejected_df = router.refused(deduped_df).union(
        validated_df.filter(col("status") == NO_ID)
    )
    writes = [
        lambda: write_table(predictions_df, f"{folder}/predictions"),
        lambda: write_table(rejected_df, f"{folder}/quarantine"),
    ]
    return union_outcomes(*run_concurrently(store.spark, writes))


def compare_cleaning(df: DataFrame, model: TfidfClassifier) -> DataFrame:
    """Score each row's raw and cleaned text, and flag rows where the predictions differ."""
    variants = {
        name: model.for_scoring(ScoringSettings(clean_text=name == "clean"))
        for name in ("raw", "clean")
    }
    scored_df = with_model_margins(df, variants)
    for name in variants:
        scored_df = scored_df.withColumn(
            f"{name}_prediction", predicted_class(col(name))
        )
        scored_df = scored_df.withColumn(f"{name}_score", confidence(col(name))).drop(
            name
        )
    return scored_df.withColumn(
        "changed", col("raw_prediction") != col("clean_prediction")
    )


class PredictionTable:
    """Stores the latest prediction per ``request_id`` and the load where the id first appeared."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, folder, MergeStrategy(["request_id"], self._combine)
        )

    def merge(
        self, requests_df: DataFrame, model_name: str, model: Classifier, load: int
    ) -> None:
        """Score deduplicated requests and upsert their predictions by ``request_id``."""
        predictions_df = model.predict(requests_df.select("request_id", "text")).select(
            "request_id",
            lit(model_name).alias("model_name"),
            "prediction",
            "score",
            lit(load).alias("last_load"),
            lit(load).alias("first_load"),
        )
        self._table.apply(predictions_df, load)

    def read(self) -> DataFrame:
        """Return ``request_id, model_name, prediction, score, first_load``."""
        return self._table.read().drop("last_load")

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        prediction = struct("model_name", "prediction", "score", "last_load")
        return (
            df.groupBy("request_id")
            .agg(
                max_by(prediction, "last_load").alias("latest"),
                F.min("first_load").alias("first_load"),
            )
            .select("request_id", "latest.*", "first_load")
        )
