"""Queries that score requests with the saved models and explain the predictions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsift.functions.scores import answer_columns
from newsift.jobs.evaluate import unpivot_margins, score_with_models
from newsift.jobs.predict import (
    OFFERED_MODELS,
    PredictionTable,
    run_batch_predictions,
    compare_cleaning,
)
from newsift.models import GLOVE, TFIDF, ModelStore, SequenceClassifier
from newsift.operators.corpus import filter_split
from newsift.operators.lookup import LookupTable
from newsift.operators.network import Encoder
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.terms import Analyzer
from newsift.operators.tfidf import top_contributing_terms
from newsift.plans import sql_parts as sql
from newsift.plans.tables import Tables
from newsift.settings import ScoringSettings
from newsift.sources.scratch import create_scratch_folder, materialize

NUM_EXPLANATION_TERMS = 5
# The two scoring periods overlap by one week.
FIRST_PERIOD_END = datetime(2025, 3, 15, tzinfo=UTC)
SECOND_PERIOD_START = datetime(2025, 3, 8, tzinfo=UTC)


def predict_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request with the saved TF-IDF model and materialize the predictions."""
    tables = Tables(spark, folder)
    model = tables.registry().tfidf().for_scoring()
    return materialize(model.predict(tables.requests()), "predictions")


TFIDF_PREDICTIONS_SQL = f"""
    SELECT request_id, {sql.PREDICTION_COLUMNS} FROM {sql.score_tfidf(sql.REQUESTS, "request_id")}"""


def predict_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request with the saved word-vector model and materialize the predictions."""
    tables = Tables(spark, folder)
    model = tables.registry().word_vector_model()
    return materialize(model.predict(tables.requests()), "predictions")


WORD_VECTOR_PREDICTIONS_SQL = f"""
    SELECT request_id, {sql.PREDICTION_COLUMNS} FROM {sql.score_word_vectors(sql.REQUESTS, "request_id")}"""


def predict_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request with the saved sequence model; materialize predictions and logits."""
    tables = Tables(spark, folder)
    model = tables.registry().sequence_model().for_scoring()
    return materialize(
        model.predict_with_logits(tables.requests()), "predictions"
    ).drop("logits")


def predict_with_saved_tokenizer(spark: SparkSession, folder: str) -> DataFrame:
    """Classify requests with an uncased and a cased model, each using its saved tokenizer."""
    tables = Tables(spark, folder)
    store = ModelStore(spark, create_scratch_folder(spark, "models"))
    base_encoder = tables.registry().encoder()
    requests_df = tables.requests()

    def save_and_predict(model_name: str, lower_case: bool) -> DataFrame:
        vocabulary = SubwordVocabulary(spark, base_encoder.vocabulary.ids, lower_case)
        encoder = Encoder(spark, base_encoder.network, vocabulary)
        store.save(model_name, SequenceClassifier(encoder, ScoringSettings.max_length))
        return store.load(model_name).predict_with_ids(
            requests_df.withColumn("model_name", lit(model_name))
        )

    predictions_df = save_and_predict("uncased", lower_case=True).union(
        save_and_predict("cased", lower_case=False)
    )
    return predictions_df.select(
        "model_name", "request_id", "input_ids", "prediction", "score"
    )


def predict_by_requested_model(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each request and score it with the requested model."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "requests")
    store = tables.registry().export(
        f"{work_dir}/models", tuple(OFFERED_MODELS.values())
    )
    return run_batch_predictions(tables.requests("model"), store, f"{work_dir}/answers")


def model_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload each model type, then score the val split through a common interface."""
    tables = Tables(spark, folder)
    models = (
        tables.registry().export(create_scratch_folder(spark, "models")).load_present()
    )
    scored_df = score_with_models(filter_split(tables.corpus("split"), "val"), models)
    predictions_df = unpivot_margins(scored_df, list(models)).withColumns(
        answer_columns(col("margin"))
    )
    return predictions_df.select("model_name", "doc_id", "prediction", "score")


def cleaning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare TF-IDF predictions on raw text with those on text cleaned as in training."""
    tables = Tables(spark, folder)
    return compare_cleaning(tables.requests(), tables.registry().tfidf())


CLEANING_EFFECT_SQL = f"""
    SELECT request_id, raw.prediction AS raw_prediction, raw.score AS raw_score,
           clean.prediction AS clean_prediction, clean.score AS clean_score,
           raw.prediction <> clean.prediction AS changed
    FROM ({TFIDF_PREDICTIONS_SQL}) AS raw
    JOIN (SELECT request_id, {sql.PREDICTION_COLUMNS}
          FROM {sql.score_tfidf(sql.REQUESTS, "request_id", sql.cleaned("text"))}) AS clean
    USING (request_id)"""


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five contributing terms per TF-IDF prediction and the class each supports."""
    tables = Tables(spark, folder)
    weights = LookupTable.measured(tables.scan("saved_terms"), "term")
    return top_contributing_terms(
        tables.requests(), weights, Analyzer(clean=False), NUM_EXPLANATION_TERMS
    )


TOP_CONTRIBUTING_TERMS_SQL = f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY round(abs(tfidf * weight), 9) DESC, term)::INT AS place,
           term, tfidf * weight AS contribution,
           CASE WHEN weight > 0 THEN 'REAL' ELSE 'FAKE' END AS speaks_for
    FROM {sql.saved_tfidf_values(sql.REQUESTS, "request_id")}
    WHERE weight <> 0 QUALIFY place <= {NUM_EXPLANATION_TERMS}"""


def merge_new_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert predictions for two overlapping periods, each scored by a different model.

    The second load is applied twice to simulate a retry; the merge is idempotent.
    """
    tables = Tables(spark, folder)
    registry = tables.registry()
    first_period_df = tables.requests(where=col("received_at") < FIRST_PERIOD_END)
    second_period_df = tables.requests(where=col("received_at") >= SECOND_PERIOD_START)
    table = PredictionTable(spark, create_scratch_folder(spark, "predictions"))
    table.merge(first_period_df, GLOVE, registry.word_vector_model(), load=1)
    model = registry.tfidf().for_scoring()
    table.merge(second_period_df, TFIDF, model, load=2)
    table.merge(second_period_df, TFIDF, model, load=2)
    return table.read()


MERGED_PREDICTIONS_SQL = f"""
    SELECT request_id, model_name, {sql.PREDICTION} AS prediction, {sql.SCORE} AS score,
           CASE WHEN {sql.utc_day("received_at")} < '{FIRST_PERIOD_END:%F}' THEN 1 ELSE 2 END
               AS first_load
    FROM (SELECT request_id, received_at, 'glove_logreg' AS model_name, z
          FROM {sql.score_word_vectors(sql.REQUESTS, "request_id")}
          WHERE {sql.utc_day("received_at")} < '{SECOND_PERIOD_START:%F}'
          UNION ALL
          SELECT request_id, received_at, 'tfidf_logreg', z
          FROM {sql.score_tfidf(sql.REQUESTS, "request_id")}
          WHERE {sql.utc_day("received_at")} >= '{SECOND_PERIOD_START:%F}')"""
