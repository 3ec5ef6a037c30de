"""Queries that evaluate the saved models on the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsift.functions.labels import is_labelled
from newsift.functions.scores import probability_real
from newsift.jobs.evaluate import evaluate, evaluate_files, score_with_models
from newsift.models import BERT, GLOVE, TFIDF
from newsift.operators import metrics
from newsift.plans import exports
from newsift.plans import sql_parts as sql
from newsift.plans.tables import Tables, with_file_id
from newsift.sources.scratch import create_scratch_folder

ERRORS_PER_OUTLET = 3


def _score_by_outlet(tables: Tables) -> DataFrame:
    rows = tables.corpus("outlet_id", "label").filter(is_labelled())
    return tables.registry().tfidf().for_scoring().margins(rows)


def evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all saved models on the test split, and write the summary."""
    tables = Tables(spark, folder)
    scratch_dir = create_scratch_folder(spark, "evaluation")
    store = tables.registry().export(f"{scratch_dir}/models")
    scored = evaluate(tables.splits(), store, f"{scratch_dir}/reports").scored
    counts = metrics.with_accuracy(metrics.confusion_counts(scored, ["model_name"]))
    return metrics.class_report(counts).select(
        "model_name", "class_name", "precision", "recall", "f1", "support", "accuracy"
    )


def evaluate_files_without_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved model's probability of REAL for every record in the uploaded files."""
    tables = Tables(spark, folder)
    scratch_dir = create_scratch_folder(spark, "evaluation")
    store = tables.registry().export(f"{scratch_dir}/models")
    result = evaluate_files(
        exports.upload_folder(tables, scratch_dir).path, store, f"{scratch_dir}/reports"
    )
    margins = result.scored.withColumns(
        dict.fromkeys(result.skipped, lit(None).cast("double"))
    )
    models = {"p_tfidf": TFIDF, "p_glove": GLOVE, "p_bert": BERT}
    probabilities = [
        probability_real(col(model)).alias(name) for name, model in models.items()
    ]
    return with_file_id(margins).select("file_id", "text", "label", *probabilities)


def evaluate_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved TF-IDF model on the val and test splits, cleaning text as in training."""
    tables = Tables(spark, folder)
    held_out = tables.splits().filter(col("split").isin("val", "test") & is_labelled())
    counts = metrics.confusion_counts(
        tables.registry().tfidf().margins(held_out), ["split"]
    )
    return metrics.averaged_metrics(counts).drop("row_count")


HELD_OUT_METRICS_SQL = f"""
    SELECT *, {sql.ACCURACY} AS accuracy, ({sql.FAKE_F1} + {sql.REAL_F1}) / 2 AS macro_f1,
           ({sql.FAKE_F1} * (tn + fp) + {sql.REAL_F1} * (tp + fn)) / (tp + fp + fn + tn)
               AS weighted_f1
    FROM (SELECT split, {sql.confusion_count_aggs()}
          FROM {sql.score_tfidf(sql.LABELLED_ROWS, "doc_id", sql.cleaned("text"))}
          WHERE split IN ('val', 'test') GROUP BY split)"""


def metrics_by_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved TF-IDF model's classification metrics for each outlet."""
    counts = metrics.confusion_counts(
        _score_by_outlet(Tables(spark, folder)), ["outlet_id"]
    )
    return metrics.averaged_metrics(counts).select(
        "outlet_id",
        "row_count",
        "accuracy",
        col("fp").alias("missed_fake"),
        col("fn").alias("false_alarms"),
        "macro_f1",
    )


OUTLET_METRICS_SQL = f"""
    SELECT outlet_id, tp + fp + fn + tn AS row_count, {sql.ACCURACY} AS accuracy,
           fp AS missed_fake, fn AS false_alarms, ({sql.FAKE_F1} + {sql.REAL_F1}) / 2 AS macro_f1
    FROM (SELECT outlet_id, {sql.confusion_count_aggs()}
          FROM {sql.score_tfidf(sql.LABELLED_ROWS, "doc_id")} GROUP BY outlet_id)"""


def confident_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved TF-IDF model's three highest-confidence misclassifications per outlet."""
    scored = _score_by_outlet(Tables(spark, folder))
    errors = metrics.confident_errors(
        scored, ["outlet_id"], ["doc_id"], ERRORS_PER_OUTLET
    )
    return errors.select("doc_id", "outlet_id", "place", "label", "prediction", "score")


CONFIDENT_ERRORS_SQL = f"""
    SELECT doc_id, outlet_id,
           row_number() OVER (PARTITION BY outlet_id ORDER BY round(score, 9) DESC, doc_id)::INT
               AS place,
           label, prediction, score
    FROM (SELECT *, {sql.PREDICTION_COLUMNS} FROM {sql.score_tfidf(sql.LABELLED_ROWS, "doc_id")})
    WHERE prediction <> label QUALIFY place <= {ERRORS_PER_OUTLET}"""


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of saved models, count test texts that both, one or neither gets right."""
    tables = Tables(spark, folder)
    models = tables.registry().present()
    return metrics.model_agreement(
        score_with_models(tables.test_rows(), models), list(models)
    )
