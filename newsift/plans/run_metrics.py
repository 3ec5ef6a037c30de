"""Queries that compare model runs from their logged logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsift.functions.scores import answer_columns
from newsift.operators import curves, metrics
from newsift.plans import sql_parts as sql
from newsift.plans.tables import Tables
from newsift.sources.metrics_json import read_run_reports, write_run_reports
from newsift.sources.scratch import create_scratch_folder

RUN_KEYS = ("run_name", "split")
THRESHOLD_PERCENTS = range(5, 100, 5)


def _run_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_counts(Tables(spark, folder).run_outputs(), RUN_KEYS)


_RUN_COUNTS_SQL = f"""(
    SELECT run_name, split, {sql.confusion_count_aggs()} FROM {sql.VALID_OUTPUTS} GROUP BY ALL)"""


def logits_to_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Convert logits to a predicted class, label name and probability (null for invalid logits)."""
    predictions_df = (
        Tables(spark, folder).run_outputs().withColumns(answer_columns(col("margin")))
    )
    return predictions_df.select("output_id", "prediction", "label_name", "score")


LOGIT_PREDICTIONS_SQL = (
    f"SELECT output_id, {sql.PREDICTION_COLUMNS} FROM {sql.RUN_MARGINS}"
)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each run and split, including zero-count cells."""
    return metrics.confusion_matrix(_run_confusion_counts(spark, folder))


CONFUSION_MATRIX_SQL = f"""
    SELECT run_name, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS row_count
    FROM {_RUN_COUNTS_SQL}"""


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, per run and split."""
    return metrics.class_report(_run_confusion_counts(spark, folder))


CLASS_REPORT_SQL = f"""
    WITH one_against_other AS (
        SELECT run_name, split, 'REAL' AS class_name, tp, fp, fn FROM {_RUN_COUNTS_SQL}
        UNION ALL SELECT run_name, split, 'FAKE', tn, fn, fp FROM {_RUN_COUNTS_SQL}),
    classes AS (
        SELECT run_name, split, class_name, {sql.REAL_METRICS}, tp + fn AS support
        FROM one_against_other)
    SELECT * FROM classes
    UNION ALL
    SELECT run_name, split, 'macro avg', avg("precision"), avg(recall), avg(f1),
           sum(support)::BIGINT
    FROM classes GROUP BY run_name, split
    UNION ALL
    SELECT run_name, split, 'weighted avg', weighted_avg("precision", support),
           weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY run_name, split"""


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and REAL-class precision, recall and F1; flag the best run per split."""
    metrics_df = metrics.binary_metrics(_run_confusion_counts(spark, folder)).drop(
        "tp", "fp", "fn", "tn"
    )
    return metrics.mark_best(
        metrics_df, within=["split"], measure="f1", name="run_name"
    )


BINARY_METRICS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY f1 DESC, run_name) = 1 AS best
    FROM (SELECT run_name, split, tp + fp + fn + tn AS row_count, {sql.ACCURACY} AS accuracy,
                 {sql.REAL_METRICS}
          FROM {_RUN_COUNTS_SQL})"""


def metrics_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested JSON report per run, then read back and return every metric."""
    work_dir = create_scratch_folder(spark, "run-reports")
    write_run_reports(_run_confusion_counts(spark, folder), work_dir)
    return read_run_reports(spark, work_dir)


REPORT_METRICS_SQL = f"""
    SELECT run_name, split, unnest(['accuracy', 'report/accuracy']) AS path,
           {sql.ACCURACY} AS metric_value
    FROM {_RUN_COUNTS_SQL}
    UNION ALL
    SELECT run_name, split,
           'report/' || class_name || '/' || unnest(['precision', 'recall', 'f1-score', 'support']),
           unnest(["precision", recall, f1, support])
    FROM ({CLASS_REPORT_SQL})
    UNION ALL
    SELECT run_name, split, 'confusion_matrix/' || label || '/' || prediction, row_count
    FROM ({CONFUSION_MATRIX_SQL})"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute REAL-class precision, recall and F1 at each decision threshold."""
    counts_df = curves.threshold_counts(
        Tables(spark, folder).run_outputs(), RUN_KEYS, THRESHOLD_PERCENTS
    )
    return metrics.binary_metrics(counts_df).drop("row_count", "accuracy")


THRESHOLD_SWEEP_SQL = f"""
    SELECT *, {sql.REAL_METRICS}
    FROM (SELECT run_name, split, t::INT AS threshold_pct,
                 {sql.confusion_count_aggs("z > ln(t / (100 - t))")}
          FROM (SELECT *, unnest(range(5, 100, 5)) AS t FROM {sql.VALID_OUTPUTS})
          GROUP BY ALL)"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC to compare runs independently of the decision threshold."""
    return curves.roc_auc(Tables(spark, folder).run_outputs(), RUN_KEYS)


ROC_AUC_SQL = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY run_name, split ORDER BY z)
                  + (count(*) OVER (PARTITION BY run_name, split, z) - 1) / 2 AS mid_rank
        FROM {sql.VALID_OUTPUTS})
    SELECT run_name, split, count(*) FILTER (label = 1) AS real_count,
           count(*) FILTER (label = 0) AS fake_count,
           (sum(mid_rank) FILTER (label = 1) - real_count * (real_count + 1) / 2)
               / nullif(real_count * fake_count, 0) AS auc
    FROM ranked GROUP BY run_name, split"""


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Measure calibration by comparing mean score with accuracy in each confidence band."""
    return curves.confidence_bands(Tables(spark, folder).run_outputs(), RUN_KEYS)


CONFIDENCE_BANDS_SQL = f"""
    SELECT run_name, split, least(10 * floor(10 * score), 90)::INT AS band_pct,
           count(*) AS row_count, avg(score) AS mean_score,
           avg((prediction = label)::INT) AS accuracy
    FROM (SELECT *, {sql.PREDICTION_COLUMNS} FROM {sql.VALID_OUTPUTS}) GROUP BY ALL"""
