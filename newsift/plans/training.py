"""Queries that train classifiers, individually or in an end-to-end pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsift.cli import execute
from newsift.functions.labels import is_labelled
from newsift.jobs import train
from newsift.jobs.baseline import BaselineRun, StageFailedError, StageReport
from newsift.jobs.evaluate import read_test_margins
from newsift.models import BERT, GLOVE, TFIDF, TfidfClassifier
from newsift.operators.corpus import filter_split
from newsift.operators.logistic import fit_dense
from newsift.operators.metrics import confusion_counts, with_pivoted_probabilities
from newsift.operators.sampling import split_exact
from newsift.operators.word_vectors import mean_word_vectors
from newsift.plans import exports
from newsift.plans.tables import Tables
from newsift.session import create_small_dataframe
from newsift.settings import TfidfSettings
from newsift.sources import files
from newsift.sources.fit_log import FitLog
from newsift.sources.metrics_json import write_report
from newsift.sources.parquet import write_table
from newsift.sources.scratch import create_scratch_folder
from newsift.sources.split_store import read_splits

NUM_HASH_BUCKETS = 2**18
CLAIM_SETTINGS_YAML = """
paths:
  processed_dir: "{work}/data"
  models_dir: "{work}/models"
  reports_dir: "{work}/reports"
data:
  text_col: claim_text
  label_col: verdict
  val_size: 0.125
  test_size: 0.25
tfidf:
  C: 1
"""
EARLY_STOP_ITERATION = 3


def _select_held_out_predictions(result: train.TrainingResult) -> DataFrame:
    return result.predictions.select("doc_id", "split", "label", "p_real", "prediction")


def train_tfidf_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate the TF-IDF classifier; return its val and test predictions."""
    splits_df = Tables(spark, folder).splits()
    return _select_held_out_predictions(
        train.train_tfidf(splits_df, create_scratch_folder(spark, "models"))
    )


def train_hashed_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the TF-IDF classifier with feature hashing, for vocabularies too large to count."""
    splits_df = Tables(spark, folder).splits()
    models_dir = create_scratch_folder(spark, "models")
    settings = TfidfSettings(hash_buckets=NUM_HASH_BUCKETS)
    return _select_held_out_predictions(
        train.train_tfidf(splits_df, models_dir, settings, name="hashed_logreg")
    )


def train_word_vector_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate the classifier over mean word vectors."""
    tables = Tables(spark, folder)
    models_dir = create_scratch_folder(spark, "models")
    return _select_held_out_predictions(
        train.train_word_vectors(tables.splits(), tables.word_vectors(), models_dir)
    )


def train_encoder_head_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate a binary classification head on the frozen encoder."""
    tables = Tables(spark, folder)
    models_dir = create_scratch_folder(spark, "models")
    encoder = tables.registry().encoder()
    return _select_held_out_predictions(
        train.train_encoder_head(tables.splits(), encoder, models_dir)
    )


def train_on_joined_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Join texts to their imbalanced labels, split the corpus, then fit and evaluate a model."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "joined-corpus")
    labels_df = (
        tables.scan("labels")
        .withColumnRenamed("quality", "label")
        .filter(is_labelled())
    )
    texts_df = tables.spread("documents").filter(col("text").isNotNull())
    corpus_df = write_table(texts_df.join(labels_df, "doc_id"), f"{work_dir}/corpus")
    splits_df = split_exact(corpus_df, ["doc_id"]).rows
    model = TfidfClassifier.train(filter_split(splits_df, "train"))
    scored_df = write_table(
        train.with_probability(model.margins(splits_df)), f"{work_dir}/predictions"
    )
    held_out_df = scored_df.filter(col("split") != "train")
    write_report(
        confusion_counts(held_out_df, ["split"]), "split", f"{work_dir}/metrics.json"
    )
    return scored_df.select("doc_id", "label", "split", "p_real", "prediction")


def fit_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit logistic regression coefficients on mean word vectors; feature -1 is the intercept."""
    tables = Tables(spark, folder)
    train_df = filter_split(tables.splits(), "train").filter(is_labelled())
    fit = fit_dense(mean_word_vectors(train_df, tables.word_vectors()))
    files.write_json(
        spark, f"{create_scratch_folder(spark, 'logistic-fit')}/fit.json", fit.summary()
    )
    coefficients = enumerate([fit.intercept, *fit.weights.tolist()], start=-1)
    return create_small_dataframe(
        spark, coefficients, "feature_no int, coefficient double"
    )


def tfidf_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the TF-IDF classifier and write a weight table showing which class each term supports."""
    model = TfidfClassifier.train(filter_split(Tables(spark, folder).splits(), "train"))
    work_dir = create_scratch_folder(spark, "term-weights")
    files.write_json(spark, f"{work_dir}/fit.json", model.training)
    return write_table(model.weight_table(), f"{work_dir}/weights")


def resume_fit_from_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt encoder head training, resume it from a checkpoint and return the fit log."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "resumed-fit")
    splits_df = tables.splits()
    encoder = tables.registry().encoder()
    checkpoints = FitLog(spark, f"{work_dir}/checkpoints")
    train.fit_head_with_checkpoints(
        splits_df, encoder, checkpoints, stop_after=EARLY_STOP_ITERATION
    )
    train.train_encoder_head(
        splits_df, encoder, f"{work_dir}/models", checkpoints=checkpoints
    )
    return checkpoints.read()


def run_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the claims, train all three classifiers and compare them on the test split."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "baseline")
    source = exports.export_claim_file(tables, work_dir)
    encoder_dir = exports.encoder_folder(tables, work_dir)
    run = BaselineRun(
        spark, source, f"{work_dir}/run", tables.path("word_vectors"), encoder_dir
    )
    run.run()
    return with_pivoted_probabilities(
        read_splits(spark, run.data_folder).select("row_id", "label", "split"),
        read_test_margins(spark, run.reports_folder),
        "model_name",
        {TFIDF: "p_tfidf", GLOVE: "p_glove", BERT: "p_bert"},
    )


def restart_baseline_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the baseline without word vectors, restart it with them and return all stage reports."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "baseline")
    source = exports.export_article_files(tables, work_dir)
    encoder_dir = exports.encoder_folder(tables, work_dir)

    def run_attempt(word_vectors_path: str | None) -> list[StageReport]:
        try:
            return BaselineRun(
                spark, source, f"{work_dir}/run", word_vectors_path, encoder_dir
            ).run()
        except StageFailedError as error:
            if word_vectors_path:
                raise
            return error.reports

    attempts = enumerate(
        [run_attempt(None), run_attempt(tables.path("word_vectors"))], start=1
    )
    rows = [
        (attempt_no, *report) for attempt_no, reports in attempts for report in reports
    ]
    schema = "attempt int, stage string, status string, row_count bigint, val_accuracy double"
    return create_small_dataframe(spark, rows, schema)


def run_from_settings_file(spark: SparkSession, folder: str) -> DataFrame:
    """Run prepare, train and evaluate on the labelled claims, configured by a settings file."""
    work_dir = create_scratch_folder(spark, "configured-run")
    source = exports.export_claim_file(Tables(spark, folder), work_dir)
    config_path = f"{work_dir}/settings.yaml"
    files.write_bytes(
        spark, config_path, CLAIM_SETTINGS_YAML.format(work=work_dir).encode()
    )
    prepare_command = ["prepare", "--input", source.path, "--id-col", source.id_column]
    for command in (prepare_command, ["train-tfidf"], ["evaluate"]):
        execute(["--config", files.qualify_path(spark, config_path), *command], spark)
    test_predictions_df = train.with_probability(
        read_test_margins(spark, f"{work_dir}/reports")
    )
    splits_df = read_splits(spark, f"{work_dir}/data")
    joined_df = splits_df.join(
        test_predictions_df.select("row_id", "p_real"), "row_id", "left"
    )
    return joined_df.withColumn("row_id", col("row_id").cast("bigint"))
