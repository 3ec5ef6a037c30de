"""Evaluate saved models on the test split or on a folder of labelled files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from newsift.functions.labels import is_labelled
from newsift.models import MODEL_NAMES, Classifier, ModelStore
from newsift.models.base import with_model_margins
from newsift.operators.corpus import is_quarantined, filter_split
from newsift.operators.metrics import confusion_counts
from newsift.settings import ScoringSettings
from newsift.sources.corpora import UploadFolder
from newsift.sources.metrics_json import write_report
from newsift.sources.parquet import write_table
from newsift.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

SUMMARY_FILE = "evaluation_summary.json"


@dataclass(frozen=True)
class Evaluation:
    """Evaluation result: saved margins, the metrics summary and the names of missing models."""

    scored: DataFrame
    summary: dict[str, Any]
    skipped: list[str]


def score_with_models(
    df: DataFrame,
    models: Mapping[str, Classifier],
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Score each row, replacing ``text`` with one margin column per model."""
    scoring_models = {
        name: model.for_scoring(settings) for name, model in models.items()
    }
    return with_model_margins(df, scoring_models)


def unpivot_margins(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Unpivot model columns into ``margin`` and ``model_name``, one row per input row and model."""
    pairs = array(
        *(struct(col(name).alias("margin"), lit(name)) for name in model_names)
    )
    typed_pairs = pairs.cast("array<struct<margin: double, model_name: string>>")
    return scored.select("*", inline(typed_pairs)).drop(*model_names)


def _write_summary(margins: DataFrame, reports_folder: str) -> dict[str, Any]:
    counts = confusion_counts(margins, ["model_name"])
    path = f"{reports_folder}/{SUMMARY_FILE}"
    summary = write_report(counts, "model_name", path, with_matrix=False)
    log.info(
        "accuracy: %s", {name: metrics["accuracy"] for name, metrics in summary.items()}
    )
    return summary


def evaluate(
    splits: DataFrame,
    store: ModelStore,
    reports_folder: str,
    settings: ScoringSettings = ScoringSettings(),
    model_names: Sequence[str] = MODEL_NAMES,
) -> Evaluation:
    """Score the labelled test rows with each saved model, and write a summary keyed by model."""
    models = store.load_present(model_names)
    test_df = filter_split(splits, "test").filter(is_labelled())
    margins = unpivot_margins(
        score_with_models(test_df, models, settings), list(models)
    )
    scored = write_table(margins, f"{reports_folder}/test_margins")
    skipped = [name for name in model_names if name not in models]
    return Evaluation(scored, _write_summary(scored, reports_folder), skipped)


def evaluate_files(
    data_folder: str,
    store: ModelStore,
    reports_folder: str,
    settings: ScoringSettings = ScoringSettings(),
) -> Evaluation:
    """Score a folder of CSV files with each saved model. No ID column is required.

    Writes a ``margins`` table with one column per model, a ``quarantine`` table for invalid files,
    records and labels, and a metrics summary for the labelled records.
    """
    models = store.load_present()
    with temporary_folder(store.spark, "labelled-files") as temp_dir:
        raw_df = UploadFolder(data_folder).load(store.spark, temp_dir)
        records = materialize(raw_df, "records", temp_dir)
        write_table(records.filter(is_quarantined()), f"{reports_folder}/quarantine")
        valid_df = records.filter(~is_quarantined()).selectExpr(
            "file_name", "record_no", "label", "text", "text AS as_read"
        )
        margins = score_with_models(valid_df, models, settings).withColumnRenamed(
            "as_read", "text"
        )
        scored = write_table(margins, f"{reports_folder}/margins")
    summary = _write_summary(
        unpivot_margins(scored.filter(is_labelled()), list(models)), reports_folder
    )
    return Evaluation(
        scored, summary, [name for name in MODEL_NAMES if name not in models]
    )


def read_test_margins(spark: SparkSession, reports_folder: str) -> DataFrame:
    """Read the test margins written by a previous ``evaluate`` call."""
    return spark.read.parquet(f"{reports_folder}/test_margins")
