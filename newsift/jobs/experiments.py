"""TF-IDF classifier experiments that require multiple training runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from newsift.errors import TrainingDataError
from newsift.functions.labels import is_labelled
from newsift.jobs.train import publish
from newsift.models import TFIDF, Classifier, ModelStore, TfidfClassifier
from newsift.operators.corpus import filter_split
from newsift.operators.metrics import (
    confusion_count_aggs,
    confusion_counts,
    with_accuracy,
)
from newsift.operators.sampling import Sampler
from newsift.operators.tfidf import learn_vocabulary
from newsift.session import run_concurrently
from newsift.settings import SplitSettings, TfidfSettings
from newsift.sources.metrics_json import write_report
from newsift.sources.parquet import write_table


class TuningResult(NamedTuple):
    """Result for one value of ``c``. Only the selected model has a test accuracy."""

    c: float
    val_rows: int
    test_rows: int
    val_accuracy: float
    chosen: bool
    test_accuracy: float | None


class CurvePoint(NamedTuple):
    """Result for one sample size. Accuracy is None if no model could be fitted or evaluated."""

    train_pct: int
    train_rows: int
    term_count: int
    val_rows: int
    val_accuracy: float | None


def _get_labelled_rows(splits: DataFrame, split: str) -> DataFrame:
    return filter_split(splits, split).filter(is_labelled())


def _accuracy(model: Classifier, rows: DataFrame) -> float | None:
    return (
        with_accuracy(model.for_bulk().margins(rows).agg(*confusion_count_aggs()))
        .first()
        .accuracy
    )


def tune_regularization(
    splits: DataFrame,
    c_values: Sequence[float],
    models_folder: str,
    settings: TfidfSettings = TfidfSettings(),
) -> list[TuningResult]:
    """Grid-search ``c`` on shared features and publish the model with the best validation accuracy.

    Ties are broken by the smallest ``c``.
    """
    spark = splits.sparkSession
    train_df = filter_split(splits, "train")
    val_df = _get_labelled_rows(splits, "val")
    val_rows, test_rows = run_concurrently(
        spark, [val_df.count, _get_labelled_rows(splits, "test").count]
    )
    if not val_rows or not test_rows:
        raise TrainingDataError("tuning needs labelled rows in both val and test")
    models = TfidfClassifier.fit_each(
        train_df, learn_vocabulary(train_df, settings), settings, c_values
    )
    accuracies = run_concurrently(
        spark, [partial(_accuracy, model, val_df) for model in models]
    )
    best_idx = max(range(len(c_values)), key=lambda i: (accuracies[i], -c_values[i]))
    metrics = publish(
        models[best_idx], TFIDF, splits, ModelStore(spark, models_folder)
    ).metrics
    test_accuracy = metrics["test"]["accuracy"]
    return [
        TuningResult(
            c,
            val_rows,
            test_rows,
            accuracy,
            i == best_idx,
            test_accuracy if i == best_idx else None,
        )
        for i, (c, accuracy) in enumerate(zip(c_values, accuracies))
    ]


def learning_curve(
    splits: DataFrame,
    id_cols: Sequence[str],
    train_pcts: Sequence[int],
    output_folder: str,
    settings: TfidfSettings = TfidfSettings(),
    seed: int = SplitSettings.seed,
) -> list[CurvePoint]:
    """Compute validation accuracy for nested training samples, saving their IDs to ``samples``."""
    sampler = Sampler(_get_labelled_rows(splits, "train"), id_cols, seed)
    val_df = _get_labelled_rows(splits, "val")
    val_rows = val_df.count()

    def compute_point(pct: int) -> CurvePoint:
        sample_size = sampler.size_of(pct)
        sample = sampler.draw(sample_size)
        write_table(sample.select(*id_cols), f"{output_folder}/samples/train_pct={pct}")
        term_count = 0
        try:
            vocabulary = learn_vocabulary(sample, settings)
            term_count = vocabulary.count
            (model,) = TfidfClassifier.fit_each(
                sample, vocabulary, settings, [settings.c]
            )
        except TrainingDataError:
            return CurvePoint(pct, sample_size, term_count, val_rows, None)
        return CurvePoint(
            pct, sample_size, term_count, val_rows, _accuracy(model, val_df)
        )

    return run_concurrently(
        splits.sparkSession, [partial(compute_point, pct) for pct in train_pcts]
    )


def compare_text_variants(
    splits: DataFrame,
    id_cols: Sequence[str],
    variants: Mapping[str, Column],
    output_folder: str,
    settings: TfidfSettings = TfidfSettings(),
) -> DataFrame:
    """Train and evaluate one model per text variant, using the same train/test split.

    Writes ``test_margins`` and a ``metrics.json`` keyed by ``variant``, and returns the margins.
    """

    def train_and_score(name: str, text: Column) -> DataFrame:
        df = splits.select(
            *dict.fromkeys([*id_cols, "label", "split"]), text.alias("text")
        )
        model = TfidfClassifier.train(filter_split(df, "train"), settings)
        return model.margins(filter_split(df, "test")).withColumn("variant", lit(name))

    tasks = [partial(train_and_score, *variant) for variant in variants.items()]
    margins = reduce(
        DataFrame.unionByName, run_concurrently(splits.sparkSession, tasks)
    )
    scored = write_table(margins, f"{output_folder}/test_margins")
    write_report(
        confusion_counts(scored, ["variant"]),
        "variant",
        f"{output_folder}/metrics.json",
    )
    return scored


def transfer_report(model: Classifier, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Report a model's accuracy and share of REAL predictions on each labelled dataset."""
    scored_dfs = (
        model.margins(df).select(lit(name).alias("collection"), "label", "margin")
        for name, df in datasets.items()
    )
    counts = confusion_counts(reduce(DataFrame.union, scored_dfs), ["collection"])
    return with_accuracy(counts).selectExpr(
        "collection",
        "row_count",
        "tp + fn AS real_count",
        "accuracy",
        "(tp + fp) / row_count AS predicted_real_share",
    )
