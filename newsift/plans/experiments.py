"""TF-IDF classifier experiments: regularization, learning curve, ablation and domain transfer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsift.jobs import experiments
from newsift.models import TfidfClassifier
from newsift.operators import corpus
from newsift.operators.metrics import with_pivoted_probabilities
from newsift.operators.sampling import split_exact
from newsift.plans.tables import Tables
from newsift.session import create_small_dataframe
from newsift.sources.scratch import create_scratch_folder

C_VALUES = (0.25, 1.0, 4.0, 16.0)
TRAIN_PERCENTS = (10, 25, 50, 100)
TEXT_VARIANTS = {
    "title": ("title",),
    "title_text": ("title", "text"),
    "all": corpus.ARTICLE_FIELDS,
}


def tune_regularization(spark: SparkSession, folder: str) -> DataFrame:
    """Tune regularization on the val split, report test accuracy, and save the best model."""
    splits = Tables(spark, folder).splits()
    models_dir = create_scratch_folder(spark, "models")
    return create_small_dataframe(
        spark,
        experiments.tune_regularization(splits, C_VALUES, models_dir),
        "c double, val_rows bigint, test_rows bigint, val_accuracy double, chosen boolean,"
        " test_accuracy double",
    )


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Measure validation accuracy by sample size, to show the cost of capping the training set."""
    splits = Tables(spark, folder).splits()
    scratch_dir = create_scratch_folder(spark, "learning-curve")
    return create_small_dataframe(
        spark,
        experiments.learning_curve(splits, ["doc_id"], TRAIN_PERCENTS, scratch_dir),
        "train_pct int, train_rows bigint, term_count int, val_rows bigint, val_accuracy double",
    )


def subject_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Train on one, two and all three article fields to show the subject's effect on accuracy."""
    id_columns = ["label", "article_id"]
    labelled_tables = (
        table.select(lit(label).alias("label"), "article_id", *corpus.ARTICLE_FIELDS)
        for label, table in Tables(spark, folder).class_tables().items()
    )
    splits = split_exact(reduce(DataFrame.union, labelled_tables), id_columns).rows
    texts = {
        name: corpus.build_text_column(splits, fields)
        for name, fields in TEXT_VARIANTS.items()
    }
    margins = experiments.compare_text_variants(
        splits, id_columns, texts, create_scratch_folder(spark, "ablation")
    )
    columns = {name: f"p_{name}" for name in TEXT_VARIANTS}
    return with_pivoted_probabilities(
        splits.select(*id_columns, "split"), margins, "variant", columns
    )


def transfer_to_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on articles and evaluate it on short claims from another source."""
    tables = Tables(spark, folder)
    model = TfidfClassifier.train(corpus.filter_split(tables.splits(), "train"))
    raw_claims = tables.spread("labelled_claims")
    claims = corpus.from_labelled_table(raw_claims, ["row_id"], "claim_text", "verdict")
    valid_claims = claims.filter(corpus.is_complete()).select("row_id", "label", "text")
    return experiments.transfer_report(
        model, {"test": tables.test_rows(), "claims": valid_claims}
    )
