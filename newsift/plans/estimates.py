"""Approximate queries that accept a bounded error in exchange for a single cheap pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsift.functions.labels import is_labelled
from newsift.operators import estimates
from newsift.operators.sampling import Sampler
from newsift.plans.tables import Tables

FREQUENT_ONE_IN = 10_000
QUANTILE_PERCENTS = (50, 90, 95, 99)
ACCURACY_SAMPLE_ROWS = 5_000


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct unigram and bigram counts per split, to size the vocabulary."""
    return estimates.estimate_vocabulary_size(
        Tables(spark, folder).corpus("split"), ["split"]
    )


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the frequent terms in the train split, as a preview of the vocabulary."""
    return estimates.estimate_frequent_terms(
        Tables(spark, folder).train_texts(), FREQUENT_ONE_IN
    )


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate encoded length quantiles per label, to choose the maximum sequence length."""
    tables = Tables(spark, folder)
    rows = tables.corpus("label")
    vocabulary = tables.subword_vocabulary()
    quantiles = estimates.estimate_length_quantiles(
        rows, vocabulary, ["label"], QUANTILE_PERCENTS
    )
    return quantiles.select("label", "quantile_pct", "doc_count", "encoded_length")


def approx_sequence_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the sequence model's corpus accuracy from a sample, since inference is expensive."""
    tables = Tables(spark, folder)
    labelled = (
        tables.scan("corpus_splits")
        .filter(is_labelled())
        .select("doc_id", "label", "text")
    )
    sampler = Sampler(labelled, ["doc_id"])
    # Repartition the sample first, or every scan task would load the model for only a few rows.
    sample = sampler.draw(ACCURACY_SAMPLE_ROWS).repartition(
        spark.sparkContext.defaultParallelism
    )
    scored = tables.registry().sequence_model().for_scoring().margins(sample)
    return estimates.estimate_accuracy(scored, sampler.population)
