"""Queries for the sequence model: encoding, batching, encoder vectors and truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsift.operators import network, subwords
from newsift.plans.tables import Tables
from newsift.settings import EncoderSettings, ScoringSettings
from newsift.sources.scratch import materialize

TRAINING_LENGTH = EncoderSettings.max_length
SCORING_LENGTH = ScoringSettings.max_length
MODEL_MAX_LENGTH = 512
LENGTHS = (TRAINING_LENGTH, SCORING_LENGTH, MODEL_MAX_LENGTH)
BATCH_SIZE = 4


def subword_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text as a training example with subword ids, attention mask and label."""
    tables = Tables(spark, folder)
    encoded_df = subwords.encode(
        tables.corpus("label"), tables.subword_vocabulary(), TRAINING_LENGTH
    )
    return encoded_df.select("doc_id", "input_ids", "attention_mask", "label")


def pad_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Group each split into batches of four and pad each batch to its longest sequence."""
    tables = Tables(spark, folder)
    vocabulary = tables.subword_vocabulary()
    encoded_df = subwords.encode(tables.splits(), vocabulary, TRAINING_LENGTH)
    pad_id = vocabulary.ids["[PAD]"]
    return subwords.pad_batches(
        encoded_df, ["split"], "doc_id", BATCH_SIZE, pad_id
    ).select(
        "doc_id", "split", "batch_no", "slot", "input_ids", "attention_mask", "label"
    )


def encoder_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the frozen encoder's document embeddings for reuse by classifier heads."""
    tables = Tables(spark, folder)
    vectors_df = network.encoder_vectors(
        tables.corpus(), tables.registry().encoder(), TRAINING_LENGTH
    )
    return materialize(vectors_df, "encoder-vectors")


def truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much text is truncated at the training, scoring and maximum sequence lengths."""
    tables = Tables(spark, folder)
    vocabulary = tables.subword_vocabulary()
    return subwords.truncation_counts(
        tables.corpus("split"), vocabulary, ["split"], LENGTHS
    )


def truncation_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sequence model's test accuracy and predictions at each length in ``LENGTHS``."""
    tables = Tables(spark, folder)
    encoder = tables.registry().encoder()
    return network.compare_lengths(
        tables.test_rows(), encoder, LENGTHS, usual=SCORING_LENGTH
    )
