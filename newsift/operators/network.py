"""Batch inference on DataFrames with a saved ONNX sequence model."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from newsift.errors import InputError
from newsift.functions.scores import logit_margin, predicted_class
from newsift.kernels.inference import run_batches
from newsift.operators.lookup import broadcast_limit
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.terms import passthrough_columns
from newsift.sources import files
from newsift.sources.scratch import create_scratch_folder

# An ONNX file is a single protobuf message, so it cannot exceed this size.
MAX_NETWORK_BYTES = 2**31 - 1


class Encoder:
    """An ONNX model and its vocabulary.

    The model takes ``input_ids`` and ``attention_mask``. It must output ``logits`` for direct
    classification, or ``first_token`` or ``last_hidden_state`` for fitting a classification head.
    """

    def __init__(
        self, spark: SparkSession, network: bytes, vocabulary: SubwordVocabulary
    ) -> None:
        if not 0 < len(network) <= MAX_NETWORK_BYTES:
            raise InputError(
                f"a network of {len(network)} bytes is not a usable ONNX file"
            )
        self._spark = spark
        self.network = network
        self.vocabulary = vocabulary

    @cached_property
    def _fetch(self) -> Callable[[], bytes | str]:
        """A loader for the model's bytes, or its executor-local path above the broadcast limit."""
        sc = self._spark.sparkContext
        if len(self.network) <= broadcast_limit(self._spark):
            broadcast_model = sc.broadcast(self.network)
            return lambda: broadcast_model.value
        filename = f"{uuid.uuid4().hex}.onnx"
        path = f"{create_scratch_folder(self._spark, 'network')}/{filename}"
        files.write_bytes(self._spark, path, self.network)
        sc.addFile(files.qualify_path(self._spark, path))
        return lambda: SparkFiles.get(filename)

    def _output(self, name: str, input_ids: Column | str) -> Column:
        fetch_model = self._fetch

        @arrow_udf("array<float>")
        def network(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return run_batches(batches, fetch_model(), name)

        return network(input_ids)

    def logits(self, input_ids: Column | str) -> Column:
        """Return the FAKE and REAL logits, or null for null input."""
        return self._output("logits", input_ids)

    def first_token(self, input_ids: Column | str) -> Column:
        """Return the [CLS] embedding that represents the whole text, or null for null input."""
        return self._output("first_token", input_ids)


def encoder_vectors(df: DataFrame, encoder: Encoder, max_length: int) -> DataFrame:
    """Replace ``text`` with its token count (``id_count``) and [CLS] embedding (``vector``)."""
    return (
        df.withColumn("_ids", encoder.vocabulary.input_ids("text", max_length))
        .withColumns({"id_count": size("_ids"), "vector": encoder.first_token("_ids")})
        .drop("text", "_ids")
    )


def compare_lengths(
    df: DataFrame, encoder: Encoder, max_lengths: Sequence[int], usual: int
) -> DataFrame:
    """Report accuracy and changed predictions per ``max_length``, with ``usual`` as the baseline.

    Each text is tokenized once. Inference is rerun at a greater length only if the text was
    truncated at the previous length.
    """
    lengths = sorted({*max_lengths, usual})
    effective_lengths = array_distinct(
        array(*(least("_size", lit(n)) for n in lengths))
    )
    truncated_ids = expr("concat(slice(_ids, 1, _cut - 1), slice(_ids, -1, 1))")

    def build_prediction_agg(length: int) -> Column:
        matches_length = col("_cut") == least("_size", lit(length))
        return F.max(when(matches_length, col("_said"))).alias(f"at_{length}")

    length_stats = [
        struct(
            lit(length).alias("max_length"),
            expr("count(*) AS row_count"),
            expr(f"avg(int(at_{length} = label)) AS accuracy"),
            expr(f"count_if(at_{length} != at_{usual}) AS changed_count"),
        )
        for length in lengths
    ]
    return (
        df.withColumn("_ids", encoder.vocabulary.input_ids("text", lengths[-1]))
        .withColumn("_size", size("_ids"))
        .withColumn("_cut", explode_outer(effective_lengths))
        .withColumn("_logits", encoder.logits(truncated_ids))
        .withColumn("_said", predicted_class(logit_margin("_logits")))
        .groupBy(*passthrough_columns(df))
        .agg(*map(build_prediction_agg, lengths))
        .agg(array(*length_stats).alias("lengths"))
        .select(inline("lengths"))
        .filter(col("row_count") > 0)
    )
