"""Build document embeddings by mean pooling pretrained word vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    size,
    try_divide,
    when,
)

from newsift.errors import InputError
from newsift.functions.scores import dot
from newsift.functions.text import clean_words
from newsift.kernels.pooling import mean_vectors
from newsift.operators.lookup import LookupTable
from newsift.operators.terms import (
    passthrough_columns,
    count_elements,
    aggregate_per_row,
    with_scaled_counts,
    build_count_vectorizer,
    vector_sum,
)
from newsift.sources.scratch import materialize

_POOLED_SCHEMA = "word_count bigint, known_count bigint, vector array<double>"


@dataclass(frozen=True)
class WordVectors:
    """A named table of ``word`` and ``vector``, in which every vector has dimension ``dim``."""

    name: str
    dim: int
    table: DataFrame
    words: LookupTable

    @classmethod
    def checked(
        cls, table: DataFrame, name: str, dim: int | None = None
    ) -> WordVectors:
        """Validate that all vectors share a dimension (``dim``, if set) and measure table size."""
        min_dim, max_dim = table.agg(
            F.min(size("vector")), F.max(size("vector"))
        ).first()
        dims = {min_dim, max_dim, dim} - {None}
        if len(dims) != 1:
            raise InputError(
                f"word vectors {name!r} need one dimension, not {sorted(dims)}"
            )
        return cls(
            name, dims.pop(), table, LookupTable.measured(table.select("word"), "word")
        )

    def dictionary(self, value: Column, value_bytes: int = 8) -> LookupTable:
        """Build a lookup table mapping each word to a value computed from its vector."""
        return replace(
            self.words,
            entries=self.table.select("word", value),
            size_bytes=self.words.size_bytes + self.words.count * value_bytes,
        )


def word_counts(rows: DataFrame) -> DataFrame:
    """Explode ``text`` into ``word`` and ``occurrences``. A text with no words gets a null word."""
    return count_elements(rows.withColumn("text", clean_words("text")), "text", "word")


def known_words(rows: DataFrame, vectors: WordVectors) -> DataFrame:
    """Return ``occurrences`` and ``vector_length`` (L2 norm) per document and known ``word``."""
    l2_norm = expr(
        "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS vector_length"
    )
    joined = vectors.dictionary(l2_norm).attach(word_counts(rows), "inner")
    return joined.select(
        *passthrough_columns(rows), "word", "occurrences", "vector_length"
    )


def mean_word_vectors(rows: DataFrame, vectors: WordVectors) -> DataFrame:
    """Replace ``text`` with ``word_count``, ``known_count`` and the mean ``vector``.

    The mean is taken over all occurrences of known words, and is the zero vector if there are none.
    Each input row yields one output row. If the vector table is small enough to broadcast, pooling
    runs map-side, avoiding a shuffle.
    """
    vector_lookup = vectors.dictionary(col("vector"), 4 * vectors.dim)

    def pool_by_join(distinct_rows: DataFrame) -> DataFrame:
        sums = ", ".join(
            f"sum(double(vector[{i}]) * occurrences)" for i in range(vectors.dim)
        )
        return (
            vector_lookup.attach(word_counts(distinct_rows))
            .groupBy(*passthrough_columns(distinct_rows))
            .agg(
                expr("sum(occurrences) AS word_count"),
                expr("sum(if(vector IS NULL, 0, occurrences)) AS known_count"),
                expr(f"array({sums}) AS vector"),
            )
            .withColumn(
                "vector", expr("transform(vector, x -> coalesce(x / known_count, 0))")
            )
        )

    if not vector_lookup.may_broadcast:
        return aggregate_per_row(rows, pool_by_join)
    words, embeddings = (
        column.combine_chunks() for column in vector_lookup.collected.columns
    )
    matrix = embeddings.flatten().to_numpy().reshape(len(words), vectors.dim)
    broadcast_vectors = rows.sparkSession.sparkContext.broadcast((words, matrix))

    @arrow_udf(_POOLED_SCHEMA)
    def mean_pool(texts: pa.Array) -> pa.Array:
        return mean_vectors(texts, *broadcast_vectors.value)

    passthrough = passthrough_columns(rows)
    return rows.withColumn("text", mean_pool(clean_words("text"))).select(
        *passthrough, "text.*"
    )


def mean_vector_margins(
    rows: DataFrame, vectors: WordVectors, weights: Sequence[float], intercept: float
) -> DataFrame:
    """Replace ``text`` with the ``margin`` of a linear model over mean word vectors.

    The dot product of a mean is the mean of the dot products, so each word is reduced to a scalar
    score and no document vector is built. Each input row yields one output row. If the score table
    is small enough to broadcast, words are looked up row-wise instead of joined.
    """
    word_scores = vectors.dictionary(dot("vector", weights).alias("leaning"))

    def compute_margin(total: Column, known_count: Column) -> Column:
        return (coalesce(try_divide(total, known_count), lit(0.0)) + intercept).alias(
            "margin"
        )

    def score_by_join(distinct_rows: DataFrame) -> DataFrame:
        known_count = F.sum(when(col("leaning").isNotNull(), col("occurrences")))
        grouped = word_scores.attach(word_counts(distinct_rows)).groupBy(
            *passthrough_columns(distinct_rows)
        )
        return grouped.agg(
            compute_margin(F.sum(col("leaning") * col("occurrences")), known_count)
        )

    if not word_scores.may_broadcast:
        return aggregate_per_row(rows, score_by_join)
    words, scores = word_scores.collected.columns
    tokenized = rows.withColumn("terms", clean_words("text"))
    vectorized = build_count_vectorizer(rows.sparkSession, words).transform(tokenized)
    scaled = with_scaled_counts(
        vectorized, np.append(scores.to_numpy(), 0.0), "_leanings"
    )
    sums = vector_sum("_leanings"), vector_sum("_counts")
    return scaled.select(*passthrough_columns(rows), compute_margin(*sums))


def unknown_words(rows: DataFrame, vectors: WordVectors) -> DataFrame:
    """Return out-of-vocabulary words with their count, document count and share of all tokens."""
    frequencies = materialize(
        word_counts(rows.select("text"))
        .filter(col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("doc_count")),
        "word-frequencies",
    )
    total = frequencies.agg(F.sum("occurrences")).scalar()
    oov_words = vectors.words.attach(frequencies, "left_anti")
    return oov_words.withColumn("share", col("occurrences") / total)
