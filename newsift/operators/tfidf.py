"""Fit a vocabulary and transform text into L2-normalized TF-IDF features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    log,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unwrap_udt,
    when,
    zip_with,
)

from newsift.errors import TrainingDataError
from newsift.functions.labels import label_name
from newsift.functions.scores import predicted_class
from newsift.kernels.ngrams import (
    margin_sums,
    build_prefix_index,
    compute_tfidf_vectors,
)
from newsift.operators.lookup import LookupTable
from newsift.operators.ordering import top_k_per_group
from newsift.operators.terms import (
    Analyzer,
    build_hashing_tf,
    passthrough_columns,
    aggregate_per_row,
    resolve_min_df,
    with_scaled_counts,
    build_count_vectorizer,
    term_counts,
    term_frequencies,
    sanitize_text,
    vector_sum,
    with_terms,
)
from newsift.session import get_shuffle_partitions
from newsift.settings import TfidfSettings
from newsift.sources.scratch import materialize

# Maximum number of candidate terms to merge in the single final task of a top-k.
MAX_MERGED_CANDIDATES = 20_000_000


def build_analyzer(settings: TfidfSettings) -> Analyzer:
    """Build the training analyzer, which always cleans the text."""
    return Analyzer(True, settings.ngram_min, settings.ngram_max, settings.hash_buckets)


def smoothed_idf(df: Column, documents: int) -> Column:
    """Compute the inverse document frequency with add-one smoothing. The result is at least 1."""
    return log((1 + documents) / (1 + df)) + 1


def select_top_terms(
    frequencies: DataFrame, count: int, prefilter: bool = False
) -> DataFrame:
    """Return the ``count`` terms with the highest ``cf``, breaking ties by ascending term.

    A top-k sends the top ``count`` terms of every partition to a single task. With many partitions,
    or if ``prefilter`` is set, a histogram of ``cf`` is used to find the cutoff frequency and
    filter out rarer terms first.
    """
    if (
        prefilter
        or get_shuffle_partitions(frequencies.sparkSession) * count
        > MAX_MERGED_CANDIDATES
    ):
        frequencies = materialize(frequencies, "term-frequencies")
        histogram = frequencies.groupBy("cf").count().orderBy(desc("cf")).limit(count)
        preceding_count = F.sum("count").over(Window.orderBy(desc("cf"))) - col("count")
        top_bins = histogram.withColumn("ahead", preceding_count).filter(
            col("ahead") < count
        )
        frequencies = frequencies.filter(
            col("cf") >= (top_bins.agg(F.min("cf")).first()[0] or 0)
        )
    return frequencies.orderBy(desc("cf"), "term").limit(count)


def learn_vocabulary(
    train: DataFrame, settings: TfidfSettings = TfidfSettings()
) -> LookupTable:
    """Fit and materialize a vocabulary with columns ``term, term_id, df, cf, idf``.

    Term IDs are assigned from 0 in sort order. That step runs in a single task, over at most
    ``max_features`` rows. With feature hashing, the bucket index is the term ID.
    """
    doc_count = train.count()
    min_df = resolve_min_df(settings.min_df, doc_count)
    frequencies = term_frequencies(train, build_analyzer(settings), min_df)
    if settings.hash_buckets:
        term_id = col("term")
    else:
        prefilter = doc_count > settings.max_features
        frequencies = select_top_terms(frequencies, settings.max_features, prefilter)
        term_id = row_number().over(Window.orderBy("term")) - 1
    idf = smoothed_idf(col("df"), doc_count)
    entries = frequencies.select(
        "term", term_id.alias("term_id"), "df", "cf", idf.alias("idf")
    )
    vocabulary = LookupTable.measured(materialize(entries, "vocabulary"), "term")
    if vocabulary.count == 0:
        raise TrainingDataError(
            "the vocabulary is empty: no term is in enough training documents"
        )
    return vocabulary


def feature_count(vocabulary: LookupTable, analyzer: Analyzer) -> int:
    """Return the feature vector dimension, including unused hash buckets."""
    return analyzer.hash_buckets or vocabulary.count


def _weighted_count() -> Column:
    return col("occurrences") * col("idf")


def tfidf_values(
    rows: DataFrame, vocabulary: LookupTable, analyzer: Analyzer
) -> DataFrame:
    """Return one row per document and known term, with its vocabulary columns and ``tfidf``."""
    value = _weighted_count()
    l2_norm = sqrt(
        F.sum(value * value).over(Window.partitionBy(*passthrough_columns(rows)))
    )
    known_terms = vocabulary.attach(term_counts(rows, analyzer), "inner")
    return known_terms.withColumn("tfidf", value / l2_norm)


def tfidf_vectors(
    rows: DataFrame, vocabulary: LookupTable, analyzer: Analyzer, batched: bool = False
) -> DataFrame:
    """Compute sparse TF-IDF vectors as ascending ``term_ids`` and their ``weights``.

    Both arrays are empty if a text has no known terms. A vocabulary small enough to broadcast is
    applied with MLlib transformers, avoiding a shuffle. If ``batched`` is set and the analyzer has
    batch rules, a vectorized Arrow UDF replaces the transformers. It produces the same vectors
    with a higher startup cost and a much lower cost per text.
    """
    if not vocabulary.may_broadcast:
        return aggregate_per_row(
            rows,
            lambda distinct_rows: _vectors_by_join(distinct_rows, vocabulary, analyzer),
        )
    entries = (
        vocabulary.entries.select("term_id", "term", "idf").toArrow().sort_by("term_id")
    )
    terms = entries["term"]
    idf = entries["idf"].to_numpy()
    if batched and analyzer.batch_rules:
        schema = "term_ids array<int>, weights array<double>"
        vectors = _apply_batch_kernel(
            rows, compute_tfidf_vectors, schema, analyzer, terms, idf
        )
        return rows.withColumn("text", vectors).select(
            *passthrough_columns(rows), "text.*"
        )
    return _vectors_by_mllib(rows, terms, idf, analyzer)


def _apply_batch_kernel(
    rows: DataFrame,
    kernel: Callable[..., pa.Array],
    schema: str,
    analyzer: Analyzer,
    terms: pa.ChunkedArray,
    *factors: np.ndarray,
) -> Column:
    """Broadcast the terms and scaling factors, and apply ``kernel`` to the text in an Arrow UDF."""
    rules = analyzer.batch_rules
    prefix_index = build_prefix_index(terms.combine_chunks(), analyzer.ngram_max)
    broadcast_vocabulary = rows.sparkSession.sparkContext.broadcast(
        (prefix_index, *factors)
    )

    @arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return kernel(texts, rules, *broadcast_vocabulary.value)

    return apply_kernel(sanitize_text())


def _with_scaled_term_counts(
    rows: DataFrame, terms: pa.ChunkedArray, analyzer: Analyzer, **factors: np.ndarray
) -> DataFrame:
    """Add one column per named factor array, holding the term counts scaled element-wise."""
    if analyzer.hash_buckets:
        vectorizer = build_hashing_tf(analyzer)
        indices = terms.to_numpy()
        size = analyzer.hash_buckets
    else:
        vectorizer = build_count_vectorizer(rows.sparkSession, terms)
        indices = slice(-1)
        size = len(terms) + 1
    vectorized = vectorizer.transform(with_terms(rows, analyzer))
    for name, values in factors.items():
        scaling_vector = np.zeros(size)
        scaling_vector[indices] = values
        vectorized = with_scaled_counts(vectorized, scaling_vector, name)
    return vectorized


def _vectors_by_mllib(
    rows: DataFrame, terms: pa.ChunkedArray, idf: np.ndarray, analyzer: Analyzer
) -> DataFrame:
    weighted = _with_scaled_term_counts(rows, terms, analyzer, _weighted=idf)
    return (
        Normalizer(p=2.0, inputCol="_weighted", outputCol="_unit")
        .transform(weighted)
        .select(*passthrough_columns(rows), unwrap_udt("_unit").alias("_unit"))
        .selectExpr("*", "_unit.indices AS term_ids", "_unit.values AS weights")
        .drop("_unit")
    )


def _vectors_by_join(
    rows: DataFrame, vocabulary: LookupTable, analyzer: Analyzer
) -> DataFrame:
    passthrough = passthrough_columns(rows)
    entry = when(
        col("idf").isNotNull(), struct("term_id", _weighted_count().alias("value"))
    )
    l2_norm = sqrt(aggregate("_entries.value", lit(0.0), lambda acc, x: acc + x * x))
    return (
        vocabulary.attach(term_counts(rows, analyzer, keep_empty=True))
        .groupBy(*passthrough)
        .agg(sort_array(collect_list(entry)).alias("_entries"))
        .withColumn("_length", l2_norm)
        .select(
            *passthrough,
            col("_entries.term_id").alias("term_ids"),
            zip_with(
                "_entries.value",
                array_repeat("_length", F.size("_entries")),
                lambda value, norm: value / norm,
            ).alias("weights"),
        )
    )


def tfidf_margins(
    rows: DataFrame,
    weights: LookupTable,
    intercept: float,
    analyzer: Analyzer,
    batched: bool = False,
) -> DataFrame:
    """Replace ``text`` with the ``margin`` of a linear model given as ``term, idf, weight``.

    Each input row yields one output row, and a text with no known terms gets the intercept. A model
    small enough to broadcast is applied row-wise, avoiding a shuffle; a larger one is joined on
    ``term``. See ``tfidf_vectors`` for ``batched``.
    """

    def compute_margin(dot_product: Column, squared_norm: Column) -> Column:
        normalized_dot = coalesce(try_divide(dot_product, sqrt(squared_norm)), lit(0.0))
        return (normalized_dot + intercept).alias("margin")

    def score_by_join(distinct_rows: DataFrame) -> DataFrame:
        joined = weights.attach(term_counts(distinct_rows, analyzer, keep_empty=True))
        value = _weighted_count()
        sums = F.sum(value * col("weight")), F.sum(value * value)
        return joined.groupBy(*passthrough_columns(distinct_rows)).agg(
            compute_margin(*sums)
        )

    if not weights.may_broadcast:
        return aggregate_per_row(rows, score_by_join)
    entries = weights.collected
    idf = entries["idf"].to_numpy()
    weight = entries["weight"].to_numpy()
    if batched and analyzer.batch_rules:
        schema = "product double, squares double"
        totals = _apply_batch_kernel(
            rows, margin_sums, schema, analyzer, entries["term"], idf, idf * weight
        )
        sums = col("text.product"), col("text.squares")
        return rows.withColumn("text", totals).select(
            *passthrough_columns(rows), compute_margin(*sums)
        )
    scaled = _with_scaled_term_counts(
        rows, entries["term"], analyzer, _values=idf, _products=idf * weight
    )
    sums = vector_sum("_products"), vector_sum("_values", power=2)
    return scaled.select(*passthrough_columns(rows), compute_margin(*sums))


def top_contributing_terms(
    rows: DataFrame, weights: LookupTable, analyzer: Analyzer, count: int
) -> DataFrame:
    """Return each document's top terms by absolute contribution, with the class each supports."""
    passthrough = passthrough_columns(rows)
    contribution = col("contribution")
    contributions = (
        tfidf_values(rows, weights, analyzer)
        .filter(col("weight") != 0)
        .withColumn("contribution", col("tfidf") * col("weight"))
    )
    # Round to nine decimals so floating-point summation order cannot affect tie-breaking.
    order = [F.round(F.abs(contribution), 9).desc(), "term"]
    supported_class = label_name(predicted_class(contribution))
    return top_k_per_group(contributions, passthrough, order, count).select(
        *passthrough,
        "place",
        "term",
        "contribution",
        supported_class.alias("speaks_for"),
    )


def compute_coverage(
    rows: DataFrame,
    vocabulary: LookupTable,
    analyzer: Analyzer,
    group_columns: Sequence[str],
) -> DataFrame:
    """Compute vocabulary coverage per group, and count the texts with no known terms."""
    known_occurrences = when(col("idf").isNotNull(), col("occurrences")).otherwise(0)
    return (
        vocabulary.attach(term_counts(rows, analyzer, keep_empty=True))
        .groupBy(*passthrough_columns(rows))
        .agg(
            F.sum("occurrences").alias("terms"), F.sum(known_occurrences).alias("known")
        )
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("text_count"),
            F.sum("terms").alias("term_count"),
            F.sum("known").alias("known_count"),
            try_divide(F.sum("known"), F.sum("terms")).alias("known_share"),
            count_if(col("known") == 0).alias("featureless_count"),
        )
    )
