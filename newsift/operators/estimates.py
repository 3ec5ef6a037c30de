"""Single-pass estimates with bounded error, for sizing a model before running the exact job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
)

from newsift.functions.scores import predicted_class
from newsift.functions.text import words_in_term
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.terms import Analyzer, term_occurrences

# 2^16 registers give a standard error of 0.4%.
HLL_PRECISION = 16
# A frequent-items sketch that tracks n items has an error below 3 / n of all occurrences.
SKETCH_CAPACITY_FACTOR = 6
SKETCH_MERGE_GROUPS = 512
QUANTILE_ACCURACY = 10_000
Z_95_PERCENT = 1.96


def estimate_vocabulary_size(
    df: DataFrame, group_by: Sequence[str], analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Count exact ``occurrences`` and estimate ``distinct_terms`` per group and ``word_count``."""
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("term", HLL_PRECISION))
    return (
        term_occurrences(df.select(*group_by, "text"), analyzer)
        .groupBy(*group_by, words_in_term("term").alias("word_count"))
        .agg(count("*").alias("occurrences"), approx_distinct.alias("distinct_terms"))
    )


def estimate_frequent_terms(
    df: DataFrame, inverse_support: int, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Find all terms with a relative frequency of at least ``1 / inverse_support``.

    Terms at or below half that threshold are excluded. Counts are never underestimated, and are
    overestimated by less than half the threshold. Each task shuffles one sketch instead of its
    terms. Sketches are merged in two stages, so no single task receives them all.
    """
    max_items_tracked = SKETCH_CAPACITY_FACTOR * inverse_support
    merge_aggs = [
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_count").alias("total_count"),
    ]
    top_terms = expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    return (
        term_occurrences(df.select("text"), analyzer)
        .withColumn("group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
            count("*").alias("total_count"),
        )
        .groupBy(lit(True).alias("all"))
        .agg(*merge_aggs)
        .select(inline(top_terms).alias("term", "estimated_count"), "total_count")
        .filter(col("estimated_count") >= col("total_count") / inverse_support)
    )


def estimate_length_quantiles(
    df: DataFrame,
    vocabulary: SubwordVocabulary,
    group_by: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate per-group quantiles of the encoded sequence length before truncation."""
    length = vocabulary.piece_count("text") + 2
    quantiles = percentile_approx(
        "length", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.select(*group_by, length.alias("length"))
        .groupBy(*group_by)
        .agg(count("*").alias("doc_count"), quantiles.alias("encoded_length"))
        .withColumn("quantile_pct", lit(list(percentiles)))
        .select(
            *group_by, "doc_count", inline(arrays_zip("quantile_pct", "encoded_length"))
        )
    )


def estimate_accuracy(scored_sample_df: DataFrame, population_size: int) -> DataFrame:
    """Estimate accuracy and its 95% ``margin`` of error from a sample drawn without replacement."""
    is_correct = predicted_class(col("margin")) == col("label")
    accuracy = col("accuracy")
    sample_size = col("sample_rows")
    variance = (
        accuracy * (1 - accuracy) / sample_size * (1 - sample_size / population_size)
    )
    return (
        scored_sample_df.agg(
            count("*").alias("sample_rows"),
            avg(is_correct.cast("int")).alias("accuracy"),
        )
        .filter(sample_size > 0)
        .select(
            lit(population_size).cast("long").alias("population_rows"),
            sample_size,
            accuracy,
            (Z_95_PERCENT * sqrt(variance)).alias("margin"),
        )
    )
