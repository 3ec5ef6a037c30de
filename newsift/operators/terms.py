"""Term extraction, term counts and corpus statistics."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    explode_outer,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    substring_index,
    try_divide,
    unwrap_udt,
    when,
    xxhash64,
)

from newsift.functions.labels import CLASS_NAMES, FAKE, REAL
from newsift.functions.text import (
    LINK,
    TAG,
    clean_words,
    null_to_empty,
    word_ngrams,
    word_tokens,
)
from newsift.kernels.ngrams import NgramConfig, partial_frequencies, total_frequencies
from newsift.operators.lookup import LookupTable
from newsift.operators.ordering import top_k_per_group
from newsift.session import get_shuffle_partitions
from newsift.sources.scratch import materialize

MIN_TOKEN_LENGTH = 2
# A task holds the distinct terms of one shard in memory at a time.
MIN_TERM_SHARDS = 512
SHARDS_PER_PARTITION = 8


@dataclass(frozen=True)
class Analyzer:
    """Tokenization and n-gram settings. A positive ``hash_buckets`` enables feature hashing."""

    clean: bool = True
    ngram_min: int = 1
    ngram_max: int = 2
    hash_buckets: int = 0

    @property
    def batch_rules(self) -> NgramConfig | None:
        """The equivalent config for ``sanitize_text`` batches; None if hashing or not cleaning."""
        if self.hash_buckets or not self.clean:
            return None
        return NgramConfig(
            (LINK, TAG), MIN_TOKEN_LENGTH, range(self.ngram_min, self.ngram_max + 1)
        )


def sanitize_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(null_to_empty("text"))


def passthrough_columns(df: DataFrame) -> list[str]:
    """Return all column names except ``text``."""
    return [name for name in df.columns if name != "text"]


def aggregate_per_row(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation grouped by the passthrough columns, returning one result per input row.

    No row id is required: a hash of the text distinguishes rows. Identical rows are deduplicated
    within each partition, aggregated once and then expanded to their original count.
    """
    grouped = df.withColumn("_part", spark_partition_id()).groupBy(*df.columns, "_part")
    deduplicated_df = grouped.agg(F.count("*").alias("_copies")).withColumn(
        "_hash", xxhash64("text")
    )
    expanded_df = aggregate_fn(deduplicated_df).withColumn(
        "_copies", expr("explode(sequence(1, _copies))")
    )
    return expanded_df.drop("_part", "_hash", "_copies")


def with_terms(df: DataFrame, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Replace ``text`` with the arrays ``tokens`` and ``terms``."""
    tokens = (
        clean_words("text", MIN_TOKEN_LENGTH) if analyzer.clean else word_tokens("text")
    )
    terms = word_ngrams("tokens", analyzer.ngram_min, analyzer.ngram_max)
    return df.withColumn("tokens", tokens).drop("text").withColumn("terms", terms)


def count_elements(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode an array into one row per distinct element, with its count in ``occurrences``.

    The array is sorted and run-length encoded, so counting needs no shuffle. A row with an empty
    array is retained, with a null element and zero occurrences.
    """
    run_starts_expr = "filter(sequence(0, size(_all)), i -> i = 0 OR get(_all, i) != get(_all, i - 1))"
    run_length_expr = "bigint(coalesce(get(_starts, _run + 1), size(_all)) - _start)"
    # An inner explode would make Spark add a size filter, which computes the array a second time.
    return (
        df.withColumn("_all", sort_array(array_col))
        .withColumn("_starts", expr(run_starts_expr))
        .selectExpr("*", "posexplode_outer(_starts) AS (_run, _start)")
        .withColumns(
            {
                element_col: expr("get(_all, _start)"),
                "occurrences": expr(run_length_expr),
            }
        )
        .drop(array_col, "_all", "_starts", "_run", "_start")
    )


def build_hashing_tf(analyzer: Analyzer) -> HashingTF:
    """Build a stage that counts ``terms`` by hash bucket into the sparse vector ``_counts``."""
    return HashingTF(
        numFeatures=analyzer.hash_buckets, inputCol="terms", outputCol="_counts"
    )


def build_count_vectorizer(
    spark: SparkSession, terms: pa.ChunkedArray
) -> CountVectorizerModel:
    """Build a stage that counts ``terms`` by vocabulary index into the sparse vector ``_counts``.

    The vector has one extra dimension, always zero, to support an empty vocabulary.
    """
    # ``from_vocabulary`` makes one JVM call per term, so send one comma-separated string instead.
    # Extracted terms never contain commas or newlines, and vocabulary entries must be unique.
    vocabulary: dict[str, None] = {}
    for index, term in enumerate([*terms.to_pylist(), None]):
        vocabulary[
            (
                term
                if term and "," not in term and term not in vocabulary
                else f"\n{index}"
            )
        ] = None
    java_vocabulary = spark._jvm.java.util.regex.Pattern.compile(",").split(
        ",".join(vocabulary)
    )
    java_model = spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(
        java_vocabulary
    )
    return CountVectorizerModel(java_model).setInputCol("terms").setOutputCol("_counts")


def with_scaled_counts(
    counts_df: DataFrame, factors: np.ndarray, output: str
) -> DataFrame:
    """Add the element-wise product of the sparse vector ``_counts`` and ``factors``."""
    scaler = ElementwiseProduct(
        scalingVec=factors, inputCol="_counts", outputCol=output
    )
    return scaler.transform(counts_df)


def vector_sum(vector: str, power: int = 1) -> Column:
    """Sum a sparse vector's values, or their squares if ``power`` is 2."""
    values = unwrap_udt(vector)["values"]
    return aggregate(
        values, lit(0.0), lambda acc, x: acc + (x * x if power == 2 else x)
    )


def _count_buckets(terms_df: DataFrame, analyzer: Analyzer) -> DataFrame:
    explode_expr = (
        "inline_outer(arrays_zip(_cells.indices, _cells.values)) AS (term, occurrences)"
    )
    return (
        build_hashing_tf(analyzer)
        .transform(terms_df)
        .withColumn("_cells", unwrap_udt("_counts"))
        .selectExpr("*", explode_expr)
        .withColumn("occurrences", expr("coalesce(bigint(occurrences), 0)"))
        .drop("terms", "_counts", "_cells")
    )


def term_counts(
    df: DataFrame, analyzer: Analyzer = Analyzer(), keep_empty: bool = False
) -> DataFrame:
    """Build a long-form document-term matrix, replacing ``text`` with ``term`` and ``occurrences``.

    With ``keep_empty``, a document without terms produces one row with a null term.
    """
    terms_df = with_terms(df, analyzer).drop("tokens")
    if analyzer.hash_buckets:
        counts_df = _count_buckets(terms_df, analyzer)
    else:
        counts_df = count_elements(terms_df, "terms", "term")
    return counts_df if keep_empty else counts_df.filter(col("term").isNotNull())


def term_occurrences(df: DataFrame, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Return one row per term occurrence, replacing ``text`` with ``term``."""
    return (
        with_terms(df, analyzer)
        .select(*passthrough_columns(df), explode_outer("terms").alias("term"))
        .filter(col("term").isNotNull())
    )


def _aggregate_frequencies(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("occurrences").alias("cf")
    )


def term_frequencies(
    df: DataFrame, analyzer: Analyzer = Analyzer(), min_df: int = 1
) -> DataFrame:
    """Compute document frequency (``df``) and collection frequency (``cf``) per ``term``.

    Terms in fewer than ``min_df`` documents are dropped. Each batch is pre-aggregated, but most
    bigrams are rare, so one row per term would still be nearly one row per occurrence. Partial
    counts are therefore shuffled as arrays, one row per batch and term hash shard, and merged
    per shard.
    """
    if not analyzer.batch_rules:
        return _aggregate_frequencies(term_counts(df.select("text"), analyzer)).filter(
            col("df") >= min_df
        )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield total_frequencies(batches, min_df)

    num_shards = max(
        MIN_TERM_SHARDS, SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    compute_partial_counts = partial(
        partial_frequencies, rules=analyzer.batch_rules, shards=num_shards
    )
    return (
        df.select(sanitize_text().alias("text"))
        .mapInArrow(
            compute_partial_counts,
            "shard int, terms string, df array<int>, cf array<int>",
        )
        .groupBy("shard")
        .applyInArrow(merge_partial_counts, "term string, df bigint, cf bigint")
    )


def _prune_candidate_ngrams(
    counts_df: DataFrame, frequent_df: DataFrame, words: int
) -> DataFrame:
    """Keep n-grams whose first and last ``words`` words are frequent, if no shuffle is needed."""
    frequent_lookup = LookupTable.measured(
        frequent_df.select(col("term").alias("part")), "part"
    )
    if frequent_lookup.may_broadcast:
        for word_offset in (words, -words):
            candidates_df = counts_df.withColumn(
                "part", substring_index("term", " ", word_offset)
            )
            counts_df = frequent_lookup.attach(candidates_df, "left_semi").drop("part")
    return counts_df


def common_terms(
    df: DataFrame, min_df: int, longest: int, clean: bool = True
) -> DataFrame:
    """Return ``term, word_count, df, cf`` for frequent n-grams of up to ``longest`` words.

    An n-gram is frequent if it occurs in at least ``min_df`` documents. Nearly all long n-grams
    are rare, and counting them would shuffle several times the corpus size. An n-gram's document
    frequency cannot exceed that of its prefix or suffix, so n-grams are counted one length at a
    time and dropped before the shuffle unless both are frequent (Apriori pruning).
    """
    level_dfs: list[DataFrame] = []
    for length in range(1, longest + 1):
        counts_df = term_counts(df.select("text"), Analyzer(clean, length, length))
        if level_dfs:
            counts_df = _prune_candidate_ngrams(counts_df, level_dfs[-1], length - 1)
        frequent_df = _aggregate_frequencies(counts_df).filter(col("df") >= min_df)
        level_df = frequent_df.select(
            "term", lit(length).alias("word_count"), "df", "cf"
        )
        level_dfs.append(
            materialize(level_df, "common-terms") if length < longest else level_df
        )
    return reduce(DataFrame.union, level_dfs)


def resolve_min_df(min_df: int | float, documents: int) -> int:
    """Convert ``min_df`` to a document count. A float is an exact corpus fraction, rounded up."""
    return (
        min_df
        if isinstance(min_df, int)
        else math.ceil(Fraction(str(min_df)) * documents)
    )


def class_contrast(
    df: DataFrame, count: int, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Return each class's top ``count`` terms by difference in relative document frequency.

    These terms reveal spurious features a classifier could rely on instead of the content: section
    names, datelines, boilerplate. ``gap`` is the relative frequency in REAL minus that in FAKE.
    """
    class_count_aggs = [
        count_if(col("label") == FAKE).alias("fake_df"),
        count_if(col("label") == REAL).alias("real_df"),
    ]
    fake_count, real_count = df.agg(*class_count_aggs).first()
    # Integer arithmetic keeps the ranking exact; decimals avoid 64-bit overflow on a large corpus.
    real_doc_freq, fake_doc_freq = (
        col(name).cast("decimal(18,0)") for name in ("real_df", "fake_df")
    )
    scaled_gap = col("lead")
    contrast_df = (
        term_counts(df.select("label", "text"), analyzer)
        .groupBy("term")
        .agg(*class_count_aggs)
        .withColumn("lead", real_doc_freq * fake_count - fake_doc_freq * real_count)
        .filter(scaled_gap != 0)
        .withColumn(
            "side", when(scaled_gap > 0, CLASS_NAMES[REAL]).otherwise(CLASS_NAMES[FAKE])
        )
    )
    gap = try_divide(scaled_gap.cast("double"), lit(float(fake_count * real_count)))
    return top_k_per_group(
        contrast_df, ["side"], [F.abs(scaled_gap).desc(), "term"], count
    ).select("side", "place", "term", "fake_df", "real_df", gap.alias("gap"))
