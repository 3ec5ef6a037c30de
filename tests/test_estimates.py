"""Tests that compare approximate query results with exact counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, length, lit, rand

from newsift.operators.estimates import estimate_frequent_terms
from newsift.operators.terms import Analyzer
from newsift.plans import estimates
from tests import brute_force
from tests.helpers import index_by_key


def assert_within_bounds(rows, exact_counts, inverse_support):
    total = exact_counts.total()
    assert {
        term for term, count in exact_counts.items() if count * inverse_support >= total
    } <= rows.keys()
    for term, row in rows.items():
        assert (
            row.total_count == total
            and exact_counts[term] * 2 * inverse_support >= total
        )
        assert (
            abs(row.estimated_count - exact_counts[term]) * 2 * inverse_support <= total
        )


def test_vocabulary_size(spark, folder):
    exact_counts = defaultdict(Counter)
    for row in brute_force.corpus(folder):
        for term, count in brute_force.terms(row.text).items():
            exact_counts[row.split, len(term.split())][term] += count
    rows = index_by_key(
        estimates.approx_vocabulary_size(spark, folder), "split", "word_count"
    )
    assert rows.keys() == exact_counts.keys()
    for key, term_counts in exact_counts.items():
        assert rows[key][2:] == (
            term_counts.total(),
            pytest.approx(len(term_counts), rel=0.02),
        )


def test_top_terms(spark, folder):
    exact_counts = Counter()
    for row in brute_force.corpus(folder, "train"):
        exact_counts.update(brute_force.terms(row.text))
    assert_within_bounds(
        index_by_key(estimates.approx_top_terms(spark, folder), "term"),
        exact_counts,
        10_000,
    )


def test_detects_top_terms_arriving_after_sketch_overflow(spark):
    long_tailed_id = floor(F.pow(rand(seed=1), -4)).cast("string")
    word = concat(lit("w"), long_tailed_id)
    text_df = spark.range(200_000, numPartitions=20).select(word.alias("text"))
    text_df = text_df.sortWithinPartitions(length("text").desc())
    exact_counts = Counter(text_df.toArrow()["text"].to_pylist())
    results = index_by_key(
        estimate_frequent_terms(text_df, 100, Analyzer(clean=False)), "term"
    )
    assert any(
        row.estimated_count != exact_counts[term] for term, row in results.items()
    )
    assert_within_bounds(results, exact_counts, 100)


def test_length_quantiles(spark, folder):
    lengths = defaultdict(list)
    for row in brute_force.corpus(folder):
        lengths[row.label].append(
            len(brute_force.encode_subwords(folder, row.text)) + 2
        )
    rows = index_by_key(
        estimates.approx_length_quantiles(spark, folder), "label", "quantile_pct"
    )
    assert rows.keys() == {
        (label, percentile) for label in lengths for percentile in (50, 90, 95, 99)
    }
    for (label, percentile), row in rows.items():
        label_lengths = np.array(lengths[label])
        assert (
            row.doc_count == len(label_lengths) and row.encoded_length in label_lengths
        )
        assert np.mean(label_lengths < row.encoded_length) <= percentile / 100 + 0.005
        assert np.mean(label_lengths <= row.encoded_length) >= percentile / 100 - 0.005


@pytest.mark.parametrize("sample_rows", [100, estimates.ACCURACY_SAMPLE_ROWS])
def test_sampled_accuracy(spark, folder, monkeypatch, sample_rows):
    monkeypatch.setattr(estimates, "ACCURACY_SAMPLE_ROWS", sample_rows)
    (row,) = estimates.approx_sequence_accuracy(spark, folder).collect()
    population = brute_force.corpus(folder, labelled=True)
    margins = brute_force.compute_saved_model_margins(
        folder, "bert", [doc.text for doc in population]
    )
    sample_size = min(sample_rows, len(population))
    tolerance = 2 / math.sqrt(sample_size) if sample_size < len(population) else 1e-12
    assert row[:2] == (len(population), sample_size)
    assert row.accuracy == pytest.approx(
        brute_force.accuracy(margins > 0, population), abs=tolerance
    )
    variance = (
        row.accuracy
        * (1 - row.accuracy)
        / sample_size
        * (1 - sample_size / len(population))
    )
    assert row.margin == pytest.approx(1.96 * math.sqrt(variance))


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_vocabulary_size,
        estimates.approx_top_terms,
        estimates.approx_length_quantiles,
        estimates.approx_sequence_accuracy,
    ],
)
def test_empty_corpus_returns_no_estimates(spark, empty, query):
    assert query(spark, empty).collect() == []
