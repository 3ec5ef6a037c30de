"""Check each query that has a SQL equivalent against that statement's results in DuckDB."""

import math
from datetime import datetime

import duckdb
import pytest

from newsift.plans import (
    evaluation,
    features,
    preparation,
    run_metrics,
    scoring,
    streams,
    text,
)
from newsift.plans.tables import SCHEMAS

STATEMENTS = {
    preparation.csv_scan_in_blocks: preparation.CORPUS_AFTER_CSV_SQL,
    preparation.assemble_text: preparation.ASSEMBLED_TEXT_SQL,
    preparation.assemble_text_fallback: preparation.FALLBACK_TEXT_SQL,
    preparation.normalize_labels: preparation.NORMALIZED_LABELS_SQL,
    preparation.split_sizes: preparation.SPLIT_SIZES_SQL,
    preparation.split_store_scan: preparation.STORED_TEST_SPLIT_SQL,
    preparation.check_train_split: preparation.TRAIN_OVERVIEW_SQL,
    text.clean_text: text.CLEAN_TEXT_SQL,
    text.cleaning_steps: text.CLEANING_STEPS_SQL,
    text.clean_web_pages: text.CLEAN_PAGES_SQL,
    text.word_ngrams: text.WORD_NGRAMS_SQL,
    text.term_counts: text.TERM_COUNTS_SQL,
    text.class_term_contrast: text.CLASS_CONTRAST_SQL,
    features.vocabulary_min_df: features.COMMON_TERMS_SQL,
    features.tfidf_vocabulary: features.VOCABULARY_SQL,
    features.tfidf_vectors: features.TFIDF_VECTORS_SQL,
    features.vocabulary_lookup: features.REQUEST_FEATURES_SQL,
    features.vocabulary_coverage: features.DAILY_COVERAGE_SQL,
    features.word_vector_source: features.PARSED_VECTORS_SQL,
    features.word_vector_lookup: features.KNOWN_WORDS_SQL,
    features.unknown_words: features.UNKNOWN_WORDS_SQL,
    features.mean_word_vectors: features.MEAN_VECTORS_SQL,
    scoring.predict_tfidf: scoring.TFIDF_PREDICTIONS_SQL,
    scoring.predict_word_vectors: scoring.WORD_VECTOR_PREDICTIONS_SQL,
    scoring.cleaning_effect: scoring.CLEANING_EFFECT_SQL,
    scoring.explain_predictions: scoring.TOP_CONTRIBUTING_TERMS_SQL,
    scoring.merge_new_predictions: scoring.MERGED_PREDICTIONS_SQL,
    evaluation.evaluate_splits: evaluation.HELD_OUT_METRICS_SQL,
    evaluation.metrics_by_outlet: evaluation.OUTLET_METRICS_SQL,
    evaluation.confident_errors: evaluation.CONFIDENT_ERRORS_SQL,
    run_metrics.logits_to_prediction: run_metrics.LOGIT_PREDICTIONS_SQL,
    run_metrics.confusion_matrix: run_metrics.CONFUSION_MATRIX_SQL,
    run_metrics.class_report: run_metrics.CLASS_REPORT_SQL,
    run_metrics.binary_metrics: run_metrics.BINARY_METRICS_SQL,
    run_metrics.metrics_json_sink: run_metrics.REPORT_METRICS_SQL,
    run_metrics.threshold_sweep: run_metrics.THRESHOLD_SWEEP_SQL,
    run_metrics.roc_auc: run_metrics.ROC_AUC_SQL,
    run_metrics.confidence_bands: run_metrics.CONFIDENCE_BANDS_SQL,
    streams.stream_daily_fake_share: streams.DAILY_FAKE_SHARE_SQL,
    streams.stream_running_metrics: streams.RUNNING_METRICS_SQL,
    streams.stream_upsert_labels: streams.LATEST_LABELS_SQL,
    streams.stream_term_frequencies: streams.TERM_FREQUENCIES_SQL,
}


def values_match(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def sort_rows(table):
    rows = [list(row.values()) for row in table.to_pylist()]
    inexact_types = (float, list, datetime)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, inexact_types)])
    )


def assert_matches_sql(spark, query, folder):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(STATEMENTS[query]).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    assert [
        pair
        for pair in zip(sort_rows(actual), sort_rows(expected))
        if not values_match(*pair)
    ] == []
    return len(actual)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, query, folder):
    assert assert_matches_sql(spark, query, folder) > 0


@pytest.mark.parametrize(
    "query",
    [
        q
        for q in STATEMENTS
        if q not in (features.tfidf_vocabulary, features.tfidf_vectors)
    ],
)
def test_empty_tables_return_no_rows(spark, query, empty):
    assert assert_matches_sql(spark, query, empty) == 0


@pytest.mark.parametrize(
    "query",
    [
        features.vocabulary_min_df,
        features.tfidf_vectors,
        features.mean_word_vectors,
        features.unknown_words,
        scoring.predict_tfidf,
        scoring.predict_word_vectors,
    ],
)
def test_query_matches_reference_sql_without_broadcast_lookups(
    spark, query, awkward, no_broadcasts
):
    assert_matches_sql(spark, query, awkward)
