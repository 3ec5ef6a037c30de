"""Test physical plans for large inputs: shuffles, broadcasts, scans and Python execution."""

import re

import pytest
from pyspark.sql.functions import col

from newsift.plans import (
    evaluation,
    features,
    preparation,
    run_metrics,
    scoring,
    sequences,
    text,
)
from newsift.plans.tables import Tables
from newsift.sources import parquet
from tests.helpers import get_physical_plan

JVM_ONLY_QUERIES = [
    text.clean_text,
    text.term_counts,
    text.class_term_contrast,
    features.tfidf_vectors,
    features.vocabulary_lookup,
    scoring.cleaning_effect,
    scoring.explain_predictions,
    evaluation.metrics_by_outlet,
    evaluation.confident_errors,
    run_metrics.threshold_sweep,
    run_metrics.roc_auc,
]


@pytest.fixture
def plan_of(spark, small, monkeypatch):
    monkeypatch.setattr(parquet, "ROW_GROUP_BYTES", 0)
    return lambda query: get_physical_plan(query(spark, small))


@pytest.mark.parametrize(
    "query", [*JVM_ONLY_QUERIES, sequences.pad_batches, features.mean_word_vectors]
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
    assert ("Python" in plan) == (query not in JVM_ONLY_QUERIES)


@pytest.mark.parametrize(
    "query",
    [
        text.clean_text,
        text.term_counts,
        preparation.split_stratified,
        preparation.sample_exact,
        sequences.subword_encode,
    ],
)
def test_per_document_queries_do_not_shuffle(plan_of, query):
    assert not re.search(r"\bExchange", plan_of(query))


@pytest.mark.parametrize(
    ("query", "shuffle_keys"),
    [
        (features.tfidf_vectors, []),
        (features.mean_word_vectors, []),
        (evaluation.metrics_by_outlet, ["outlet_id"]),
    ],
)
def test_tokenises_once_and_shuffles_only_partial_aggregates(
    plan_of, query, shuffle_keys
):
    plan = plan_of(query)
    assert plan.count("regexp_extract_all") == 1
    assert re.findall(r"\bExchange hashpartitioning\((\w+)", plan) == shuffle_keys
    assert len(re.findall(r"\bExchange .*\n.*partial_", plan)) == len(shuffle_keys)


@pytest.mark.parametrize(
    "query", [features.vocabulary_lookup, scoring.explain_predictions]
)
def test_shuffles_once_by_request_id_and_never_by_term(plan_of, query):
    assert re.findall(r"\bExchange hashpartitioning\((\w+)", plan_of(query)) == [
        "request_id"
    ]


@pytest.mark.parametrize(
    "query", [evaluation.model_agreement, scoring.model_store_reload]
)
def test_all_models_score_in_one_scan(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


def test_pushes_down_time_filter_and_partially_deduplicates_before_shuffle(
    spark, small
):
    time_filter = col("received_at") < scoring.FIRST_PERIOD_END
    plan = get_physical_plan(Tables(spark, small).requests(where=time_filter))
    assert "LessThan(received_at" in plan
    assert "partial_first" in plan.rpartition("Exchange")[2]


def test_lookup_over_broadcast_limit_uses_salted_join(plan_of, no_broadcasts):
    plan = plan_of(features.mean_word_vectors)
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(word#\d+, _salt", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(text.term_counts)
    assert "EqualTo(split,train)" in plan
    assert "ReadSchema: struct<doc_id:bigint,split:string,text:string>" in plan


def test_top_k_applies_partial_group_limit_before_shuffle(plan_of):
    assert "3, Partial" in plan_of(evaluation.confident_errors)


@pytest.mark.parametrize("query", [sequences.pad_batches, sequences.truncation_effect])
def test_texts_are_encoded_once(plan_of, query):
    assert plan_of(query).count("wordpiece(") == 1
