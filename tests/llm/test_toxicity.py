import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from newsift.llm import queries
from newsift.llm.kernels.chain_crf import forward_backward
from newsift.llm.samples import SampleBounds, sample_labelled_texts
from newsift.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    infer_spans_from_labels,
)
from newsift.session import create_small_dataframe
from tests.helpers import index_by_key
from tests.llm.made_up import (
    sort_by_repr,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic words used in place of real insults.
INSULTS = ["zorgwit", "zorgling", "xuzzy"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(n, 80), 0) for n in range(300)]
    rows += [
        (f"{generate_text(n, 40)} {INSULTS[n % 3]} {generate_text(-n, 30)}", 1)
        for n in range(300, 390)
    ]
    train_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, (None, 1), ("", 0)], "text string, label int"
        )
    )
    return fit_toxicity_model(infer_spans_from_labels(train_df))


def test_spans_locate_toxic_words_by_code_point_offset(spark, model):
    text = f"é😀 {generate_text(1000, 20)}, ZORGWIT xuzzy! {generate_text(1001, 20)} zorgling"
    row = score_toxicity(make_documents(spark, [(1, text)]), model).first()
    assert [text[start:end] for start, end in row.spans] == [
        "ZORGWIT xuzzy",
        "zorgling",
    ]
    assert row.score > 0.95


def test_toxicity_score_is_robust_to_document_length(spark, model):
    long_text = generate_text(2000, 200_000)
    rows = [
        (1, long_text),
        (2, long_text + " xuzzy"),
        (3, None),
        (4, "..."),
        (None, ""),
    ]
    results = index_by_key(score_toxicity(make_documents(spark, rows), model), "doc_id")
    assert results[1].score < 0.1 and results[2].score > 0.7
    assert [
        (results[doc_id].score, results[doc_id].spans) for doc_id in (3, 4, None)
    ] == [(0.0, [])] * 3
    assert score_toxicity(make_documents(spark, [rows[3]] * 2), model).count() == 2
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_crf_learns_positive_coupling_from_annotated_spans(spark):
    rows = [
        (f"you zorg head {generate_text(n, 9)} head {generate_text(-n, 9)}", [(4, 13)])
        for n in range(60)
    ]
    schema = "text string, spans array<struct<start: long, end: long>>"
    crf = fit_toxicity_model(
        create_small_dataframe(spark, [*rows, ("no spans", None)], schema)
    )
    assert crf.coupling > 0
    row = score_toxicity(
        make_documents(spark, [(1, "a head, a zorg head")]), crf
    ).first()
    assert list(map(tuple, row.spans)) == [(10, 19)]


def test_empty_training_set_yields_near_zero_scores(spark):
    empty_model = fit_toxicity_model(
        infer_spans_from_labels(
            create_small_dataframe(spark, [], "text string, label int")
        )
    )
    assert (
        score_toxicity(make_documents(spark, [(1, "xuzzy")]), empty_model).first().score
        < 1e-6
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    log_odds = np.random.default_rng(0).normal(0, 3, 11)
    is_first = np.isin(np.arange(11), [0, 6, 7])
    tags = np.array(list(itertools.product([0, 1], repeat=11)))
    pairs = tags * np.roll(tags, 1, axis=1) * ~is_first
    weights = np.exp(tags @ log_odds + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(log_odds, coupling, is_first)
    assert unary_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    rows = [(n, f"text {n:03}") for n in range(60)] + [
        (60, None),
        (None, "no id"),
        (1, "text 001"),
    ]
    label_rows = [(n, n % 2) for n in range(3, 61)] + [
        (0, 0),
        (0, 1),
        (1, 2),
        (2, None),
        (None, 1),
    ]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id long, toxic int")
    full_sample = sort_by_repr(
        sample_labelled_texts(make_documents(spark, rows), labels_df, "toxic").collect()
    )
    assert full_sample == [(f"text {n:03}".encode(), n % 2) for n in range(3, 60)]
    bounds = SampleBounds(rows_per_class=9, bytes_per_class=40)
    single_partition_sample, multi_partition_sample = (
        sort_by_repr(
            sample_labelled_texts(
                make_documents(spark, rows, num_partitions), labels_df, "toxic", bounds
            ).collect()
        )
        for num_partitions in (1, 4)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and sorted(label for _, label in single_partition_sample) == [0] * 5 + [1] * 5
    )


def test_held_out_documents_are_scored_without_label_leakage(spark, medium, tmp_path):
    labels_df = queries.table(spark, medium, "labels")
    flipped_label = when(queries.held_out(3, 1), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.table(spark, medium, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.7
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.03
