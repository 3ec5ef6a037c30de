"""Compare fitted models with reference solutions that exactly minimise the same objective."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from newsift.errors import TrainingDataError
from newsift.jobs import train
from newsift.models import TfidfClassifier
from newsift.operators.logistic import SparseProblem, fit_dense
from newsift.plans import training
from newsift.plans.tables import Tables
from newsift.session import create_small_dataframe
from newsift.settings import FitSettings, TfidfSettings
from newsift.sources.fit_log import FitLog
from tests import brute_force
from tests.helpers import index_by_key, read_json


def compute_cls_embeddings(folder, texts):
    return brute_force.run_inference(folder, texts, "first_token", 64)


def load_training_set(folder, featurise):
    rows = brute_force.corpus(folder, "train", labelled=True)
    return featurise([row.text for row in rows]), [row.label for row in rows]


def compute_min_objective(features, labels):
    return brute_force.objective(
        features, labels, *brute_force.fit_logistic_regression(features, labels)
    )


def assert_held_out_probabilities(predictions_df, folder, reference_model):
    predictions = index_by_key(predictions_df, "doc_id")
    held_out = brute_force.corpus(folder, "val", "test")
    expected_metadata = {doc.doc_id: (doc.split, doc.label) for doc in held_out}
    assert {
        doc_id: row[1:3] for doc_id, row in predictions.items()
    } == expected_metadata
    expected = reference_model([doc.text for doc in held_out])
    np.testing.assert_allclose(
        [predictions[doc.doc_id].p_real for doc in held_out], expected, atol=0.005
    )
    assert all(row.prediction == (row.p_real > 0.5) for row in predictions.values())


@pytest.mark.parametrize("c", [0.1, 4.0, 100.0])
def test_dense_and_sparse_solvers_converge_on_poorly_scaled_features(
    spark, tmp_path, c
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4)) * [0.01, 1, 5, 0] + [0, 0, 3, 2]
    labels = (features[:, 1] + rng.normal(size=300) > 1).astype(int)
    rows = [
        (int(label), [0, 1, 2, 3], x, x) for label, x in zip(labels, features.tolist())
    ]
    schema = (
        "label int, term_ids array<int>, weights array<double>, vector array<double>"
    )
    train_df = create_small_dataframe(spark, rows, schema)
    optimum = np.append(*brute_force.fit_logistic_regression(features, labels, c))
    min_objective = brute_force.objective(
        features, labels, optimum[:-1], optimum[-1], c
    )
    sparse_problem = SparseProblem(train_df, 4, str(tmp_path))
    for fit in (
        fit_dense(train_df, FitSettings(c)),
        sparse_problem.fit(FitSettings(c)),
    ):
        assert fit.converged
        assert fit.objective == pytest.approx(min_objective, rel=1e-5)
        margins = features @ fit.weights + fit.intercept
        np.testing.assert_allclose(
            margins, features @ optimum[:-1] + optimum[-1], atol=0.01
        )


def test_fit_reports_non_convergence_at_max_iterations(spark):
    train_df = create_small_dataframe(
        spark, [(0, [-1.0]), (1, [1.0])] * 50, "label int, vector array<double>"
    )
    fit = fit_dense(train_df, FitSettings(max_iterations=1))
    assert (fit.iterations, fit.converged) == (1, False)


def test_fit_is_unaffected_by_cache_eviction(spark):
    columns = ["int(id % 3 = 0) AS label", "array(sin(id), id % 6) AS vector"]
    train_df = spark.range(200).selectExpr(*columns)
    uncached_fit = fit_dense(
        train_df, on_iteration=lambda fit: spark.catalog.clearCache()
    )
    np.testing.assert_allclose(
        uncached_fit.coefficients, fit_dense(train_df).coefficients
    )


def test_training_requires_both_classes(spark):
    single_class_rows = [(1, 1, "red fox"), (2, 2, "red fox")]
    train_df = create_small_dataframe(
        spark, single_class_rows, "id int, label int, text string"
    )
    with pytest.raises(TrainingDataError, match="both classes"):
        TfidfClassifier.train(train_df)
    with pytest.raises(TrainingDataError, match="both classes"):
        fit_dense(
            create_small_dataframe(
                spark, [(0, [1.0])], "label int, vector array<double>"
            )
        )


def test_tfidf_classifier_matches_reference(spark, folder):
    reference_model = brute_force.fit_reference_tfidf(
        brute_force.to_text_label_pairs(brute_force.corpus(folder, "train"))
    )
    assert_held_out_probabilities(
        training.train_tfidf_classifier(spark, folder), folder, reference_model
    )


@pytest.mark.parametrize(
    ("query", "features_of"),
    [
        (training.train_word_vector_classifier, brute_force.mean_vectors),
        (training.train_encoder_head_classifier, compute_cls_embeddings),
    ],
)
def test_dense_classifiers_match_reference(spark, folder, query, features_of):
    featurise = partial(features_of, folder)
    examples = brute_force.to_text_label_pairs(brute_force.corpus(folder, "train"))
    reference_model = brute_force.fit_reference_model(examples, featurise)
    assert_held_out_probabilities(
        query(spark, folder), folder, lambda texts: reference_model(featurise(texts))
    )


def test_feature_hashing_accuracy_loss_is_within_tolerance(spark, medium):
    predictions = index_by_key(
        training.train_hashed_classifier(spark, medium), "doc_id"
    )
    held_out = brute_force.corpus(medium, "val", "test", labelled=True)
    reference_model = brute_force.fit_reference_tfidf(
        brute_force.to_text_label_pairs(brute_force.corpus(medium, "train"))
    )
    reference_accuracy = brute_force.accuracy(
        reference_model([row.text for row in held_out]) > 0.5, held_out
    )
    hashed_accuracy = brute_force.accuracy(
        [predictions[row.doc_id].prediction for row in held_out], held_out
    )
    assert reference_accuracy > 0.8 and hashed_accuracy >= reference_accuracy - 0.02


def test_hashed_model_stores_buckets_instead_of_terms(spark, small, tmp_path):
    train.train_tfidf(
        Tables(spark, small).splits(), str(tmp_path), TfidfSettings(hash_buckets=64)
    )
    weights_df = spark.read.parquet(str(tmp_path / "tfidf_logreg" / "weights"))
    assert weights_df.dtypes == [
        ("bucket", "int"),
        ("idf", "double"),
        ("weight", "double"),
    ]


def test_training_saves_metrics_and_does_not_leak_held_out_data(spark, small, tmp_path):
    splits_df = Tables(spark, small).splits()
    settings = TfidfSettings(c=2.0)
    baseline = train.train_tfidf(splits_df, str(tmp_path / "a"), settings)
    metrics = read_json(tmp_path / "a" / "tfidf_logreg" / "metrics.json")
    confusion_counts = Counter(
        (r.split, r.label, r.prediction) for r in baseline.predictions.collect()
    )
    for split in ("val", "test"):
        expected = [
            [confusion_counts[split, label, prediction] for prediction in (0, 1)]
            for label in (0, 1)
        ]
        assert metrics[split]["confusion_matrix"] == expected
    assert (
        baseline.model.training["settings"]["c"] == 2.0
        and baseline.model.training["converged"]
    )

    masked_text = when(col("split") == "train", col("text")).otherwise("something else")
    retrained = train.train_tfidf(
        splits_df.withColumn("text", masked_text), str(tmp_path / "b"), settings
    )
    weights = [
        dict(run.model.weight_table().drop("idf").collect())
        for run in (baseline, retrained)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=1e-9)


def test_training_on_joined_tables_matches_reference(spark, folder):
    predictions = index_by_key(training.train_on_joined_tables(spark, folder), "doc_id")
    texts = {row.doc_id: row.text for row in brute_force.table(folder, "documents")}
    labels = {
        row.doc_id: row.quality
        for row in brute_force.table(folder, "labels")
        if row.quality in (0, 1) and texts.get(row.doc_id) is not None
    }
    assert {doc_id: row.label for doc_id, row in predictions.items()} == labels
    split_counts = Counter((row.label, row.split) for row in predictions.values())
    assert split_counts == brute_force.expected_split_counts(labels.values())
    examples = [
        (texts[doc_id], row.label)
        for doc_id, row in predictions.items()
        if row.split == "train"
    ]
    reference_model = brute_force.fit_reference_tfidf(examples)
    expected = reference_model([texts[doc_id] for doc_id in predictions])
    np.testing.assert_allclose(
        [row.p_real for row in predictions.values()], expected, atol=0.005
    )


def test_dense_coefficients_minimise_objective(spark, folder):
    coefficients = dict(training.fit_logistic_coefficients(spark, folder).collect())
    assert sorted(coefficients) == list(range(-1, 100))
    examples = load_training_set(folder, partial(brute_force.mean_vectors, folder))
    intercept, *weights = (coefficients[index] for index in range(-1, 100))
    actual_objective = brute_force.objective(*examples, weights, intercept)
    assert actual_objective == pytest.approx(compute_min_objective(*examples), rel=1e-6)


def test_term_weights_minimise_objective(spark, folder):
    rows_by_term = index_by_key(training.tfidf_term_weights(spark, folder), "term")
    intercept = rows_by_term.pop("(intercept)")
    idf = brute_force.fit_idf([row.text for row in brute_force.corpus(folder, "train")])
    assert intercept.idf is None and rows_by_term.keys() == idf.keys()
    np.testing.assert_allclose(
        [rows_by_term[term].idf for term in idf], list(idf.values())
    )
    examples = load_training_set(
        folder, lambda texts: brute_force.tfidf_matrix(texts, idf)
    )
    weights = np.array([rows_by_term[term].weight for term in idf], np.float32)
    actual_objective = brute_force.objective(*examples, weights, intercept.weight)
    assert actual_objective == pytest.approx(compute_min_objective(*examples), rel=1e-4)


def test_sparse_fit_finishes_in_few_iterations(spark, medium):
    train_df = Tables(spark, medium).splits().filter("split = 'train'")
    assert TfidfClassifier.train(train_df).training["iterations"] < 40


@pytest.mark.parametrize(
    ("tables", "last_attempt"), [("small", 2), ("medium", 2), ("awkward", 1)]
)
def test_resumed_fit_logs_every_iteration(spark, request, tables, last_attempt):
    """On the `awkward` fixture the fit converges by iteration 3, so the second attempt logs nothing."""
    folder = request.getfixturevalue(tables)
    log = sorted(training.resume_fit_from_checkpoint(spark, folder).collect())
    assert len(log) >= 4 and log[-1].attempt == last_attempt
    assert [row[:2] for row in log] == [
        (i, 1 if i <= 3 else 2) for i in range(len(log))
    ]
    features, labels = load_training_set(
        folder, partial(compute_cls_embeddings, folder)
    )
    assert log[0].objective == pytest.approx(4 * len(labels) * math.log(2))
    for row in log:
        expected_objective = brute_force.objective(
            features, labels, row.weights[:-1], row.weights[-1]
        )
        assert row.objective == pytest.approx(expected_objective, rel=1e-5)
    assert log[-1].objective == pytest.approx(
        compute_min_objective(features, labels), rel=1e-5
    )


def test_truncated_checkpoint_is_ignored(spark, small, tmp_path):
    tables = Tables(spark, small)
    checkpoints = FitLog(spark, str(tmp_path))
    fit = partial(
        train.fit_head_with_checkpoints, tables.splits(), tables.registry().encoder()
    )
    fit(checkpoints, stop_after=3)
    before = sorted(checkpoints.read().collect())
    last_checkpoint = tmp_path / "iteration-000003.json"
    last_checkpoint.write_text(last_checkpoint.read_text()[:60])
    fit(checkpoints, stop_after=3)
    after = sorted(checkpoints.read().collect())
    assert after[:3] == before[:3]
    assert (after[3].attempt, after[3].weights) == (2, pytest.approx(before[3].weights))
