"""Test multi-model experiments against exact reference solutions."""

import math
from collections import Counter

import numpy as np
import pytest

from newsift.errors import TrainingDataError
from newsift.jobs import experiments as jobs
from newsift.operators import logistic, terms
from newsift.plans import experiments
from newsift.plans.tables import Tables
from newsift.session import create_small_dataframe
from tests import brute_force
from tests.helpers import index_by_key


def expected_accuracy(model, rows):
    accuracy = brute_force.accuracy(model([row.text for row in rows]) > 0.5, rows)
    return pytest.approx(accuracy, abs=1.01 / len(rows))


@pytest.fixture
def foxes_and_whales(spark):
    texts = ["red fox", "blue whale"]
    splits = ["train"] * 40 + ["val"] * 4 + ["test"] * 2
    rows = [(i, split, i % 2, texts[i % 2]) for i, split in enumerate(splits)]
    return create_small_dataframe(
        spark, rows, "id int, split string, label int, text string"
    )


@pytest.fixture
def no_terms_by_row(monkeypatch):
    monkeypatch.setattr(
        terms, "word_ngrams", lambda *_: pytest.fail("terms are built row by row")
    )


@pytest.fixture
def fits_at_once(monkeypatch):
    """Record the number of concurrent sparse fits as each one starts, with a zero cache budget."""
    active_fits = []
    concurrency_counts = []
    original_fit = logistic.LogisticRegression.fit

    def tracked_fit(estimator, examples):
        active_fits.append(estimator)
        concurrency_counts.append(len(active_fits))
        model = original_fit(estimator, examples)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(logistic, "cache_bytes", lambda spark: 0, raising=False)
    monkeypatch.setattr(logistic.LogisticRegression, "fit", tracked_fit)
    return concurrency_counts


def test_tuning_selects_best_c_on_val_and_reports_its_test_accuracy(spark, small):
    rows = sorted(experiments.tune_regularization(spark, small).collect())
    train = brute_force.to_text_label_pairs(brute_force.corpus(small, "train"))
    val, test = (
        brute_force.corpus(small, split, labelled=True) for split in ("val", "test")
    )
    best = max(rows, key=lambda row: (row.val_accuracy, -row.c))
    assert [row.c for row in rows] == [0.25, 1, 4, 16]
    for row in rows:
        model = brute_force.fit_reference_tfidf(train, row.c)
        test_accuracy = expected_accuracy(model, test) if row is best else None
        assert row[1:] == (
            len(val),
            len(test),
            expected_accuracy(model, val),
            row is best,
            test_accuracy,
        )


def test_tuning_raises_without_validation_split(spark, small, tmp_path):
    without_val_df = Tables(spark, small).splits().filter("split <> 'val'")
    with pytest.raises(TrainingDataError, match="val and test"):
        jobs.tune_regularization(without_val_df, [1.0], str(tmp_path))


def test_tuning_batches_term_counts_and_runs_large_fits_sequentially(
    foxes_and_whales, no_terms_by_row, fits_at_once, tmp_path
):
    candidates = jobs.tune_regularization(foxes_and_whales, [1.0, 4.0], str(tmp_path))
    assert candidates == [(1.0, 4, 2, 1.0, True, 1.0), (4.0, 4, 2, 1.0, False, None)]
    assert fits_at_once == [1, 1]


def test_learning_curve_matches_its_stored_samples(spark, small, tmp_path):
    splits_df = Tables(spark, small).splits()
    points = jobs.learning_curve(
        splits_df, ["doc_id"], experiments.TRAIN_PERCENTS, str(tmp_path)
    )
    stored_samples = spark.read.parquet(str(tmp_path / "samples")).collect()
    train, val = (
        brute_force.corpus(small, split, labelled=True) for split in ("train", "val")
    )
    previous_ids = set()
    for point in points:
        ids = {row.doc_id for row in stored_samples if row.train_pct == point.train_pct}
        assert previous_ids < ids
        assert (
            point.train_rows
            == len(ids)
            == math.ceil(len(train) * point.train_pct / 100)
        )
        sample = brute_force.to_text_label_pairs(
            row for row in train if row.doc_id in ids
        )
        assert point.term_count == len(
            brute_force.fit_idf([text for text, _ in sample])
        )
        assert point.val_accuracy == expected_accuracy(
            brute_force.fit_reference_tfidf(sample), val
        )
        previous_ids = ids
    assert sorted(experiments.learning_curve(spark, small).collect()) == points


def test_learning_curve_batches_term_counts_and_runs_large_fits_sequentially(
    foxes_and_whales, no_terms_by_row, fits_at_once, tmp_path
):
    points = jobs.learning_curve(foxes_and_whales, ["id"], [75, 100], str(tmp_path))
    assert points == [(75, 30, 6, 4, 1.0), (100, 40, 6, 4, 1.0)]
    assert fits_at_once == [1, 1]


def test_accuracy_is_null_for_empty_vocabulary_or_single_class_samples(spark, tmp_path):
    rows = [(i, "train" if i else "val", 1, "red fox") for i in range(5)]
    splits_df = create_small_dataframe(
        spark, rows, "id int, split string, label int, text string"
    )
    points = jobs.learning_curve(splits_df, ["id"], [25, 100], str(tmp_path))
    assert points == [(25, 1, 0, 1, None), (100, 4, 3, 1, None)]


def test_subject_ablation_fits_one_model_per_text_variant(spark, folder):
    rows = index_by_key(
        experiments.subject_ablation(spark, folder), "label", "article_id"
    )
    counts = Counter((row.label, row.split) for row in rows.values())
    assert counts == brute_force.expected_split_counts(
        key[0] for key in brute_force.load_article_texts(folder)
    )
    test_keys = [key for key, row in rows.items() if row.split == "test"]
    for name, fields in experiments.TEXT_VARIANTS.items():
        texts = brute_force.load_article_texts(folder, fields)
        train = [
            (texts[key], row.label) for key, row in rows.items() if row.split == "train"
        ]
        expected = brute_force.fit_reference_tfidf(train)(
            [texts[key] for key in test_keys]
        )
        assert [
            key for key, row in rows.items() if row[f"p_{name}"] is not None
        ] == test_keys
        np.testing.assert_allclose(
            [rows[key][f"p_{name}"] for key in test_keys], expected, atol=0.005
        )


def test_transfer_to_claims(spark, folder):
    rows = index_by_key(experiments.transfer_to_claims(spark, folder), "collection")
    model = brute_force.fit_reference_tfidf(
        brute_force.to_text_label_pairs(brute_force.corpus(folder, "train"))
    )
    collections = {
        "test": brute_force.to_text_label_pairs(
            brute_force.corpus(folder, "test", labelled=True)
        ),
        "claims": brute_force.load_valid_claims(folder).values(),
    }
    for name, examples in collections.items():
        texts, labels = zip(*examples)
        predicted_real = model(texts) > 0.5
        expected_rates = (np.mean(predicted_real == labels), np.mean(predicted_real))
        assert rows[name][1:3] == (len(labels), sum(labels))
        assert rows[name][3:] == pytest.approx(expected_rates, abs=1.01 / len(labels))
