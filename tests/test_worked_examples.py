"""Compare query results on a small synthetic dataset with hand-computed expected values."""

import math
from datetime import date, datetime

import pytest

from newsift.plans import evaluation, features, run_metrics, scoring, text
from tests import awkward_tables

SCORE_BY_MARGIN = {
    margin: 1 / (1 + math.exp(-margin)) for margin in (0.2, 0.5, 1, 2, 3)
}
ROWS = {
    "saved_terms": [
        ("aa", 3.0, 1.0),
        ("bb", 2.0, -1.0),
        ("cc", 1.0, 0.0),
        ("dd", 1.0, 2.0),
    ],
    "word_vectors": [("aa", [-3.0] + [0.0] * 99)],
    "saved_models": [
        ("tfidf_logreg", 0.0, [], "", 0, b""),
        ("glove_logreg", 0.0, [1.0] * 100, "toy", 100, b""),
    ],
    # "aa bb bb" has TF-IDF values 3 and 4, or 0.6 and 0.8 after L2 normalisation.
    "score_requests": [
        *[(1, None, None, "aa bb bb", None, datetime(2025, 3, 7, 23, 59))] * 2,
        (2, None, None, "dd zz", None, datetime(2025, 3, 8)),
        (3, None, None, "cc", None, datetime(2025, 3, 8, 12)),
        (4, None, None, None, None, datetime(2025, 3, 15)),
    ],
    "corpus_splits": [
        (1, "train", "aa", 0, 7),
        (2, "val", "bb", 1, 7),
        (3, "test", "dd", 0, 7),
        (4, "test", "aa bb bb", 1, 7),
        (5, "test", "aa bb bb", 1, None),
        (6, "test", "dd", 1, 8),
        (7, "test", "dd", 2, 8),
    ],
    "fake_articles": [(1, "aa", "aa bb", "x", None), (2, "aa", "x", "x", None)],
    "real_articles": [(1, None, "x", "x", "bb", None)],
    "eval_logits": [
        (1, "run", "val", 1, [0.0, 2.0]),
        (2, "run", "val", 0, [2.0, 0.0]),
        (3, "run", "val", 0, [0.0, 0.5]),
        (4, "run", "val", 1, [1.0, 1.0]),
        (5, "run", "val", 1, [0.0, 99.0]),
        (6, "run", "val", 1, [0.0, math.nan]),
    ],
}
EXPECTED = {
    scoring.explain_predictions: [
        (1, 1, "bb", -0.8, "FAKE"),
        (1, 2, "aa", 0.6, "REAL"),
        (2, 1, "dd", 2.0, "REAL"),
    ],
    scoring.merge_new_predictions: [
        (1, "glove_logreg", 0, SCORE_BY_MARGIN[3], 1),
        (2, "tfidf_logreg", 1, SCORE_BY_MARGIN[2], 1),
        (3, "tfidf_logreg", 0, 0.5, 1),
        (4, "tfidf_logreg", 0, 0.5, 2),
    ],
    features.vocabulary_coverage: [
        (date(2025, 3, 7), 1, 5, 3, 0.6, 0),
        (date(2025, 3, 8), 2, 4, 2, 0.5, 0),
        (date(2025, 3, 15), 1, 0, 0, None, 1),
    ],
    evaluation.confident_errors: [
        (1, 7, 2, 0, 1, SCORE_BY_MARGIN[1]),
        (2, 7, 3, 1, 0, SCORE_BY_MARGIN[1]),
        (3, 7, 1, 0, 1, SCORE_BY_MARGIN[2]),
        (5, None, 1, 1, 0, SCORE_BY_MARGIN[0.2]),
    ],
    text.class_term_contrast: [
        ("FAKE", 1, "aa", 2, 0, -1.0),
        ("FAKE", 2, "aa aa", 1, 0, -0.5),
        ("FAKE", 3, "aa bb", 1, 0, -0.5),
        ("REAL", 1, "bb", 1, 1, 0.5),
    ],
    run_metrics.confidence_bands: [
        ("run", "val", 50, 1, 0.5, 0.0),
        ("run", "val", 60, 1, SCORE_BY_MARGIN[0.5], 0.0),
        ("run", "val", 80, 2, SCORE_BY_MARGIN[2], 1.0),
        ("run", "val", 90, 1, 1.0, 1.0),
    ],
    # The probabilities are 0.12 and 0.62 for the FAKE rows, and 0.5, 0.88 and 1 for the REAL ones.
    run_metrics.threshold_sweep: [
        ("run", "val", threshold, *metrics)
        for thresholds, metrics in [
            (range(5, 15, 5), (3, 2, 0, 0, 3 / 5, 1, 3 / 4)),
            (range(15, 50, 5), (3, 1, 0, 1, 3 / 4, 1, 6 / 7)),
            (range(50, 65, 5), (2, 1, 1, 1, 2 / 3, 2 / 3, 2 / 3)),
            (range(65, 90, 5), (2, 0, 1, 2, 1, 2 / 3, 4 / 5)),
            (range(90, 100, 5), (1, 0, 2, 2, 1, 1 / 3, 1 / 2)),
        ]
        for threshold in thresholds
    ],
}


@pytest.fixture(scope="module")
def worked(small, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("worked"), like=small, **ROWS)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(spark, worked, query):
    rows = sorted(map(tuple, query(spark, worked).collect()))
    assert rows == [pytest.approx(row) for row in EXPECTED[query]]
