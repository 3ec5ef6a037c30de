"""Test classification reports and curves on confusion matrices with known results."""

import numpy as np
import pytest

from newsift.operators import curves, metrics
from newsift.session import create_small_dataframe
from newsift.sources.metrics_json import write_report
from tests.helpers import index_by_key, read_json

# Each case is a confusion matrix (rows are true labels), accuracy, macro F1 and weighted F1.
KNOWN_REPORTS = [
    (
        [[3504, 18], [18, 3195]],
        0.9946547884187082,
        0.9946435132826554,
        0.9946547884187082,
    ),
    (
        [[3509, 14], [15, 3197]],
        0.9956941351150705,
        0.9956848747652629,
        0.9956941054344621,
    ),
    (
        [[3326, 196], [172, 3041]],
        0.9453600593912398,
        0.9452620420062281,
        0.9453683134868196,
    ),
    (
        [[3326, 197], [168, 3044]],
        0.9458054936896808,
        0.9457103148646042,
        0.9458152815830396,
    ),
    ([[0, 1], [0, 3]], 3 / 4, 3 / 7, 9 / 14),
    ([[0, 0], [0, 3]], 1, 1 / 2, 1),
]


def make_outcome_counts(spark, matrix):
    cells = [(label, pred) for label in (0, 1) for pred in (0, 1)]
    rows = [
        ("test", label, pred - 0.5)
        for label, pred in cells
        for _ in range(matrix[label][pred])
    ]
    invalid_rows = [
        ("test", 2, 1.0),
        ("test", None, 1.0),
        ("test", 1, None),
        ("other", 2, 1.0),
    ]
    scored_df = create_small_dataframe(
        spark, rows + invalid_rows, "split string, label int, margin double"
    )
    return metrics.confusion_counts(scored_df, ["split"])


@pytest.mark.parametrize(
    ("matrix", "accuracy", "macro_f1", "weighted_f1"), KNOWN_REPORTS
)
def test_write_report_matches_known_metrics(
    spark, tmp_path, matrix, accuracy, macro_f1, weighted_f1
):
    write_report(
        make_outcome_counts(spark, matrix), "split", str(tmp_path / "metrics.json")
    )
    (entry,) = read_json(tmp_path / "metrics.json").values()
    report = entry["report"]
    assert entry["confusion_matrix"] == matrix
    assert entry["accuracy"] == report["accuracy"] == pytest.approx(accuracy, abs=1e-12)
    assert report["macro avg"]["f1-score"] == pytest.approx(macro_f1, abs=1e-12)
    assert report["weighted avg"]["f1-score"] == pytest.approx(weighted_f1, abs=1e-12)
    assert [report[name]["support"] for name in ("FAKE", "REAL")] == [
        sum(row) for row in matrix
    ]


def test_class_with_no_predictions_scores_zero(spark):
    report = index_by_key(
        metrics.class_report(make_outcome_counts(spark, [[0, 1], [0, 3]])), "class_name"
    )
    assert report["FAKE"][2:] == (0, 0, 0, 1)
    assert report["REAL"][2:] == pytest.approx((0.75, 1, 6 / 7, 3))


def test_auc_matches_pairwise_definition_with_ties(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    margins = np.where(rng.random(3000) < 0.4, 0.25, rng.normal(labels))
    scored_df = create_small_dataframe(
        spark, zip(labels.tolist(), margins.tolist()), "label int, margin double"
    )
    pair_scores = np.sign(margins[labels == 1, None] - margins[labels == 0]) / 2 + 0.5
    assert curves.roc_auc(scored_df, []).first().auc == pytest.approx(
        pair_scores.mean(), abs=1e-12
    )
