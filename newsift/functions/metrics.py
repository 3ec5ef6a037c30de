"""Classification metrics as Spark SQL expressions over ``tp``, ``fp``, ``fn`` and ``tn`` counts.

REAL is the positive class.
"""

from __future__ import annotations

from typing import NamedTuple

from newsift.functions.labels import CLASS_NAMES, FAKE, REAL

# Maps (true label, predicted label) to its confusion matrix count column.
CONFUSION_CELLS = {
    (REAL, REAL): "tp",
    (FAKE, REAL): "fp",
    (REAL, FAKE): "fn",
    (FAKE, FAKE): "tn",
}

ROW_COUNT = "(tp + fp + fn + tn)"
ACCURACY = f"try_divide(tp + tn, {ROW_COUNT})"


class ReportRow(NamedTuple):
    """SQL expressions for one row of a classification report."""

    precision: str
    recall: str
    f1: str
    support: str


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def _class_report_row(label: int) -> ReportRow:
    true_positives = CONFUSION_CELLS[label, label]
    predicted_positives = f"({true_positives} + {CONFUSION_CELLS[1 - label, label]})"
    support = f"({true_positives} + {CONFUSION_CELLS[label, 1 - label]})"
    return ReportRow(
        precision=_safe_divide(true_positives, predicted_positives),
        recall=_safe_divide(true_positives, support),
        f1=_safe_divide(f"2 * {true_positives}", f"{predicted_positives} + {support}"),
        support=support,
    )


FAKE_LINE = _class_report_row(FAKE)
REAL_LINE = _class_report_row(REAL)


def _average_report_row(fake_weight: str, real_weight: str) -> ReportRow:
    means = [
        _safe_divide(
            f"{fake} * {fake_weight} + {real} * {real_weight}",
            f"{fake_weight} + {real_weight}",
        )
        for fake, real in zip(FAKE_LINE[:3], REAL_LINE[:3])
    ]
    return ReportRow(*means, support=ROW_COUNT)


MACRO_AVG_ROW = _average_report_row("1", "1")
WEIGHTED_AVG_ROW = _average_report_row(FAKE_LINE.support, REAL_LINE.support)

# Classification report rows. Each metric defaults to 0 on division by zero.
REPORT = {
    CLASS_NAMES[FAKE]: FAKE_LINE,
    CLASS_NAMES[REAL]: REAL_LINE,
    "macro avg": MACRO_AVG_ROW,
    "weighted avg": WEIGHTED_AVG_ROW,
}
