"""Column expressions that convert raw model outputs to predictions and probabilities.

Every model outputs a single *margin* per text: the log odds of REAL.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, expr, get, lit, size, when, zip_with

from newsift.functions.labels import label_name


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Relies on Spark ordering NaN above all other numbers."""
    return F.abs(value) <= sys.float_info.max


def logit_margin(logits: Column | str) -> Column:
    """Return ``logits[1] - logits[0]``, or null unless there are exactly two finite logits."""
    margin = get(logits, 1).cast("double") - get(logits, 0).cast("double")
    return when((size(logits) == 2) & is_finite(margin), margin)


def dot(vector: Column | str, weights: Iterable[float]) -> Column:
    """Compute the dot product of an array column and constant weights in double precision."""
    weight_array = expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
    )
    products = zip_with(vector, weight_array, lambda value, weight: value * weight)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def predicted_class(margin: Column) -> Column:
    """Return 1 for a positive margin and 0 otherwise. A zero margin predicts FAKE."""
    return (margin > 0).cast("int")


def probability_real(margin: Column) -> Column:
    """Return the probability of class 1 (REAL) as the sigmoid of the margin."""
    return 1 / (1 + exp(-margin))


def confidence(margin: Column) -> Column:
    """Return the probability of the predicted class, between 0.5 and 1."""
    return probability_real(F.abs(margin))


def answer_columns(margin: Column) -> dict[str, Column]:
    """Build ``prediction``, ``label_name`` and ``score`` columns, all null for a null margin."""
    return {
        "prediction": predicted_class(margin),
        "label_name": label_name(predicted_class(margin)),
        "score": confidence(margin),
    }
