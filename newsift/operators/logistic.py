"""Logistic regression that minimises ``0.5 * |w|^2 + c * (summed log loss)``.

The intercept is not penalised and the features are not rescaled. Sparse features go to MLlib's
L-BFGS. Dense features are few, so Newton's method is affordable, and it needs about eight passes
over the data where L-BFGS needs about a hundred.
"""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, lit, struct
from pyspark.sql.types import StructType

from newsift.errors import TrainingDataError
from newsift.functions.labels import FAKE, REAL
from newsift.kernels.log_loss import partition_sums
from newsift.session import MAX_CONCURRENT_JOBS, cache_bytes, cached
from newsift.settings import FitSettings
from newsift.sources import files
from newsift.sources.parquet import read_table

log = logging.getLogger(__name__)

# A fit ends when its gradient (L-BFGS) or its remaining gain (Newton) is this small a part of
# the objective.
LBFGS_TOLERANCE = 1e-4
NEWTON_TOLERANCE = 1e-9
MIN_NEWTON_STEP = 2**-30
# A Hessian of this width takes 32 MB in each task.
MAX_DENSE_FEATURES = 2048
# Every iteration is a job, so a task must hold enough rows to be worth launching.
MIN_ROWS_PER_TASK = 5_000
ANCHOR_WEIGHT = 1e-20
# About the mean of p * (1 - p) at the minimum. It affects the speed of a fit, not its result.
TYPICAL_CURVATURE = 1 / 30
# The part of the cache that sparse fits may fill side by side. Tasks can claim the rest.
CACHE_FRACTION = 0.5

_large_fit_lock = threading.Lock()


@dataclass(frozen=True)
class LogisticFit:
    """The state of a fit after some number of iterations."""

    weights: np.ndarray
    intercept: float
    iterations: int
    objective: float
    converged: bool

    @property
    def coefficients(self) -> np.ndarray:
        """The weights and then the intercept."""
        return np.append(self.weights, self.intercept)

    def summary(self) -> dict[str, object]:
        """How the fit went, for logs and model metadata."""
        return {
            name: getattr(self, name)
            for name in ("iterations", "objective", "converged")
        }


def count_examples(examples: DataFrame) -> int:
    """The number of rows labelled 0 or 1. Fails unless both classes occur."""
    per_class = examples.agg(
        *(count_if(col("label") == c) for c in (FAKE, REAL))
    ).first()
    if not all(per_class):
        raise TrainingDataError(
            f"training needs both classes, but has {tuple(per_class)} rows"
        )
    return sum(per_class)


def _coalesce_by_row_count(examples: DataFrame, count: int) -> DataFrame:
    return examples.coalesce(max(1, count // MIN_ROWS_PER_TASK))


def _report_fit(fit: LogisticFit) -> LogisticFit:
    log.log(
        logging.INFO if fit.converged else logging.WARNING,
        "logistic fit: %s",
        fit.summary(),
    )
    return fit


def _sum_slots(partials: DataFrame, size: int) -> np.ndarray:
    """Add up rows of ``slot, value`` by a shuffle, and fetch the ``size`` totals."""
    totals = partials.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[totals["slot"].to_numpy()] = totals["value"].to_numpy()
    return vector


class SparseProblem:
    """Rows of ``label, term_ids, weights``, stored once in a fresh folder for several fits."""

    def __init__(self, examples: DataFrame, size: int, folder: str) -> None:
        # This is how MLlib stores a sparse vector, so the table reads back as vectors.
        vector = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(size).alias("size"),
            col("term_ids").alias("indices"),
            col("weights").alias("values"),
        )
        path = f"{folder}/examples"
        stored = examples.select(col("label").cast("int"), vector.alias("features"))
        stored.write.option("parquet.enable.dictionary", False).parquet(path)
        schema = StructType().add("label", "integer").add("features", VectorUDT())
        self._examples = read_table(examples.sparkSession, path, schema)
        self._size = size
        self._count = count_examples(self._examples)
        self._bytes = files.get_size_bytes(examples.sparkSession, path)

    def fit(self, settings: FitSettings) -> LogisticFit:
        """Fit by L-BFGS.

        MLlib caches its own copy of the examples for every fit. Large fits therefore take turns:
        side by side they would push each other to disk, and read from there in every iteration.
        """
        room = (
            CACHE_FRACTION
            * cache_bytes(self._examples.sparkSession)
            / MAX_CONCURRENT_JOBS
        )
        with _large_fit_lock if self._bytes > room else nullcontext():
            return self._minimise(settings)

    def _minimise(self, settings: FitSettings) -> LogisticFit:
        examples = self._examples.withColumn("weight", lit(1.0)).union(
            self._anchor(settings.c)
        )
        cores = examples.sparkSession.sparkContext.defaultParallelism
        model = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1 / (settings.c * self._count),
            standardization=False,
            maxIter=settings.max_iterations,
            tol=LBFGS_TOLERANCE,
            aggregationDepth=max(2, math.ceil(math.log(cores, 8))),
        ).fit(_coalesce_by_row_count(examples, self._count))
        history = model.summary.objectiveHistory
        fit = LogisticFit(
            weights=model.coefficients.toArray(),
            intercept=model.intercept,
            iterations=len(history) - 1,
            objective=history[-1] * settings.c * self._count,
            converged=len(history) - 1 < settings.max_iterations,
        )
        return _report_fit(fit)

    def _anchor(self, c: float) -> DataFrame:
        """One row that widens the spread of every feature, and weighs nothing in the loss.

        MLlib always optimises over features divided by their standard deviation. That suits the
        curvature of the loss but ignores that of the penalty, which dominates for rare terms, and
        hundreds of iterations then do not converge. This row's huge values and tiny weight add
        the penalty's part to every variance. The minimum stays, and takes about twenty passes.
        """
        value = math.sqrt(1 / (c * TYPICAL_CURVATURE * ANCHOR_WEIGHT))
        return self._examples.sparkSession.range(1, numPartitions=1).select(
            lit(REAL).alias("label"),
            array_to_vector(array_repeat(col("id") + value, self._size)).alias(
                "features"
            ),
            lit(ANCHOR_WEIGHT).alias("weight"),
        )


def _compute_derivatives(
    examples: DataFrame, point: np.ndarray, c: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """The objective, its gradient and its Hessian at a point, from one pass over the examples."""
    size = len(point)
    upper = np.triu_indices(size)
    partials = examples.mapInArrow(
        partial(partition_sums, point=point), "slot int, value double"
    )
    sums = c * _sum_slots(partials, 1 + size + len(upper[0]))
    hessian = np.zeros((size, size))
    hessian[upper] = hessian.T[upper] = sums[1 + size :]
    penalised = np.append(np.ones(size - 1), 0.0)
    objective = float(sums[0] + 0.5 * point[:-1] @ point[:-1])
    if not math.isfinite(objective):
        raise TrainingDataError("the feature vectors hold values that are not finite")
    return (
        objective,
        sums[1 : 1 + size] + penalised * point,
        hessian + np.diag(penalised),
    )


def fit_dense(
    examples: DataFrame,
    settings: FitSettings = FitSettings(),
    start: LogisticFit | None = None,
    on_iteration: Callable[[LogisticFit], None] = lambda fit: None,
) -> LogisticFit:
    """Fit rows of ``label`` (0 or 1) and ``vector`` by Newton's method with step halving.

    The method keeps no state but the coefficients, so a fit that continues from ``start`` takes
    the same steps as one that was never stopped. ``on_iteration`` sees every new state,
    beginning with iteration 0 at zero weights.
    """
    with cached(examples.select("label", "vector")) as examples:
        count = count_examples(examples)
        size = examples.select(F.size("vector")).first()[0]
        if size > MAX_DENSE_FEATURES:
            raise TrainingDataError(
                f"over {MAX_DENSE_FEATURES} features: use the sparse fit"
            )
        evaluate = partial(
            _compute_derivatives, _coalesce_by_row_count(examples, count), c=settings.c
        )
        point = start.coefficients if start else np.zeros(size + 1)
        iteration = start.iterations if start else 0
        objective, gradient, hessian = evaluate(point)
        while True:
            step = np.linalg.solve(hessian, -gradient)
            converged = bool(-gradient @ step <= NEWTON_TOLERANCE * objective)
            fit = LogisticFit(
                point[:-1], float(point[-1]), iteration, objective, converged
            )
            if start is None or iteration > start.iterations:
                on_iteration(fit)
            if converged or iteration >= settings.max_iterations:
                return _report_fit(fit)
            length = 1.0
            while (trial := evaluate(point + length * step))[0] >= objective:
                length /= 2
                if length < MIN_NEWTON_STEP:
                    return _report_fit(fit)
            point, iteration = point + length * step, iteration + 1
            objective, gradient, hessian = trial
