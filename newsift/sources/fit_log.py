"""Checkpoints and loss history for dense logistic regression, in one small file per iteration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from newsift.operators.logistic import LogisticFit
from newsift.sources import files

LOG_SCHEMA = "iteration int, attempt int, objective double, weights array<double>"


@dataclass(frozen=True)
class FitLog:
    """A checkpoint directory. Truncated files are ignored and later overwritten."""

    spark: SparkSession
    folder: str

    def resume(self) -> tuple[LogisticFit | None, Callable[[LogisticFit], None]]:
        """Return the latest checkpoint, if any, and a checkpoint callback for the new attempt."""
        entries = self._entries()
        attempt = entries[-1]["attempt"] + 1 if entries else 1

        def save_checkpoint(fit: LogisticFit) -> None:
            entry = {
                "iteration": fit.iterations,
                "attempt": attempt,
                "objective": fit.objective,
                "converged": fit.converged,
                "weights": fit.coefficients.tolist(),
            }
            files.write_json(self.spark, self._file(fit.iterations), entry)

        return (self._state(entries[-1]) if entries else None), save_checkpoint

    def read(self) -> DataFrame:
        """Return one row per iteration, starting at 0. ``weights`` ends with the intercept."""
        paths = [self._file(entry["iteration"]) for entry in self._entries()]
        return self.spark.read.schema(LOG_SCHEMA).json(paths, multiLine=True)

    def _file(self, iteration: int) -> str:
        return f"{self.folder}/iteration-{iteration:06d}.json"

    def _entries(self) -> list[dict[str, Any]]:
        return list(
            takewhile(
                bool, (files.read_json(self.spark, self._file(i)) for i in count())
            )
        )

    @staticmethod
    def _state(entry: dict[str, Any]) -> LogisticFit:
        *weights, intercept = entry["weights"]
        return LogisticFit(
            np.array(weights),
            intercept,
            entry["iteration"],
            entry["objective"],
            entry["converged"],
        )
