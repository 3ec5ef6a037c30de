"""End-to-end baseline pipeline: prepare the data, then train and evaluate the three classifiers.

The pipeline stops at the first failed stage. A rerun in the same folder skips each stage whose
manifest shows that it completed with the same inputs and settings.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from newsift.errors import NewsiftError
from newsift.jobs import train
from newsift.jobs.evaluate import SUMMARY_FILE, evaluate
from newsift.jobs.prepare import prepare
from newsift.models import BERT, GLOVE, MODEL_NAMES, TFIDF, ModelStore
from newsift.models.sequence import read_encoder
from newsift.operators.sampling import SPLITS
from newsift.settings import Settings
from newsift.sources import files
from newsift.sources.corpora import CorpusSource
from newsift.sources.split_store import has_splits, read_splits
from newsift.sources.vector_file import read_word_vectors

log = logging.getLogger(__name__)

PREPARE, EVALUATE = "prepare", "evaluate"


class StageReport(NamedTuple):
    """Result of a stage, with status ``done``, ``reused``, ``failed`` or ``not_run``."""

    stage: str
    status: str
    row_count: int | None = None
    val_accuracy: float | None = None


class StageFailedError(NewsiftError):
    """A stage failed. ``reports`` covers all stages, and the original exception is chained."""

    def __init__(
        self, stage: str, cause: Exception, reports: list[StageReport]
    ) -> None:
        super().__init__(f"stage {stage!r} failed: {cause}")
        self.reports = reports


@dataclass(frozen=True)
class BaselineRun:
    """Pipeline run that writes ``data``, ``models``, ``reports`` and ``stages`` to ``folder``."""

    spark: SparkSession
    source: CorpusSource
    folder: str
    word_vectors_path: str | None = None
    encoder_folder: str | None = None
    settings: Settings = Settings()
    model_names: tuple[str, ...] = MODEL_NAMES

    @property
    def data_folder(self) -> str:
        return f"{self.folder}/data"

    @property
    def models_folder(self) -> str:
        return f"{self.folder}/models"

    @property
    def reports_folder(self) -> str:
        return f"{self.folder}/reports"

    def run(self) -> list[StageReport]:
        """Run or reuse each stage in order. Raises ``StageFailedError`` on the first failure."""
        stages = [PREPARE, *self.model_names, EVALUATE]
        reports: list[StageReport] = []
        for index, stage in enumerate(stages):
            try:
                reports.append(self._run_stage(stage))
            except Exception as error:
                reports.append(StageReport(stage, "failed"))
                reports.extend(
                    StageReport(pending, "not_run") for pending in stages[index + 1 :]
                )
                raise StageFailedError(stage, error, reports) from error
            log.info("%s", reports[-1])
        return reports

    def _run_stage(self, stage: str) -> StageReport:
        inputs = json.loads(json.dumps(self._inputs(stage)))
        manifest = self._record(stage)
        if manifest.get("inputs") == inputs and self._has_output(stage):
            return StageReport(
                stage, "reused", manifest["row_count"], manifest["val_accuracy"]
            )
        files.write_json(self.spark, self._record_file(stage), {})
        row_count, val_accuracy = self._work(stage)()
        manifest = {
            "version": uuid.uuid4().hex,
            "inputs": inputs,
            "row_count": row_count,
            "val_accuracy": val_accuracy,
        }
        files.write_json(self.spark, self._record_file(stage), manifest)
        return StageReport(stage, "done", row_count, val_accuracy)

    def _record_file(self, stage: str) -> str:
        return f"{self.folder}/stages/{stage}.json"

    def _record(self, stage: str) -> dict[str, Any]:
        return files.read_json(self.spark, self._record_file(stage)) or {}

    def _inputs(self, stage: str) -> dict[str, Any]:
        """Return a stage's dependencies: settings, file fingerprints and upstream versions."""
        settings, paths, upstream_stages = {
            PREPARE: ([self.source, self.settings.split], self.source.paths, []),
            TFIDF: ([self.settings.tfidf], [], [PREPARE]),
            GLOVE: ([self.settings.word_vectors], [self.word_vectors_path], [PREPARE]),
            BERT: ([self.settings.encoder], [self.encoder_folder], [PREPARE]),
            EVALUATE: ([self.settings.scoring], [], [PREPARE, *self.model_names]),
        }[stage]
        return {
            "settings": [asdict(section) for section in settings],
            "files": {
                path: files.compute_fingerprint(self.spark, path)
                for path in paths
                if path
            },
            "stages": {name: self._record(name)["version"] for name in upstream_stages},
        }

    def _has_output(self, stage: str) -> bool:
        if stage == PREPARE:
            return has_splits(self.spark, self.data_folder)
        if stage == EVALUATE:
            return (
                files.read_json(self.spark, f"{self.reports_folder}/{SUMMARY_FILE}")
                is not None
            )
        return ModelStore(self.spark, self.models_folder).has(stage)

    def _work(self, stage: str) -> Callable[[], tuple[int, float | None]]:
        return {
            PREPARE: self._prepare,
            TFIDF: self._train_tfidf,
            GLOVE: self._train_word_vectors,
            BERT: self._train_encoder_head,
            EVALUATE: self._evaluate,
        }[stage]

    def _splits(self) -> DataFrame:
        return read_splits(self.spark, self.data_folder, spread=True)

    def _split_size(self, split: str) -> int:
        return files.read_json(self.spark, f"{self.data_folder}/report.json")[split]

    def _trained(self, result: train.TrainingResult) -> tuple[int, float | None]:
        return self._split_size("train"), result.metrics.get("val", {}).get("accuracy")

    def _prepare(self) -> tuple[int, None]:
        counts = prepare(
            self.spark, self.source, self.data_folder, self.settings.split
        ).counts
        return sum(counts[split] for split in SPLITS), None

    def _train_tfidf(self) -> tuple[int, float | None]:
        settings = self.settings.tfidf
        return self._trained(
            train.train_tfidf(self._splits(), self.models_folder, settings)
        )

    def _train_word_vectors(self) -> tuple[int, float | None]:
        vectors = read_word_vectors(self.spark, self.word_vectors_path)
        settings = self.settings.word_vectors
        return self._trained(
            train.train_word_vectors(
                self._splits(), vectors, self.models_folder, settings
            )
        )

    def _train_encoder_head(self) -> tuple[int, float | None]:
        encoder = read_encoder(self.spark, self.encoder_folder)
        settings = self.settings.encoder
        return self._trained(
            train.train_encoder_head(
                self._splits(), encoder, self.models_folder, settings
            )
        )

    def _evaluate(self) -> tuple[int, None]:
        uses_vectors = GLOVE in self.model_names
        vectors = (
            read_word_vectors(self.spark, self.word_vectors_path)
            if uses_vectors
            else None
        )
        store = ModelStore(self.spark, self.models_folder, vectors)
        scoring = self.settings.scoring
        evaluate(self._splits(), store, self.reports_folder, scoring, self.model_names)
        return self._split_size("test"), None
