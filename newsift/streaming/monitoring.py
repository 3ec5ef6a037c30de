"""Streaming evaluation metrics over model run outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from newsift.functions import metrics
from newsift.functions.scores import logit_margin
from newsift.operators.metrics import confusion_count_aggs
from newsift.sources.incremental import KeyedTable, latest_by
from newsift.streaming.job import StreamingJob

_RUN_KEYS = ["run_name", "split"]


class RunningMetrics(StreamingJob):
    """Maintains confusion matrix counts per run and split from a stream of labels and logits."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.metrics = KeyedTable(
            spark, f"{folder}/metrics", latest_by(_RUN_KEYS, ["seen"])
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn("margin", logit_margin("logits"))
            .groupBy(*_RUN_KEYS)
            .agg(*confusion_count_aggs(), count("*").alias("seen"))
            .withColumn("skipped", expr(f"seen - {metrics.ROW_COUNT}"))
            .withColumn("accuracy", expr(metrics.ACCURACY))
            .withColumn("f1", expr(metrics.REAL_LINE.f1))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply_all({self.metrics: batch_df}, batch_id)

    def result(self) -> DataFrame:
        """Return ``run_name, split, tp, fp, fn, tn, skipped, accuracy, f1``."""
        return self.metrics.read().drop("seen")
