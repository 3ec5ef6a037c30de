"""Streaming jobs for prediction requests with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from newsift.functions.fields import utc_day
from newsift.functions.labels import FAKE
from newsift.jobs.predict import RequestRouter, union_outcomes
from newsift.models import Classifier
from newsift.session import cached
from newsift.sources.incremental import AppendTable, KeyedTable, summed_by
from newsift.streaming.job import StreamingJob

# Number of salt values per request ID in the first deduplication stage.
NUM_SALT_BUCKETS = 256


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, keeping all rows with a null ID.

    Duplicates can arrive arbitrarily late, so there is no watermark and every ID stays in the
    on-disk state store. A salted first pass prevents skew from a request that is sent in a loop.
    """
    has_id = col("request_id").isNotNull()
    return (
        requests_df.filter(has_id)
        .withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
        .dropDuplicates(["request_id", "_salt"])
        .drop("_salt")
        .dropDuplicates(["request_id"])
        .union(requests_df.filter(~has_id))
    )


class ScoreRequests(StreamingJob):
    """Scores each request once with the requested model and quarantines rejected requests."""

    def __init__(self, spark: SparkSession, folder: str, router: RequestRouter) -> None:
        super().__init__(spark, folder)
        self._router = router
        self.predictions = AppendTable(spark, f"{folder}/predictions")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_requests(self._router.checked(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Write sequentially so that only the first write runs the stateful deduplication.
            self.apply_all({self.quarantine: self._router.refused(batch_df)}, batch_id)
            self.apply_all({self.predictions: self._router.answers(batch_df)}, batch_id)

    def result(self) -> DataFrame:
        """Return one row per request, with its status and, if scored, its prediction."""
        return union_outcomes(self.predictions.read(), self.quarantine.read())


class DailyFakeShare(StreamingJob):
    """Counts texts classified as FAKE per publisher and day sent, including late-arriving data.

    Requests without an ID are not deduplicated, so every delivery is counted.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Classifier) -> None:
        super().__init__(spark, folder)
        self._model = model
        self.days = KeyedTable(
            spark, f"{folder}/days", summed_by(["sent_day", "outlet_id"])
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sent_day = utc_day(coalesce("sent_at", "received_at")).alias("sent_day")
        with_text_df = stream_df.filter(col("text").isNotNull())
        return deduplicate_requests(
            with_text_df.select("request_id", sent_day, "outlet_id", "text")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = self._model.predict(batch_df).select(
            "sent_day",
            "outlet_id",
            lit(1).alias("request_count"),
            (col("prediction") == FAKE).cast("int").alias("fake_count"),
        )
        self.apply_all({self.days: counts_df}, batch_id)

    def result(self) -> DataFrame:
        """Return ``sent_day, outlet_id, request_count, fake_count, fake_share``."""
        fake_share = col("fake_count") / col("request_count")
        return self.days.read().withColumn("fake_share", fake_share)
