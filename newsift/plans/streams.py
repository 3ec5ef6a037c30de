"""Queries that replay a table through a streaming job, with restarts, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsift.jobs.predict import OFFERED_MODELS, RequestRouter
from newsift.plans import sql_parts as sql
from newsift.plans.tables import Tables, with_file_id
from newsift.sources.scratch import create_scratch_folder
from newsift.streaming.corpus import (
    AssignSplits,
    IngestUploads,
    LatestLabels,
    TermFrequencies,
)
from newsift.streaming.monitoring import RunningMetrics
from newsift.streaming.replay import replay_table, replay_uploads
from newsift.streaming.requests import ScoreRequests, DailyFakeShare


def stream_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming request once with the requested model."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "answer-stream")
    store = tables.registry().export(
        f"{work_dir}/models", tuple(OFFERED_MODELS.values())
    )
    job = ScoreRequests(spark, f"{work_dir}/job", RequestRouter(store))
    return replay_table(tables.scan("score_requests"), job)


def stream_daily_fake_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count FAKE predictions per day and publisher, including late-arriving requests."""
    tables = Tables(spark, folder)
    model = tables.registry().tfidf().for_scoring()
    job = DailyFakeShare(
        spark, create_scratch_folder(spark, "fake-share-stream"), model
    )
    return replay_table(tables.scan("score_requests"), job)


DAILY_FAKE_SHARE_SQL = f"""
    SELECT {sql.utc_day("coalesce(sent_at, received_at)")} AS sent_day, outlet_id,
           count(*) AS request_count, count(*) FILTER (z <= 0) AS fake_count,
           fake_count / request_count AS fake_share
    FROM {sql.score_tfidf(sql.REQUESTS, "request_id")}
    WHERE text IS NOT NULL GROUP BY sent_day, outlet_id"""


def stream_running_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update each run's confusion counts, accuracy and F1 as its outputs arrive."""
    job = RunningMetrics(spark, create_scratch_folder(spark, "metrics-stream"))
    return replay_table(Tables(spark, folder).scan("eval_logits"), job)


RUNNING_METRICS_SQL = f"""
    SELECT * EXCLUDE (seen), seen - tp - fp - fn - tn AS skipped, {sql.ACCURACY} AS accuracy,
           {sql.REAL_F1} AS f1
    FROM (SELECT run_name, split, {sql.confusion_count_aggs()}, count(*) AS seen
          FROM {sql.RUN_MARGINS} GROUP BY ALL)"""


def stream_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest labelled CSV files from a watched folder and return the per-file ingestion log."""
    job = IngestUploads(spark, create_scratch_folder(spark, "upload-stream"))
    return with_file_id(replay_uploads(Tables(spark, folder).uploads(), job))


def stream_upsert_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid label for each claim as corrections arrive."""
    job = LatestLabels(
        spark, create_scratch_folder(spark, "label-stream"), "claim_text", "verdict"
    )
    return replay_table(Tables(spark, folder).scan("labelled_claims"), job)


LATEST_LABELS_SQL = f"""
    SELECT * FROM (SELECT claim_id, row_id, {sql.present("claim_text")} AS text,
                          {sql.label_of("verdict")} AS label, rated_at
                   FROM labelled_claims)
    WHERE claim_id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id
                               ORDER BY rated_at DESC NULLS LAST, row_id DESC) = 1"""


def stream_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Update document frequencies and IDF incrementally, without rescanning earlier documents."""
    job = TermFrequencies(spark, create_scratch_folder(spark, "term-stream"))
    return replay_table(Tables(spark, folder).corpus("split"), job)


TERM_FREQUENCIES_SQL = f"SELECT * FROM {sql.train_frequencies()}"


def stream_assign_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each incoming claim to a split; assignments stay stable as the corpus grows."""
    work_dir = create_scratch_folder(spark, "split-stream")
    job = AssignSplits(spark, work_dir, ["row_id"], "claim_text", "verdict")
    return replay_table(Tables(spark, folder).scan("labelled_claims"), job).drop("text")
