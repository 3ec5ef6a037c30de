"""Tests for streaming jobs and their tables under replays, failures and varying batch boundaries."""

import math
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from newsift.errors import InputError, ModelNotFoundError
from newsift.jobs.predict import REQUEST_SCHEMA, RequestRouter
from newsift.models import BERT, TFIDF
from newsift.plans import streams
from newsift.plans.tables import Tables
from newsift.session import create_small_dataframe
from newsift.sources import incremental
from newsift.sources.incremental import AppendTable, KeyedTable, summed_by
from newsift.streaming.corpus import (
    AssignSplits,
    IngestUploads,
    LatestLabels,
    TermFrequencies,
)
from newsift.streaming.job import read_parquet_stream
from newsift.streaming.monitoring import RunningMetrics
from newsift.streaming.replay import replay_table, replay_uploads
from newsift.streaming.requests import ScoreRequests, DailyFakeShare
from tests import brute_force
from tests.helpers import index_by_key

COUNTS_SCHEMA = "key string, total bigint"


def expected_outcome(text, raw_label):
    label = brute_force.label_of(raw_label)
    return label if label == "invalid" or text is not None else None


def test_upload_audit_log(spark, folder):
    expected = []
    for upload in brute_force.table(folder, "upload_files"):
        parsed = brute_force.parse_upload_records(upload.content)
        records, overlong_count = parsed or ([], 0)
        outcomes = Counter(expected_outcome(*record) for record in records)
        counts = (
            overlong_count + outcomes["invalid"],
            outcomes[None],
            outcomes[0],
            outcomes[1],
        )
        expected.append((upload.file_id, parsed is not None, *counts))
    assert sorted(streams.stream_ingest_uploads(spark, folder).collect()) == sorted(
        expected
    )


def test_audit_log_matches_stored_corpus_and_quarantine(spark, awkward, tmp_path):
    job = IngestUploads(spark, str(tmp_path))
    audit_rows = replay_uploads(Tables(spark, awkward).uploads(), job).collect()
    corpus_counts = Counter(
        (row.file_name, row.label) for row in job.corpus.read().collect()
    )
    quarantine_counts = Counter(
        row.file_name for row in job.quarantine.read().collect()
    )
    for row in audit_rows:
        assert corpus_counts[row.file_name, 0] == row.fake_count
        assert corpus_counts[row.file_name, 1] == row.real_count
        assert quarantine_counts[row.file_name] == (
            row.rejected_count if row.accepted else 1
        )


def test_zero_byte_file_is_processed_once_across_failures_and_restarts(spark, tmp_path):
    class FailsBeforeAuditWrite(IngestUploads):
        def apply_all(self, loads, batch_id):
            self.quarantine.apply(loads[self.quarantine], batch_id)
            raise OSError("lost between two tables")

    def ingest_file(job_class, file_name, content):
        (tmp_path / "inbox" / file_name).write_text(content)
        job = job_class(spark, str(tmp_path / "job"))
        job.catch_up(job.watch(str(tmp_path / "inbox")))
        return job

    (tmp_path / "inbox").mkdir()
    with pytest.raises(StreamingQueryException, match="lost between"):
        ingest_file(FailsBeforeAuditWrite, "a.csv", "")
    ingest_file(IngestUploads, "b.csv", "")
    job = ingest_file(IngestUploads, "c.csv", "text,label\nx,1\n")
    audit_rows = sorted(job.result().select("file_name", "accepted").collect())
    assert audit_rows == [("a.csv", False), ("b.csv", False), ("c.csv", True)]
    assert sorted(row.file_name for row in job.quarantine.read().collect()) == [
        "a.csv",
        "b.csv",
    ]


def test_requests_with_null_id_or_initially_missing_model_are_not_dropped(
    spark, small, tmp_path
):
    rows = [(2**62 + n, "bert", "a") for n in (0, 1, 2, 3, 4, 4)] + [
        (None, None, "b")
    ] * 2
    create_small_dataframe(spark, rows, REQUEST_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "inbox")
    )

    def run_job(model_name):
        store = (
            Tables(spark, small)
            .registry()
            .export(str(tmp_path / "models"), (model_name,))
        )
        job = ScoreRequests(spark, str(tmp_path / "job"), RequestRouter(store))
        job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "inbox"), REQUEST_SCHEMA),
            partitions=2,
        )
        return Counter(job.result().select("request_id", "status").collect())

    with pytest.raises(ModelNotFoundError, match="bert"):
        run_job(TFIDF)
    assert run_job(BERT) == {(None, "no_id"): 2} | {
        (2**62 + n, "scored"): 1 for n in range(5)
    }


def test_assigned_splits_approximate_default_ratios(spark, folder):
    rows = index_by_key(streams.stream_assign_splits(spark, folder), "row_id")
    claims = brute_force.load_valid_claims(folder)
    assert {key: row.label for key, row in rows.items()} == {
        k: c[1] for k, c in claims.items()
    }
    for label in (0, 1):
        splits = [row.split for row in rows.values() if row.label == label]
        for split, ratio in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
            assert abs(splits.count(split) / len(splits) - ratio) <= 2 / math.sqrt(
                len(splits)
            )


def test_split_assignment_does_not_depend_on_other_rows_or_batches(
    spark, awkward, tmp_path
):
    def assign_splits(df, num_batches):
        job = AssignSplits(
            spark, f"{tmp_path}/{num_batches}", ["row_id"], "claim_text", "verdict"
        )
        return set(replay_table(df, job, num_batches).collect())

    claims_df = Tables(spark, awkward).scan("labelled_claims")
    assert (
        set()
        < assign_splits(claims_df.filter("claim_id = 1"), 1)
        < assign_splits(claims_df, 2)
    )


def test_invalid_ratings_are_quarantined_once(spark, awkward, tmp_path):
    job = LatestLabels(spark, str(tmp_path), "claim_text", "verdict")
    replay_table(Tables(spark, awkward).scan("labelled_claims"), job, deliveries=2)
    valid_claims = brute_force.load_valid_claims(awkward)
    ratings = brute_force.table(awkward, "labelled_claims")
    invalid_ids = [
        r.row_id for r in ratings if r.claim_id is None or r.row_id not in valid_claims
    ]
    assert sorted(row.row_id for row in job.quarantine.read().collect()) == invalid_ids


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_predict,
        streams.stream_ingest_uploads,
        streams.stream_assign_splits,
    ],
)
def test_empty_stream_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_batch_retried_after_write_is_not_counted_twice(spark, tmp_path):
    class FailsAfterWrite(TermFrequencies):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise OSError("lost before the checkpoint was written")

    df = create_small_dataframe(
        spark, [("train", "red red"), ("train", "red")], "split string, text string"
    )
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    df.write.parquet(input_dir)
    with pytest.raises(StreamingQueryException):
        FailsAfterWrite(spark, job_dir).catch_up(
            read_parquet_stream(spark, input_dir, df.schema)
        )
    job = TermFrequencies(spark, job_dir)
    job.catch_up(read_parquet_stream(spark, input_dir, df.schema))
    assert job.result().collect() == [("red", 2, 3, 1.0)]


@pytest.mark.parametrize("job_class", [RunningMetrics, DailyFakeShare, ScoreRequests])
def test_state_recovers_from_failure_after_write(spark, awkward, tmp_path, job_class):
    class FailsAfterWrite(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise OSError("lost before the checkpoint was written")

    tables = Tables(spark, awkward)
    store = tables.registry().export(str(tmp_path / "models"))
    table_name, job_args = {
        RunningMetrics: ("eval_logits", []),
        DailyFakeShare: ("score_requests", [store.load(TFIDF)]),
        ScoreRequests: (
            "score_requests",
            [RequestRouter(store, offered={"tfidf": TFIDF})],
        ),
    }[job_class]
    df = tables.scan(table_name)
    input_dir = str(tmp_path / "inbox")

    def run_job(job_factory, job_name):
        job = job_factory(spark, str(tmp_path / job_name), *job_args)
        job.catch_up(read_parquet_stream(spark, input_dir, df.schema), partitions=2)
        return Counter(job.result().collect())

    df.write.parquet(f"{input_dir}/first")
    with pytest.raises(StreamingQueryException, match="lost before"):
        run_job(FailsAfterWrite, "disturbed")
    df.write.parquet(f"{input_dir}/second")
    assert run_job(job_class, "disturbed") == run_job(job_class, "undisturbed")


@pytest.mark.parametrize("small_bytes", [0, incremental.SMALL_TABLE_BYTES])
def test_loads_are_idempotent_and_compacted(spark, tmp_path, monkeypatch, small_bytes):
    monkeypatch.setattr(incremental, "SMALL_TABLE_BYTES", small_bytes)
    table = KeyedTable(spark, str(tmp_path), summed_by(["key"]))
    expected = Counter()
    for load_id in range(6):
        rows = [(None, 1), ("hot", 1), ("hot", 1), (f"key{load_id}", load_id + 1)]
        table.apply(create_small_dataframe(spark, rows, COUNTS_SCHEMA), load_id)
        table.apply(create_small_dataframe(spark, rows, COUNTS_SCHEMA), load_id // 2)
        for key, total in rows:
            expected[key] += total
        assert Counter(table.read().collect()) == Counter(expected.items())
    assert f"{tmp_path}/load=0" in table.superseded()
    active_files = table.read().inputFiles()
    assert not any(
        f"{stale_dir}/" in path
        for stale_dir in table.superseded()
        for path in active_files
    )


def test_small_loads_are_compacted_without_rewriting_large_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), summed_by(["key"]))
    table.apply(
        spark.range(60_000).selectExpr("md5(string(id)) AS key", "id AS total"), 0
    )
    for load_id in range(1, 13):
        table.apply(
            create_small_dataframe(spark, [("tiny", 1)], COUNTS_SCHEMA), load_id
        )
    partitions = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert partitions == {"load=0", "load=12"} and len(table.superseded()) == 11
    assert table.read().filter("key = 'tiny'").collect() == [("tiny", 12)]


@pytest.mark.parametrize("merging", [False, True])
def test_uncommitted_load_is_not_visible_until_retried(spark, tmp_path, merging):
    table_args = (spark, str(tmp_path))
    table = (
        KeyedTable(*table_args, summed_by(["key"]))
        if merging
        else AppendTable(*table_args)
    )
    table.apply(create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA), 1)
    table.apply(create_small_dataframe(spark, [("b", 2)], COUNTS_SCHEMA), 2)
    max((tmp_path / "_commits").iterdir()).write_text('{"load": 2, "sch')
    assert table.read().collect() == [("a", 1)]
    table.apply(create_small_dataframe(spark, [("b", 2)], COUNTS_SCHEMA), 2)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    with pytest.raises(InputError, match="cannot follow"):
        table.apply(create_small_dataframe(spark, [("c", 3)], COUNTS_SCHEMA), 0)
