"""Streaming jobs that incrementally update a labelled corpus and its statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, count_if, lit, when

from newsift.functions.labels import FAKE, REAL
from newsift.operators.corpus import from_labelled_table, is_complete, is_quarantined
from newsift.operators.sampling import stable_split
from newsift.operators.terms import Analyzer, count_elements, resolve_min_df, with_terms
from newsift.operators.tfidf import smoothed_idf
from newsift.session import cached
from newsift.settings import SplitSettings, TfidfSettings
from newsift.sources.incremental import AppendTable, KeyedTable, latest_by, summed_by
from newsift.sources.scratch import materialize, temporary_folder
from newsift.sources.uploads import (
    UNUSABLE_FILE,
    read_empty_files,
    parse_large_uploads,
    parse_uploads,
)
from newsift.streaming.job import StreamingJob, read_upload_stream

MISSING_VALUE = "missing_value"


class IngestUploads(StreamingJob):
    """Appends valid records from incoming CSV files to a corpus and keeps a per-file audit log."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.corpus = AppendTable(spark, f"{folder}/corpus")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.ledger = AppendTable(spark, f"{folder}/ledger")
        self._empty_files = AppendTable(spark, f"{folder}/empty_files")
        self._inbox: str | None = None

    def watch(self, input_dir: str) -> DataFrame:
        """Return the upload stream for ``input_dir`` and enable scanning it for zero-byte files."""
        self._inbox = input_dir
        return read_upload_stream(self.spark, input_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Parse small files into records and emit a ``path``-only row for each large file."""
        records_df = parse_uploads(stream_df.filter(col("path").isNull()))
        return records_df.unionByName(
            stream_df.select("path").na.drop(), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(
                batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
            ) as batch_df,
            temporary_folder(self.spark, "large-uploads") as scratch_dir,
        ):
            parsed_df = batch_df.filter(col("path").isNull()).drop("path")
            # Safe to collect: a micro-batch is capped in bytes, so it has few large files.
            if large_file_paths := [
                row.path for row in batch_df.select("path").na.drop().collect()
            ]:
                large_records_df = parse_large_uploads(
                    self.spark, large_file_paths, scratch_dir
                )
                parsed_df = parsed_df.union(
                    materialize(large_records_df, "parsed", scratch_dir)
                )
            if self._inbox and (
                empty_files_df := read_empty_files(self.spark, self._inbox)
            ):
                parsed_df = parsed_df.union(
                    parse_uploads(self._first_seen(empty_files_df, batch_id))
                )
            passthrough_columns = ["file_name", "record_no", "problem", "raw_record"]
            self._store_records(
                from_labelled_table(parsed_df, passthrough_columns), batch_id
            )

    def _first_seen(self, empty_files_df: DataFrame, batch_id: int) -> DataFrame:
        """Return empty files unseen by earlier batches, persisted so retries are deterministic."""
        if self._empty_files.has_loads():
            empty_files_df = empty_files_df.join(
                self._empty_files.read(), "file_name", "left_anti"
            )
        self._empty_files.apply(empty_files_df, batch_id)
        return self._empty_files.read_load(batch_id)

    def _store_records(self, records_df: DataFrame, batch_id: int) -> None:
        is_rejected = is_quarantined()
        has_required_fields = is_complete()
        is_record = col("record_no").isNotNull()
        is_valid = ~is_rejected & has_required_fields
        ledger_df = records_df.groupBy("file_name").agg(
            (count_if(col("problem") == UNUSABLE_FILE) == 0).alias("accepted"),
            count_if(is_record & is_rejected).alias("rejected_count"),
            count_if(is_record & ~is_rejected & ~has_required_fields).alias(
                "dropped_count"
            ),
            count_if(is_valid & (col("label") == FAKE)).alias("fake_count"),
            count_if(is_valid & (col("label") == REAL)).alias("real_count"),
        )
        loads = {
            self.corpus: records_df.filter(is_valid).select(
                "file_name", "record_no", "text", "label"
            ),
            self.quarantine: records_df.filter(is_rejected),
            self.ledger: ledger_df,
        }
        self.apply_all(loads, batch_id)

    def result(self) -> DataFrame:
        """Return the audit log: each file's acceptance status and record counts by outcome."""
        return self.ledger.read()


class LatestLabels(StreamingJob):
    """Upserts the latest valid rating for each claim.

    The stream has ``row_id, claim_id, rated_at`` and the given text and label columns. Ratings
    are ordered by event time, so a late-arriving older rating never overwrites a newer one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, text_column: str, label_column: str
    ) -> None:
        super().__init__(spark, folder)
        self._columns = (text_column, label_column)
        merge_strategy = latest_by(["claim_id"], ["rated_at", "row_id"])
        self.claims = KeyedTable(spark, f"{folder}/claims", merge_strategy)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        ratings_df = from_labelled_table(
            stream_df, ["claim_id", "row_id", "rated_at"], *self._columns
        )
        missing_value_error = when(
            col("claim_id").isNull() | ~is_complete(), MISSING_VALUE
        )
        return ratings_df.withColumn(
            "problem", coalesce("problem", missing_value_error)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(~is_quarantined())
        loads = {
            self.claims: valid_df.select(
                "claim_id", "row_id", "text", "label", "rated_at"
            ),
            self.quarantine: batch_df.filter(is_quarantined()),
        }
        self.apply_all(loads, batch_id)

    def result(self) -> DataFrame:
        """``claim_id`` and the winning rating's ``row_id, text, label, rated_at``."""
        return self.claims.read()


class AssignSplits(StreamingJob):
    """Appends each valid labelled row to a split assigned deterministically from its ID."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids: Sequence[str],
        text_column: str,
        label_column: str,
        settings: SplitSettings = SplitSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self._ids = ids
        self._columns = (text_column, label_column)
        self._settings = settings
        self.splits = AppendTable(spark, f"{folder}/splits", partition_by=["split"])
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return from_labelled_table(stream_df, self._ids, *self._columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(~is_quarantined() & is_complete()).select(
            *self._ids, "text", "label"
        )
        loads = {
            self.splits: valid_df.withColumn(
                "split", stable_split(self._ids, self._settings)
            ),
            self.quarantine: batch_df.filter(is_quarantined()),
        }
        self.apply_all(loads, batch_id)

    def result(self) -> DataFrame:
        """Return the ID columns, ``text``, ``label`` and ``split`` of every valid row."""
        return self.splits.read()


class TermFrequencies(StreamingJob):
    """Incrementally updates document (``df``) and collection (``cf``) frequencies of train terms.

    An empty-string sentinel term is added to every document, so the document count is committed
    in the same load as the corresponding term counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: TfidfSettings = TfidfSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self._analyzer = Analyzer(
            ngram_min=settings.ngram_min, ngram_max=settings.ngram_max
        )
        self._min_df = settings.min_df
        self.counts = KeyedTable(spark, f"{folder}/terms", summed_by(["term"]))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("split") == "train").select("text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        terms_df = with_terms(batch_df, self._analyzer).select(
            array_append("terms", "").alias("terms")
        )
        counts_df = count_elements(terms_df, "terms", "term").select(
            "term", lit(1).alias("df"), col("occurrences").alias("cf")
        )
        self.apply_all({self.counts: counts_df}, batch_id)

    def result(self) -> DataFrame:
        """Return ``term, df, cf, idf`` for terms that currently meet the ``min_df`` threshold."""
        counts_df = self.counts.read()
        num_documents = (
            counts_df.filter(col("term") == "").agg(F.sum("df")).first()[0] or 0
        )
        meets_threshold = col("df") >= resolve_min_df(self._min_df, num_documents)
        idf = smoothed_idf(col("df"), num_documents)
        return counts_df.filter((col("term") != "") & meets_threshold).withColumn(
            "idf", idf
        )
