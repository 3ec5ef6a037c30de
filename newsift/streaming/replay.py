"""Replay a stored table through a streaming job to process historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, rand

from newsift.session import get_shuffle_partitions
from newsift.sources import files
from newsift.sources.parquet import read_table, write_table
from newsift.sources.scratch import temporary_folder
from newsift.sources.uploads import export_uploads
from newsift.streaming.corpus import IngestUploads
from newsift.streaming.job import StreamingJob, read_parquet_stream

DEFAULT_NUM_DELIVERIES = 3
PARTITION_BYTES = 32 * 1024**2


def _create_empty_result(df: DataFrame, job: StreamingJob) -> DataFrame:
    """Initialize the job's empty tables as batch -1, since an empty stream triggers no batches."""
    job.store(job.transform(df), -1)
    return job.result()


def _write_random_chunks(df: DataFrame, deliveries: int, folder: str) -> list[str]:
    """Write ``df`` as randomly assigned chunks and return the paths of the non-empty ones."""
    chunked_df = df.withColumn("delivery", floor(rand(seed=0) * deliveries))
    write_table(chunked_df, folder, partition_by=["delivery"])
    names = files.children(df.sparkSession, folder)
    return [f"{folder}/{name}" for name in names if name.startswith("delivery=")]


def _estimate_shuffle_partitions(spark: SparkSession, folder: str) -> int:
    """Estimate the shuffle partition count from the data size and number of cores.

    The count is kept low because each partition commits a state store on every batch.
    """
    partitions_by_size = files.get_size_bytes(spark, folder) // PARTITION_BYTES
    return min(
        get_shuffle_partitions(spark),
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
    )


def replay_table(
    df: DataFrame, job: StreamingJob, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay ``df`` through a new job in random chunks and return the job's result.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as folder:
        chunk_paths = _write_random_chunks(df, deliveries, f"{folder}/waiting")
        input_dir = f"{folder}/inbox"
        num_partitions = _estimate_shuffle_partitions(spark, folder)
        files.make_folder(spark, input_dir)
        for index, chunk_path in enumerate(chunk_paths):
            files.move(spark, chunk_path, f"{input_dir}/{index}")
            job.catch_up(
                read_parquet_stream(spark, input_dir, df.schema), num_partitions
            )
    return job.result() if chunk_paths else _create_empty_result(df, job)


def replay_uploads(
    uploads_df: DataFrame, job: IngestUploads, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay each ``file_name, content`` row as an uploaded file. See ``replay_table``."""
    spark = uploads_df.sparkSession
    with temporary_folder(spark, "replay") as folder:
        chunk_paths = _write_random_chunks(uploads_df, deliveries, f"{folder}/waiting")
        input_dir = f"{folder}/inbox"
        for chunk_path in chunk_paths:
            export_uploads(read_table(spark, chunk_path, uploads_df.schema), input_dir)
            job.catch_up(job.watch(input_dir))
    empty_input_df = uploads_df.withColumn("path", lit(None).cast("string"))
    return job.result() if chunk_paths else _create_empty_result(empty_input_df, job)
