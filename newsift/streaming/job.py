"""Shared streaming infrastructure: sources, checkpointing and exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from newsift.errors import NewsiftError
from newsift.session import run_concurrently, session_options
from newsift.sources.incremental import AppendTable
from newsift.sources.uploads import select_large_file_paths, select_small_files

# Cap the micro-batch size so that a backlog is processed and committed incrementally.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Keep state in RocksDB on executor disks, with changelog checkpointing.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories."""
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_upload_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream uploads as ``file_name, content`` for small files, or just ``path`` for large ones."""
    files_df = (
        _create_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path)
    )
    return select_small_files(files_df).unionByName(
        select_large_file_paths(files_df), allowMissingColumns=True
    )


class StreamingJob(ABC):
    """Base class for jobs that write each micro-batch as a load identified by its batch ID.

    After a failure, Spark retries the batch with the same ID, and table writes are idempotent per
    ID. This gives exactly-once output no matter when the job is interrupted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._failure: NewsiftError | None = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables using ``apply_all``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def apply_all(self, loads: Mapping[AppendTable, DataFrame], batch_id: int) -> None:
        """Write a micro-batch's DataFrames to their target tables concurrently."""
        writes = [partial(table.apply, df, batch_id) for table, df in loads.items()]
        if not any(run_concurrently(self.spark, writes)):
            # A retried batch must still be evaluated so that the state store commits.
            next(iter(loads.values())).write.format("noop").mode("append").save()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (default: ``availableNow``)."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_noting_failure)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with session_options(self.spark, _STATE_STORE_OPTIONS):
            return writer.start()

    def _store_noting_failure(self, batch_df: DataFrame, batch_id: int) -> None:
        self._failure = None
        try:
            self.store(batch_df, batch_id)
        except NewsiftError as error:
            self._failure = error
            raise

    def wait_for(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate. A failed batch is retried on the next start."""
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if self._failure:
                raise self._failure from error
            raise

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Resume from the checkpoint, process all available data, and stop.

        ``partitions`` sets the shuffle and state partition count, which is fixed on the first run.
        """
        # Cap file listing parallelism: a backlog has many files, and by default each gets a task.
        num_cores = self.spark.sparkContext.defaultParallelism
        options = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)
        }
        if partitions:
            options["spark.sql.shuffle.partitions"] = str(partitions)
        with session_options(self.spark, options):
            self.wait_for(self.start(stream_df))
