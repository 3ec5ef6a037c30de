"""Read and write Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsift.sources import files

# The typical size of a Parquet row group, which is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def repartition_if_small(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores if the input at ``path`` is too small for full parallelism.

    Text processing costs far more than the scan, and a few row groups would leave most cores idle.
    Inputs with at least one row group per core are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if files.get_size_bytes(spark, path) >= num_cores * ROW_GROUP_BYTES:
        return df
    return df.repartition(num_cores, *keys)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    with files.staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return read_table(df.sparkSession, path, df.schema)
