"""Deterministic record numbering for files without an id column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from newsift.operators.lookup import LookupTable

SOURCE_POSITION_COLUMN = "_origin"


def source_position() -> Column:
    """Return a scanned record's source position: its file block and a per-task counter."""
    block = struct("_metadata.file_path", "_metadata.file_block_start")
    return struct(block.alias("block"), monotonically_increasing_id().alias("counter"))


def assign_record_numbers(materialized_df: DataFrame, output_column: str) -> DataFrame:
    """Replace the source position with a 1-based record number, ordered by path and position.

    The counter depends on how blocks are assigned to tasks, so the rows must be written to a table
    after the scan. Its offset from the block's first counter is independent of that assignment.
    """
    df = materialized_df.withColumn("_block", col(f"{SOURCE_POSITION_COLUMN}.block"))
    counter = col(f"{SOURCE_POSITION_COLUMN}.counter")
    records_before = F.sum("records").over(Window.orderBy("_block")) - col("records")
    offsets_df = (
        df.groupBy("_block")
        .agg(count("*").alias("records"), F.min(counter).alias("first"))
        .select("_block", (records_before + 1 - col("first")).alias("_shift"))
    )
    passthrough_columns = [
        name for name in materialized_df.columns if name != SOURCE_POSITION_COLUMN
    ]
    joined_df = LookupTable.measured(offsets_df, "_block").attach(df, "inner")
    return joined_df.select(
        (counter + col("_shift")).alias(output_column), *passthrough_columns
    )
