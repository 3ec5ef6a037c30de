"""Read and write directories of user-uploaded labelled CSV files, each with its own header.

Spark's CSV reader applies one header to a whole directory and rewrites CRLF inside quoted fields.
This module loads each file as a single row and parses it with built-in expressions, so column
order can vary between files and a malformed file does not affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, nullifzero, when

from newsift.functions.fields import csv_fields, csv_records, null_if_missing
from newsift.kernels.file_writer import write_named_files
from newsift.session import create_small_dataframe
from newsift.sources import files, large_csv
from newsift.sources.csv_files import ONE_ROW_BYTES, record_error_reason

UNUSABLE_FILE = "unusable_file"


def _with_header_layout(df: DataFrame) -> DataFrame:
    """Parse ``header`` and add its field count, text and label indexes, and a ``usable`` flag."""
    return (
        df.withColumn("names", csv_fields("header"))
        .selectExpr(
            "*",
            "size(names) AS width",
            "int(array_position(names, 'text') - 1) AS text_at",
            "int(array_position(names, 'label') - 1) AS label_at",
        )
        .withColumn("usable", expr("text_at >= 0 AND label_at >= 0"))
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    error_reason = when(~col("usable"), UNUSABLE_FILE).otherwise(
        record_error_reason(col("width"))
    )
    return records_df.withColumn("fields", csv_fields("record")).select(
        "file_name",
        "record_no",
        null_if_missing(expr("get(fields, text_at)")).alias("text"),
        null_if_missing(expr("get(fields, label_at)")).alias("label"),
        error_reason.alias("problem"),
        when(error_reason.isNotNull(), coalesce("record", "header")).alias(
            "raw_record"
        ),
    )


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse ``file_name, content`` into ``file_name, record_no, text, label, problem, raw_record``.

    Missing-value markers and absent trailing fields become null. Extra fields or an unclosed quote
    set ``problem``. A file that yields no records gets a placeholder row with a null ``record_no``;
    its ``problem`` is set if the file is empty or its header lacks ``text`` or ``label``.
    """
    records_df = uploads_df.withColumn("records", csv_records("content"))
    data_records_expr = "if(usable, slice(records, 2, size(records)), NULL)"
    return _parse_records(
        _with_header_layout(
            records_df.withColumn("header", expr("coalesce(get(records, 0), '')"))
        )
        .selectExpr("*", f"posexplode_outer({data_records_expr}) AS (position, record)")
        .withColumn("record_no", expr("position + 1L"))
    )


def parse_large_uploads(
    spark: SparkSession, paths: Sequence[str], scratch: str | None
) -> DataFrame:
    """Parse the files at ``paths`` that are too large for a single row. See ``parse_uploads``."""
    records_df = _with_header_layout(
        large_csv.read_records(spark, paths, ONE_ROW_BYTES, scratch)
    )
    return _parse_records(
        records_df.filter("usable OR record_no = 0")
        .withColumn("record", when(col("record_no") > 0, col("record")))
        .withColumn("record_no", nullifzero("record_no"))
    )


def select_small_files(files_df: DataFrame) -> DataFrame:
    """Select ``file_name, content`` from a ``binaryFile`` scan for files that fit in one row."""
    small_files_df = files_df.filter(col("_metadata.file_size") <= ONE_ROW_BYTES)
    return small_files_df.select("_metadata.file_name", col("content").cast("string"))


def read_empty_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return ``file_name, content`` for zero-byte files in ``folder``, or None if it has none."""
    rows = [(name, "") for name in files.list_empty_files(spark, folder)]
    return (
        create_small_dataframe(spark, rows, "file_name string, content string")
        if rows
        else None
    )


def select_large_file_paths(files_df: DataFrame) -> DataFrame:
    """Select the ``path`` of each file too large for one row, without reading its content."""
    return files_df.filter(col("_metadata.file_size") > ONE_ROW_BYTES).select("path")


def drop_placeholders(parsed_df: DataFrame) -> DataFrame:
    """Drop the placeholder rows of valid files."""
    return parsed_df.filter(col("record_no").isNotNull() | col("problem").isNotNull())


def read_uploads(
    spark: SparkSession, folder: str, scratch: str | None = None
) -> DataFrame:
    """Read the records in ``folder``, plus one row per invalid file. See ``parse_uploads``."""
    files.require_path(spark, folder, "upload folder")
    uploads_df = select_small_files(spark.read.format("binaryFile").load(folder))
    if empty_files_df := read_empty_files(spark, folder):
        uploads_df = uploads_df.union(empty_files_df)
    # Coalesce because Spark packs only a few dozen files into a partition, however small they are.
    partitions_by_size = files.get_size_bytes(spark, folder) // ONE_ROW_BYTES
    parsed_df = parse_uploads(
        uploads_df.coalesce(
            max(partitions_by_size, spark.sparkContext.defaultParallelism)
        )
    )
    if large_csv.has_file_larger_than(spark, folder, ONE_ROW_BYTES):
        parsed_df = parsed_df.union(parse_large_uploads(spark, [folder], scratch))
    return drop_placeholders(parsed_df)


def export_uploads(uploads_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to a file named ``file_name`` and return the file count."""
    spark = uploads_df.sparkSession
    files.make_folder(spark, folder)
    write_files = partial(
        write_named_files, folder_uri=files.qualify_path(spark, folder)
    )
    binary_df = uploads_df.select("file_name", col("content").cast("binary"))
    return binary_df.mapInArrow(write_files, "file_name string").count()
