"""Read and write CSV files with a header, preserving text exactly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    lower,
    posexplode_outer,
    size,
    when,
)

from newsift.errors import InputError
from newsift.functions.fields import (
    csv_fields,
    csv_header,
    csv_records,
    ends_inside_quotes,
    field,
    null_if_missing,
)
from newsift.sources import files, large_csv
from newsift.sources.positions import SOURCE_POSITION_COLUMN

TOO_MANY_FIELDS = "too_many_fields"
UNCLOSED_QUOTE = "unclosed_quote"
# Files up to this size are loaded as a single row. Larger files are read with one task per block.
ONE_ROW_BYTES = 32 * 1024**2

# Options for reading ``write_csv`` output. Without ``charToEscapeQuoteEscaping``, the reader drops
# NUL characters adjacent to a quote or a line break.
READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
}
# Multiline CSV files are not splittable, so limit the number of records per file.
WRITE_OPTIONS = {
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "200000",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files, overwriting any existing output."""
    with files.staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).csv(staging_path)


def record_error_reason(num_columns: Column | int) -> Column:
    """Return why a ``record`` and its ``fields`` are malformed for the column count, or null."""
    has_extra_fields = size("fields") > num_columns
    return when(ends_inside_quotes("record"), UNCLOSED_QUOTE).when(
        has_extra_fields, TOO_MANY_FIELDS
    )


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Return the column names, replacing empty, reserved or duplicate ones with ``_c<index>``."""
    names: dict[str, str] = {}
    for index, name in enumerate(header):
        is_available = name.lower() not in (
            "",
            "problem",
            "raw_record",
            SOURCE_POSITION_COLUMN,
            *names,
        )
        name = name if is_available else f"_c{index}"
        names[name.lower()] = name
    return list(names.values())


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    one_row_bytes: int | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into named columns.

    Columns are strings unless declared in ``types``, and missing-value markers become null.
    Three columns are added: the source position, plus ``problem`` and ``raw_record``, which are
    set for records with too many fields or an unclosed quote. Files larger than ``one_row_bytes``
    (default ``ONE_ROW_BYTES``) yield the same records, but are parsed in parallel and
    materialized under ``scratch``.
    """
    threshold = ONE_ROW_BYTES if one_row_bytes is None else one_row_bytes
    if files.get_size_bytes(spark, path) == 0:
        raise InputError(f"no CSV data at {path}")
    small_files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("_metadata.file_size") <= threshold)
    )
    content = col("content").cast("string")
    headers_df = small_files_df.select(csv_header(content).alias("header"))
    exploded_records = posexplode_outer(csv_records(content)).alias(
        "record_no", "record"
    )
    records_df = small_files_df.select("_metadata.file_path", exploded_records)
    if large_csv.has_file_larger_than(spark, path, threshold):
        large_file_records_df = large_csv.read_records(
            spark, [path], threshold, scratch
        )
        headers_df = headers_df.union(
            large_file_records_df.filter("record_no = 0").select("header")
        )
        records_df = records_df.union(large_file_records_df.select(*records_df.columns))

    distinct_headers = (
        headers_df.filter("header != ''")
        .select(csv_fields("header"))
        .distinct()
        .take(2)
    )
    if len(distinct_headers) != 1:
        raise InputError(f"the CSV files at {path} do not share one header")
    names = _normalize_column_names(distinct_headers[0][0])
    columns = [
        null_if_missing(get("fields", i))
        .try_cast((types or {}).get(name, "string"))
        .alias(name)
        for i, name in enumerate(names)
    ]
    position_sql = "struct((file_path, 0L AS file_block_start) AS block, bigint(record_no) AS counter)"
    return (
        records_df.filter("record_no > 0")
        .withColumn("fields", csv_fields("record"))
        .withColumn("problem", record_error_reason(len(names)))
        .withColumn("raw_record", when(col("problem").isNotNull(), col("record")))
        .select(
            *columns,
            expr(position_sql).alias(SOURCE_POSITION_COLUMN),
            "problem",
            "raw_record",
        )
    )


def find_non_text_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the candidate string columns whose values are all numeric, boolean or null."""
    if not candidates:
        return []
    text_conditions = [
        field(name).try_cast("double").isNull()
        & ~lower(field(name)).isin("true", "false")
        for name in candidates
    ]
    text_counts = df.agg(
        *(count_if(condition) for condition in text_conditions)
    ).first()
    return [name for name, count in zip(candidates, text_counts) if count == 0]
