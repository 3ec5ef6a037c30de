"""Split very large CSV files into records in parallel.

Quoted fields may contain line breaks, so the quote state at the start of a block is unknown and
Spark reads the whole file in one task. This module parses each block for both starting states,
inside and outside quotes. A pass over the block summaries then resolves each block's actual
starting state and the number of records before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode_outer,
    expr,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    rtrim,
    struct,
    when,
)

from newsift.functions.fields import ends_inside_quotes
from newsift.operators.lookup import LookupTable
from newsift.sources import files
from newsift.sources.positions import source_position
from newsift.sources.scratch import materialize, temporary_folder

_QUOTE_STATE_PREFIXES = {"from_outside": "", "from_inside": '"'}
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n|[\r\n])"
_SAMPLE_BYTES = 1024**2


def has_file_larger_than(spark: SparkSession, path: str, size_bytes: int) -> bool:
    """Return whether any file at ``path`` exceeds ``size_bytes``, without opening any files."""
    if files.get_size_bytes(spark, path) <= size_bytes:
        return False
    files_df = spark.read.format("binaryFile").load(path)
    return not files_df.filter(col("_metadata.file_size") > size_bytes).isEmpty()


def _accumulate_quote_states(chunks_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``from_outside`` and ``from_inside`` cumulative over ordered chunks (lines or blocks).

    Each is 1 if a chunk starting in that state ends inside quotes. If both are equal, the chunk
    resets the state regardless of earlier chunks. Otherwise it preserves or toggles the state.
    """
    chunk_state = col("from_outside")
    reset_offset = F.max(
        when(chunk_state == col("from_inside"), col("flips") - chunk_state)
    ).over(window)
    return (
        chunks_df.withColumn("flips", F.sum(chunk_state).over(window))
        .withColumn("settled", reset_offset)
        .withColumn("from_outside", expr("(flips - coalesce(settled, 0)) % 2"))
        .withColumn("from_inside", expr("(flips - coalesce(settled, -1)) % 2"))
        .drop("flips", "settled")
    )


def _is_record_end(ends_in_quotes: Column) -> Column:
    return (ends_in_quotes == 0) & ~col("blank")


def _compute_block_start_states(lines_df: DataFrame) -> LookupTable:
    """Return each block's quote state (``begins_inside``) and offset (``records_before``)."""
    summaries_df = lines_df.groupBy("block").agg(
        *(max_by(state, "counter").alias(state) for state in _QUOTE_STATE_PREFIXES),
        *(
            count_if(_is_record_end(col(state))).alias(f"records_{state}")
            for state in _QUOTE_STATE_PREFIXES
        ),
    )
    file_window = Window.partitionBy("block.file_path").orderBy(
        "block.file_block_start"
    )
    record_count = expr("if(begins_inside, records_from_inside, records_from_outside)")
    start_states_df = (
        _accumulate_quote_states(summaries_df, file_window)
        .withColumn("begins_inside", lag("from_outside", 1, 0).over(file_window) == 1)
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
    )
    return LookupTable.measured(
        start_states_df.select("block", "begins_inside", "records_before"), "block"
    )


def _scan_lines(
    spark: SparkSession, paths: Sequence[str], threshold_bytes: int
) -> DataFrame:
    """Read each ``line``, including its line ending, with its ``block`` and ``counter``.

    The text reader takes a single line separator, which is inferred from a sample. Lines are then
    split on the other separator too, so the result does not depend on which one was chosen.
    """
    is_large = col("_metadata.file_size") > threshold_bytes
    large_files_df = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .filter(is_large)
        .select("path")
    )
    sample = files.read_bytes(spark, large_files_df.first().path, _SAMPLE_BYTES)
    line_sep = "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"
    lines = regexp_extract_all(concat("value", lit(line_sep)), lit(_LINE_PATTERN), 0)
    return (
        spark.read.text(list(paths), lineSep=line_sep)
        .filter(is_large)
        .select("_metadata", explode_outer(lines).alias("line"))
        .select(source_position().alias("origin"), "_metadata.file_name", "line")
        .select("origin.*", "origin.block.file_path", "file_name", "line")
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes, for both starting states.

    The line containing a file's last quote, and every line after it, always ends outside quotes.
    """
    position = struct("block.file_block_start", "counter")
    quoted_lines_df = lines_df.filter(col("line").contains('"'))
    last_quotes_df = quoted_lines_df.groupBy("file_path").agg(
        F.max(position).alias("last_quote")
    )
    has_later_quote = coalesce(position < col("last_quote"), lit(False))
    state_columns = {
        state: (has_later_quote & ends_inside_quotes(concat(lit(prefix), "line"))).cast(
            "int"
        )
        for state, prefix in _QUOTE_STATE_PREFIXES.items()
    }
    joined_df = LookupTable.measured(last_quotes_df, "file_path").attach(lines_df)
    return joined_df.withColumns(state_columns).drop("last_quote")


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    threshold_bytes: int,
    scratch: str | None = None,
) -> DataFrame:
    """Read ``file_path, file_name, header, record_no, record`` from files above a size threshold.

    Records match those from ``csv_records`` and are numbered per file, with the header as 0. They
    are materialized under ``scratch``, which the caller may delete once they are no longer needed.
    """
    block_window = Window.partitionBy("block").orderBy("counter")
    ends_in_quotes = expr("if(begins_inside, from_inside, from_outside)")
    end_flag = _is_record_end(ends_in_quotes).cast("int")
    record_text = array_join(
        expr("sort_array(collect_list((block, counter, line))).line"), ""
    )
    with temporary_folder(spark, "csv-lines") as temp_dir:
        raw_lines_df = materialize(
            _scan_lines(spark, paths, threshold_bytes), "lines", temp_dir
        )
        is_blank = col("line").isin("\n", "\r", "\r\n")
        lines_df = _accumulate_quote_states(
            _with_quote_states(raw_lines_df).withColumn("blank", is_blank), block_window
        )
        numbered_df = (
            _compute_block_start_states(lines_df)
            .attach(lines_df, "inner")
            .withColumn(
                "record_no",
                col("records_before") + F.sum(end_flag).over(block_window) - end_flag,
            )
            .filter((ends_in_quotes == 1) | ~col("blank"))
            .groupBy("file_path", "file_name", "record_no")
            .agg(rtrim(record_text, lit("\r\n")).alias("record"))
        )
        records_df = materialize(numbered_df, "csv-records", scratch)
    headers_df = records_df.filter("record_no = 0").select(
        "file_path", col("record").alias("header")
    )
    return LookupTable.measured(headers_df, "file_path").attach(records_df, "inner")
