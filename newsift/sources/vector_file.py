"""Import pretrained word vectors from the standard text format into a table, and load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    get,
    min_by,
    rtrim,
    size,
    split,
    when,
)

from newsift.errors import InputError
from newsift.functions.scores import is_finite
from newsift.operators.word_vectors import WordVectors
from newsift.session import run_concurrently
from newsift.sources import files
from newsift.sources.parquet import read_table, write_table
from newsift.sources.positions import (
    SOURCE_POSITION_COLUMN,
    assign_record_numbers,
    source_position,
)
from newsift.sources.scratch import materialize, temporary_folder

VECTOR_SCHEMA = "word string, vector array<float>"

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ENTRY_PATTERN = rf"\A[^ ]++(?: {_NUMBER_PATTERN})++\z"
_EMPTY_OR_HEADER_PATTERN = r"\A(?:[0-9]+ [0-9]+)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file's blocks in parallel and return ``line_no`` and ``line_text``."""
    files.require_path(spark, path, "word-vector file")
    lines_df = spark.read.text(path).select(
        source_position().alias(SOURCE_POSITION_COLUMN), col("value").alias("line_text")
    )
    return assign_record_numbers(materialize(lines_df, "vector-lines"), "line_no")


def parse_vector_lines(lines_df: DataFrame, dim: int) -> DataFrame:
    """Add ``word`` and ``vector`` columns, skipping empty lines and headers.

    The vector is null unless the line is a word and ``dim`` finite numbers, separated by single
    spaces.
    """
    line = rtrim("line_text")
    components = F.slice("fields", 2, dim).try_cast("array<float>")
    all_finite = is_finite(array_min("vector")) & is_finite(array_max("vector"))
    return (
        lines_df.filter(~line.rlike(_EMPTY_OR_HEADER_PATTERN))
        .withColumn("fields", split(line, " "))
        .withColumn("word", get("fields", 0))
        .withColumn(
            "vector",
            when((size("fields") == dim + 1) & line.rlike(_ENTRY_PATTERN), components),
        )
        .withColumn("vector", when(all_finite, col("vector")))
        .drop("fields")
    )


def import_word_vectors(
    lines_df: DataFrame, name: str, dim: int, folder: str
) -> DataFrame:
    """Store ``vectors``, a ``quarantine`` of bad lines and ``vector_info.json`` in a folder.

    Of several lines for one word, the first wins. Returns ``word, line_no, vector`` as stored.
    """
    spark = lines_df.sparkSession
    is_valid = col("vector").isNotNull()
    with temporary_folder(spark, "vector-lines") as staging_dir:
        invalid_line_text = when(~is_valid, col("line_text"))
        parsed_df = parse_vector_lines(lines_df, dim).withColumn(
            "line_text", invalid_line_text
        )
        parsed_df = write_table(parsed_df, f"{staging_dir}/lines")
        invalid_df = parsed_df.filter(~is_valid).select("line_no", "line_text")
        deduplicated_df = (
            parsed_df.filter(is_valid)
            .groupBy("word")
            .agg(
                F.min("line_no").alias("line_no"),
                min_by("vector", "line_no").alias("vector"),
            )
        )
        writes = [
            lambda: write_table(deduplicated_df, f"{folder}/vectors"),
            lambda: write_table(invalid_df, f"{folder}/quarantine"),
        ]
        vectors_df, _ = run_concurrently(spark, writes)
    files.write_json(
        spark, f"{folder}/vector_info.json", {"vector_name": name, "dim": dim}
    )
    return vectors_df


def read_word_vectors(spark: SparkSession, path: str | None) -> WordVectors:
    """Load the output of ``import_word_vectors``, or a Parquet table of ``word, vector``."""
    if path is None:
        raise InputError("no word vectors were given")
    files.require_path(spark, path, "word vectors")
    metadata = files.read_json(spark, f"{path}/vector_info.json")
    if metadata is None:
        name = path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
        return WordVectors.checked(read_table(spark, path, VECTOR_SCHEMA), name)
    vectors_df = read_table(spark, f"{path}/vectors", VECTOR_SCHEMA)
    return WordVectors.checked(vectors_df, metadata["vector_name"], metadata["dim"])
