"""Read and write a prepared corpus as CSV, partitioned by split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from newsift.errors import InputError
from newsift.functions.fields import null_if_missing
from newsift.operators.corpus import from_labelled_table, is_quarantined
from newsift.operators.sampling import SPLITS
from newsift.sources import files
from newsift.sources.csv_files import READ_OPTIONS, read_csv, write_csv
from newsift.sources.parquet import repartition_if_small, write_table
from newsift.sources.positions import SOURCE_POSITION_COLUMN, assign_record_numbers
from newsift.sources.scratch import create_scratch_folder, materialize

log = logging.getLogger(__name__)


def write_splits(df: DataFrame, id_columns: Sequence[str], folder: str) -> None:
    """Overwrite ``folder/splits`` with the ID columns, ``text`` and ``label`` of each split.

    The layout file is written last and serves as the commit marker.
    """
    output_df = df.select(*dict.fromkeys([*id_columns, "text", "label", "split"]))
    write_csv(output_df, f"{folder}/splits", partition_by=["split"])
    layout = {"ids": list(id_columns), "schema": output_df.schema.jsonValue()}
    files.write_json(df.sparkSession, f"{folder}/splits/_layout.json", layout)


def has_splits(spark: SparkSession, folder: str) -> bool:
    """Return whether ``write_splits`` has completed for ``folder``."""
    return files.read_json(spark, f"{folder}/splits/_layout.json") is not None


def read_splits(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Read the corpus with its saved schema. Filters on ``split`` use partition pruning.

    Set ``spread`` to repartition small inputs before expensive text processing. Plain
    ``train.csv``, ``val.csv`` and ``test.csv`` files with ``text`` and ``label`` columns are also
    supported. Their malformed records and invalid labels are written to a quarantine table, whose
    path is logged as a warning.
    """
    path = f"{folder}/splits"
    layout = files.read_json(spark, f"{path}/_layout.json")
    if layout is None:
        df = _read_plain_files(spark, folder)
        path = folder
        id_columns = ["record_no"]
    else:
        reader = spark.read.options(**READ_OPTIONS).schema(
            StructType.fromJson(layout["schema"])
        )
        df = reader.csv(path).withColumn("text", null_if_missing(col("text")))
        id_columns = layout["ids"]
    return repartition_if_small(df, path, id_columns) if spread else df


def _read_plain_files(spark: SparkSession, folder: str) -> DataFrame:
    split_dfs = [
        from_labelled_table(
            read_csv(spark, path), [SOURCE_POSITION_COLUMN, "problem", "raw_record"]
        ).withColumn("split", lit(split))
        for split in SPLITS
        if files.exists(spark, path := f"{folder}/{split}.csv")
    ]
    if not split_dfs:
        raise InputError(f"no prepared splits in {folder}")
    df = assign_record_numbers(
        materialize(reduce(DataFrame.union, split_dfs), "splits"), "record_no"
    )
    if invalid_count := df.filter(is_quarantined()).count():
        quarantine_path = f"{create_scratch_folder(spark, 'splits')}/quarantine"
        write_table(df.filter(is_quarantined()), quarantine_path)
        log.warning(
            "%d records in %s are unusable: see %s",
            invalid_count,
            folder,
            quarantine_path,
        )
    return df.filter(~is_quarantined()).select("record_no", "text", "label", "split")
