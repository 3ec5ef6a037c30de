"""Scratch directories on the cluster's shared storage.

Intermediate results are written there as tables, which truncates their lineage and lets them
survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsift.errors import SettingsError
from newsift.sources import files
from newsift.sources.parquet import write_table


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the shared root."""
    folder = f"{shared_root(spark).rstrip('/')}/newsift/{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it on exit."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Write ``df`` to a new scratch directory, under ``within`` if given, and read it back."""
    parent = within or create_scratch_folder(df.sparkSession, purpose)
    return write_table(df, f"{parent}/{purpose}-{uuid.uuid4().hex}")
