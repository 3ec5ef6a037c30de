"""Incremental Parquet tables that apply numbered loads exactly once.

Each load is written to its own directory and becomes visible only once its commit file exists.
Readers therefore never see a partial load, and replaying a committed load is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from newsift.errors import InputError
from newsift.operators.lookup import LookupTable
from newsift.sources import files
from newsift.sources.parquet import write_table

SMALL_TABLE_BYTES = 1024**2


class MergeStrategy(NamedTuple):
    """The merge keys and a function that reduces a DataFrame to one row per key."""

    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]


def latest_by(keys: Sequence[str], order_by: Sequence[str]) -> MergeStrategy:
    """Return a strategy that keeps the latest row per key by ``order_by``. Nulls sort first."""

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct("*"), struct(*order_by))
        return df.groupBy(*keys).agg(latest_row.alias("winner")).select("winner.*")

    return MergeStrategy(keys, deduplicate)


def summed_by(keys: Sequence[str]) -> MergeStrategy:
    """Return a strategy that sums all non-key columns per key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return MergeStrategy(keys, sum_by_key)


class AppendTable:
    """An append-only table. Loads must be applied in order, by one writer at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._partition_by = partition_by
        self._next_load: int | None = None

    def apply(self, df: DataFrame, load: int) -> bool:
        """Write and commit a load unless it is already committed. Return whether it was written."""
        if self._commit_of(load) is not None:
            return False
        # Streaming loads are consecutive, so the growing commit log is listed only once.
        last_commit = (
            self._commit_of(load - 1)
            if load == self._next_load
            else self._last_commit()
        )
        if last_commit and last_commit["load"] > load:
            raise InputError(
                f"load {load} cannot follow load {last_commit['load']} in {self._folder}"
            )
        output_df, metadata = self._prepared(df, load, last_commit)
        write_table(output_df, self._data(load), self._partition_by)
        commit = {"load": load, "schema": output_df.schema.jsonValue(), **metadata}
        files.write_json(self._spark, self._commit_file(load), commit)
        self._next_load = load + 1
        return True

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        last_commit = self._last_commit()
        if last_commit is None:
            raise InputError(f"nothing has been stored in {self._folder}")
        return self._read(self._live_loads(last_commit), last_commit)

    def has_loads(self) -> bool:
        """Return whether any load has been committed."""
        return self._last_commit() is not None

    def read_load(self, load: int) -> DataFrame:
        """Read the rows written by one committed load."""
        return self._read([load], self._commit_of(load))

    def _prepared(
        self, df: DataFrame, load: int, last_commit: dict | None
    ) -> tuple[DataFrame, dict]:
        """Return the DataFrame to write for a load and extra metadata for its commit file."""
        return df, {}

    def _live_loads(self, last_commit: dict) -> list[int]:
        return [load for load in self._begun_commits() if load <= last_commit["load"]]

    def _data(self, load: int) -> str:
        return f"{self._folder}/load={load}"

    def _commit_file(self, load: int) -> str:
        return f"{self._folder}/_commits/{load:012d}"

    def _commit_of(self, load: int) -> dict | None:
        return files.read_json(self._spark, self._commit_file(load))

    def _begun_commits(self) -> list[int]:
        return sorted(map(int, files.children(self._spark, f"{self._folder}/_commits")))

    def _last_commit(self) -> dict | None:
        commits = (self._commit_of(load) for load in reversed(self._begun_commits()))
        return next(filter(None, commits), None)

    def _read(self, loads: Sequence[int], commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(*map(self._data, loads)).select(*schema.names)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Each load is upserted using ``combine``.

    ``combine`` reduces rows to one per key and must give the same result regardless of how rows
    are batched into loads. The table is stored in segments. A segment is compacted only once the
    newer segments together reach its size, so small loads are compacted with each other first.
    This keeps both the segment count and write amplification logarithmic in the table size.
    Previous versions are retained for existing readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, combine: MergeStrategy
    ) -> None:
        super().__init__(spark, folder)
        self._combine = combine

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, which a retention job can delete."""
        last_commit = self._last_commit()
        committed_loads = super()._live_loads(last_commit) if last_commit else []
        return [
            self._data(load)
            for load in committed_loads
            if load not in last_commit["live"]
        ]

    def _prepared(
        self, df: DataFrame, load: int, last_commit: dict | None
    ) -> tuple[DataFrame, dict]:
        live = self._live_loads(last_commit) if last_commit else []
        num_retained = self._parts_to_keep(live)
        if live[num_retained:]:
            df = df.unionByName(super()._read(live[num_retained:], last_commit))
        return self._combine.reduce(df), {"live": [*live[:num_retained], load]}

    def _live_loads(self, last_commit: dict) -> list[int]:
        return last_commit["live"]

    def _parts_to_keep(self, live: Sequence[int]) -> int:
        sizes = [files.get_size_bytes(self._spark, self._data(load)) for load in live]
        for index, size in enumerate(sizes):
            if size <= max(sum(sizes[index + 1 :]), SMALL_TABLE_BYTES):
                return index
        return len(live)

    def _read(self, loads: Sequence[int], commit: dict) -> DataFrame:
        """Merge segments, shuffling only rows with changed keys if those keys can be broadcast."""
        base_df = super()._read(loads[:1], commit)
        if len(loads) == 1:
            return base_df
        updates_df = super()._read(loads[1:], commit)
        key = struct(*self._combine.keys).alias("_key")
        changed_keys = LookupTable.measured(updates_df.select(key), "_key")
        if not changed_keys.may_broadcast:
            return self._combine.reduce(base_df.union(updates_df))
        matched_df, unmatched_df = (
            changed_keys.attach(base_df.select("*", key), how).drop("_key")
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self._combine.reduce(matched_df.union(updates_df))
        )
