"""Lookup table joins: broadcast when the measured size is small enough, salted otherwise."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, struct

BROADCAST_LIMIT_OPTION = "spark.newsift.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Hash table overhead per entry, excluding the key and values.
ENTRY_OVERHEAD_BYTES = 64
NUM_SALTS = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, for broadcasting a lookup table or neural network."""
    return int(spark.conf.get(BROADCAST_LIMIT_OPTION, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per join key, along with its row count and estimated memory size."""

    entries: DataFrame
    key: str
    count: int
    size_bytes: int

    @classmethod
    def measured(cls, entries: DataFrame, key: str) -> LookupTable:
        """Build a lookup table of numeric and string columns, running one small job to size it."""
        text_columns = {key} | {
            name for name, dtype in entries.dtypes if dtype == "string"
        }
        text_bytes_sql = " + ".join(
            f"coalesce(octet_length(string(`{name}`)), 0)" for name in text_columns
        )
        fixed_bytes = ENTRY_OVERHEAD_BYTES + 8 * len(entries.columns)
        totals_df = entries.selectExpr(
            "count(*)", f"sum(2L * ({text_bytes_sql}) + {fixed_bytes})"
        )
        count, size_bytes = totals_df.first()
        return cls(entries, key, count, size_bytes or 0)

    @property
    def may_broadcast(self) -> bool:
        """Whether the entries are within the session's broadcast limit."""
        return self.size_bytes <= broadcast_limit(self.entries.sparkSession)

    @cached_property
    def collected(self) -> pa.Table:
        """The entries collected to the driver and sorted by key. Use only if ``may_broadcast``."""
        return self.entries.toArrow().sort_by(self.key)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the entries to ``df`` on the key column.

        Word frequencies are heavily skewed. Above the broadcast limit, the join key is therefore
        salted and each entry is replicated once per salt. Adaptive query execution splits any
        partition that is still too large.
        """
        if self.may_broadcast:
            return df.join(broadcast(self.entries), self.key, how)
        # Spark cannot hash map columns, so rows that contain one are cast to string first.
        has_map = any("map<" in dtype for _, dtype in df.dtypes)
        hash_input = struct("*").cast("string") if has_map else "*"
        salted_df = df.withColumn("_salt", pmod(F.hash(hash_input), lit(NUM_SALTS)))
        replicated_df = self.entries.withColumn(
            "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.key, "_salt"], how
        ).drop("_salt")
