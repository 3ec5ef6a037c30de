"""Avoid data skew by processing heavily duplicated rows only once.

An operator that shards rows by content would send all duplicates of a row to the same task.
Instead, one representative is processed and its result is joined back to the duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, isnull, sha2, struct, to_json

from newsift.llm.frames import materialize
from newsift.operators.lookup import LookupTable

MAX_COPIES = 8


def compute_with_dedup(
    df: DataFrame, key: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``transform(df)`` while passing it at most ``MAX_COPIES`` copies of any row.

    ``transform`` must pass the ``row`` column through and compute its results from the other
    columns. ``key`` must be non-null and equal across duplicates, e.g. an id. Hot keys are detected
    from ``key`` alone, so a table without any avoids an extra scan of its texts.
    """
    keyed_df = df.withColumn("key", key)
    hot_keys_df = (
        keyed_df.groupBy("key").count().filter(col("count") > MAX_COPIES).select("key")
    )
    hot_keys = LookupTable.measured(materialize(hot_keys_df, "frequent-keys"), "key")
    if not hot_keys.count:
        return transform(df)

    input_cols = df.drop("row").columns
    digest = sha2(to_json(struct(*input_cols)), 256).alias("digest")
    skewed_df, unskewed_df = (
        hot_keys.attach(keyed_df, how).drop("key") for how in ("semi", "anti")
    )
    deduped_df = (
        skewed_df.groupBy(*input_cols)
        .agg(first("row").alias("row"))
        .select("*", digest)
    )
    input_df = unskewed_df.unionByName(
        materialize(deduped_df, "delegates"), allowMissingColumns=True
    )

    result_df = transform(
        input_df.select(*input_cols, struct("row", "digest").alias("row"))
    )
    result_df = materialize(
        result_df.select("row.*", *result_df.drop("row").columns), "answers"
    )
    # Adaptive query execution splits this join when a heavily duplicated row causes skew.
    skewed_result_df = skewed_df.select("row", digest).join(
        result_df.drop("row"), "digest"
    )
    return (
        result_df.filter(isnull("digest")).unionByName(skewed_result_df).drop("digest")
    )
