"""Ranking within groups of any size, without shuffling a whole group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from newsift.operators.lookup import LookupTable
from newsift.session import get_shuffle_partitions

RANGES_PER_PARTITION = 4
# Caps the size of the quantile sketch. Additional boundaries are interpolated between quantiles.
MAX_QUANTILES = 10_000


def with_range_bucket(df: DataFrame, input_col: str, output: str) -> DataFrame:
    """Add a range bucket id for ``input_col``, with roughly equal row counts per bucket.

    Equal values share a bucket, and ids never decrease as values increase. The boundaries are
    computed eagerly in one pass over the column, so task retries produce the same ids.
    """
    target_buckets = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_quantiles = min(target_buckets, MAX_QUANTILES)
    # Adding zero normalizes -0.0 to 0.0; otherwise they would fall on opposite sides of a boundary.
    values_df = df.withColumn("_value", col(input_col).cast("double") + 0.0)
    quantiles = values_df.approxQuantile(
        "_value",
        [i / num_quantiles for i in range(num_quantiles + 1)],
        0.25 / num_quantiles,
    )
    interpolated = _interpolate_boundaries(
        quantiles, math.ceil(target_buckets / num_quantiles)
    )
    boundaries = sorted({-math.inf, 0.0, *quantiles[1:-1], *interpolated, math.inf})
    bucketizer = Bucketizer(splits=boundaries, inputCol="_value", outputCol=output)
    return (
        bucketizer.transform(values_df)
        .withColumn(output, col(output).cast("int"))
        .drop("_value")
    )


def _interpolate_boundaries(values: Sequence[float], num_parts: int) -> list[float]:
    """Return the points that evenly subdivide each finite interval between ascending values."""
    intervals = [
        (low, high - low) for low, high in pairwise(values) if 0 < high - low < math.inf
    ]
    return [
        low + width / num_parts * step
        for low, width in intervals
        for step in range(1, num_parts)
    ]


def with_row_index(
    df: DataFrame, group_cols: Sequence[str], order_col: str, output: str
) -> DataFrame:
    """Add a 0-based row index per group, ordered by a numeric column with unique values.

    Rows are numbered within range buckets. Each bucket's offset comes from a cumulative sum of
    bucket sizes, which reads only the grouping and ordering columns.
    """
    bucketed_df = with_range_bucket(df, order_col, "_range").withColumn(
        "_part", struct(*group_cols, "_range")
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .count()
        .select(
            struct(*group_cols, "_range").alias("_part"),
            (F.sum("count").over(cumulative_window) - col("count")).alias("_start"),
        )
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    )
    return (
        LookupTable.measured(offsets_df, "_part")
        .attach(bucketed_df, "inner")
        .select(*df.columns, (col("_start") + index_in_bucket).alias(output))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based rank in ``place``.

    Spark applies the per-group limit in each task before the shuffle, so a very large group
    does not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(col("place") <= count)
