"""Metrics that use the margin's magnitude as well as its sign: thresholds, ROC and calibration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from newsift.functions.labels import FAKE, REAL, is_labelled
from newsift.functions.scores import confidence, predicted_class
from newsift.operators.ordering import with_range_bucket


def _filter_valid_rows(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(is_labelled() & col("margin").isNotNull())


def _class_count_aggs() -> list[Column]:
    return [
        count_if(col("label") == REAL).alias("real_count"),
        count_if(col("label") == FAKE).alias("fake_count"),
    ]


def threshold_counts(
    scored_df: DataFrame, group_by: Sequence[str], threshold_pcts: Sequence[int]
) -> DataFrame:
    """Count ``tp, fp, fn, tn`` per group and ``threshold_pct``.

    A row is predicted REAL when its probability exceeds the threshold. Rows are pre-aggregated
    by the highest threshold they exceed, so only those few counts are exploded per threshold.
    """
    exceeded_thresholds = [
        when(col("margin") > math.log(percent / (100 - percent)), percent)
        for percent in sorted(threshold_pcts, reverse=True)
    ]
    above_threshold = col("highest") >= col("threshold_pct")

    def sum_if(condition: Column, count_column: str) -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    return (
        _filter_valid_rows(scored_df)
        .groupBy(*group_by, coalesce(*exceeded_thresholds, lit(0)).alias("highest"))
        .agg(*_class_count_aggs())
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .groupBy(*group_by, "threshold_pct")
        .agg(
            sum_if(above_threshold, "real_count").alias("tp"),
            sum_if(above_threshold, "fake_count").alias("fp"),
            sum_if(~above_threshold, "real_count").alias("fn"),
            sum_if(~above_threshold, "fake_count").alias("tn"),
        )
    )


def roc_auc(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if either class is missing.

    AUC is the fraction of REAL-FAKE pairs in which the REAL row has the larger margin, with ties
    counting as half. Pairs are never materialised. Cumulative sums count the FAKE rows below each
    margin, first within range buckets and then across them, so no task sorts a whole group.
    """
    real_count, fake_count = (
        col(name).cast("double") for name in ("real_count", "fake_count")
    )

    def merge_partials(
        partials_df: DataFrame, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        fake_below = (
            F.sum("fake_count").over(Window.partitionBy(*keys).orderBy(order_by))
            - fake_count
        )
        return (
            partials_df.withColumn("wins", col("wins") + real_count * fake_below)
            .groupBy(*keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("real_count", "fake_count", "wins")
                )
            )
        )

    ties_df = (
        with_range_bucket(
            _filter_valid_rows(scored_df).select(*group_by, "label", "margin"),
            "margin",
            "range",
        )
        .groupBy(*group_by, "range", "margin")
        .agg(*_class_count_aggs())
        .withColumn("wins", real_count * fake_count / 2)
    )
    totals_df = merge_partials(
        merge_partials(ties_df, [*group_by, "range"], "margin"), group_by, "range"
    )
    return totals_df.withColumn(
        "auc", try_divide("wins", real_count * fake_count)
    ).drop("wins")


def confidence_bands(scored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute mean confidence and accuracy in ten-point bins, from ``band_pct`` 50 to 90."""
    score = confidence(col("margin"))
    band = least(10 * floor(10 * score), lit(90)).cast("int")
    is_correct = predicted_class(col("margin")) == col("label")
    return (
        _filter_valid_rows(scored_df)
        .groupBy(*group_by, band.alias("band_pct"))
        .agg(
            count("*").alias("row_count"),
            avg(score).alias("mean_score"),
            avg(is_correct.cast("int")).alias("accuracy"),
        )
    )
