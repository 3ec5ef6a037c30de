"""Test range bucketing when the session needs more buckets than the quantile sketch provides."""

import math

import pytest

from newsift.operators import ordering
from newsift.session import get_shuffle_partitions, create_small_dataframe


@pytest.fixture(autouse=True)
def few_quantiles(monkeypatch):
    monkeypatch.setattr(ordering, "MAX_QUANTILES", 4)


def test_bucket_count_scales_with_shuffle_partitions(spark):
    target_buckets = ordering.RANGES_PER_PARTITION * get_shuffle_partitions(spark)
    bucketed_df = ordering.with_range_bucket(
        spark.range(100 * target_buckets), "id", "range"
    )
    sizes = [size for _, size in bucketed_df.groupBy("range").count().collect()]
    assert len(sizes) >= target_buckets
    assert max(sizes) <= 150


@pytest.mark.parametrize(
    "values",
    [
        [],
        [3.0] * 9,
        [-math.inf, -1.7e308, 1.7e308, math.inf],
        [-2.0, -0.0, 0.0, 5e-324, 1.0, 1.0],
    ],
)
def test_buckets_preserve_order_of_edge_case_values(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "value double")
    bucketed_rows = sorted(ordering.with_range_bucket(df, "value", "range").collect())
    assert [row.value for row in bucketed_rows] == values
    assert [row.range for row in bucketed_rows] == sorted(
        row.range for row in bucketed_rows
    )
    assert len(set(bucketed_rows)) == len(set(values))


def test_row_index_is_independent_of_bucket_boundaries(spark):
    df = spark.range(500).selectExpr("id * id AS id", "id % 2 AS group")
    indexed_rows = sorted(
        ordering.with_row_index(df, ["group"], "id", "position").collect()
    )
    assert [row.position for row in indexed_rows] == [i // 2 for i in range(500)]
