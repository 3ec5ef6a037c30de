"""Test exact-size sampling and splitting, and row indexing within large groups."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from newsift.operators.ordering import with_row_index
from newsift.operators.sampling import (
    Sampler,
    seeded_hash,
    split_exact,
    compute_split_quotas,
)
from newsift.plans import preparation
from newsift.session import create_small_dataframe
from newsift.settings import SplitSettings
from tests import brute_force
from tests.helpers import index_by_key, get_physical_plan


@pytest.mark.parametrize(
    ("sizes", "fake", "real"),
    [
        ((4, 6), (3, 0, 1), (4, 1, 1)),
        ((8, 12), (6, 1, 1), (8, 2, 2)),
        ((11, 76), (8, 1, 2), (52, 12, 12)),
        ((58, 341), (41, 8, 9), (238, 52, 51)),
        ((23481, 21417), (16436, 3522, 3523), (14992, 3213, 3212)),
    ],
)
def test_split_quotas_match_known_values(sizes, fake, real):
    assert compute_split_quotas(dict(enumerate(sizes)), SplitSettings()) == {
        0: fake,
        1: real,
    }


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=6))
def test_split_quotas_cover_all_rows_and_preserve_proportions(sizes):
    quotas = compute_split_quotas(dict(enumerate(sizes)), SplitSettings())
    train_fraction = sum(quota.train for quota in quotas.values()) / sum(sizes)
    for size, quota in zip(sizes, quotas.values()):
        assert sum(quota) == size and min(quota) >= 0
        assert abs(quota.train - size * train_fraction) <= 1


def assert_no_low_id_bias(splits):
    lower_half = [splits[key] for key in sorted(splits)[: len(splits) // 2]]
    assert abs(lower_half.count("train") / len(lower_half) - 0.7) <= 2 / math.sqrt(
        len(lower_half)
    )


def test_stratified_corpus_split(spark, folder):
    rows = index_by_key(preparation.split_stratified(spark, folder), "doc_id")
    labels = {row.doc_id: row.label for row in brute_force.corpus(folder)}
    assert {key: row.label for key, row in rows.items()} == labels
    counts = Counter((row.label, row.new_split) for row in rows.values())
    assert counts == brute_force.expected_split_counts(labels.values())
    assert_no_low_id_bias({key: row.new_split for key, row in rows.items()})


def test_random_request_split(spark, folder):
    rows = index_by_key(preparation.split_random(spark, folder), "request_id")
    assert rows.keys() == brute_force.requests(folder).keys()
    assert Counter(
        (0, r.split) for r in rows.values()
    ) == brute_force.expected_split_counts([0] * len(rows))
    assert_no_low_id_bias({key: row.split for key, row in rows.items()})


def test_split_matches_global_sort_regardless_of_partitioning(spark):
    label = when(col("id") % 50 > 0, (col("id") % 10 > 0).cast("int"))
    df = spark.range(30_000).withColumn("label", label)
    baseline = split_exact(df, ["id"])
    repartitioned = split_exact(
        df.repartition(13).sortWithinPartitions(desc("id")), ["id"]
    )
    in_hash_order = baseline.rows.orderBy(seeded_hash(["id"], 42, "split")).collect()
    assert set(in_hash_order) == set(repartitioned.rows.collect())
    assert baseline.sizes == Counter(row.split for row in in_hash_order)
    assert baseline.sizes == {"train": 21_000, "val": 4_500, "test": 4_500}
    for stratum in (None, 0, 1):
        splits = [row.split for row in in_hash_order if row.label == stratum]
        assert splits == sorted(splits, key=["train", "val", "test"].index)
    assert "Exchange" not in get_physical_plan(baseline.rows)


def test_split_supports_custom_settings_and_composite_keys(spark):
    rows = [(f"file{i % 3}" if i % 7 else None, i, i % 2) for i in range(100)]
    df = create_small_dataframe(spark, rows, "name string, number int, label int")
    split_settings = SplitSettings(val_size=0.1, test_size=0.4, stratify=False, seed=1)
    split_rows = split_exact(df, ["name", "number"], split_settings).rows.collect()
    assert Counter(row.split for row in split_rows) == {
        "train": 50,
        "val": 10,
        "test": 40,
    }
    reseeded = SplitSettings(val_size=0.1, test_size=0.4, stratify=False, seed=2)
    assert set(split_rows) != set(
        split_exact(df, ["name", "number"], reseeded).rows.collect()
    )


def test_every_label_value_is_a_stratum(spark):
    df = spark.range(9_000).withColumn(
        "label", (col("id") * col("id") % 4_001).cast("int")
    )
    split_rows = split_exact(df, ["id"]).rows.collect()
    expected = brute_force.expected_split_counts(row.label for row in split_rows)
    assert Counter((row.label, row.split) for row in split_rows) == expected


@pytest.mark.parametrize("count", [0, 1, 2])
def test_split_handles_empty_and_tiny_inputs(spark, count):
    split_rows = split_exact(spark.range(count), ["id"]).rows.collect()
    assert Counter(
        (0, row.split) for row in split_rows
    ) == brute_force.expected_split_counts([0] * count)


def test_samples_are_exact_nested_and_deterministic(spark):
    sampler = Sampler(spark.range(20_000), ["id"])
    samples = [
        set(sampler.draw(size).collect()) for size in (0, 1, 777, 19_999, 50_000)
    ]
    assert [len(sample) for sample in samples] == [0, 1, 777, 19_999, 20_000]
    assert all(smaller < larger for smaller, larger in zip(samples, samples[1:]))
    repartitioned = Sampler(spark.range(20_000).repartition(3), ["id"])
    assert set(repartitioned.draw(777).collect()) == samples[2]


def test_sample_exact_returns_unbiased_quarter_of_corpus(spark, folder):
    sample = index_by_key(preparation.sample_exact(spark, folder), "doc_id")
    rows = {
        row.doc_id: (row.doc_id, row.label, row.text)
        for row in brute_force.corpus(folder)
    }
    assert len(sample) == math.ceil(len(rows) / 4)
    assert all(tuple(row) == rows[key] for key, row in sample.items())
    lower_half = set(sorted(rows)[: len(rows) // 2])
    assert abs(len(lower_half & sample.keys()) / len(sample) - 0.5) <= 2 / math.sqrt(
        len(sample)
    )


def test_row_index_handles_skewed_groups_and_large_ids(spark):
    group = when(col("id") % 9 > 1, "hot").when(col("id") % 9 == 1, "cold")
    df = spark.range(2**62, 2**62 + 30_000, 7).withColumn("group", group).repartition(5)
    group_counts = Counter()
    for row in sorted(with_row_index(df, ["group"], "id", "position").collect()):
        assert row.position == group_counts[row.group]
        group_counts[row.group] += 1
    assert group_counts.total() == df.count()


def test_subdividing_large_buckets_preserves_split_assignments(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("id", "nullif(id % 3, 2) AS label")

    def compute_split_checksums():
        split_df = split_exact(df, ["id"]).rows
        return sorted(
            split_df.groupBy("split").agg({"id": "sum", "*": "count"}).collect()
        )

    expected = compute_split_checksums()
    monkeypatch.setattr("newsift.operators.sampling.MAX_SORTED_ROWS", 1)
    assert compute_split_checksums() == expected
