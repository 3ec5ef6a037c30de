import pytest
from pyspark.sql.functions import col, length, struct

from newsift.llm.copies import MAX_COPIES, compute_with_dedup
from newsift.session import create_small_dataframe
from tests.llm.made_up import sort_by_repr


def collect_lengths_and_processed_count(spark, pairs):
    rows = [(*pair, index) for index, pair in enumerate(pairs)]
    input_df = create_small_dataframe(spark, rows, "id long, text string, place int")
    processed_counts = []

    def compute_lengths(df):
        processed_counts.append(df.count())
        return df.select("row", length("text").alias("length"))

    nested_df = input_df.select("id", "text", struct("place").alias("row"))
    result_df = compute_with_dedup(nested_df, col("id"), compute_lengths).select(
        "row.place", "length"
    )
    return sort_by_repr(result_df.collect()), sum(processed_counts)


@pytest.mark.parametrize(
    ("pairs", "distinct"),
    [
        (
            [(1, "a")] * 500
            + [(1, None)] * 50
            + [(1, ""), (1, "bc"), (2, "a"), (2, "a")],
            6,
        ),
        ([(1, "a")] * MAX_COPIES, MAX_COPIES),
        ([], 0),
    ],
    ids=["frequent", "rare", "empty"],
)
def test_returns_all_rows_and_processes_frequent_duplicates_once(
    spark, pairs, distinct
):
    expected = [
        (n, None if text is None else len(text)) for n, (_, text) in enumerate(pairs)
    ]
    assert collect_lengths_and_processed_count(spark, pairs) == (
        sort_by_repr(expected),
        distinct,
    )
