import re

import pytest

from newsift.llm import queries
from newsift.llm.contamination import drop_contaminated, find_contamination
from newsift.llm.kernels.containment import MISS_RATE, choose_lsh_params
from newsift.session import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm.made_up import (
    sort_by_repr,
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(n, size))
    for n, size in enumerate([5, 6, 9, 13, 20, 21, 37, 60, 130, 400])
]
BENCHMARK_ITEMS += [
    (20, "yes sir"),
    (21, None),
    (22, "?!"),
    (None, generate_text(23, 30)),
]
BENCHMARK_ITEMS += [BENCHMARK_ITEMS[4], (24, "la " * 90)]


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_contamination(rows, items):
    item_shingles = [(item_id, shingles(text)) for item_id, text in set(items)]
    results = []
    for doc_id, text in rows:
        doc_shingles = set().union(*(shingles(text, width) for width in range(1, 6)))
        containments = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingles
            if item
        ]
        results.append(
            (doc_id, sort_by_repr(pair for pair in containments if pair[1] >= 0.8))
        )
    return sort_by_repr(results)


def matches(df):
    return sort_by_repr((row.doc_id, sort_by_repr(row.matches)) for row in df.collect())


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 10_000}])
def test_detects_items_of_any_length_at_any_position(spark, options):
    rows = [
        (
            n,
            f"{generate_text(n + 100, n)} ({BENCHMARK_ITEMS[n % 10][1].upper()}). {generate_text(n + 900, n % 3 * 200)}",
        )
        for n in range(330)
    ]
    variants = [
        replace_words(BENCHMARK_ITEMS[8][1], range(9, 9 * edits, 9), "e")
        for edits in range(12)
    ]
    rows += [
        (400 + n, f"{generate_text(n + 50, 99)} {variant}")
        for n, variant in enumerate(variants)
    ]
    rows += [
        (
            500,
            f"{generate_text(77, 200_000)} {BENCHMARK_ITEMS[3][1]}\n{BENCHMARK_ITEMS[13][1]}",
        ),
        (501, None),
        (502, ""),
    ]
    rows += [
        (503, "Yes, sir!"),
        (504, f"yes sir {generate_text(1, 3)}"),
        (None, "x " + "la " * 5),
        rows[0],
    ]
    result_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark), **options
    )
    assert matches(result_df) == brute_force_contamination(rows, BENCHMARK_ITEMS)


def test_detects_items_shorter_than_a_shingle_in_longer_texts(spark):
    items = [
        (1, "zulu"),
        (2, "red sky"),
        (3, "red sky turns"),
        (4, "w x y z"),
        (5, "Red, sky!"),
    ]
    rows = [
        (
            1,
            f"{generate_text(1, 40)} Red sky turns; red sky. {generate_text(2, 40)} ZULU",
        ),
        (2, "v w x y z"),
    ]
    rows += [(3, "sky red zulus w x y red"), (4, "sky"), (5, "red sky"), (6, None)]
    result_df = find_contamination(
        make_documents(spark, rows, 1), make_benchmark(spark, items)
    )
    expected = {1: [1, 2, 3, 5], 2: [4], 5: [2, 5]}
    assert matches(result_df) == [
        (n, [(item, 1.0) for item in expected.get(n, [])]) for n, _ in rows
    ]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, BENCHMARK_ITEMS[6][1]), (1, generate_text(99, 50)), (None, None)]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark))
    assert sort_by_repr(clean_df.collect()) == sort_by_repr(docs.collect()[1:])
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        matches(find_contamination(make_documents(spark, []), make_benchmark(spark)))
        == []
    )
    docs = make_documents(spark, [(1, "a")])
    assert matches(find_contamination(docs, make_benchmark(spark, []))) == [(1, [])]


@pytest.mark.parametrize(("jaccard", "rows"), [(0.19, 1), (0.5, 2), (0.8, 4)])
def test_lsh_params_maximize_rows_per_band_within_miss_rate(jaccard, rows):
    bands, rows_per_band = choose_lsh_params(jaccard)
    assert rows_per_band == rows and (1 - jaccard**rows) ** bands <= MISS_RATE


def test_contamination_report_matches_brute_force(spark, medium):
    rows = queries.table(spark, medium, "documents").select("doc_id", "text").collect()
    items = queries.table(spark, medium, "benchmark").collect()
    report = queries.contamination_report(spark, medium)
    assert matches(report) == brute_force_contamination(rows, items)
    assert 0 < report.filter("contaminated").count() < len(rows) / 10
