import itertools
import random
import re

import numpy as np
import pytest

from newsift.llm import queries
from newsift.llm.components import component_roots
from newsift.llm.frames import materialize, temp_materializer
from newsift.llm.kernels.arrays import mix64, sizes_to_offsets
from newsift.llm.kernels.minhash import signatures
from newsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from newsift.session import create_small_dataframe
from tests.llm.made_up import sort_by_repr, make_documents, replace_words, generate_text


def find_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def brute_force_near_duplicates(rows, width):
    rows, shingle_sets = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)), []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        num_shingles = max(len(words) - width + 1, 1) if words else 0
        shingle_sets.append(
            {tuple(words[start : start + width]) for start in range(num_shingles)}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    roots = find_connected_components(len(rows), edges)
    return sort_by_repr(
        (row[0], len(shingles), rows[root][0], row[0] == rows[root][0])
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


def groups(docs, **options):
    return sort_by_repr(
        near_duplicate_groups(docs, SimilarityConfig(**options))
        .drop("text_hash")
        .collect()
    )


def test_edge_case_rows_match_brute_force(spark, no_broadcasts):
    base = generate_text(1, 200)
    long_text = generate_text(2, 40_000)
    rows = [
        (9, base),
        (3, base.upper()),
        (3, base.upper()),
        (None, base),
        (None, generate_text(3, 9)),
    ]
    rows += [
        (10, None),
        (11, None),
        (12, ""),
        (13, " \n"),
        (14, "one"),
        (15, "ONE"),
        (16, "É"),
    ]
    rows += [
        (17, "é"),
        (18, "a b c d e"),
        (19, "a b c d e f"),
        (20, "p q r s"),
        (21, "p q r s t"),
    ]
    rows += [
        (2**62, long_text),
        (2**62 + 1, replace_words(long_text, range(0, 40_000, 50), "e")),
    ]
    rows += [
        (100 + n, replace_words(base, range(0, 8 * n, 2), "chain"))
        for n in range(1, 20)
    ]
    rows += [
        (200 + n, replace_words(generate_text(4, 100), [n % 100], n))
        for n in range(150)
    ]
    assert groups(
        make_documents(spark, rows), shingle_words=2
    ) == brute_force_near_duplicates(rows, 2)


def test_tiled_comparison_finds_pairs_missed_by_star_edges(spark):
    passage = generate_text(1, 300)
    rows = [(n, f"{passage} {generate_text(100 + n, 90)}") for n in range(60)]
    rows += [
        (100 + n, replace_words(text, range(301, 390, 3), n)) for n, text in rows[30:]
    ]
    # With one row per band, most of these pairs collide only in the shared passage's LSH buckets.
    options = {"shingle_words": 1, "bands": 6, "band_rows": 1, "tile_shingles": 6_000}
    expected = brute_force_near_duplicates(rows, 1)
    assert sum(not is_representative for *_, is_representative in expected) == 30
    assert groups(make_documents(spark, rows), **options) == expected


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    base = generate_text(1, 200)
    rows = [
        (2, base),
        (2, base),
        (7, replace_words(base, [5], "e")),
        (2, generate_text(2, 9)),
        (None, None),
    ]
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_by_repr(deduped_df.select("doc_id", "text").collect()) == sort_by_repr(
        [rows[0], *rows[3:]]
    )


def test_empty_input_returns_no_groups(spark):
    assert groups(make_documents(spark, [])) == []


def test_duplicate_groups_query_matches_brute_force(spark, small):
    rows = queries.table(spark, small, "documents").select("doc_id", "text").collect()
    assert sort_by_repr(
        queries.duplicate_groups(spark, small).collect()
    ) == brute_force_near_duplicates(rows, 2)


def test_connected_components_are_independent_of_edge_partitioning(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(nodes[:25]),
        *((nodes[25], node) for node in nodes[26:55]),
    ]
    with temp_materializer(spark, "components") as materializer:
        roots = component_roots(
            create_small_dataframe(spark, edges, "a long, b long"), materializer, 20
        ).collect()
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(60, edges))
        if root < node
    ]
    assert sorted(map(tuple, roots)) == expected


@pytest.mark.parametrize("union", [5, 50, 5_000])
def test_densified_signatures_give_unbiased_jaccard_estimate(union):
    hashes = mix64(np.arange(200 * union)).reshape(200, union)
    set_size = union * 4 // 5
    offsets = sizes_to_offsets(np.full(200, set_size))
    left = signatures(hashes[:, :set_size].ravel(), offsets, 240)
    right = signatures(hashes[:, -set_size:].ravel(), offsets, 240)
    assert (left == right).mean() == pytest.approx(0.6, abs=0.01)


def test_drop_near_duplicates_shuffles_texts_and_retained_keys_once_each(
    spark, no_broadcasts
):
    docs = materialize(
        make_documents(
            spark, [(1, generate_text(1, 40))] * 50 + [(2, generate_text(2, 40))]
        ),
        "documents",
    )
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2]
