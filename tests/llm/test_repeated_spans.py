import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsift.llm import queries
from newsift.llm.kernels import loser_tree
from newsift.llm.kernels.anchors import AnchorLayout
from newsift.llm.kernels.arrays import sizes_to_offsets, concat_ranges
from newsift.llm.kernels.parcels import RoutingGrid
from newsift.llm.kernels.texts import Texts
from newsift.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tests.llm.made_up import sort_by_repr, make_documents, replace_words, generate_text


def brute_force_repeated_spans(rows, window_size):
    """Return ``(doc_id, n_bytes, removed spans, kept bytes)`` rows by tracking all earlier windows."""
    seen_windows, results = set(), []

    def sort_key(row):
        return math.inf if row[0] is None else row[0]

    for _, group in itertools.groupby(sorted(rows, key=sort_key), sort_key):
        group_windows = set()
        for doc_id, text in group:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - window_size + 1):
                group_windows.add(window := data[start : start + window_size])
                if window in seen_windows:
                    duplicate_mask[start : start + window_size] = b"\1" * window_size
            spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
            kept_bytes = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            )
            results.append((doc_id, len(data), spans, kept_bytes))
        seen_windows |= group_windows
    return sort_by_repr(results)


def collect_repeated_spans(docs, **options):
    rows = find_repeated_spans(docs, **options).collect()
    assert {row.shard for row in rows} <= {"extra"}
    return sort_by_repr(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def make_edge_case_rows():
    base_text = generate_text(1, 300)
    boilerplate = generate_text(2, 14)
    long_text = generate_text(3, 30_000)
    rows = [
        (5, base_text),
        (4, replace_words(base_text, range(0, 300, 13), "e")),
        (6, base_text),
        (6, base_text),
        (-7, long_text),
    ]
    rows += [
        (8, None),
        (9, ""),
        (None, base_text + " own"),
        (None, generate_text(4, 40)),
        (None, generate_text(4, 40)),
    ]
    rows += [
        (10, "<" + long_text[500:549] + ">"),
        (11, "<" + long_text[131_050:131_100] + ">"),
    ]
    rows += [
        (12, "é" * 90),
        (13, "a" + "é" * 25),
        (14, "\0" * 70),
        (15, "\0" * 50),
        (16, "x" * 49),
    ]
    rows += [
        (20, generate_text(5, 9)[:30]),
        (21, generate_text(5, 20)[30:]),
        (22, generate_text(5, 20)[:70]),
    ]
    return rows + [
        (100 + n, f"{generate_text(n, 3)} {boilerplate} {generate_text(n + 999, 3)}")
        for n in range(900)
    ]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 60_000, "fan_out": 3}])
def test_edge_cases_match_brute_force_across_routing_grids(spark, options):
    rows = make_edge_case_rows()
    assert collect_repeated_spans(
        make_documents(spark, rows), **options
    ) == brute_force_repeated_spans(rows, 50)


@pytest.mark.parametrize("length", [1, 16])
def test_low_entropy_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(120)]
    result = collect_repeated_spans(
        make_documents(spark, rows), min_bytes=length, shard_bytes=12_000
    )
    assert result == brute_force_repeated_spans(rows, length)


def test_skewed_duplicate_rows_match_brute_force(spark):
    rows = (
        make_edge_case_rows()
        + [(6, generate_text(1, 300))] * 500
        + [(None, None), (7, generate_text(7, 40))] * 20
    )
    assert collect_repeated_spans(
        make_documents(spark, rows), shard_bytes=60_000
    ) == brute_force_repeated_spans(rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert collect_repeated_spans(make_documents(spark, [])) == []


def test_removal_preserves_columns_and_character_boundaries(spark):
    shared_text = generate_text(1, 30)
    docs = make_documents(
        spark,
        [
            (1, shared_text + "é"),
            (2, f"own {shared_text}è!"),
            (3, shared_text),
            (4, None),
        ],
    )
    cleaned_df = remove_repeated_spans(docs)
    assert cleaned_df.columns == docs.columns
    texts = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert texts == {1: shared_text + "é", 2: "own !", 4: None}


def test_partial_utf8_sequences_do_not_merge_into_new_character(spark):
    # The leading non-ASCII characters share their last UTF-8 byte; the emoji share their first bytes.
    shared_text = generate_text(1, 30)
    docs = make_documents(spark, [(1, f"é{shared_text}😀"), (2, f"a©{shared_text}😁b")])
    assert remove_repeated_spans(docs).filter("doc_id = 2").first().text == "ab"


def test_stored_documents_match_brute_force(spark, small):
    rows = queries.table(spark, small, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeated_spans(rows, 50)
    ]
    assert sort_by_repr(
        queries.repeat_removal_summary(spark, small).collect()
    ) == sort_by_repr(expected)


@given(st.lists(st.integers(0, 150), min_size=1, max_size=9), st.integers(0, 99))
@settings(deadline=None, max_examples=50)
def test_front_coded_runs_merge_into_sorted_order(sizes, seed):
    rng = np.random.default_rng(seed)
    runs = [(rng.random((size, 24)) < 0.08).astype(np.uint8) * 200 for size in sizes]
    runs = [run[np.argsort(loser_tree.as_sortable(run))] for run in runs]
    prefix_lengths = np.concatenate(
        [loser_tree.common_prefix_lengths(run) for run in runs]
    )
    suffixes, _ = loser_tree.front_encode(np.vstack(runs), prefix_lengths)
    keys = loser_tree.front_decode(suffixes, prefix_lengths, 24)
    assert (keys == np.vstack(runs)).all()

    order, merged_prefix_lengths = loser_tree.merge_runs(
        keys, prefix_lengths, sizes_to_offsets(sizes)
    )
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())
    assert (
        merged_prefix_lengths == loser_tree.common_prefix_lengths(keys[order])
    ).all()


def test_anchor_segments_cover_each_window_exactly_once():
    texts = Texts.of(
        pa.array([generate_text(1, 45_000), "short", generate_text(2, 50)])
    )
    segments = AnchorLayout.for_windows(50).stretches(texts)
    windows = concat_ranges(segments["first"], segments["windows"].astype(int))
    assert (
        windows
        == concat_ranges(texts.offsets[:-1], (np.diff(texts.offsets) - 49).clip(0))
    ).all()
    assert len(segments) < len(windows) / 10


def test_routing_reaches_target_shard_with_bounded_fan_out():
    grid = RoutingGrid.holding(20_000_000, 512)
    assert (grid.hops, grid.shards >= 20_000_000) == (3, True)
    current_shard = 12_345_678
    target_shards = np.array([19_999_999])
    for hop in range(grid.hops):
        assert (
            len(set(grid.next_stop(current_shard, np.arange(0, grid.shards, 997), hop)))
            <= 512
        )
        current_shard = int(grid.next_stop(current_shard, target_shards, hop)[0])
    assert current_shard == target_shards[0]
