import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsift.llm import queries
from newsift.llm.kernels.cutting_stock import (
    best_pattern,
    cutting_plan,
    solve_relaxation,
)
from newsift.llm.kernels.token_ids import Encoder
from newsift.llm.packing import assemble_sequences, pack_documents
from tests.llm.made_up import make_documents, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    """Return an encoder with a tiny cache to force hash collisions and frequent resets."""
    return Encoder(tokenizer.to_str(), cache_bits=4)


def encode_token_bytes(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def compute_padding_ratio(pieces, max_length):
    """Return the padding ratio, asserting each sequence is contiguous and within max_length."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= max_length
    return 1 - sum(end_offsets.values()) / (max_length * len(end_offsets))


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, no_broadcasts
):
    rows = [(n, generate_text(n, n % 70)) for n in range(200)]
    rows += [
        (300, None),
        (301, " \n"),
        (302, generate_text(1, 9_000)),
        (None, "<|endoftext|> ΟΔΟΣ 😀"),
    ]
    packed_df = pack_documents(
        make_documents(spark, [*rows, rows[5]]), queries.get_tokenizer_path(), 1, 100
    )
    pieces = packed_df.collect()
    assert compute_padding_ratio(pieces, 100) < 0.02

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 0, 100).collect()
    }
    assert {len(ids) // 4 for ids in sequences.values()} <= {
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        100,
    }
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        reconstructed[piece.doc_id] += sequence[4 * piece.offset :][: 4 * piece.length]
    expected = {doc_id: encode_token_bytes(tokenizer, text) for doc_id, text in rows}
    assert sorted(reconstructed.pop(5)) == sorted(2 * expected.pop(5))
    assert reconstructed == expected


@pytest.mark.parametrize(("words", "count"), [(1_100, 150), (0, 20_000)])
def test_splits_poorly_fitting_documents_to_limit_padding(spark, words, count):
    docs = make_documents(spark, [(n, "a " * words) for n in range(count)])
    pieces = pack_documents(docs, queries.get_tokenizer_path(), 1).collect()
    assert compute_padding_ratio(pieces, 2048) < 0.025
    assert sum(len(piece.ids) for piece in pieces) == 4 * count * (words + 1)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), queries.get_tokenizer_path(), 1
    ).isEmpty()


def test_packed_pieces_cover_each_document_exactly(spark, small, tokenizer):
    docs = queries.table(spark, small, "documents").collect()
    expected = {doc.doc_id: encode_token_bytes(tokenizer, doc.text) for doc in docs}
    pieces = queries.packed_pieces(spark, small).collect()
    covered_bytes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (4 * piece.start, 4 * piece.doc_tokens) == (
            covered_bytes[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start :][: 4 * piece.length])
        covered_bytes[piece.doc_id] += 4 * piece.length
    assert covered_bytes == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert compute_padding_ratio(pieces, 2048) < 0.025


@given(
    st.lists(
        st.text() | st.text("a'sΣİ1.́ \t\n\x0b\x1c\x85\xa0"), min_size=1, max_size=4
    )
)
@settings(deadline=None)
def test_cached_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.is_by_word
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array(["two  words\n"]))
    assert ids.tolist() == tokenizer.encode("two  words\n").ids


@given(st.lists(st.floats(-1, 1), min_size=1, max_size=6))
@settings(deadline=None)
def test_knapsack_finds_highest_value_pattern(prices):
    sizes = np.arange(1, len(prices) + 1)
    patterns = itertools.product(*(range(len(prices) // size + 1) for size in sizes))
    max_value = max(
        np.dot(counts, prices) for counts in patterns if counts @ sizes <= len(prices)
    )
    pattern = best_pattern(np.array(prices))
    assert pattern @ sizes <= len(prices) and pattern @ prices == pytest.approx(
        max_value
    )


def test_column_generation_beats_first_fit():
    # On these sizes, first-fit decreasing uses 11 bins for every 9 in the optimal packing.
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = np.array([6, 6, 6, 12]) * 10**9
    assert solve_relaxation(demand)[1].sum() == pytest.approx(9e9)
    plan = cutting_plan(demand)
    assert sum(num_bins for _, num_bins in plan) <= 9 * 10**9 + 2
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()
