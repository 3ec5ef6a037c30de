import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from newsift.llm.frames import with_text_columns, temp_materializer
from newsift.llm.kernels.arrays import bounded_slices, merge_spans
from newsift.llm.kernels.texts import Texts, as_strings
from newsift.sources import files
from tests.helpers import get_physical_plan
from tests.llm.made_up import make_documents

TEXTS = st.lists(st.none() | st.text("aB é\t\n\x00\xa0", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    words = Texts.of(pa.array(texts, pa.string())).ascii_lower().words()
    hashes, offsets = words.shingles(width)
    expected = []
    for text in texts:
        tokens = re.findall(r"[^ \t-\r]+", (text or "").replace("B", "b"))
        shingle_count = max(len(tokens) - width + 1, 1) if tokens else 0
        expected.append(
            [tuple(tokens[start : start + width]) for start in range(shingle_count)]
        )
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert len(set(hashes)) == len(set(shingles)) == len(set(zip(hashes, shingles)))
    assert np.diff(words.shingle_sets(width)[1]).tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected
    ]


def test_case_and_punctuation_folding_preserves_byte_offsets():
    folded = Texts.of(pa.array(["ÉTÉ, «Мир»—Ω9。語"])).folded()
    assert folded.data.tobytes().decode() == "été    мир     ω9   語"


def test_malformed_bytes_become_replacement_characters():
    assert as_strings(pa.array([b"a\xffb", None])).to_pylist() == ["a�b", ""]


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 4, 1]), np.array([10, 4, 6, 2]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [6, 10])


def test_oversized_item_gets_separate_slice():
    slices = bounded_slices(np.array([2, 2, 9, 1]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_added_columns_overwrite_existing_columns_and_are_computed_once(spark):
    docs = make_documents(spark, [(1, "abc"), (2, None)])
    with_size_df = with_text_columns(
        docs, "SIZE long", lambda batch: [np.diff(Texts.of(batch).offsets)]
    )
    non_empty_df = with_size_df.filter(col("size") > 0)
    (row,) = non_empty_df.collect()
    assert (row.doc_id, row.SIZE, row["odd.`name"]) == (1, 3, "extra")
    assert len(with_size_df.columns) == len(docs.columns)
    assert (
        get_physical_plan(non_empty_df)
        .split("Initial Plan")[0]
        .count("ArrowEvalPython")
        == 1
    )


def test_temp_materializer_deletes_tables_on_exit(spark):
    with temp_materializer(spark, "trial") as materialize:
        path, *_ = materialize(spark.range(3)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
