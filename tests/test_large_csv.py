"""Test that block-wise and whole-file CSV reads return the same records. All files are synthetic."""

import csv
import io
import random
from collections import Counter

import pytest

from newsift.errors import InputError
from newsift.jobs.prepare import prepare
from newsift.plans import streams
from newsift.session import session_options
from newsift.sources import csv_files, scratch, uploads
from newsift.sources.corpora import LabelledFile
from newsift.sources.split_store import read_splits
from tests import brute_force


@pytest.fixture
def tiny_blocks(spark):
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        yield


def make_edge_case_csv(line_end, seed):
    """Build a CSV with quoted commas and newlines, stray quotes, and fields longer than a block."""
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["\ufefflabel", "text"])
    for i in range(150):
        text = "".join(
            rng.choices(['"', ",", "\n", "\n\n", "é", "a b"], k=rng.randint(0, 12))
        )
        writer.writerow([i % 2, "no quote here\n" * 80 if i % 60 == 7 else text])
        buffer.write(
            rng.choice(["", "", line_end, f'1,5" disk{line_end}', f"0,a,b{line_end}"])
        )
    return buffer.getvalue()


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]])
def test_block_and_whole_file_reads_handle_all_line_endings(
    spark, tmp_path, tiny_blocks, line_ends
):
    rng = random.Random(0)
    texts = ['"a\r\nb"', '"c\rd"', '"e ""f"",\r\r"', "plain", '5" disk', "\uffff"]
    lines = ["id,text", *(f"{i},{rng.choice(texts)}" for i in range(100))]
    content = "".join(
        line + rng.choice(line_ends) * rng.randint(1, 2) for line in lines
    )
    (tmp_path / "a.csv").write_bytes(content.encode("utf-8-sig"))
    _, *expected = map(
        tuple, filter(None, csv.reader(io.StringIO(content, newline="")))
    )
    for limit in (0, None):
        df = csv_files.read_csv(spark, str(tmp_path), one_row_bytes=limit)
        assert sorted(df.select("id", "text").collect()) == sorted(expected)


@pytest.mark.parametrize("limit", [0, csv_files.ONE_ROW_BYTES])
def test_unclosed_quote_quarantines_one_record_and_leaves_no_scratch_files(
    spark, tmp_path, monkeypatch, tiny_blocks, limit
):
    (tmp_path / "a.csv").write_text(
        'text,label\n"a\nb",1\n"open,1\n' + "sound,0\n" * 200
    )
    monkeypatch.setattr(csv_files, "ONE_ROW_BYTES", limit)
    monkeypatch.setattr(scratch, "shared_root", lambda spark: str(tmp_path / "shared"))
    prepared = prepare(
        spark, LabelledFile(str(tmp_path / "a.csv")), str(tmp_path / "out")
    )
    quarantined = prepared.quarantined.select(
        "record_no", "problem", "raw_record"
    ).collect()
    assert quarantined == [(2, "unclosed_quote", '"open,1')]
    assert sum(prepared.counts.values()) == 202
    assert not list((tmp_path / "shared").rglob("*.parquet"))


def test_upload_block_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, tiny_blocks
):
    contents = [
        make_edge_case_csv("\n", 0),
        make_edge_case_csv("\r\n", 1),
        "text,label\nsmall,1\n",
    ]
    for i, content in enumerate([*contents, "text,rating\n" + "unusable,3\n" * 50]):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    whole_file_rows = uploads.read_uploads(spark, str(tmp_path)).collect()
    monkeypatch.setattr(uploads, "ONE_ROW_BYTES", 100)
    block_rows = uploads.read_uploads(spark, str(tmp_path)).collect()
    assert Counter(block_rows) == Counter(whole_file_rows)
    expected = [
        record
        for content in contents
        for record in brute_force.parse_upload_records(content)[0]
    ]
    assert Counter(
        (r.text, r.label) for r in block_rows if r.problem is None
    ) == Counter(expected)


def test_labelled_file_block_read_produces_same_splits(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.csv").write_bytes(make_edge_case_csv("\n", 2).encode())
    (tmp_path / "in" / "small.csv").write_text("label,text\n1,small\n")

    def run_prepare(name):
        counts = prepare(
            spark, LabelledFile(str(tmp_path / "in")), str(tmp_path / name)
        ).counts
        return counts, sorted(read_splits(spark, str(tmp_path / name)).collect())

    whole_file_result = run_prepare("whole")
    monkeypatch.setattr(csv_files, "ONE_ROW_BYTES", 100)
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert run_prepare("blocks") == whole_file_result


def test_large_files_with_mismatched_headers_raise(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("text,label\nx,1\n")
    (tmp_path / "b.csv").write_text("label,text\n1,x\n")
    monkeypatch.setattr(csv_files, "ONE_ROW_BYTES", 1)
    with pytest.raises(InputError, match="one header"):
        csv_files.read_csv(spark, str(tmp_path))


def test_upload_stream_ingests_large_files(spark, awkward, monkeypatch):
    whole_file_rows = sorted(streams.stream_ingest_uploads(spark, awkward).collect())
    monkeypatch.setattr(uploads, "ONE_ROW_BYTES", 20)
    assert (
        sorted(streams.stream_ingest_uploads(spark, awkward).collect())
        == whole_file_rows
    )
