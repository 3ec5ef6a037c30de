"""Test CSV sources, the split store and the prepare job. The malformed files are synthetic."""

import random
from collections import Counter

import pytest

from newsift.errors import InputError
from newsift.jobs.prepare import prepare
from newsift.operators.corpus import filter_split
from newsift.plans import preparation
from newsift.session import create_small_dataframe
from newsift.settings import SplitSettings
from newsift.sources.corpora import ClassFiles, LabelledFile, UploadFolder
from newsift.sources.csv_files import read_csv
from newsift.sources.split_store import read_splits, write_splits
from newsift.sources.uploads import read_uploads
from tests import brute_force
from tests.awkward_tables import UPLOADS
from tests.helpers import index_by_key, read_json


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def assert_stratified(rows):
    counts = Counter((row.label, row.split) for row in rows)
    assert counts == brute_force.expected_split_counts(row.label for row in rows)


def iter_uploaded_records(folder):
    for upload in brute_force.table(folder, "upload_files"):
        records, _ = brute_force.parse_upload_records(upload.content) or ([], 0)
        yield from ((upload.file_id, *record) for record in records)


def test_class_files_produce_stratified_splits(spark, folder):
    rows = index_by_key(
        preparation.prepare_class_files(spark, folder), "label", "article_id"
    )
    assert {
        key: row.text for key, row in rows.items()
    } == brute_force.load_article_texts(folder)
    assert_stratified(rows.values())


def test_articles_without_ids_are_numbered_in_file_order(spark, folder):
    rows = index_by_key(
        preparation.prepare_files_without_ids(spark, folder), "record_no"
    )
    articles = [
        (label, text)
        for (label, _), text in brute_force.load_article_texts(folder).items()
    ]
    assert {key: (r.label, r.text) for key, r in rows.items()} == dict(
        enumerate(articles, start=1)
    )
    assert_stratified(rows.values())


@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_class_files,
        preparation.prepare_files_without_ids,
        preparation.prepare_uploaded_files,
        preparation.prepare_capped_corpus,
        preparation.csv_scan,
        preparation.sample_exact,
    ],
)
def test_empty_sources_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_labelled_file_produces_stratified_splits(spark, folder):
    rows = index_by_key(preparation.prepare_labelled_file(spark, folder), "row_id")
    assert {
        key: (r.text, r.label) for key, r in rows.items()
    } == brute_force.load_valid_claims(folder)
    assert_stratified(rows.values())


def test_upload_parsing_matches_reference_csv_parser(spark, folder):
    rows = preparation.csv_scan(spark, folder).collect()
    assert Counter(map(tuple, rows)) == Counter(iter_uploaded_records(folder))


def test_uploads_produce_deterministic_stratified_splits(spark, folder):
    rows = preparation.prepare_uploaded_files(spark, folder).collect()
    labelled = (
        (i, text, brute_force.label_of(raw))
        for i, text, raw in iter_uploaded_records(folder)
    )
    valid_records = [
        record for record in labelled if record[1] is not None and record[2] in (0, 1)
    ]
    assert Counter(row[:3] for row in rows) == Counter(valid_records)
    assert_stratified(rows)
    assert Counter(
        preparation.prepare_uploaded_files(spark, folder).collect()
    ) == Counter(rows)


def test_sample_cap_is_applied_before_dropping_nulls(spark, folder):
    rows = index_by_key(preparation.prepare_capped_corpus(spark, folder), "row_id")
    claims = brute_force.table(folder, "labelled_claims")
    labels = {claim.row_id: brute_force.label_of(claim.verdict) for claim in claims}
    valid_claims = brute_force.load_valid_claims(folder)
    assert len(rows) == min(500, sum(label != "invalid" for label in labels.values()))
    for key, row in rows.items():
        assert row.label == labels[key]
        assert row.kept == (key in valid_claims) == (row.split is not None)
    assert_stratified([row for row in rows.values() if row.kept])


def test_read_csv_handles_quotes_newlines_and_null_markers(spark, tmp_path):
    df = read_csv(spark, write_file(tmp_path / "a.csv", UPLOADS[0]), {"label": "int"})
    expected = [
        ('a "q", b\nline2', 1),
        ("back\\", 0),
        (None, 1),
        (None, 0),
        ("  pad  ", 1),
    ]
    assert [tuple(row) for row in df.select("text", "label").collect()] == expected


@pytest.mark.parametrize("one_row_bytes", [0, None])
def test_read_csv_tolerates_unnamed_and_duplicate_columns(
    spark, tmp_path, one_row_bytes
):
    path = write_file(tmp_path / "a.csv", ",text,note,note,label\n0,a,b,c,1\n")
    df = read_csv(spark, path, one_row_bytes=one_row_bytes)
    assert df.select("text", "label", "problem").collect() == [("a", "1", None)]


def test_read_csv_flags_extra_fields_but_not_missing_fields(spark, tmp_path):
    flag_by_suffix = {"": False, ",1": False, ",1,": True, ",1,,x": True}
    text = "a,\n" * 70
    lines = [
        f'{i},"{text}"{suffix}' for i, suffix in enumerate(list(flag_by_suffix) * 5000)
    ]
    df = read_csv(
        spark,
        write_file(tmp_path / "a.csv", "\r\n\r\n".join(["id,text,label", *lines])),
    )
    flags = df.selectExpr("int(id)", "problem IS NOT NULL").collect()
    assert sorted(flags) == list(enumerate(list(flag_by_suffix.values()) * 5000))


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    write_file(tmp_path / "broken.csv", 'text,label\n"never closed,1\nx\ry,0\n')
    write_file(tmp_path / "sound.csv", 'text,label\n5" disk,1\n"b",0\n')
    valid_df = read_uploads(spark, str(tmp_path)).filter("file_name = 'sound.csv'")
    assert sorted(valid_df.select("record_no", "text").collect()) == [
        (1, '5" disk'),
        (2, "b"),
    ]


def test_split_store_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(0)
    characters = [*'",\n\r\\ \ta#\x00\ufeff\u2028é\x1f', "\r\n", '""']
    texts = ["".join(rng.choices(characters, k=rng.randint(1, 7))) for _ in range(5000)]
    rows = [(i, text, i % 2, "test") for i, text in enumerate(texts)]
    corpus_df = create_small_dataframe(
        spark, rows, "id int, text string, label int, split string"
    )
    write_splits(corpus_df, ["id"], str(tmp_path))
    assert sorted(read_splits(spark, str(tmp_path)).collect()) == rows


def test_write_overwrites_all_splits_and_filtered_read_prunes_partitions(
    spark, tmp_path
):
    schema = "id int, text string, label int, split string"
    write_splits(
        create_small_dataframe(spark, [(1, "old", 0, "val")], schema),
        ["id"],
        str(tmp_path),
    )
    rows = [(2, "new", 0, "train"), (3, "new", 1, "test")]
    write_splits(create_small_dataframe(spark, rows, schema), ["id"], str(tmp_path))
    assert sorted(read_splits(spark, str(tmp_path)).collect()) == rows
    assert len(list(tmp_path.glob("_replaced/splits-*/split=val/*.csv"))) == 1
    write_file(tmp_path / "splits" / "split=train" / "junk.csv", "not,the,header\n")
    test_df = filter_split(read_splits(spark, str(tmp_path), spread=True), "test")
    assert test_df.collect() == [(3, "new", 1)]


def test_plain_split_files_are_read_with_numbered_records(spark, tmp_path):
    write_file(tmp_path / "train.csv", "text,label\nsame,0\nsame,0\n")
    write_file(tmp_path / "test.csv", "label,text\n1,other\n")
    expected = [
        (1, "other", 1, "test"),
        (2, "same", 0, "train"),
        (3, "same", 0, "train"),
    ]
    assert sorted(read_splits(spark, str(tmp_path)).collect()) == expected


def test_invalid_records_in_plain_split_files_are_logged_and_quarantined(
    spark, tmp_path, caplog
):
    write_file(
        tmp_path / "train.csv", "text,label\nfine,1.0\nlong,0,extra\nodd,maybe\n"
    )
    assert read_splits(spark, str(tmp_path)).collect() == [(1, "fine", 1, "train")]
    count, _, quarantine_path = caplog.records[-1].args
    problems = {row.problem for row in spark.read.parquet(quarantine_path).collect()}
    assert (count, problems) == (2, {"too_many_fields", "invalid_label"})


def test_output_row_counts_reconcile_with_input(spark, tmp_path):
    valid_lines = [f"copy,{i % 2}" for i in range(20)]
    lines = [
        "body,rating",
        *valid_lines,
        "NA,1",
        "no label,",
        "odd,maybe",
        "long,1,extra",
    ]
    source = LabelledFile(
        write_file(tmp_path / "in.csv", "\r\n".join(lines)), "body", "rating"
    )
    out = tmp_path / "out"
    write_file(out / "notes.txt", "not ours")
    prepared = prepare(spark, source, str(out))
    expected = {
        "train": 14,
        "val": 3,
        "test": 3,
        "dropped": 2,
        "quarantined": 2,
        "not_drawn": 0,
    }
    assert prepared.counts == read_json(out / "report.json") == expected
    assert sorted(r.record_no for r in read_splits(spark, str(out)).collect()) == list(
        range(1, 21)
    )
    assert sorted(row.record_no for row in prepared.dropped.collect()) == [21, 22]
    problems = {row.record_no: row.problem for row in prepared.quarantined.collect()}
    assert problems == {23: "invalid_label", 24: "too_many_fields"}

    capped_counts = prepare(
        spark, source, str(out), SplitSettings(max_samples=10)
    ).counts
    assert capped_counts["not_drawn"] == 12 and sum(capped_counts.values()) == 24
    assert read_splits(spark, str(out)).count() == 10 - capped_counts["dropped"]
    assert (out / "notes.txt").exists()


def test_invalid_uploads_are_quarantined_with_reason(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", "text,rating\nx,1\n")
    write_file(tmp_path / "in" / "b.csv", "text,label\nx,1\ny,1,extra\nz,7\n")
    write_file(tmp_path / "in" / "c.csv", "")
    write_file(tmp_path / "in" / "_SUCCESS", "")
    prepared = prepare(spark, UploadFolder(str(tmp_path / "in")), str(tmp_path / "out"))
    assert set(
        prepared.quarantined.select("file_name", "record_no", "problem").collect()
    ) == {
        ("a.csv", None, "unusable_file"),
        ("b.csv", 2, "too_many_fields"),
        ("b.csv", 3, "invalid_label"),
        ("c.csv", None, "unusable_file"),
    }


def test_class_files_support_different_schemas_and_missing_ids(spark, tmp_path):
    fake_path = write_file(tmp_path / "fake.csv", "subject,title,date\nS,T,D\nS,T,D\n")
    real_path = write_file(
        tmp_path / "real.csv", "headline,views,checked,body\nH,3,True,B\n7,NA,false,\n"
    )
    prepare(spark, ClassFiles(fake_path, real_path), str(tmp_path / "out"))
    rows = read_splits(spark, str(tmp_path / "out")).select("label", "text").collect()
    assert sorted(rows) == [(0, "T S"), (0, "T S"), (1, "7 nan"), (1, "H B")]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"label_column": "verdict"}, "no column.*verdict"),
        ({"id_column": "id"}, "repeat an id"),
    ],
)
def test_invalid_sources_raise_input_error(spark, tmp_path, options, message):
    path = write_file(tmp_path / "in.csv", "id,text,label\n1,a,0\n1,b,1\n")
    with pytest.raises(InputError, match=message):
        prepare(spark, LabelledFile(path, **options), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_inputs_raise_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no CSV data"):
        prepare(spark, LabelledFile(str(tmp_path / "absent.csv")), str(tmp_path))
    with pytest.raises(InputError, match="no prepared splits"):
        read_splits(spark, str(tmp_path))
