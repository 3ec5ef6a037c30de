from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from newsift.llm import queries
from newsift.llm.frames import materialize
from newsift.session import create_small_dataframe
from tests.llm.made_up import (
    sort_by_repr,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(900, 60)
ITEM = generate_text(901, 30)
TEXTS = {n: generate_text(n, 200) for n in range(30)} | {
    40: None,
    41: "1234 ...",
    42: "語彙" * 200,
    50: generate_text(3, 200),
    51: replace_words(generate_text(4, 200), [100], "e"),
    60: f"{generate_text(60, 100)}<{PASSAGE}>",
    61: f"{generate_text(61, 100)}[{PASSAGE}]",
    70: f"{generate_text(70, 300)} {ITEM} {generate_text(71, 300)}",
    80: generate_text(80, 20_000),
    None: generate_text(81, 50),
}


def write_documents(spark, folder, texts):
    rows = [(n, text, None if n == 42 else "xx", None, None) for n, text in texts]
    with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_small_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    folder = write_documents(spark, tmp_path, [*TEXTS.items(), (0, TEXTS[0])])
    docs, expected = queries.table(spark, folder, "documents"), dict(TEXTS)
    input_dtypes, (*filters, (_, pack)) = docs.dtypes, corpus_pipeline.STAGES
    expected_changes = [
        ([40, 41, 42], {}),
        ([50, 51], {}),
        ([], {61: f"{generate_text(61, 100)}[]"}),
        ([70], {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        filters, expected_changes, strict=True
    ):
        docs = materialize(stage(spark, docs, folder), name)
        expected = {
            n: text for n, text in expected.items() if n not in dropped_ids
        } | updated_texts
        assert docs.dtypes == input_dtypes
        assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert docs.filter("n_chars = length(text)").count() == len(expected)

    ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    for piece in pack(spark, docs, folder).orderBy("start").collect():
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == {n: [*tokenizer.encode(text).ids, 1] for n, text in expected.items()}


def test_decontaminate_detects_items_partially_removed_by_passage_dedup(
    spark, tmp_path
):
    start = len(ITEM) // 2 - 25
    middle = ITEM[start : start + 50]
    remainder = ITEM[:start] + ITEM[start + 50 :]
    texts = [
        (1, f"{generate_text(1, 90)}<{middle}>"),
        (2, f"{generate_text(2, 90)} ({ITEM}) {generate_text(3, 90)}"),
    ]
    texts += [
        (2, generate_text(4, 90)),
        (3, f"{generate_text(5, 90)}[{ITEM}]"),
        (None, generate_text(6, 90)),
    ]
    folder = write_documents(spark, tmp_path, texts)
    docs = queries.table(spark, folder, "documents")
    deduped_df = materialize(
        corpus_pipeline.remove_duplicate_passages(spark, docs, folder), "cut"
    )
    assert any(f"({remainder})" in row.text for row in deduped_df.collect())

    clean_df = corpus_pipeline.decontaminate(spark, deduped_df, folder).select(
        "doc_id", "text"
    )
    expected = [texts[0], texts[2], (3, f"{generate_text(5, 90)}[]"), texts[4]]
    assert sort_by_repr(clean_df.collect()) == sort_by_repr(expected)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()
