import numpy as np
import pytest
from pyspark.sql.functions import col, when

from newsift.llm import queries
from newsift.llm.kernels.mixture import fit_proportions
from newsift.llm.language import (
    fit_language_model,
    identify_languages,
    keep_known_languages,
)
from newsift.session import create_small_dataframe
from tests.helpers import index_by_key
from tests.llm.made_up import make_documents, generate_text, vocabulary

LANGUAGES = {
    "aa": vocabulary("aeioulmnrst"),
    "bb": vocabulary("aeiobdgklmé"),
    "cc": vocabulary("αβγδε"),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 300, words), lang)
        for lang, words in LANGUAGES.items()
        for n in range(20)
    ]
    rows += [(None, "aa"), ("123", "zz"), (generate_text(0, 50), None)]
    return fit_language_model(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA).repartition(3)
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    aa_text = generate_text(50, 700, LANGUAGES["aa"])
    bb_text = generate_text(51, 300, LANGUAGES["bb"])
    rows = [
        (1, f"{aa_text} {bb_text}"),
        (2, aa_text),
        (3, generate_text(52, 200_000, LANGUAGES["bb"])),
    ]
    results = index_by_key(
        identify_languages(make_documents(spark, rows), model), "doc_id"
    )
    aa_ratio = len(aa_text) / len((aa_text + bb_text).encode())
    assert dict(results[1].languages) == pytest.approx(
        {"aa": aa_ratio, "bb": 1 - aa_ratio}, abs=0.02
    )
    assert (results[1].lang_pred, results[1].score) == tuple(results[1].languages[0])
    assert [dict(results[n].languages) for n in (2, 3)] == [{"aa": 1.0}, {"bb": 1.0}]


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_zero(
    spark, model
):
    assert model.languages == ["aa", "bb", "cc"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 😀"),
        (4, "語彙" * 40),
        (None, "ΑΒΓ δε"),
        (None, "ΑΒΓ δε"),
    ]
    docs = make_documents(spark, rows)
    results = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert {(results[n].lang_pred, results[n].score) for n in (1, 2, 3)} == {
        ("und", 0.0)
    }
    assert results[4].lang_pred in model.languages and results[4].score == 0
    filtered_df = keep_known_languages(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None, None]
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    row = identify_languages(
        make_documents(spark, [(1, generate_text(1, 50))]), empty_model
    ).first()
    assert (row.lang_pred, row.score, row.languages) == ("und", 0.0, [])


def test_em_converges_to_grid_search_maximum():
    log_likelihoods = np.random.default_rng(0).normal(0, 3, (200, 2)) + [1, 0]
    grid = np.linspace(0, 1, 1001)
    grid_totals = np.log(np.exp(log_likelihoods) @ [grid, 1 - grid]).sum(axis=0)
    proportions, em_totals = fit_proportions(
        log_likelihoods, np.array([0, 200]), np.ones((1, 2), bool)
    )
    assert proportions[0, 0] == pytest.approx(grid[grid_totals.argmax()], abs=0.005)
    assert em_totals[0] == pytest.approx(grid_totals.max(), abs=0.01)


def test_identifies_held_out_documents_without_label_leakage(spark, medium, tmp_path):
    docs = queries.table(spark, medium, "documents")
    masked_lang = when(queries.held_out(3, 1), "xx").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    results = (
        queries.predicted_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in results if row.held_out]) > 0.98
    )
    assert len(results) == docs.count() and all(0 <= row.score <= 1 for row in results)
