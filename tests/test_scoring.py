"""Tests for saving, loading, scoring and comparing models."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from newsift.errors import InputError, ModelNotFoundError
from newsift.jobs.evaluate import evaluate
from newsift.jobs.predict import REQUEST_SCHEMA, run_batch_predictions
from newsift.models import (
    BERT,
    GLOVE,
    MODEL_NAMES,
    TFIDF,
    ModelStore,
    WordVectorClassifier,
)
from newsift.models.sequence import SequenceClassifier
from newsift.operators.network import Encoder
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.word_vectors import WordVectors
from newsift.plans import evaluation, scoring, sequences, streams
from newsift.plans.tables import Tables
from newsift.session import create_small_dataframe
from tests import awkward_tables, brute_force
from tests.helpers import evaluate_expression, index_by_key, read_json


def assert_predictions_match(rows, folder, model_name, texts):
    margins = brute_force.compute_saved_model_margins(folder, model_name, texts)
    assert [row.prediction for row in rows] == list(margins > 0)
    confidence = brute_force.sigmoid(abs(margins))
    np.testing.assert_allclose([row.score for row in rows], confidence, atol=1e-5)


def get_test_correctness(folder, model_name):
    test_docs = brute_force.corpus(folder, "test", labelled=True)
    predicted_real = (
        brute_force.compute_saved_model_margins(
            folder, model_name, [row.text for row in test_docs]
        )
        > 0
    )
    return predicted_real == [row.label for row in test_docs]


def write_tables_with_models(folder, source_folder, *model_names):
    rows = [
        tuple(vars(brute_force.load_saved_model(source_folder, name)).values())
        for name in model_names
    ]
    unknown_model_row = ("some_other_model", 0.0, [], "", 0, b"")
    return awkward_tables.write(
        folder, like=source_folder, saved_models=[*rows, unknown_model_row]
    )


def make_toy_vectors(spark, vector):
    vectors_df = create_small_dataframe(
        spark, [("a", vector)], "word string, vector array<float>"
    )
    return WordVectors.checked(vectors_df, "toy")


def test_sequence_predictions(spark, folder):
    rows = index_by_key(scoring.predict_sequence(spark, folder), "request_id")
    requests = brute_force.requests(folder)
    assert rows.keys() == requests.keys()
    assert_predictions_match(
        rows.values(), folder, BERT, [requests[key].text for key in rows]
    )
    assert all(
        row.label_name == ["FAKE", "REAL"][row.prediction] for row in rows.values()
    )


@pytest.mark.parametrize(
    "query", [scoring.predict_by_requested_model, streams.stream_predict]
)
def test_each_request_gets_one_result_from_requested_model(spark, folder, query):
    rows = index_by_key(query(spark, folder), "request_id")
    requests = brute_force.requests(folder)
    assert rows.keys() == requests.keys()
    for key, request in requests.items():
        model = "tfidf" if request.model is None else request.model
        if model not in ("tfidf", "bert"):
            assert rows[key][1:] == (model, "unknown_model", None, None, None)
        elif request.text is None:
            assert rows[key][1:] == (model, "no_text", None, None, None)
        else:
            assert rows[key][1:3] == (model, "scored")
    for alias, name in {"tfidf": TFIDF, "bert": BERT}.items():
        scored = [row for row in rows.values() if row[1:3] == (alias, "scored")]
        assert_predictions_match(
            scored, folder, name, [requests[row.request_id].text for row in scored]
        )


def test_save_and_load_preserves_predictions(spark, folder):
    rows = index_by_key(
        scoring.model_store_reload(spark, folder), "model_name", "doc_id"
    )
    val_docs = brute_force.corpus(folder, "val")
    assert len(rows) == 3 * len(val_docs)
    for name in MODEL_NAMES:
        assert_predictions_match(
            [rows[name, r.doc_id] for r in val_docs],
            folder,
            name,
            [r.text for r in val_docs],
        )


def test_saved_models_are_compared_on_the_same_rows(spark, folder):
    rows = index_by_key(
        evaluation.evaluate_saved_models(spark, folder), "model_name", "class_name"
    )
    labels = np.array(
        [row.label for row in brute_force.corpus(folder, "test", labelled=True)]
    )
    assert len(rows) == 12
    for name in MODEL_NAMES:
        is_correct = get_test_correctness(folder, name)
        assert rows[name, "macro avg"][-2:] == (
            len(labels),
            pytest.approx(is_correct.mean()),
        )
        for label, class_name in enumerate(["FAKE", "REAL"]):
            assert rows[name, class_name].recall == pytest.approx(
                is_correct[labels == label].mean()
            )


def test_model_agreement(spark, folder):
    is_correct = {name: get_test_correctness(folder, name) for name in MODEL_NAMES}
    expected = []
    for a, b in combinations(sorted(MODEL_NAMES), 2):
        contingency = Counter(zip(is_correct[a], is_correct[b]))
        counts = [
            contingency[1, 1],
            contingency[1, 0],
            contingency[0, 1],
            contingency[0, 0],
        ]
        expected.append(
            (a, b, *counts, pytest.approx(np.mean(is_correct[a] == is_correct[b])))
        )
    assert sorted(evaluation.model_agreement(spark, folder).collect()) == expected


@pytest.mark.parametrize("names", [(), (GLOVE,)])
def test_missing_models_are_skipped_in_comparisons(spark, small, tmp_path, names):
    folder = write_tables_with_models(tmp_path, small, *names)
    for query in (evaluation.evaluate_saved_models, scoring.model_store_reload):
        assert {row.model_name for row in query(spark, folder).collect()} == set(names)
    assert evaluation.model_agreement(spark, folder).collect() == []


@pytest.mark.parametrize(
    "query", [evaluation.evaluate_saved_models, evaluation.model_agreement]
)
def test_comparison_is_empty_without_test_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        scoring.predict_tfidf,
        scoring.predict_word_vectors,
        scoring.predict_sequence,
        sequences.encoder_vectors,
    ],
)
def test_missing_required_model_raises(spark, small, tmp_path, query):
    with pytest.raises(ModelNotFoundError):
        query(spark, write_tables_with_models(tmp_path, small))


def test_summary_is_keyed_by_model_and_skipped_models_are_reported(
    spark, small, tmp_path, caplog
):
    tables = Tables(spark, small)
    store = tables.registry().export(str(tmp_path / "models"), (TFIDF,))
    (tmp_path / "models" / BERT).mkdir()
    result = evaluate(tables.splits(), store, str(tmp_path / "new" / "reports"))
    summary = read_json(tmp_path / "new" / "reports" / "evaluation_summary.json")
    assert result.skipped == [GLOVE, BERT] and caplog.text.count("skipped") == 2
    assert list(summary) == [TFIDF] and list(summary[TFIDF]) == ["accuracy", "report"]
    assert summary[TFIDF]["accuracy"] == pytest.approx(
        get_test_correctness(small, TFIDF).mean()
    )


def test_missing_model_raises_only_when_needed_for_scoring(spark, small, tmp_path):
    store = Tables(spark, small).registry().export(str(tmp_path / "models"), (TFIDF,))
    rows = [(1, None, "a"), (2, "bert", None), (3, "bert", "a")]
    requests_df = create_small_dataframe(spark, rows, REQUEST_SCHEMA)
    results_df = run_batch_predictions(
        requests_df.filter("request_id < 3"), store, str(tmp_path / "out")
    )
    assert dict(results_df.select("request_id", "status").collect()) == {
        1: "scored",
        2: "no_text",
    }
    with pytest.raises(ModelNotFoundError, match="bert"):
        run_batch_predictions(requests_df, store, str(tmp_path / "out"))


def test_save_overwrites_and_load_validates_dimension(spark, tmp_path):
    vectors = make_toy_vectors(spark, [1.0, 2.0])
    store = ModelStore(spark, str(tmp_path), vectors)
    store.save(GLOVE, WordVectorClassifier(vectors, [9.0, 9.0], 9.0))
    (tmp_path / GLOVE / "metrics.json").write_text("{}")
    store.save(GLOVE, WordVectorClassifier(vectors, [0.5, -1.0], 0.25))
    assert not (tmp_path / GLOVE / "metrics.json").exists()
    df = create_small_dataframe(spark, [(1, "a"), (2, None)], "id int, text string")
    assert sorted(store.load(GLOVE).margins(df).collect()) == [(1, -1.25), (2, 0.25)]
    assert read_json(tmp_path / GLOVE / "vector_info.json") == {
        "vector_name": "toy",
        "dim": 2,
    }
    with pytest.raises(InputError, match="dimension 2"):
        ModelStore(spark, str(tmp_path), make_toy_vectors(spark, [1.0])).load(GLOVE)


def test_failed_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    vectors = make_toy_vectors(spark, [1.0])
    store = ModelStore(spark, str(tmp_path), vectors)
    model = WordVectorClassifier(vectors, [1.0], 0.0)
    store.save(GLOVE, model)

    def raise_disk_full(*args):
        raise OSError("the disk is full")

    monkeypatch.setattr(WordVectorClassifier, "write_parts", raise_disk_full)
    with pytest.raises(OSError):
        store.save(GLOVE, model)
    assert store.load(GLOVE).weights == [1.0]
    with pytest.raises(OSError):
        store.save("new", model)
    assert not store.has("new")


@pytest.mark.parametrize("joined", [False, True])
def test_rows_without_ids_are_each_scored_once(spark, small, request, joined):
    if joined:
        request.getfixturevalue("no_broadcasts")
    texts = [row.text for row in brute_force.corpus(small, "test")[:12]] * 2 + [
        None,
        None,
        "",
    ]
    df = create_small_dataframe(
        spark, [(1, text) for text in texts], "label int, text string"
    )
    for name, model in Tables(spark, small).registry().present().items():
        margins = sorted(
            row.margin for row in model.for_scoring().margins(df).collect()
        )
        expected = sorted(brute_force.compute_saved_model_margins(small, name, texts))
        np.testing.assert_allclose(margins, expected, atol=1e-5)


def test_every_record_of_uploaded_files_is_scored(spark, folder):
    expected = Counter(
        (upload.file_id, text, brute_force.label_of(label))
        for upload in brute_force.table(folder, "upload_files")
        for text, label in (brute_force.parse_upload_records(upload.content) or [[]])[0]
        if brute_force.label_of(label) != "invalid"
    )
    rows = evaluation.evaluate_files_without_ids(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == expected
    for column_index, name in enumerate(MODEL_NAMES, 3):
        margins = brute_force.compute_saved_model_margins(
            folder, name, [row.text for row in rows]
        )
        probabilities = [row[column_index] for row in rows]
        np.testing.assert_allclose(
            probabilities, brute_force.sigmoid(margins), atol=1e-5
        )


def test_each_model_uses_its_saved_tokenizer(spark, small):
    rows = index_by_key(
        scoring.predict_with_saved_tokenizer(spark, small), "model_name", "request_id"
    )
    requests = brute_force.requests(small)
    uncased, cased = (
        [rows[name, key] for key in requests] for name in ("uncased", "cased")
    )
    texts = [request.text for request in requests.values()]
    expected = [brute_force.input_ids(small, text, 256) for text in texts]
    assert (
        [row.input_ids for row in uncased]
        == expected
        != [row.input_ids for row in cased]
    )
    assert_predictions_match(uncased, small, BERT, texts)


@pytest.mark.parametrize(
    ("casing", "piece"),
    [((True, None), "ete"), ((False, None), "Été"), ((True, False), "été")],
)
def test_save_and_load_preserves_casing(spark, tmp_path, casing, piece):
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "ete", "Été", "été"]
    vocabulary = SubwordVocabulary(
        spark, {token: i for i, token in enumerate(tokens)}, *casing
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(BERT, SequenceClassifier(Encoder(spark, b"unused", vocabulary), 8))
    loaded = store.load(BERT).encoder.vocabulary
    ids = evaluate_expression(spark, lambda text: loaded.input_ids(text, 8), ["Été"])
    assert ids == [[2, tokens.index(piece), 3]]
