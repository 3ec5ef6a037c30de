"""Tests for subword encoding, padding and inference against an unbatched reference encoder."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from newsift.errors import InputError
from newsift.kernels.inference import run_batches
from newsift.kernels.wordpiece import encode_batches
from newsift.operators.lookup import BROADCAST_LIMIT_OPTION
from newsift.operators.network import Encoder
from newsift.operators.subwords import SubwordVocabulary
from newsift.plans import sequences
from newsift.session import session_options, create_small_dataframe
from tests import brute_force
from tests.helpers import evaluate_expression, index_by_key

LENGTHS = (64, 256, 512)
SPECIAL_TOKEN_IDS = {
    "[PAD]": 0,
    "[UNK]": 100,
    "[CLS]": 101,
    "[SEP]": 102,
    "[MASK]": 103,
}
SPECIAL_TOKEN_IDS |= {"play": 200, "##ing": 201, "cafe": 202, "!": 203}


def test_encoding_with_a_toy_vocabulary(spark):
    vocabulary = SubwordVocabulary(spark, SPECIAL_TOKEN_IDS)
    texts = ["Playing!", "Café zzz", "", None, "play play play play play", "play[SEP]"]
    assert evaluate_expression(
        spark, lambda text: vocabulary.input_ids(text, 6), texts
    ) == [
        [101, 200, 201, 203, 102],
        [101, 202, 100, 102],
        [101, 102],
        [101, 102],
        [101, 200, 200, 200, 200, 102],
        [101, 200, 102, 102],
    ]


def encode_protobuf_message(**fields):
    """Encode a protobuf message from `<name>_<field number>` kwargs; lists are repeated fields."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    encoded = b""
    for name, values in fields.items():
        tag = int(name.rpartition("_")[2]) << 3
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += encode_varint(tag) + encode_varint(value)
            else:
                encoded += encode_varint(tag | 2) + encode_varint(len(value)) + value
    return encoded


def test_encoder_with_token_type_ids_and_per_token_hidden_states():
    def make_value_info(name, element_type):
        return encode_protobuf_message(
            name_1=name,
            type_2=encode_protobuf_message(
                tensor_1=encode_protobuf_message(element_1=element_type)
            ),
        )

    embeddings = np.arange(6, dtype="<f4").tobytes()
    graph = encode_protobuf_message(
        node_1=[
            encode_protobuf_message(
                input_1=[b"input_ids", b"token_type_ids"], output_2=b"ids", op_4=b"Add"
            ),
            encode_protobuf_message(
                input_1=[b"table", b"ids"],
                output_2=b"last_hidden_state",
                op_4=b"Gather",
            ),
        ],
        name_2=b"toy",
        weights_5=encode_protobuf_message(
            dims_1=[3, 2], type_2=1, name_8=b"table", data_9=embeddings
        ),
        input_11=[
            make_value_info(b"input_ids", 7),
            make_value_info(b"token_type_ids", 7),
        ],
        output_12=make_value_info(b"last_hidden_state", 1),
    )
    onnx_model = encode_protobuf_message(
        version_1=8, graph_7=graph, opset_8=encode_protobuf_message(version_2=13)
    )
    (vectors,) = run_batches(
        iter([pa.array([[1], None, [2, 0]])]), onnx_model, "first_token"
    )
    assert vectors.to_pylist() == [[2, 3], None, [4, 5]]


def test_vocabulary_requires_special_tokens(spark):
    with pytest.raises(InputError, match="lacks the pieces"):
        SubwordVocabulary(spark, {"play": 0})


def test_empty_blank_and_null_batches(small):
    blank_batches = [pa.array([None, " "], pa.string()), pa.array([], pa.string())]
    assert [
        ids.to_pylist()
        for ids in encode_batches(iter(blank_batches), SPECIAL_TOKEN_IDS)
    ] == [[[], []], []]
    onnx_model = brute_force.load_saved_model(small, "bert").network
    (logits,) = run_batches(
        iter([pa.array([None], pa.list_(pa.int32()))]), onnx_model, "logits"
    )
    assert logits.to_pylist() == [None]


def test_corpus_encoding(spark, folder):
    rows = index_by_key(sequences.subword_encode(spark, folder), "doc_id")
    assert len(rows) == len(brute_force.corpus(folder))
    for doc in brute_force.corpus(folder):
        ids = brute_force.input_ids(folder, doc.text, 64)
        assert rows[doc.doc_id][1:] == (ids, [1] * len(ids), doc.label)


def test_padded_batches(spark, folder):
    by_split, expected = defaultdict(list), []
    for doc in sorted(brute_force.corpus(folder), key=lambda row: row.doc_id):
        by_split[doc.split].append((doc, brute_force.input_ids(folder, doc.text, 64)))
    for split, examples in by_split.items():
        for position, (doc, ids) in enumerate(examples):
            batch_index, slot = divmod(position, 4)
            max_length = max(
                len(example_ids)
                for _, example_ids in examples[4 * batch_index : 4 * batch_index + 4]
            )
            padding = [0] * (max_length - len(ids))
            mask = [1] * len(ids) + padding
            expected.append(
                (doc.doc_id, split, batch_index, slot, ids + padding, mask, doc.label)
            )
    assert sorted(sequences.pad_batches(spark, folder).collect()) == sorted(expected)


def test_encoder_vectors_do_not_depend_on_batching(spark, folder):
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = index_by_key(sequences.encoder_vectors(spark, folder), "doc_id")
    docs = brute_force.corpus(folder)
    expected = brute_force.run_inference(
        folder, [doc.text for doc in docs], "first_token", 64
    )
    np.testing.assert_allclose(
        [rows[doc.doc_id].vector for doc in docs], expected, atol=1e-4
    )
    lengths = [len(brute_force.input_ids(folder, doc.text, 64)) for doc in docs]
    assert [rows[doc.doc_id].id_count for doc in docs] == lengths


def test_model_over_broadcast_limit_is_distributed_as_file(spark, small):
    sc = spark.sparkContext
    onnx_model = brute_force.load_saved_model(small, "bert").network
    file_counts, results = [len(sc.listFiles)], []
    for limit in (len(onnx_model), len(onnx_model) - 1):
        with session_options(spark, {BROADCAST_LIMIT_OPTION: str(limit)}):
            encoder = Encoder(
                spark, onnx_model, SubwordVocabulary(spark, SPECIAL_TOKEN_IDS)
            )
            ids_df = create_small_dataframe(
                spark, [([101, 200, 102],), (None,)], "ids array<int>"
            )
            results.append(
                [logits for (logits,) in ids_df.select(encoder.logits("ids")).collect()]
            )
        file_counts.append(len(sc.listFiles))
    assert np.diff(file_counts).tolist() == [0, 1]
    assert results[0] == results[1]
    assert (len(results[1][0]), results[1][1]) == (2, None)


def test_truncation_report(spark, folder):
    rows = index_by_key(
        sequences.truncation_report(spark, folder), "split", "max_length"
    )
    splits = {doc.split for doc in brute_force.corpus(folder)}
    assert rows.keys() == {(split, length) for split in splits for length in LENGTHS}
    for (split, length), row in rows.items():
        token_counts = [
            len(brute_force.encode_subwords(folder, doc.text))
            for doc in brute_force.corpus(folder, split)
        ]
        retained_counts = np.minimum(token_counts, length - 2)
        assert row[2:] == (
            len(token_counts),
            np.sum(retained_counts < token_counts),
            sum(token_counts),
            retained_counts.sum(),
        )


def test_truncation_effect(spark, folder):
    test_docs = brute_force.corpus(folder, "test", labelled=True)
    texts = [row.text for row in test_docs]
    predictions = {
        n: brute_force.run_inference(folder, texts, "logits", n).argmax(1)
        for n in LENGTHS
    }
    accuracy = {
        n: pytest.approx(brute_force.accuracy(predictions[n], test_docs))
        for n in LENGTHS
    }
    expected = [
        (n, len(test_docs), accuracy[n], sum(predictions[n] != predictions[256]))
        for n in LENGTHS
    ]
    assert sorted(sequences.truncation_effect(spark, folder).collect()) == expected


@pytest.mark.parametrize(
    "query",
    [sequences.pad_batches, sequences.truncation_report, sequences.truncation_effect],
)
def test_empty_corpus_returns_no_rows(spark, query, empty):
    assert query(spark, empty).collect() == []
