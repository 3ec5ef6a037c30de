"""Test vocabularies, TF-IDF vectors and mean word vectors against hand-computed examples."""

from itertools import product

import pytest

from newsift.errors import InputError, TrainingDataError
from newsift.operators import tfidf
from newsift.operators.lookup import BROADCAST_LIMIT_OPTION
from newsift.operators.terms import Analyzer, resolve_min_df, term_counts
from newsift.operators.word_vectors import WordVectors, mean_word_vectors
from newsift.session import session_options, create_small_dataframe
from newsift.settings import TfidfSettings
from newsift.sources.vector_file import (
    import_word_vectors,
    read_lines,
    read_word_vectors,
)
from tests.helpers import index_by_key

SAMPLE_TEXTS = ["red fox red fox", "red a fox runs", "blue fox runs", "x 42"]
VECTOR_SCHEMA = "word string, vector array<float>"


def make_documents(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), "id int, text string")


def test_vocabulary_and_vectors(spark):
    vocabulary = tfidf.learn_vocabulary(make_documents(spark, SAMPLE_TEXTS))
    common_idf = pytest.approx(1.223144, abs=1e-6)
    rare_idf = pytest.approx(1.510826, abs=1e-6)
    assert sorted(vocabulary.entries.collect()) == [
        ("fox", 0, 3, 4, common_idf),
        ("fox runs", 1, 2, 2, rare_idf),
        ("red", 2, 2, 3, rare_idf),
        ("red fox", 3, 2, 3, rare_idf),
        ("runs", 4, 2, 2, rare_idf),
    ]
    rows = index_by_key(
        tfidf.tfidf_vectors(
            make_documents(spark, SAMPLE_TEXTS), vocabulary, Analyzer()
        ),
        "id",
    )
    assert [rows[i].term_ids for i in range(4)] == [
        [0, 2, 3],
        [0, 1, 2, 3, 4],
        [0, 1, 4],
        [],
    ]
    assert rows[0].weights == pytest.approx([0.4968, 0.6137, 0.6137], abs=1e-4)
    assert rows[1].weights == pytest.approx([0.3752, *[0.4635] * 4], abs=1e-4)


@pytest.mark.parametrize("merge_limit", [0, tfidf.MAX_MERGED_CANDIDATES])
@pytest.mark.parametrize(
    ("max_features", "kept"),
    [
        (1, ["fox"]),
        (2, ["fox", "red"]),
        (9, ["fox", "fox runs", "red", "red fox", "runs"]),
    ],
)
def test_max_features_keeps_most_frequent_terms_and_breaks_ties_by_term(
    spark, monkeypatch, merge_limit, max_features, kept
):
    monkeypatch.setattr(tfidf, "MAX_MERGED_CANDIDATES", merge_limit)
    settings = TfidfSettings(max_features=max_features)
    vocabulary = tfidf.learn_vocabulary(make_documents(spark, SAMPLE_TEXTS), settings)
    assert sorted(row.term for row in vocabulary.entries.collect()) == kept


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_hashing_without_collisions_matches_unhashed_features(spark, broadcast_limit):
    def compute_weights(settings):
        docs_df = make_documents(spark, SAMPLE_TEXTS)
        analyzer = tfidf.build_analyzer(settings)
        vectors_df = tfidf.tfidf_vectors(
            docs_df, tfidf.learn_vocabulary(docs_df, settings), analyzer
        )
        return [
            sorted(filter(None, row.weights)) for row in sorted(vectors_df.collect())
        ]

    with session_options(spark, {BROADCAST_LIMIT_OPTION: broadcast_limit}):
        hashed = compute_weights(TfidfSettings(hash_buckets=4096))
    assert hashed == [
        pytest.approx(weights) for weights in compute_weights(TfidfSettings())
    ]


def test_fractional_min_df_resolves_to_exact_document_count(spark):
    assert [resolve_min_df(min_df, 100) for min_df in (2, 0.07, 0.071, 1.0)] == [
        2,
        7,
        8,
        100,
    ]
    vocabulary = tfidf.learn_vocabulary(
        make_documents(spark, SAMPLE_TEXTS), TfidfSettings(min_df=0.75)
    )
    assert [row.term for row in vocabulary.entries.collect()] == ["fox"]


@pytest.mark.parametrize("texts", [[], [None, ""], ["all different", "words here"]])
def test_empty_vocabulary_raises(spark, texts):
    with pytest.raises(TrainingDataError, match="vocabulary is empty"):
        tfidf.learn_vocabulary(make_documents(spark, texts))


def test_mean_word_vectors_averages_in_vocabulary_tokens(spark):
    vectors_df = create_small_dataframe(
        spark, [("a", [3.0, 0.0]), ("fox", [0.0, 6.0])], VECTOR_SCHEMA
    )
    docs_df = make_documents(spark, ["a fox", "a A fox", "fox zzz", "zzz", None])
    assert sorted(
        mean_word_vectors(docs_df, WordVectors.checked(vectors_df, "toy")).collect()
    ) == [
        (0, 2, 2, [1.5, 3.0]),
        (1, 3, 3, [2.0, 2.0]),
        (2, 2, 1, [0.0, 6.0]),
        (3, 1, 0, [0.0, 0.0]),
        (4, 0, 0, [0.0, 0.0]),
    ]


def test_long_text_is_not_truncated(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=5)]
    docs_df = make_documents(spark, [" ".join([*words, "fox"])])
    assert term_counts(docs_df).count() == 2 * len(words) + 1
    vectors = WordVectors.checked(
        create_small_dataframe(spark, [("fox", [6.0])], VECTOR_SCHEMA), "toy"
    )
    assert mean_word_vectors(docs_df, vectors).collect() == [
        (0, len(words) + 1, 1, [6.0])
    ]


def test_mismatched_vector_dimensions_raise(spark):
    vectors_df = create_small_dataframe(
        spark, [("a", [1.0]), ("b", [1.0, 2.0])], VECTOR_SCHEMA
    )
    with pytest.raises(InputError, match="one dimension"):
        WordVectors.checked(vectors_df, "uneven")


def test_vector_import_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = ["300 2", *(f"w{i} {i} 0.5" for i in range(300)), "w7 9 9", "cut 1"]
    (tmp_path / "vectors.txt").write_text("\n".join(lines))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        lines_df = read_lines(spark, str(tmp_path / "vectors.txt"))
    stored = index_by_key(
        import_word_vectors(lines_df, "toy", 2, str(tmp_path / "out")), "word"
    )
    assert {w: r[1:] for w, r in stored.items()} == {
        f"w{i}": (i + 2, [i, 0.5]) for i in range(300)
    }
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect() == [
        (303, "cut 1")
    ]
    vectors = read_word_vectors(spark, str(tmp_path / "out"))
    assert (vectors.name, vectors.dim, vectors.words.count) == ("toy", 2, 300)
