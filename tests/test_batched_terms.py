"""Tests that batched term counting matches the row-wise implementation."""

import random
import sys
from collections import Counter
from itertools import pairwise, product
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sin

from newsift.kernels import ngrams
from newsift.operators import tfidf
from newsift.operators.lookup import LookupTable
from newsift.operators.terms import Analyzer, term_counts, term_frequencies
from newsift.session import session_options, create_small_dataframe
from newsift.settings import TfidfSettings
from tests.helpers import get_physical_plan

# Synthetic fragments (words, URLs, tags and special characters) to concatenate at random.
TEXT_FRAGMENTS = [
    *["red ", "fox ", "Runs ", "far "] * 6,
    *[
        "a",
        "42",
        "é",
        "İs",
        "\u212am",
        "ß",
        "\U0001f98a",
        "\x00",
        ",",
        "\u180e",
        "\u200b",
    ],
    *["http://", "HTTPS://", "www.", "<", ">", "<b>"],
    *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000",
]


@pytest.fixture
def texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(600)
    ]
    values = [
        None,
        "",
        "red",
        "fox",
        "red fox " * 400,
        "<" * 2000 + "far",
        *random_texts,
        None,
    ]
    return create_small_dataframe(spark, enumerate(values), "id int, text string")


@pytest.mark.parametrize(
    ("shortest", "longest", "bytes_at_once"),
    [(1, 2, ngrams.BYTES_AT_ONCE), (1, 1, 99), (2, 4, 99)],
)
def test_batched_frequencies_vectors_and_margins_match_row_wise_results(
    texts, monkeypatch, shortest, longest, bytes_at_once
):
    monkeypatch.setattr(ngrams, "BYTES_AT_ONCE", bytes_at_once)
    settings = TfidfSettings(ngram_min=shortest, ngram_max=longest, max_features=120)
    analyzer = tfidf.build_analyzer(settings)
    row_wise_df = (
        term_counts(texts, analyzer)
        .groupBy("term")
        .agg(count("*"), F.sum("occurrences"))
    )
    assert sorted(term_frequencies(texts, analyzer).collect()) == sorted(
        row_wise_df.collect()
    )

    vocabulary = tfidf.learn_vocabulary(texts, settings)
    weights = LookupTable.measured(
        vocabulary.entries.withColumn("weight", sin("term_id")), "term"
    )
    for operator, *model_args in [
        (tfidf.tfidf_vectors, vocabulary),
        (tfidf.tfidf_margins, weights, 2),
    ]:
        row_wise_df, batched_df = (
            operator(texts, *model_args, analyzer, batched) for batched in (False, True)
        )
        assert batched_df.dtypes == row_wise_df.dtypes
        assert sorted(batched_df.collect()) == sorted(row_wise_df.collect())
        assert get_physical_plan(batched_df).count("weighted_terms(") == 1


@pytest.mark.parametrize("large_strings", ["false", "true"])
def test_invalid_utf8_bytes_split_words_but_not_urls(spark, large_strings):
    # Synthetic input with deliberately invalid UTF-8.
    malformed_df = create_small_dataframe(
        spark, [(b"red\xfffox www.a\xc3far runs",)], "text binary"
    )
    text_df = malformed_df.selectExpr("string(text) AS text")
    with session_options(
        spark, {"spark.sql.execution.arrow.useLargeVarTypes": large_strings}
    ):
        actual = sorted(row.term for row in term_frequencies(text_df).collect())
    assert actual == ["fox", "fox runs", "red", "red fox", "runs"]


@pytest.mark.parametrize("terms", [[], ["red fox runs"]])
@pytest.mark.parametrize("values", [[], [""], ["red"], ["red fox", "runs"]])
def test_batches_without_vocabulary_terms(terms, values):
    rules = Analyzer(ngram_max=3).batch_rules
    batch = pa.array(values, pa.string())
    prefix_index = ngrams.build_prefix_index(pa.array(terms, pa.string()), 3)
    ones = pa.array([1.0] * len(terms), pa.float64()).to_numpy()
    vectors = ngrams.compute_tfidf_vectors(batch, rules, prefix_index, ones)
    assert vectors.to_pylist() == [{"term_ids": [], "weights": []}] * len(values)
    sums = ngrams.margin_sums(batch, rules, prefix_index, ones, ones)
    assert sums.to_pylist() == [{"product": 0, "squares": 0}] * len(values)


def test_term_frequencies_avoid_explode(texts):
    assert "Generate" not in get_physical_plan(term_frequencies(texts))


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed, non-adaptive plan."""
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


@pytest.fixture
def varied_texts():
    # Synthetic three-letter words in random order, so that most bigrams are rare.
    words = list(map("".join, product(ascii_lowercase[:8], repeat=3)))
    rng = random.Random(1)
    return [" ".join(rng.choices(words, k=100)) for _ in range(400)]


def expected_term_frequencies(texts, min_df=1):
    terms_by_doc = [
        [*text.split(), *map(" ".join, pairwise(text.split()))] for text in texts
    ]
    doc_freq = Counter(term for doc_terms in terms_by_doc for term in set(doc_terms))
    collection_freq = Counter(term for doc_terms in terms_by_doc for term in doc_terms)
    return sorted(
        (term, doc_freq[term], collection_freq[term])
        for term in doc_freq
        if doc_freq[term] >= min_df
    )


def test_term_frequencies_shuffle_far_fewer_rows_than_terms(spark, varied_texts):
    text_df = create_small_dataframe(spark, zip(varied_texts), "text string")
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        frequencies_df = term_frequencies(text_df)
        actual = sorted(frequencies_df.collect())
    assert actual == expected_term_frequencies(varied_texts)
    assert (
        0
        < count_shuffled_rows(frequencies_df._jdf.queryExecution().executedPlan())
        < len(actual) / 10
    )


def test_min_df_is_applied_after_aggregating_all_batches_in_shard(varied_texts):
    batches = (pa.record_batch({"text": [text]}) for text in ["", "red", *varied_texts])
    partials = ngrams.partial_frequencies(batches, Analyzer().batch_rules, shards=1)
    totals = ngrams.total_frequencies(partials, min_df=2)
    assert sorted(zip(*totals.to_pydict().values())) == expected_term_frequencies(
        varied_texts, min_df=2
    )


def test_large_corpus_prunes_terms_below_frequency_cutoff_before_sorting(
    spark, varied_texts, monkeypatch
):
    text_df = create_small_dataframe(spark, zip(varied_texts), "text string")
    sort_row_counts = []
    original_order_by = type(text_df).orderBy

    def order_by_spy(df, *sort_columns):
        if "term" in df.columns:
            sort_row_counts.append(df.count())
        return original_order_by(df, *sort_columns)

    monkeypatch.setattr(type(text_df), "orderBy", order_by_spy)
    vocabulary = tfidf.learn_vocabulary(text_df, TfidfSettings(max_features=50))
    candidates = sorted(
        expected_term_frequencies(varied_texts, min_df=2), key=lambda row: -row[2]
    )
    top_terms = candidates[:50]
    assert sorted(vocabulary.entries.select("term", "df", "cf").collect()) == sorted(
        top_terms
    )
    assert sort_row_counts == [
        sum(collection_freq >= top_terms[-1][2] for _, _, collection_freq in candidates)
    ]


def test_batched_lowercasing_matches_spark_for_all_cased_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    values = [
        f"A{c}b www.{c}Far" for c in characters if c.lower() != c or c.upper() != c
    ]
    text_df = create_small_dataframe(spark, zip(values), "text string")
    row_wise_df = (
        term_counts(text_df).groupBy("term").agg(count("*"), F.sum("occurrences"))
    )
    batched_df = term_frequencies(text_df.repartition(2))
    assert sorted(batched_df.collect()) == sorted(row_wise_df.collect())
    assert "Lower" not in get_physical_plan(batched_df).title()
