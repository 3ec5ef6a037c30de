"""Tests for text cleaning, tokenization, n-grams, label parsing and text assembly."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from newsift.errors import InputError
from newsift.functions import text
from newsift.functions.labels import label_name, parse_label
from newsift.operators import corpus
from newsift.operators.terms import Analyzer, term_counts
from newsift.session import create_small_dataframe
from tests import brute_force
from tests.awkward_tables import TEXTS, VERDICTS
from tests.helpers import evaluate_expression

CLEAN_TEXT_CASES = {
    None: "",
    "": "",
    "123 !!!": "",
    "Hello,  WORLD!": "hello world",
    "It's COVID-19": "it s covid",
    "see HTTPS://A.b/c?d=1 now": "see now",
    "awww.nice day": "a day",
    "http:// x": "http x",
    "<b>bold</b>text": "bold text",
    '<a href="http://x.y">link</a> end': "a href end",
    "a <b\nc> d": "a b c d",
    "a <b\rc> d": "a d",
    "1 < 2 and 3 > 2 ok": "ok",
    "café über": "caf ber",
    "x &amp; y": "x amp y",
    "www.x.y\xa0kept": "kept",
    "İstanbul": "i stanbul",
    "\N{KELVIN SIGN}elvin": "kelvin",
}
FRAGMENTS = [
    "http://",
    "HTTPS://",
    "www.",
    "ab",
    "Cd",
    *"x<>é_7. \n\r\t\x1c\x85\xa0\u2028\u200b",
]
random_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
random_texts = st.lists(random_text, min_size=150, max_size=150)


def test_cleaning_examples(spark):
    assert evaluate_expression(spark, text.clean_text, CLEAN_TEXT_CASES) == list(
        CLEAN_TEXT_CASES.values()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(random_texts)
def test_cleaning_matches_brute_force_and_is_idempotent(spark, texts):
    cleaned = evaluate_expression(spark, text.clean_text, texts)
    assert cleaned == [" ".join(brute_force.words(value)) for value in texts]
    assert evaluate_expression(spark, text.clean_text, cleaned) == cleaned


def test_chained_cleaning_steps_match_clean_words(spark):
    def apply_cleaning_steps(column):
        stripped = text.strip_tags(text.strip_links(lower(text.null_to_empty(column))))
        return text.split_words(text.normalize_whitespace(text.letters_only(stripped)))

    assert evaluate_expression(
        spark, apply_cleaning_steps, TEXTS
    ) == evaluate_expression(spark, text.clean_words, TEXTS)


def test_long_line_of_unclosed_tags_avoids_regex_backtracking(spark):
    assert evaluate_expression(
        spark, text.clean_text, ["<" * 2_000_000 + "a\n<b>c"]
    ) == ["a c"]


def test_every_whitespace_character_separates_words(spark):
    whitespace = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    assert (
        evaluate_expression(spark, text.split_words, [f"a{s}b" for s in whitespace])
        == [["a", "b"]] * 29
    )


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ((1, 1), [[], ["a"], ["a", "b", "c"]]),
        ((2, 3), [[], [], ["a b", "b c", "a b c"]]),
    ],
)
def test_ngrams_of_short_lists(spark, lengths, expected):
    token_lists = [[], ["a"], ["a", "b", "c"]]
    ngrams = evaluate_expression(
        spark,
        lambda _: text.word_ngrams("value", *lengths),
        token_lists,
        "array<string>",
    )
    assert ngrams == expected


@pytest.mark.parametrize("clean", [True, False])
def test_term_counts_match_brute_force(spark, clean):
    df = create_small_dataframe(spark, enumerate(TEXTS), "id int, text string")
    counts_by_doc = [Counter() for _ in TEXTS]
    for row in term_counts(df, Analyzer(clean=clean)).collect():
        counts_by_doc[row.id][row.term] = row.occurrences
    assert counts_by_doc == [brute_force.terms(value, clean) for value in TEXTS]


def test_parses_label_string_variants(spark):
    expected = [
        label if label in (0, 1) else None
        for label in map(brute_force.label_of, VERDICTS)
    ]
    assert evaluate_expression(spark, parse_label, VERDICTS) == expected


def test_labels_from_numbers_booleans_and_custom_mapping(spark):
    assert evaluate_expression(spark, parse_label, [0.0, 1.0, 1.9, 2.0], "double") == [
        0,
        1,
        None,
        None,
    ]
    assert evaluate_expression(spark, parse_label, [False, True], "boolean") == [0, 1]
    custom_mapping = {"made up?": 0, "sound": 1}
    raw_labels = ["Made up?", "SOUND", "fake", "1"]
    assert evaluate_expression(
        spark, lambda v: parse_label(v, custom_mapping), raw_labels
    ) == [0, 1, None, 1]
    assert evaluate_expression(spark, label_name, [0, 1, 2, None], "int") == [
        "FAKE",
        "REAL",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("schema", "row", "missing_as", "expected"),
    [
        (
            "subject string, title string, text string, day string",
            "STBD",
            "nan",
            "T B S",
        ),
        ("title string, text string", ("T", None), "nan", "T nan"),
        ("title string, text string", ("T", "N/A"), None, "T"),
        ("title string, text string", ("", None), None, None),
        ("`head.line` string, views int, body string", ("H", 3, "B"), "nan", "H B"),
    ],
)
def test_assembled_text(spark, schema, row, missing_as, expected):
    source_df = create_small_dataframe(spark, [row], schema)
    text_column = corpus.build_text_column(source_df, missing_as=missing_as)
    assert source_df.select(text_column).first()[0] == expected


def test_source_without_string_columns_raises(spark):
    with pytest.raises(InputError, match="holds text"):
        corpus.build_text_column(spark.range(1))
