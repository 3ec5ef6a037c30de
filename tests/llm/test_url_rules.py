import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsift.errors import SettingsError
from newsift.llm import queries
from newsift.llm.kernels.shift_and import NO_MATCH, Automaton
from newsift.llm.kernels.texts import Texts
from newsift.llm.url_rules import ALLOW, BLOCK, Rule, apply_url_rules
from newsift.session import create_small_dataframe
from tests.llm.made_up import sort_by_repr, with_conflicting_columns

# Synthetic test URLs.
URLS = [
    "HTTP://Blog.EXAMPLE.org/es/a?b#c",
    "https://example.org/en/1",
    "https://example.org/en/2",
    "https://example.org/ES/",
    "https://badexample.org/es/",
    "https://example.org",
    "https://example.org:80/es/",
    "https://a.net/x.com/de/?u=http://example.org/es/",
    "://com/de/\n",
    "ftp://É.com/fr/" + "é" * 100_000,
    "example.org/es/",
    "",
    None,
    None,
]
GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]", "\\*": r"\*"}
GLOBS = st.lists(st.sampled_from(["a", "b", "/", *GLOB_TO_REGEX]), max_size=8).map(
    "".join
)


def pages(spark, urls):
    rows = [(None, url) for url in urls]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


@given(st.lists(GLOBS, max_size=40), st.lists(st.text("ab/*", max_size=9), max_size=10))
@settings(deadline=None)
def test_automaton_matches_regex_reference(globs, texts):
    globs = ["c" * 61, *globs]
    regexes = [
        re.sub(r"\\\*|\*\*|[*?]", lambda match: GLOB_TO_REGEX[match[0]], glob)
        for glob in globs
    ]
    expected = [
        next(
            (i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    actual = Automaton.of(globs).first_match(Texts.of(pa.array(texts, pa.string())))
    assert actual.tolist() == expected


def test_wildcard_matching_and_tie_breaking(spark):
    rules = [Rule(ALLOW, "a.net/*/x"), Rule(BLOCK, "A.NET/?/x"), Rule(BLOCK, "ad*.com")]
    urls = [
        "x://a.net/1/x",
        "x://a.net/12/x",
        "x://w.ads.com",
        "x://bad.com/",
        "x://a.net/1/2/x",
    ]
    results = apply_url_rules(pages(spark, urls), rules, default=BLOCK).collect()
    assert [(row.rule, row.verdict) for row in results] == [
        ("A.NET/?/x", BLOCK),
        ("a.net/*/x", ALLOW),
        ("ad*.com", BLOCK),
        (None, BLOCK),
        (None, BLOCK),
    ]


def test_empty_rules_empty_input_and_invalid_verdict(spark):
    assert apply_url_rules(pages(spark, URLS[:1]), []).first().verdict == ALLOW
    assert apply_url_rules(pages(spark, []), queries.URL_RULES).isEmpty()
    with pytest.raises(SettingsError):
        apply_url_rules(pages(spark, []), [Rule("maybe", "org/")])


def test_edge_case_and_stored_urls_match_reference_sql(spark, medium, tmp_path):
    stored_df = queries.table(spark, medium, "pages").select("page_id", "url")
    combined_df = pages(spark, URLS).unionByName(stored_df, allowMissingColumns=True)
    combined_df.write.parquet(f"{tmp_path}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    expected = connection.execute(queries.URL_VERDICTS_SQL).fetchall()
    assert sort_by_repr(
        queries.url_verdicts(spark, str(tmp_path)).collect()
    ) == sort_by_repr(expected)
