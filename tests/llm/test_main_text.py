import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsift.llm import queries
from newsift.llm.kernels.arrays import sizes_to_offsets
from newsift.llm.kernels.html_blocks import parse_blocks
from newsift.llm.kernels.templates import select_candidate_blocks, pages_per_substring
from newsift.llm.main_text import extract_main_text
from newsift.session import create_small_dataframe
from tests.llm.made_up import sort_by_repr, generate_text, with_conflicting_columns


def collect_extracted_text(spark, rows, **options):
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )
    result_df = extract_main_text(pages.selectExpr("*", "'old' AS text"), **options)
    assert result_df.columns == [*pages.drop("html").columns, "text"]
    return sort_by_repr(result_df.select("page_id", "text").collect())


def make_article(seed):
    return [
        generate_text(seed, 6),
        generate_text(seed + 1000, 60),
        "Yes.",
        generate_text(seed + 2000, 40),
    ]


def make_page(seed, element="div", extra_html=""):
    """Build a synthetic page whose boilerplate cannot be identified from the markup alone."""
    headline, *paragraphs = make_article(seed)
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return (
        f"<body><div>{generate_text(-1, 20)}</div><div><a href='/'>{generate_text(seed + 3000, 5)}</a></div>"
        f"<{element}><h1>{headline}</h1><p>{generate_text(9001, 12)} {seed}</p>{body}{extra_html}"
        f"<p>{generate_text(9002, 30)}</p></{element}><div><div><p>{generate_text(seed + 4000, 30)}</div></div>"
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 60_000}])
def test_removes_boilerplate_repeated_within_a_host(spark, options, no_broadcasts):
    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in range(10, 160)]
    rows += [
        (n, f"http://B.example/{n}", make_page(n, "article")) for n in range(200, 210)
    ]
    expected = [(n, "\n".join(make_article(n))) for n, _, _ in rows]
    assert collect_extracted_text(spark, rows, **options) == sort_by_repr(expected)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 30_000}, {"shard_bytes": 2_000}]
)
def test_boilerplate_thresholds_apply_per_host_regardless_of_sharding(spark, options):
    notice = generate_text(9004, 25)
    rows = []
    expected = []
    hosts = [("div", 19, True), ("div", 20, False), ("div", 25, False)]
    hosts += [("article", 50, True), ("article", 59, True)]
    hosts += [("article", 60, False), ("article", 65, False)]
    for element, percent, keep_notice in hosts:
        # Duplicate pages, with or without the notice, must not skew its frequency.
        for n in [*range(100), *[0] * 12, *[99] * 5]:
            markup = make_page(n + 10, element, f"<p>{notice}</p>" * (n < percent))
            lines = make_article(n + 10) + [notice] * (keep_notice and n < percent)
            expected.append((len(rows), "\n".join(lines)))
            rows.append((len(rows), f"http://h{percent}.example/{len(rows)}", markup))
    actual = collect_extracted_text(spark, rows, **options)
    assert actual == sort_by_repr(
        expected
    ), f"{len(set(actual) - set(expected))} of {len(rows)} differ"


def test_duplicate_pages_and_shared_quotes_are_not_boilerplate(spark):
    quote = generate_text(9003, 40)
    pages = {
        n: make_page(n, "article", f"<p>{quote}" * (n < 14)) for n in range(10, 20)
    }
    rows = [(n, "http://a.example/", markup) for n, markup in pages.items()]
    rows += [(15, "http://a.example/", make_page(15, "article"))] * 30
    expected = [
        (n, "\n".join(make_article(n) + [quote] * (n < 14))) for n, _, _ in rows
    ]
    assert collect_extracted_text(spark, rows) == sort_by_repr(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [(1, None, None), (2, "", ""), (None, "x://h/", "<nav>menu")]
    rows += [(3, "x://h/", f"<p>{long_text}")]
    rows += [(10 + n, None, f"<p>{generate_text(2, 9)}<p>{n}") for n in range(9)]
    expected = [(1, ""), (2, ""), (None, ""), (3, long_text)]
    expected += [(10 + n, f"{generate_text(2, 9)}\n{n}") for n in range(9)]
    assert collect_extracted_text(spark, rows) == sort_by_repr(expected)
    assert collect_extracted_text(spark, []) == []


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;lt;\n&#233;<br>c<p>d &lt;p&gt; 1 < 2",
            ["ab &lt; é c", "d <p> 1 < 2"],
        ),
        (
            "<title>t</title><script>a='</p>'</SCRIPT><style>b</style><!-- <p>c -->d",
            ["d"],
        ),
        ("<a title='a>b' href=c>d</a><ul><li>e<li>f</ul>", ["d", "e", "f"]),
        (
            "<header>a</header><article><header>b</header>c<footer>d</footer></article>",
            ["b", "c"],
        ),
        (
            "<div class='x top-ad'><div>a</div>b</div><div class='read has-sidebar'>c</div>",
            ["c"],
        ),
        (
            "<div id=userComments><article>a</article></div><form>b</form><p hidden>c<p>d",
            ["d"],
        ),
        ("<p>a</i></div>b<p class='", ["ab"]),
        ("<div>" * 50_000 + "a" + "</b>" * 50_000 + "&#" + "9" * 5_000, ["a�"]),
    ],
    ids=range(8),
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in parse_blocks(markup)] == blocks


@pytest.mark.parametrize(
    "markup",
    [
        "<article>a long teaser</article><article><h1>Title</h1>body<article>comment</article>",
        "<form><main><h1>Title</h1><article>body</article><article><a>a long teaser</a></article>",
        "<p>motto<main><h1>Title</h1><p>body</main><article>hi</article>",
    ],
)
def test_candidate_blocks_exclude_teasers_and_comments(markup):
    assert [block.text for block in select_candidate_blocks(parse_blocks(markup))] == [
        "Title",
        "body",
    ]


@given(st.lists(st.text("ab", max_size=20), min_size=1, max_size=5), st.integers(1, 7))
@settings(deadline=None)
def test_suffix_array_page_counts_match_substring_search(pages, length):
    tokens = np.frombuffer("".join(pages).encode(), np.uint8)
    counts = pages_per_substring(
        tokens, sizes_to_offsets([len(page) for page in pages]), length
    )
    assert counts.tolist() == [
        sum(page[i : i + length] in other for other in pages)
        * (i + length <= len(page))
        for page in pages
        for i in range(len(page))
    ]


def test_page_articles_extracts_article_element_text(spark, medium):
    expected = []
    for page_id, url, markup in queries.table(spark, medium, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sort_by_repr(queries.page_articles(spark, medium).collect()) == sort_by_repr(
        expected
    )
