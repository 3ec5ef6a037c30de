"""Text cleaning and tokenization for the bag-of-words models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)

# Unicode whitespace plus U+001C to U+001F. Java's \s matches only six of these characters.
WHITE_SPACE = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
# A URL ends at the next whitespace; an HTML tag ends at the next ">" on the same line.
LINK = rf"(?:https?://|www\.)[^{WHITE_SPACE}]+"
TAG = r"<[^>\n]*>"
# Token pattern for raw text: two or more Unicode letters, numbers or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"

# Matches up to and including the next tag. A naive tag search rescans the rest of the line for
# every unclosed "<", which is quadratic and could stall a task for hours on one long line.
_THROUGH_NEXT_TAG = rf"\G((?:[^<]++|<[^>\n]*+(?!>))*+){TAG}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip_links(text: Column | str) -> Column:
    """Replace each URL with a space, including URLs that start mid-word."""
    return regexp_replace(text, LINK, " ")


def strip_tags(text: Column | str) -> Column:
    """Replace each HTML tag with a space, preserving entities and script contents."""
    return regexp_replace(text, _THROUGH_NEXT_TAG, "$1 ")


def letters_only(text: Column | str) -> Column:
    """Replace every character other than a-z and whitespace with a space."""
    return regexp_replace(text, f"[^a-z{WHITE_SPACE}]", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, returning an empty array for null or blank text."""
    return regexp_extract_all(null_to_empty(text), lit(f"[^{WHITE_SPACE}]+"), 0)


def clean_words(text: Column | str, min_letters: int = 1) -> Column:
    """Extract lowercase words after stripping URLs and then HTML tags.

    Extracting letter sequences is equivalent to applying ``letters_only``,
    ``normalize_whitespace`` and ``split_words``, but takes a single pass over the text.
    """
    stripped = strip_tags(strip_links(lower(null_to_empty(text))))
    return regexp_extract_all(stripped, lit(f"[a-z]{{{min_letters},}}"), 0)


def clean_text(text: Column | str) -> Column:
    """Return single-spaced lowercase words without URLs or tags. Null becomes an empty string."""
    return array_join(clean_words(text), " ")


def word_tokens(text: Column | str) -> Column:
    """Lowercase and tokenize raw text, without stop-word removal or stemming."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(TOKEN), 0)


def word_ngrams(tokens_col: str, min_n: int = 1, max_n: int = 2) -> Column:
    """Build space-separated n-grams of ``min_n`` to ``max_n`` tokens, shortest first.

    ``tokens_col`` must be a column name, since an expression would be evaluated once per token.
    """

    def build_ngram_expr(n: int) -> str:
        if n == 1:
            return f"`{tokens_col}`"
        count = f"greatest(size(`{tokens_col}`) - {n - 1}, 0)"
        prefixes = f"slice({build_ngram_expr(n - 1)}, 1, {count})"
        last_tokens = f"slice(`{tokens_col}`, {n}, {count})"
        return f"zip_with({prefixes}, {last_tokens}, (head, last) -> concat(head, ' ', last))"

    return expr(f"concat({', '.join(map(build_ngram_expr, range(min_n, max_n + 1)))})")


def words_in_term(term: Column | str) -> Column:
    """Count the words in an n-gram produced by ``word_ngrams``."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1
