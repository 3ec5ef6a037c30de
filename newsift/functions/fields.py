"""Column expressions for CSV parsing, missing-value handling and field concatenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    substr,
    transform,
    unix_seconds,
    when,
)

# Strings that DataFrame libraries and spreadsheets use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_MARKER_ARRAY = f"array({', '.join(map(repr, MISSING_MARKERS))})"

# A CSV field is zero or more quoted segments (a doubled quote ends one and starts the next), then
# unquoted characters. Possessive quantifiers prevent a regex stack overflow on long fields.
_FIELD = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
# Matches complete comma-terminated fields followed by a field with an unclosed quote.
_ENDS_INSIDE_QUOTES = r'\A(?:(?:"[^"]*+")*+(?:[^",][^,]*+)?,)*+(?:"[^"]*+")*+"'


def _strip_bom(content: Column | str) -> Column:
    return regexp_replace(content, r"\A\x{feff}", "")


def csv_records(content: Column | str) -> Column:
    """Split CSV content into records, dropping the byte-order mark and empty lines.

    LF, CRLF and CR terminate a record unless quoted. An unclosed quote is treated as a literal.
    """
    return regexp_extract_all(_strip_bom(content), lit(_RECORD), 0)


def csv_header(content: Column | str) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return regexp_extract(_strip_bom(content), _RECORD, 0)


def ends_inside_quotes(record: Column | str) -> Column:
    """Check whether a full or partial record has an unclosed quote."""
    return rlike(record, lit(_ENDS_INSIDE_QUOTES))


def csv_fields(record: Column | str) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields."""

    def unquote(raw: Column) -> Column:
        inner = replace(substr(raw, lit(2), length(raw) - 2), lit('""'), lit('"'))
        return when(raw.like('"%"'), inner).otherwise(raw)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(raw_fields, unquote)


def field(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_if_missing(value: Column) -> Column:
    """Replace missing-value markers with null. Whitespace-only values are preserved."""
    return when(~array_contains(expr(_MARKER_ARRAY), value), value)


def join_fields(values: Sequence[Column], fill_value: str | None = None) -> Column:
    """Concatenate string fields with single spaces.

    Missing fields are replaced with ``fill_value``. If it is None, they are skipped, and the
    result is null when all fields are missing.
    """
    normalized = [null_if_missing(value) for value in values]
    if fill_value is not None:
        return concat_ws(
            " ", *(coalesce(value, lit(fill_value)) for value in normalized)
        )
    return when(coalesce(*normalized).isNotNull(), concat_ws(" ", *normalized))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
