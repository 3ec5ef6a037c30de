"""Build a labelled corpus from source tables and profile it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when
from pyspark.sql.types import StringType

from newsift.errors import InputError
from newsift.functions.fields import field, join_fields, null_if_missing
from newsift.functions.labels import FAKE, LABEL_WORDS, REAL, label_status, parse_label

# The fields concatenated into an article's text, in order, and the placeholder for missing values.
ARTICLE_FIELDS = ("title", "text", "subject")
MISSING_PLACEHOLDER = "nan"

INVALID_LABEL = "invalid_label"


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``InputError``, listing the available columns, if a required column is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"the source has no column {missing}; its columns are {df.columns}"
        )


def resolve_text_columns(
    df: DataFrame, preferred_columns: Sequence[str] = ARTICLE_FIELDS
) -> list[str]:
    """Return the preferred columns that exist in ``df``, or all string columns if none do."""
    matched_columns = [name for name in preferred_columns if name in df.columns]
    string_columns = [
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    ]
    if not matched_columns and not string_columns:
        raise InputError(f"no column of the source holds text: {df.columns}")
    return matched_columns or string_columns


def build_text_column(
    df: DataFrame,
    preferred_columns: Sequence[str] = ARTICLE_FIELDS,
    missing_as: str | None = MISSING_PLACEHOLDER,
) -> Column:
    """Concatenate the columns from ``resolve_text_columns`` using ``join_fields``."""
    columns = [
        field(name).cast("string")
        for name in resolve_text_columns(df, preferred_columns)
    ]
    return join_fields(columns, missing_as)


def from_class_tables(
    tables_by_label: Mapping[int, DataFrame],
    keep_columns: Sequence[str],
    preferred_columns: Sequence[str] = ARTICLE_FIELDS,
    missing_as: str | None = MISSING_PLACEHOLDER,
) -> DataFrame:
    """Union one table per label into a corpus with ``label``, ``keep_columns`` and ``text``.

    The tables may have different schemas. Articles are not deduplicated.
    """

    def to_labelled_df(label: int, df: DataFrame) -> DataFrame:
        require_columns(df, keep_columns)
        text = build_text_column(df.drop(*keep_columns), preferred_columns, missing_as)
        return df.select(lit(label).alias("label"), *keep_columns, text.alias("text"))

    return reduce(
        DataFrame.unionByName,
        (to_labelled_df(*entry) for entry in tables_by_label.items()),
    )


def from_labelled_table(
    df: DataFrame,
    keep_columns: Sequence[str],
    text_column: str = "text",
    label_column: str = "label",
    label_mapping: Mapping[str, int] = LABEL_WORDS,
) -> DataFrame:
    """Build a corpus with ``keep_columns``, ``text``, ``label``, ``raw_label`` and ``problem``.

    Missing values become null. ``problem`` holds the quarantine reason: the source's ``problem``
    value takes precedence if that column is kept; otherwise it flags an unrecognised label.
    """
    require_columns(df, [*keep_columns, text_column, label_column])
    raw_label = field(label_column).cast("string")
    label_error = when(
        label_status(raw_label, label_mapping) == "invalid", INVALID_LABEL
    )
    return df.select(
        *(name for name in keep_columns if name != "problem"),
        null_if_missing(field(text_column).cast("string")).alias("text"),
        parse_label(raw_label, label_mapping).alias("label"),
        raw_label.alias("raw_label"),
        (
            coalesce("problem", label_error)
            if "problem" in keep_columns
            else label_error
        ).alias("problem"),
    )


def is_quarantined() -> Column:
    """Return whether a row has a ``problem`` that needs review."""
    return col("problem").isNotNull()


def is_complete() -> Column:
    """Return whether ``text`` and ``label`` are both non-null. Whitespace-only text is accepted."""
    return col("text").isNotNull() & col("label").isNotNull()


def label_counts(df: DataFrame) -> DataFrame:
    """Return ``row_count`` per label, with its rank by descending count in ``place``."""
    rank = F.row_number().over(Window.orderBy(desc("row_count"), "label"))
    counts_df = (
        df.na.drop(subset="label").groupBy("label").agg(count("*").alias("row_count"))
    )
    return counts_df.withColumn("place", rank)


def preview(df: DataFrame, id_columns: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest ids, with their row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*id_columns))
    return df.orderBy(*id_columns).limit(num_rows).withColumn("place", row_number)


def overview(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Union ``label_counts`` and ``preview``, tagging each row with its ``section``."""
    section = lit("counts").alias("section")
    counts_df = label_counts(df).select(section, "place", "label", "row_count")
    preview_df = preview(df, id_columns).withColumn("section", lit("preview"))
    return counts_df.unionByName(preview_df, allowMissingColumns=True)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``split`` column."""
    return df.filter(col("split") == split).drop("split")


def split_sizes(df: DataFrame) -> DataFrame:
    """Return each split's row count, class counts and share of the corpus."""
    sizes_df = df.groupBy("split").agg(
        count("*").alias("row_count"),
        count_if(col("label") == FAKE).alias("fake_count"),
        count_if(col("label") == REAL).alias("real_count"),
    )
    total = F.sum("row_count").over(Window.partitionBy())
    return sizes_df.withColumn("share", col("row_count") / total)
