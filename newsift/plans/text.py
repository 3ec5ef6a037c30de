"""Queries for text cleaning, tokenization and term extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lower, size

from newsift.functions import text
from newsift.operators import terms
from newsift.operators.corpus import from_class_tables
from newsift.plans import sql_parts as sql
from newsift.plans.tables import Tables

NUM_CONTRAST_TERMS = 50


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each text for the bag-of-words models and return it as a string and a word array."""
    words_df = (
        Tables(spark, folder)
        .corpus()
        .select("doc_id", text.clean_words("text").alias("words"))
    )
    return words_df.select("doc_id", array_join("words", " ").alias("clean"), "words")


CLEAN_TEXT_SQL = f"""
    SELECT doc_id, {sql.cleaned("text")} AS clean, {sql.words("text")} AS words
    FROM corpus_splits"""


def cleaning_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Count words per text before cleaning and after each step to show how much is removed."""
    steps_df = (
        Tables(spark, folder)
        .corpus()
        .withColumn(
            "without_links", text.strip_links(lower(text.null_to_empty("text")))
        )
        .withColumn("without_tags", text.strip_tags("without_links"))
        .withColumn(
            "clean", text.normalize_whitespace(text.letters_only("without_tags"))
        )
        .withColumnRenamed("text", "raw")
    )
    count_columns = [
        size(text.split_words(step)).alias(f"words_{step}")
        for step in steps_df.columns[1:]
    ]
    return steps_df.select("doc_id", *count_columns, "clean")


CLEANING_STEPS_SQL = f"""
    WITH steps AS (
        SELECT doc_id, coalesce(text, '') AS raw,
               regexp_replace(lower(raw), '{sql.LINK_PATTERN}', ' ', 'g') AS without_links,
               regexp_replace(without_links, '{sql.TAG_PATTERN}', ' ', 'g') AS without_tags,
               {sql.cleaned("text")} AS clean
        FROM corpus_splits)
    SELECT doc_id, {sql.word_count("raw")} AS words_raw,
           {sql.word_count("without_links")} AS words_without_links,
           {sql.word_count("without_tags")} AS words_without_tags,
           {sql.word_count("clean")} AS words_clean, clean
    FROM steps"""


def clean_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return three versions of each web page: links stripped, tags stripped and fully cleaned."""
    html = text.null_to_empty("html")
    pages_df = Tables(spark, folder).spread("pages")
    return pages_df.select(
        "page_id",
        text.strip_links(html).alias("without_links"),
        text.normalize_whitespace(text.strip_tags(html)).alias("without_tags"),
        text.clean_text(html).alias("clean"),
    )


CLEAN_PAGES_SQL = f"""
    SELECT page_id,
           regexp_replace(page, '{sql.LINK_PATTERN}', ' ', 'g') AS without_links,
           trim(regexp_replace(regexp_replace(page, '{sql.TAG_PATTERN}', ' ', 'g'),
                               '[{sql.WHITESPACE_CLASS}]+', ' ', 'g'), ' ') AS without_tags,
           {sql.cleaned("page")} AS clean
    FROM (SELECT page_id, coalesce(html, '') AS page FROM pages)"""


def word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize raw text in any language and extract its unigrams and bigrams."""
    return terms.with_terms(
        Tables(spark, folder).spread("documents"), terms.Analyzer(clean=False)
    )


WORD_NGRAMS_SQL = f"""
    SELECT doc_id, tokens,
           tokens || [pair[1] || ' ' || pair[2] FOR pair IN list_zip(tokens, tokens[2:], true)]
               AS terms
    FROM (SELECT doc_id, {sql.tokens("text")} AS tokens FROM documents)"""


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the train split's document-term count matrix in long format."""
    return terms.term_counts(Tables(spark, folder).train_texts())


TERM_COUNTS_SQL = (
    f"SELECT * FROM {sql.term_counts(sql.TRAIN_ROWS, 'doc_id', sql.cleaned('text'))}"
)


def class_term_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms that best discriminate between FAKE and REAL articles."""
    articles_df = from_class_tables(
        Tables(spark, folder).class_tables(), ["article_id"]
    )
    return terms.class_contrast(articles_df, NUM_CONTRAST_TERMS)


CLASS_CONTRAST_SQL = f"""
    WITH frequencies AS (
        SELECT term, count(*) FILTER (label = 0) AS fake_df, count(*) FILTER (label = 1) AS real_df,
               (SELECT count(*) FROM fake_articles)::HUGEINT AS fakes,
               (SELECT count(*) FROM real_articles)::HUGEINT AS reals
        FROM {sql.term_counts(sql.ARTICLES, "label, article_id", sql.cleaned("text"))}
        GROUP BY term),
    leads AS (SELECT *, real_df * fakes - fake_df * reals AS ahead FROM frequencies)
    SELECT CASE WHEN ahead > 0 THEN 'REAL' ELSE 'FAKE' END AS side,
           row_number() OVER (PARTITION BY ahead > 0 ORDER BY abs(ahead) DESC, term)::INT AS place,
           term, fake_df, real_df, ahead / (fakes * reals) AS gap
    FROM leads WHERE ahead <> 0 QUALIFY place <= {NUM_CONTRAST_TERMS}"""
