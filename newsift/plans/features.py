"""Queries that build vocabularies, TF-IDF features and mean word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsift.functions.fields import utc_day
from newsift.operators import tfidf, word_vectors
from newsift.operators.lookup import LookupTable
from newsift.operators.terms import Analyzer, common_terms, resolve_min_df
from newsift.plans import sql_parts as sql
from newsift.plans.tables import WORD_VECTOR_DIM, Tables
from newsift.sources.scratch import create_scratch_folder
from newsift.sources.vector_file import import_word_vectors

MIN_DF_FRACTION = 0.001


def _load_saved_vocabulary(tables: Tables) -> LookupTable:
    return LookupTable.measured(
        tables.scan("saved_terms").select("term", "idf"), "term"
    )


def vocabulary_min_df(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1- to 3-grams found in at least 0.1% of training documents (minimum two)."""
    train = Tables(spark, folder).train_texts()
    min_df = max(2, resolve_min_df(MIN_DF_FRACTION, train.count()))
    return common_terms(train, min_df, longest=3)


COMMON_TERMS_SQL = f"""
    SELECT term, len(string_split(term, ' '))::INT AS word_count, df, cf
    FROM {sql.train_frequencies(longest=3)}
    WHERE 1000 * df >= (SELECT count(*) FROM {sql.TRAIN_ROWS})"""


def tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a size-limited vocabulary on the train split, with term IDs and IDF."""
    return tfidf.learn_vocabulary(Tables(spark, folder).train_texts()).entries


VOCABULARY_SQL = f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, df, cf, idf
    FROM (SELECT * FROM {sql.train_frequencies()} ORDER BY cf DESC, term LIMIT 100000)"""


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sparse, L2-normalized TF-IDF vectors for all splits using the training vocabulary."""
    tables = Tables(spark, folder)
    vocabulary = tfidf.learn_vocabulary(tables.train_texts())
    return tfidf.tfidf_vectors(tables.corpus("split"), vocabulary, Analyzer())


TFIDF_VECTORS_SQL = f"""
    WITH cells AS (
        SELECT doc_id, term_id, occurrences * idf
               / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
        FROM {sql.term_counts("corpus_splits", "doc_id", sql.cleaned("text"))}
        JOIN ({VOCABULARY_SQL}) USING (term))
    SELECT doc_id, split, coalesce(term_ids, []) AS term_ids, coalesce(weights, []) AS weights
    FROM corpus_splits LEFT JOIN (
        SELECT doc_id, list(term_id ORDER BY term_id) AS term_ids,
               list(weight ORDER BY term_id) AS weights
        FROM cells GROUP BY doc_id) USING (doc_id)"""


def vocabulary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute long-format TF-IDF features for scoring requests using the saved vocabulary."""
    tables = Tables(spark, folder)
    features = tfidf.tfidf_values(
        tables.requests(), _load_saved_vocabulary(tables), Analyzer(clean=False)
    )
    return features.select("request_id", "term", "occurrences", "tfidf")


REQUEST_FEATURES_SQL = f"""
    SELECT request_id, term, occurrences, tfidf
    FROM {sql.saved_tfidf_values(sql.REQUESTS, "request_id")}"""


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved vocabulary's daily coverage of incoming text, as a retraining signal."""
    tables = Tables(spark, folder)
    requests = tables.requests("received_at").select(
        "request_id", utc_day("received_at").alias("received_day"), "text"
    )
    vocabulary = _load_saved_vocabulary(tables)
    coverage = tfidf.compute_coverage(
        requests, vocabulary, Analyzer(clean=False), ["received_day"]
    )
    return coverage.withColumnRenamed("text_count", "request_count")


DAILY_COVERAGE_SQL = f"""
    WITH totals AS (
        SELECT request_id, sum(occurrences) AS terms,
               sum(occurrences) FILTER (idf IS NOT NULL) AS known
        FROM {sql.term_counts(sql.REQUESTS, "request_id", "text")}
        LEFT JOIN saved_terms USING (term) GROUP BY request_id)
    SELECT {sql.utc_day("received_at")} AS received_day, count(*) AS request_count,
           coalesce(sum(terms), 0)::BIGINT AS term_count,
           coalesce(sum(known), 0)::BIGINT AS known_count,
           coalesce(sum(known), 0) / sum(terms) AS known_share,
           count(*) FILTER (known IS NULL) AS featureless_count
    FROM {sql.REQUESTS} LEFT JOIN totals USING (request_id) GROUP BY received_day"""


def word_vector_source(spark: SparkSession, folder: str) -> DataFrame:
    """Load a word-vector text file into a table, quarantining invalid lines."""
    lines = Tables(spark, folder).spread("vector_lines")
    scratch_dir = create_scratch_folder(spark, "word-vectors")
    return import_word_vectors(lines, "vector_lines", WORD_VECTOR_DIM, scratch_dir)


PARSED_VECTORS_SQL = r"""
    WITH fields AS (
        SELECT line_no, string_split(rtrim(line_text, ' '), ' ') AS fields FROM vector_lines),
    parsed AS (
        SELECT fields[1] AS word, line_no,
               [try_cast(x AS FLOAT) FOR x IN fields[2:]
                IF regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(try_cast(x AS FLOAT))] AS vector
        FROM fields WHERE len(fields) = 101)
    SELECT * FROM parsed WHERE word <> '' AND len(vector) = 100
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY line_no) = 1"""


def word_vector_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's known words with their occurrence counts and vector L2 norms.

    A word's contribution to the document's mean vector is proportional to both.
    """
    tables = Tables(spark, folder)
    return word_vectors.known_words(tables.corpus(), tables.word_vectors())


KNOWN_WORDS_SQL = f"""
    SELECT doc_id, word, occurrences,
           sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS vector_length
    FROM (SELECT doc_id, word, count(*) AS occurrences
          FROM (SELECT doc_id, unnest({sql.words("text")}) AS word FROM corpus_splits) GROUP BY ALL)
    JOIN word_vectors USING (word)"""


def unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corpus words that have no pretrained vector, with their frequencies."""
    tables = Tables(spark, folder)
    return word_vectors.unknown_words(tables.corpus(), tables.word_vectors())


UNKNOWN_WORDS_SQL = f"""
    WITH uses AS (SELECT doc_id, unnest({sql.words("text")}) AS word FROM corpus_splits)
    SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count,
           count(*) / (SELECT count(*) FROM uses) AS share
    FROM uses ANTI JOIN word_vectors USING (word) GROUP BY word"""


def mean_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each document by averaging the vectors of its known words."""
    tables = Tables(spark, folder)
    return word_vectors.mean_word_vectors(tables.corpus(), tables.word_vectors())


MEAN_VECTORS_SQL = f"""
    SELECT doc_id, word_count, known_count, vector
    FROM {sql.mean_vectors("corpus_splits", "doc_id")}"""
