"""Queries that run the operators on full stored tables, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from newsift.llm.contamination import find_contamination
from newsift.llm.frames import to_utf8_bytes, temp_materializer
from newsift.llm.language import LanguageModel, fit_language_model, identify_languages
from newsift.llm.main_text import extract_main_text
from newsift.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from newsift.llm.packing import pack_documents
from newsift.llm.quality import fit_quality_model, score_quality
from newsift.llm.repeated_spans import find_repeated_spans
from newsift.llm.samples import sample_labelled_texts
from newsift.llm.top_k import quantize, top_inner_products
from newsift.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    infer_spans_from_labels,
)
from newsift.llm.url_rules import ALLOW, BLOCK, Rule, apply_url_rules

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path() -> str:
    """Return the path of the tokenizer used for sequence packing, under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, which is excluded from training. Null ids are False."""
    return (
        (crc32(to_utf8_bytes("doc_id")) % num_folds).eqNullSafe(fold).alias("held_out")
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on two thirds of the documents."""
    return fit_language_model(docs.filter(~held_out(3, 1)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed piece's token ids so that copies can be verified."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2048-token training sequences."""
    pieces = pack_documents(
        table(spark, data_dir, "documents"), get_tokenizer_path(), EOS_TOKEN_ID
    )
    return with_checksums(pieces).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, its share, and the full language distribution."""
    docs = table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", held_out(3, 1), "lang_pred", "score", "languages"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 80% of their word bigrams."""
    docs = table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)).drop(
        "text_hash"
    )


def repeat_removal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span deduplication counts and a SHA-256 digest of the remaining text."""
    deduplicated = find_repeated_spans(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and benchmark matches."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        "matches",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and return each document's toxicity score and spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").filter(~held_out(3, 1))
    with temp_materializer(spark, "toxicity") as materialize_temp:
        sample = materialize_temp(sample_labelled_texts(docs, labels, "toxic"))
        model = fit_toxicity_model(materialize_temp(infer_spans_from_labels(sample)))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out(3, 1), "score", _predicted_label(TOXICITY_THRESHOLD), "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the labels and return each document's quality score."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").filter(~held_out(5, 0))
    with temp_materializer(spark, "quality") as materialize_temp:
        model = fit_quality_model(
            materialize_temp(sample_labelled_texts(docs, labels, "quality"))
        )
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out(5, 0), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(
        table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by quantized inner product for every fiftieth ``vec_id``."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    return apply_url_rules(
        table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""
