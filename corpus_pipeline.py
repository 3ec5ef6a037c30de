"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor never forces a completed stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from newsift.llm import queries
from newsift.llm.contamination import drop_contaminated
from newsift.llm.frames import materialize, temp_materializer
from newsift.llm.language import keep_known_languages
from newsift.llm.near_duplicates import drop_near_duplicates
from newsift.llm.packing import pack_documents
from newsift.llm.remnants import drop_residual_contamination
from newsift.llm.repeated_spans import remove_repeated_spans


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are mostly outside the corpus's known languages."""
    return keep_known_languages(docs, queries.train_language_model(docs))


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, or fragments of one left by passage removal."""
    original_docs = queries.table(spark, sf_dir, "documents")
    benchmark = queries.table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        drop_residual_contamination(docs, original_docs, benchmark), benchmark
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a training sequence."""
    chunks = pack_documents(docs, queries.get_tokenizer_path(), queries.EOS_TOKEN_ID)
    return queries.with_checksums(chunks)


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_near_duplicate_documents),
    ("suffix_array_dedup", remove_duplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    The first stage drops null and empty texts, and the second drops duplicate rows. Other nulls and
    extra columns pass through to the last stage. An empty table produces no chunks.
    """
    docs = queries.table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with temp_materializer(spark, "corpus-pipeline") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
