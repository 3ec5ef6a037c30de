"""Queries that build, split, store and check a labelled corpus."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsift.functions.labels import label_name, label_status, parse_label
from newsift.jobs.prepare import prepare
from newsift.operators import corpus
from newsift.operators.sampling import Sampler, split_exact
from newsift.plans import exports
from newsift.plans import sql_parts as sql
from newsift.plans.tables import Tables, with_file_id
from newsift.settings import SplitSettings
from newsift.sources.csv_files import read_csv
from newsift.sources.parquet import write_table
from newsift.sources.scratch import create_scratch_folder
from newsift.sources.split_store import read_splits, write_splits
from newsift.sources.uploads import read_uploads

QUICK_RUN_ROWS = 500
SAMPLE_PERCENT = 25


def prepare_class_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write stratified splits from one article file per class."""
    scratch_dir = create_scratch_folder(spark, "class-files")
    prepare(
        spark,
        exports.export_article_files(Tables(spark, folder), scratch_dir),
        f"{scratch_dir}/data",
    )
    return read_splits(spark, f"{scratch_dir}/data")


def prepare_files_without_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``prepare_class_files``, but with no ID column: articles are numbered in file order."""
    scratch_dir = create_scratch_folder(spark, "class-files")
    source = replace(
        exports.export_article_files(Tables(spark, folder), scratch_dir), id_column=None
    )
    prepare(spark, source, f"{scratch_dir}/data")
    return read_splits(spark, f"{scratch_dir}/data")


def prepare_labelled_file(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write stratified splits from a labelled file with custom column names."""
    scratch_dir = create_scratch_folder(spark, "labelled-file")
    prepare(
        spark,
        exports.export_claim_file(Tables(spark, folder), scratch_dir),
        f"{scratch_dir}/data",
    )
    return read_splits(spark, f"{scratch_dir}/data")


def prepare_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write stratified splits from uploaded files, whose records have no IDs."""
    scratch_dir = create_scratch_folder(spark, "uploaded-files")
    prepare(
        spark,
        exports.upload_folder(Tables(spark, folder), scratch_dir),
        f"{scratch_dir}/data",
    )
    return with_file_id(read_splits(spark, f"{scratch_dir}/data")).drop("record_no")


def prepare_capped_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare a small corpus for a quick run, and flag which sampled rows were retained."""
    scratch_dir = create_scratch_folder(spark, "capped-corpus")
    source = exports.export_claim_file(Tables(spark, folder), scratch_dir)
    prepared = prepare(
        spark, source, f"{scratch_dir}/data", SplitSettings(max_samples=QUICK_RUN_ROWS)
    )
    retained_rows = read_splits(spark, f"{scratch_dir}/data")
    sampled_rows = retained_rows.unionByName(prepared.dropped, allowMissingColumns=True)
    return sampled_rows.select(
        "row_id", "label", col("split").isNotNull().alias("kept"), "split"
    )


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from uploaded files, quarantining invalid files and oversized records."""
    scratch_dir = create_scratch_folder(spark, "csv-scan")
    records = read_uploads(
        spark, exports.upload_folder(Tables(spark, folder), scratch_dir).path
    )
    flagged = records.withColumn("quarantined", corpus.is_quarantined())
    stored = write_table(
        flagged, f"{scratch_dir}/records", partition_by=["quarantined"]
    )
    return with_file_id(stored.filter(~col("quarantined"))).select(
        "file_id", "text", "label"
    )


def csv_scan_in_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus from CSV in parallel blocks, using the code path for very large files."""
    scratch_dir = create_scratch_folder(spark, "csv-blocks")
    dtypes = exports.export_csv(Tables(spark, folder), "corpus_splits", scratch_dir)
    return read_csv(
        spark, f"{scratch_dir}/corpus_splits", dtypes, one_row_bytes=0
    ).select(*dtypes)


CORPUS_AFTER_CSV_SQL = (
    f"SELECT * REPLACE ({sql.present('text')} AS text) FROM corpus_splits"
)


def assemble_text(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus from title and body only, excluding the subject to avoid label leakage."""
    tables = Tables(spark, folder).class_tables(spread=False)
    return corpus.from_class_tables(
        tables, ["article_id"], ("title", "text"), missing_as=None
    )


ASSEMBLED_TEXT_SQL = f"""
    SELECT label, article_id,
           nullif(concat_ws(' ', {sql.present("title")}, {sql.present("text")}), '') AS text
    FROM (SELECT 0 AS label, article_id, title, text FROM fake_articles
          UNION ALL SELECT 1, article_id, title, text FROM real_articles)"""


def assemble_text_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate all string columns into text for a source without the standard columns."""
    source = Tables(spark, folder).scan("labelled_claims").drop("verdict")
    return source.select("row_id", corpus.build_text_column(source).alias("text"))


FALLBACK_TEXT_SQL = f"""
    SELECT row_id, {sql.concat_with_nan("headline", "claim_text")} AS text FROM labelled_claims"""


def normalize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each verdict into a class label, flagging missing and invalid values."""
    verdict = col("verdict")
    claims = Tables(spark, folder).scan("labelled_claims")
    return claims.select(
        "row_id",
        label_status(verdict).alias("status"),
        parse_label(verdict).alias("label"),
    ).withColumn("label_name", label_name(col("label")))


NORMALIZED_LABELS_SQL = f"""
    SELECT row_id,
           CASE WHEN {sql.present("verdict")} IS NULL THEN 'missing'
                WHEN label IS NULL THEN 'invalid' ELSE 'ok' END AS status,
           label, ['FAKE', 'REAL'][label + 1] AS label_name
    FROM (SELECT *, {sql.label_of("verdict")} AS label FROM labelled_claims)"""


def split_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Re-split the corpus with exact split sizes, stratified by label."""
    rows = Tables(spark, folder).scan("corpus_splits").select("doc_id", "label")
    return split_exact(rows, ["doc_id"]).rows.withColumnRenamed("split", "new_split")


def split_random(spark: SparkSession, folder: str) -> DataFrame:
    """Split the unlabelled requests with exact split sizes and no stratification."""
    requests = (
        Tables(spark, folder).scan("score_requests").select("request_id").distinct()
    )
    return split_exact(requests, ["request_id"]).rows


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of exactly 25% of the corpus."""
    rows = Tables(spark, folder).scan("corpus_splits").select("doc_id", "label", "text")
    sampler = Sampler(rows, ["doc_id"])
    return sampler.draw(sampler.size_of(SAMPLE_PERCENT))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and class balance of each stored split."""
    return corpus.split_sizes(Tables(spark, folder).scan("corpus_splits"))


SPLIT_SIZES_SQL = """
    SELECT split, count(*) AS row_count, count(*) FILTER (label = 0) AS fake_count,
           count(*) FILTER (label = 1) AS real_count,
           count(*) / (SELECT count(*) FROM corpus_splits) AS share
    FROM corpus_splits GROUP BY split"""


def split_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as CSV by split, then read back only the test split."""
    scratch_dir = create_scratch_folder(spark, "split-store")
    write_splits(Tables(spark, folder).splits(), ["doc_id"], scratch_dir)
    return corpus.filter_split(read_splits(spark, scratch_dir), "test")


STORED_TEST_SPLIT_SQL = f"""
    SELECT doc_id, {sql.present("text")} AS text, label FROM corpus_splits WHERE split = 'test'"""


def check_train_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train split's label counts and first rows as a sanity check before training."""
    train = corpus.filter_split(Tables(spark, folder).scan("corpus_splits"), "train")
    return corpus.overview(train.select("doc_id", "text", "label"), ["doc_id"])


TRAIN_OVERVIEW_SQL = f"""
    SELECT 'counts' AS section, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS place,
           label, count(*) AS row_count, NULL::BIGINT AS doc_id, NULL::VARCHAR AS text
    FROM {sql.TRAIN_ROWS} GROUP BY label
    UNION ALL
    SELECT 'preview', row_number() OVER (ORDER BY doc_id)::INT AS place, label, NULL, doc_id, text
    FROM {sql.TRAIN_ROWS} QUALIFY place <= 5"""
