"""Input tables and their declared schemas for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from newsift.functions.labels import FAKE, REAL, is_labelled
from newsift.functions.scores import logit_margin
from newsift.models.registry import ModelRegistry
from newsift.operators.corpus import filter_split
from newsift.operators.subwords import SubwordVocabulary
from newsift.operators.word_vectors import WordVectors
from newsift.sources.parquet import read_table, repartition_if_small

WORD_VECTOR_DIM = 100

# The first column of each table is its id.
SCHEMAS = {
    "corpus_splits": "doc_id bigint, split string, text string, label int, outlet_id bigint",
    "fake_articles": (
        "article_id bigint, title string, text string, subject string, published string"
    ),
    "real_articles": (
        "article_id bigint, published string, subject string, title string, text string,"
        " outlet_id bigint"
    ),
    "labelled_claims": (
        "row_id bigint, claim_id bigint, headline string, view_count bigint, claim_text string,"
        " verdict string, rated_at timestamp"
    ),
    "upload_files": "file_id bigint, uploaded_at timestamp, content string",
    "score_requests": (
        "request_id bigint, outlet_id bigint, model string, text string, sent_at timestamp,"
        " received_at timestamp"
    ),
    "eval_logits": (
        "output_id bigint, run_name string, split string, label int, logits array<float>"
    ),
    "vector_lines": "line_no bigint, line_text string",
    "word_vectors": "word string, vector array<float>",
    "subword_vocab": "piece string, piece_index bigint",
    "saved_terms": "term string, idf double, weight double",
    "saved_models": (
        "model_name string, intercept double, coefficients array<double>, vector_name string,"
        " dim int, network binary"
    ),
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, html string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored in a folder as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without repartitioning."""
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning by id if small so expensive per-row work uses all cores."""
        df = self.scan(name)
        return repartition_if_small(df, self.path(name), df.columns[:1])

    def corpus(self, *columns: str) -> DataFrame:
        """Select ``doc_id``, the given columns and ``text`` from the labelled corpus."""
        return self.spread("corpus_splits").select("doc_id", *columns, "text")

    def splits(self) -> DataFrame:
        """Return the corpus with the columns that the training and evaluation jobs expect."""
        return self.corpus("split", "label")

    def train_texts(self) -> DataFrame:
        """Return ``doc_id`` and ``text`` for the train split."""
        return filter_split(self.corpus("split"), "train")

    def test_rows(self) -> DataFrame:
        """Return ``doc_id``, ``label`` and ``text`` for test rows labelled 0 or 1."""
        return filter_split(self.splits(), "test").filter(is_labelled())

    def class_tables(self, spread: bool = True) -> dict[int, DataFrame]:
        """Return the article tables keyed by label."""
        read = self.spread if spread else self.scan
        return {FAKE: read("fake_articles"), REAL: read("real_articles")}

    def uploads(self) -> DataFrame:
        """Return each uploaded file's ``content`` with a ``file_name`` derived from its id."""
        file_name = concat(col("file_id").cast("string"), lit(".csv"))
        return self.spread("upload_files").select(
            file_name.alias("file_name"), "content"
        )

    def requests(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return ``request_id``, ``columns`` and ``text`` for unique requests matching ``where``.

        Each task deduplicates its rows before the shuffle. The result is partitioned by
        ``request_id``, so downstream per-request operations need no shuffle.
        """
        requests_df = self.scan("score_requests").filter(
            lit(True) if where is None else where
        )
        deduplicated_df = requests_df.select(
            "request_id", *columns, "text"
        ).dropDuplicates(["request_id"])
        return repartition_if_small(
            deduplicated_df, self.path("score_requests"), ["request_id"]
        )

    def run_outputs(self) -> DataFrame:
        """Read the logged outputs of model runs and add a ``margin`` column."""
        return self.scan("eval_logits").withColumn("margin", logit_margin("logits"))

    def word_vectors(self) -> WordVectors:
        """Load and validate the pretrained word vectors."""
        return WordVectors.checked(
            self.scan("word_vectors"), "word_vectors", WORD_VECTOR_DIM
        )

    def subword_vocabulary(self) -> SubwordVocabulary:
        """Load the sequence model's subword vocabulary."""
        return SubwordVocabulary.from_table(self.scan("subword_vocab"))

    def registry(self) -> ModelRegistry:
        """Return a registry of the models saved as tables."""
        return ModelRegistry(self.scan)


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``file_name`` generated by ``Tables.uploads`` with the original ``file_id``."""
    file_id = substring_index("file_name", ".", 1).cast("bigint")
    return df.select(file_id.alias("file_id"), "*").drop("file_name")
