"""The three supported sources of labelled text.

Each source loads its id columns plus ``text``, ``label`` and ``problem``. A source without an id
column includes each record's source position instead, which ``assign_record_numbers`` converts to
``record_no``. Records from large files are materialized, under ``scratch`` if it is provided.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from newsift.functions.labels import FAKE, LABEL_WORDS, REAL
from newsift.operators import corpus
from newsift.sources.csv_files import find_non_text_columns, read_csv
from newsift.sources.positions import SOURCE_POSITION_COLUMN
from newsift.sources.uploads import read_uploads

RECORD_NUMBER_COLUMN = "record_no"
_ERROR_COLUMNS = ("problem", "raw_record")


@dataclass(frozen=True)
class ClassFiles:
    """One CSV file or directory per class. ``build_text_column`` builds the text from ``fields``."""

    fake_path: str
    real_path: str
    id_column: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    fields: tuple[str, ...] = corpus.ARTICLE_FIELDS
    missing_as: str | None = corpus.MISSING_PLACEHOLDER

    @property
    def paths(self) -> list[str]:
        return [self.fake_path, self.real_path]

    @property
    def ids(self) -> list[str]:
        return ["label", self.id_column or RECORD_NUMBER_COLUMN]

    def load(self, spark: SparkSession, scratch: str | None = None) -> DataFrame:
        passthrough_columns = [
            self.id_column or SOURCE_POSITION_COLUMN,
            *_ERROR_COLUMNS,
        ]
        paths = {FAKE: self.fake_path, REAL: self.real_path}
        dfs_by_label = {
            label: self._table(spark, path, scratch) for label, path in paths.items()
        }
        return corpus.from_class_tables(
            dfs_by_label, passthrough_columns, self.fields, self.missing_as
        )

    def _table(self, spark: SparkSession, path: str, scratch: str | None) -> DataFrame:
        """Read the CSV data for one class.

        If none of ``fields`` is present, the text is built from all string columns, so undeclared
        non-text columns are dropped.
        """
        df = read_csv(spark, path, self.types, scratch=scratch)
        if set(self.fields) & set(df.columns):
            return df
        known_columns = {
            self.id_column,
            SOURCE_POSITION_COLUMN,
            *_ERROR_COLUMNS,
            *self.types,
        }
        undeclared_columns = [name for name in df.columns if name not in known_columns]
        return df.drop(*find_non_text_columns(df, undeclared_columns))


@dataclass(frozen=True)
class LabelledFile:
    """One CSV file or directory with a text column and a label column."""

    path: str
    text_column: str = "text"
    label_column: str = "label"
    id_column: str | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    label_words: Mapping[str, int] = field(default_factory=LABEL_WORDS.copy)

    @property
    def paths(self) -> list[str]:
        return [self.path]

    @property
    def ids(self) -> list[str]:
        return [self.id_column or RECORD_NUMBER_COLUMN]

    def load(self, spark: SparkSession, scratch: str | None = None) -> DataFrame:
        df = read_csv(spark, self.path, self.types, scratch=scratch)
        passthrough_columns = [
            self.id_column or SOURCE_POSITION_COLUMN,
            *_ERROR_COLUMNS,
        ]
        return corpus.from_labelled_table(
            df,
            passthrough_columns,
            self.text_column,
            self.label_column,
            self.label_words,
        )


@dataclass(frozen=True)
class UploadFolder:
    """A directory of CSV files that each have ``text`` and ``label`` columns in any position."""

    path: str

    @property
    def paths(self) -> list[str]:
        return [self.path]

    @property
    def ids(self) -> list[str]:
        return ["file_name", RECORD_NUMBER_COLUMN]

    def load(self, spark: SparkSession, scratch: str | None = None) -> DataFrame:
        records_df = read_uploads(spark, self.path, scratch)
        return corpus.from_labelled_table(records_df, [*self.ids, *_ERROR_COLUMNS])


CorpusSource = ClassFiles | LabelledFile | UploadFolder
