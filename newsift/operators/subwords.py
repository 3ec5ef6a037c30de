"""Subword tokenization for sequence models: encoding, truncation, attention masks and padding."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    size,
    struct,
)

from newsift.errors import InputError
from newsift.kernels.wordpiece import encode_batches, framed
from newsift.operators.ordering import with_row_index

REQUIRED_PIECES = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
# Every task holds the vocabulary in memory, along with the model's embedding for each token.
MAX_PIECES = 2_000_000


class SubwordVocabulary:
    """A WordPiece vocabulary that maps each token to its model input id.

    Unless ``strip_accents`` overrides it, accents are stripped when text is lowercased.
    """

    def __init__(
        self,
        spark: SparkSession,
        ids: dict[str, int],
        lower_case: bool = True,
        strip_accents: bool | None = None,
    ) -> None:
        missing_tokens = [token for token in REQUIRED_PIECES if token not in ids]
        if missing_tokens:
            raise InputError(
                f"the subword vocabulary is absent or lacks the pieces {missing_tokens}"
            )
        if len(ids) > MAX_PIECES:
            raise InputError(
                f"a subword vocabulary can have at most {MAX_PIECES} pieces"
            )
        self._spark = spark
        self.ids = ids
        self.lower_case = lower_case
        self.strip_accents = strip_accents

    @classmethod
    def from_table(cls, vocab_df: DataFrame) -> SubwordVocabulary:
        """Load a vocabulary from a DataFrame with ``piece`` and ``piece_index`` columns."""
        columns = (
            vocab_df.select("piece", "piece_index")
            .limit(MAX_PIECES + 1)
            .toArrow()
            .to_pydict()
        )
        return cls(
            vocab_df.sparkSession, dict(zip(columns["piece"], columns["piece_index"]))
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(
            (self.ids, self.lower_case, self.strip_accents)
        )

    def piece_count(self, text: Column | str) -> Column:
        """Count the subword tokens in raw, untruncated text, excluding [CLS] and [SEP]."""
        broadcast_vocab = self._shared

        @arrow_udf("int")
        def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                token_ids.value_lengths()
                for token_ids in encode_batches(batches, *broadcast_vocab.value)
            )

        return count_pieces(text)

    def input_ids(self, text: Column | str, max_length: int) -> Column:
        """Encode raw text as token ids, truncated to ``max_length`` including [CLS] and [SEP]."""
        broadcast_vocab = self._shared
        framing_args = (self.ids["[CLS]"], self.ids["[SEP]"], max_length)

        @arrow_udf("array<int>")
        def wordpiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                framed(token_ids, *framing_args)
                for token_ids in encode_batches(batches, *broadcast_vocab.value)
            )

        return wordpiece(text)


def encode(df: DataFrame, vocabulary: SubwordVocabulary, max_length: int) -> DataFrame:
    """Replace ``text`` with ``input_ids`` and an all-ones ``attention_mask`` of the same length."""
    return (
        df.withColumn("input_ids", vocabulary.input_ids("text", max_length))
        .withColumn("attention_mask", array_repeat(lit(1), size("input_ids")))
        .drop("text")
    )


def pad_batches(
    encoded_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    batch_size: int,
    pad_id: int = 0,
) -> DataFrame:
    """Batch each group in ``order_col`` order and pad each batch to its longest sequence.

    Adds ``batch_no`` and ``slot``. Input ids are padded with ``pad_id`` and attention masks with 0.
    """
    batch_max_length = F.max(size("input_ids")).over(
        Window.partitionBy(*group_cols, "batch_no")
    )

    def pad_array(array_col: str, pad_value: int) -> Column:
        return concat(array_col, array_repeat(lit(pad_value), "_padding"))

    return (
        with_row_index(encoded_df, group_cols, order_col, "_position")
        .withColumn("batch_no", expr(f"_position div {int(batch_size)}"))
        .withColumn("slot", (col("_position") % batch_size).cast("int"))
        .withColumn("_padding", batch_max_length - size("input_ids"))
        .withColumn("input_ids", pad_array("input_ids", pad_id))
        .withColumn("attention_mask", pad_array("attention_mask", 0))
        .drop("_position", "_padding")
    )


def truncation_counts(
    df: DataFrame,
    vocabulary: SubwordVocabulary,
    group_cols: Sequence[str],
    max_lengths: Sequence[int],
) -> DataFrame:
    """Count truncated documents and retained tokens per group and ``max_length``."""
    token_count = col("pieces")
    length_stats = [
        struct(
            lit(max_length).alias("max_length"),
            count("*").alias("doc_count"),
            count_if(token_count > max_length - 2).alias("truncated_count"),
            F.sum(token_count).alias("total_pieces"),
            F.sum(least(token_count, lit(max_length - 2))).alias("kept_pieces"),
        )
        for max_length in max_lengths
    ]
    return (
        df.select(*group_cols, vocabulary.piece_count("text").alias("pieces"))
        .groupBy(*group_cols)
        .agg(array(*length_stats).alias("lengths"))
        .select(*group_cols, inline("lengths"))
    )
