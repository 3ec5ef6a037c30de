"""Language identification for documents that may mix languages.

Each language is modelled as a distribution over hashed byte n-grams, counted over all training
texts. A document is split into short segments, expectation-maximisation estimates each language's
share of them, and a language is reported only if it improves the penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, isnotnull, lit, struct

from newsift.errors import TrainingDataError
from newsift.llm.frames import require, to_utf8_bytes, with_text_columns
from newsift.llm.kernels import mixture
from newsift.llm.kernels.arrays import sizes_to_offsets
from newsift.llm.kernels.memory import reuse_freed_memory
from newsift.llm.kernels.texts import Texts, as_lists, as_strings, batches

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes one megabyte per language.
MAX_LANGUAGES = 200
SMOOTHING = 0.01
PENALTY = 4.0
MIN_KNOWN_SHARE = 0.5

_OUTPUT_COLUMNS = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the log probability of each n-gram bucket per language."""

    languages: list[str]
    table: np.ndarray


def fit_language_model(
    labelled: DataFrame, smoothing: float = SMOOTHING
) -> LanguageModel:
    """Fit a model from n-gram counts of the full ``text`` per ``lang``, skipping rows with nulls."""
    require(0 < smoothing < 1, "smoothing must lie between 0 and 1")
    train_df = labelled.select(col("lang").cast("string"), to_utf8_bytes()).filter(
        isnotnull("lang")
    )
    lang_rows = (
        train_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise TrainingDataError(f"more than {MAX_LANGUAGES} languages")
    languages = [lang for (lang,) in lang_rows]

    def count_ngrams(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        counts = np.zeros(mixture.BUCKETS * len(languages), np.int64)
        for batch in partition:
            lang_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for row_slice in batches(batch["text"]):
                texts = mixture.normalize_letters(Texts.of(batch["text"][row_slice]))
                lang_offsets = np.repeat(
                    lang_idx[row_slice] * mixture.BUCKETS, np.diff(texts.offsets)
                )
                for buckets in mixture.ngram_buckets(texts):
                    np.add.at(counts, lang_offsets + buckets, 1)
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_idx, "count": counts[flat_idx]})

    partial_counts = train_df.mapInArrow(count_ngrams, "cell long, count long")
    flat_idx, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros((len(languages), mixture.BUCKETS), np.float32)
    counts.put(flat_idx.to_numpy(), totals.to_numpy())
    nonempty_idx = np.flatnonzero(counts.any(axis=1))
    log_probs = mixture.log_probabilities(
        np.ascontiguousarray(counts[nonempty_idx].T), smoothing
    )
    return LanguageModel([languages[i] for i in nonempty_idx], log_probs)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add the ``languages`` and shares detected in each full text, and the top one as ``lang_pred``.

    ``score`` is the share of ``lang_pred``. Text that matches no language in the model is left
    unassigned, so the shares may sum to less than 1. Ties go to the first language in sorted order.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model is empty. Each input row is classified on its text alone and produces one output row.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)

    def identify_batch(batch: pa.Array) -> list:
        texts = mixture.normalize_letters(Texts.of(batch))
        likelihoods, offsets = mixture.segment_likelihoods(texts, broadcast_table.value)
        shares = mixture.select_languages(likelihoods, offsets, penalty)
        has_letter = pc.match_substring_regex(as_strings(batch), r"\pL").to_numpy(False)
        shares[~has_letter | (np.diff(offsets) == 0)] = shares[:, -1] = 0

        fallback_idx = mixture.most_likely_known_language(likelihoods, offsets)
        predicted_idx = np.where(
            shares.any(axis=1), shares.argmax(axis=1), fallback_idx
        )
        row_idx, lang_idx = np.nonzero(shares)
        entries = pa.StructArray.from_arrays(
            [labels.take(lang_idx), shares[row_idx, lang_idx]], ["lang", "share"]
        )
        return [
            labels.take(np.where(has_letter, predicted_idx, len(labels) - 1)),
            shares.max(axis=1).clip(0, 1),
            as_lists(entries, sizes_to_offsets(np.count_nonzero(shares, axis=1))),
        ]

    return with_text_columns(docs, _OUTPUT_COLUMNS, identify_batch)


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = MIN_KNOWN_SHARE
) -> DataFrame:
    """Keep rows where at least ``min_share`` of the text is in the model's languages."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    known_share = aggregate(
        "languages.share", lit(0.0), lambda total, share: total + share
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (known_share >= min_share)
    ).select("row.*")
