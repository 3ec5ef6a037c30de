"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on span-annotated texts. When only document-level labels are available,
:func:`infer_spans_from_labels` derives the spans: it finds cues (words and stems that occur almost
exclusively in toxic documents) and tags them in those documents. There is no built-in word list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, least, length, log, when

from newsift.llm.frames import broadcast_model, to_utf8_bytes, with_text_columns
from newsift.llm.kernels.arrays import (
    change_mask,
    is_member,
    sizes_to_offsets,
    sizes_to_run_ids,
    reduce_runs,
    run_offsets,
)
from newsift.llm.kernels.chain_crf import ChainCrf, Tokens, context_bits
from newsift.llm.kernels.texts import Texts, as_lists, batches
from newsift.llm.samples import collected

# Minimum toxic-to-clean frequency ratio (per byte) and number of distinct contexts for a cue.
MIN_CUE_RATIO = 25.0
MIN_CUE_CONTEXTS = 3
# Maximum number of cue search rounds, and of cues returned per round.
CUE_SEARCH_ROUNDS = 3
MAX_CUES = 100_000

SPAN_MARGINAL_THRESHOLD = 0.5
# Smaller marginals are excluded from the noisy-or, or length alone would make a text toxic.
NOISE_FLOOR = 0.05

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_FORM_COUNTS_SCHEMA = "form long, toxic long, clean long, contexts long"
_TRAINING_BATCH_BYTES = 1 << 18
_BYTES_PER_WORD = 6


def infer_spans_from_labels(sample: DataFrame) -> DataFrame:
    """Add ``spans`` to texts with a 0/1 ``label``: cue matches if toxic, empty if clean.

    Rare cues are detectable only among toxic texts that contain none of the common cues, so those
    texts are searched again.
    """
    cues = new_cues = _find_cues(sample)
    for _ in range(CUE_SEARCH_ROUNDS - 1):
        if len(new_cues):
            new_cues = _find_cues(
                _tag_cue_spans(sample, cues).filter("label = 0 OR size(spans) = 0")
            )
            cues = np.union1d(cues, new_cues)
    spans = F.filter("spans", lambda _: col("label") == 1)
    return _tag_cue_spans(sample, cues).withColumn("spans", spans)


def fit_toxicity_model(tagged: DataFrame) -> ChainCrf:
    """Fit the CRF on a bounded sample of ``text`` and ``spans`` (code point offsets).

    Words that start inside a span are labelled toxic and all others clean; null spans are treated
    as empty. If the sample has no toxic words, the model scores everything near 0.
    """
    sample = collected(tagged.select(to_utf8_bytes(), "spans"))
    training_batches = []
    for chunk in batches(sample["text"], _TRAINING_BATCH_BYTES):
        texts, spans = Texts.of(sample["text"][chunk]), sample["spans"][chunk]
        tokens, char_offsets = Tokens.of(texts), _code_point_offsets(texts)
        bounds = char_offsets[texts.offsets]
        span_counts = spans.value_lengths().fill_null(0).to_numpy()
        text_starts, text_ends = np.repeat(bounds[:-1], span_counts), np.repeat(
            bounds[1:], span_counts
        )
        num_opened, num_closed = (
            np.sort(
                np.minimum(text_starts + boundary.to_numpy(), text_ends)
            ).searchsorted(char_offsets[tokens.words.starts], "right")
            for boundary in spans.flatten().flatten()
        )
        training_batches.append(
            (tokens.features(), tokens.is_first, num_opened > num_closed)
        )
    return ChainCrf.fit(training_batches)


def score_toxicity(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a document-level ``score`` in [0, 1] and the toxic ``spans`` as code point offsets.

    A span is a run of words with marginal probabilities of at least 0.5. The score is the noisy-or
    of the marginals above ``NOISE_FLOOR``, falling back to the largest marginal.

    Text that is null or has no words gets score 0 and no spans. Returns one row per input row, and
    each score depends only on that row's text.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(batch: pa.Array) -> list:
        texts = Texts.of(batch)
        tokens = Tokens.of(texts)
        marginals, _ = model_broadcast.value.marginals(
            tokens.features(), tokens.is_first
        )
        clean_probs = np.where(marginals < NOISE_FLOOR, 1.0, 1 - marginals)
        noisy_or = 1 - reduce_runs(
            np.multiply, clean_probs, tokens.words.offsets, empty=1
        )
        scores = np.maximum(
            noisy_or, reduce_runs(np.maximum, marginals, tokens.words.offsets)
        )
        return [
            scores,
            _extract_toxic_spans(texts, tokens, marginals >= SPAN_MARGINAL_THRESHOLD),
        ]

    return with_text_columns(docs, f"score double, {_SPANS_SCHEMA}", score_batch)


def _tag_cue_spans(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    def tag_batch(batch: pa.Array) -> list:
        texts = Texts.of(batch)
        tokens = Tokens.of(texts)
        return [
            _extract_toxic_spans(
                texts, tokens, is_member(tokens.forms.view(np.int64), cues).any(axis=0)
            )
        ]

    return with_text_columns(sample, _SPANS_SCHEMA, tag_batch)


def _find_cues(sample: DataFrame) -> np.ndarray:
    """Return the sorted word forms that indicate toxicity. Near-duplicates count as one context.

    With so many forms tested, some correlate with a class by chance. To correct for multiple
    testing, a cue's likelihood ratio must exceed the number of words in the sample.
    """
    class_bytes = dict(
        sample.groupBy("label").agg(F.sum(length(to_utf8_bytes()))).collect()
    )
    if not class_bytes.get(0) or not class_bytes.get(1):
        return np.zeros(0, np.int64)
    toxic_share = class_bytes[1] / (class_bytes[0] + class_bytes[1])

    context_count = bit_count(bit_or("contexts"))
    clean_count = F.sum("clean")
    # Linear counting: estimate the number of distinct contexts from the 64-bit bitmap.
    toxic_count = least(F.sum("toxic"), -64 * log(1 - context_count / 64.01))
    log_likelihood_ratio = sum(
        count * log((count + 1e-9) / ((toxic_count + clean_count + 1e-9) * share))
        for count, share in ((toxic_count, toxic_share), (clean_count, 1 - toxic_share))
    )
    is_cue = (
        toxic_count * class_bytes[0] >= MIN_CUE_RATIO * clean_count * class_bytes[1]
    ) & (context_count >= MIN_CUE_CONTEXTS)
    cues = (
        sample.select(to_utf8_bytes(), "label")
        .mapInArrow(_count_forms, _FORM_COUNTS_SCHEMA)
        .groupBy("form")
        .agg(when(is_cue, log_likelihood_ratio).otherwise(-math.inf).alias("evidence"))
        .filter(
            col("evidence")
            >= math.log((class_bytes[0] + class_bytes[1]) / _BYTES_PER_WORD)
        )
        .orderBy(desc("evidence"), "form")
        .limit(MAX_CUES)
    )
    return np.sort(cues.toArrow()["form"].to_numpy())


def _count_forms(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each form's toxic and clean document counts and toxic context bitmap, per batch."""
    for batch in partition:
        for chunk in batches(batch["text"]):
            tokens = Tokens.of(Texts.of(batch["text"][chunk]))
            order = np.argsort(tokens.forms, axis=None, kind="stable")
            forms = tokens.forms.ravel()[order]
            word_indices = order % max(len(tokens.is_first), 1)
            row_indices = sizes_to_run_ids(np.diff(tokens.words.offsets))[word_indices]
            labels = batch["label"][chunk].to_numpy().astype(np.int64)[row_indices]
            is_new_text = change_mask(forms, row_indices)
            form_offsets = run_offsets(change_mask(forms))
            contexts = context_bits(tokens)[word_indices] * labels
            yield pa.record_batch(
                {
                    "form": forms[form_offsets[:-1]].view(np.int64),
                    "toxic": reduce_runs(np.add, is_new_text * labels, form_offsets),
                    "clean": reduce_runs(
                        np.add, is_new_text * (1 - labels), form_offsets
                    ),
                    "contexts": reduce_runs(np.bitwise_or, contexts, form_offsets),
                }
            )


def _code_point_offsets(texts: Texts) -> np.ndarray:
    """Map each byte offset in the batch to its code point offset."""
    return sizes_to_offsets(texts.data & 0xC0 != 0x80)


def _extract_toxic_spans(
    texts: Texts, tokens: Tokens, is_toxic: np.ndarray
) -> pa.Array:
    """Merge consecutive toxic words in each text into (start, end) code point spans."""
    is_continuation = is_toxic & np.roll(is_toxic, 1) & ~tokens.is_first
    first_words = np.flatnonzero(is_toxic & ~is_continuation)
    last_words = np.flatnonzero(is_toxic & ~np.roll(is_continuation, -1))
    span_offsets = np.searchsorted(first_words, tokens.words.offsets)
    char_offsets = _code_point_offsets(texts)
    text_starts = np.repeat(char_offsets[texts.offsets[:-1]], np.diff(span_offsets))
    boundaries = [
        char_offsets[tokens.words.starts[first_words]],
        char_offsets[tokens.words.ends[last_words]],
    ]
    spans = pa.StructArray.from_arrays(
        [boundary - text_starts for boundary in boundaries], ["start", "end"]
    )
    return as_lists(spans, span_offsets)
