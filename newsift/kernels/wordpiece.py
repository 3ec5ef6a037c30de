"""WordPiece encoding of an Arrow column of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import BertWordPieceTokenizer

# The tokenizer uses about 100 bytes of memory per byte of input text.
BYTES_PER_CALL = 32 * 1024


def _encode_runs(tokenizer: BertWordPieceTokenizer, words: pa.Array) -> pa.Array:
    chunk_ids = np.cumsum(pc.binary_length(words).to_numpy()) // BYTES_PER_CALL
    encoded = []
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(words)]
    ):
        chunk = words[start:end].to_pylist()
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
        encoded.append(
            pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
        )
    return pa.concat_arrays(encoded)


def encode_batches(
    batches: Iterator[pa.Array],
    vocabulary: dict[str, int],
    lower_case: bool = True,
    strip_accents: bool | None = None,
) -> Iterator[pa.Array]:
    """Encode texts as untruncated token ids, without [CLS] and [SEP]. Nulls become empty lists.

    Tokens never span a space, and most words in a batch are duplicates, so each distinct
    space-delimited word is encoded once and the sequences are reassembled from the results.
    """
    tokenizer = BertWordPieceTokenizer(
        vocabulary, lowercase=lower_case, strip_accents=strip_accents
    )
    for texts in batches:
        words = pc.split_pattern(texts.fill_null(""), " ")
        distinct = words.flatten().dictionary_encode()
        token_ids = _encode_runs(tokenizer, distinct.dictionary).take(distinct.indices)
        yield pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )


def framed(
    sequences: pa.Array, start_id: int, end_id: int, max_length: int
) -> pa.Array:
    """Add start and end tokens to each sequence, truncating so the result fits ``max_length``."""
    truncated = pc.list_slice(sequences, 0, max_length - 2)
    offsets = truncated.offsets.to_numpy() + 2 * np.arange(len(truncated) + 1)
    ids = np.full(offsets[-1], -1, np.int32)
    ids[offsets[:-1]], ids[offsets[1:] - 1] = start_id, end_id
    ids[ids < 0] = truncated.flatten().to_numpy()
    return pa.ListArray.from_arrays(offsets, ids)
