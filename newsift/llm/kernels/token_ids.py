"""Encode texts to token ids using a ``tokenizers`` definition and a word-level cache."""

from __future__ import annotations

import itertools
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from newsift.llm.kernels.arrays import sizes_to_offsets, concat_ranges
from newsift.llm.kernels.texts import Texts, as_binaries, as_strings

ID_TYPE = np.dtype("<u4")

CACHE_BITS = 22
_SLOT = np.dtype([("hash", "<u8"), ("start", "<i4"), ("count", "<i4")])
_IDS_PER_SLOT = 3
_WORDS_PER_CALL = 256
_SEPARATOR = "\n"
_PROBE = " It's  two words,\tthen\nmore\r\n(12 34) café ́x\x0by\x0cz. "


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so
    only cache misses are tokenized. The cache has a fixed size and is keyed by a 64-bit word hash.
    Other tokenizers receive whole texts. The tokenizer and cache are initialised lazily, so an
    encoder can be broadcast and then reused by all tasks on a worker.
    """

    def __init__(self, definition: str, cache_bits: int = CACHE_BITS) -> None:
        self._definition = definition
        self._cache_bits = cache_bits
        self._slots = np.zeros(0, _SLOT)
        self._pool = np.zeros(0, ID_TYPE)
        self._used = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def is_by_word(self) -> bool:
        """Whether words can be encoded independently. If so, also registers a separator token."""
        per_word_ids = itertools.chain.from_iterable(map(self._ids, _PROBE.split()))
        if self._ids(_PROBE) != list(per_word_ids):
            return False
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return True

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if not self.is_by_word:
            ids = [
                np.array(self._ids(text), ID_TYPE)
                for text in as_strings(batch).to_pylist()
            ]
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        if self._used >= len(self._pool):
            self._slots = np.zeros(1 << self._cache_bits, _SLOT)
            self._pool, self._used = (
                np.empty(_IDS_PER_SLOT * len(self._slots), ID_TYPE),
                0,
            )

        texts = Texts.of(batch)
        words = texts.words()
        slot_idx = (words.hashes >> 64 - self._cache_bits).astype(np.int64)
        entries = self._slots.take(slot_idx)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, first_idx, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        new_entries = self._learn(
            texts, words.starts[unique_misses], words.ends[unique_misses]
        )
        new_entries["hash"] = words.hashes[unique_misses]
        self._slots.put(slot_idx[unique_misses], new_entries)
        entries.put(misses, new_entries.take(inverse))

        counts = entries["count"].astype(np.int64)
        return (
            self._pool.take(concat_ranges(entries["start"], counts)),
            sizes_to_offsets(counts)[words.offsets],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _learn(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode words in batches, append their ids to the pool and return their cache entries."""
        offsets = sizes_to_offsets(ends - starts + 1)
        joined = texts.data.take(concat_ranges(starts, np.diff(offsets)), mode="clip")
        joined[offsets[1:] - 1] = ord(_SEPARATOR)
        word_batches = as_binaries(
            joined, np.append(offsets[:-1:_WORDS_PER_CALL], len(joined))
        )
        encoded = map(self._ids, as_strings(word_batches).to_pylist())
        ids = np.fromiter(itertools.chain.from_iterable(encoded), ID_TYPE)
        separator_idx = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))

        entries = np.zeros(len(starts), _SLOT)
        entries["count"] = np.diff(separator_idx, prepend=-1) - 1
        entries["start"] = self._used + separator_idx - entries["count"]
        self._used += len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[self._used - len(ids) : self._used] = ids
        return entries
