"""Case-insensitive word n-gram counting over an Arrow column of texts.

Words are dictionary-encoded and n-grams are counted by integer id, which avoids building a string
for every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate chunk size in bytes. A text is never split across chunks.
BYTES_AT_ONCE = 8 << 20

_LETTERS_ONLY = bytes(
    byte if b"a"[0] <= byte <= b"z"[0] else b" "[0] for byte in range(256)
)
# The only non-ASCII characters whose lowercase form contains a letter in a-z.
_OTHER_CAPITALS = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class NgramConfig(NamedTuple):
    """Regex patterns to remove (in order), the minimum word length, and the n-gram range."""

    removed: Sequence[str]
    min_letters: int
    lengths: range


# Vocabulary prefixes of one length: their keys and term ids (-1 if the prefix is not itself a
# term). A key is either a word or a packed pair of the parent prefix id and the next word id.
Prefixes = tuple[pa.Array, np.ndarray]


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two 32-bit integers into one int64, which is negative if either input is."""
    return first.astype(np.int64) << 32 | second


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // BYTES_AT_ONCE)) + 1
    return (texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)]))


def _lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase only characters that map to a-z. The case of others cannot affect tokenization."""
    texts = pc.ascii_lower(texts)
    content = bytes(texts.buffers()[2] or b"")
    for capital in _OTHER_CAPITALS:
        if capital.encode() in content:
            texts = pc.replace_substring(texts, capital, capital.lower())
    return texts


def _extract_words(texts: pa.Array, rules: NgramConfig) -> tuple[pa.Array, np.ndarray]:
    """Return all a-z tokens that meet the minimum length, in order, with their document indices."""
    texts = _lower_case(texts)
    for pattern in rules.removed:
        texts = pc.replace_substring_regex(texts, pattern, " ")
    _, offsets, data = texts.buffers()
    buffers = [None, offsets, pa.py_buffer(data.to_pybytes().translate(_LETTERS_ONLY))]
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalized)
    doc_indices = np.repeat(
        np.arange(len(tokens), dtype=np.int32), tokens.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() >= rules.min_letters
    return tokens.flatten().filter(is_word), doc_indices[is_word]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _ODD_FACTOR
    return (product ^ product >> 32) * _ODD_FACTOR


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word from its bytes alone, so hashes are consistent across batches."""
    sizes = pc.binary_length(words).to_numpy()
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(words.buffers()[2], np.uint8, sizes.sum())
    positions = np.arange(len(letters)) - np.repeat(starts, sizes)
    return np.add.reduceat(
        _mix_hash((positions << 8 | letters).view(np.uint64)), starts
    )


def _group_by_shard(
    words: pa.Array,
    terms: Sequence[np.ndarray],
    shards: np.ndarray,
    **counts: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per shard. ``terms`` holds one array of word ids per n-gram position."""
    shards, order = _unpack_pairs(np.sort(_pack_pairs(shards, np.arange(len(shards)))))
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    to_lists = partial(
        pa.ListArray.from_arrays, pa.array(np.append(starts, len(order)), pa.int32())
    )
    decoded = (words.cast(pa.string()).take(word_ids[order]) for word_ids in terms)
    joined = pc.binary_join(to_lists(pc.binary_join_element_wise(*decoded, " ")), ",")
    arrays = {
        name: to_lists(values.astype(np.int32)[order])
        for name, values in counts.items()
    }
    return pa.record_batch(
        {"shard": shards[starts], "terms": joined.cast(words.type), **arrays}
    )


def _count_frequencies(
    texts: pa.Array, rules: NgramConfig, shards: int
) -> Iterator[pa.RecordBatch]:
    words, doc_indices = _extract_words(texts, rules)
    if not len(words):
        return
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    word_hashes = _word_hashes(words.dictionary)
    has_next = np.append(doc_indices[1:] == doc_indices[:-1], False)
    terms, hashes = [np.arange(len(word_hashes), dtype=np.int32)], word_hashes
    ngram_ids = word_ids
    end_positions = np.arange(len(words))
    for length in range(1, rules.lengths.stop):
        if length > 1:
            can_extend = has_next[end_positions]
            end_positions = end_positions[can_extend] + 1
            ngrams = pc.dictionary_encode(
                _pack_pairs(ngram_ids[can_extend], word_ids[end_positions])
            )
            prefix_ids, last_word_ids = _unpack_pairs(ngrams.dictionary.to_numpy())
            terms, ngram_ids = [
                *(ids[prefix_ids] for ids in terms),
                last_word_ids,
            ], ngrams.indices.to_numpy()
            hashes = _mix_hash(hashes)[prefix_ids] + word_hashes[last_word_ids]
        if length in rules.lengths and len(ngram_ids):
            occurrences = np.sort(_pack_pairs(doc_indices[end_positions], ngram_ids))
            _, duplicate_ids = _unpack_pairs(
                occurrences[1:][occurrences[1:] == occurrences[:-1]]
            )
            cf = np.bincount(ngram_ids, minlength=len(hashes))
            df = cf - np.bincount(duplicate_ids, minlength=len(hashes))
            yield _group_by_shard(
                words.dictionary, terms, (hashes >> 32) * shards >> 32, df=df, cf=cf
            )


def partial_frequencies(
    batches: Iterator[pa.RecordBatch], rules: NgramConfig, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial document and collection frequencies of ``text`` as ``shard, terms, df, cf``.

    Each row holds comma-separated terms with parallel arrays of counts. Summing by term gives the
    total frequencies. A term always hashes to the same shard.
    """
    for batch in batches:
        for chunk in _parts(batch["text"]):
            yield from _count_frequencies(chunk, rules, shards)


def _sum_counts(counts: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    terms = combined["term"].dictionary_encode()
    totals = {name: np.zeros(len(terms.dictionary), np.int64) for name in ("df", "cf")}
    for name, total in totals.items():
        np.add.at(total, terms.indices.to_numpy(), combined[name].to_numpy())
    return pa.record_batch({"term": terms.dictionary, **totals})


def total_frequencies(batches: Iterator[pa.RecordBatch], min_df: int) -> pa.RecordBatch:
    """Aggregate one shard's partial frequencies into ``term, df, cf``, keeping ``df >= min_df``.

    Buffered counts are merged once they have as many rows as the running totals, so memory use
    scales with the number of distinct terms.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if buffered and sum(map(len, buffered)) >= 2 * len(buffered[0]):
            buffered = [_sum_counts(buffered)]
        terms = pc.split_pattern(batch["terms"], ",").flatten().cast(pa.string())
        counts = {name: batch[name].flatten().cast(pa.int64()) for name in ("df", "cf")}
        buffered.append(pa.record_batch({"term": terms, **counts}))
    totals = _sum_counts(buffered)
    return totals.filter(pc.greater_equal(totals["df"], min_df))


def build_prefix_index(terms: pa.Array, longest: int) -> list[Prefixes]:
    """Index the term prefixes of 1 to ``longest`` words. ``terms`` must be distinct."""
    tokens = pc.split_pattern(terms.fill_null(""), " ")
    words = tokens.flatten().dictionary_encode()
    sizes = tokens.value_lengths().to_numpy()
    word_ids = words.indices.to_numpy()
    starts = np.cumsum(sizes) - sizes
    keys = words.dictionary
    prefix_ids = word_ids[starts]
    active_terms = np.arange(len(terms))
    levels = []
    for length in range(1, longest + 1):
        if length > 1:
            can_extend = sizes[active_terms] >= length
            active_terms = active_terms[can_extend]
            next_word_ids = word_ids[starts[active_terms] + length - 1]
            prefixes = pc.dictionary_encode(
                _pack_pairs(prefix_ids[can_extend], next_word_ids)
            )
            keys = prefixes.dictionary
            prefix_ids = prefixes.indices.to_numpy()
        term_ids = np.full(len(keys) + 1, -1, np.int32)
        is_full_term = sizes[active_terms] == length
        term_ids[prefix_ids[is_full_term]] = active_terms[is_full_term]
        levels.append((keys, term_ids))
    return levels


def _count_known_terms(
    texts: pa.Array, rules: NgramConfig, known: Sequence[Prefixes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (document index, term id, count) arrays, sorted by document and term id."""
    words, doc_indices = _extract_words(texts, rules)
    known_words, _ = known[0]
    # Out-of-vocabulary prefixes get id -1, which indexes the sentinel at the end of ``term_ids``.
    prefix_ids = word_ids = pc.index_in(words, known_words).fill_null(-1).to_numpy()
    matches = []
    for offset, (keys, term_ids) in enumerate(known):
        if offset:
            parent_ids = np.where(
                doc_indices[offset:] == doc_indices[:-offset], prefix_ids[:-1], -1
            )
            key_indices = pc.index_in(_pack_pairs(parent_ids, word_ids[offset:]), keys)
            prefix_ids = key_indices.fill_null(-1).to_numpy()
        if offset + 1 in rules.lengths:
            occurrences = _pack_pairs(doc_indices[offset:], term_ids[prefix_ids])
            matches.append(occurrences[occurrences >= 0])
    doc_term_pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    return *_unpack_pairs(doc_term_pairs), counts


def compute_tfidf_vectors(
    texts: pa.Array, rules: NgramConfig, known: Sequence[Prefixes], idf: np.ndarray
) -> pa.Array:
    """Return a sparse TF-IDF vector per text: sorted ``term_ids`` and L2-normalized ``weights``."""
    vectors = []
    for chunk in _parts(texts):
        doc_indices, term_ids, counts = _count_known_terms(chunk, rules, known)
        weights = counts * idf[term_ids]
        weights /= np.sqrt(np.bincount(doc_indices, weights * weights))[doc_indices]
        offsets = pa.array(
            np.searchsorted(doc_indices, np.arange(len(chunk) + 1)), pa.int32()
        )
        columns = [
            pa.ListArray.from_arrays(offsets, column) for column in (term_ids, weights)
        ]
        vectors.append(pa.StructArray.from_arrays(columns, ["term_ids", "weights"]))
    return pa.concat_arrays(vectors)


def margin_sums(
    texts: pa.Array,
    rules: NgramConfig,
    known: Sequence[Prefixes],
    idf: np.ndarray,
    factors: np.ndarray,
) -> pa.Array:
    """Return ``product`` (counts dot ``factors``) and ``squares`` (squared TF-IDF norm) per text."""
    sums = []
    for chunk in _parts(texts):
        doc_indices, term_ids, counts = _count_known_terms(chunk, rules, known)
        addends = counts * factors[term_ids], np.square(counts * idf[term_ids])
        columns = [
            np.bincount(doc_indices, values, len(chunk)).astype(np.float64)
            for values in addends
        ]
        sums.append(pa.StructArray.from_arrays(columns, ["product", "squares"]))
    return pa.concat_arrays(sums)
