"""Multi-pattern wildcard matching with a Shift-And automaton spanning several machine words.

Each pattern has a start bit and one bit per byte it must consume. A bit is set while the pattern
prefix ending there matches the input read so far. A ``*`` adds a self-loop to the preceding bit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from newsift.llm.kernels.texts import Texts

NO_MATCH = -1

_SLASH = ord("/")
_STATE_WORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Automaton:
    """Shift-And bitmasks stored as 64-bit words.

    ``enters`` (forward transitions) and ``stays`` (self-loops) have one row per byte value.
    """

    starts: np.ndarray
    enters: np.ndarray
    stays: np.ndarray
    accepts: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def of(cls, patterns: Sequence[str]) -> Automaton:
        """Compile patterns that must match the entire text.

        ``?`` matches one byte and ``*`` any sequence of bytes, both excluding ``/``. ``**`` matches
        anything. A backslash escapes the next character.
        """
        parsed = [
            re.findall(rb"(?s)\*\*|\\.|.", pattern.encode()) for pattern in patterns
        ]
        num_words = sum(len(symbols) + 1 for symbols in parsed) // 64 + 1
        start_mask, accept_mask = np.zeros((2, num_words), np.uint64)
        transitions, self_loops = np.zeros((2, 256, num_words), np.uint64)
        not_slash, bit, last_bits = np.arange(256) != _SLASH, -1, []

        def set_bit(masks: np.ndarray, *rows: object) -> None:
            masks[*rows, bit // 64] |= np.uint64(1 << bit % 64)

        for symbols in parsed:
            bit += 1
            set_bit(start_mask)
            for symbol in symbols:
                if symbol in (b"*", b"**"):
                    set_bit(self_loops, not_slash if symbol == b"*" else slice(None))
                else:
                    bit += 1
                    set_bit(transitions, not_slash if symbol == b"?" else symbol[-1])
            set_bit(accept_mask)
            last_bits.append(bit)
        return cls(
            start_mask,
            transitions,
            self_loops,
            accept_mask,
            np.array(last_bits, np.int64),
        )

    def first_match(self, texts: Texts) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        matches = np.empty(len(texts), np.int64)
        chunk_size = max(1, _STATE_WORDS_PER_CHUNK // len(self.starts))
        for start in range(0, len(texts), chunk_size):
            accepted = (
                self._run(texts.data, texts.offsets[start : start + chunk_size + 1])
                & self.accepts
            )
            word_idx = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_idx)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count((bits - 1) & ~bits)
            pattern_ids = np.searchsorted(self.last_bits, lowest_set_bit)
            matches[start : start + chunk_size] = np.where(bits, pattern_ids, NO_MATCH)
        return matches

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return final states, scanning texts in lockstep until each ends or its result is fixed."""
        final_states = np.tile(self.starts, (len(offsets) - 1, 1))
        non_absorbing = ~(self.accepts & self.stays[_SLASH])
        rows = np.flatnonzero(np.diff(offsets))
        states = final_states[rows]
        positions = offsets[rows]
        while len(rows):
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            states = (
                shifted & self.enters[data[positions]]
                | states & self.stays[data[positions]]
            )
            positions += 1
            is_active = (positions < offsets[rows + 1]) & (states & non_absorbing).any(
                axis=1
            )
            if not is_active.all():
                final_states[rows] = states
                rows = rows[is_active]
                states = states[is_active]
                positions = positions[is_active]
        return final_states
