"""Suffix sorting by prefix-free parsing, based on Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun (2019).

A trigger is a window of bytes whose rolling hash is divisible by a modulus. A phrase runs from one
trigger through the next, so identical text is split into identical phrases, and repetitive text
needs only a small phrase dictionary and a short parse of phrase ids.

No phrase suffix that ends in a trigger is a prefix of another. Corpus suffixes can therefore be
ordered by the rank of their phrase suffix in the dictionary's suffix array, with ties broken by
the rank of the following phrases in the suffix array of the parse.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.arrays import (
    take_byte_ranges,
    to_byte_buffers,
    repeated_run_mask,
    rolling_byte_hashes,
    run_start_mask,
)

TRIGGER_BYTES = 4
TRIGGER_MODULUS = 16


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the length of the suffix from each position to the end of its string."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * run_start_mask(values))


def compute_suffix_ranks(
    symbols: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Suffixes equal up to ``depth`` symbols share a rank."""
    size = len(symbols)
    suffix_lengths = _suffix_lengths(offsets)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = min(depth, 63 // symbol_bits)
    padded = np.concatenate(
        (symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for i in range(prefix_length):
        keys = (keys << symbol_bits) | (padded[i : i + size] * (suffix_lengths > i))

    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while True:
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        ranks[tied] += _run_starts(keys) - _run_starts(ranks[tied])
        tied = tied[repeated_run_mask(run_start_mask(keys))]
        tied = tied[suffix_lengths[tied] >= prefix_length]
        if prefix_length == depth or not len(tied):
            return ranks
        step = min(prefix_length, depth - prefix_length)
        keys = ranks[tied] * (size + 1) + (ranks.take(tied + step, mode="clip") + 1) * (
            suffix_lengths[tied] > step
        )
        prefix_length += step


class PrefixFreeParse:
    """The dictionary and parse of a batch of non-empty texts, with suffixes ranked to ``depth`` bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int):
        self._data, self._depth = data, depth
        suffix_lengths = _suffix_lengths(offsets)
        hashes = rolling_byte_hashes(data, TRIGGER_BYTES)
        is_phrase_start = suffix_lengths >= TRIGGER_BYTES
        is_phrase_start[: len(hashes)] &= (hashes >> np.uint64(32)) % np.uint64(
            TRIGGER_MODULUS
        ) == 0
        is_phrase_start[offsets[:-1]] = True
        self._phrase_at = np.cumsum(is_phrase_start) - 1
        self._starts = np.append(np.flatnonzero(is_phrase_start), len(data))

        starts = self._starts[:-1]
        strides = np.diff(self._starts)
        has_next = strides < suffix_lengths[starts]
        lengths = strides + TRIGGER_BYTES * has_next
        phrases = take_byte_ranges(data, starts, lengths).dictionary_encode()
        self.dictionary = phrases.dictionary
        self.parse = phrases.indices.to_numpy()

        dictionary_bytes, entry_offsets = to_byte_buffers(self.dictionary)
        self._entry_starts = entry_offsets[self.parse]
        self._dictionary_ranks = compute_suffix_ranks(
            dictionary_bytes, entry_offsets, depth
        )
        phrase_ranks = self._dictionary_ranks[self._entry_starts]
        parse_ranks = compute_suffix_ranks(
            phrase_ranks, np.searchsorted(self._starts, offsets), depth
        )
        self._following_ranks = (np.roll(parse_ranks, -1) + 1) * has_next

    def _rest_ranks(self, positions: np.ndarray) -> np.ndarray:
        phrases = self._phrase_at[positions]
        return self._dictionary_ranks[
            self._entry_starts[phrases] + positions - self._starts[phrases]
        ]

    def suffix_array(self, positions: np.ndarray) -> np.ndarray:
        """Sort the positions by the suffix that starts at each one."""
        next_ranks = self._following_ranks[self._phrase_at[positions]]
        return positions[
            np.argsort(self._rest_ranks(positions) * (len(self.parse) + 1) + next_ranks)
        ]

    def _common_bytes(
        self, phrases: np.ndarray, other_phrases: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffixes at each phrase pair, capped at the depth."""
        pairs, inverse = np.unique(
            phrases * len(self._starts) + other_phrases, return_inverse=True
        )
        windows = sliding_window_view(
            np.pad(self._data, (0, self._depth + 1)), self._depth + 1
        )
        left, right = (
            windows[self._starts[side]] for side in np.divmod(pairs, len(self._starts))
        )
        mismatches = left != right
        mismatches[:, -1] = True
        return mismatches.argmax(axis=1)[inverse]

    def first_occurrences(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to the lowest in ``positions`` with the same ``depth`` bytes, which must fit its text."""
        order = self.suffix_array(positions)
        is_group_start = run_start_mask(self._rest_ranks(order))
        tied = np.flatnonzero(~is_group_start)
        next_phrases = self._phrase_at[order[tied]] + 1
        other_next_phrases = self._phrase_at[order[tied - 1]] + 1
        # Equal ranks already imply equal phrase suffixes, which include the next phrase's trigger.
        lcp_lengths = np.maximum(
            TRIGGER_BYTES, self._common_bytes(next_phrases, other_next_phrases)
        )
        is_group_start[tied] = (
            self._starts[next_phrases] - order[tied] + lcp_lengths < self._depth
        )

        first_positions = np.empty(len(self._data), np.int64)
        first_positions[order] = np.minimum.reduceat(
            order, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        return first_positions[positions]
