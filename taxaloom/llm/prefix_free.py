"""Build the suffix array for one shard of repetitive text using prefix-free parsing (Boucher et al., 2019).

A window whose rolling hash is divisible by a modulus is a trigger, and a phrase runs from one trigger to the end of
the next. The distinct phrases form the dictionary, and the text as a sequence of phrases is the parse. No phrase suffix
that ends in a trigger is a proper prefix of another, so text suffixes can be ordered by their phrase suffixes, with
ties broken by the rest of the parse. Each phrase's bytes are sorted only once, regardless of how often it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from taxaloom.llm.arrays import lengths_to_offsets, changes, rolling_hashes

TRIGGER_BYTES = 4
TRIGGER_MODULUS = 24


@dataclass(frozen=True)
class PrefixFreeParse:
    """Phrases in text order: the start offset and length of each, and whether its text continues after it."""

    starts: np.ndarray
    lengths: np.ndarray
    continued: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> PrefixFreeParse:
        """Parse the non-empty texts delimited by consecutive `bounds` in the byte array `data`."""
        is_phrase_start = np.zeros(len(data), dtype=bool)
        for start, hashes in rolling_hashes(data, TRIGGER_BYTES):
            is_phrase_start[start : start + len(hashes)] = (hashes >> 40).astype(
                np.uint32
            ) % TRIGGER_MODULUS == 0
        for offset_from_end in range(1, TRIGGER_BYTES):
            is_phrase_start[np.maximum(bounds[1:] - offset_from_end, 0)] = False
        is_phrase_start[bounds[:-1]] = True
        starts = np.flatnonzero(is_phrase_start)
        has_next = np.ones(len(starts), dtype=bool)
        has_next[np.searchsorted(starts, bounds[1:]) - 1] = False
        return cls(
            starts,
            np.diff(starts, append=len(data)) + TRIGGER_BYTES * has_next,
            has_next,
        )


def argsort_suffixes(
    data: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the permutation that sorts `positions` by their suffixes. A suffix ends where its text ends."""
    parse = PrefixFreeParse.of(data, bounds)
    windows = _uint64_windows(data)
    phrase_ranks = _string_ranks(windows, parse.starts, parse.lengths)
    phrase_indices = np.searchsorted(parse.starts, positions, side="right") - 1
    dictionary_ranks = _dictionary_suffix_ranks(
        windows, parse, phrase_ranks, phrase_indices, positions
    )
    next_suffix_ranks = (
        np.roll(_parse_suffix_ranks(phrase_ranks, parse.continued), -1) + 1
    ) * parse.continued
    return np.argsort(
        dictionary_ranks * (len(phrase_ranks) + 1) + next_suffix_ranks[phrase_indices]
    )


def shares_prefix_with_previous(
    data: np.ndarray, suffix_array: np.ndarray, length: int
) -> np.ndarray:
    """Flag suffixes that share their first `length` bytes with the previous one. All must be at least that long."""
    windows = _uint64_windows(data)
    differs = np.zeros(len(suffix_array), dtype=bool)
    for offset in range(0, length, 8):
        differs |= changes(
            windows[offset:][suffix_array] >> 8 * max(0, offset + 8 - length)
        )
    return ~differs


def _dictionary_suffix_ranks(
    windows: np.ndarray,
    parse: PrefixFreeParse,
    phrase_ranks: np.ndarray,
    phrase_indices: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Rank each position by its phrase suffix. Each referenced dictionary suffix is sorted only once."""
    entry_lengths = np.zeros(len(phrase_ranks), dtype=np.int64)
    entry_lengths[phrase_ranks] = parse.lengths
    entry_starts = lengths_to_offsets(entry_lengths)
    suffix_offsets = (
        positions + (entry_starts[phrase_ranks] - parse.starts)[phrase_indices]
    )
    occurrence = np.full(entry_starts[-1], -1, dtype=np.int32)
    occurrence[suffix_offsets] = np.arange(len(positions))
    representatives = occurrence[occurrence >= 0]
    ranks = np.empty(len(positions), dtype=np.int64)
    ends = (parse.starts + parse.lengths)[phrase_indices[representatives]]
    ranks[representatives] = _string_ranks(
        windows, positions[representatives], ends - positions[representatives]
    )
    return ranks[occurrence[suffix_offsets]]


def _parse_suffix_ranks(phrase_ranks: np.ndarray, has_next: np.ndarray) -> np.ndarray:
    """Rank the suffixes of the parse by prefix doubling."""
    indices = np.arange(len(phrase_ranks))
    last_phrases = np.flatnonzero(~has_next)
    remaining_phrases = last_phrases[np.searchsorted(last_phrases, indices)] - indices
    ranks = phrase_ranks.copy()
    tied = np.argsort(phrase_ranks)
    span = 1
    while len(tied):
        next_ranks = np.where(
            remaining_phrases[tied] >= span, ranks.take(tied + span, mode="clip") + 1, 0
        )
        tied = _break_ties(
            ranks, tied, next_ranks, len(phrase_ranks).bit_length(), next_ranks > 0
        )
        span *= 2
    return ranks


def _string_ranks(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank each string by the number of lexicographically smaller strings, breaking ties a few bytes at a time."""
    ranks = np.zeros(len(starts), dtype=np.int64)
    tied = np.arange(len(starts))
    depth = 0
    step = min(6, (60 - len(starts).bit_length()) // 8)
    while len(tied):
        remaining = np.minimum(lengths[tied] - depth, step + 1)
        padding_bits = 8 * np.maximum(step - remaining, 0)
        next_bytes = (
            (windows[starts[tied] + depth] >> 64 - 8 * step).view(np.int64)
            >> padding_bits
            << padding_bits
        )
        tied = _break_ties(
            ranks, tied, next_bytes << 3 | remaining, 8 * step + 3, remaining > step
        )
        depth += step
    return ranks


def _break_ties(
    ranks: np.ndarray,
    tied: np.ndarray,
    keys: np.ndarray,
    key_bits: int,
    has_more: np.ndarray,
) -> np.ndarray:
    """Refine the ranks of the `tied` items in place by key. Return those still tied for which `has_more` is true."""
    sort_keys = ranks[tied] << key_bits | keys
    if (sort_keys[1:] < sort_keys[:-1]).any():
        order = np.argsort(sort_keys)
        tied = tied[order]
        sort_keys = sort_keys[order]
        has_more = has_more[order]
    indices = np.arange(len(tied))
    is_group_start = changes(sort_keys)
    ranks[tied] += np.maximum.accumulate(
        indices * is_group_start
    ) - np.maximum.accumulate(indices * changes(sort_keys >> key_bits))
    return tied[has_more & ~(is_group_start & np.roll(is_group_start, -1))]


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian uint64, which preserves lexicographic order."""
    return np.ndarray(
        len(data) + 1, dtype=">u8", buffer=np.pad(data, (0, 8)), strides=1
    )
