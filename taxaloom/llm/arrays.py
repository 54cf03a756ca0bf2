"""NumPy building blocks for work inside tasks.

A set of integer rows is a two-dimensional int64 array with one line per column, so `rows[:, chosen]` selects rows
and `key, count = rows` names the columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd

_HASH_BASE = 0x9E3779B97F4A7C15

# Windows hashed at a time, few enough for the work to stay in the processor's cache.
_HASH_CHUNK_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of consecutive stretches begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive stretches: the number of its stretch and its offset in it."""
    stretch = np.repeat(np.arange(len(lengths)), lengths)
    return stretch, np.arange(len(stretch)) - lengths_to_offsets(lengths)[stretch]


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before."""
    changed = np.ones(len(values), dtype=bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers (the finaliser of SplitMix64)."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> 31).view(np.int64)


def rolling_hashes(
    data: np.ndarray, width: int, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """The Karp-Rabin hashes of all windows of `width` bytes, as (position of the first, hashes), step by step.

    Each step also holds the first `overlap` hashes of the next. The high bits are the well-mixed ones.
    """
    span = _HASH_CHUNK_SIZE + overlap + width - 1
    powers, inverses = _hash_powers(span)
    for start in range(0, len(data) - overlap - width + 1, _HASH_CHUNK_SIZE):
        piece = data[start : start + span]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * powers[: len(piece)], out=sums[1:])
        yield start, (sums[width:] - sums[:-width]) * inverses[: len(sums) - width]


def factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Number the distinct rows from 0, in order of first appearance."""
    numbers = pd.factorize(rows[0])[0]
    for column in rows[1:]:
        codes, values = pd.factorize(column)
        numbers = pd.factorize(numbers * len(values) + codes)[0]
    return numbers


def grouping_order(values: np.ndarray) -> np.ndarray:
    """A permutation that brings equal values together and otherwise keeps their order."""
    codes, distinct = pd.factorize(values)
    return np.argsort(codes.astype(np.min_scalar_type(len(distinct))), kind="stable")


def first_occurrence_mask(numbers: np.ndarray) -> np.ndarray:
    """Whether each of the `row_numbers` appears for the first time."""
    return changes(np.maximum.accumulate(numbers))


def distinct_rows(rows: np.ndarray, key_width: int) -> np.ndarray:
    """The first of the rows that agree in their leading `key_width` columns."""
    return rows[:, first_occurrence_mask(factorise_rows(rows[:key_width]))]


def sum_rows_by_key(rows: np.ndarray, key_width: int) -> np.ndarray:
    """One row for each value of the leading `key_width` columns, with the sums of the other columns."""
    numbers = factorise_rows(rows[:key_width])
    first = first_occurrence_mask(numbers)
    summed = np.compress(first, rows, axis=1)
    for total, column in zip(summed[key_width:], rows[key_width:]):
        np.add.at(total, numbers[~first], column[~first])
    return summed


def look_up_rows(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The remaining columns of the table's row that begins with each key, or zeros. The table's keys are distinct."""
    size = table.shape[1]
    found = factorise_rows(np.hstack([table[: len(keys)], keys]))[size:]
    return np.pad(table[len(keys) :], [(0, 0), (0, 1)])[:, np.minimum(found, size)]


@cache
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = (
        np.full(count, factor, dtype=np.uint64)
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return np.cumprod(base), np.cumprod(inverse) * base
