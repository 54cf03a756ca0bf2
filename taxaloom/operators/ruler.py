"""Track positions in a changing list, at a cost per move nearly independent of the number tracked."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_BLOCK_SIZE = 256
_SHORT_RUN_LENGTH = 128


@dataclass(frozen=True)
class PositionShift:
    """The net effect of a run of moves: a position greater than n of the sorted `marks` shifts by `offsets[n]`."""

    marks: np.ndarray
    offsets: np.ndarray

    def __call__(self, positions: np.ndarray) -> np.ndarray:
        return positions + self.offsets[np.searchsorted(self.marks, positions)]

    def source(self, positions: np.ndarray) -> np.ndarray:
        """Invert the shift: for each position, return the largest original position that maps to or before it."""
        indices = np.searchsorted(self(self.marks), positions, "right")
        return np.maximum(
            positions - self.offsets[indices],
            np.append(np.iinfo(np.int64).min, self.marks)[indices],
        )


class MoveRun:
    """A segment tree over consecutive moves, each of which adds a step to all positions above a threshold.

    `moves` has three rows: sequence numbers, thresholds and steps. The run is halved recursively, so any
    sequence range decomposes into a few complete subtrees and at most two partial leaves.
    """

    def __init__(self, moves: np.ndarray):
        self.moves, (_, thresholds, steps) = moves, moves
        self.halves = (
            [MoveRun(half) for half in np.array_split(moves, 2, axis=1)]
            if len(steps) > _SHORT_RUN_LENGTH
            else []
        )
        if self.halves:
            left_shift, right_shift = (child.shift for child in self.halves)
            marks = np.append(left_shift.marks, left_shift.source(right_shift.marks))
            steps = np.append(np.diff(left_shift.offsets), np.diff(right_shift.offsets))
        else:
            marks = thresholds.copy()
            for i, (threshold, step) in reversed(
                list(enumerate(zip(thresholds.tolist(), steps.tolist())))
            ):
                later_marks = marks[i + 1 :]
                later_marks -= step * (later_marks > threshold - (step < 0))
        order = np.argsort(marks, kind="stable")
        self.shift = PositionShift(marks[order], np.append(0, np.cumsum(steps[order])))

    def carry(
        self, positions: np.ndarray, start_seq: np.ndarray, end_seq: np.ndarray
    ) -> np.ndarray:
        """Shift each position by the moves whose sequence number is in its (`start_seq`, `end_seq`] range."""
        first_seq, last_seq = self.moves[0, [0, -1]]
        full_overlap = (start_seq < first_seq) & (end_seq >= last_seq)
        positions = np.where(full_overlap, self.shift(positions), positions)
        if (
            partial_overlap := ~full_overlap
            & (start_seq < last_seq)
            & (end_seq >= first_seq)
        ).any():
            shifted = positions[partial_overlap]
            start_seq = start_seq[partial_overlap]
            end_seq = end_seq[partial_overlap]
            for child in self.halves:
                shifted = child.carry(shifted, start_seq, end_seq)
            if not self.halves:
                for seq, threshold, step in self.moves.T.tolist():
                    shifted += step * (
                        (shifted > threshold) & (start_seq < seq) & (end_seq >= seq)
                    )
            positions[partial_overlap] = shifted
        return positions


@dataclass(eq=False, slots=True)
class _IndexBlock:
    """A block of adjacent index entries, with positions stored relative to the first entry."""

    place: int
    at: np.ndarray
    changes: list[int]
    keys: list[int | None]


class PositionIndex:
    """A sorted index of positions that supports shifts and rollback.

    Each entry holds a key, or a delta to the number of rows per position from that entry onwards. Entries are
    stored in small blocks, so a move rewrites one block and only the start positions of later blocks. The index
    needs at least one initial entry, and inserts and moves before the first entry are not supported.
    """

    def __init__(
        self, positions: np.ndarray, deltas: np.ndarray, keys: list[int | None]
    ):
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        deltas = deltas[order]
        keys = np.array(keys, dtype=object)[order]
        self._starts = positions[::_BLOCK_SIZE].copy()
        self._levels = (np.cumsum(deltas) - deltas)[::_BLOCK_SIZE].copy()
        self._stretches: list[_IndexBlock] = []
        self._homes: dict[int | None, _IndexBlock] = {}
        self._undo: list[Callable[[], None]] = []
        for block_index, start in enumerate(self._starts):
            span = slice(block_index * _BLOCK_SIZE, (block_index + 1) * _BLOCK_SIZE)
            block = _IndexBlock(
                block_index,
                positions[span] - start,
                deltas[span].tolist(),
                keys[span].tolist(),
            )
            self._stretches.append(block)
            self._homes.update(dict.fromkeys(block.keys, block))

    def rows_at(self, position: int) -> int:
        """Return the row count at `position`, which is the inclusive prefix sum of the deltas."""
        if position < self._starts[0]:
            return 0
        block, entry_index = self._find(position)
        return int(self._levels[block.place]) + sum(block.changes[:entry_index])

    def position_of(self, key: int) -> int:
        """Return the current position of the entry with this key."""
        block = self._homes[key]
        return int(self._starts[block.place] + block.at[block.keys.index(key)])

    def move(self, threshold: int, step: int) -> None:
        """Shift all entries with a position greater than `threshold` by `step` (+1 or -1)."""
        block, entry_index = self._find(threshold)
        self._move(block, entry_index, step)
        self._undo.append(partial(self._move, block, entry_index, -step))

    def pin(self, position: int, delta: int = 0, key: int | None = None) -> None:
        """Insert an entry at `position`. Its key, if given, must be unique."""
        block, entry_index = self._find(position)
        new_offset = [position - self._starts[block.place]]
        block.at = np.concatenate(
            (block.at[:entry_index], new_offset, block.at[entry_index:])
        )
        block.changes.insert(entry_index, delta)
        block.keys.insert(entry_index, key)
        self._homes[key] = block
        if delta:
            self._levels[block.place + 1 :] += delta
        self._undo.append(partial(self._unpin, block, entry_index))
        if len(block.keys) >= 2 * _BLOCK_SIZE:
            self._cut(block)
            self._undo.append(partial(self._rejoin, block))

    def keep(self) -> None:
        """Commit all pending moves and inserts."""
        self._undo.clear()

    def take_back(self) -> None:
        """Roll back all uncommitted moves and inserts."""
        while self._undo:
            self._undo.pop()()

    def _find(self, position: int) -> tuple[_IndexBlock, int]:
        block = self._stretches[self._starts.searchsorted(position, "right") - 1]
        return block, int(
            block.at.searchsorted(position - self._starts[block.place], "right")
        )

    def _move(self, block: _IndexBlock, entry_index: int, step: int) -> None:
        block.at[entry_index:] += step
        self._starts[block.place + 1 :] += step

    def _unpin(self, block: _IndexBlock, entry_index: int) -> None:
        block.at = np.concatenate((block.at[:entry_index], block.at[entry_index + 1 :]))
        block.keys.pop(entry_index)
        self._levels[block.place + 1 :] -= block.changes.pop(entry_index)

    def _cut(self, block: _IndexBlock) -> None:
        head = slice(_BLOCK_SIZE)
        tail = slice(_BLOCK_SIZE, None)
        block_index = block.place
        offset = block.at[_BLOCK_SIZE]
        new_block = _IndexBlock(
            block_index + 1,
            block.at[tail] - offset,
            block.changes[tail],
            block.keys[tail],
        )
        block.at, block.changes, block.keys = (
            block.at[head],
            block.changes[head],
            block.keys[head],
        )
        self._stretches.insert(new_block.place, new_block)
        self._starts = np.insert(
            self._starts, new_block.place, self._starts[block_index] + offset
        )
        self._levels = np.insert(
            self._levels,
            new_block.place,
            self._levels[block_index] + sum(block.changes),
        )
        self._settle(new_block)

    def _rejoin(self, block: _IndexBlock) -> None:
        next_block = self._stretches.pop(block.place + 1)
        block.at = np.append(
            block.at,
            next_block.at
            + (self._starts[next_block.place] - self._starts[block.place]),
        )
        block.changes += next_block.changes
        block.keys += next_block.keys
        self._starts, self._levels = np.delete(
            self._starts, next_block.place
        ), np.delete(self._levels, next_block.place)
        self._settle(block)

    def _settle(self, changed_block: _IndexBlock) -> None:
        self._homes.update(dict.fromkeys(changed_block.keys, changed_block))
        for block_index, block in enumerate(
            self._stretches[changed_block.place :], changed_block.place
        ):
            block.place = block_index
