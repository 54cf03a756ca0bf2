"""Compare position shifting with a naive implementation that updates every position on each move."""

import random

import numpy as np
import pytest

from taxaloom.operators.ruler import PositionIndex, MoveRun


@pytest.mark.parametrize("span", [20, 2000])
def test_position_index_tracks_moves_and_rollbacks(span):
    rng = random.Random(span)
    positions = np.array([0, *(rng.randrange(span) for _ in range(600))])
    deltas = np.array([rng.randint(-1, 1) for _ in positions])
    index = PositionIndex(positions, deltas, list(range(len(positions))))
    for num_moves, should_commit in [
        (900, False),
        (900, True),
        *((rng.randint(1, 5), rng.random() < 0.7) for _ in range(300)),
    ]:
        snapshot = positions, deltas
        for _ in range(num_moves):
            cutoff = rng.randrange(span)
            shift = rng.choice([1, 1, -1])
            delta = rng.randint(-1, 1)
            assert index.rows_at(cutoff) == deltas[positions <= cutoff].sum()
            index.move(cutoff, shift)
            index.pin(cutoff + 1, delta, len(positions))
            positions, deltas = np.append(
                positions + shift * (positions > cutoff), cutoff + 1
            ), np.append(deltas, delta)
        if should_commit:
            index.keep()
        else:
            index.take_back()
            positions, deltas = snapshot
    assert [
        index.position_of(key) for key in range(len(positions))
    ] == positions.tolist()
    assert index.rows_at(-1) == 0


@pytest.mark.parametrize("span", [20, 2000])
def test_move_run_shifts_positions_over_any_turn_range(span):
    rng = np.random.default_rng(span)
    moves = np.stack(
        [
            np.arange(2, 2002, 2),
            rng.integers(span, size=1000),
            rng.choice([1, -1], 1000),
        ]
    )
    positions, (since, until) = rng.integers(-5, 2 * span, 3000), np.sort(
        rng.integers(-900, 2900, (2, 3000)), axis=0
    )
    expected = positions.copy()
    for turn, cutoff, shift in moves.T:
        expected += shift * ((expected > cutoff) & (since < turn) & (turn <= until))
    assert MoveRun(moves).carry(positions, since, until).tolist() == expected.tolist()
