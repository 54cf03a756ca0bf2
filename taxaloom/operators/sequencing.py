"""Insertions by position and deletions by key, each judged by what all earlier ones did.

A deletion closes its gap, so where a later target lies depends on where the deleted row was by then, and whether the
target is occupied decides what else happens. No window function expresses that, and on a list with gaps no request can
be judged ahead of its turn, because one refusal moves all later targets on or off them.

So the requests are cut into slices, and each is worked out once, in order, by a task of its own. That task sees only
the list's irregularities, the positions that a join found for its keys, and what the earlier slices of its part left in
the shared folder. Between parts, only what the later requests can see is brought up to date. The list's own rows are
shifted once, at the end and side by side.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taxaloom.errors import IntegrityError
from taxaloom.operators.allocation import NumberRange
from taxaloom.operators.joins import lookup
from taxaloom.operators.ordering import OrderedScan
from taxaloom.operators.ruler import PositionIndex, MoveRun, PositionShift
from taxaloom.operators.schema import union_tables
from taxaloom.sources.scratch import materialise, ship_library

# These bound what a task works on, and the few integers per request that are passed between the slices of a part.
MAX_REQUESTS = 1 << 21
MAX_SLICE = 1 << 16
POSITIONS_PER_TASK = 1 << 19

NEVER = np.iinfo(np.int64).max

# Positions that nothing moves: of a key that isn't listed, and of a row that is listed without a position.
_ABSENT = np.iinfo(np.int64).min
_UNPLACED = np.iinfo(np.int64).min + 1

# A slice gives a row for each examined request, and one with its effect and the highest number so far.
_OUTCOME_FIELDS = {
    "turn": pa.int64(),
    "fault": pa.string(),
    "number": pa.int64(),
    "position": pa.int64(),
}
_SLICE_RESULT_SCHEMA = pa.schema(
    _OUTCOME_FIELDS | {"effect": pa.binary(), "highest": pa.int64()}
)


@dataclass(frozen=True)
class _ListState:
    """As much of the list as some requests can see.

    `edges` has rows of positions and of changes: the number of list rows at a position is the sum of the changes up to
    it. `highest` is the highest number of the range that was ever used.
    """

    keys: np.ndarray
    positions: np.ndarray
    edges: np.ndarray
    highest: int


@dataclass(frozen=True)
class _SliceDelta:
    """What one slice does. A unit too large for a slice is `split` over several, and void if any of them `failed`.

    `moves` has rows of turns, of the positions past which rows moved, and of the steps, and `shift` is what they add up
    to. `left` has only the keys and edges that the slice touched, and the highest number that it reaches from numbers
    given in its own requests.
    """

    split: int | None
    failed: bool
    moves: np.ndarray
    shift: PositionShift
    left: _ListState
    allocated: int


class _TransactionalState:
    """A standing under edit, in which the unit at hand can still be taken back."""

    def __init__(self, found: _ListState):
        placed = found.positions > _UNPLACED
        slots, (edges, changes) = np.flatnonzero(placed), np.hstack(
            [found.edges, [[0], [0]]]
        )
        self.ruler = PositionIndex(
            np.append(found.positions[placed], edges),
            np.append(np.zeros_like(slots), changes),
            slots.tolist() + [None] * len(edges),
        )
        # Each key's pin, or else why it has none.
        self._pins = dict(
            zip(
                found.keys.tolist(),
                np.where(placed, np.arange(len(placed)), found.positions).tolist(),
            )
        )
        self._edges: list[tuple[int, int]] = []
        self._last_pin = len(placed)
        self._kept_highest = found.highest
        self._begin()

    def position_of(self, key: int) -> int:
        pin = self._new_pins.get(key, self._pins.get(key, _ABSENT))
        return pin if pin <= _UNPLACED else self.ruler.position_of(pin)

    def edges(self) -> np.ndarray:
        """The edges that the kept units added."""
        edges = [(self.ruler.position_of(pin), change) for pin, change in self._edges]
        return np.array(edges, dtype=np.int64).reshape(-1, 2).T

    def edit(self, key: int, past: int, step: int, others: int) -> None:
        """Insert the key below the position `past` (step 1), or delete it there (-1). `others` rows share `past`."""
        self.ruler.move(past, step)
        self._new_pins[key] = self._pin(past + 1, 0) if step > 0 else _ABSENT
        if others:
            changed = past + (step > 0)
            for position, change in (
                (changed, -step * others),
                (changed + 1, step * others),
            ):
                self._new_edges.append((self._pin(position, change), change))

    def keep(self) -> None:
        self.ruler.keep()
        self._pins |= self._new_pins
        self._edges += self._new_edges
        self._kept_highest = self.highest
        self._begin()

    def take_back(self) -> None:
        self.ruler.take_back()
        self._begin()

    def _begin(self) -> None:
        self._new_pins, self._new_edges, self.highest = {}, [], self._kept_highest

    def _pin(self, position: int, change: int) -> int:
        self._last_pin += 1
        self.ruler.pin(position, change, self._last_pin)
        return self._last_pin


@dataclass(frozen=True)
class Timeline:
    """The outcome of a sequence of requests.

    `outcomes` has (turn, fault, number, position) for each examined request, the position being its row's at the time.
    `parts` has a table for each part, with a row for the effect of each of its slices. `turns` counts the requests.
    """

    outcomes: DataFrame
    highest: int
    parts: Sequence[DataFrame]
    turns: int

    def follow(
        self,
        rows: DataFrame,
        position: str,
        since: Column,
        until: Column,
        spread_by: str,
    ) -> DataFrame:
        """Bring the rows' column `position` from just after one turn to just after a later one.

        Rows without a position are dealt over all tasks by the column `spread_by`.
        """
        ends = {"_from": col(position), "_since": since, "_until": until}
        ends = {name: end.cast("long") for name, end in ends.items()}
        spans = materialise(
            rows.select(*(end.alias(name) for name, end in ends.items())).dropna()
        )
        shares = spans.count() // POSITIONS_PER_TASK + 1
        # The rows that one slice added stay together, so that few tasks have to look into its single moves.
        added = (col("_since") > 0) & (col("_until") == NEVER)
        dealt_by = when(added, floor(col("_since") / MAX_SLICE)).otherwise(
            xxhash64(*ends)
        )
        moved = spans.withColumn("_to", col("_from"))
        for effects in self.parts:
            moved = _apply_deltas_by_partition(
                moved, dealt_by, shares, effects, _advance_spans
            )
        followed = lookup(rows, moved.hint("merge"), ends, spread_by=spread_by)
        return followed.withColumn(position, col("_to")).drop("_to")

    def shift(self, rows: DataFrame, position: str, spread_by: str) -> DataFrame:
        """Like `follow` from before the first turn to after the last, but in one shuffle for any number of parts.

        Each move is traced back to the first position of the original list that it affects. A row then moves by the
        running sum of their steps. `rows` is read several times.
        """
        shares = self.turns // POSITIONS_PER_TASK + 1
        steps = rows.sparkSession.range(0).select(
            col("id").alias("past"), col("id").alias("step")
        )
        for effects in reversed(self.parts):
            steps = _apply_deltas_by_partition(
                steps, xxhash64("past"), shares, effects, _rebase_moves
            )
        steps = materialise(
            steps.select((col("past") + 1).alias(position), col("step").alias("_step"))
        )
        scan = OrderedScan.over(
            union_tables([rows, steps]), [position, "_step", spread_by]
        )
        summed = scan.running_sum("_offset", col("_step")).rows.where(isnull("_step"))
        return summed.withColumn(position, col(position) + col("_offset")).drop(
            "_step", "_offset"
        )


def sequence_edits(
    requests: DataFrame,
    entries: DataFrame,
    numbers: NumberRange,
    highest: int,
    per_part: int = MAX_REQUESTS // 2,
) -> Timeline:
    """Work out the requests on the list `entries` (key, position).

    Requests have a `turn` without gaps, a `unit` (the first turn of those that stand or fall together) and its
    `unit_size`, a `target` to insert below or null to delete, a `key`, a `number`, and any `fault` already known. An
    insertion without a number gets the next above `highest`, which is also its key unless it has one. A part has the
    units that start within `per_part` turns, and at most `MAX_REQUESTS` requests.
    """
    requests = requests.withColumn(
        "split", when(col("unit_size") > MAX_SLICE, col("unit"))
    )
    parts = _plan_slices(requests, per_part)
    ship_library(requests.sparkSession)
    placed = entries.withColumn("position", coalesce("position", lit(_UNPLACED)))
    # Two columns of a wide list look small enough to broadcast long after they have ceased to be.
    located = lookup(requests, placed.hint("merge"), "key", spread_by="turn")
    given = materialise(
        union_tables([located, *_find_irregularities(entries, highest)])
    )

    turn = col("turn")
    turns = parts[-1][-1][1]
    outcomes = []
    effects = []
    for slices in parts:
        end = slices[-1][1]
        own = (
            materialise(given.where(turn.isNull() | (turn <= end)))
            if end < turns
            else given
        )
        worked = _process_slices(own, slices, numbers, highest)
        outcomes += (
            rows.where(isnull("highest")).select(*_OUTCOME_FIELDS) for rows in worked
        )
        effects.append(_extract_deltas(worked))
        if end < turns:
            later = given.where(turn.isNull() | (turn > end))
            shares = (turns - end) // POSITIONS_PER_TASK + 1
            catch_up = partial(_advance_pending_requests, highest=highest)
            given = materialise(
                _apply_deltas_by_partition(
                    later, zeroifnull(turn), shares, effects[-1], catch_up
                )
            )
        highest = worked[-1].select("highest").dropna().first().highest
    return Timeline(reduce(DataFrame.union, outcomes), highest, effects, turns)


def _plan_slices(requests: DataFrame, per_part: int) -> list[list[tuple[int, int]]]:
    """The first and last turn of each slice. Without requests there is one empty slice."""
    part = floor((col("unit") - 1) / per_part).alias("part")
    number = floor((nvl2("split", "turn", "unit") - 1) / MAX_SLICE)
    slices = requests.groupBy(part, "split", number).agg(
        F.min("turn").alias("first"), F.max("turn").alias("last")
    )
    slices = sorted(slices.select("part", "first", "last").collect())
    parts = [
        [(first, last) for _, first, last in own]
        for _, own in groupby(slices, itemgetter(0))
    ]
    for own in parts:
        if (count := sum(last - first + 1 for first, last in own)) > MAX_REQUESTS:
            raise IntegrityError(
                f"{count} edits are too many to apply together with deletes; split their largest batch"
            )
    return parts or [[(0, 0)]]


def _process_slices(
    given: DataFrame,
    slices: Sequence[tuple[int, int]],
    numbers: NumberRange,
    highest: int,
) -> list[DataFrame]:
    """Work out the slices of one part in order, each into a table of its own."""
    work_out = partial(_process_slice, numbers=numbers, highest=highest)
    worked = []
    for first, last in slices:
        own = given.where(isnull("turn") | col("turn").between(first, last))
        seen = union_tables([own, _extract_deltas(worked)]) if worked else own
        worked.append(
            materialise(
                seen.coalesce(1).mapInArrow(
                    work_out, from_arrow_schema(_SLICE_RESULT_SCHEMA)
                )
            )
        )
    return worked


def _extract_deltas(worked: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, worked)
        .where(isnotnull("highest"))
        .select("turn", "effect")
    )


def _apply_deltas_by_partition(
    rows: DataFrame,
    dealt_by: Column,
    shares: int,
    effects: DataFrame,
    work: Callable[[pa.Table, list[_SliceDelta], bool], pa.Table],
) -> DataFrame:
    """Deal rows into shares. `work` rewrites each, given the part's valid effects and whether it is the first share."""

    def rewrite(share: pa.Table, copies: pa.Table) -> pa.Table:
        return work(
            share.drop_columns("share"),
            _filter_valid_deltas(_deserialise_deltas(copies)),
            copies["share"][0].as_py() == 0,
        )

    dealt = rows.withColumn("share", pmod(dealt_by, shares).cast("int"))
    effects = effects.withColumn("share", explode(sequence(lit(0), lit(shares - 1))))
    dealt, effects = (
        side.repartition(4 * shares, "share").groupBy("share")
        for side in (dealt, effects)
    )
    return dealt.cogroup(effects).applyInArrow(rewrite, rows.schema)


def _find_irregularities(
    entries: DataFrame, highest: int
) -> tuple[DataFrame, DataFrame]:
    """The edges of the list's gaps and shared positions, and its keys that an allocation could run into."""
    position = col("position")
    ends = (
        struct((position + step).alias("position"), lit(1 - 2 * step).alias("change"))
        for step in (0, 1)
    )
    edges = entries.dropna(subset="position").select(inline(array(*ends)))
    edges = (
        edges.groupBy("position")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    return edges, entries.where(col("key") > highest)


def _deserialise_deltas(rows: pa.Table) -> list[_SliceDelta]:
    return [
        pickle.loads(effect.as_buffer()) for effect in rows.sort_by("turn")["effect"]
    ]


def _filter_valid_deltas(
    effects: Sequence[_SliceDelta], split: int | None = None
) -> list[_SliceDelta]:
    """The effects without those of void units, other than of the unit `split`, which is not yet through."""
    void = {effect.split for effect in effects if effect.failed} - {split, None}
    return [effect for effect in effects if effect.split not in void]


def _high_water_mark_after(highest: int, effects: Sequence[_SliceDelta]) -> int:
    for effect in effects:
        highest = max(highest + effect.allocated, effect.left.highest)
    return highest


def _parse_task_input(
    seen: pa.Table, highest: int
) -> tuple[list[dict], _ListState, list[_SliceDelta]]:
    """A task's input as its requests, the list before its part, and the effects of the earlier slices."""
    effects = []
    if "effect" in seen.column_names:
        effects = _deserialise_deltas(seen.filter(seen["effect"].is_valid()))
        seen = seen.drop_columns("effect")
    requests = seen.filter(seen["unit"].is_valid()).drop_columns(
        ["change", "unit_size"]
    )
    return (
        requests.sort_by("turn").to_pylist(),
        _build_initial_state(seen, highest),
        effects,
    )


def _build_initial_state(given: pa.Table, highest: int) -> _ListState:
    """The list's irregularities among these rows."""
    edges = given.filter(given["change"].is_valid())
    ahead = given.filter(given["turn"].is_null())
    ahead = ahead.filter(ahead["key"].is_valid()).sort_by("position")
    edges = np.stack([edges["position"].to_numpy(), edges["change"].to_numpy()])
    return _ListState(
        ahead["key"].to_numpy(),
        ahead["position"].fill_null(_UNPLACED).to_numpy(),
        edges,
        highest,
    )


def _positions_after(
    keys: np.ndarray, positions: np.ndarray, effects: Sequence[_SliceDelta]
) -> np.ndarray:
    """Where these distinct keys are after the effects."""
    for effect in effects:
        positions = effect.shift(positions)
        _, ours, theirs = np.intersect1d(
            keys, effect.left.keys, assume_unique=True, return_indices=True
        )
        positions[ours] = effect.left.positions[theirs]
    return positions


def _build_state_before_slice(
    requests: list[dict], origin: _ListState, earlier: Sequence[_SliceDelta]
) -> _ListState:
    """The list as the earlier slices leave it, as far as these requests can see."""
    highest = _high_water_mark_after(origin.highest, earlier)
    known = {
        key: _ABSENT
        for effect in earlier
        for key in effect.left.keys[effect.left.keys > highest].tolist()
    }
    known.update(zip(origin.keys.tolist(), origin.positions.tolist()))
    for request in requests:
        if request["key"] is not None:
            known[request["key"]] = (
                _ABSENT if request["position"] is None else request["position"]
            )
    (keys, positions), edges = (
        np.array(list(known.items()), dtype=np.int64).reshape(-1, 2).T,
        origin.edges,
    )
    edges = edges[:, np.argsort(edges[0])]
    for effect in earlier:
        edges = np.hstack([[effect.shift(edges[0]), edges[1]], effect.left.edges])
    return _ListState(keys, _positions_after(keys, positions, earlier), edges, highest)


def _process_slice(
    batches: Iterator[pa.RecordBatch], numbers: NumberRange, highest: int
) -> Iterator[pa.RecordBatch]:
    """Go through one slice. Gives the outcomes of its requests, and its effect."""
    if batches := list(batches):
        requests, origin, effects = _parse_task_input(
            pa.Table.from_batches(batches), highest
        )
    else:
        nothing = np.empty((2, 0), dtype=np.int64)
        requests = []
        origin = _ListState(*nothing, nothing, highest)
        effects = []
    start, split = (
        (requests[0]["turn"], requests[0]["split"]) if requests else (0, None)
    )
    draft = _TransactionalState(
        _build_state_before_slice(
            requests, origin, _filter_valid_deltas(effects, split)
        )
    )
    outcomes, applied = [], []
    for _, unit in groupby(requests, itemgetter("unit")):
        examined = len(outcomes)
        for request in unit:
            outcomes.append(_try_apply_request(draft, request, numbers))
            if outcomes[-1]["fault"]:
                draft.take_back()
                break
        else:
            draft.keep()
            applied += outcomes[examined:]

    moves = (
        np.array(
            [(one["turn"], one["past"], one["step"]) for one in applied], dtype=np.int64
        )
        .reshape(-1, 3)
        .T
    )
    touched = np.unique(np.array([one["key"] for one in applied], dtype=np.int64))
    reached = 0
    for one in applied:
        reached = max(reached + one["allocated"], one["given"])
    positions = np.array(
        [draft.position_of(key) for key in touched.tolist()], dtype=np.int64
    )
    left = _ListState(touched, positions, draft.edges(), reached)
    allocated = sum(one["allocated"] for one in applied)
    effect = _SliceDelta(
        split,
        len(applied) < len(requests),
        moves,
        MoveRun(moves).shift,
        left,
        allocated,
    )
    highest = _high_water_mark_after(highest, _filter_valid_deltas([*effects, effect]))
    outcomes.append({"turn": start, "effect": pickle.dumps(effect), "highest": highest})
    yield pa.RecordBatch.from_pylist(outcomes, _SLICE_RESULT_SCHEMA)


def _try_apply_request(
    draft: _TransactionalState, request: dict, numbers: NumberRange
) -> dict:
    """Apply one request to the draft if it can be. Returns the request with its outcome."""
    if request["fault"]:
        return request
    target = request["target"]
    number = request["number"]
    inserts = target is not None
    allocated = inserts and number is None
    given = (
        number
        if inserts and not allocated and numbers.floor < number < numbers.ceiling
        else 0
    )
    number = draft.highest + 1 if allocated else number
    key = number if request["key"] is None else request["key"]
    position = draft.position_of(key)
    past, step = (target, 1) if inserts else (position, -1)
    rows = draft.ruler.rows_at(past)
    if not inserts:
        fault = {_ABSENT: "unknown_id", _UNPLACED: "no_position"}.get(position)
    elif not rows:
        fault = "unknown_target"
    else:
        fault = None if position == _ABSENT else "id_exists"
    if fault:
        return request | {"fault": fault}
    draft.edit(key, past, step, rows - 1)
    draft.highest = max(draft.highest + allocated, given)
    move = {"past": past, "step": step, "position": past + inserts}
    return (
        request
        | move
        | {"key": key, "number": number, "allocated": allocated, "given": given}
    )


def _advance_pending_requests(
    given: pa.Table, effects: list[_SliceDelta], is_first: bool, highest: int
) -> pa.Table:
    """Later requests with their keys' positions after a part. The first share also has the list's irregularities."""
    requests = given.filter(given["turn"].is_valid())
    keyed = requests.filter(requests["key"].is_valid())
    keyless = requests.filter(requests["key"].is_null())
    keys, firsts, places = np.unique(
        keyed["key"].to_numpy(), return_index=True, return_inverse=True
    )
    positions = _positions_after(
        keys, keyed["position"].fill_null(_ABSENT).to_numpy()[firsts], effects
    )
    tables = [
        keyless,
        keyed.drop_columns("position").append_column(
            "position", pa.array(positions[places])
        ),
    ]
    if is_first:
        left = _build_state_before_slice(
            [], _build_initial_state(given, highest), effects
        )
        ahead = (left.keys > left.highest) & (left.positions != _ABSENT)
        tables.append(
            pa.table({"key": left.keys[ahead], "position": left.positions[ahead]})
        )
        tables.append(pa.table(_net_by_position(*left.edges), ["position", "change"]))
    return pa.concat_tables(tables, promote_options="default")


def _rebase_moves(
    later: pa.Table, effects: list[_SliceDelta], is_first: bool
) -> pa.Table:
    """Later moves (past, step) in terms of the positions before a part. The first share takes on the part's own."""
    pasts, steps = (column.to_numpy() for column in later.columns)
    for effect in reversed(effects):
        pasts = effect.shift.source(pasts)
        if is_first:
            pasts = np.append(pasts, effect.shift.marks)
            steps = np.append(steps, np.diff(effect.shift.offsets))
    return pa.table(_net_by_position(pasts, steps), later.column_names)


def _net_by_position(positions: np.ndarray, amounts: np.ndarray) -> list[np.ndarray]:
    """The distinct positions at which the amounts don't cancel out, and their sums."""
    positions, places = np.unique(positions, return_inverse=True)
    sums = np.zeros_like(positions)
    np.add.at(sums, places, amounts)
    return [positions[sums != 0], sums[sums != 0]]


def _advance_spans(
    spans: pa.Table, effects: list[_SliceDelta], _is_first: bool
) -> pa.Table:
    """Each distinct span, with the position that it has reached after a part."""
    spans = spans.group_by(
        ["_from", "_since", "_until", "_to"], use_threads=False
    ).aggregate([])
    _, since, until, positions = (column.to_numpy() for column in spans.columns)
    for effect in (effect for effect in effects if effect.moves.size):
        first, last = effect.moves[0, [0, -1]]
        wholly = (since < first) & (until >= last)
        positions = np.where(wholly, effect.shift(positions), positions)
        if (partly := ~wholly & (since < last) & (until >= first)).any():
            positions[partly] = MoveRun(effect.moves).carry(
                positions[partly], since[partly], until[partly]
            )
    return spans.drop_columns("_to").append_column(
        "_to", pa.array(positions, pa.int64())
    )
