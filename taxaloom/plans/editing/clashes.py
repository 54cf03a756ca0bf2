"""Detect add batches that would cause an id collision once species numbers are allocated.

Validation already checked the ids known up front, so every collision involves an id generated from an allocated number.
Skipping its batch renumbers all later allocations, so collisions can cascade: an existing id that blocks the next free
number causes successive batches to fail. Cascades are resolved on the driver over a bounded look-ahead window of
requests, which avoids a full pass over all requests for each failed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from taxaloom.functions.taxa import default_id_number
from taxaloom.operators.allocation import NumberRange

LOOK_AHEAD = 20_000

_MIN_LONG = -(1 << 63)


def find_id_collisions(
    accepted: DataFrame, checklist: DataFrame, numbers: NumberRange, highest: int
) -> list[int]:
    """Return the colliding request id for each of the next failing batches, or an empty list if no ids collide.

    `accepted` must have all ids populated, with those derived from an allocated number flagged as `generated`.
    """
    id_number = default_id_number("taxon_id")
    request_id = col("request_id")
    requests = accepted.withColumn("id_number", id_number)
    existing_ids = checklist.select(
        lit(_MIN_LONG).alias("request_id"), id_number.alias("id_number")
    )
    claimed_ids = existing_ids.unionByName(
        requests.select(*existing_ids.columns)
    ).filter(col("id_number") > highest)
    id_counts = claimed_ids.groupBy("id_number").agg(
        count("*").alias("holders"), F.max(request_id).alias("request_id")
    )
    first_collision = (
        id_counts.filter((col("holders") > 1) & (request_id > _MIN_LONG))
        .agg(F.min(request_id))
        .first()[0]
    )
    if first_collision is None:
        return []

    batch_id = requests.filter(request_id == first_collision).first().batch_id
    batch_start = (
        requests.filter(col("batch_id") == batch_id).agg(F.min(request_id)).first()[0]
    )
    highest = max(
        highest,
        numbers.highest_used(requests.filter(request_id < batch_start), "sp_id"),
    )
    look_ahead = requests.filter(request_id >= batch_start).select(
        request_id, "batch_id", "sp_id", "id_number", "allocated", "generated"
    )
    started_batches = (
        requests.filter(request_id < batch_start)
        .select("batch_id", lit(True).alias("begun"))
        .distinct()
    )
    look_ahead = (
        look_ahead.join(started_batches, "batch_id", "left")
        .orderBy(request_id)
        .take(LOOK_AHEAD)
    )
    reserved_rows = (
        claimed_ids.filter((request_id < batch_start) & (col("id_number") > highest))
        .orderBy("id_number")
        .take(LOOK_AHEAD)
    )
    return _find_subsequent_collisions(
        look_ahead,
        first_collision,
        batch_id,
        highest,
        [row.id_number for row in reserved_rows],
        numbers,
    )


def _find_subsequent_collisions(
    requests: list[Row],
    first_collision: int,
    batch_id: int,
    highest: int,
    reserved_ids: list[int],
    numbers: NumberRange,
) -> list[int]:
    """Simulate allocation, rolling back colliding batches, until the result depends on data that was not collected."""
    collision_by_batch = {batch_id: first_collision}
    used_ids = set(reserved_ids)
    lower_bound = highest
    upper_bound = (
        reserved_ids[-1] if len(reserved_ids) == LOOK_AHEAD else numbers.ceiling
    )
    batch_offsets = {
        row.batch_id: index for index, row in reversed(list(enumerate(requests)))
    }
    undo_log: list[tuple[int, int | None]] = []
    while len(undo_log) < len(requests):
        row = requests[len(undo_log)]
        if row.batch_id in collision_by_batch:
            undo_log.append((highest, None))
            continue
        sp_id = highest + 1 if row.allocated else row.sp_id
        candidate_id = sp_id if row.generated else row.id_number
        if (
            candidate_id is not None
            and numbers.floor < candidate_id < numbers.ceiling
            and not lower_bound < candidate_id <= upper_bound
        ):
            break
        if candidate_id is None or candidate_id not in used_ids:
            undo_log.append((highest, candidate_id))
            used_ids.add(candidate_id)
            highest = max(highest, sp_id) if sp_id < numbers.ceiling else highest
            continue
        collision_by_batch[row.batch_id] = row.request_id
        if row.begun:
            break
        while len(undo_log) > batch_offsets[row.batch_id]:
            highest, released_id = undo_log.pop()
            used_ids.discard(released_id)
    return list(collision_by_batch.values())
