"""Apply interleaved add and delete batches with the same result as processing the requests sequentially.

Batches are ordered by their first request. An add requires an unused id and a target position that exists when it is
processed. A delete immediately closes the gap in the sort order. A missing species number is allocated as the
high-water mark plus one, so a deleted taxon's number is never reallocated. A batch that contains an add is atomic: if
rejected, it has no effect. In a batch without adds, each request succeeds or fails independently.

The joins here and in the audit use sort-merge hints. Their narrow sides grow with the requests or the checklist, but
compress so well that Spark would otherwise collect them on the driver for a broadcast join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
    xxhash64,
)

from taxaloom.errors import IntegrityError
from taxaloom.functions.columns import first_matching_label
from taxaloom.functions.taxa import default_id_number
from taxaloom.operators.joins import lookup
from taxaloom.operators.ordering import number_rows
from taxaloom.operators.schema import union_tables
from taxaloom.operators.sequencing import MAX_REQUESTS, NEVER, Timeline, sequence_edits
from taxaloom.plans.editing.additions import (
    NEW_SPECIES_NUMBERS,
    build_checklist_rows,
    with_default_ids,
)
from taxaloom.plans.editing.audit import EDIT_AUDIT, build_audit_rows
from taxaloom.plans.editing.flags import DERIVED_FLAGS, with_derived_flags
from taxaloom.plans.editing.requests import (
    EDIT_LOG,
    log_requests,
    get_pending_requests,
    parse_requests,
)
from taxaloom.plans.editing.validation import (
    field_error_conditions,
    raise_on_failures,
    storage_error_conditions,
    with_verdicts,
)
from taxaloom.plans.quality.rules import raise_on_violations
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Change, Workspace

# Larger inputs are processed in chunks. Each chunk holds the batches that start within a range of this many requests.
REQUESTS_PER_PART = MAX_REQUESTS // 2

_MAX_SPECIES_NUMBER_KEY = "highest species number"


@dataclass(frozen=True)
class EditChannel:
    """Settings for a request source with its own id space: its log table and whether flag values of 0 are preserved."""

    log: str
    keeps_zero_flags: bool = False


CURATOR_CHANNEL = EditChannel(EDIT_LOG)
EDIT_FEED_CHANNEL = EditChannel("edit_feed_log", keeps_zero_flags=True)


def edit_audit_trail(
    spark: SparkSession, source: str, store: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Apply the `edit_feed` table to the checklist and record a row-level audit trail for each request.

    `edit_audit` receives the full before and after image of every row that a request inserts or deletes, or whose
    `ssp_required` it changes, in the same commit as the checklist update. Later runs process only new requests.
    Returns the feed's full audit history.
    """
    workspace = Workspace(spark, source, store)
    with workspace.change() as change:
        apply_edits(
            workspace, change, workspace.table("edit_feed"), EDIT_FEED_CHANNEL, strict
        )
    fields = {
        "sort": "taxon_sort",
        "name": "taxon_name",
        "ssp_required": "ssp_required",
    }
    return (
        workspace.table(EDIT_AUDIT)
        .filter(col("log") == EDIT_FEED_CHANNEL.log)
        .select(
            "request_id",
            "taxon_id",
            "operation",
            coalesce("new.sp_id", "old.sp_id").alias("sp_id"),
            *(
                col(side)[field].alias(f"{side}_{name}")
                for name, field in fields.items()
                for side in ("old", "new")
            ),
        )
    )


def apply_edits(
    workspace: Workspace,
    change: Change,
    requests: DataFrame,
    channel: EditChannel = CURATOR_CHANNEL,
    strict: bool = False,
) -> None:
    """Apply pending requests, refresh the derived flags, and stage the checklist, log and audit rows in `change`.

    With `strict`, the change fails if any request is rejected or a new row violates a checklist rule.
    """
    checklist = workspace.table("checklist").drop(*DERIVED_FLAGS)
    edits = _sequence_requests(
        get_pending_requests(workspace, requests, channel.log), checklist
    )
    high_water_mark = max(
        workspace.mark(_MAX_SPECIES_NUMBER_KEY) or 0,
        NEW_SPECIES_NUMBERS.highest_used(checklist, "sp_id"),
    )
    outcomes, timeline = _judge(edits, checklist, high_water_mark)
    applied = outcomes.filter("applied")
    intervals = materialise(_build_validity_intervals(checklist, applied, channel))
    active = intervals.filter(col("died") == NEVER)
    existing = timeline.shift(
        active.filter("born = 0"), "taxon_sort", spread_by="taxon_id"
    )
    inserted = active.filter("born > 0")
    inserted = timeline.follow(
        inserted, "taxon_sort", col("born"), col("died"), spread_by="taxon_id"
    )
    if strict:
        raise_on_failures(outcomes)
        raise_on_violations(workspace, inserted, existing)
    if timeline.highest >= NEW_SPECIES_NUMBERS.ceiling:
        raise IntegrityError(
            f"no species number below {NEW_SPECIES_NUMBERS.ceiling} is left to allocate"
        )

    change.replace(
        "checklist",
        with_derived_flags(
            existing.unionByName(inserted).drop("born", "died").hint("merge")
        ),
    )
    change.append(
        EDIT_AUDIT,
        build_audit_rows(intervals, applied, timeline).withColumn(
            "log", lit(channel.log)
        ),
    )
    change.set_mark(_MAX_SPECIES_NUMBER_KEY, timeline.highest)
    log_requests(change, outcomes, channel.log)


def _sequence_requests(requests: DataFrame, checklist: DataFrame) -> DataFrame:
    """Parse requests and add their sequence number (`turn`), atomic group (`unit`) and any field error (`fault`)."""
    parsed = parse_requests(requests)
    edit_kind = col("edit_kind")
    parsed = with_default_ids(parsed.filter(edit_kind == "add")).unionByName(
        parsed.filter(edit_kind != "add")
    )
    batch_starts = requests.groupBy("batch_id").agg(
        F.min("request_id").alias("batch_start")
    )
    edits = materialise(lookup(parsed, batch_starts.hint("merge"), "batch_id"))
    edits = materialise(number_rows(edits, ["batch_start", "request_id"], "turn"))

    batches = edits.groupBy("batch_id").agg(
        F.min("turn").alias("unit"),
        count("*").alias("unit_size"),
        bool_or(edit_kind == "add").alias("has_add"),
    )
    add_error = first_matching_label(
        field_error_conditions() | storage_error_conditions(edits, checklist.schema)
    )
    non_add_error = first_matching_label(
        {"unknown_kind": edit_kind != "delete", "missing_id": isnull("taxon_id")}
    )
    return lookup(
        edits, batches.filter("has_add").hint("merge"), "batch_id"
    ).withColumns(
        {
            "unit": coalesce("unit", "turn"),
            "unit_size": coalesce("unit_size", lit(1)),
            "fault": when(edit_kind == "add", add_error).otherwise(non_add_error),
        }
    )


def _judge(
    edits: DataFrame, checklist: DataFrame, highest: int
) -> tuple[DataFrame, Timeline]:
    """Validate the requests in sequence and return them with `verdict` and `applied`, along with the timeline.

    Applied requests also get their row's species number, id and `position` as of that request.
    """
    target = when(col("edit_kind") == "add", col("taxon_sort_target")).alias("target")
    requests = edits.select(
        "turn",
        "unit",
        "unit_size",
        "fault",
        target,
        _key(),
        col("sp_id").alias("number"),
    )
    positions = checklist.select(_key(), col("taxon_sort").alias("position"))
    timeline = sequence_edits(
        requests, positions, NEW_SPECIES_NUMBERS, highest, REQUESTS_PER_PART
    )

    outcomes = timeline.outcomes.withColumnRenamed("fault", "error")
    joined = edits.drop("fault").join(outcomes.hint("merge"), "turn", "left")
    validated = with_verdicts(joined.hint("merge"), "unit").withColumnRenamed(
        "batch_ok", "applied"
    )
    with_sp_id = validated.withColumn("sp_id", when(col("applied"), col("number")))
    return materialise(with_default_ids(with_sp_id)), timeline


def _key() -> Column:
    """Encode `taxon_id` as an integer key.

    The default id of an allocatable species number maps to that number. Any other non-null id maps to a negative hash.
    """
    number = default_id_number("taxon_id")
    hashed = xxhash64("taxon_id").bitwiseOR(-(1 << 63))
    return (
        when(NEW_SPECIES_NUMBERS.contains(number), number)
        .when(isnotnull("taxon_id"), hashed)
        .alias("key")
    )


def _build_validity_intervals(
    checklist: DataFrame, applied: DataFrame, channel: EditChannel
) -> DataFrame:
    """Return all existing and inserted rows with the sequence numbers of their insert (`born`) and delete (`died`)."""
    adds = applied.filter(col("edit_kind") == "add").withColumn("born", col("turn"))
    inserted = build_checklist_rows(adds, checklist, "born", channel.keeps_zero_flags)
    all_rows = union_tables(
        [checklist.withColumn("born", lit(0).cast("long")), inserted]
    )
    # Applied adds and deletes alternate for each id, so a delete removes the row inserted by the previous request.
    valid_from = lag("turn", default=0).over(
        Window.partitionBy("taxon_id").orderBy("turn")
    )
    deletes = applied.select(
        "taxon_id", "edit_kind", valid_from.alias("born"), col("turn").alias("died")
    )
    deletes = deletes.filter(col("edit_kind") == "delete").drop("edit_kind")
    return all_rows.join(deletes.hint("merge"), ["taxon_id", "born"], "left").select(
        *all_rows.columns, coalesce("died", lit(NEVER)).alias("died")
    )
