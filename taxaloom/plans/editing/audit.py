"""Row-level audit log of the checklist changes made by each applied request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from taxaloom.functions.columns import flag, is_true
from taxaloom.functions.taxa import is_core, is_subspecies
from taxaloom.operators.joins import lookup, skew_inner_join
from taxaloom.operators.sequencing import NEVER, Timeline
from taxaloom.sources.scratch import materialise

EDIT_AUDIT = "edit_audit"


def build_audit_rows(
    entries: DataFrame, applied: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return (batch_id, request_id, taxon_id, operation, old, new), where `old` and `new` are full rows with flags.

    `entries` holds the initial state of every row ever listed, with its insert (`born`) and delete (`died`) sequence
    numbers. Each request emits an 'insert' or 'delete' for its own row. Adding a species' first subspecies or removing
    its last also emits an 'update' for every other row whose `ssp_required` changes. Position-only changes are omitted.
    """
    columns = entries.drop("born", "died").columns
    seq = col("turn")
    delta = col("step")

    def build_row_image(position: Column, count_column: str) -> Column:
        ssp_required = flag(isnull("is_ultrataxon") & (col(count_column) == 0))
        flags = flag(is_core()).alias("is_core"), ssp_required.alias("ssp_required")
        return struct(
            *(
                position.alias(name) if name == "taxon_sort" else name
                for name in columns
            ),
            *flags,
        )

    events = materialise(_with_subspecies_counts(entries))
    flag_changes = events.filter((col("before") == 0) != (col("after") == 0)).select(
        "sp_id", "turn", "before", "after"
    )
    updates = skew_inner_join(
        entries.filter(isnull("is_ultrataxon")), flag_changes.hint("merge"), "sp_id"
    )
    updates = updates.filter((col("born") < seq) & (seq < col("died"))).withColumn(
        "step", lit(0)
    )
    updates = timeline.follow(
        materialise(updates), "taxon_sort", col("born"), seq - 1, spread_by="turn"
    )

    # The inserted or deleted row is at the request's `position`; subsequent rows shift by one.
    edit_position = col("position")
    row_position = col("taxon_sort")
    is_add = col("edit_kind") == "add"
    shifted_position = (
        when(is_add & (row_position >= edit_position), row_position + 1)
        .when(~is_add & (row_position > edit_position), row_position - 1)
        .otherwise(row_position)
    )
    requests = applied.select(
        "turn", "batch_id", "request_id", "edit_kind", "position"
    ).hint("merge")
    return requests.join(events.unionByName(updates), "turn").select(
        "batch_id",
        "request_id",
        "taxon_id",
        when(delta > 0, "insert")
        .when(delta < 0, "delete")
        .otherwise("update")
        .alias("operation"),
        when(
            delta <= 0,
            build_row_image(
                when(delta < 0, edit_position).otherwise(row_position), "before"
            ),
        ).alias("old"),
        when(
            delta >= 0,
            build_row_image(
                when(delta > 0, edit_position).otherwise(shifted_position), "after"
            ),
        ).alias("new"),
    )


def _with_subspecies_counts(entries: DataFrame) -> DataFrame:
    """Return insert (`step` 1) and delete (-1) events with the species' subspecies count `before` and `after` each."""
    insert_seq = col("born")
    delete_seq = col("died")
    event_structs = (
        struct(seq.alias("turn"), lit(delta).alias("step"))
        for seq, delta in ((insert_seq, 1), (delete_seq, -1))
    )
    events = entries.filter((insert_seq > 0) | (delete_seq < NEVER)).select(
        "*", inline(array(*event_structs))
    )

    is_counted = is_true(is_subspecies()) & isnotnull("sp_id")
    initial_counts = (
        entries.filter(is_counted & (insert_seq == 0))
        .groupBy("sp_id")
        .agg(count("*").alias("at_first"))
    )
    events = lookup(
        events.filter(~col("turn").isin(0, NEVER)),
        initial_counts.hint("merge"),
        "sp_id",
        spread_by="turn",
    )
    count_delta = when(is_counted, col("step")).otherwise(0)
    running_count = zeroifnull("at_first") + F.sum(count_delta).over(
        Window.partitionBy("sp_id").orderBy("turn")
    )
    return (
        events.withColumn("after", running_count)
        .withColumn("before", col("after") - count_delta)
        .drop("at_first")
    )
