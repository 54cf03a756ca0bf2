"""Audit log of the checklist changes in each commit, across all jobs.

The audit is derived from the checklist's full version history in the store, so jobs cannot bypass it and it adds no
overhead to their writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StringType, StructField, StructType

from taxaloom.functions.columns import first_matching_label
from taxaloom.operators.comparison import changed_cells, join_versions
from taxaloom.operators.schema import align_to_schema, union_tables
from taxaloom.sources.workspace import Workspace

LIST_AUDIT = "list_audit"

# Versions audited per batch. Bounds the query plan size and the work lost if the job is interrupted.
VERSIONS_PER_STEP = 8

_AUDIT_CHECKPOINT_KEY = "list audited up to"


def list_change_audit(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Record the old and new value of every checklist cell changed by any job.

    Appends each commit's `diff_cells` output to `list_audit`, tagged with its `version`. Later runs, including those
    after an interruption, process only commits that have not been audited yet. Returns the full audit log.
    """
    workspace = Workspace(spark, source, store)
    pending = workspace.revisions(
        "checklist", after=workspace.mark(_AUDIT_CHECKPOINT_KEY) or 0
    )
    while batch := list(islice(pending, VERSIONS_PER_STEP)):
        with workspace.change() as change:
            change.append(
                LIST_AUDIT,
                union_tables(_build_version_audit(*revision) for revision in batch),
            )
            change.set_mark(_AUDIT_CHECKPOINT_KEY, batch[-1].version)
    if workspace.has(LIST_AUDIT):
        return workspace.table(LIST_AUDIT)
    return _build_version_audit(0, None, workspace.table("checklist").limit(0))


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return (taxon_id, operation, column_name, old_value, new_value) for each changed cell, with values as strings.

    The operation is 'insert', 'delete', 'move' (only the position changed) or 'update'. A row or column missing from
    one checklist version is treated as null in that version, and comparisons are null-safe.
    """
    columns = list(dict.fromkeys([*old.columns, *new.columns]))
    before = col("old")
    after = col("new")
    cells = col("cells")
    changed_rows = join_versions(
        _cast_to_string(old, columns), _cast_to_string(new, columns), "taxon_id"
    ).filter(~before.eqNullSafe(after))
    diffs = changed_rows.withColumn(
        "cells", changed_cells({name: (before[name], after[name]) for name in columns})
    )
    operation_conditions = {
        "insert": before.isNull(),
        "delete": after.isNull(),
        "move": cells.column_name == lit(["taxon_sort"]),
    }
    labelled = diffs.select(
        "taxon_id",
        first_matching_label(operation_conditions, otherwise="update").alias(
            "operation"
        ),
        cells,
    )
    return labelled.select("taxon_id", "operation", inline(cells))


def _build_version_audit(
    version: int, old: DataFrame | None, new: DataFrame
) -> DataFrame:
    changes = diff_cells(new.limit(0) if old is None else old, new)
    return changes.select(lit(version).cast("long").alias("version"), "*")


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return align_to_schema(
        df, StructType([StructField(name, StringType()) for name in columns])
    )
