"""Delete taxa and close the resulting gaps in the checklist's sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, trim

from taxaloom.functions.columns import first_matching_label
from taxaloom.functions.taxa import LIST_ORDER
from taxaloom.functions.text import trim_to_null
from taxaloom.operators.joins import lookup
from taxaloom.operators.positions import shift_for_deletes
from taxaloom.plans.editing.flags import with_derived_flags
from taxaloom.plans.editing.requests import log_requests, load_requests_to_validate
from taxaloom.plans.editing.validation import raise_on_failures
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace


def delete_taxa(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    edits_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Delete the requested taxa, close gaps in the sort order, refresh the flags and write the updated checklist.

    Requests succeed or fail individually, and failures are appended to `failed_deletions` with a reason. With `strict`,
    any failure aborts the job before anything is written. Returns the remaining rows with their old and new positions.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    validated = materialise(
        validate_deletions(
            load_requests_to_validate(workspace, edits_file, "delete"), checklist
        )
    )
    if strict:
        raise_on_failures(validated)
    deleted = validated.filter("applied")

    shifted = shift_for_deletes(
        checklist.withColumn("old_sort", col("taxon_sort")), LIST_ORDER, deleted
    )
    remaining = with_derived_flags(
        shifted.join(deleted.select("taxon_id"), "taxon_id", "left_anti")
    )
    with workspace.change() as change:
        change.replace("checklist", remaining, aside=["old_sort"])
        change.append(
            "failed_deletions",
            validated.filter(~col("applied")).drop("applied", "taxon_sort"),
        )
        log_requests(change, validated)
    return change.written("checklist").select(
        "taxon_id", "old_sort", "taxon_sort", "ssp_required"
    )


def validate_deletions(delete_requests: DataFrame, checklist: DataFrame) -> DataFrame:
    """Return each delete request with its `verdict`, an `applied` flag and the target row's `taxon_sort`."""
    requests = delete_requests.select(
        "batch_id", "request_id", "edit_kind", trim("taxon_id").alias("taxon_id")
    )
    first_requests = requests.groupBy("taxon_id").agg(
        F.min("request_id").alias("first_request")
    )
    targets = first_requests.join(
        checklist.select("taxon_id", "taxon_sort"), "taxon_id"
    )
    is_unmatched = isnull("first_request")
    error_conditions = {
        "missing_id": is_unmatched & trim_to_null("taxon_id").isNull(),
        "unknown_id": is_unmatched,
        "no_position": isnull("taxon_sort"),
        "already_deleted": col("first_request") < col("request_id"),
    }
    validated = lookup(requests, targets, "taxon_id", spread_by="request_id")
    validated = validated.withColumn(
        "verdict", first_matching_label(error_conditions, otherwise="ok")
    )
    return validated.withColumn("applied", col("verdict") == "ok").drop("first_request")
