"""Add taxa: validate batches, allocate ids and insert rows into the checklist's sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from taxaloom.errors import IntegrityError
from taxaloom.functions.columns import first_matching_label, flag
from taxaloom.functions.numbers import UNSIGNED_INTEGER_PATTERN, parse_integer
from taxaloom.functions.taxa import LIST_ORDER, is_ultrataxon
from taxaloom.functions.text import null_if_in, trim_to_null
from taxaloom.operators.allocation import NumberRange, allocate_numbers
from taxaloom.operators.positions import shift_for_inserts, resolve_insert_positions
from taxaloom.operators.schema import union_tables
from taxaloom.plans.editing.clashes import find_id_collisions
from taxaloom.plans.editing.flags import with_derived_flags
from taxaloom.plans.editing.requests import (
    load_requests,
    log_requests,
    load_requests_to_validate,
    parse_requests,
)
from taxaloom.plans.editing.validation import (
    build_batch_report,
    validate_additions,
    number_error_conditions,
    raise_on_failures,
    storage_error_conditions,
    with_verdicts,
)
from taxaloom.plans.quality.rules import raise_on_violations
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

# Species numbers reserved for taxa introduced by this checklist.
NEW_SPECIES_NUMBERS = NumberRange(5_000_000_000, 8_000_000_000)


def add_taxa_dry_run(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    edits_file: str | None = None,
) -> DataFrame:
    """Validate each add batch independently against the checklist, leaving the checklist unchanged.

    Returns each request's verdict and whether its batch would pass. Validation of a batch stops at its
    first failure. Writes one row per batch to `add_batch_report`.
    """
    workspace = Workspace(spark, source, store)
    requests = parse_requests(load_requests(workspace, edits_file, "add"))
    validated = validate_additions(
        requests, workspace.table("checklist"), ["batch_id"], number_error_conditions()
    )
    with workspace.change() as change:
        change.replace("add_batch_report", build_batch_report(validated))
    return validated.select("request_id", "batch_id", "verdict", "batch_ok")


def add_taxa_commit(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    edits_file: str | None = None,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Apply each valid add batch atomically and write the updated checklist.

    Equivalent to inserting the requests sequentially, each directly after its target. An id is reserved by the first
    request for it in any batch. A batch that would duplicate an allocated id is skipped as if it was never submitted.
    Each run appends to `skipped_batches` and `allocated_ids`. If a batch from `edits_file` is skipped, the job fails
    after recording it. With `strict`, any skipped batch or new row that violates a checklist rule fails the job before
    anything is written. Returns the updated checklist, with the originating `request_id` on each new row.
    """
    if dry_run:
        return add_taxa_dry_run(spark, source, store, edits_file=edits_file)
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    requests = with_default_ids(
        parse_requests(load_requests_to_validate(workspace, edits_file, "add"))
    )
    validated = _assign_ids(
        validate_additions(
            requests,
            checklist,
            [],
            storage_error_conditions(requests, checklist.schema),
        ),
        checklist,
    )
    accepted = validated.filter("batch_ok")

    positions = resolve_insert_positions(accepted, "request_id", "taxon_sort_target")
    new_rows = build_checklist_rows(
        accepted.join(positions, "request_id"), checklist, keep="request_id"
    )
    shifted = shift_for_inserts(checklist, LIST_ORDER, positions)
    if strict:
        raise_on_failures(validated)
        raise_on_violations(workspace, new_rows, shifted)
    with workspace.change() as change:
        change.replace(
            "checklist",
            with_derived_flags(union_tables([shifted, new_rows])),
            aside=["request_id"],
        )
        change.append(
            "skipped_batches", build_batch_report(validated.filter(~col("batch_ok")))
        )
        allocated = accepted.filter("allocated")
        change.append(
            "allocated_ids",
            allocated.select("request_id", "batch_id", "sp_id", "taxon_id"),
        )
        log_requests(change, validated.withColumnRenamed("batch_ok", "applied"))
    if edits_file:
        raise_on_failures(validated)
    return change.written("checklist").select(
        "taxon_id", "taxon_sort", "sp_id", "taxon_name", "request_id"
    )


def allocate_species_ids(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    edits_file: str | None = None,
) -> DataFrame:
    """Preview the species numbers and taxon ids for all add requests, including invalid ones.

    The outcome is 'given', 'invalid' (not a valid number), 'allocated' or 'exhausted'.
    """
    workspace = Workspace(spark, source, store)
    requests = load_requests(workspace, edits_file, "add").select(
        "request_id",
        parse_integer(trim("sp_id"), UNSIGNED_INTEGER_PATTERN).alias("sp_id"),
        trim_to_null("taxon_id").alias("taxon_id"),
        flag(trim("is_ultrataxon") == "1").alias("is_ultrataxon"),
        trim_to_null("sp_id").isNull().alias("wanted"),
    )
    needs_sp_id = col("wanted")
    has_sp_id = isnotnull("sp_id")
    highest = NEW_SPECIES_NUMBERS.highest_used(workspace.table("checklist"), "sp_id")
    allocated = allocate_numbers(
        requests, "request_id", "sp_id", needs_sp_id, NEW_SPECIES_NUMBERS, highest
    )
    outcome = first_matching_label(
        {
            "allocated": needs_sp_id & has_sp_id,
            "exhausted": needs_sp_id,
            "given": has_sp_id,
        },
        "invalid",
    )
    return with_default_ids(allocated).select(
        "request_id", "sp_id", "taxon_id", outcome.alias("outcome")
    )


def with_default_ids(requests: DataFrame) -> DataFrame:
    """Default an ultrataxon's null `taxon_id` to `u<sp_id>` when its species number is known."""
    default_id = when(is_ultrataxon(), concat(lit("u"), col("sp_id").cast("string")))
    return requests.withColumn("taxon_id", coalesce("taxon_id", default_id))


def build_checklist_rows(
    requests: DataFrame, checklist: DataFrame, keep: str, keep_zero_flags: bool = False
) -> DataFrame:
    """Cast accepted requests with a `position` to the checklist's column types, retaining the extra column `keep`.

    Requests encode "not an ultrataxon" as 0. This is converted to the checklist's null unless `keep_zero_flags` is set.
    """
    ultrataxon_flag = col("is_ultrataxon") if keep_zero_flags else flag(is_ultrataxon())
    new_rows = requests.withColumns(
        {"taxon_sort": col("position"), "is_ultrataxon": ultrataxon_flag}
    )
    common_fields = (
        field for field in checklist.schema if field.name in new_rows.columns
    )
    return new_rows.select(
        keep, *(col(field.name).cast(field.dataType) for field in common_fields)
    )


def _assign_ids(validated: DataFrame, checklist: DataFrame) -> DataFrame:
    """Fill in accepted requests' missing numbers and ids, flag new numbers as `allocated`, and reject id collisions."""
    numbers = NEW_SPECIES_NUMBERS
    needs_sp_id = col("batch_ok") & isnull("sp_id")
    highest = numbers.highest_used(checklist, "sp_id")
    while True:
        validated = materialise(
            validated.withColumns(
                {
                    "allocated": needs_sp_id,
                    "generated": needs_sp_id & isnull("taxon_id"),
                }
            )
        )
        accepted = allocate_numbers(
            validated.filter("batch_ok"),
            "request_id",
            "sp_id",
            needs_sp_id,
            numbers,
            highest,
        )
        accepted = materialise(with_default_ids(accepted))
        if not (
            collisions := find_id_collisions(accepted, checklist, numbers, highest)
        ):
            break
        existing_error = null_if_in("verdict", "ok", "not_examined")
        error = when(col("request_id").isin(collisions), "id_clash").otherwise(
            existing_error
        )
        validated = with_verdicts(validated.withColumn("error", error), "batch_id")
    if not accepted.filter(isnull("sp_id")).isEmpty():
        raise IntegrityError(
            f"no species number below {numbers.ceiling} is left to allocate"
        )
    return accepted.unionByName(validated.filter(~col("batch_ok")))
