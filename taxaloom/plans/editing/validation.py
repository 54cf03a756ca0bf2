"""Validation rules for add requests. Each batch is validated in order and fails at its first error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from taxaloom.errors import Refused
from taxaloom.functions.columns import any_of, first_matching_label, is_true
from taxaloom.operators.allocation import NumberRange
from taxaloom.operators.joins import flag_present, lookup
from taxaloom.sources.scratch import materialise

VALID_SPECIES_NUMBERS = NumberRange(0, 10_000_000_000)


def validate_additions(
    adds: DataFrame,
    checklist: DataFrame,
    id_scope: Sequence[str],
    extra_error_conditions: Mapping[str, Column],
) -> DataFrame:
    """Validate parsed add requests in `request_id` order, adding the `verdict` and `batch_ok` columns.

    Checks against the checklist run after `field_error_conditions` and before `extra_error_conditions`. The target
    position must exist in the checklist or be created by an earlier request in the batch. The id must not appear in
    the checklist or in an earlier request with the same values in the `id_scope` columns.
    """
    adds = adds.withColumn("turn", col("request_id"))
    seq_no = col("turn")
    insert_position = (col("taxon_sort_target") + 1).alias("slot")
    first_by_position = adds.groupBy("batch_id", insert_position).agg(
        F.min(seq_no).alias("opened")
    )
    first_by_id = adds.groupBy(*id_scope, "taxon_id").agg(
        F.min(seq_no).alias("claimed")
    )
    enriched = flag_present(
        adds,
        checklist,
        {"taxon_sort": "taxon_sort_target"},
        "target_listed",
        spread_by=seq_no,
    )
    enriched = lookup(
        enriched,
        first_by_position,
        {"batch_id": "batch_id", "slot": "taxon_sort_target"},
        spread_by=seq_no,
    )
    enriched = flag_present(
        enriched, checklist, "taxon_id", "id_listed", unique=True, spread_by=seq_no
    )
    enriched = lookup(enriched, first_by_id, [*id_scope, "taxon_id"], spread_by=seq_no)
    conditions = {
        **field_error_conditions(),
        "unknown_target": ~(col("target_listed") | is_true(col("opened") < seq_no)),
        "id_exists": col("id_listed") | (col("claimed") < seq_no),
        **extra_error_conditions,
    }
    return with_verdicts(
        materialise(
            enriched.select(
                *adds.columns, first_matching_label(conditions).alias("error")
            )
        ),
        "batch_id",
    )


def field_error_conditions() -> dict[str, Column]:
    """Return the field-level error conditions for an add request, which don't depend on the checklist's contents."""
    is_ultrataxon = col("is_ultrataxon")
    return {
        "bad_integer": isnotnull("bad_fields"),
        "missing_required": isnull("taxon_sort_target") | is_ultrataxon.isNull(),
        "bad_flag": ~is_ultrataxon.isin(0, 1),
        "id_required": (is_ultrataxon == 0) & isnull("taxon_id"),
    }


def number_error_conditions() -> dict[str, Column]:
    """Return the error condition for a species number outside the valid range."""
    return {"bad_sp_id": ~VALID_SPECIES_NUMBERS.contains(col("sp_id"))}


def storage_error_conditions(adds: DataFrame, schema: StructType) -> dict[str, Column]:
    """Return `number_error_conditions` plus an overflow check for the checklist's 32-bit integer columns."""
    int_columns = (
        field.name
        for field in schema
        if isinstance(field.dataType, IntegerType) and field.name in adds.columns
    )
    overflows = (
        isnotnull(name) & col(name).try_cast("int").isNull() for name in int_columns
    )
    return number_error_conditions() | {"too_large": any_of(overflows)}


def with_verdicts(requests: DataFrame, group_column: str) -> DataFrame:
    """Convert each request's `error` to a `verdict`, and set `batch_ok` if its `group_column` group has no errors."""
    first_failures = (
        requests.dropna(subset="error")
        .groupBy(group_column)
        .agg(F.min("turn").alias("failed_at"))
    )
    skipped = when(col("turn") > col("failed_at"), "not_examined")
    result_columns = {
        "verdict": coalesce(skipped, "error", lit("ok")),
        "batch_ok": isnull("failed_at"),
    }
    return (
        lookup(requests, first_failures, group_column)
        .withColumns(result_columns)
        .drop("error", "failed_at")
    )


def raise_on_failures(outcomes: DataFrame) -> None:
    """Raise `Refused` for the first failed request, if any."""
    if (
        failure := outcomes.filter(~col("verdict").isin("ok", "not_examined"))
        .orderBy("request_id")
        .first()
    ):
        raise Refused(
            f"the list was not changed, as request {failure.request_id} failed: {failure.verdict}"
        )


def build_batch_report(outcomes: DataFrame) -> DataFrame:
    """Summarise each batch with its request count, number of rows checked, and any failed request and its reason."""
    verdict = col("verdict")
    is_failed = ~verdict.isin("ok", "not_examined")
    return outcomes.groupBy("batch_id").agg(
        count("*").alias("requests"),
        count_if(verdict != "not_examined").alias("rows_examined"),
        F.max(when(is_failed, col("request_id"))).alias("failed_request_id"),
        F.max(when(is_failed, verdict)).alias("reason"),
    )
