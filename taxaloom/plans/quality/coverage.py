"""Checklist completeness metrics and worklists of taxa with missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from taxaloom.functions.numbers import percent
from taxaloom.functions.taxa import LIST_ORDER, STATUS_COLUMNS, is_core, is_ultrataxon
from taxaloom.operators.ordering import number_rows_by_group
from taxaloom.operators.profiling import (
    count_conditions,
    count_filled,
    rows_per_condition,
)
from taxaloom.sources.workspace import Workspace

OPTIONAL_COLUMNS = (
    "sp_id",
    "taxon_level",
    "taxon_scientific_name",
    "family_name",
    "family_scientific_name",
    "t_order",
    "registry_id",
    "bird_group",
    "population",
    "is_coastal",
    *STATUS_COLUMNS.values(),
    "global_change",
    "global_change_note",
)

# Columns included in each worklist in addition to the taxon id.
WORKLIST_COLUMNS = ("taxon_name", "taxon_scientific_name", "population")


def column_completeness(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute the completeness of each optional column. Only nulls count as missing."""
    non_null_counts = count_filled(
        Workspace(spark, source, store).table("checklist"), OPTIONAL_COLUMNS
    )
    return non_null_counts.select(
        col("name").alias("column_name"),
        col("total").alias("total_rows"),
        (col("total") - col("matching")).alias("null_rows"),
        percent("matching", "total").alias("pct_complete"),
    )


def status_coverage(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the taxa with a registry id, with a red list status per period, and with no status in any period."""
    counts = count_conditions(
        Workspace(spark, source, store).table("checklist"), coverage_metrics()
    )
    return (
        counts.drop("place")
        .toDF("metric", "taxa", "total_taxa")
        .withColumn("pct", percent("taxa", "total_taxa"))
    )


def quality_gap_lists(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """List the taxa missing a registry id or a required status, numbered in checklist order within each gap type."""
    checklist = Workspace(spark, source, store).table("checklist")
    numbered = number_rows_by_group(
        rows_per_condition(checklist, gap_conditions(), "gap"),
        ["gap"],
        LIST_ORDER,
        "row_no",
    )
    return numbered.select("gap", "taxon_id", "row_no", *WORKLIST_COLUMNS)


def coverage_metrics() -> dict[str, Column]:
    """Return predicates for having a registry id, a status per period, or no status at all ('no_assessment')."""
    metrics = {
        name: isnotnull(name) for name in ("registry_id", *STATUS_COLUMNS.values())
    }
    return metrics | {"no_assessment": coalesce(*STATUS_COLUMNS.values()).isNull()}


def gap_conditions() -> dict[str, Column]:
    """Return predicates for a missing registry id, a missing required status, and an unassessed native ultrataxon."""
    is_unassessed = isnull("rli_2020")
    return {
        "no_registry_id": isnull("registry_id"),
        "status_required": is_unassessed & (col("rli_required") == 1),
        "status_core": is_unassessed
        & is_ultrataxon()
        & is_core()
        & (col("population") != "Introduced"),
    }
