"""Compute the checklist's derived flag columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from taxaloom.functions.columns import flag
from taxaloom.functions.taxa import is_core, is_subspecies
from taxaloom.operators.joins import flag_present
from taxaloom.sources.workspace import Workspace

DERIVED_FLAGS = ("is_core", "ssp_required")


def derived_flags_refresh(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Recompute `is_core` and `ssp_required` and overwrite the checklist with the result."""
    workspace = Workspace(spark, source, store)
    with workspace.change() as change:
        change.replace("checklist", with_derived_flags(workspace.table("checklist")))
    return workspace.table("checklist").select("taxon_id", "sp_id", *DERIVED_FLAGS)


def with_derived_flags(checklist: DataFrame) -> DataFrame:
    """Set each derived flag to 1 or null.

    `is_core` marks taxa that are neither extinct nor failed introductions. `ssp_required` marks non-ultrataxon
    rows whose species has no subspecies row. A row with a null `sp_id` is treated as having no subspecies.
    """
    subspecies = checklist.filter(is_subspecies())
    joined = flag_present(
        checklist, subspecies, "sp_id", "_has_subspecies", spread_by="taxon_id"
    )
    lacks_subspecies = isnull("is_ultrataxon") & ~col("_has_subspecies")
    flagged = joined.withColumns(
        {"is_core": flag(is_core()), "ssp_required": flag(lacks_subspecies)}
    )
    return flagged.drop("_has_subspecies")


def refresh_flags_if_present(checklist: DataFrame) -> DataFrame:
    """Recompute the derived flags if both columns exist. Used by jobs that modify the flags' inputs."""
    return (
        with_derived_flags(checklist)
        if set(DERIVED_FLAGS) <= set(checklist.columns)
        else checklist
    )
