"""Compare change assessments across the checklist, the global list and the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from taxaloom.functions.taxa import is_species
from taxaloom.operators.joins import skew_left_join
from taxaloom.operators.profiling import rows_per_condition
from taxaloom.sources.workspace import Workspace


def source_integration(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Left join the checklist to the global list and portal assessments on `taxon_id`.

    The result is saved as a table and registered as a temp view, both named `source_integration`.
    """
    workspace = Workspace(spark, source, store)
    taxa = workspace.table("checklist").select(
        "taxon_id",
        "taxon_sort",
        "taxon_level",
        "taxon_name",
        "population",
        "change_class",
    )
    portal = workspace.table("portal_taxa").select(
        "taxon_id", "portal_id", "change_needed", "change_type", "implemented"
    )
    with_global = skew_left_join(taxa, _load_global_assessments(workspace), "taxon_id")
    with workspace.change() as change:
        change.replace(
            "source_integration", skew_left_join(with_global, portal, "taxon_id")
        )
    integrated = workspace.table("source_integration")
    integrated.createOrReplaceTempView("source_integration")
    return integrated


def changed_taxa_review(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build two review worklists from taxa whose population is neither null nor 'Vagrant'.

    `any_source` contains species flagged as changed in the checklist or the global list. `reviewer_only`
    contains taxa with a global list row where `reviewer_change` is set but `differs` is null.
    """
    workspace = Workspace(spark, source, store)
    non_vagrant = workspace.table("checklist").filter(col("population") != "Vagrant")
    taxa = non_vagrant.select("taxon_id", "taxon_level", "taxon_name", "change_class")
    conditions = {
        "any_source": is_species()
        & coalesce("change_class", "reviewer_change", "differs").isNotNull(),
        "reviewer_only": isnotnull("reviewer_change") & isnull("differs"),
    }
    worklists = rows_per_condition(
        skew_left_join(taxa, _load_global_assessments(workspace), "taxon_id"),
        conditions,
        "worklist",
    )
    return worklists.select(
        "worklist",
        "taxon_id",
        "line_no",
        "taxon_name",
        "change_class",
        "differs",
        "reviewer_change",
    )


def _load_global_assessments(workspace: Workspace) -> DataFrame:
    name_column = col("scientific_name").alias("global_scientific_name")
    return workspace.table("global_list").select(
        "taxon_id", "line_no", name_column, "differs", "reviewer_change"
    )
