"""Jobs for the covariates table, which holds supplementary attributes with at most one row per taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull

from taxaloom.functions.columns import is_true
from taxaloom.functions.taxa import is_species
from taxaloom.sources.workspace import Workspace


def covariates_wide_table(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Left join the checklist to its covariates and write the result to the `checklist_wide` table.

    Also registers the temp views `covariates_all` (every covariate row with its checklist columns) and
    `covariates_species` (the same, filtered to species). Returns one row per id found in either table,
    with flags showing which tables contain it.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    covariates = workspace.table("covariates")
    join_condition = col("taxon_id") == col("taxon_id_cov")
    with workspace.change() as change:
        change.replace(
            "checklist_wide", checklist.join(covariates, join_condition, "left")
        )
    enriched_covariates = checklist.join(covariates, join_condition, "right")
    enriched_covariates.createOrReplaceTempView("covariates_all")
    enriched_covariates.filter(is_species()).createOrReplaceTempView(
        "covariates_species"
    )
    return checklist.join(covariates, join_condition, "full").select(
        coalesce("taxon_id", "taxon_id_cov").alias("taxon_id"),
        isnotnull("taxon_id").alias("in_list"),
        isnotnull("taxon_id_cov").alias("in_covariates"),
        "taxon_sort",
        "taxon_level",
        "taxon_name",
        "taxonomic_notes",
        "habitat_group",
        "national_priority",
        "change_required",
        "range_confidence",
        "migrant",
    )


def coastal_range_merge(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Set `coastal_range` to the greater of the two coastal codes, and reset `is_coastal` to `coastal_own`.

    Overwrites the covariates and checklist tables. Taxa that the expert classifies as obligate but that are missing
    from the checklist are written to the `unlisted_expert_picks` table. Returns each taxon's old and new code.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    code_columns = ("coastal_own", "coastal_expert")
    covariates = workspace.table("covariates").withColumn(
        "coastal_range", greatest(*code_columns)
    )
    coastal = covariates.select(
        col("taxon_id_cov").alias("taxon_id"), *code_columns, "coastal_range"
    )
    merged = checklist.join(coastal, "taxon_id", "left")
    is_obligate = is_true(col("coastal_expert") == 1)
    with workspace.change() as change:
        change.replace("covariates", covariates)
        change.replace(
            "checklist",
            merged.withColumn("is_coastal", col("coastal_own")).select(
                *checklist.columns
            ),
        )
        change.replace(
            "unlisted_expert_picks",
            coastal.filter(is_obligate).join(checklist, "taxon_id", "left_anti"),
        )
    return merged.select(
        "taxon_id",
        col("is_coastal").alias("old_is_coastal"),
        col("coastal_own").alias("is_coastal"),
        "coastal_range",
        (is_obligate & isnull("is_coastal")).alias("expert_only"),
    )
