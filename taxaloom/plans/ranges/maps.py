"""Jobs for the range map, which links range units to taxa. A unit id containing a dot denotes a hybrid zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    size,
    when,
    zeroifnull,
)

from taxaloom.functions.taxa import is_species, is_ultrataxon, parse_unit_taxon_ids
from taxaloom.operators.components import aggregate_by_component
from taxaloom.operators.joins import flag_present
from taxaloom.sources.workspace import Workspace


def range_inventory(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Report which taxa and species have a mapped range.

    Units that have rows with a null `taxon_id` are written to the `unassigned_range_units` table.
    """
    workspace = Workspace(spark, source, store)
    range_map = workspace.table("range_map")
    unassigned = (
        range_map.filter(isnull("taxon_id"))
        .groupBy("taxon_id_r")
        .agg(count("*").alias("map_rows"))
    )
    with workspace.change() as change:
        change.replace("unassigned_range_units", unassigned)

    unit_counts = range_map.groupBy("taxon_id").agg(
        count_distinct("taxon_id_r").alias("units")
    )
    taxa = flag_present(
        workspace.table("checklist").join(unit_counts, "taxon_id", "left"),
        range_map,
        "sp_id",
        "in_map",
    )
    return taxa.select(
        "taxon_id",
        isnotnull("units").alias("taxon_mapped"),
        zeroifnull("units").alias("range_units"),
        when(is_species(), col("in_map")).alias("species_mapped"),
        (is_ultrataxon() & isnull("units")).alias("unmapped_ultrataxon"),
    )


def range_changes_required(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return taxa that require a range map change and have at least one non-hybrid range unit."""
    workspace = Workspace(spark, source, store)
    non_hybrid_ids = (
        workspace.table("range_map")
        .filter(~col("taxon_id_r").contains("."))
        .select("taxon_id")
        .distinct()
    )
    changes = (
        workspace.table("checklist")
        .select("taxon_id", "taxon_name")
        .join(_get_required_changes(workspace), "taxon_id")
    )
    return changes.join(non_hybrid_ids, "taxon_id")


def range_unit_expand(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Explode each range unit id into its member taxa, and flag their presence in the range map and checklist."""
    workspace = Workspace(spark, source, store)
    range_map = workspace.table("range_map")
    units = (
        range_map.select("taxon_id_r")
        .dropna()
        .distinct()
        .withColumn("ids", parse_unit_taxon_ids("taxon_id_r"))
    )
    with_counts = units.withColumn("members", size("ids").cast("bigint"))
    members = with_counts.select(
        "taxon_id_r", explode("ids").alias("member_id"), "members"
    )
    members = flag_present(
        members,
        range_map,
        {"taxon_id_r": "taxon_id_r", "taxon_id": "member_id"},
        "in_map",
    )
    return flag_present(
        members,
        workspace.table("checklist"),
        {"taxon_id": "member_id"},
        "in_list",
        unique=True,
    )


def hybrid_zone_groups(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find connected components of taxa linked by shared range units, since their maps must be updated together.

    Returns each mapped id with its component's minimum id, its size and whether any member requires a change.
    """
    workspace = Workspace(spark, source, store)
    mapped = workspace.table("range_map").filter(isnotnull("taxon_id"))
    taxa = (
        mapped.select("taxon_id")
        .distinct()
        .join(_get_required_changes(workspace), "taxon_id", "left")
    )
    return aggregate_by_component(
        taxa,
        mapped.select("taxon_id", "taxon_id_r"),
        "taxon_id",
        group_id=F.min("taxon_id"),
        group_size=count("*"),
        revision_due=count("change_required") > 0,
    )


def _get_required_changes(workspace: Workspace) -> DataFrame:
    changes = workspace.table("covariates").filter(isnotnull("change_required"))
    return changes.select(col("taxon_id_cov").alias("taxon_id"), "change_required")
