"""Compare the checklist with the portal's species and subspecies tables, which lag behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from taxaloom.functions.columns import is_true
from taxaloom.functions.taxa import is_species
from taxaloom.operators.joins import skew_inner_join, skew_left_join
from taxaloom.sources.workspace import Workspace


def portal_name_deltas(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find the species whose common or scientific name differs between the checklist and the portal.

    Species are joined on `sp_id`. A null name on either side does not count as a difference.
    """
    workspace = Workspace(spark, source, store)
    checklist_names = (
        workspace.table("checklist")
        .filter(is_species())
        .select("sp_id", "taxon_name", "taxon_scientific_name")
    )
    portal = workspace.table("portal_taxa").filter(col("source_table") == "species")
    portal_names = portal.select("sp_id", "common_name", "scientific_name")
    diff_flags = {
        "name_differs": is_true(col("taxon_name") != col("common_name")),
        "scientific_differs": is_true(
            col("taxon_scientific_name") != col("scientific_name")
        ),
    }
    joined = skew_inner_join(
        checklist_names.distinct(), portal_names.distinct(), "sp_id"
    )
    return joined.withColumns(diff_flags).filter("name_differs or scientific_differs")


def portal_side_by_side(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Combine the portal's species and subspecies into the `portal_list` table and left join the checklist to it."""
    workspace = Workspace(spark, source, store)
    source_table = col("source_table")
    portal = workspace.table("portal_taxa").filter(
        source_table.isin("species", "subspecies")
    )
    # Only the portal's species table has an ultrataxon flag.
    portal = portal.withColumn(
        "is_ultrataxon", when(source_table == "species", col("is_ultrataxon"))
    )
    attribute_columns = ("sp_id", "common_name", "scientific_name", "is_ultrataxon")
    portal_list = portal.select("taxon_id", "portal_id", *attribute_columns)
    with workspace.change() as change:
        change.replace("portal_list", portal_list)
    taxa = workspace.table("checklist").select(
        "taxon_id", "sp_id", "taxon_name", "taxon_scientific_name"
    )
    return skew_left_join(
        taxa,
        portal_list.withColumnsRenamed(
            {name: f"portal_{name}" for name in attribute_columns}
        ),
        "taxon_id",
    )
