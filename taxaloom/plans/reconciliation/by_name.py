"""Reconcile the checklist with the global list and other sources by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from taxaloom.functions.columns import is_true, code_to_label
from taxaloom.functions.taxa import CHANGE_LABELS, LIST_ORDER
from taxaloom.functions.text import trim_to_null
from taxaloom.operators.joins import (
    anti_join,
    decode,
    flag_present,
    skew_left_join,
    update_from,
)
from taxaloom.operators.matching import MatchPass, cascade_match
from taxaloom.operators.sketches import estimate_overlaps
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

SCIENTIFIC_NAME_COLUMNS = {
    "atlas_records": "species_name",
    "checklist": "taxon_scientific_name",
    "checklist_archive": "taxon_scientific_name",
    "global_list": "scientific_name",
    "portal_taxa": "scientific_name",
}


def non_breeding_flag(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Update the checklist with a `non_breeding` flag derived from the global list.

    Matches on common name take precedence, regardless of their value. Scientific name is used as a fallback
    only when the common name has no match. The flag is true or null.
    """
    workspace = Workspace(spark, source, store)
    global_df = workspace.table("global_list").withColumn(
        "flagged", when(col("non_breeding_only") == "1", True)
    )
    passes = [
        MatchPass("taxon_name", "taxon_name", "english_name"),
        MatchPass("taxon_scientific_name", "taxon_scientific_name", "scientific_name"),
    ]
    matched = cascade_match(
        workspace.table("checklist"), global_df, passes, ["flagged"], prefer=["flagged"]
    )
    flags = materialise(
        matched.select(
            "taxon_id", col("match.flagged").alias("non_breeding"), "match.matched_on"
        )
    )
    with workspace.change() as change:
        change.replace(
            "checklist",
            update_from(
                workspace.table("checklist"), flags.drop("matched_on"), "taxon_id"
            ),
        )
    return flags


def global_status_match(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Compare each taxon's current status against every global list row with the same scientific name.

    A mismatch requires both statuses to be non-null. Writes `status_comparison.csv` in checklist order.
    """
    workspace = Workspace(spark, source, store)
    taxa = decode(
        workspace.table("checklist"),
        workspace.lookup("rli"),
        "rli_2020",
        description="status_2020",
    )
    global_df = workspace.table("global_list").select(
        trim("scientific_name").alias("name"),
        "line_no",
        col("national_status").alias("global_status"),
    )
    comparison = skew_left_join(
        taxa, global_df, {"name": trim("taxon_scientific_name")}
    ).withColumns(
        {
            "change_status": code_to_label("global_change", CHANGE_LABELS),
            "status_match": ~is_true(col("status_2020") != col("global_status")),
        }
    )
    result_columns = (
        "line_no",
        "change_status",
        "status_2020",
        "global_status",
        "status_match",
    )
    export_columns = (
        "taxon_id",
        "taxon_name",
        "taxon_scientific_name",
        *result_columns,
    )
    with workspace.change(out) as change:
        change.export(
            "status_comparison", comparison, [*LIST_ORDER, "line_no"], export_columns
        )
    return comparison.select("taxon_id", *result_columns)


def unmatched_in_global_list(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return taxa with no global list match on scientific name, flagging those also unmatched on common name."""
    workspace = Workspace(spark, source, store)
    global_names = workspace.table("global_list").select(
        trim("scientific_name").alias("scientific"),
        trim("english_name").alias("common"),
    )
    taxa = workspace.table("checklist").select(
        "taxon_id", "taxon_sort", "taxon_name", "taxon_scientific_name"
    )
    unmatched = anti_join(
        taxa, global_names, {"scientific": trim("taxon_scientific_name")}
    )
    flagged = flag_present(
        unmatched, global_names, {"common": trim("taxon_name")}, "found"
    )
    return flagged.withColumn("unmatched_on_both", ~col("found")).drop("found")


def recognised_reference_lookup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Left join the checklist to the recognised global list rows on scientific name.

    The global list, excluding rows marked 'NR', is saved as the `global_list_recognised` table.
    """
    workspace = Workspace(spark, source, store)
    recognised = workspace.table("global_list").filter(
        ~is_true(col("recognised") == "NR")
    )
    with workspace.change() as change:
        change.replace("global_list_recognised", recognised)
    taxa = workspace.table("checklist").select(
        "taxon_id", "taxon_sort", "taxon_scientific_name"
    )
    global_df = recognised.select(
        "scientific_name", "line_no", "sequence_no", "english_name", "world_status"
    )
    return skew_left_join(taxa, global_df, {"scientific_name": "taxon_scientific_name"})


def approx_list_overlap(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate the Jaccard similarity of scientific names for each pair of sources, ahead of reconciliation."""
    workspace = Workspace(spark, source, store)
    names_by_source = {
        table: workspace.table(table).select(trim_to_null(column).alias("name"))
        for table, column in SCIENTIFIC_NAME_COLUMNS.items()
    }
    return estimate_overlaps(names_by_source).toDF(
        "source_a", "source_b", "names_a", "names_b", "jaccard"
    )
