"""Entity resolution for old and new ids that refer to the same taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from taxaloom.operators.components import aggregate_by_component
from taxaloom.operators.grouping import latest_per_key
from taxaloom.operators.joins import flag_present, lookup
from taxaloom.operators.matching import MatchPass, cascade_match
from taxaloom.operators.schema import union_with_source_label, union_tables
from taxaloom.plans.quality.integrity import DEPENDENT_TABLES
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

# The common and scientific name columns of each table that contains taxon names.
NAME_COLUMNS = {
    "checklist": ("taxon_name", "taxon_scientific_name"),
    "checklist_archive": ("taxon_name", "taxon_scientific_name"),
    "portal_taxa": ("common_name", "scientific_name"),
}

UNIQUE_ID_TABLES = ("covariates", "sensitive_details")


def dependent_rekey(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Propose a live id for each retired id that a dependent table still references.

    The id's latest archived row is matched to the live checklist by scientific name, then by common name.
    Unmatched ids are marked 'unresolved', or 'never_listed' if they appear in no release.
    """
    return _propose_id_mappings(Workspace(spark, source, store))


def dependent_rekey_apply(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Update the dependent tables with the live ids proposed by `dependent_rekey`, in a single commit.

    In tables with unique ids, a mapping is skipped if its new id already exists or several rows map to it.
    Returns the proposals that have a new id, and whether each was `applied`.
    """
    workspace = Workspace(spark, source, store)
    proposals = materialise(_propose_id_mappings(workspace).filter(isnotnull("new_id")))
    results = []
    with workspace.change() as change:
        for name, column in DEPENDENT_TABLES.items():
            df, mappings = workspace.table(name), proposals.filter(
                col("table_name") == name
            )
            if name in UNIQUE_ID_TABLES:
                mappings = _mark_conflict_free_mappings(mappings, df, column)
            else:
                mappings = mappings.withColumn("applied", lit(True))
            new_ids = mappings.filter("applied").select("old_id", "new_id")
            joined = lookup(
                df, new_ids, {"old_id": column}, spread_by=struct(*df.columns)
            )
            change.replace(
                name,
                joined.withColumn(column, coalesce("new_id", column)).drop("new_id"),
            )
            results.append(mappings)
    return union_tables(results)


def synonym_clusters(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Cluster the ids that have ever shared a common or a scientific name, in any release or the portal.

    Returns each id with its cluster's minimum id, size and number of live ids.
    """
    workspace = Workspace(spark, source, store)
    names_by_table = {
        table: workspace.table(table)
        .select("taxon_id", *map(trim, columns))
        .toDF("taxon_id", "common", "scientific")
        for table, columns in NAME_COLUMNS.items()
    }
    combined = union_with_source_label(names_by_table, "table_name")
    ids = combined.groupBy("taxon_id").agg(
        bool_or(col("table_name") == "checklist").alias("live")
    )
    names = combined.unpivot(
        "taxon_id", ["common", "scientific"], "kind", "name"
    ).filter(col("name") != "")
    return aggregate_by_component(
        ids,
        names.select("taxon_id", concat_ws(":", "kind", "name")),
        "taxon_id",
        cluster_id=F.min("taxon_id"),
        cluster_size=count("*"),
        live_ids=count_if("live"),
    )


def _propose_id_mappings(workspace: Workspace) -> DataFrame:
    checklist = workspace.table("checklist")
    referenced_ids = {
        name: workspace.table(name).select(column).toDF("taxon_id")
        for name, column in DEPENDENT_TABLES.items()
    }
    counts = (
        union_with_source_label(referenced_ids, "table_name")
        .dropna()
        .groupBy("table_name", "taxon_id")
        .count()
    )
    archived = workspace.table("checklist_archive").select(
        "taxon_id", "archived_on", *NAME_COLUMNS["checklist"]
    )
    latest_archived = latest_per_key(
        archived.join(checklist, "taxon_id", "left_anti"), ["taxon_id"], ["archived_on"]
    )
    orphaned_ids = counts.join(checklist, "taxon_id", "left_anti").join(
        latest_archived, "taxon_id", "left"
    )

    passes = [
        MatchPass("scientific_name", "taxon_scientific_name", "taxon_scientific_name"),
        MatchPass("common_name", "taxon_name", "taxon_name"),
    ]
    unmatched_reason = when(isnull("archived_on"), "never_listed").otherwise(
        "unresolved"
    )
    return cascade_match(
        orphaned_ids, checklist, passes, ["taxon_id"], prefer=["taxon_id"]
    ).select(
        "table_name",
        col("taxon_id").alias("old_id"),
        col("match.taxon_id").alias("new_id"),
        coalesce("match.matched_on", unmatched_reason).alias("via"),
        col("count").alias("affected_rows"),
    )


def _mark_conflict_free_mappings(
    mappings: DataFrame, df: DataFrame, id_column: str
) -> DataFrame:
    """Mark a mapping as `applied` if its new id is neither in `df` nor the target of another mapping."""
    id_counts = (
        mappings.select("new_id").union(df.select(id_column)).groupBy("new_id").count()
    )
    return flag_present(
        mappings, id_counts.filter("count = 1"), "new_id", "applied", unique=True
    )
