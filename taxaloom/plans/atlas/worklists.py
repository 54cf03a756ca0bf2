"""Jobs for triaging atlas names that do not match the checklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count_distinct, desc, trim

from taxaloom.operators.grouping import top_n_per_group
from taxaloom.operators.joins import anti_join, skew_inner_join
from taxaloom.operators.similarity import edit_distance_join
from taxaloom.operators.sketches import estimate_distinct_counts
from taxaloom.plans.atlas.names import find_unmatched_records
from taxaloom.sources.workspace import Workspace


def unmatched_name_worklist(
    spark: SparkSession, source: str, store: str | None = None, *, top: int = 20
) -> DataFrame:
    """Return the top unmatched names by record count in each taxonomic order, to prioritise them for review."""
    workspace = Workspace(spark, source, store)
    unmatched = find_unmatched_records(
        workspace.table("atlas_records"), workspace.table("checklist")
    )
    counts = unmatched.groupBy("taxonomic_order", "clean_name").agg(
        count_distinct("record_id").alias("records")
    )
    return top_n_per_group(
        counts,
        ["taxonomic_order"],
        [desc("records"), asc("clean_name")],
        top,
        "name_rank",
    )


def fuzzy_name_candidates(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """For each atlas name missing from the checklist, return all entries at an edit distance of one or two."""
    workspace = Workspace(spark, source, store)
    entries = workspace.table("checklist").select("taxon_id", "taxon_scientific_name")
    names = (
        workspace.table("atlas_records")
        .select(trim("species_name").alias("species_name"))
        .dropna()
    )
    unmatched = anti_join(
        names.distinct(), entries, {"taxon_scientific_name": "species_name"}
    )
    pairs = edit_distance_join(unmatched, entries.select("taxon_scientific_name"))
    candidates = skew_inner_join(pairs, entries, {"taxon_scientific_name": "known"})
    return candidates.select(
        col("probe").alias("species_name"),
        "taxon_id",
        col("known").alias("taxon_scientific_name"),
        "distance",
    )


def approx_name_counts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct name and record counts per provider and overall, to size the matching workload."""
    records = Workspace(spark, source, store).table("atlas_records")
    estimates = estimate_distinct_counts(
        records, "provider", names_estimate="species_name", records_estimate="record_id"
    )
    return estimates.withColumnRenamed("rows", "delivered")
