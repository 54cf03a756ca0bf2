"""Jobs that match atlas records to the checklist and summarise the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    to_date,
    trim,
    try_element_at,
    when,
)

from taxaloom.functions.taxa import is_subspecies
from taxaloom.operators.grouping import latest_per_key
from taxaloom.operators.joins import salted_lookup
from taxaloom.operators.schema import union_tables
from taxaloom.plans.atlas.names import (
    BY_BINOMIAL,
    BY_COMMON_NAME,
    BY_SCIENTIFIC_NAME,
    MATCH_COLUMNS,
    NAME_COLUMNS,
    UNMATCHED,
    match_names,
    match_records,
)
from taxaloom.plans.releases.versions import Releases
from taxaloom.sources.readers import read_atlas_download
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

PASS_COLUMNS = {
    "by_name": BY_COMMON_NAME,
    "by_scientific_name": BY_SCIENTIFIC_NAME,
    "by_partial": BY_BINOMIAL,
    "unmatched": None,
}


def atlas_name_match(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    harvest_file: str | None = None,
) -> DataFrame:
    """Match every atlas record to the checklist by common name, then scientific name, then binomial.

    Overwrites the `atlas_matches` table with all record columns plus the match columns. Returns each
    record's match and the pass that produced it.
    """
    workspace = Workspace(spark, source, store)
    records = (
        materialise(read_atlas_download(spark, harvest_file))
        if harvest_file
        else workspace.table("atlas_records")
    )
    with workspace.change() as change:
        change.replace(
            "atlas_matches", match_records(records, workspace.table("checklist"))
        )
    return workspace.table("atlas_matches").select(
        "record_id", "loaded_at", *MATCH_COLUMNS
    )


def match_rate_by_family(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the records matched by each pass, and the unmatched records, per order and family."""
    group_cols = ("taxonomic_order", "taxonomic_family")
    matched = _count_and_match_names(Workspace(spark, source, store), *group_cols)
    pass_counts = (
        F.sum(
            when(col("matched_on").eqNullSafe(match_pass), col("count")).otherwise(0)
        ).alias(name)
        for name, match_pass in PASS_COLUMNS.items()
    )
    return matched.groupBy(*group_cols).agg(*pass_counts, F.sum("count").alias("total"))


def match_pass_rollup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return record counts as numbered rows: one per pass with matches, then 'Unmatched', then 'Total'."""
    matched = _count_and_match_names(Workspace(spark, source, store)).select(
        "matched_on", "count"
    )
    # Add a zero-count row so that the rollup emits a total even when the atlas is empty.
    zero_row = spark.range(1, numPartitions=1).toDF("count")
    summary = (
        union_tables([matched, zero_row])
        .rollup("matched_on")
        .agg((grouping_id() == 1).alias("is_total"), F.sum("count").alias("records"))
        .filter("is_total or records > 0")
    )
    label = when(col("is_total"), "Total").otherwise(
        coalesce("matched_on", lit(UNMATCHED))
    )
    row_struct = struct(
        "is_total", isnull("matched_on"), label.alias("matched_on"), "records"
    )
    # There are at most five rows, so it is safe to collect them into one array.
    ordered = summary.agg(sort_array(collect_list(row_struct)).alias("lines")).select(
        posexplode("lines")
    )
    return ordered.select(
        "col.matched_on", "col.records", (col("pos") + 1).cast("bigint").alias("row_no")
    )


def species_record_rollup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate the latest version of each matched record by species, including subspecies records."""
    workspace = Workspace(spark, source, store)
    sightings = (
        _get_latest_records(workspace, *NAME_COLUMNS, "provider", "observed_at")
        .groupBy(*NAME_COLUMNS, "provider")
        .agg(
            count("*").alias("count"),
            F.min("observed_at").alias("first"),
            F.max("observed_at").alias("last"),
        )
    )
    matched = match_names(sightings, workspace.table("checklist")).dropna(
        subset="sp_id"
    )
    return matched.groupBy("sp_id").agg(
        F.sum("count").alias("records"),
        F.sum(when(is_subspecies(), col("count")).otherwise(0)).alias(
            "subspecies_records"
        ),
        count_distinct("taxon_id").alias("taxa"),
        count_distinct("provider").alias("providers"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def records_as_of_release(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Resolve each record's scientific name against the release as of its observation date, and the current release.

    `shifted` flags records where the two taxon IDs differ.
    """
    workspace = Workspace(spark, source, store)
    releases = Releases.of(workspace)
    # Build one row per name with a release-to-ID map, so that a single join serves both lookups.
    release = coalesce(col("archived_on").cast("string"), lit("live"))
    grouped = releases.rows.groupBy(
        col("taxon_scientific_name").alias("name"), release.alias("release")
    )
    ids = grouped.agg(F.min("taxon_id").alias("id")).filter(isnotnull("name"))
    ids_by_name = ids.groupBy("name").agg(
        map_from_entries(collect_list(struct("release", "id"))).alias("ids")
    )

    records = salted_lookup(
        _get_latest_records(workspace, "species_name", "observed_at"),
        ids_by_name,
        {"name": trim("species_name")},
        spread_by=["record_id"],
        census=workspace.table("atlas_records"),
    )
    as_of_id = try_element_at("ids", release)
    current_id = try_element_at("ids", lit("live"))
    return records.withColumn(
        "archived_on", releases.in_force_on(to_date("observed_at"))
    ).select(
        "record_id",
        "archived_on",
        as_of_id.alias("taxon_id_then"),
        current_id.alias("taxon_id_now"),
        (~as_of_id.eqNullSafe(current_id)).alias("shifted"),
    )


def _count_and_match_names(workspace: Workspace, *group_cols: str) -> DataFrame:
    counts = (
        workspace.table("atlas_records").groupBy(*group_cols, *NAME_COLUMNS).count()
    )
    return match_names(counts, workspace.table("checklist"))


def _get_latest_records(workspace: Workspace, *columns: str) -> DataFrame:
    versions = workspace.table("atlas_records").select(
        "record_id", "loaded_at", *columns
    )
    return latest_per_key(versions, ["record_id"], ["loaded_at"])
