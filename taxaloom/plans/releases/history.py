"""Snapshots, change feed, history and lineage of taxa across all releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from taxaloom import schemas
from taxaloom.functions.columns import all_matching_labels, first_matching_label
from taxaloom.operators.comparison import derive_change_events, build_scd2_history
from taxaloom.operators.joins import lookup
from taxaloom.operators.matching import MatchPass, cascade_match
from taxaloom.operators.schema import align_to_schema
from taxaloom.plans.releases.versions import RELEASE_DATE, Releases, parse_release_date
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

# Columns used for change detection. A change in sort order alone is ignored.
TRACKED_COLUMNS = (
    "sp_id",
    "taxon_level",
    "taxon_name",
    "taxon_scientific_name",
    "population",
    "rli_2020",
)

# Join keys that match a row to its successor in the next release, in priority order.
SUCCESSOR_JOIN_KEYS = ("taxon_id", "taxon_scientific_name", "taxon_name")


def release_snapshot(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    date_suffix: str = RELEASE_DATE,
) -> DataFrame:
    """Append a snapshot of the live checklist to `checklist_archive`, dated with the day it is replaced.

    Run this before replacing the checklist, so that the history jobs include the outgoing release. A date that
    is already archived is left unchanged. Returns the number of taxa in each snapshot.
    """
    workspace = Workspace(spark, source, store)
    add_snapshot(workspace, workspace.table("checklist"), date_suffix)
    return (
        workspace.table("checklist_archive")
        .groupBy("archived_on")
        .agg(count("*").alias("taxa"))
    )


def add_snapshot(workspace: Workspace, snapshot: DataFrame, date_suffix: str) -> None:
    """Append a snapshot to `checklist_archive`, creating the table if needed. Skip dates already archived."""
    table_name = "checklist_archive"
    archive_date = lit(parse_release_date(date_suffix))
    schema = schemas.CHECKLIST_ARCHIVE
    if workspace.has(table_name):
        if (
            not workspace.table(table_name)
            .filter(col("archived_on") == archive_date)
            .isEmpty()
        ):
            return
        schema = workspace.table(table_name).schema
    with workspace.change() as change:
        change.append(
            table_name,
            align_to_schema(snapshot.withColumn("archived_on", archive_date), schema),
        )


def release_change_feed(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes between consecutive releases to the `release_changes` table.

    The table is fully rebuilt from the releases on every run, so reruns never create duplicates.
    """
    workspace = Workspace(spark, source, store)
    releases = Releases.of(workspace)
    events = derive_change_events(
        releases.rows, "taxon_id", "version_no", TRACKED_COLUMNS, releases.live_version
    )
    operation = first_matching_label(
        {"insert": isnull("old"), "delete": isnull("new")}, otherwise="update"
    )
    diff_flags = {
        name: ~equal_null(f"old.{name}", f"new.{name}")
        for name in sorted(TRACKED_COLUMNS)
    }
    feed = events.select(
        "version_no",
        "taxon_id",
        operation.alias("operation"),
        when(
            operation == "update", array_join(all_matching_labels(diff_flags), ",")
        ).alias("changed_columns"),
        col("old.taxon_name").alias("old_name"),
        col("new.taxon_name").alias("new_name"),
    )
    with workspace.change() as change:
        change.replace("release_changes", feed)
    return workspace.table("release_changes")


def taxon_history(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 table `taxon_history`, with one row per taxon and run of unchanged versions."""
    workspace = Workspace(spark, source, store)
    releases = Releases.of(workspace)
    scd2_df = build_scd2_history(
        releases.rows, "taxon_id", "version_no", TRACKED_COLUMNS
    )
    is_current = (col("last_version") == releases.live_version).alias("is_current")
    history = scd2_df.select(
        "taxon_id", "first_version", "last_version", is_current, *TRACKED_COLUMNS
    )
    with workspace.change() as change:
        change.replace("taxon_history", history)
    return workspace.table("taxon_history")


def taxon_lineage(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Trace every archived row across releases to the live checklist, following id and name changes.

    Returns the live id, if any, the last version reached and the number of id changes.
    Paths are only built where an id is missing from the next release. Each self-join doubles the path length
    (pointer jumping), so the number of joins is logarithmic in the number of releases.
    """
    releases = Releases.of(Workspace(spark, source, store))
    releases_df = materialise(
        _with_run_end(
            releases.rows.select("version_no", "archived_on", *SUCCESSOR_JOIN_KEYS)
        )
    )
    paths = _build_initial_paths(releases_df, releases.live_version)
    for _ in range(max(len(releases.days) - 1, 0).bit_length()):
        paths = materialise(paths)
        paths = _extend_paths(paths, paths)

    archived = releases_df.filter(isnotnull("archived_on"))
    lineage = _extend_paths(
        archived.withColumns({"last_id": col("taxon_id"), "id_changes": lit(0)}), paths
    )
    live_id = when(col("last_version") == releases.live_version, col("last_id"))
    return lineage.select(
        "taxon_id",
        "archived_on",
        live_id.alias("live_taxon_id"),
        "last_version",
        "id_changes",
    )


def _with_run_end(df: DataFrame) -> DataFrame:
    """Add `last_version`, the end of the run of consecutive versions containing the row's id (gaps and islands)."""
    run_id = col("version_no") - row_number().over(
        Window.partitionBy("taxon_id").orderBy("version_no")
    )
    run_end = F.max("version_no").over(Window.partitionBy("taxon_id", "run"))
    return df.withColumn("run", run_id).withColumn("last_version", run_end).drop("run")


def _build_initial_paths(df: DataFrame, live_version: int) -> DataFrame:
    """Match retired ids to the next release by name, and return a path to the end of each successor id's run."""
    version = col("version_no")
    retired = df.filter((version == col("last_version")) & (version < live_version))
    successors = df.filter(version > 1).withColumn("version_no", version - 1)
    name_passes = [
        MatchPass(column, column, column) for column in SUCCESSOR_JOIN_KEYS[1:]
    ]
    successor_columns = ["taxon_id", "last_version"]
    matched = cascade_match(
        retired,
        successors,
        name_passes,
        successor_columns,
        prefer=["taxon_id"],
        within=["version_no"],
    )
    return matched.filter(isnotnull("match")).select(
        "version_no",
        "taxon_id",
        col("match.taxon_id").alias("last_id"),
        "match.last_version",
        lit(1).alias("id_changes"),
    )


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the one in `next_paths` that starts at its endpoint, if any."""
    path_lookup = next_paths.select(
        "version_no",
        "taxon_id",
        struct("last_id", "last_version", "id_changes").alias("next"),
    )
    joined = lookup(
        paths, path_lookup, {"version_no": "last_version", "taxon_id": "last_id"}
    )
    updates = {
        "last_id": coalesce("next.last_id", "last_id"),
        "last_version": coalesce("next.last_version", "last_version"),
        "id_changes": col("id_changes") + zeroifnull("next.id_changes"),
    }
    return joined.withColumns(updates).drop("next")
