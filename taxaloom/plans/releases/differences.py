"""Compare the oldest release with the live checklist.

A taxon has three identifiers: its id, common name and scientific name. An old row is *unmatched* on an identifier
if its value is missing from the live checklist. The flag `X_diff_Y` is 1 on rows that join on Y to an old row
unmatched on X, so `id_diff_sci` marks a taxon that changed its id but kept its scientific name.

The flag joins use sort-merge hints. Spark underestimates the size of one column of a wide, compressed table, and
would otherwise broadcast all of a release's ids and names, holding them in memory for every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from taxaloom.functions.columns import any_of, first_matching_label, flag
from taxaloom.operators.comparison import join_versions, diff_rows
from taxaloom.operators.joins import flag_present, lookup, update_from
from taxaloom.operators.schema import union_with_source_label
from taxaloom.plans.releases.versions import Releases
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

IDENTIFIERS = {"id": "taxon_id", "name": "taxon_name", "sci": "taxon_scientific_name"}
FLAGS = (
    "id_diff_sci",
    "id_diff_name",
    "name_diff_id",
    "name_diff_sci",
    "sci_diff_id",
    "sci_diff_name",
)


def version_flags_live(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Flag the live taxa whose id or names changed since the oldest release, and overwrite the checklist.

    In addition to the six diff flags, `sci_changed` marks ids whose scientific name has changed.
    """
    workspace = Workspace(spark, source, store)
    releases = Releases.of(workspace)
    old_names = releases.oldest.select(
        "taxon_id", struct("taxon_scientific_name").alias("then")
    )
    sci_changed = flag(col("then") != struct("taxon_scientific_name"))
    flags = _compute_diff_flags(releases.live, _find_unmatched_old_rows(releases)).join(
        old_names.hint("merge"), "taxon_id", "left"
    )
    flags = flags.select("taxon_id", *FLAGS, sci_changed.alias("sci_changed"))
    with workspace.change() as change:
        change.replace("checklist", update_from(releases.live, flags, "taxon_id"))
    return workspace.table("checklist").select("taxon_id", *FLAGS, "sci_changed")


def version_flags_old(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    linked_only: bool = False,
) -> DataFrame:
    """Flag the oldest release's taxa whose id or names are no longer live, and write `oldest_release_flagged`.

    Dropped taxa are flagged too, unless `linked_only` is set, which requires the join key Y to still be live.
    """
    workspace = Workspace(spark, source, store)
    releases = Releases.of(workspace)
    flags = _compute_diff_flags(
        releases.oldest, _find_unmatched_old_rows(releases), linked_only
    ).select("taxon_id", *FLAGS)
    with workspace.change() as change:
        change.replace(
            "oldest_release_flagged",
            update_from(releases.oldest, flags.hint("merge"), "taxon_id"),
        )
    return workspace.table("oldest_release_flagged").select("taxon_id", *FLAGS)


def version_flag_totals(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Sum each diff flag for the live checklist and for the oldest release. A flag that is never set sums to null."""
    releases = Releases.of(Workspace(spark, source, store))
    unmatched = _find_unmatched_old_rows(releases)
    totals = [F.sum(name).alias(name) for name in FLAGS]
    sides = {"live": releases.live, "old": releases.oldest}
    return union_with_source_label(
        {
            side: _compute_diff_flags(df, unmatched).agg(*totals)
            for side, df in sides.items()
        },
        "side",
    )


def version_row_diff(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the symmetric difference of the live checklist and the oldest release on id, species id and names."""
    releases = Releases.of(Workspace(spark, source, store))
    compared_columns = ("sp_id", "taxon_name", "taxon_scientific_name")
    old, live = (
        df.select("taxon_id", "taxon_sort", "taxon_level", *compared_columns)
        for df in (releases.oldest, releases.live)
    )
    diff_df = diff_rows(old, live, "taxon_id", compared_columns, sides=("old", "live"))
    return diff_df.withColumnRenamed("key_on_other_side", "id_on_other_side")


def version_side_by_side(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return every id in the oldest release or the live checklist with its old and live names.

    The `outcome` is 'added', 'dropped', 'renamed' or 'kept'.
    """
    releases = Releases.of(Workspace(spark, source, store))
    old, live = (
        df.select(*IDENTIFIERS.values()) for df in (releases.oldest, releases.live)
    )
    outcomes = {
        "added": isnull("old"),
        "dropped": isnull("new"),
        "renamed": col("old") != col("new"),
    }
    return join_versions(old, live, "taxon_id").select(
        "taxon_id",
        first_matching_label(outcomes, otherwise="kept").alias("outcome"),
        col("old.taxon_name").alias("old_name"),
        col("new.taxon_name").alias("live_name"),
        col("old.taxon_scientific_name").alias("old_scientific_name"),
        col("new.taxon_scientific_name").alias("live_scientific_name"),
    )


def _find_unmatched_old_rows(releases: Releases) -> DataFrame:
    """Return the old rows unmatched on at least one identifier, with an `<identifier>_kept` flag per identifier."""
    old = releases.oldest.select(*IDENTIFIERS.values())
    for identifier, column in IDENTIFIERS.items():
        old = flag_present(
            old,
            releases.live.hint("merge"),
            column,
            f"{identifier}_kept",
            unique=column == "taxon_id",
        )
    return materialise(
        old.filter(any_of(~col(f"{identifier}_kept") for identifier in IDENTIFIERS))
    )


def _compute_diff_flags(
    df: DataFrame, unmatched: DataFrame, linked_only: bool = False
) -> DataFrame:
    """Return the identifier columns of `df` with the six diff flags."""
    df = df.select(*IDENTIFIERS.values())
    for join_key, column in IDENTIFIERS.items():
        other_identifiers = (
            identifier for identifier in IDENTIFIERS if identifier != join_key
        )
        flags = (
            F.max(flag(~col(f"{identifier}_kept"))).alias(
                f"{identifier}_diff_{join_key}"
            )
            for identifier in other_identifiers
        )
        candidates = unmatched.filter(f"{join_key}_kept") if linked_only else unmatched
        df = lookup(df, candidates.groupBy(column).agg(*flags).hint("merge"), column)
    return df
