"""Streaming jobs for the atlas feed.

Rows can be duplicated or out of order, and late data must always be counted, so state cannot be expired with a
watermark. It is kept by key in Spark's state store, where a micro-batch accesses only its own keys. The
session's tuned settings use the RocksDB state store, so state size is not limited by executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
)

from taxaloom import schemas
from taxaloom.functions.numbers import percent
from taxaloom.operators.grouping import first_per_key
from taxaloom.plans.atlas.names import (
    NAME_COLUMNS,
    UNMATCHED,
    match_records,
    unmatched_names,
)
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Change, Workspace
from taxaloom.streaming.feed import StreamingJob

# Deduplication key: rows that share these columns are duplicates of the same record version.
VERSION_KEY = ["record_id", "loaded_at"]
RECORD_VALUE_COLUMNS = ("observed_at", "provider", "species_name", "vernacular_name")

# A record is late if it is loaded more than this long after it was observed.
LATENESS_THRESHOLD = "INTERVAL 720 HOURS"


def stream_atlas_match(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match incoming atlas records to the checklist and maintain daily counts per matching pass.

    Records are deduplicated, so each version is counted once. Matched rows are appended to the
    `atlas_feed_matches` table. Returns the `atlas_daily_matches` table.
    """
    workspace = Workspace(spark, source, store)

    def write_matches(change: Change, batch_df: DataFrame) -> None:
        change.append(
            "atlas_feed_matches",
            match_records(materialise(batch_df), workspace.table("checklist")),
        )
        matched = change.written("atlas_feed_matches").fillna({"matched_on": UNMATCHED})
        counts = matched.select(
            to_date("loaded_at").alias("load_date"),
            "matched_on",
            lit(1).alias("records"),
        )
        if workspace.has("atlas_daily_matches"):
            counts = counts.unionByName(workspace.table("atlas_daily_matches"))
        totals = counts.groupBy("load_date", "matched_on").agg(
            F.sum("records").alias("records")
        )
        change.replace("atlas_daily_matches", totals)

    job = StreamingJob(workspace, "atlas_match", files_per_batch, poll_seconds)
    job.run(_read_records(job).dropDuplicates(VERSION_KEY), write_matches)
    return workspace.table("atlas_daily_matches")


def stream_record_upsert(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each record's latest version, first load time and version count into `atlas_current`.

    An older version that arrives late is counted but never replaces a newer one.
    """
    workspace = Workspace(spark, source, store)
    job = StreamingJob(workspace, "record_upsert", files_per_batch, poll_seconds)
    latest_records = (
        _read_records(job)
        .select(*VERSION_KEY, *RECORD_VALUE_COLUMNS)
        .dropDuplicates(VERSION_KEY)
        .groupBy("record_id")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.min("loaded_at").alias("first_loaded_at"),
            count("*").alias("versions"),
            max_by(struct(*RECORD_VALUE_COLUMNS), "loaded_at").alias("latest"),
        )
        .select("*", "latest.*")
        .drop("latest")
    )
    job.run(
        latest_records,
        lambda change, batch_df: change.upsert(
            "atlas_current", batch_df, ["record_id"]
        ),
        "update",
    )
    return workspace.table("atlas_current")


def stream_new_unmatched_names(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming names that have no checklist match into `unmatched_name_register`.

    The table has one row per name, with its first and last load times and the ID of the first record to use it.
    """
    workspace = Workspace(spark, source, store)
    target_table = "unmatched_name_register"

    def upsert_unmatched_names(change: Change, batch_df: DataFrame) -> None:
        names = unmatched_names(
            _merge_sightings(batch_df, *NAME_COLUMNS), workspace.table("checklist")
        ).drop(*NAME_COLUMNS)
        names = _union_with_stored(workspace, names, target_table, "clean_name")
        change.upsert(
            target_table, _merge_sightings(names, "clean_name"), ["clean_name"]
        )

    job = StreamingJob(workspace, "unmatched_names", files_per_batch, poll_seconds)
    sightings = _read_records(job).select(
        *NAME_COLUMNS, "loaded_at", "loaded_at", "record_id"
    )
    job.run(
        sightings.toDF(
            *NAME_COLUMNS, "first_loaded_at", "last_loaded_at", "first_record_id"
        ),
        upsert_unmatched_names,
    )
    return workspace.table(target_table)


def stream_provider_quality(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert completeness and timeliness metrics per provider and observation month into `provider_quality`.

    All delivered rows are counted, including duplicates and revisions.
    """
    workspace = Workspace(spark, source, store)
    job = StreamingJob(workspace, "provider_quality", files_per_batch, poll_seconds)
    loaded_at = col("loaded_at")
    observed_at = col("observed_at")
    metrics = (
        _read_records(job)
        .groupBy(
            "provider", trunc(to_date(observed_at), "month").alias("observed_month")
        )
        .agg(
            count("*").alias("delivered"),
            count_if(isnull("species_name")).alias("no_species_name"),
            count_if(isnull("vernacular_name")).alias("no_vernacular_name"),
            count_if(loaded_at > observed_at + expr(LATENESS_THRESHOLD)).alias("late"),
            count_if(observed_at > loaded_at).alias("future_dated"),
            percent(count(coalesce(*NAME_COLUMNS)), count("*")).alias("pct_named"),
        )
    )
    keys = ["provider", "observed_month"]
    job.run(
        metrics,
        lambda change, batch_df: change.upsert("provider_quality", batch_df, keys),
        "update",
    )
    return workspace.table("provider_quality")


def _read_records(job: StreamingJob) -> DataFrame:
    return job.read("atlas_records", schemas.ATLAS_RECORDS)


def _union_with_stored(
    workspace: Workspace, df: DataFrame, table: str, key: str
) -> DataFrame:
    """Union `df` with the stored rows that share its keys, so they can be merged."""
    if not workspace.has(table):
        return df
    df = materialise(df)
    return df.unionByName(workspace.matching(table, df.select(key)))


def _merge_sightings(sightings: DataFrame, *keys: str) -> DataFrame:
    order_by = ["first_loaded_at", "first_record_id"]
    merged = first_per_key(
        sightings, keys, order_by, last_loaded_at=F.max("last_loaded_at")
    )
    return merged.select(*keys, "first_loaded_at", "last_loaded_at", "first_record_id")
