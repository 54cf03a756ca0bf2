"""Streaming jobs that apply curator reviews and edits to the stored checklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by, struct

from taxaloom import schemas
from taxaloom.operators.joins import update_from
from taxaloom.plans.classification.reviews import (
    CLASSIFICATION_COLUMNS,
    validate_reviews,
    get_latest_reviews,
    get_quarantined_reviews,
    extract_reviewed_id,
)
from taxaloom.plans.editing.flags import DERIVED_FLAGS
from taxaloom.plans.editing.mixed import apply_edits
from taxaloom.plans.editing.requests import get_pending_requests
from taxaloom.sources.scratch import materialise, scratch_scope
from taxaloom.sources.workspace import Change, Workspace
from taxaloom.streaming.feed import StreamingJob


def stream_classification_upsert(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each taxon's latest review into the checklist, regardless of arrival order.

    Only taxa with a newer review are written. The `review_winners` table stores the latest review per taxon,
    and `review_feed_quarantine` stores malformed lines and reviews of unknown IDs.
    """
    workspace = Workspace(spark, source, store)

    def apply_reviews(change: Change, batch_df: DataFrame) -> None:
        reviewed_taxa = materialise(
            workspace.matching(
                "checklist", batch_df.select(extract_reviewed_id().alias("taxon_id"))
            )
        )
        reviews = materialise(validate_reviews(batch_df, reviewed_taxa))
        latest_reviews = get_latest_reviews(reviews)
        if workspace.has("review_winners"):
            latest_reviews = _filter_newer_reviews(
                latest_reviews,
                workspace.matching("review_winners", reviewed_taxa.select("taxon_id")),
            )
        change.upsert("review_winners", latest_reviews, ["taxon_id"])
        change.upsert(
            "review_feed_quarantine", get_quarantined_reviews(reviews), ["review_id"]
        )
        updates = change.written("review_winners").select(
            "taxon_id", *CLASSIFICATION_COLUMNS
        )
        taxa_to_update = reviewed_taxa.join(updates, "taxon_id", "left_semi").select(
            *reviewed_taxa.columns
        )
        change.upsert(
            "checklist", update_from(taxa_to_update, updates, "taxon_id"), ["taxon_id"]
        )

    job = StreamingJob(workspace, "classification", files_per_batch, poll_seconds)
    job.run(job.read("class_reviews", schemas.CLASS_REVIEWS), apply_reviews)
    classified = workspace.table("checklist").select(
        "taxon_id", *CLASSIFICATION_COLUMNS
    )
    return classified.join(
        workspace.table("review_winners").select("taxon_id", "review_id"),
        "taxon_id",
        "left",
    )


def stream_edit_apply(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    more_to_come: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Apply incoming add and delete batches, validating each against the current state of the checklist.

    Requests must arrive in order, but an edit batch may span files: the latest batch is buffered in `edits_waiting`
    until the next one starts. It is also applied once all files have been read, unless `more_to_come` is set. Request
    outcomes are written to `edit_log` and changed rows to `edit_audit`. Redelivered requests are ignored.
    With `strict`, the stream stops before committing a micro-batch with a rejected request or a rule violation.
    Returns the updated checklist.
    """
    workspace = Workspace(spark, source, store)
    buffer_table = "edits_waiting"
    is_bounded = not (poll_seconds or more_to_come)

    def apply_micro_batch(
        change: Change,
        requests: DataFrame,
        is_last: bool = is_bounded and not files_per_batch,
    ) -> None:
        if workspace.has(buffer_table):
            requests = requests.unionByName(workspace.table(buffer_table))
        requests = materialise(get_pending_requests(workspace, requests.distinct()))
        open_batch_id = (
            None
            if is_last
            else requests.agg(max_by("batch_id", "request_id")).first()[0]
        )
        in_open_batch = col("batch_id").eqNullSafe(open_batch_id)
        change.replace(buffer_table, requests.filter(in_open_batch))
        apply_edits(workspace, change, requests.filter(~in_open_batch), strict=strict)

    job = StreamingJob(workspace, "edits", files_per_batch, poll_seconds)
    job.run(job.read("edit_requests", schemas.EDIT_REQUESTS), apply_micro_batch)
    if is_bounded and not workspace.table(buffer_table).isEmpty():
        with scratch_scope(spark), workspace.change() as change:
            apply_micro_batch(change, workspace.table(buffer_table), is_last=True)
    return workspace.table("checklist").select(
        "taxon_id",
        "taxon_sort",
        "sp_id",
        "taxon_level",
        "taxon_name",
        "taxon_scientific_name",
        *DERIVED_FLAGS,
    )


def _filter_newer_reviews(
    candidates: DataFrame, stored_reviews: DataFrame
) -> DataFrame:
    sort_key = struct("reviewed_at", "review_id")
    joined = candidates.join(
        stored_reviews.select("taxon_id", sort_key.alias("standing")),
        "taxon_id",
        "left",
    )
    return joined.filter(isnull("standing") | (sort_key > col("standing"))).drop(
        "standing"
    )
