"""Run the full release pipeline as one resumable job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from taxaloom.errors import IntegrityError
from taxaloom.operators.profiling import count_filled
from taxaloom.operators.schema import union_with_source_label
from taxaloom.plans.editing.flags import DERIVED_FLAGS
from taxaloom.plans.editing.mixed import apply_edits
from taxaloom.plans.editing.requests import EDIT_LOG, load_requests
from taxaloom.plans.intake.sheet import archive_name, load_archived_list, replace_list
from taxaloom.plans.publishing.package import get_assessed_changes, export_package
from taxaloom.plans.quality.report import assess_quality
from taxaloom.plans.releases.history import add_snapshot
from taxaloom.plans.releases.versions import RELEASE_DATE
from taxaloom.sources.workspace import Change, Workspace


def curation_cycle(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    sheet_file: str | None = None,
    edits_file: str | None = None,
    date_suffix: str = RELEASE_DATE,
    backup: str | None = None,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a release: ingest the sheet, archive and replace, apply edits, refresh flags, assess and publish.

    Each step commits a checkpoint for the release date, so a rerun resumes after the last completed step.
    The previous checklist is added to `checklist_archive`. With `strict`, a sheet row or edit that is rejected or
    violates a rule aborts the release before that step changes anything, and a failed quality assessment aborts it
    before publishing. Returns the release metrics as (step, measure, value).
    """
    workspace = Workspace(spark, source, store)

    def run_step_once(
        step: str, action: Callable[[Change], None], output_dir: str | None = None
    ) -> None:
        if not workspace.mark(f"{step} {date_suffix}"):
            with workspace.change(output_dir) as change:
                action(change)
                change.set_mark(f"{step} {date_suffix}")

    if not workspace.mark(f"edited {date_suffix}"):
        replace_list(workspace, sheet_file, date_suffix, backup, strict)
        add_snapshot(workspace, load_archived_list(workspace, date_suffix), date_suffix)
    run_step_once(
        "edited",
        lambda change: apply_edits(
            workspace, change, load_requests(workspace, edits_file), strict=strict
        ),
    )
    run_step_once(
        "published", lambda change: _assess_and_publish(workspace, change, strict), out
    )
    return _compute_release_metrics(workspace, date_suffix)


def _assess_and_publish(workspace: Workspace, change: Change, strict: bool) -> None:
    assessment = assess_quality(workspace)
    failed = [
        row.assessment for row in assessment.summary.collect() if row.status == "FAIL"
    ]
    if strict and failed:
        raise IntegrityError(f"not published, as the list fails on {', '.join(failed)}")
    change.replace("quality_summary", assessment.summary)
    change.report(failed_assessments=failed)
    export_package(workspace, change, assessment)


def _compute_release_metrics(workspace: Workspace, date_suffix: str) -> DataFrame:
    checklist = workspace.table("checklist")
    outcome = when(col("applied"), "applied").otherwise("refused")
    archives = {archive_name(date_suffix): load_archived_list(workspace, date_suffix)}
    extracts = {
        "core_list": checklist,
        "change_sidecar": get_assessed_changes(checklist),
    }
    metrics = {
        "quarantine": workspace.table("sheet_quarantine").groupBy("verdict").count(),
        "archive": union_with_source_label(archives, "table").groupBy("table").count(),
        "edits": workspace.table(EDIT_LOG)
        .groupBy(concat_ws("_", "edit_kind", outcome))
        .count(),
        "flags": count_filled(checklist, DERIVED_FLAGS).select("name", "matching"),
        "quality": workspace.table("quality_summary").select("assessment", "result"),
        "publish": union_with_source_label(extracts, "file").groupBy("file").count(),
    }
    return union_with_source_label(
        {step: df.toDF("measure", "value") for step, df in metrics.items()}, "step"
    )
