"""Data quality report that shows whether the checklist is ready to publish."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from taxaloom.functions.numbers import percent
from taxaloom.functions.taxa import LIST_ORDER
from taxaloom.operators.joins import decode
from taxaloom.operators.profiling import count_conditions, repeated_values
from taxaloom.plans.quality.coverage import (
    WORKLIST_COLUMNS,
    coverage_metrics,
    gap_conditions,
)
from taxaloom.plans.quality.integrity import (
    MANDATORY_COLUMNS,
    UNIQUE_COLUMNS,
    rule_violation_conditions,
)
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Change, Workspace

DUPLICATE_CHECKS = {
    "duplicate_name": "taxon_name",
    "duplicate_scientific_name": "taxon_scientific_name",
    "duplicate_id": "taxon_id",
    "duplicate_sort": "taxon_sort",
}
COVERAGE_CHECKS = {"registry_coverage": "registry_id", "status_coverage": "rli_2020"}

# Coverage gaps whose affected taxa are exported as worklists, mapped to their output file names.
LISTED_GAPS = {
    "no_registry_id": "missing_registry_id",
    "status_required": "missing_required_status",
}


class Assessment(NamedTuple):
    """Quality check results as (assessment, result, status, total_taxa), with supporting metrics."""

    summary: DataFrame
    coverage: Sequence[Row]
    taxa: int
    changed_taxa: int
    statuses: int


def quality_report(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Run the pre-publication quality checks and write the report and its worklists.

    Returns one row for each of the nine checks. Seven count violations and report 'PASS' or 'FAIL'.
    Two measure percentage coverage and report 'PASS' or 'PARTIAL'.
    """
    workspace = Workspace(spark, source, store)
    assessment = assess_quality(workspace)
    with workspace.change(out) as change:
        export_quality_report(change, assessment, workspace.table("checklist"))
    return assessment.summary


def assess_quality(workspace: Workspace) -> Assessment:
    """Run the checklist quality checks, using one scan for all row counts and one for duplicates."""
    checklist = workspace.table("checklist")
    statuses = workspace.lookup("rli")
    rules = rule_violation_conditions()
    row_checks = {
        "orphan_status": isnotnull("rli_2020") & isnull("known_status"),
        "invalid_coastal": rules["coastal_code"],
        "invalid_change": rules["change_code"],
        **{name: isnotnull(column) for name, column in COVERAGE_CHECKS.items()},
    }
    row_conditions = (
        row_checks | coverage_metrics() | {"changed": isnotnull("global_change")}
    )
    value_checks = {
        name: col("column_name") == column for name, column in DUPLICATE_CHECKS.items()
    }
    counts = count_conditions(
        decode(checklist, statuses, "rli_2020", code_id="known_status"), row_conditions
    ).union(
        count_conditions(
            repeated_values(checklist, UNIQUE_COLUMNS, MANDATORY_COLUMNS), value_checks
        )
    )
    counts = materialise(
        counts.withColumn("pct", percent("matching", "total")).coalesce(1)
    )
    metrics = {
        row.metric: row
        for row in counts.withColumnsRenamed(
            {"name": "metric", "matching": "taxa"}
        ).collect()
    }

    is_coverage = col("name").isin(*COVERAGE_CHECKS)
    violations = col("matching")
    coverage_pct = col("pct")
    coverage_status = when(coverage_pct == 100, "PASS").otherwise("PARTIAL")
    summary = counts.filter(col("name").isin(*row_checks, *value_checks)).select(
        col("name").alias("assessment"),
        when(is_coverage, coverage_pct).otherwise(violations).alias("result"),
        when(is_coverage, coverage_status)
        .when(violations == 0, "PASS")
        .otherwise("FAIL")
        .alias("status"),
        lit(metrics["changed"].total).cast("bigint").alias("total_taxa"),
    )
    coverage = [metrics[metric] for metric in coverage_metrics()]
    return Assessment(
        summary,
        coverage,
        metrics["changed"].total,
        metrics["changed"].taxa,
        statuses.count(),
    )


def export_quality_report(
    change: Change,
    assessment: Assessment,
    checklist: DataFrame,
    order: Sequence[str] = LIST_ORDER,
) -> None:
    """Add `quality_report.md`, `quality_summary.csv` and the worklists to a change. A sorted list needs no `order`."""
    conditions = gap_conditions()
    for gap, file_name in LISTED_GAPS.items():
        change.export(
            file_name,
            checklist.filter(conditions[gap]),
            order,
            ["taxon_id", *WORKLIST_COLUMNS],
        )
    change.export("quality_summary", assessment.summary)
    change.export_text("quality_report.md", _render_report(assessment))


def _render_report(assessment: Assessment) -> str:
    sections = [
        "# Checklist quality report",
        f"{assessment.taxa:,} taxa assessed. The status lookup has {assessment.statuses} entries.",
        "## Summary",
        _render_markdown_table(
            assessment.summary.collect(), ["assessment", "result", "status"]
        ),
        "## Registry ids and red list statuses",
        _render_markdown_table(assessment.coverage, ["metric", "taxa", "pct"]),
        "## Worklists",
        "\n".join(f"- `{file_name}.csv`" for file_name in LISTED_GAPS.values()),
    ]
    return "\n\n".join(sections) + "\n"


def _render_markdown_table(rows: Sequence[Row], columns: Sequence[str]) -> str:
    body = ([str(row[name]).removesuffix(".0") for name in columns] for row in rows)
    return "\n".join(
        f"| {' | '.join(cells)} |" for cells in (columns, ["---"] * len(columns), *body)
    )
