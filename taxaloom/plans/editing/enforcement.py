"""Enforce the checklist's integrity rules on incoming writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from taxaloom.errors import CurationError, Refused
from taxaloom.functions.text import trim_to_null
from taxaloom.operators.joins import lookup
from taxaloom.operators.schema import union_tables
from taxaloom.plans.editing.additions import add_taxa_commit
from taxaloom.plans.editing.requests import load_requests
from taxaloom.plans.intake.sheet import load_sheet, replace_list
from taxaloom.plans.quality.rules import write_violations
from taxaloom.plans.releases.versions import RELEASE_DATE
from taxaloom.sources.workspace import Workspace


def write_rules_enforce(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    sheet_file: str | None = None,
    edits_file: str | None = None,
    date_suffix: str = RELEASE_DATE,
) -> DataFrame:
    """Validate each incoming write independently, and commit a supplied file only if it violates no checklist rule.

    Without a file, `edited_sheet` is validated as a full replacement and each add batch in `edit_requests` as an
    insert, and the checklist is left unchanged. Writes one row per write to `write_verdicts`, with a null `batch_id`
    for the sheet. Returns the `write_violations` table, which identifies the row, rule and column of each violation.
    """
    if sheet_file and edits_file:
        raise CurationError("a write is either a sheet or an add batch")
    workspace = Workspace(spark, source, store)
    violation_dfs, row_count_dfs = [], []
    if not edits_file:
        sheet = load_sheet(workspace, sheet_file).withColumn("row_id", col("sheet_row"))
        null_batch_id = lit(None).cast("long")
        violation_dfs.append(
            write_violations(
                workspace, sheet.withColumn("batch_id", null_batch_id), staying=None
            )
        )
        row_count_dfs.append(
            sheet.agg(null_batch_id.alias("batch_id"), count("*").alias("rows"))
        )
    if not sheet_file:
        adds = load_requests(workspace, edits_file, "add").withColumnRenamed(
            "request_id", "row_id"
        )
        adds = adds.withColumns(
            {
                name: trim_to_null(name)
                for name, dtype in adds.dtypes
                if dtype == "string"
            }
        )
        violation_dfs.append(
            write_violations(workspace, adds, staying=workspace.table("checklist"))
        )
        row_count_dfs.append(adds.groupBy("batch_id").agg(count("*").alias("rows")))

    with workspace.change() as change:
        change.replace("write_violations", union_tables(violation_dfs))
        violation_counts = (
            change.written("write_violations")
            .groupBy("batch_id")
            .agg(count("*").alias("violations"))
        )
        verdicts = lookup(
            union_tables(row_count_dfs), violation_counts, "batch_id", null_safe=True
        ).fillna({"violations": 0})
        verdict = when(col("violations") == 0, "clean").otherwise("refused")
        change.replace("write_verdicts", verdicts.withColumn("verdict", verdict))

    violations = workspace.table("write_violations")
    if (sheet_file or edits_file) and not violations.isEmpty():
        raise Refused(
            f"{sheet_file or edits_file} breaks the list's rules; see the table write_violations"
        )
    if sheet_file:
        replace_list(workspace, sheet_file, date_suffix, backup=None)
    if edits_file:
        add_taxa_commit(
            spark, source, workspace.store, edits_file=edits_file, strict=True
        )
    return violations
