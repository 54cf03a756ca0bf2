"""Checklist exports for curators and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from taxaloom.functions.columns import code_to_label
from taxaloom.functions.taxa import CHANGE_LABELS, LIST_ORDER
from taxaloom.functions.text import html_line_breaks
from taxaloom.operators.joins import decode
from taxaloom.operators.ordering import sort_and_number
from taxaloom.plans.editing.flags import DERIVED_FLAGS, with_derived_flags
from taxaloom.plans.publishing.fields import CORE_COLUMNS
from taxaloom.plans.publishing.package import get_assessed_changes, decode_checklist
from taxaloom.sources.workspace import Workspace

EXTENDED_COLUMNS = (
    *CORE_COLUMNS,
    "global_change",
    "global_change_note",
    *DERIVED_FLAGS,
    "rli_required",
    "citation",
)
PRINTED_COLUMNS = (
    "taxon_id",
    "taxon_name",
    "taxon_scientific_name",
    "print_status",
    "display_note",
    "status_2020",
)

# The print export only labels changes that cannot be adopted as is.
PRINTED_CHANGE_LABELS = {**CHANGE_LABELS, 1: ""}


def export_extended_list(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Export the extended working copy: the core list plus change assessments, derived flags and citations."""
    workspace = Workspace(spark, source, store)
    extended = with_derived_flags(
        decode_checklist(workspace, workspace.table("checklist"))
    )
    numbered = sort_and_number(extended.select(*EXTENDED_COLUMNS), LIST_ORDER)
    with workspace.change(out) as change:
        change.export("extended_list", numbered, columns=EXTENDED_COLUMNS)
    return numbered


def export_change_table(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Export a print-ready table of the global list's changes.

    Writes `change_table.csv`, and `change_table_assessed.csv` filtered to taxa with a known status.
    """
    workspace = Workspace(spark, source, store)
    formatted = _format_for_print(
        workspace, get_assessed_changes(workspace.table("checklist"))
    )
    numbered = sort_and_number(
        formatted.select("taxon_sort", *PRINTED_COLUMNS, "assessed"), LIST_ORDER
    )
    with workspace.change(out) as change:
        change.export("change_table", numbered, columns=PRINTED_COLUMNS)
        change.export(
            "change_table_assessed",
            numbered.filter("assessed"),
            columns=PRINTED_COLUMNS,
        )
    return numbered.drop("taxon_sort")


def _format_for_print(workspace: Workspace, changes: DataFrame) -> DataFrame:
    return decode(
        changes,
        workspace.lookup("rli"),
        "rli_2020",
        code_id="known",
        description="status_2020",
    ).withColumns(
        {
            "print_status": code_to_label("global_change", PRINTED_CHANGE_LABELS),
            "display_note": html_line_breaks("global_change_note"),
            "assessed": isnotnull("known"),
        }
    )
