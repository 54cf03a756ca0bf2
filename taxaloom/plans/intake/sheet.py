"""Ingest a hand-edited spreadsheet into the live checklist: preview, stage, validate, archive and replace."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructType

from taxaloom.errors import IntegrityError, Refused
from taxaloom.functions.columns import any_of, first_matching_label
from taxaloom.functions.numbers import parse_number, normalise_decimal
from taxaloom.functions.taxa import CHANGE_LABELS, COASTAL_LABELS, MAX_ID_LENGTH
from taxaloom.functions.text import trim_to_null
from taxaloom.operators.comparison import changed_cells, join_versions
from taxaloom.operators.grouping import first_per_key
from taxaloom.operators.joins import anti_join, lookup, semi_join
from taxaloom.operators.profiling import count_filled
from taxaloom.operators.schema import (
    align_to_schema,
    union_with_source_label,
    extra_columns,
)
from taxaloom.plans.editing.flags import refresh_flags_if_present
from taxaloom.plans.quality.rules import raise_on_violations
from taxaloom.plans.releases.versions import RELEASE_DATE, parse_release_date
from taxaloom.sources.readers import read_sheet
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

STAGING_TABLE = "checklist_staging"

PREVIEWED_COLUMNS = (
    "taxon_sort",
    "taxon_level",
    "sp_id",
    "taxon_name",
    "taxon_scientific_name",
    "population",
    "bird_group",
    "rli_2020",
)


def sheet_change_preview(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    sheet_file: str | None = None,
) -> DataFrame:
    """Return a cell-level diff between the live checklist and the edited sheet.

    The first sheet row for each id is compared as untrimmed strings. A taxon present on only one side is
    'added' or 'removed'; otherwise each differing cell produces a 'changed' row.
    """
    workspace = Workspace(spark, source, store)
    sheet = _add_missing_columns(load_sheet(workspace, sheet_file), PREVIEWED_COLUMNS)
    keyed = sheet.select(
        trim_to_null("taxon_id").alias("taxon_id"), "sheet_row", *PREVIEWED_COLUMNS
    )
    edited = first_per_key(keyed.dropna(subset="taxon_id"), ["taxon_id"], ["sheet_row"])
    live = workspace.table("checklist").select("taxon_id", *PREVIEWED_COLUMNS)

    change_kind = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, otherwise="changed"
    )
    column_pairs = {
        name: (col(f"old.{name}").cast("string"), col(f"new.{name}"))
        for name in PREVIEWED_COLUMNS
    }
    changes = inline_outer(when(change_kind == "changed", changed_cells(column_pairs)))
    preview = join_versions(live, edited, "taxon_id").select(
        "taxon_id", change_kind.alias("change_kind"), changes
    )
    return preview.filter((col("change_kind") != "changed") | isnotnull("column_name"))


def sheet_ingest_staging(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    sheet_file: str | None = None,
) -> DataFrame:
    """Stage the edited sheet using the live checklist's schema, and quarantine invalid or duplicate rows.

    Overwrites the `checklist_staging` and `sheet_quarantine` tables; the live checklist is not modified.
    Returns each sheet row's validation result (`verdict`) and cleaned values.
    """
    workspace = Workspace(spark, source, store)
    validated = stage_sheet(workspace, load_sheet(workspace, sheet_file))
    return validated.select(
        "sheet_row",
        "verdict",
        "taxon_id",
        "taxon_sort",
        "sp_id",
        "taxon_name",
        "is_coastal",
        "rli_2020",
    )


def replacement_validate(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    edited_table: str = "edited_sheet",
) -> DataFrame:
    """Check that an edited table matches the live checklist's column names and order, and profile both.

    Returns column positions, non-null counts and row counts for both tables, with an overall `columns_ok`
    flag. Raises `MissingInput` if a table is missing. Nothing is written.
    """
    workspace = Workspace(spark, source, store)
    live = workspace.table("checklist")
    sheet = workspace.table(edited_table).drop("sheet_row")
    live_profile = count_filled(live, live.columns).toDF(
        "column_name", "live_position", "live_filled", "_"
    )
    sheet_profile = count_filled(sheet, sheet.columns).toDF(
        "column_name", "sheet_position", "sheet_filled", "_"
    )
    return live_profile.join(sheet_profile, "column_name", "full").select(
        "column_name",
        "live_position",
        "sheet_position",
        "live_filled",
        "sheet_filled",
        live.agg(count("*")).scalar().alias("live_rows"),
        sheet.agg(count("*")).scalar().alias("sheet_rows"),
        lit(live.columns == sheet.columns).alias("columns_ok"),
    )


def archive_and_replace(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    sheet_file: str | None = None,
    date_suffix: str = RELEASE_DATE,
    backup: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Archive the live checklist as `checklist_<date_suffix>` and replace it with the edited sheet.

    The archive is written to the `backup` store, falling back to the main store if that is unset or unwritable.
    The job is idempotent per date: a rerun, including after an interruption, only completes outstanding work.
    A file is rejected if an existing taxon would be dropped only because its row is quarantined. With `strict`,
    a row that cannot be staged or violates a checklist rule fails the job before anything is written. Returns
    the archive and the resulting live checklist.
    """
    workspace = Workspace(spark, source, store)
    replace_list(workspace, sheet_file, date_suffix, backup, strict)
    archive = load_archived_list(workspace, date_suffix)
    tables = {
        archive_name(date_suffix): archive,
        "checklist": workspace.table("checklist"),
    }
    return union_with_source_label(tables, "store").select(
        "store",
        "taxon_id",
        "taxon_sort",
        "sp_id",
        "taxon_name",
        "taxon_scientific_name",
        "population",
        "rli_2020",
    )


def load_sheet(workspace: Workspace, sheet_file: str | None) -> DataFrame:
    """Load the sheet from a CSV file, or from the `edited_sheet` table if no file is given.

    A CSV file may use the same `is_coastal` labels as the exports; these are mapped back to codes.
    """
    if not sheet_file:
        return workspace.table("edited_sheet")
    sheet = _add_missing_columns(
        read_sheet(workspace.spark, sheet_file), ["is_coastal"]
    )
    return sheet.replace(
        {label: str(code) for code, label in COASTAL_LABELS.items()},
        subset="is_coastal",
    )


def archive_name(date_suffix: str) -> str:
    """Return the archive table name for a date."""
    return f"checklist_{parse_release_date(date_suffix):%Y%m%d}"


def stage_sheet(workspace: Workspace, sheet: DataFrame) -> DataFrame:
    """Write the staging and quarantine tables, and return all rows with typed columns and a `verdict`."""
    schema = workspace.table("checklist").schema
    validated = validate_sheet(sheet, schema)
    typed = _cast_sheet_columns(validated, schema)
    is_staged = col("verdict") == "staged"
    with workspace.change() as change:
        change.replace(
            STAGING_TABLE,
            refresh_flags_if_present(align_to_schema(typed.filter(is_staged), schema)),
        )
        change.replace("sheet_quarantine", validated.filter(~is_staged))
        change.report(
            sheet_columns_dropped=extra_columns(sheet.drop("sheet_row"), schema)
        )
    return typed


def validate_sheet(sheet: DataFrame, schema: StructType) -> DataFrame:
    """Add each row's validation result as `verdict`, and add any missing schema columns as nulls.

    Rows are checked for 'bad_id', 'bad_number' and 'bad_code', in that order. Among valid rows with the
    same id, the first is 'staged' and the rest are 'duplicate_id'.
    """
    sheet = _add_missing_columns(sheet, schema.names)
    checked = sheet.select(
        "sheet_row",
        trim_to_null("taxon_id").alias("id"),
        _first_validation_error(schema).alias("fault"),
    )
    checked = materialise(checked)
    first_valid_rows = (
        checked.filter(isnull("fault"))
        .groupBy("id")
        .agg(F.min("sheet_row").alias("first_row"))
    )
    rejection_reason = coalesce(
        "fault", when(col("sheet_row") > col("first_row"), "duplicate_id")
    )
    checked = lookup(checked, first_valid_rows, "id", spread_by="sheet_row")
    rejected = materialise(
        checked.select("sheet_row", rejection_reason.alias("objection")).dropna()
    )
    validated = sheet.join(rejected, "sheet_row", "left")
    return validated.withColumn("verdict", coalesce("objection", lit("staged"))).drop(
        "objection"
    )


def replace_list(
    workspace: Workspace,
    sheet_file: str | None,
    date_suffix: str,
    backup: str | None,
    strict: bool = False,
) -> None:
    """Stage and validate the sheet, then archive and replace the checklist, unless already done for the date."""
    archive_table = archive_name(date_suffix)
    completion_marker = f"replaced {date_suffix}"
    if workspace.mark(completion_marker):
        log.warning(
            "the list was already replaced for %s; give another date to replace it again",
            date_suffix,
        )
        return
    sheet = load_sheet(workspace, sheet_file)
    if strict:
        raise_on_violations(workspace, _add_missing_columns(sheet, ["taxon_id"]))
    stage_sheet(workspace, sheet)
    live = workspace.table("checklist")
    staged = workspace.table(STAGING_TABLE)
    if staged.columns != live.columns:
        raise IntegrityError(
            f"the staged columns {staged.columns} are not the live list's {live.columns}"
        )
    if sheet_file:
        _raise_on_lost_taxa(live, staged, workspace.table("sheet_quarantine"))
    backup = _archive_if_absent(workspace, archive_table, backup)

    staged_count = staged.count()
    with workspace.change() as change:
        change.report(replacement_rows=staged_count)
        change.set_mark(f"backup of {archive_table}", backup)
        if staged_count:
            change.promote(STAGING_TABLE, "checklist")
            change.set_mark(completion_marker)
        else:
            # The row count is checked before promotion, so no rollback is needed.
            log.warning(
                "the sheet has no usable row; the live list stays as archived in %s",
                archive_table,
            )


def load_archived_list(workspace: Workspace, date_suffix: str) -> DataFrame:
    """Load the checklist archived for a date from the store it was written to."""
    archive_table = archive_name(date_suffix)
    backup = workspace.mark(f"backup of {archive_table}")
    return (
        Workspace(workspace.spark, workspace.source, backup) if backup else workspace
    ).table(archive_table)


def _raise_on_lost_taxa(
    live: DataFrame, staged: DataFrame, quarantine: DataFrame
) -> None:
    quarantined_taxa = semi_join(
        live, quarantine.select(trim("taxon_id").alias("taxon_id")), "taxon_id"
    )
    if lost_count := anti_join(
        quarantined_taxa, staged, "taxon_id", unique=True
    ).count():
        raise Refused(
            f"the list would lose {lost_count} taxa whose rows are in the table sheet_quarantine"
        )


def _archive_if_absent(
    workspace: Workspace, archive_table: str, backup: str | None
) -> str | None:
    """Copy the live checklist to `archive_table` if absent. Return `backup` if it holds the archive, else None."""

    def ensure_archive(target: Workspace) -> None:
        if not target.has(archive_table):
            with target.change() as change:
                change.replace(archive_table, workspace.table("checklist"))

    if backup and str(backup) != workspace.store and not workspace.has(archive_table):
        try:
            ensure_archive(Workspace(workspace.spark, workspace.source, backup))
            return str(backup)
        except (Py4JJavaError, PySparkException) as error:
            log.warning(
                "cannot archive to %s, using %s instead: %s",
                backup,
                workspace.store,
                error,
            )
    ensure_archive(workspace)
    return None


def _add_missing_columns(sheet: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any of `columns` missing from the sheet as null string columns."""
    return sheet.withColumns(
        {
            name: lit(None).cast("string")
            for name in columns
            if name not in sheet.columns
        }
    )


def _first_validation_error(schema: StructType) -> Column:
    taxon_id = trim_to_null("taxon_id")
    parse_failures = []
    for field in schema:
        if isinstance(field.dataType, NumericType):
            trimmed = trim(field.name)
            is_integral = isinstance(field.dataType, IntegralType)
            parsed = (
                parse_number(trimmed, field.dataType)
                if is_integral
                else normalise_decimal(trimmed)
            )
            parse_failures.append((trimmed != "") & parsed.isNull())
    # Compare as strings, because casting to one decimal place would round 0.54 to the valid code 0.5.
    invalid_change = ~normalise_decimal(trim("global_change")).isin(
        *map(str, CHANGE_LABELS)
    )
    invalid_coastal = ~trim("is_coastal").try_cast("int").isin(*COASTAL_LABELS)
    error_conditions = {
        "bad_id": taxon_id.isNull() | (length(taxon_id) > MAX_ID_LENGTH),
        "bad_number": any_of(parse_failures),
        "bad_code": invalid_coastal | invalid_change,
    }
    return first_matching_label(error_conditions)


def _cast_sheet_columns(sheet: DataFrame, schema: StructType) -> DataFrame:
    numeric_fields = (
        field for field in schema if isinstance(field.dataType, NumericType)
    )
    parsed_columns = {
        field.name: parse_number(trim(field.name), field.dataType)
        for field in numeric_fields
    }
    return sheet.withColumns({"taxon_id": trim_to_null("taxon_id"), **parsed_columns})
