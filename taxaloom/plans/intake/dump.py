"""Export the full checklist as a CSV dump, and load it back."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from taxaloom import schemas
from taxaloom.errors import IntegrityError
from taxaloom.plans.quality.rules import raise_on_violations
from taxaloom.sources.location import Location
from taxaloom.sources.readers import read_csv
from taxaloom.sources.workspace import Change, Workspace

SCHEMA_SUFFIX = ".schema.json"


def list_csv_dump(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Back the list up as `checklist.csv`, with all its columns and their schema beside it. Returns what it wrote."""
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    with workspace.change(out) as change:
        change.export("checklist", checklist)
        change.export_text(f"checklist.csv{SCHEMA_SUFFIX}", checklist.schema.json())
    return checklist


def list_csv_load(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    dump: str,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the checklist from a CSV dump, backing up the previous version as `checklist_<date>_<time>`.

    The dump is read with its sidecar schema, falling back to the declared checklist schema. The job fails without
    committing on a malformed line, a null or duplicate id, or a row count mismatch between the dump and the loaded
    table. With `strict`, it also fails if any row violates a checklist rule. Returns the loaded table.
    """
    workspace = Workspace(spark, source, store)
    schema_file = Location(spark, f"{Location(spark, dump)}{SCHEMA_SUFFIX}")
    schema = (
        StructType.fromJson(json.loads(schema_file.read_text()))
        if schema_file.exists()
        else schemas.CHECKLIST
    )
    dump_df = read_csv(spark, dump, schema)
    with workspace.change() as change:
        back_up_checklist(workspace, change)
        change.replace("checklist", dump_df)
        expected_count = dump_df.count()
        loaded_df = change.written("checklist")
        if (
            loaded_count := validate_keys_and_count(loaded_df, "the dump")
        ) != expected_count:
            raise IntegrityError(
                f"loaded {loaded_count} of the dump's {expected_count} rows"
            )
        if strict:
            raise_on_violations(workspace, loaded_df)
        change.report(loaded_rows=loaded_count)
    return workspace.table("checklist")


def back_up_checklist(workspace: Workspace, change: Change) -> None:
    """Stage a backup of the checklist, if it exists, as `checklist_<date>_<time>`."""
    if workspace.has("checklist"):
        change.replace(
            f"checklist_{datetime.now(UTC):%Y%m%d_%H%M%S}", workspace.table("checklist")
        )


def validate_keys_and_count(df: DataFrame, dataset_label: str) -> int:
    """Return the row count, raising `IntegrityError` if any `taxon_id` is null or duplicated."""
    row_count, non_null_count, distinct_count = df.agg(
        count("*"), count("taxon_id"), count_distinct("taxon_id")
    ).first()
    if distinct_count != row_count:
        details = f"null in {row_count - non_null_count} rows and repeated in {non_null_count - distinct_count}"
        raise IntegrityError(f"in {dataset_label}, taxon_id is {details}")
    return row_count
