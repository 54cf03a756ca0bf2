"""Restore a working checklist using only a published package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from taxaloom import schemas
from taxaloom.functions.columns import code_to_label
from taxaloom.functions.taxa import CHANGE_LABELS, COASTAL_LABELS
from taxaloom.functions.text import null_if_in
from taxaloom.operators.profiling import orphan_values
from taxaloom.operators.schema import align_to_schema
from taxaloom.plans.editing.flags import DERIVED_FLAGS, with_derived_flags
from taxaloom.plans.intake.dump import validate_keys_and_count, back_up_checklist
from taxaloom.plans.publishing.fields import PACKAGE_FIELDS, published_title
from taxaloom.sources.readers import read_csv
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace


def package_restore(
    spark: SparkSession, source: str, store: str | None = None, *, package: str
) -> DataFrame:
    """Overwrite the checklist and status lookup from a published package, mapping labels back to codes.

    Unpublished columns and empty strings become null, and both derived flags are recomputed. Any existing checklist is
    backed up as `checklist_<date>_<time>`, and statuses missing from the lookup are written to `unknown_status_codes`.
    The job fails without committing on a missing file or a null or duplicate id. Returns the main columns of the
    restored checklist.
    """
    workspace = Workspace(spark, source, store)
    package_dfs = [
        _read_published(spark, package, name)
        for name in ("core_list", "status_lookup", "change_sidecar")
    ]
    core, statuses, sidecar = map(materialise, package_dfs)
    restored_count = validate_keys_and_count(core, "the core list")
    validate_keys_and_count(sidecar, "the change sidecar")

    joined = core.join(sidecar, "taxon_id", "left")
    text_columns = {
        name: null_if_in(name, "")
        for name, dtype in joined.drop("taxon_id").dtypes
        if dtype == "string"
    }
    code_columns = {
        "is_coastal": code_to_label(
            "is_coastal", {label: code for code, label in COASTAL_LABELS.items()}
        ),
        "global_change": code_to_label(
            "change_status", {label: code for code, label in CHANGE_LABELS.items()}
        ),
    }
    statuses = statuses.select(lit("rli"), col("id").cast("string"), "code", "category")
    statuses = lookups = statuses.toDF("lookup_name", "code_id", "code", "description")
    if workspace.has("lookup_codes"):
        lookups = (
            workspace.table("lookup_codes")
            .filter(col("lookup_name") != "rli")
            .unionByName(statuses)
        )
    with workspace.change() as change:
        back_up_checklist(workspace, change)
        restored = align_to_schema(
            joined.withColumns(text_columns | code_columns), schemas.CHECKLIST
        )
        change.replace("checklist", with_derived_flags(restored))
        change.replace("lookup_codes", lookups)
        change.replace(
            "unknown_status_codes", orphan_values(core, "rli_2020", statuses, "code_id")
        )
        change.report(
            restored_rows=restored_count,
            unknown_status_codes=change.written("unknown_status_codes").count(),
        )
    return workspace.table("checklist").select(
        "taxon_id",
        "taxon_sort",
        "is_ultrataxon",
        "taxon_level",
        "sp_id",
        "taxon_name",
        "taxon_scientific_name",
        "t_order",
        "notes",
        "population",
        "is_coastal",
        "rli_2020",
        "global_change",
        "global_change_note",
        *DERIVED_FLAGS,
    )


def _read_published(spark: SparkSession, package: str, table_name: str) -> DataFrame:
    fields = PACKAGE_FIELDS[table_name]
    schema = StructType(
        [StructField(published_title(field.name), field.kind) for field in fields]
    )
    return read_csv(spark, f"{package}/{table_name}.csv", schema).toDF(
        *(field.name for field in fields)
    )
