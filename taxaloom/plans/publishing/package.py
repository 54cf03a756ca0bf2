"""Build and publish the data package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from taxaloom.functions.columns import code_to_label
from taxaloom.functions.taxa import CHANGE_LABELS, COASTAL_LABELS, LIST_ORDER
from taxaloom.operators.joins import decode
from taxaloom.operators.ordering import sort_and_number
from taxaloom.operators.schema import union_with_source_label, union_tables
from taxaloom.plans.publishing.fields import (
    CORE_COLUMNS,
    PACKAGE_FIELDS,
    SIDECAR_COLUMNS,
    Field,
    published_title,
)
from taxaloom.plans.quality.report import (
    Assessment,
    assess_quality,
    export_quality_report,
)
from taxaloom.sources.scratch import materialise
from taxaloom.sources.sql_script import build_create_table_sql, build_insert_statements
from taxaloom.sources.workspace import Change, Workspace

PRIMARY_KEYS = {
    "core_list": "taxon_id",
    "status_lookup": "id",
    "change_sidecar": "taxon_id",
}

# Maps each file that has a data dictionary to its `dataset` label.
DATASETS = {"core_list": "core", "status_lookup": "status_lookup"}


def publish_data_package(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Publish the core list, the status lookup, their data dictionaries, the change sidecar and the quality report.

    Files are UTF-8 CSV in checklist order, with camelCase headers and quoted text. The package is published
    atomically. Returns the core list with row numbers.
    """
    workspace = Workspace(spark, source, store)
    with workspace.change(out) as change:
        numbered = export_package(workspace, change, assess_quality(workspace))
    return numbered.select("row_no", *CORE_COLUMNS)


def publish_change_sidecar(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Publish only the sidecar, which records whether each affected taxon's global list change can be adopted."""
    workspace = Workspace(spark, source, store)
    changes = get_assessed_changes(workspace.table("checklist")).select(
        "taxon_sort", *SIDECAR_COLUMNS
    )
    numbered = sort_and_number(changes, LIST_ORDER).drop("taxon_sort")
    with workspace.change(out) as change:
        change.export("change_sidecar", numbered.drop("row_no"), title=published_title)
    return numbered


def publish_data_dictionary(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Publish only the data dictionaries: each field's type, description, non-null count and categorical values."""
    workspace = Workspace(spark, source, store)
    with workspace.change(out) as change:
        return _export_dictionaries(
            change,
            _build_extracts(
                workspace, decode_checklist(workspace, workspace.table("checklist"))
            ),
        )


def publish_sql_dump(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Publish the package's three tables as standard SQL for loading into a database.

    Run `schema.sql` first, then the part files of each `<table>.sql` in any order. Returns insert counts per table.
    """
    workspace = Workspace(spark, source, store)
    tables = _build_extracts(
        workspace, decode_checklist(workspace, workspace.table("checklist"))
    )
    ddl_statements = (
        build_create_table_sql(name, df, PRIMARY_KEYS[name])
        for name, df in tables.items()
    )
    with workspace.change(out) as change:
        change.export_text("schema.sql", "\n".join(ddl_statements))
        for name, df in tables.items():
            change.export_lines(f"{name}.sql", build_insert_statements(name, df))
    counts = {name: df.agg(count("*").alias("inserts")) for name, df in tables.items()}
    return union_with_source_label(counts, "table_name")


def export_package(
    workspace: Workspace, change: Change, assessment: Assessment
) -> DataFrame:
    """Add all package files to `change` and report their row counts.

    The checklist is sorted once and reused across the exports. Returns the decoded checklist with a `row_no`.
    """
    numbered = sort_and_number(
        decode_checklist(workspace, workspace.table("checklist")), LIST_ORDER
    )
    extracts = _build_extracts(workspace, numbered)
    for name, df in extracts.items():
        change.export(name, df, title=published_title)
    export_quality_report(change, assessment, numbered, order=())
    _export_dictionaries(change, extracts)
    row_counts = assessment.taxa, assessment.statuses, assessment.changed_taxa
    change.report(package_rows=dict(zip(extracts, row_counts)))
    return numbered


def decode_checklist(workspace: Workspace, checklist: DataFrame) -> DataFrame:
    """Replace coastal codes with labels and add the current status description as `rli_status_desc`."""
    labelled = checklist.withColumn(
        "is_coastal", code_to_label("is_coastal", COASTAL_LABELS)
    )
    return decode(
        labelled, workspace.lookup("rli"), "rli_2020", description="rli_status_desc"
    )


def get_assessed_changes(checklist: DataFrame) -> DataFrame:
    """Return the taxa affected by a global list change, with the assessment label as `change_status`."""
    changed = checklist.filter(isnotnull("global_change"))
    return changed.withColumn(
        "change_status", code_to_label("global_change", CHANGE_LABELS)
    )


def _build_extracts(workspace: Workspace, decoded: DataFrame) -> dict[str, DataFrame]:
    statuses = workspace.codes("rli").select(
        col("code_id").try_cast("int").alias("id"),
        "code",
        col("description").alias("category"),
    )
    return {
        "core_list": decoded.select(*CORE_COLUMNS),
        "status_lookup": statuses.orderBy(asc_nulls_last("id")),
        "change_sidecar": get_assessed_changes(decoded).select(*SIDECAR_COLUMNS),
    }


def _export_dictionaries(change: Change, extracts: dict[str, DataFrame]) -> DataFrame:
    dataset_dictionaries = []
    for name, dataset in DATASETS.items():
        entries = (
            _build_dictionary_entry(dataset, position, field)
            for position, field in enumerate(PACKAGE_FIELDS[name], 1)
        )
        dataset_dictionaries.append(
            extracts[name]
            .agg(array(*entries).alias("entries"))
            .select(inline("entries"))
        )
    dictionary = materialise(union_tables(dataset_dictionaries))
    for name, dataset in DATASETS.items():
        entries = (
            dictionary.filter(col("dataset") == dataset)
            .coalesce(1)
            .sortWithinPartitions("position")
        )
        change.export(
            f"{name}_dictionary", entries.drop("dataset"), title=published_title
        )
    return dictionary


def _build_dictionary_entry(dataset: str, position: int, field: Field) -> Column:
    non_null_count = count(field.name)
    distinct_values = when(
        non_null_count > 0, array_join(sort_array(collect_set(field.name)), "|")
    )
    return struct(
        lit(dataset).alias("dataset"),
        lit(published_title(field.name)).alias("field"),
        lit(position).alias("position"),
        lit("integer" if isinstance(field.kind, IntegralType) else "text").alias(
            "field_type"
        ),
        non_null_count.alias("filled"),
        (distinct_values if field.categorical else lit(None).cast("string")).alias(
            "field_values"
        ),
        lit(field.meaning).alias("description"),
    )
