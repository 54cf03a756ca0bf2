"""Clean the checklist: trim leading and trailing spaces, and move non-taxon rows to a supplement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, inline, isnotnull, isnull, trim

from taxaloom.functions.columns import any_of
from taxaloom.functions.text import is_padded
from taxaloom.operators.comparison import changed_cells
from taxaloom.operators.grouping import latest_per_key
from taxaloom.operators.profiling import count_rows
from taxaloom.operators.schema import union_with_source_label, union_tables
from taxaloom.plans.editing.flags import refresh_flags_if_present
from taxaloom.sources.workspace import Workspace

ROW_KEYS = {"checklist": "taxon_id", "global_list": "line_no"}

# Text columns used to compare the checklist with the global list.
COLUMNS_TO_TRIM = {
    "checklist": (
        "taxon_name",
        "taxon_scientific_name",
        "family_name",
        "family_scientific_name",
        "t_order",
        "taxon_level",
        "population",
        "global_change_note",
    ),
    "global_list": (
        "english_name",
        "scientific_name",
        "taxonomic_family",
        "taxonomic_order",
        "taxon_rank",
        "national_population",
    ),
}


def trim_list_text(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Trim spaces from the comparison columns of the checklist and the global list, and overwrite both tables.

    Reports each table's count of rows with untrimmed values, before and after. Returns one row per changed value.
    """
    workspace = Workspace(spark, source, store)
    originals = {name: workspace.table(name) for name in COLUMNS_TO_TRIM}
    with workspace.change() as change:
        for name, df in originals.items():
            trimmed = df.withColumns(
                {column: trim(column) for column in COLUMNS_TO_TRIM[name]}
            )
            change.replace(name, refresh_flags_if_present(trimmed))
        change.report(padded_rows_before=_count_padded(originals))
        change.report(
            padded_rows_after=_count_padded(
                {name: change.written(name) for name in originals}
            )
        )
    return union_with_source_label(
        {name: _get_trim_changes(name, df) for name, df in originals.items()},
        "table_name",
    )


def supplement_build(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Move rows without a scientific name from the checklist to the `checklist_supplement` table.

    The supplement also includes every archived id that is no longer in the checklist. It is deduplicated by id,
    preferring the live row and then the most recently archived one. Ids with multiple candidates are exported
    to `supplement_repeats.csv`, in descending order of candidate count.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    is_taxon = isnotnull("taxon_scientific_name")
    taxa = checklist.filter(is_taxon)
    archived = workspace.table("checklist_archive").join(taxa, "taxon_id", "left_anti")
    candidate_dfs = [checklist.filter(~is_taxon), archived]
    if workspace.has("checklist_supplement"):
        previously_moved = (
            workspace.table("checklist_supplement")
            .filter(isnull("archived_on"))
            .drop("candidates")
        )
        candidate_dfs.append(previously_moved.join(checklist, "taxon_id", "left_anti"))
    candidates = union_tables(candidate_dfs).withColumn("live", isnull("archived_on"))
    deduplicated = latest_per_key(
        candidates, ["taxon_id"], ["live", "archived_on"], candidates=count("*")
    )

    with workspace.change() as change:
        change.replace("checklist", refresh_flags_if_present(taxa))
        change.replace("checklist_supplement", deduplicated.drop("live"))
        supplement = change.written("checklist_supplement")
        duplicates = supplement.filter("candidates > 1").select(
            "taxon_id", "candidates"
        )
        change.export(
            "supplement_repeats", duplicates.orderBy(desc("candidates"), "taxon_id")
        )
    return supplement.select(
        "taxon_id",
        "archived_on",
        "taxon_level",
        "sp_id",
        "taxon_name",
        "taxon_scientific_name",
        "population",
        "candidates",
    )


def _filter_padded_rows(table_name: str, df: DataFrame) -> DataFrame:
    return df.filter(any_of(map(is_padded, COLUMNS_TO_TRIM[table_name])))


def _count_padded(tables: dict[str, DataFrame]) -> dict[str, int]:
    return count_rows(
        {name: _filter_padded_rows(name, df) for name, df in tables.items()}
    )


def _get_trim_changes(table_name: str, df: DataFrame) -> DataFrame:
    changes = changed_cells(
        {column: (col(column), trim(column)) for column in COLUMNS_TO_TRIM[table_name]}
    )
    return _filter_padded_rows(table_name, df).select(
        col(ROW_KEYS[table_name]).cast("string").alias("row_key"), inline(changes)
    )
