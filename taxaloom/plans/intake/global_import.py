"""Import the global list from an untyped source file with its own column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at, lit

from taxaloom.errors import IntegrityError
from taxaloom.functions.headers import map_headers, sanitise_header
from taxaloom.operators.inference import (
    cast_as_inferred,
    infer_types,
    overflow_column_name,
)
from taxaloom.operators.schema import (
    first_occurrence_indices,
    rename_columns_by_position,
)
from taxaloom.sources.readers import read_csv_as_text
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

# Maps global list headers to their equivalent checklist columns, where one exists.
CHECKLIST_COLUMN_MAPPING = {
    "sequence_no": "taxon_sort",
    "taxon_rank": "taxon_level",
    "english_name": "taxon_name",
    "scientific_name": "taxon_scientific_name",
    "taxonomic_order": "t_order",
    "taxonomic_family": "family_scientific_name",
    "national_population": "population",
}


def global_list_import(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    global_file: str | None = None,
) -> DataFrame:
    """Import the global list into the `global_list_typed` table, using the checklist's column names.

    Types are inferred from all rows, and the output row count is checked against the input. Numbers that exceed
    decimal precision are preserved as text in `<column>__overflow`, and their counts are reported. Returns one row
    per imported column, with its source name, target name and inferred type.
    """
    workspace = Workspace(spark, source, store)
    raw = (
        read_csv_as_text(spark, global_file)
        if global_file
        else workspace.table("global_list").drop("line_no")
    )
    target_names = map_headers(
        [sanitise_header(header) for header in raw.columns], CHECKLIST_COLUMN_MAPPING
    )
    source_names = [
        raw.columns[index] for index in first_occurrence_indices(target_names)
    ]
    renamed = rename_columns_by_position(raw, target_names)

    column_profiles = materialise(infer_types(renamed))
    inferred = column_profiles.collect()
    with workspace.change() as change:
        change.replace("global_list_typed", cast_as_inferred(renamed, inferred))
        overflow_columns = [column.name for column in inferred if column.overflows]
        count_exprs = count("*"), *(
            count(overflow_column_name(name)) for name in overflow_columns
        )
        written_count, *overflow_counts = (
            change.written("global_list_typed").agg(*count_exprs).first()
        )
        if written_count != (expected_count := inferred[0].total_rows):
            raise IntegrityError(
                f"imported {written_count} of the global list's {expected_count} rows"
            )
        change.report(
            imported_rows=written_count,
            cells_kept_as_text=dict(zip(overflow_columns, overflow_counts)),
        )

    return column_profiles.select(
        "column_no",
        element_at(lit(source_names), col("column_no")).alias("source_name"),
        col("name").alias("target_name"),
        "inferred_type",
        "filled_cells",
        col("total_rows").alias("imported_rows"),
    )
