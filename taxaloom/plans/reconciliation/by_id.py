"""Reconcile checklist ids with the manually entered ids in the global list."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    lit,
    nullif,
    sort_array,
)

from taxaloom.functions.headers import sanitise_header
from taxaloom.functions.text import normalise_id
from taxaloom.operators.grouping import first_per_key_with_conflicts
from taxaloom.operators.joins import skew_inner_join
from taxaloom.operators.profiling import count_rows
from taxaloom.operators.schema import (
    union_with_source_label,
    require_columns,
    rename_columns_by_position,
)
from taxaloom.sources.readers import read_csv_as_text
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

# The (common name, scientific name) columns for each side.
NAME_COLUMNS = {
    "global": ("english_name", "scientific_name"),
    "checklist": ("taxon_name", "taxon_scientific_name"),
}
OTHER_SIDE = {"global": "checklist", "checklist": "global"}


def keyed_first_rows(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Deduplicate the global list, keeping the first row per valid id and flagging ids with conflicting rows."""
    normalised = _with_clean_id(
        Workspace(spark, source, store).table("global_list"), "taxon_id"
    )
    return _deduplicate_by_id(normalised, "taxon_id").select(
        col("clean_id").alias("taxon_id"),
        "line_no",
        "english_name",
        "scientific_name",
        "copies",
        "conflicting",
    )


def unmatched_taxon_ids(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    global_file: str | None = None,
    checklist_file: str | None = None,
    id_column: str = "taxon_id",
    out: str | None = None,
) -> DataFrame:
    """Find ids that appear only in the global list or only in the checklist.

    Either side can be read from a CSV file instead of its table. Writes `global_only.csv` and `checklist_only.csv`,
    each with its source columns, reports the counts, and logs a warning if duplicate ids have conflicting rows.
    """
    workspace = Workspace(spark, source, store)
    id_column = sanitise_header(id_column)
    inputs = {
        "global": _load_side(workspace, "global_list", global_file, id_column),
        "checklist": _load_side(workspace, "checklist", checklist_file, id_column),
    }
    id_counts = materialise(_count_ids_per_side(inputs, id_column))
    # Full rows are only needed for ids that are unmatched or duplicated.
    discrepancies = id_counts.filter("in_global != 1 or in_checklist != 1")
    deduplicated = {
        side: materialise(
            _deduplicate_by_id(
                skew_inner_join(
                    _with_clean_id(df, id_column), discrepancies, "clean_id"
                ),
                id_column,
            )
        )
        for side, df in inputs.items()
    }
    unmatched = {
        side: deduplicated[side].filter(f"in_{other} = 0")
        for side, other in OTHER_SIDE.items()
    }
    with workspace.change(out) as change:
        for side, df in unmatched.items():
            change.export(f"{side}_only", df, ["clean_id"], inputs[side].columns)
        conflict_counts = count_rows(
            {side: df.filter("conflicting") for side, df in deduplicated.items()}
        )
        change.report(
            id_overlap=_count_id_overlap(id_counts).first().asDict(),
            conflicting_ids=conflict_counts,
        )
    if any(conflict_counts.values()):
        log.warning(
            "some ids repeat in rows that differ, and their first row was used: %s",
            conflict_counts,
        )
    unmatched_names = {
        f"{side}_only": _select_names(df, NAME_COLUMNS[side])
        for side, df in unmatched.items()
    }
    return union_with_source_label(unmatched_names, "side")


def unmatched_id_summary(
    spark: SparkSession, source: str, store: str | None = None, *, top: int = 20
) -> DataFrame:
    """Summarise id overlap between the global list and checklist, with the first `top` unmatched ids per side."""
    workspace = Workspace(spark, source, store)
    inputs = {
        "global": workspace.table("global_list"),
        "checklist": workspace.table("checklist"),
    }
    id_counts = materialise(_count_ids_per_side(inputs, "taxon_id"))

    def sample_ids_missing_from(side: str) -> Column:
        sample = (
            id_counts.filter(f"in_{side} = 0")
            .select("clean_id")
            .orderBy("clean_id")
            .limit(top)
        )
        return sample.agg(
            nullif(array_join(sort_array(collect_list("clean_id")), ", "), lit(""))
        ).scalar()

    samples = {
        f"{side}_sample": sample_ids_missing_from(other)
        for side, other in OTHER_SIDE.items()
    }
    return _count_id_overlap(id_counts).withColumns(samples)


def _with_clean_id(df: DataFrame, id_column: str) -> DataFrame:
    return df.withColumn("clean_id", normalise_id(id_column)).dropna(subset="clean_id")


def _deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per `clean_id` in file or checklist order, adding `copies` and `conflicting` columns."""
    order_by = ["line_no"] if "line_no" in df.columns else ["taxon_sort", id_column]
    return first_per_key_with_conflicts(
        df, "clean_id", order_by, df.drop("line_no").columns
    )


def _load_side(
    workspace: Workspace, table: str, csv_file: str | None, id_column: str
) -> DataFrame:
    if csv_file:
        df = read_csv_as_text(workspace.spark, csv_file, position="line_no")
        df = rename_columns_by_position(
            df, [sanitise_header(header) for header in df.columns]
        )
    else:
        df = workspace.table(table)
    require_columns(df, [id_column], csv_file or table)
    return df


def _count_ids_per_side(inputs: dict[str, DataFrame], id_column: str) -> DataFrame:
    """Count the rows per `clean_id` on each side, as `in_global` and `in_checklist`."""
    ids = {
        side: _with_clean_id(df, id_column).select("clean_id")
        for side, df in inputs.items()
    }
    count_exprs = (count_if(col("side") == side).alias(f"in_{side}") for side in inputs)
    return union_with_source_label(ids, "side").groupBy("clean_id").agg(*count_exprs)


def _count_id_overlap(id_counts: DataFrame) -> DataFrame:
    in_global = col("in_global") > 0
    in_checklist = col("in_checklist") > 0
    return id_counts.agg(
        count_if(in_global).alias("global_ids"),
        count_if(in_checklist).alias("checklist_ids"),
        count_if(in_global & in_checklist).alias("in_both"),
        count_if(~in_checklist).alias("global_only"),
        count_if(~in_global).alias("checklist_only"),
    )


def _select_names(df: DataFrame, name_columns: tuple[str, str]) -> DataFrame:
    name_exprs = (
        col(name) if name in df.columns else lit(None).cast("string")
        for name in name_columns
    )
    return df.select("clean_id", *name_exprs).toDF(
        "taxon_id", "common_name", "scientific_name"
    )
