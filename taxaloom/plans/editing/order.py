"""Repair the checklist's sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    try_add,
    when,
)

from taxaloom.functions.columns import first_matching_label
from taxaloom.functions.taxa import LIST_ORDER
from taxaloom.operators.joins import flag_present, lookup
from taxaloom.operators.ordering import number_rows
from taxaloom.plans.editing.additions import NEW_SPECIES_NUMBERS
from taxaloom.sources.workspace import Workspace


def shift_sort_block(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    start: int = 100,
    step: int = 1,
    held_species: Sequence[int] = (513,),
) -> DataFrame:
    """Preview shifting the sort positions from `start` onwards, and flag the positions that would collide.

    Rows at or after `start` shift by `step`, unless their species number is in `held_species`, newly
    allocated or null. Nothing is written.
    """
    checklist = Workspace(spark, source, store).table("checklist")
    position = col("taxon_sort")
    sp_id = col("sp_id")
    is_excluded = (
        sp_id.isNull() | sp_id.isin(*held_species) | (sp_id > NEW_SPECIES_NUMBERS.floor)
    )
    new_position = when((position >= start) & ~is_excluded, position + step).otherwise(
        position
    )
    shifted = checklist.select(
        "taxon_id", position.alias("old_sort"), new_position.alias("new_sort")
    )
    duplicate_positions = shifted.groupBy("new_sort").count().filter("count > 1")
    return flag_present(
        shifted, duplicate_positions, "new_sort", "collides", unique=True
    )


def sort_resequence(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Renumber the checklist from 1 without gaps or duplicates, preserving its order, and write it back.

    Returns each row's old and new position, and its `fault`, if any: 'missing', 'repeated' or 'after_gap'.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    numbered = number_rows(checklist, LIST_ORDER, "new_sort")
    with workspace.change() as change:
        change.replace(
            "checklist",
            numbered.withColumn("taxon_sort", col("new_sort")).drop("new_sort"),
        )

    error = when(isnull("taxon_sort"), "missing").otherwise(col("fault"))
    with_errors = lookup(numbered, _find_invalid_positions(checklist), "taxon_sort")
    return with_errors.select(
        "taxon_id",
        col("taxon_sort").alias("old_sort"),
        "new_sort",
        error.alias("fault"),
    )


def _find_invalid_positions(checklist: DataFrame) -> DataFrame:
    """Find duplicates and gaps in a single aggregation by exploding each row into its own position and the next."""
    current_and_next = array("taxon_sort", try_add("taxon_sort", lit(1)))
    exploded = checklist.dropna(subset="taxon_sort").select(
        posexplode(current_and_next).alias("step", "taxon_sort")
    )
    row_count = count_if(col("step") == 0)
    predecessor_count = count_if(col("step") == 1)
    error_conditions = {
        "repeated": row_count > 1,
        "after_gap": (col("taxon_sort") > 1) & (predecessor_count == 0),
    }
    return (
        exploded.groupBy("taxon_sort")
        .agg(first_matching_label(error_conditions).alias("fault"))
        .dropna()
    )
