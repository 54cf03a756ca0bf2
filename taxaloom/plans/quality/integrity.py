"""Integrity checks for the checklist and its dependent tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    max_by,
    min_by,
    when,
)

from taxaloom.functions.columns import is_true
from taxaloom.functions.taxa import (
    CHANGE_LABELS,
    COASTAL_LABELS,
    parse_taxon_id,
    is_species,
    is_subspecies,
    is_ultrataxon,
)
from taxaloom.functions.text import binomial, word_count
from taxaloom.operators.joins import lookup
from taxaloom.operators.ordering import OrderedScan
from taxaloom.operators.profiling import (
    count_conditions,
    orphan_values,
    repeated_values,
    rows_per_condition,
)
from taxaloom.operators.schema import union_with_source_label
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

UNIQUE_COLUMNS = ("taxon_id", "taxon_name", "taxon_scientific_name", "taxon_sort")

# Required columns, where repeated nulls count as duplicates. Scientific name is optional because hybrids have none.
MANDATORY_COLUMNS = ("taxon_id", "taxon_name")

# Maps each coded checklist column to the lookup it references.
CODED_COLUMNS = {
    "rli_2020": "rli",
    "change_class": "change_class",
    "change_class_global": "change_class",
}

# Maps each dependent table to its taxon id foreign key column.
DEPENDENT_TABLES = {
    "range_map": "taxon_id",
    "covariates": "taxon_id_cov",
    "sensitive_details": "taxon_id",
    "portal_taxa": "taxon_id",
}


def rule_violation_conditions() -> dict[str, Column]:
    """Return the violation predicate for each row-level rule. A null result is not a violation."""
    num_words = word_count("taxon_scientific_name")
    has_prefix = col("taxon_id").startswith("u")
    return {
        "coastal_code": ~col("is_coastal").isin(*COASTAL_LABELS),
        "change_code": ~col("global_change").isin(*CHANGE_LABELS),
        "ssp_is_ultrataxon": is_subspecies() & ~is_ultrataxon(),
        "id_prefix": when(has_prefix, ~is_ultrataxon()).otherwise(
            isnotnull("is_ultrataxon")
        ),
        "name_words": (is_species() & (num_words != 2))
        | (is_subspecies() & (num_words != 3)),
    }


def rule_violations(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return one row per taxon and violated row-level rule, and report the violation count per rule.

    Codes must be allowed values, a subspecies must be an ultrataxon, an id must start with `u` if and only if
    the taxon is an ultrataxon, and a scientific name must have two words for a species and three for a subspecies.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    rules = rule_violation_conditions()
    with workspace.change() as change:
        change.report(
            rule_violations={
                row.name: row.matching
                for row in count_conditions(checklist, rules).collect()
            }
        )
    return rows_per_condition(checklist, rules, "rule_name").select(
        "taxon_id", "rule_name"
    )


def duplicate_values(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find duplicate ids, names and sort positions within the checklist or the edited sheet."""
    workspace = Workspace(spark, source, store)
    tables = ("checklist", "edited_sheet")
    duplicates = {
        name: repeated_values(workspace.table(name), UNIQUE_COLUMNS, MANDATORY_COLUMNS)
        for name in tables
    }
    return union_with_source_label(duplicates, "table_name")


def orphan_references(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find codes and taxon ids with no match in the referenced table, with a row count for each."""
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    orphan_codes = {
        f"checklist.{column}": orphan_values(
            checklist, column, workspace.lookup(lookup_name), "code_id"
        )
        for column, lookup_name in CODED_COLUMNS.items()
    }
    orphan_ids = {
        f"{table}.{column}": orphan_values(
            workspace.table(table), column, checklist, "taxon_id"
        )
        for table, column in DEPENDENT_TABLES.items()
    }
    return union_with_source_label(orphan_codes | orphan_ids, "relation")


def taxon_id_parse(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Parse each taxon id into prefix, species number and suffix, and check it against `sp_id` and `is_ultrataxon`."""
    parsed = (
        Workspace(spark, source, store)
        .table("checklist")
        .withColumn("parts", parse_taxon_id("taxon_id"))
    )
    is_well_formed = isnotnull("parts")
    return parsed.select(
        "taxon_id",
        is_well_formed.alias("well_formed"),
        "parts.*",
        when(is_well_formed, is_true(col("parts.id_number") == col("sp_id"))).alias(
            "number_agrees"
        ),
        (col("parts.has_prefix") == is_ultrataxon()).alias("prefix_agrees"),
    )


def species_group_audit(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Check that each species and its subspecies form a consistent, contiguous block in the checklist.

    A group is consistent if it has one species row, at most one binomial and no interleaved rows (`intruders`):
    rows from other groups that sort strictly between its first and last position.
    """
    checklist = Workspace(spark, source, store).table("checklist")
    groups = checklist.dropna(subset="sp_id").groupBy("sp_id")
    group_stats = groups.agg(
        count("*").alias("taxa"),
        count_if(is_species()).alias("species_rows"),
        count_if(is_subspecies()).alias("subspecies_rows"),
        count_distinct(binomial("taxon_scientific_name")).alias("binomials"),
        F.min("taxon_sort").alias("first_sort"),
        F.max("taxon_sort").alias("last_sort"),
    )
    audited = group_stats.join(
        _count_interleaved_taxa(checklist), "sp_id", "left"
    ).fillna({"intruders": 0})
    return audited.withColumn(
        "consistent", expr("species_rows = 1 and binomials <= 1 and intruders = 0")
    )


def _count_interleaved_taxa(checklist: DataFrame) -> DataFrame:
    """Count the rows from other groups that fall strictly inside each species group's sort range.

    Uses differences of a running total, so the cost does not depend on the size of the range.
    """
    group_counts = (
        checklist.dropna(subset="taxon_sort").groupBy("taxon_sort", "sp_id").count()
    )
    positions = materialise(
        checklist.dropna(subset="taxon_sort")
        .groupBy("taxon_sort")
        .agg(count("*").alias("here"))
    )
    running_totals = (
        OrderedScan.over(positions, ["taxon_sort"])
        .running_sum("up_to_here", col("here"))
        .rows
    )

    group_rows = col("count")
    position_rows = col("here")
    running_total = col("up_to_here")
    rows_in_range = F.max(running_total - position_rows) - F.min(running_total)
    group_rows_in_range = (
        F.sum(group_rows)
        - min_by(group_rows, "taxon_sort")
        - max_by(group_rows, "taxon_sort")
    )
    interleaved = when(count("*") > 1, rows_in_range - group_rows_in_range).alias(
        "intruders"
    )
    return (
        lookup(group_counts.dropna(subset="sp_id"), running_totals, "taxon_sort")
        .groupBy("sp_id")
        .agg(interleaved)
    )
