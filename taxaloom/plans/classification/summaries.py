"""Summaries of the two change classifications.

`change_class` describes how a taxon changed between the checklist's own releases. `change_class_global`
describes how it has since changed in the global list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    zeroifnull,
)

from taxaloom.functions.numbers import percent
from taxaloom.functions.taxa import LIST_ORDER
from taxaloom.operators.joins import decode, lookup
from taxaloom.operators.ordering import sort_and_number
from taxaloom.operators.schema import union_tables
from taxaloom.sources.workspace import Workspace

CLASS_FIELDS = ("change_class", "change_class_global")
REPORT_COLUMNS = (
    "taxon_level",
    "taxon_id",
    "taxon_name",
    *CLASS_FIELDS,
    *(f"{field}_{suffix}" for field in CLASS_FIELDS for suffix in ("id", "desc")),
)


def change_class_report(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Export both decoded change classes for every taxon, plus totals, frequencies and doubly classified taxa.

    Returns the decoded table, numbered in checklist order.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    with workspace.change(out) as change:
        change.export("change_totals", _compute_change_totals(checklist))
        change.export(
            "class_frequencies",
            _compute_class_shares(checklist, workspace.codes("change_class")),
            ["class_id"],
        )
        changes = sort_and_number(
            _decode_change_classes(workspace, checklist).select(*REPORT_COLUMNS),
            LIST_ORDER,
        )
        change.export("integrated_changes", changes, columns=REPORT_COLUMNS)
        change.export(
            "doubly_classified",
            _filter_doubly_classified(changes),
            columns=REPORT_COLUMNS,
        )
    return changes


def change_totals(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the taxa that have each of the two classifications, either, and both."""
    return _compute_change_totals(Workspace(spark, source, store).table("checklist"))


def class_share_summary(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the count and percentage of every change class in each classification, including unused classes.

    Percentages are relative to all classified taxa, so they sum to less than 100 if some have an unknown class.
    """
    workspace = Workspace(spark, source, store)
    return _compute_class_shares(
        workspace.table("checklist"), workspace.codes("change_class")
    )


def class_by_level(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare the two classifications by taxonomic level and known class."""
    workspace = Workspace(spark, source, store)
    classes = workspace.lookup("change_class").withColumnRenamed("code_id", "class_id")
    counts = _count_by_class(workspace.table("checklist"), "taxon_level").join(
        classes, "class_id"
    )
    return counts.select(
        "taxon_level", "class_id", "description", "class_taxa", "global_taxa"
    )


def class_frequency_by_level(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Rank change classes by frequency per classification and level. Unclassified taxa are labelled 'Missing'."""
    workspace = Workspace(spark, source, store)
    unpivoted = _unpivot_classes(workspace.table("checklist"), "taxon_level")
    labelled = decode(
        unpivoted, workspace.lookup("change_class"), "class_id", description="label"
    )
    grouped = labelled.fillna({"label": "Missing"}).groupBy(
        "class_field", "taxon_level", "label"
    )
    frequency_window = Window.partitionBy("class_field", "taxon_level").orderBy(
        desc("taxa"), "label"
    )
    rank = row_number().over(frequency_window).cast("bigint")
    return grouped.agg(count("*").alias("taxa")).withColumn("label_rank", rank)


def doubly_classified(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the taxa with a known class in both classifications, with their count per level."""
    workspace = Workspace(spark, source, store)
    classified = _filter_doubly_classified(
        _decode_change_classes(workspace, workspace.table("checklist"))
    )
    taxa = classified.select(
        "taxon_id",
        "taxon_level",
        "taxon_name",
        *(f"{field}_desc" for field in CLASS_FIELDS),
    )
    level_counts = taxa.groupBy("taxon_level").agg(count("*").alias("level_taxa"))
    return lookup(taxa, level_counts, "taxon_level", null_safe=True)


def review_audit_counts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Reconcile the classification with the portal's change inventory and the diff counts.

    Returns 'classified', 'missed_by_portal' and 'class_without_diff' counts per class. For unclassified taxa,
    counts those the portal flags for change ('not_needed') and those with a diff count ('diff_without_class').
    """
    workspace = Workspace(spark, source, store)
    change_needed = col("change_needed")
    portal_counts = (
        workspace.table("portal_taxa")
        .groupBy("taxon_id")
        .agg(
            count_if(change_needed == "0").alias("says_no"),
            count_if(change_needed == "1").alias("says_yes"),
        )
    )
    class_counts = (
        workspace.table("checklist")
        .join(portal_counts, "taxon_id", "left")
        .groupBy("change_class")
        .agg(
            count("*").alias("classified"),
            F.sum("says_no").alias("missed_by_portal"),
            count_if(isnull("diff_count")).alias("class_without_diff"),
            F.sum("says_yes").alias("not_needed"),
            count("diff_count").alias("diff_without_class"),
        )
    )
    # Add a null-class placeholder row so the audits of unclassified taxa appear even when there are no such taxa.
    placeholder = spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("change_class")
    )
    unpivoted = union_tables([class_counts, placeholder]).unpivot(
        "change_class", None, "audit", "entries"
    )
    is_unclassified_audit = col("audit").isin("not_needed", "diff_without_class")
    is_reported = when(isnull("change_class"), is_unclassified_audit).otherwise(
        ~is_unclassified_audit & (col("entries") > 0)
    )
    audits = (
        unpivoted.filter(is_reported)
        .groupBy("audit", "change_class")
        .agg(zeroifnull(F.sum("entries")).alias("entries"))
    )
    decoded = decode(
        audits,
        workspace.lookup("change_class"),
        "change_class",
        description="description",
    )
    return decoded.select("audit", "change_class", "description", "entries")


def _decode_change_classes(workspace: Workspace, taxa: DataFrame) -> DataFrame:
    classes = workspace.lookup("change_class")
    for field in CLASS_FIELDS:
        taxa = decode(
            taxa, classes, field, code_id=f"{field}_id", description=f"{field}_desc"
        )
    return taxa


def _filter_doubly_classified(changes: DataFrame) -> DataFrame:
    return changes.filter(
        isnotnull("change_class_desc") & isnotnull("change_class_global_desc")
    )


def _compute_change_totals(checklist: DataFrame) -> DataFrame:
    has_class, has_global_class = map(isnotnull, CLASS_FIELDS)
    return checklist.agg(
        count("*").alias("total_rows"),
        count_if(has_class).alias("class_rows"),
        count_if(has_global_class).alias("global_class_rows"),
        count_if(has_class | has_global_class).alias("either_rows"),
        count_if(has_class & has_global_class).alias("both_rows"),
    )


def _unpivot_classes(checklist: DataFrame, *id_columns: str) -> DataFrame:
    return checklist.unpivot(
        list(id_columns), list(CLASS_FIELDS), "class_field", "class_id"
    )


def _count_by_class(checklist: DataFrame, *group_columns: str) -> DataFrame:
    class_count, global_count = (
        count_if(col("class_field") == field) for field in CLASS_FIELDS
    )
    classified = _unpivot_classes(checklist, *group_columns).dropna(subset="class_id")
    return classified.groupBy(*group_columns, "class_id").agg(
        class_count.alias("class_taxa"), global_count.alias("global_taxa")
    )


def _compute_class_shares(checklist: DataFrame, classes: DataFrame) -> DataFrame:
    class_total, global_total = (
        checklist.agg(count(field)).scalar() for field in CLASS_FIELDS
    )
    class_counts = classes.withColumnRenamed("code_id", "class_id").join(
        _count_by_class(checklist), "class_id", "left"
    )
    return class_counts.select(
        "class_id",
        "description",
        zeroifnull("class_taxa").alias("class_taxa"),
        percent("class_taxa", class_total, 2).alias("class_pct"),
        zeroifnull("global_taxa").alias("global_taxa"),
        percent("global_taxa", global_total, 2).alias("global_pct"),
    )
