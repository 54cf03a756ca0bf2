"""Extracts and summaries of red list status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
)

from taxaloom.functions.columns import any_of, is_true
from taxaloom.functions.taxa import STATUS_COLUMNS, is_ultrataxon
from taxaloom.operators.joins import decode
from taxaloom.sources.workspace import Workspace

# Taxa whose `population` contains any of these keywords are not extant or do not occur regularly.
NOT_EXTANT = ("Extinct", "Failed introduction", "Vagrant")

# The `population` values treated as native, including every spelling variant in the checklist.
NATIVE_POPULATIONS = (
    "Non-breeding",
    "Extinct, endemic",
    "Extinct, Endemic",
    "Extinct (Australia only)",
    "Endemic (breeding only)",
    "Endemic",
    "Australian",
)

# Status codes range from Least Concern to Extinct; Vulnerable to Critically Endangered count as threatened.
LEAST_CONCERN = 0
VULNERABLE = 2
CRITICALLY_ENDANGERED = 4
EXTINCT = 5


def extant_taxa_by_period(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the extant core taxa with their red list status description for each assessment period."""
    workspace = Workspace(spark, source, store)
    is_excluded = any_of(col("population").contains(keyword) for keyword in NOT_EXTANT)
    taxa = workspace.table("checklist").filter(~is_true(is_excluded))
    statuses = workspace.lookup("rli")
    for year, column in STATUS_COLUMNS.items():
        taxa = decode(taxa, statuses, column, description=f"status_{year}")
    period_columns = (f"status_{year}" for year in STATUS_COLUMNS)
    return taxa.select(
        "taxon_id", "taxon_level", "taxon_name", "population", *period_columns
    )


def status_crosstab(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the native ultrataxa by taxonomic level and current status, with each level's total."""
    workspace = Workspace(spark, source, store)
    native_taxa = workspace.table("checklist").filter(
        is_ultrataxon() & col("population").isin(*NATIVE_POPULATIONS)
    )
    decoded = decode(
        native_taxa, workspace.lookup("rli"), "rli_2020", description="status"
    )
    counts = decoded.groupBy("taxon_level", "status").agg(count("*").alias("taxa"))
    return counts.withColumn(
        "level_taxa", F.sum("taxa").over(Window.partitionBy("taxon_level"))
    )


def red_list_index(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute the Red List Index of ultrataxa for each assessment year, by bird group and overall.

    The index is 1 if all taxa are of least concern and 0 if all are extinct. Only taxa with a valid status
    in every year are included, so that results are comparable across years.
    """
    taxa = Workspace(spark, source, store).table("checklist").filter(is_ultrataxon())
    codes = [col(column) for column in STATUS_COLUMNS.values()]
    for code in codes:
        taxa = taxa.filter(code.between(LEAST_CONCERN, EXTINCT))
    summaries = map(_year_summary, STATUS_COLUMNS, codes, [lit(None), *codes])
    rollup = taxa.rollup("bird_group").agg(
        (grouping_id() == 1).alias("is_total"), array(*summaries).alias("years")
    )
    return rollup.select("is_total", "bird_group", inline("years"))


def _year_summary(year: int, code: Column, previous: Column) -> Column:
    return struct(
        lit(year).alias("assessment_year"),
        count("*").alias("taxa"),
        count_if(code.between(VULNERABLE, CRITICALLY_ENDANGERED)).alias("threatened"),
        (1 - F.sum(code) / (EXTINCT * count("*"))).alias("rli"),
        F.sum((code > previous).cast("int")).alias("worsened"),
        F.sum((code < previous).cast("int")).alias("improved"),
    )
