"""Reconcile the master list of sensitive taxa ("details") with the portal.

Each source stores a taxon's general and breeding sensitivity as ids into its own lookup table. The three jobs
use the same join and differ in what they compare: the ids, the numeric codes, or all codes. Each returns
only the mismatched rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from taxaloom.functions.codes import (
    breeding_id,
    format_code,
    format_code_with_id,
    compare_codes,
    compare_values,
    general_id,
)
from taxaloom.functions.columns import first_matching_label
from taxaloom.functions.numbers import decimal_sort_key
from taxaloom.operators.joins import decode, full_outer_join
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

SIDES = ("details", "portal")
SEASONS = {"general": "sensitivity_id", "breeding": "breeding_sensitivity_id"}
RATINGS = tuple(f"{side}_{season}" for side in SIDES for season in SEASONS)
RESULT_COLUMNS = (
    "taxon_id",
    "portal_id",
    "overall",
    "general_verdict",
    "breeding_verdict",
)


def sensitivity_compare_ids(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare the sensitivity ids as if both sources used the same scale. Ratings are formatted as `code (id)`."""
    mismatches = _find_mismatches(
        _join_ratings(Workspace(spark, source, store)),
        "id",
        _make_value_comparator("id"),
    )
    return mismatches.select(
        *RESULT_COLUMNS,
        *(
            format_code_with_id(f"{name}_code", f"{name}_id").alias(name)
            for name in RATINGS
        ),
    )


def sensitivity_compare_numeric(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compare the numeric sensitivity codes by value. Text codes such as 'restricted' are treated as null."""
    mismatches = _find_mismatches(
        _join_ratings(Workspace(spark, source, store)),
        "rank",
        _make_value_comparator("rank"),
    )
    return mismatches.select(
        *RESULT_COLUMNS,
        *(col(f"{name}_rank.digits").cast("double").alias(name) for name in RATINGS),
    )


def sensitivity_reconcile(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    out: str | None = None,
) -> DataFrame:
    """Compare the sensitivity codes numerically when both are numeric, and as strings otherwise.

    Overwrites the master list with the two ids parsed from its category, and exports `sensitivity_report.csv`
    with the verdicts, the codes and the master list's other columns.
    """
    workspace = Workspace(spark, source, store)
    details = workspace.table("sensitive_details")
    codes = (format_code(f"{name}_code").alias(name) for name in RATINGS)
    attribute_columns = details.drop("taxon_id", *SEASONS.values()).columns
    mismatches = _find_mismatches(_join_ratings(workspace), "id", _compare_by_code)
    with workspace.change(out) as change:
        change.replace("sensitive_details", _with_split_category(details))
        report = materialise(
            mismatches.select(*RESULT_COLUMNS, *codes, *attribute_columns)
        )
        change.export("sensitivity_report", report, ["taxon_id", "portal_id"])
    return report.select(*RESULT_COLUMNS)


def _with_split_category(details: DataFrame) -> DataFrame:
    return details.withColumns(
        {
            "sensitivity_id": general_id("ds_category"),
            "breeding_sensitivity_id": breeding_id("ds_category"),
        }
    )


def _join_ratings(workspace: Workspace) -> DataFrame:
    """Full outer join both sources on `taxon_id`, with each rating's `_id`, `_code` and numeric `_rank` columns."""
    sources = {
        "portal": workspace.table("portal_taxa").select(
            "taxon_id", "portal_id", *SEASONS.values()
        ),
        "details": _with_split_category(workspace.table("sensitive_details")),
    }
    portal, details = (
        df.withColumnsRenamed(
            {column: f"{side}_{season}_id" for season, column in SEASONS.items()}
        )
        for side, df in sources.items()
    )
    joined = full_outer_join(portal, details, "taxon_id")
    for side in SIDES:
        code_lookup = workspace.lookup(f"{side}_sensitivity").withColumn(
            "rank", decimal_sort_key("code")
        )
        for name in (f"{side}_{season}" for season in SEASONS):
            joined = decode(
                joined,
                code_lookup,
                f"{name}_id",
                code=f"{name}_code",
                rank=f"{name}_rank",
            )
    return joined


def _get_column_pair(season: str, suffix: str) -> tuple[Column, Column]:
    return col(f"details_{season}_{suffix}"), col(f"portal_{season}_{suffix}")


def _make_value_comparator(suffix: str) -> Callable[[str], Column]:
    return lambda season: compare_values(*_get_column_pair(season, suffix), SIDES)


def _compare_by_code(season: str) -> Column:
    return compare_codes(
        _get_column_pair(season, "code"), _get_column_pair(season, "rank"), SIDES
    )


def _find_mismatches(
    joined: DataFrame, suffix: str, comparator: Callable[[str], Column]
) -> DataFrame:
    """Return rows that differ in either season. A source counts as missing if both its `suffix` columns are null."""
    missing_conditions = {
        f"Not in {side}": coalesce(
            *(f"{side}_{season}_{suffix}" for season in SEASONS)
        ).isNull()
        for side in ("portal", "details")
    }
    verdicts = {f"{season}_verdict": comparator(season) for season in SEASONS}
    compared = joined.withColumns(
        {
            "overall": first_matching_label(
                missing_conditions, otherwise="Has differences"
            ),
            **verdicts,
        }
    )
    return compared.filter(
        ~(
            col("general_verdict").startswith("Equal")
            & col("breeding_verdict").startswith("Equal")
        )
    )
