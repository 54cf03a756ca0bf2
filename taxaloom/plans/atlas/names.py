"""Rules for matching an atlas record's vernacular and scientific names to a checklist entry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from taxaloom.functions.taxa import LIST_ORDER, is_species
from taxaloom.functions.text import binomial, clean_name
from taxaloom.operators.joins import salted_lookup
from taxaloom.operators.matching import MatchPass, cascade_match, find_unmatched_rows

NAME_COLUMNS = ("vernacular_name", "species_name")
MATCH_COLUMNS = ("clean_name", "taxon_id", "sp_id", "taxon_level", "matched_on")

BY_COMMON_NAME = "taxon_name"
BY_SCIENTIFIC_NAME = "taxon_scientific_name"
BY_BINOMIAL = "taxon_scientific_name_partial"
UNMATCHED = "Unmatched"


def match_names(df: DataFrame, checklist: DataFrame) -> DataFrame:
    """Add `MATCH_COLUMNS` to a DataFrame that contains `NAME_COLUMNS`.

    Matches on the vernacular name first, then on the cleaned scientific name. Rows that still have no `sp_id`
    fall back to matching on the binomial, against species only. Ties are broken by checklist order.
    Names have low cardinality, so aggregate records by name first, or use `match_records`.
    """
    matched = cascade_match(
        _with_clean_name(df),
        checklist,
        _build_match_passes(),
        ["taxon_id", "sp_id", "taxon_level"],
        LIST_ORDER,
    )
    return matched.select("*", "match.*").drop("match")


def unmatched_names(df: DataFrame, checklist: DataFrame) -> DataFrame:
    """Return the rows with a non-null scientific name that no pass matches, with `clean_name` added."""
    return find_unmatched_rows(
        _with_clean_name(df.filter(isnotnull("species_name"))),
        checklist,
        _build_match_passes(),
    )


def match_records(records: DataFrame, checklist: DataFrame) -> DataFrame:
    """Add `MATCH_COLUMNS` to full records, replacing any existing match columns."""
    return _resolve_by_name_pair(
        records.drop(*MATCH_COLUMNS), lambda names: match_names(names, checklist)
    )


def find_unmatched_records(records: DataFrame, checklist: DataFrame) -> DataFrame:
    """Return the full records whose names are unmatched, as defined by `unmatched_names`."""
    return _resolve_by_name_pair(
        records, lambda names: unmatched_names(names, checklist)
    ).filter(isnotnull("clean_name"))


def _resolve_by_name_pair(
    records: DataFrame, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve each distinct name pair once and join the results back to the records.

    This shuffles the records at most once instead of once per pass. The most frequent names are salted to avoid skew.
    """
    resolved = resolve(records.select(*NAME_COLUMNS).distinct())
    return salted_lookup(
        records,
        resolved,
        NAME_COLUMNS,
        spread_by=["record_id", "loaded_at"],
        null_safe=True,
    )


def _with_clean_name(df: DataFrame) -> DataFrame:
    return df.withColumn("clean_name", clean_name("species_name"))


def _build_match_passes() -> list[MatchPass]:
    binomials = binomial("clean_name"), binomial("taxon_scientific_name")
    return [
        MatchPass(BY_COMMON_NAME, "vernacular_name", "taxon_name"),
        MatchPass(BY_SCIENTIFIC_NAME, "clean_name", "taxon_scientific_name"),
        MatchPass(
            BY_BINOMIAL, *binomials, eligible=is_species(), while_missing="sp_id"
        ),
    ]
