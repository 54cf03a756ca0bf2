"""Checklist conventions: sort order, codes and taxon id format."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    substring,
    transform,
    when,
)

from taxaloom.functions.columns import ColumnOrName, as_column, is_true
from taxaloom.functions.text import full_match

# Checklist sort order. Null positions sort last, and the id breaks ties.
LIST_ORDER = ("taxon_sort", "taxon_id")

# The red list status column for each assessment year. The last one is current.
STATUS_COLUMNS = {
    1990: "rli_1990",
    2000: "rli_2000",
    2010: "rli_2010",
    2020: "rli_2020",
}

# Labels for is_coastal.
COASTAL_LABELS = {1: "Obligate", 2: "Facultative"}

# Labels for global_change: whether the global list's change can be adopted.
CHANGE_LABELS = {
    0: "Not implementable",
    0.5: "Partially implementable",
    1: "Implementable",
}

MAX_ID_LENGTH = 20

# An optional `u` prefix for an ultrataxon, the species number, and an optional subspecies suffix.
_TAXON_ID_PATTERN = "u?[0-9]{1,18}[a-z]*+"


def is_species() -> Column:
    """Check whether the row is listed at species level."""
    return col("taxon_level") == "sp"


def is_subspecies() -> Column:
    """Check whether the row is listed at subspecies level."""
    return col("taxon_level") == "ssp"


def is_ultrataxon() -> Column:
    """Check whether the row is flagged as an ultrataxon (a subspecies, or a species without any). Never null."""
    return col("is_ultrataxon").eqNullSafe(1)


def is_core(population: ColumnOrName = "population") -> Column:
    """Check whether a taxon belongs to the core list: not known to be extinct or a failed introduction."""
    population = as_column(population)
    return ~is_true(
        population.contains("Extinct") | (population == "Failed introduction")
    )


def parse_taxon_id(taxon_id: ColumnOrName) -> Column:
    """Parse an id such as `u12a` into a struct (has_prefix, id_number, suffix). Returns null if it is malformed."""
    taxon_id = as_column(taxon_id)
    parts = struct(
        taxon_id.startswith("u").alias("has_prefix"),
        btrim(taxon_id, lit(string.ascii_lowercase))
        .try_cast("bigint")
        .alias("id_number"),
        nullif(regexp_replace(taxon_id, r"\Au?[0-9]+", ""), lit("")).alias("suffix"),
    )
    return when(full_match(taxon_id, _TAXON_ID_PATTERN), parts)


def default_id_number(taxon_id: ColumnOrName) -> Column:
    """Extract the species number from a default ultrataxon id, such as 12 from `u12`. Returns null for other ids."""
    return when(
        full_match(taxon_id, "u[1-9][0-9]{0,17}"),
        substring(taxon_id, 2, 18).try_cast("bigint"),
    )


def parse_unit_taxon_ids(unit: ColumnOrName) -> Column:
    """Parse a range unit's name into an array of distinct taxon ids.

    A letters-only token is a subspecies suffix for the first token's species, so `u12a.b.u77` expands to
    u12a, u12b and u77.
    """
    unit = as_column(unit)
    tokens = array_remove(split(unit, r"\."), "")
    species = rtrim(regexp_extract(unit, "[^.]+", 0), lit(string.ascii_lowercase))

    def to_taxon_id(token: Column, index: Column) -> Column:
        return when(
            (index > 0) & full_match(token, "[a-z]++"), concat(species, token)
        ).otherwise(token)

    return array_distinct(transform(tokens, to_taxon_id))
