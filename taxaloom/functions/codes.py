"""Sensitivity codes: parsing compound categories and comparing codes from two sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, when

from taxaloom.functions.columns import ColumnOrName, as_column, first_matching_label
from taxaloom.functions.numbers import UNSIGNED_DECIMAL_PATTERN, parse_integer
from taxaloom.functions.text import full_match

_CATEGORY_ID_PATTERN = "[0-9]{1,9}"


def general_id(category: ColumnOrName) -> Column:
    """Parse the id of a year-round category, such as `3`."""
    return parse_integer(category, _CATEGORY_ID_PATTERN).cast("int")


def breeding_id(category: ColumnOrName) -> Column:
    """Parse the id of a breeding-only category, such as `2b`."""
    digits = regexp_replace(category, "[^0-9]+", "")
    return when(as_column(category).rlike("[bB]"), general_id(digits))


def format_code_with_id(code: ColumnOrName, code_id: ColumnOrName) -> Column:
    """Format as `code (id)`, treating a null code as empty. Returns null if the id is null."""
    return concat(
        coalesce(code, lit("")), lit(" ("), as_column(code_id).cast("string"), lit(")")
    )


def format_code(code: ColumnOrName) -> Column:
    """Strip leading zeros from numeric codes, leaving other codes unchanged."""
    stripped = regexp_replace(code, r"\A0+(?=[0-9])", "")
    return when(full_match(code, UNSIGNED_DECIMAL_PATTERN), stripped).otherwise(
        as_column(code)
    )


def compare_values(
    left: Column, right: Column, source_names: tuple[str, str]
) -> Column:
    """Return a label naming the source with the higher or only non-null value, or 'Equal'."""
    left_name, right_name = source_names
    cases = {
        "Equal": left.eqNullSafe(right),
        f"Present in {left_name} only": right.isNull(),
        f"Present in {right_name} only": left.isNull(),
        f"Higher in {left_name}": left > right,
    }
    return first_matching_label(cases, otherwise=f"Higher in {right_name}")


def compare_codes(
    codes: tuple[Column, Column],
    sort_keys: tuple[Column, Column],
    source_names: tuple[str, str],
) -> Column:
    """Compare two codes by their `decimal_sort_key` if both are numeric, and otherwise as strings."""
    (left, right), (left_key, right_key) = codes, sort_keys
    return (
        when(left.isNull() | right.isNull(), compare_values(left, right, source_names))
        .when(
            left_key.isNotNull() & right_key.isNotNull(),
            compare_values(left_key, right_key, source_names),
        )
        .when(left == right, "Equal (string match)")
        .otherwise(concat(lit("String mismatch: "), left, lit(" vs "), right))
    )
