"""Strict parsing of numeric strings, and percentage calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_replace,
    rtrim,
    split_part,
    struct,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from taxaloom.functions.columns import ColumnOrName, as_column
from taxaloom.functions.text import full_match

# Eighteen digits always fit in a bigint.
INTEGER_PATTERN = "-?[0-9]{1,18}"
UNSIGNED_INTEGER_PATTERN = "[0-9]{1,18}"
UNSIGNED_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?"


def parse_integer(text: ColumnOrName, pattern: str = INTEGER_PATTERN) -> Column:
    """Parse a string as a bigint. Returns null for invalid input, including `3.0` and `1,204`."""
    return when(full_match(text, pattern), as_column(text).try_cast("bigint"))


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as the numeric `data_type`. Returns null if it is invalid or out of range."""
    pattern = (
        "-?[0-9]++" if isinstance(data_type, IntegralType) else UNSIGNED_DECIMAL_PATTERN
    )
    return when(full_match(text, pattern), as_column(text).try_cast(data_type))


def normalise_decimal(text: ColumnOrName) -> Column:
    """Strip redundant zeros from an unsigned decimal (`02` to `2`, `0.50` to `0.5`). Returns null for other input.

    The result remains a string to avoid the precision loss of a numeric type.
    """
    text = as_column(text)
    int_part = regexp_replace(substring_index(text, ".", 1), r"\A0+(?=[0-9])", "")
    fraction = rtrim(split_part(text, lit("."), lit(2)), lit("0"))
    return when(
        full_match(text, UNSIGNED_DECIMAL_PATTERN),
        concat_ws(".", int_part, nullif(fraction, lit(""))),
    )


def decimal_sort_key(text: ColumnOrName) -> Column:
    """Build a key that sorts unsigned decimal strings in exact numeric order. Returns null for other input."""
    normalised = normalise_decimal(text)
    magnitude = length(substring_index(normalised, ".", 1))
    return when(
        normalised.isNotNull(),
        struct(magnitude.alias("magnitude"), normalised.alias("digits")),
    )


def percent(part: ColumnOrName, total: ColumnOrName, decimals: int = 1) -> Column:
    """Compute `100 * part / total`, rounded half up. Returns 0 if `total` is 0 or either input is null."""
    percentage = try_divide(
        (as_column(part) * 100).cast("decimal(19,0)"),
        as_column(total).cast("decimal(18,0)"),
    )
    return coalesce(F.round(percentage, decimals).cast("double"), lit(0.0))
