"""Text cleaning and parsing. Every expression runs in time linear in the input length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    split_part,
    trim,
    when,
)

from taxaloom.functions.columns import ColumnOrName, as_column

# The code points with the Unicode White_Space property.
UNICODE_SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and DataFrames write for a missing id.
NULL_ID_PLACEHOLDERS = ("", "nan", "none", "null")

# Matches a parenthetical with its surrounding whitespace, or captures an unclosed parenthesis and the remaining text.
# Consuming the unclosed tail in one match avoids rescanning to the end for every parenthesis in it.
_PARENTHETICAL_PATTERN = r"(?:(?<!\s)\s++)?\([^)]*+\)\s*+|(\([^)]*+\z)"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_if_in(text: ColumnOrName, *placeholders: str) -> Column:
    """Replace missing-value placeholders, such as '0', with null."""
    text = as_column(text)
    return when(~text.isin(*placeholders), text)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_padded(text: ColumnOrName) -> Column:
    """Check whether the text starts or ends with a space."""
    return as_column(text) != trim(text)


def normalise_id(text: ColumnOrName) -> Column:
    """Trim whitespace from a manually entered id. Returns null for missing-id placeholders."""
    stripped = btrim(text, lit(UNICODE_SPACES))
    return when(
        ~full_match(stripped, "(?i)" + "|".join(NULL_ID_PLACEHOLDERS)), stripped
    )


def strip_parentheticals(text: ColumnOrName) -> Column:
    """Replace each parenthetical, such as a subgenus, with a single space, then trim spaces."""
    return trim(regexp_replace(text, _PARENTHETICAL_PATTERN, "$1 "))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"\s+", " ")


def clean_name(name: ColumnOrName) -> Column:
    """Convert a harvested scientific name to checklist format by removing parentheticals and extra whitespace."""
    return collapse_spaces(strip_parentheticals(name))


def normalise_name(name: ColumnOrName) -> Column:
    """Normalise a name's case and whitespace for matching. Returns null if the result is empty."""
    return trim_to_null(regexp_replace(lower(name), r"\p{IsWhite_Space}+", " "))


def field_at(text: ColumnOrName, index: int) -> Column:
    """Return the space-separated field at `index` (1-based, negative from the end), or '' if out of range."""
    return split_part(text, lit(" "), lit(index))


def binomial(name: ColumnOrName) -> Column:
    """Extract the genus and species epithet: the first two space-separated fields."""
    return concat(field_at(name, 1), lit(" "), field_at(name, 2))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def html_line_breaks(text: ColumnOrName) -> Column:
    """Format text for a table cell, replacing line feeds with `<br>` and null with an empty string."""
    return coalesce(replace(text, lit("\n"), lit("<br>")), lit(""))
