"""Conversions between human-readable file headers and column names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence


def normalise_header(header: str) -> str:
    """Trim and lowercase a spreadsheet header, replacing spaces with underscores."""
    return "_".join(header.strip().lower().split(" "))


def sanitise_header(header: str) -> str:
    """Convert a header to an identifier that needs no quoting. Unnamed columns get the prefix `extra_`."""
    name = "".join(
        char.lower() if char.isascii() and char.isalnum() else "_" for char in header
    )
    prefix = (
        "col_"
        if name[:1].isdigit()
        else "extra_" if name.startswith("unnamed_") else ""
    )
    return prefix + name


def snake_header(header: str) -> str:
    """Convert a camelCase or space-separated header to snake_case: `recordID` becomes `record_id`."""
    return normalise_header(re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", header))


def to_camel_case(name: str) -> str:
    """Convert a column name to camelCase for publishing: `rli_status_desc` becomes `rliStatusDesc`."""
    words = re.findall("[A-Za-z0-9]+", name)
    cased_words = (
        word[0].upper() + word[1:] if index else word.lower()
        for index, word in enumerate(words)
    )
    return "".join(cased_words) or name


def map_headers(headers: Sequence[str], mapping: Mapping[str, str]) -> list[str]:
    """Rename headers using `mapping`. A header is left unchanged if an earlier column already has its target name."""
    names: list[str] = []
    for header in headers:
        target_name = mapping.get(header, header)
        names.append(header if target_name in names else target_name)
    return names
