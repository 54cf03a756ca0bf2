"""Field definitions and descriptions for the published files, in column order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from taxaloom.functions.headers import to_camel_case
from taxaloom.functions.taxa import STATUS_COLUMNS

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()

# Columns that are renamed in the published files.
PUBLISHED_NAMES = {"t_order": "order"}


class Field(NamedTuple):
    """A published column. The data dictionary lists its distinct values if it is `categorical`."""

    name: str
    kind: DataType
    meaning: str
    categorical: bool = False


PACKAGE_FIELDS = {
    "core_list": (
        Field(
            "taxon_sort",
            _BIGINT,
            "Place in the taxonomic order of the list. It changes between releases.",
        ),
        Field(
            "is_ultrataxon",
            _INT,
            "1 for a subspecies or for a species that has none; otherwise empty.",
        ),
        Field(
            "taxon_level",
            _TEXT,
            "Rank of the entry: sp for a species, ssp for a subspecies.",
            categorical=True,
        ),
        Field(
            "sp_id",
            _BIGINT,
            "Species number, shared by a species and all its subspecies.",
        ),
        Field(
            "taxon_id",
            _TEXT,
            "Key of the entry: u for an ultrataxon, the species number, and subspecies letters.",
        ),
        Field("taxon_name", _TEXT, "Common name."),
        Field(
            "taxon_scientific_name",
            _TEXT,
            "Scientific name of two or three words; empty for hybrids and groups.",
        ),
        Field("family_name", _TEXT, "Common name of the family."),
        Field("family_scientific_name", _TEXT, "Scientific name of the family."),
        Field("t_order", _TEXT, "Scientific name of the order."),
        Field(
            "registry_id",
            _TEXT,
            "The taxon's identifier in the outside registry, where one is known.",
        ),
        Field("notes", _TEXT, "Curators' remarks. They may run over several lines."),
        Field(
            "bird_group",
            _TEXT,
            "Broad group that the taxon is reported under.",
            categorical=True,
        ),
        Field(
            "population",
            _TEXT,
            "How the taxon occurs in the list's area.",
            categorical=True,
        ),
        Field(
            "is_coastal",
            _TEXT,
            "Whether it needs the coast (Obligate) or uses it (Facultative).",
            categorical=True,
        ),
        *(
            Field(
                name,
                _INT,
                f"Red list status in {year}, as an id of the status lookup; empty if not assessed.",
            )
            for year, name in STATUS_COLUMNS.items()
        ),
        Field("rli_status_desc", _TEXT, "The current red list status in words."),
    ),
    "status_lookup": (
        Field(
            "id",
            _INT,
            "Number by which the core list refers to the status. Higher means more threatened.",
        ),
        Field("code", _TEXT, "Abbreviation of the status."),
        Field("category", _TEXT, "The status in words."),
    ),
    "change_sidecar": (
        Field(
            "taxon_id",
            _TEXT,
            "The entry of the core list that the global list would change.",
        ),
        Field(
            "change_status",
            _TEXT,
            "Whether the change can be adopted.",
            categorical=True,
        ),
        Field(
            "global_change_note",
            _TEXT,
            "What the change is, or why it cannot be adopted.",
        ),
    ),
}

CORE_COLUMNS = tuple(field.name for field in PACKAGE_FIELDS["core_list"])
SIDECAR_COLUMNS = tuple(field.name for field in PACKAGE_FIELDS["change_sidecar"])


def published_title(name: str) -> str:
    """Return the camelCase header used for a column in the published files."""
    return to_camel_case(PUBLISHED_NAMES.get(name, name))
