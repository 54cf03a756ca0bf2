"""Explicit schemas for tables that are read from text files or streams, or that a job may need to create."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHECKLIST = _build_schema(
    taxon_id=_TEXT,
    taxon_sort=_BIGINT,
    is_ultrataxon=_INT,
    taxon_level=_TEXT,
    sp_id=_BIGINT,
    taxon_name=_TEXT,
    taxon_scientific_name=_TEXT,
    family_name=_TEXT,
    family_scientific_name=_TEXT,
    t_order=_TEXT,
    registry_id=_TEXT,
    notes=_TEXT,
    bird_group=_TEXT,
    population=_TEXT,
    is_coastal=_INT,
    rli_1990=_INT,
    rli_2000=_INT,
    rli_2010=_INT,
    rli_2020=_INT,
    rli_required=_INT,
    supplementary=_INT,
    global_change=DecimalType(3, 1),
    global_change_note=_TEXT,
    change_class=_TEXT,
    change_class_global=_TEXT,
    change_class_notes=_TEXT,
    diff_count=_INT,
    citation=_TEXT,
)

CHECKLIST_ARCHIVE = _build_schema(
    taxon_id=_TEXT,
    archived_on=DateType(),
    taxon_sort=_BIGINT,
    is_ultrataxon=_INT,
    taxon_level=_TEXT,
    sp_id=_BIGINT,
    taxon_name=_TEXT,
    taxon_scientific_name=_TEXT,
    family_scientific_name=_TEXT,
    population=_TEXT,
    rli_2020=_INT,
)

EDIT_REQUESTS = _build_schema(
    request_id=_BIGINT,
    batch_id=_BIGINT,
    submitted_at=_TIME,
    edit_kind=_TEXT,
    taxon_sort_target=_TEXT,
    is_ultrataxon=_TEXT,
    taxon_level=_TEXT,
    sp_id=_TEXT,
    taxon_id=_TEXT,
    taxon_name=_TEXT,
    taxon_scientific_name=_TEXT,
    family_scientific_name=_TEXT,
    t_order=_TEXT,
    population=_TEXT,
    rli_2020=_TEXT,
    bird_group=_TEXT,
)

# Additional columns that an edit file may provide for a new taxon.
OPTIONAL_EDIT_COLUMNS = (
    "family_name",
    "rli_1990",
    "rli_2000",
    "rli_2010",
    "supplementary",
    "registry_id",
    "citation",
)

ATLAS_RECORDS = _build_schema(
    record_id=_BIGINT,
    loaded_at=_TIME,
    observed_at=_TIME,
    provider=_TEXT,
    species_name=_TEXT,
    vernacular_name=_TEXT,
    authorship=_TEXT,
    taxon_rank=_TEXT,
    taxonomic_order=_TEXT,
    taxonomic_family=_TEXT,
)

CLASS_REVIEWS = _build_schema(review_id=_BIGINT, reviewed_at=_TIME, raw_line=_TEXT)
